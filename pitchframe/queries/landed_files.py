"""Queries that inspect the catalog and landed files without loading them into the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from pitchframe.functions.frames import cast_to_double
from pitchframe.operators import audit, catalog, constraints, records
from pitchframe.operators.constraints import EVENT_KEY_COLUMNS, Records
from pitchframe.operators.verdicts import assess_batch
from pitchframe.plans.landing import export_raw_folder, plan_downloads
from pitchframe.schema import PROMOTED_COLUMNS
from pitchframe.sources.data_folder import DataFolder
from pitchframe.sources.published import PublishedTables
from pitchframe.workspace import checkpoint, new_scratch_path, temporary_stages


def competition_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each pair of competition and season names to its ids."""
    return catalog.competition_lookup(DataFolder(spark, data_dir).read("competitions"))


def competition_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted labels of all available seasons."""
    return catalog.competition_catalog(DataFolder(spark, data_dir).read("competitions"))


def season_download_manifest(
    spark: SparkSession, data_dir: str, names: tuple[str, str] | None = None
) -> DataFrame:
    """List the required files for all seasons, or for the season given by `names`, and whether each has landed."""
    data = DataFolder(spark, data_dir)
    output = PublishedTables(spark, new_scratch_path(spark, "downloads"))
    return plan_downloads(data.read("competitions"), data.landing, output, names)


def loadable_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match listings whose events file has landed."""
    return catalog.loadable_matches(DataFolder(spark, data_dir).landing)


def scan_raw_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest files to a raw folder, read it back, and report the state of every delivered path."""
    return export_raw_folder(
        DataFolder(spark, data_dir).landing, new_scratch_path(spark, "raw")
    )


def flatten_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed match listings into typed rows."""
    return records.flatten_matches(DataFolder(spark, data_dir).read("match_files"))


def flatten_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed lineups into one typed row per squad member."""
    return records.flatten_lineups(DataFolder(spark, data_dir).read("lineup_files"))


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed events into typed rows, with related event ids as a comma-separated string."""
    events = records.flatten_events(
        DataFolder(spark, data_dir).read("event_files")
    ).drop(*PROMOTED_COLUMNS)
    flattened = events.withColumn("related_events", array_join("related_events", ","))
    return cast_to_double(
        flattened.withColumnRenamed("related_events", "related_ids"),
        "x",
        "y",
        "end_x",
        "end_y",
        "shot_xg",
    )


def required_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required values in landed records."""
    return constraints.required_violations(
        Records.of(DataFolder(spark, data_dir).landing)
    )


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed values that do not conform to their column's data type."""
    return constraints.type_violations(Records.of(DataFolder(spark, data_dir).landing))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that are duplicated within the landed files or conflict with another stored match."""
    data = DataFolder(spark, data_dir)
    with temporary_stages(spark):
        return checkpoint(
            constraints.key_violations(
                Records.staged(data.landing, EVENT_KEY_COLUMNS), data.events
            )
        )


def orphan_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files and stored rows that have no parent match."""
    data = DataFolder(spark, data_dir)
    return constraints.orphan_violations(data.landing, data.tables)


def load_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and report whether each listed match would load and, if not, why."""
    data = DataFolder(spark, data_dir)
    with temporary_stages(spark):
        return checkpoint(
            assess_batch(data.landing, data.events).verdicts.select(
                "match_id", "listings", "status"
            )
        )


def reload_event_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that landed corrections would add, remove or change in stored matches."""
    data = DataFolder(spark, data_dir)
    with temporary_stages(spark):
        return checkpoint(
            audit.reload_event_diff(data.read("event_files"), data.matches, data.events)
        )


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency of each payload field per event type, for stored and landed events."""
    data = DataFolder(spark, data_dir)
    return audit.raw_field_profile(data.events, data.read("event_files"))
