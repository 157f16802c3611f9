"""Queries that write a store or one of its tables, then read it back to build a report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, when

from pitchframe.functions.frames import cast_to_double, union_all
from pitchframe.functions.payload import with_payload_fields
from pitchframe.operators import merge
from pitchframe.operators.verdicts import assess_batch
from pitchframe.plans import end_to_end
from pitchframe.plans.ingest import LoadStopped, ingest, is_listed_after, parsed_once
from pitchframe.plans.maintenance import reset_store, withdraw_matches
from pitchframe.plans.quality import release_batch
from pitchframe.schema import EVENTS, PROMOTED_COLUMNS
from pitchframe.sources.data_folder import DataFolder
from pitchframe.sources.published import PublishedTables
from pitchframe.sources.store import MatchStore
from pitchframe.workspace import new_scratch_path, temporary_stages, write_new_table

_TEAM_COLUMNS = ("home_team", "away_team")
_SCORE_COLUMNS = ("home_score", "away_score")
_COUNT_COLUMNS = ("n_events", "n_players")


def _create_empty_store(spark: SparkSession) -> MatchStore:
    return MatchStore(spark, new_scratch_path(spark, "store"))


def _create_populated_store(data: DataFolder) -> MatchStore:
    store = _create_empty_store(data.spark)
    store.adopt(
        data.path("stored_matches"),
        data.path("stored_lineups"),
        data.path("stored_events"),
    )
    return store


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count for each stored match, including matches with no events."""
    return merge.build_load_report(DataFolder(spark, data_dir).tables).select(
        "match_id", *_TEAM_COLUMNS, "n_events"
    )


def store_reset_and_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored tables, write them to a new store, and return a per-match load report."""
    store = _create_empty_store(spark)
    reset_store(DataFolder(spark, data_dir).tables, store)
    return merge.build_load_report(store.tables).select(
        "match_id", *_TEAM_COLUMNS, *_COUNT_COLUMNS, "n_links", "total_xg"
    )


def ingest_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing files into an empty store and return a per-match load report."""
    store = _create_empty_store(spark)
    ingest(DataFolder(spark, data_dir).landing, store)
    return merge.build_load_report(store.tables).select(
        "match_id", *_TEAM_COLUMNS, *_SCORE_COLUMNS, *_COUNT_COLUMNS
    )


def ingest_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landing files into a populated store and report whether each match was inserted, replaced or kept."""
    data = DataFolder(spark, data_dir)
    store = _create_populated_store(data)
    existing_matches = store.table("matches").selectExpr(
        "match_id", "true AS was_stored"
    )
    load_statuses = ingest(data.landing, store)
    report = (
        merge.build_load_report(store.tables)
        .join(existing_matches, "match_id", "left")
        .join(load_statuses, "match_id", "left")
    )
    action = "CASE WHEN was_stored IS NULL THEN 'inserted' WHEN status = 'loaded' THEN 'replaced' ELSE 'kept' END"
    return report.selectExpr(
        "match_id",
        f"{action} AS action",
        "match_date",
        "stage",
        *_TEAM_COLUMNS,
        *_SCORE_COLUMNS,
        *_COUNT_COLUMNS,
    )


def ingest_stop_and_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict load until it fails, resume in non-strict mode, and report every listed match after each run."""
    data = DataFolder(spark, data_dir)
    strict_store = _create_populated_store(data)
    not_reached = lit(False)
    try:
        ingest(data.landing, strict_store, strict=True)
    except LoadStopped as error:
        not_reached = is_listed_after(error.verdict)
    resumed_store = MatchStore(spark, strict_store.root)
    load_statuses = ingest(data.landing, resumed_store)

    outcome = expr(
        "CASE status WHEN 'loaded' THEN 'committed' WHEN 'skipped' THEN 'skipped' ELSE 'failed' END"
    )
    report = load_statuses.select(
        "match_id",
        when(not_reached, "not_reached").otherwise(outcome).alias("first_run"),
    )
    for column_name, store in (
        ("events_after_stop", strict_store),
        ("events_after_resume", resumed_store),
    ):
        event_counts = merge.build_load_report(store.tables).selectExpr(
            "match_id", f"n_events AS {column_name}"
        )
        report = report.join(event_counts, "match_id", "left")
    return report


def ingest_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only matches with no quality check regressions, and report each decision with the resulting store state."""
    data = DataFolder(spark, data_dir)
    store = _create_populated_store(data)
    decisions = release_batch(data.landing, store)
    return decisions.join(
        merge.build_load_report(store.tables).select(
            "match_id", *_SCORE_COLUMNS, *_COUNT_COLUMNS
        ),
        "match_id",
        "left",
    )


def load_xg_coverage(
    spark: SparkSession, data_dir: str, xg_keys: Sequence[str] = ("xg", "provider_xg")
) -> DataFrame:
    """Ingest the same files once per xG key, and report the shots missing xG per match after each run."""
    landing = DataFolder(spark, data_dir).landing
    store = _create_empty_store(spark)
    reports = []
    with parsed_once(landing, xg_keys[0]) as parsed:
        for run_no, xg_key in enumerate(xg_keys, start=1):
            ingest(landing, store, xg_key=xg_key, parsed=parsed)
            coverage = merge.xg_coverage(store.table("matches"), store.table("events"))
            reports.append(coverage.select(lit(run_no).alias("run_no"), "*"))
    return union_all(reports)


def upsert_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches table after upserting the incoming batch."""
    data = DataFolder(spark, data_dir)
    with temporary_stages(spark):
        batch = assess_batch(data.landing, data.events)
        merged = merge.upsert_matches(
            data.matches, batch.accepted(batch.records.listings)
        )
        return write_new_table(merged, new_scratch_path(spark, "matches"))


def replace_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns of the events table after replacing the events of each loaded match."""
    data = DataFolder(spark, data_dir)
    with temporary_stages(spark):
        batch = assess_batch(data.landing, data.events, EVENTS.columns)
        merged = merge.replace_match_rows(
            data.events, batch.records.events.where("is_record"), batch.loaded_ids
        )
        written_events = cast_to_double(
            write_new_table(merged, new_scratch_path(spark, "events")),
            "x",
            "y",
            "shot_xg",
        )
    id_columns = ("event_id", "match_id", "idx", "period_no", "ts_ms")
    return written_events.select(
        *id_columns, "event_type", "team_id", "player_id", "x", "y", "shot_xg", "origin"
    )


def replace_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineups table after replacing the lineups of each loaded match."""
    data = DataFolder(spark, data_dir)
    with temporary_stages(spark):
        batch = assess_batch(data.landing, data.events)
        merged = merge.replace_match_rows(
            data.lineups, batch.records.players.where("is_record"), batch.loaded_ids
        )
        return write_new_table(merged, new_scratch_path(spark, "lineups"))


def delete_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the withdrawn matches from the store and report the remaining data per match."""
    data = DataFolder(spark, data_dir)
    return withdraw_matches(
        data.read("withdrawn_matches"), _create_populated_store(data)
    )


def promote_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events with the four payload fields used in analyses as typed columns, and return those columns."""
    promoted = write_new_table(
        with_payload_fields(DataFolder(spark, data_dir).events),
        new_scratch_path(spark, "events"),
    )
    return promoted.select("event_id", "match_id", "idx", *PROMOTED_COLUMNS)


def raw_files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing files into a new store, publish all reports, and return the summary metrics."""
    output = PublishedTables(spark, new_scratch_path(spark, "reports"))
    return end_to_end.raw_files_to_reports(
        DataFolder(spark, data_dir).landing, _create_empty_store(spark), output
    )
