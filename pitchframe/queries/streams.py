"""Queries that run a streaming job over all available input and return its output table.

Pass the `root` of a previous run to resume that job and process only newly added files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitchframe.functions.frames import cast_to_double
from pitchframe.operators.shots import shot_features
from pitchframe.operators.xg import fit_xg
from pitchframe.sources.data_folder import DataFolder
from pitchframe.sources.published import PublishedTables
from pitchframe.streaming import deliveries, feed, running_totals, time_alerts
from pitchframe.workspace import new_scratch_path


def _run_available_now(
    root: str | None, job: Callable[..., StreamingQuery], stream: DataFrame, *job_args
) -> PublishedTables:
    root = root or new_scratch_path(stream.sparkSession, job.__name__)
    job(stream, *job_args, root).awaitTermination()
    return PublishedTables(stream.sparkSession, root)


def stream_ingest_events(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Summarize each match's latest valid delivery and the events ingested from it."""
    event_files = DataFolder(spark, data_dir).stream("event_files")
    return deliveries.summarize_ingested_matches(
        _run_available_now(root, deliveries.ingest_events, event_files)
    )


def stream_upsert_matches(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the stream of season files into the matches table and return the result."""
    match_files = DataFolder(spark, data_dir).stream("match_files")
    return (
        _run_available_now(root, deliveries.upsert_matches, match_files)
        .read("matches")
        .drop("first_listed", "last_listed")
    )


def stream_delivery_checks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the event-only quality checks on each delivery and report the failures."""
    event_files = DataFolder(spark, data_dir).stream("event_files")
    return _run_available_now(root, deliveries.delivery_checks, event_files).read(
        "deliveries"
    )


def stream_match_readiness(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Report which matches have both event and lineup files, and which are still missing one."""
    data = DataFolder(spark, data_dir)
    file_streams = data.stream("event_files"), data.stream("lineup_files")
    return _run_available_now(root, feed.match_readiness, *file_streams).read(
        "readiness"
    )


def stream_daily_deliveries(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return volume and health metrics for the event feed per landing date."""
    return _run_available_now(
        root, feed.daily_deliveries, DataFolder(spark, data_dir).stream("event_files")
    ).read("days")


def stream_goal_reconciliation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reconcile each match's running score with the official result."""
    data = DataFolder(spark, data_dir)
    events = data.stream("stored_events")
    return _run_available_now(
        root, running_totals.goal_reconciliation, events, data.matches
    ).read("scores")


def stream_team_ppda(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each team's running pressing counts and PPDA."""
    data = DataFolder(spark, data_dir)
    return _run_available_now(
        root, running_totals.team_ppda, data.stream("stored_events"), data.matches
    ).read("teams")


def stream_xg_scoring(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return running shot, goal and xG totals per team and match, using a model trained on the stored shots."""
    data = DataFolder(spark, data_dir)

    def train_model():
        return fit_xg(shot_features(data.events, data.lineups))

    tables = _run_available_now(
        root,
        running_totals.xg_scoring,
        data.stream("stored_events"),
        data.lineups,
        train_model,
    )
    return cast_to_double(tables.read("totals"), "provider_xg", "own_xg")


def stream_time_goes_backwards(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the out-of-order timestamp alerts that remain open after all events are processed."""
    events = DataFolder(spark, data_dir).stream("stored_events")
    return (
        _run_available_now(root, time_alerts.backward_time_alerts, events)
        .read("alerts")
        .drop("block")
    )
