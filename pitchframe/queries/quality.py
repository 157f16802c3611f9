"""Data quality queries over the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from pitchframe.operators import audit, checks, defects, entities, scorecards, timing
from pitchframe.operators.verdicts import assess_batch
from pitchframe.plans.quality import check_batch, publish_validated, refresh_scorecard
from pitchframe.plans.views import export_query, register_check_views
from pitchframe.schema import TYPED_EVENT_COLUMNS
from pitchframe.sources.data_folder import DataFolder
from pitchframe.sources.published import PublishedTables
from pitchframe.sources.store import MatchStore
from pitchframe.workspace import (
    checkpoint,
    run_concurrently,
    new_scratch_path,
    temporary_stages,
    write_new_table,
)

FAILURES_WITH_MATCHES = """
WITH failures (check_name, match_id, idx, clock_minute, player_id, event_type) AS (
    SELECT '1 goal_mismatch', match_id, NULL, NULL, NULL, NULL FROM qa_goal_mismatch
    UNION ALL
    SELECT '2 events_after_red_card', match_id, idx, clock_minute, player_id, event_type FROM qa_events_after_red_card
    UNION ALL
    SELECT '3 events_outside_sub_window', match_id, NULL, clock_minute, player_id, event_type
    FROM qa_events_outside_sub_window
    UNION ALL
    SELECT '4 bad_pass_recipient', match_id, idx, clock_minute, player_id, NULL FROM qa_bad_pass_recipient
    UNION ALL
    SELECT '5 location_out_of_bounds', match_id, idx, clock_minute, NULL, event_type FROM qa_location_out_of_bounds
    UNION ALL
    SELECT '6 broken_related_events', match_id, idx, NULL, NULL, event_type FROM qa_broken_related_events
    UNION ALL
    SELECT '7 time_goes_backwards', match_id, idx, NULL, NULL, event_type FROM qa_time_goes_backwards
    UNION ALL
    SELECT '8 incomplete_shots', match_id, idx, clock_minute, player_id, NULL FROM qa_incomplete_shots
)
SELECT check_name, match_id, match_date, home_team, away_team, idx, clock_minute, player_id, event_type
FROM failures LEFT JOIN store_matches USING (match_id)
"""


def goal_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches whose official score differs from the goals in their events."""
    data = DataFolder(spark, data_dir)
    return checks.goal_mismatch(data.matches, data.events)


def events_after_red_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events by players who had already been sent off."""
    return checks.events_after_red_card(DataFolder(spark, data_dir).events)


def events_outside_sub_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events by players who were on the bench at the time."""
    return checks.events_outside_sub_window(DataFolder(spark, data_dir).events)


def bad_pass_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passes whose recipient is not in the passer's lineup."""
    data = DataFolder(spark, data_dir)
    return checks.bad_pass_recipient(data.events, data.lineups)


def location_out_of_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a coordinate outside the pitch bounds."""
    return checks.location_out_of_bounds(DataFolder(spark, data_dir).events)


def broken_related_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return references to related events that are missing or belong to another match."""
    return checks.broken_related_events(DataFolder(spark, data_dir).events)


def time_goes_backwards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose timestamp goes backwards by more than one second."""
    return checks.time_goes_backwards(DataFolder(spark, data_dir).events)


def incomplete_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shots missing an xG value, a location or an outcome."""
    return checks.incomplete_shots(DataFolder(spark, data_dir).events)


def qa_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures per check, and register the checks and the summary as `qa_*` views."""
    return register_check_views(DataFolder(spark, data_dir).tables)


def qa_match_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the matches that pass all checks to a validated store, and return failures per match and check."""
    return publish_validated(
        DataFolder(spark, data_dir).tables,
        MatchStore(spark, new_scratch_path(spark, "validated")),
    )


def qa_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the scorecard, refresh it for the loaded matches only, and return it with each match's previous result."""
    data = DataFolder(spark, data_dir)
    scorecard_tables = PublishedTables(spark, new_scratch_path(spark, "scorecard"))
    with temporary_stages(spark):
        previous_results, batch = run_concurrently(
            spark,
            lambda: refresh_scorecard(data.tables, scorecard_tables).selectExpr(
                "match_id", "passed AS passed_before"
            ),
            lambda: assess_batch(data.landing, data.events, TYPED_EVENT_COLUMNS),
        )
        scorecard = refresh_scorecard(batch.incoming(data.matches), scorecard_tables)
        rechecked_matches = checkpoint(
            batch.loaded_ids.selectExpr("match_id", "true AS rechecked")
        )
    return (
        scorecard.join(previous_results, "match_id", "left")
        .join(rechecked_matches, "match_id", "left")
        .fillna(False, ["rechecked"])
    )


def sql_result_export(
    spark: SparkSession, data_dir: str, statement: str = FAILURES_WITH_MATCHES
) -> DataFrame:
    """Export the full result of a SQL query over the tables and views (default: all failures with match details)."""
    output = PublishedTables(spark, new_scratch_path(spark, "export"))
    return export_query(DataFolder(spark, data_dir).tables, statement, output)


def qa_season_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts and rates per season and check."""
    return scorecards.compute_season_failure_rates(DataFolder(spark, data_dir).tables)


def qa_batch_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per check, the failures that loading the incoming batch would introduce and resolve."""
    data = DataFolder(spark, data_dir)
    return check_batch(
        data.landing,
        data.tables,
        PublishedTables(spark, new_scratch_path(spark, "regression")),
    ).summary


def provider_defect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each failure pattern as systematic, noise or a load error, with supporting evidence."""
    return defects.provider_defect_report(DataFolder(spark, data_dir).tables)


def raw_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored values that differ from the event's raw payload."""
    return audit.raw_payload_audit(DataFolder(spark, data_dir).events)


def raw_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose stored timestamp differs from the one in the raw payload."""
    return audit.raw_time_audit(DataFolder(spark, data_dir).events)


def clock_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose match clock is inconsistent with their period and timestamp."""
    return timing.clock_consistency(DataFolder(spark, data_dir).events)


def repair_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all events with original and corrected timestamps, and return those that needed correction."""
    with temporary_stages(spark):
        repaired = timing.repair_timestamps(DataFolder(spark, data_dir).events)
        corrected = write_new_table(
            repaired, new_scratch_path(spark, "repaired-events")
        ).where("reason IS NOT NULL")
    return corrected.select(
        "match_id",
        "idx",
        "period_no",
        "ts_ms",
        "lower_ms",
        "upper_ms",
        "corrected_ms",
        "reason",
    )


def time_reset_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often timestamps go backwards per season, event type and player."""
    data = DataFolder(spark, data_dir)
    return timing.time_reset_patterns(data.matches, data.events)


def time_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the `time_goes_backwards` check at six tolerance thresholds."""
    return timing.time_tolerance_sweep(DataFolder(spark, data_dir).events)


def approx_event_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the time between consecutive events, per event type."""
    return timing.event_gap_quantiles(DataFolder(spark, data_dir).events)


def name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teams and players whose names and IDs do not map one-to-one."""
    data = DataFolder(spark, data_dir)
    return entities.name_conflicts(data.matches, data.lineups)


def approx_event_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of players and possessions, per competition and overall."""
    data = DataFolder(spark, data_dir)
    return entities.event_coverage(data.matches, data.events)
