"""Diagnosis and repair of event times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by, percentile_approx

from pitchframe.operators.timeline import (
    PERIOD_KEY,
    TOLERANCE_MS,
    find_backward_jumps,
    compute_event_gaps,
)
from pitchframe.schema import SEASON
from pitchframe.vocabulary import PERIOD_START_MINUTES
from pitchframe.workspace import stage

# A time that fell back into the period's first second was reset rather than misplaced.
IS_RESET = "ts_ms < 1000"

SWEPT_TOLERANCES_MS = (0, 100, 500, 1000, 5000, 60000)

# Quantiles of gaps are off by at most one rank in this many.
_QUANTILE_ACCURACY = 2000


def clock_consistency(events: DataFrame) -> DataFrame:
    """Events whose match clock is not their period's start plus their time, or whose period is unknown."""
    starts = " ".join(
        f"WHEN {period} THEN {minute}"
        for period, minute in PERIOD_START_MINUTES.items()
    )
    clocked = events.withColumn(
        "clock_ms", expr(f"CASE period_no {starts} END * 60000 + ts_ms")
    )
    expected = clocked.selectExpr(
        "match_id",
        "idx",
        "period_no",
        "ts_ms",
        "clock_minute",
        "clock_second",
        "(clock_ms - pmod(clock_ms, 60000)) DIV 60000 AS expected_minute",
        "pmod(clock_ms, 60000) DIV 1000 AS expected_second",
    )
    return expected.where(
        "NOT (clock_minute <=> expected_minute AND clock_second <=> expected_second)"
    )


def timestamp_corrections(
    events: DataFrame, tolerance_ms: int = TOLERANCE_MS
) -> DataFrame:
    """Bounds, a corrected time and a reason for each event whose time runs backwards.

    The lower bound is the time of the latest earlier event of the period that it links to, else of the previous
    event. The upper bound is the time of the next event. The correction is the lower bound.
    """
    jumps = find_backward_jumps(events, tolerance_ms, following={"upper_ms": "ts_ms"})
    links = jumps.selectExpr(
        *PERIOD_KEY,
        "idx",
        "ts_ms",
        "prev_ts_ms",
        "upper_ms",
        "explode_outer(related_events) AS event_id",
    )
    targets = events.selectExpr(
        *PERIOD_KEY, "event_id", "idx AS linked_idx", "ts_ms AS linked_ts_ms"
    )
    links = stage(links, "backward-jumps")
    anchors = (
        links.join(targets, ["event_id", *PERIOD_KEY])
        .where("linked_idx < idx")
        .unionByName(links, allowMissingColumns=True)
        .groupBy("match_id", "idx", "ts_ms", "prev_ts_ms", "upper_ms")
        .agg(max_by("linked_ts_ms", "linked_idx").alias("linked_ms"))
    )
    fault = f"IF({IS_RESET}, 'time was reset to the start of the period', 'time jumped back')"
    remedy = "IF(linked_ms IS NULL, 'the previous event', 'the linked event')"
    return anchors.selectExpr(
        "match_id",
        "idx",
        "coalesce(linked_ms, prev_ts_ms) AS lower_ms",
        "upper_ms",
        "coalesce(linked_ms, prev_ts_ms) AS corrected_ms",
        f"concat({fault}, '; set to that of ', {remedy}) AS reason",
    )


def repair_timestamps(events: DataFrame, tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """All events with `corrected_ms` beside their untouched ts_ms. Bounds and a reason mark the corrected ones."""
    # Staged, the few corrections have a known size, which spares the wide events a shuffle.
    corrections = stage(timestamp_corrections(events, tolerance_ms), "time-corrections")
    repaired = events.join(corrections, ["match_id", "idx"], "left")
    return repaired.selectExpr(
        *events.columns,
        "lower_ms",
        "upper_ms",
        "coalesce(corrected_ms, ts_ms) AS corrected_ms",
        "reason",
    )


def time_reset_patterns(matches: DataFrame, events: DataFrame) -> DataFrame:
    """How often time runs backwards per season, event type and player, and how often it resets at the whistle."""
    jumps = find_backward_jumps(events, following={"next_type": "event_type"})
    per_match = jumps.groupBy("match_id", "event_type", "player_id").agg(
        expr("count(*) AS failures"),
        expr(f"count_if({IS_RESET}) AS resets"),
        expr(f"count_if({IS_RESET} AND next_type = 'Half End') AS at_whistle"),
    )
    return (
        per_match.join(matches, "match_id")
        .groupBy(*SEASON, "event_type", "player_id")
        .agg(
            F.sum("failures").alias("failures"),
            count("*").alias("matches"),
            F.sum("resets").alias("resets"),
            F.sum("at_whistle").alias("at_whistle"),
        )
    )


def time_tolerance_sweep(
    events: DataFrame, tolerances_ms: Sequence[int] = SWEPT_TOLERANCES_MS
) -> DataFrame:
    """The events and matches that the backward-time check would flag at each tolerance, from one pass."""
    counters = {
        f"over_{number}": tolerance for number, tolerance in enumerate(tolerances_ms)
    }
    per_match = (
        compute_event_gaps(events)
        .groupBy("match_id")
        .agg(
            count("*").alias("gaps"),
            *(
                expr(f"count_if(-gap_ms > {tolerance:d}) AS {name}")
                for name, tolerance in counters.items()
            ),
        )
    )
    rows = ", ".join(
        f"struct({tolerance:d}L, coalesce(sum({name}), 0), count_if({name} > 0), sum({name}) / sum(gaps))"
        for name, tolerance in counters.items()
    )
    return per_match.selectExpr(
        f"inline(array({rows})) AS (tolerance_ms, failures, matches, share)"
    )


def event_gap_quantiles(events: DataFrame) -> DataFrame:
    """Per event type, the time since the previous event: exact counts and extremes, and sketched quantiles."""
    profile = (
        compute_event_gaps(events)
        .groupBy("event_type")
        .agg(
            expr("count(*) AS n_gaps"),
            expr("count_if(gap_ms < 0) AS n_negative"),
            expr("min(gap_ms) AS min_ms"),
            expr("max(gap_ms) AS max_ms"),
            percentile_approx("gap_ms", [0.01, 0.5, 0.99], _QUANTILE_ACCURACY).alias(
                "q"
            ),
        )
    )
    return profile.selectExpr(
        "* EXCEPT (q)", "q[0] AS p01_ms", "q[1] AS p50_ms", "q[2] AS p99_ms"
    )
