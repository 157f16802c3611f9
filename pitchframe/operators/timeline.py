"""Lag and lead operations on events. Events are ordered by idx within a match and period, never by timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lag, lead

from pitchframe.operators.skew import with_bounded_window_columns

PERIOD_KEY = ("match_id", "period_no")

# Simultaneous events are often recorded a fraction of a second out of order, so only flag larger backward jumps.
TOLERANCE_MS = 1000

# idx is unique within a match, so this caps the rows in each block's window partition regardless of match size.
BLOCK_SIZE = 1024


def with_adjacent_events(
    events: DataFrame,
    previous: dict[str, str],
    following: dict[str, str] | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add lag (`previous`) and lead (`following`) columns within each period, given as {alias: source column}."""

    def build_columns(window):
        lag_cols = {name: lag(source).over(window) for name, source in previous.items()}
        return lag_cols | {
            name: lead(source).over(window)
            for name, source in (following or {}).items()
        }

    block_id = expr(f"idx DIV {block_size}")
    return with_bounded_window_columns(
        events,
        PERIOD_KEY,
        ["idx"],
        block_id,
        build_columns,
        before=1,
        after=1 if following else 0,
    )


def compute_event_gaps(events: DataFrame) -> DataFrame:
    """Add `gap_ms` since the previous event, dropping each period's first event. Negative gaps are backward jumps."""
    lagged = with_adjacent_events(events, {"prev_ts_ms": "ts_ms"})
    return lagged.where("prev_ts_ms IS NOT NULL").withColumn(
        "gap_ms", expr("ts_ms - prev_ts_ms")
    )


def find_backward_jumps(
    events: DataFrame,
    tolerance_ms: int = TOLERANCE_MS,
    following: dict[str, str] | None = None,
) -> DataFrame:
    """Return events timestamped more than `tolerance_ms` earlier than the previous event (`prev_ts_ms`)."""
    lagged = with_adjacent_events(events, {"prev_ts_ms": "ts_ms"}, following)
    return lagged.where(f"prev_ts_ms - ts_ms > {tolerance_ms:d}")
