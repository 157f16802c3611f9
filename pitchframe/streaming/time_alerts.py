"""Alerts for backward timestamp jumps in events that may arrive out of order.

A late event may fall between any two others, so every timestamp is kept in state. The state is split into blocks of
consecutive idx values, which bounds the size of each entry regardless of match length. When a block changes, its
alerts are recomputed, along with the alerts at all block boundaries in its period.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag
from pyspark.sql.streaming import StreamingQuery

from pitchframe.operators.timeline import BLOCK_SIZE, PERIOD_KEY, TOLERANCE_MS
from pitchframe.sources.published import Changes, PublishedTables, Replace
from pitchframe.streaming.sink import publish_stream
from pitchframe.workspace import checkpoint

_BLOCK_KEY = (*PERIOD_KEY, "block")

# Sentinel block number for a period's block-boundary alerts. No 32-bit idx maps to it.
_BOUNDARY_BLOCK = 2**32


def backward_time_alerts(
    events: DataFrame,
    root: str,
    every: str | None = None,
    tolerance_ms: int = TOLERANCE_MS,
    block_size: int = BLOCK_SIZE,
) -> StreamingQuery:
    """Update `alerts` with events whose timestamp is more than `tolerance_ms` earlier than the previous event's."""
    timelines = events.groupBy(
        *PERIOD_KEY, expr(f"idx DIV {block_size:d} AS block")
    ).agg(expr("sort_array(collect_list(struct(idx, ts_ms))) AS times"))
    event_pairs_expr = "transform(times, (event, i) -> struct(event AS event, get(times, i - 1) AS previous))"
    blocks = timelines.selectExpr(
        *_BLOCK_KEY,
        "times[0] AS head",
        "element_at(times, -1) AS tail",
        f"filter({event_pairs_expr}, step -> step.previous.ts_ms - step.event.ts_ms > {tolerance_ms:d}) AS jumps",
    )

    def build_changes(batch: DataFrame, tables: PublishedTables) -> Changes:
        updated_blocks = checkpoint(batch)
        block_ends = updated_blocks.drop("jumps")
        if "block_ends" in tables:
            existing_ends = tables.read("block_ends").join(
                updated_blocks, list(PERIOD_KEY), "left_semi"
            )
            block_ends = existing_ends.join(
                updated_blocks, list(_BLOCK_KEY), "left_anti"
            ).unionByName(block_ends)
        previous_tail = lag("tail").over(
            Window.partitionBy(*PERIOD_KEY).orderBy("block")
        )
        boundaries = block_ends.withColumn("previous", previous_tail).selectExpr(
            *PERIOD_KEY, f"{_BOUNDARY_BLOCK} AS block", "head AS event", "previous"
        )
        jumps = updated_blocks.selectExpr(*_BLOCK_KEY, "inline(jumps)").unionByName(
            boundaries.where(f"previous.ts_ms - event.ts_ms > {tolerance_ms:d}")
        )
        alerts = jumps.selectExpr(
            *_BLOCK_KEY,
            "event.*",
            "previous.idx AS prev_idx",
            "previous.ts_ms AS prev_ts_ms",
        )
        return {
            "block_ends": Replace(updated_blocks.drop("jumps"), _BLOCK_KEY),
            "revised_blocks": updated_blocks.selectExpr(
                *PERIOD_KEY, f"explode(array(block, {_BOUNDARY_BLOCK})) AS block"
            ).distinct(),
            "alerts": Replace(alerts, _BLOCK_KEY, keys_from="revised_blocks"),
        }

    return publish_stream(blocks, root, build_changes, every)
