"""Identify passages of play by transitively following links between related events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from pitchframe.functions.numbers import total
from pitchframe.operators.graph import BLOCK_SIZE, connected_components, trace_origins


def event_links(events: DataFrame, *extra_join_keys: str) -> DataFrame:
    """Return links between different events of a match that have equal, non-null values in `extra_join_keys`.

    Regardless of direction, each link is normalised by idx to (match_id, earlier, later), with `earlier_is_pass`.
    """
    join_keys = ["match_id", *extra_join_keys]
    sources = events.selectExpr(
        *join_keys,
        "idx",
        "event_type = 'Pass' AS is_pass",
        "explode(related_events) AS event_id"
    )
    targets = events.selectExpr(
        *join_keys,
        "event_id",
        "idx AS target_idx",
        "event_type = 'Pass' AS target_is_pass"
    )
    resolved = sources.join(targets, ["event_id", *join_keys]).where(
        "idx <> target_idx"
    )
    return resolved.selectExpr(
        "match_id",
        "least(idx, target_idx) AS earlier",
        "greatest(idx, target_idx) AS later",
        "IF(idx < target_idx, is_pass, target_is_pass) AS earlier_is_pass",
    )


def related_event_groups(events: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return the idx range, size, passes, shots and xG of each connected component of two or more linked events."""
    component_events = connected_components(event_links(events), block_size).join(
        events, ["match_id", "idx"]
    )
    return component_events.groupBy("match_id", col("root").alias("first_idx")).agg(
        expr("max(idx) AS last_idx"),
        expr("count(*) AS n_events"),
        expr("count_if(event_type = 'Pass') AS n_passes"),
        expr("count_if(event_type = 'Shot') AS n_shots"),
        total("shot_xg").cast("double").alias("total_xg"),
    )


def shot_buildup_chains(events: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Trace each shot back to the first event of its build-up, with the hop count, pass count and duration.

    An event's parent is the latest earlier event of the same team and period that is linked to it.
    """
    parents = (
        event_links(events, "period_no", "team_id")
        .groupBy("match_id", col("later").alias("idx"))
        .agg(
            expr("max(earlier) AS parent"),
            expr("int(max_by(earlier_is_pass, earlier)) AS weight"),
        )
    )
    shots = events.where("event_type = 'Shot'").select("match_id", "idx", "ts_ms")
    shot_paths = shots.join(
        trace_origins(parents, block_size), ["match_id", "idx"], "left"
    )
    origins = events.selectExpr(
        "match_id",
        "idx AS origin_idx",
        "event_type AS origin_type",
        "ts_ms AS origin_ms",
    )
    chains = shot_paths.withColumn("origin_idx", coalesce("origin", "idx")).join(
        origins, ["match_id", "origin_idx"]
    )
    return chains.selectExpr(
        "match_id",
        "idx",
        "origin_idx",
        "origin_type",
        "coalesce(hops, 0) AS hops",
        "coalesce(weight, 0) AS n_passes",
        "ts_ms - origin_ms AS duration_ms",
    )
