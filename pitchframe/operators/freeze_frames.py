"""Shot features from the freeze frame, which records opponent positions at the time of the shot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    size,
    struct,
    transform,
    try_variant_get,
)

from pitchframe.functions import values
from pitchframe.functions.payload import with_payload
from pitchframe.functions.pitch import blocks_goal
from pitchframe.vocabulary import GOAL_CENTRE_Y

FRAME_FEATURES = ("has_frame", "blockers", "keeper_offset")

_FRAME_SCHEMA = "array<struct<location: array<string>, position: struct<name: string>, teammate: string>>"

# Enough scale for any source coordinate, with precision low enough that products of two coordinates stay exact.
_DECIMAL_TYPE = "decimal(28,20)"


def _parse_player(entry: Column) -> Column:
    x, y = (
        values.parse_decimal(get(entry["location"], axis), _DECIMAL_TYPE).value
        for axis in (0, 1)
    )
    return struct(
        x.alias("x"),
        y.alias("y"),
        entry["position"]["name"].eqNullSafe("Goalkeeper").alias("is_keeper"),
    )


def with_frame_features(events: DataFrame) -> DataFrame:
    """Add has_frame, the number of outfield opponents blocking the goal, and the first keeper's offset from centre."""
    entries = try_variant_get("payload.shot", "$.freeze_frame", _FRAME_SCHEMA)
    opponents = transform(
        F.filter(entries, lambda entry: entry["teammate"] == "false"), _parse_player
    )
    valid_opponents = F.filter(
        opponents, lambda player: player["x"].isNotNull() & player["y"].isNotNull()
    )
    with_opponents = with_payload(events, "shot").withColumn(
        "opponents", coalesce(valid_opponents, array())
    )

    x, y = col("x"), col("y")
    blockers = F.filter(
        "opponents",
        lambda player: ~player["is_keeper"]
        & blocks_goal(x, y, player["x"], player["y"]),
    )
    keeper = get(F.filter("opponents", lambda player: player["is_keeper"]), 0)
    features = {
        "has_frame": size("opponents") > 0,
        "blockers": size(blockers),
        "keeper_offset": coalesce(
            F.abs(keeper["y"] - GOAL_CENTRE_Y).cast("double"), lit(0.0)
        ),
    }
    return with_opponents.withColumns(features).drop("payload", "opponents")
