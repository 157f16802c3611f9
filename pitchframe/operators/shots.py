"""Shot selection, feature engineering and exclusion counts for expected goals (xG) modelling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, unix_date

from pitchframe.functions.payload import with_payload_fields
from pitchframe.functions.pitch import goal_angle, goal_distance
from pitchframe.vocabulary import SHOOTOUT_PERIOD

# Model features: two numeric location features and five boolean flags.
FEATURES = (
    "distance",
    "angle",
    "header",
    "free_kick",
    "first_time",
    "under_pressure",
    "counter",
)

# Reasons for excluding a shot from modelling, in order of precedence.
EXCLUSIONS = {
    "shootout": f"period_no >= {SHOOTOUT_PERIOD}",
    "no_shot_type": "shot_type IS NULL",
    "penalty": "shot_type = 'Penalty'",
    "not_in_lineup": "player_name IS NULL",
    "no_outcome": "shot_outcome IS NULL",
    "no_feature": "x IS NULL OR y IS NULL OR shot_body_part IS NULL OR play_pattern IS NULL OR under_pressure IS NULL",
    "no_provider_xg": "shot_xg IS NULL",
}


def _apply_exclusions(shots: DataFrame, *reasons: str) -> DataFrame:
    return shots.where(
        " AND ".join(f"NOT ({EXCLUSIONS[reason]})" for reason in reasons)
    )


def select_shot_events(events: DataFrame) -> DataFrame:
    """Filter to shot events, extract shot_first_time (the only payload field the features need) and drop raw_json."""
    return with_payload_fields(
        events.where("event_type = 'Shot'"), "shot_first_time"
    ).drop("raw_json")


def _derive_shot_features(events: DataFrame) -> DataFrame:
    x, y = col("x"), col("y")
    shots = select_shot_events(events).withColumns(
        {"distance": goal_distance(x, y), "angle": goal_angle(x, y)}
    )
    return shots.selectExpr(
        "*",
        "shot_body_part = 'Head' AS header",
        "shot_type = 'Free Kick' AS free_kick",
        "shot_first_time IS TRUE AS first_time",
        "play_pattern = 'From Counter' AS counter",
        "shot_outcome = 'Goal' AS goal",
        "shot_xg AS provider_xg",
    )


def shots_with_shooters(events: DataFrame, lineups: DataFrame) -> DataFrame:
    """Return all shots with their features and player_name, which is null if the shooter is not in the lineups."""
    shooters = lineups.select("match_id", "player_id", "player_name")
    return _derive_shot_features(events).join(
        shooters, ["match_id", "player_id"], "left"
    )


def select_modelling_shots(shots: DataFrame, *extra_cols: str) -> DataFrame:
    """Apply all exclusions to `shots_with_shooters` output, keeping the label, features and `extra_cols`.

    provider_xg stays a decimal so that sums are exact regardless of aggregation order.
    """
    return _apply_exclusions(shots, *EXCLUSIONS).select(
        "match_id",
        "idx",
        "team_id",
        "player_id",
        "player_name",
        "x",
        "y",
        "provider_xg",
        "goal",
        *FEATURES,
        *extra_cols,
    )


def shot_features(events: DataFrame, lineups: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the feature table for xG modelling."""
    return select_modelling_shots(shots_with_shooters(events, lineups), *extra_cols)


def select_scorable_shots(events: DataFrame) -> DataFrame:
    """Return non-penalty shots with complete features. Model scoring needs no lineup, outcome or provider xG."""
    return _apply_exclusions(
        _derive_shot_features(events),
        "shootout",
        "no_shot_type",
        "penalty",
        "no_feature",
    )


def shot_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count shots and goals."""
    return [expr("count(goal) AS shots"), expr("count_if(goal) AS goals")]


def count_shot_exclusions(all_shots: DataFrame) -> DataFrame:
    """Count shots and goals in `shots_with_shooters` output by first exclusion reason (or `used`), including zeros."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in EXCLUSIONS.items()
    )
    shots = all_shots.selectExpr(
        f"CASE {when_clauses} ELSE 'used' END AS reason", "goal"
    )
    struct_exprs = ", ".join(
        f"struct('{reason}', count_if(reason = '{reason}'), count_if(reason = '{reason}' AND goal))"
        for reason in (*EXCLUSIONS, "used")
    )
    return shots.selectExpr(f"inline(array({struct_exprs})) AS (reason, shots, goals)")


def split_by_date(shots: DataFrame, matches: DataFrame) -> DataFrame:
    """Flag shots on or before the lower median match date as `is_training`. Shots from unknown matches are dropped."""
    # The aggregation buffer holds one counter per distinct date, regardless of the number of matches.
    median = matches.selectExpr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_date(match_date))"
    ).first()[0]
    match_splits = matches.select(
        "match_id", (unix_date("match_date") <= lit(median)).alias("is_training")
    )
    return shots.join(match_splits, "match_id")
