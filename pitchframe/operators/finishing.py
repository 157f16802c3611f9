"""Finishing metrics: actual goals versus the provider's xG, by player and by competition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr

from pitchframe.functions.frames import cast_to_double, pad_missing_labels
from pitchframe.functions.numbers import clip, total
from pitchframe.operators.shots import shot_count_aggregates
from pitchframe.schema import SEASON

# With fewer shots than this, a player's goals above xG are mostly sampling noise.
MIN_SHOTS = 5


def _provider_xg_aggregates(difference_column: str) -> list[Column]:
    expected_goals = total("provider_xg")
    return [
        expected_goals.alias("provider_xg"),
        (count_if("goal") - expected_goals).alias(difference_column),
    ]


def player_finishing(scored_shots: DataFrame) -> DataFrame:
    """Aggregate shots, goals, both models' xG and goals above provider xG by player name. Same-name players merge."""
    player_totals = scored_shots.groupBy("player_name").agg(
        *shot_count_aggregates(),
        F.sum("own_xg").alias("own_xg"),
        *_provider_xg_aggregates("goals_minus_xg"),
    )
    return cast_to_double(player_totals, "provider_xg", "goals_minus_xg")


def top_finishers(
    shots: DataFrame, top_n: int = 8, min_shots: int = MIN_SHOTS
) -> DataFrame:
    """Return the `top_n` player names by goals above provider xG, among those with at least `min_shots` shots.

    Ties are broken by name. Total own_xg is included if the input has that column.
    """
    own_xg_aggregates = (
        [F.sum("own_xg").alias("own_xg")] if "own_xg" in shots.columns else []
    )
    player_totals = shots.groupBy("player_name").agg(
        *shot_count_aggregates(),
        *own_xg_aggregates,
        *_provider_xg_aggregates("goals_minus_xg"),
    )
    top_players = (
        player_totals.where(col("shots") >= min_shots)
        .orderBy(desc("goals_minus_xg"), "player_name")
        .limit(top_n)
    )
    sorted_players_expr = f"sort_array(collect_list(struct(-goals_minus_xg AS shortfall, {', '.join(player_totals.columns)})))"
    ranked = top_players.selectExpr(
        f"posexplode({sorted_players_expr}) AS (position, player)"
    )
    leaderboard = ranked.selectExpr("position + 1 AS place", "player.*").drop(
        "shortfall"
    )
    return cast_to_double(leaderboard, "provider_xg", "goals_minus_xg")


def finishing_significance(shots: DataFrame, min_shots: int = MIN_SHOTS) -> DataFrame:
    """Compute the z-score of each player's goals above xG, treating shots as independent Bernoulli trials."""
    player_totals = (
        shots.withColumn("p", clip(col("provider_xg"), 0, 1))
        .groupBy("player_id")
        .agg(
            *shot_count_aggregates(),
            expr("sum(p) AS expected_goals"),
            expr("sqrt(sum(p * (1 - p))) AS spread"),
        )
        .where(col("shots") >= min_shots)
    )
    with_z_score = player_totals.withColumn(
        "z_score", expr("try_divide(goals - expected_goals, spread)")
    )
    return cast_to_double(with_z_score, "expected_goals")


def goals_above_xg_by_match(shots: DataFrame, matches: DataFrame) -> DataFrame:
    """Return season, shots, goals, provider_xg and `difference` (goals minus xG) for each known match with a shot."""
    per_match = shots.groupBy("match_id").agg(
        *shot_count_aggregates(), *_provider_xg_aggregates("difference")
    )
    return per_match.join(matches.select("match_id", *SEASON), "match_id")


def goals_above_xg(shots: DataFrame, matches: DataFrame) -> DataFrame:
    """Compare goals with provider xG per season, per competition and overall. The overall row is always returned."""
    measures = ("shots", "goals", "provider_xg", "difference")
    scopes_expr = """stack(3,
        'season', competition_id, season_id, 'competition', competition_id, NULL, 'all', NULL, NULL
    ) AS (scope, competition_id, season_id)"""
    stacked = goals_above_xg_by_match(shots, matches).selectExpr(scopes_expr, *measures)
    totals = (
        pad_missing_labels(stacked, "scope", ["all"])
        .groupBy("scope", *SEASON)
        .agg(*(total(name).alias(name) for name in measures))
    )
    return cast_to_double(totals, "provider_xg", "difference")
