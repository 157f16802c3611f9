"""Unpivot matches to one row per team and join per-team totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

_UNPIVOT_SIDES_EXPR = """stack(2,
    'home', home_team_id, home_team, away_team_id, home_score, away_score,
    'away', away_team_id, away_team, home_team_id, away_score, home_score
) AS (side, team_id, team, opp_id, goals_for, goals_against)"""


def team_matches(matches: DataFrame) -> DataFrame:
    """Unpivot each match into a home row and an away row, with the points each team earned."""
    sides = matches.selectExpr(
        "match_id", "competition_id", "season_id", "match_date", _UNPIVOT_SIDES_EXPR
    )
    points = "CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END"
    return sides.withColumn("points", expr(points))


def team_games(matches: DataFrame) -> DataFrame:
    """Count matches per team name, including matches with no events."""
    return team_matches(matches).groupBy("team").agg(count("*").alias("matches"))


def with_team_totals(
    df: DataFrame,
    per_team: DataFrame,
    totals: dict[str, tuple[str, str]],
    group_cols: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Add totals from `per_team` (events aggregated by match_id and team_id) to each match or side in `df`.

    `totals` maps each output column to a measure in `per_team` and the column of `df` that identifies the team.
    Teams with no events get 0. All totals share a single join on match_id, so events are aggregated only once.
    If `per_team` has additional grouping columns, pass them as `group_cols` to group the result by them too.
    Use `how="inner"` to drop matches with no events.
    """
    joined = df.join(
        per_team.withColumnRenamed("team_id", "acting_team_id"), "match_id", how
    )
    sum_exprs = (
        expr(
            f"coalesce(sum(IF(acting_team_id = {team_col}, {measure}, NULL)), 0) AS {name}"
        )
        for name, (measure, team_col) in totals.items()
    )
    return joined.groupBy(*df.columns, *group_cols).agg(*sum_exprs)
