"""Team season reports combining results, pressing and expected goals (xG)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, when

from pitchframe.functions.frames import cast_to_double
from pitchframe.functions.numbers import correlation, count_ratio, rounded_count_ratio
from pitchframe.operators.pressing import (
    COUNT_COLUMNS,
    SIDE_COUNTS,
    count_pressing_events,
    count_pressing_by_side,
    ppda_count_aggregates,
)
from pitchframe.operators.shots import shot_features
from pitchframe.operators.sides import team_matches, with_team_totals
from pitchframe.schema import SEASON, Tables

_SHOOTING_TOTALS = {
    "shots_for": ("shots", "team_id"),
    "shots_against": ("shots", "opp_id"),
    "xg_for": ("xg", "team_id"),
    "xg_against": ("xg", "opp_id"),
}
_RESULT_COLUMNS = ("points", "goals_for", "goals_against")


def team_season_report(tables: Tables) -> DataFrame:
    """Aggregate matches, points, goals, PPDA, and non-penalty shots and xG (for and against) by team and season."""
    shot_totals = (
        shot_features(tables.events, tables.lineups)
        .groupBy("match_id", "team_id")
        .agg(count("*").alias("shots"), F.sum("provider_xg").alias("xg"))
    )
    per_team = count_pressing_events(tables.events).unionByName(
        shot_totals, allowMissingColumns=True
    )
    sides = with_team_totals(
        team_matches(tables.matches).drop("team", "match_date"),
        per_team,
        SIDE_COUNTS | _SHOOTING_TOTALS,
    )
    totals = sides.groupBy(*SEASON, "team_id").agg(
        count("*").alias("matches"),
        *(
            F.sum(name).alias(name)
            for name in (*_RESULT_COLUMNS, *COUNT_COLUMNS, *_SHOOTING_TOTALS)
        )
    )
    ppda = rounded_count_ratio(*COUNT_COLUMNS).alias("ppda")
    return cast_to_double(
        totals.select(
            *SEASON, "team_id", "matches", *_RESULT_COLUMNS, ppda, *_SHOOTING_TOTALS
        ),
        "xg_for",
        "xg_against",
    )


def ppda_versus_results(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the correlation between teams' season PPDA and points per match for each competition.

    A value near zero suggests that pressing reflects playing style rather than team quality. At least three
    observations are required, since two points always fit a line exactly.
    """
    team_seasons = (
        count_pressing_by_side(matches, events, *SEASON, "points")
        .groupBy(*SEASON, "team_id")
        .agg(avg("points").alias("points"), *ppda_count_aggregates())
    )
    observations = team_seasons.withColumn("ppda", count_ratio(*COUNT_COLUMNS)).where(
        "ppda IS NOT NULL"
    )
    return observations.groupBy("competition_id").agg(
        count("*").alias("team_seasons"),
        avg("ppda").alias("mean_ppda"),
        avg("points").alias("mean_points"),
        when(count("*") > 2, correlation("ppda", "points")).alias("correlation"),
    )
