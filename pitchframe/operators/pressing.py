"""Pressing intensity as PPDA: opponent passes allowed per defensive action. Lower means more intense pressing.

Both counts use the same pressing zone, the 60% of the pitch nearest the opponent's goal. Every team's
coordinates increase towards the goal it attacks, so the zone is x < 72 for the passer and x > 48 for the defender.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, trunc

from pitchframe.functions.numbers import count_ratio, rounded_count_ratio
from pitchframe.functions.payload import with_payload_fields
from pitchframe.operators.sides import team_matches, with_team_totals
from pitchframe.operators.skew import salted_join, with_bounded_window_columns
from pitchframe.schema import SEASON
from pitchframe.vocabulary import DEFENSIVE_ACTIONS, SET_PIECES, SHOOTOUT_PERIOD
from pitchframe.workspace import checkpoint

# The pressing zone boundary, in the passer's and in the defender's coordinates.
PASS_ZONE_END = 72
DEFENCE_ZONE_START = 48

# The event columns required to compute the PPDA counts.
EVENT_COLUMNS = (
    "match_id",
    "team_id",
    "period_no",
    "event_type",
    "x",
    "pass_type",
    "duel_type",
)

COUNT_COLUMNS = ("opp_passes", "def_actions")
SIDE_COUNTS = {
    "opp_passes": ("passes", "opp_id"),
    "def_actions": ("actions", "team_id"),
}


def ppda_count_aggregates() -> list[Column]:
    """Return aggregate expressions that sum opp_passes and def_actions across sides."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def filter_pressing_zone_events(events: DataFrame) -> DataFrame:
    """Filter to passes, duels and defensive actions in the pressing zone, so no other payloads need parsing."""
    event_type, x = col("event_type"), col("x")
    in_pass_zone = (event_type == "Pass") & (x < PASS_ZONE_END)
    in_defence_zone = event_type.isin("Duel", *DEFENSIVE_ACTIONS) & (
        x > DEFENCE_ZONE_START
    )
    candidates = events.where(f"period_no < {SHOOTOUT_PERIOD}").where(
        in_pass_zone | in_defence_zone
    )
    parsed = with_payload_fields(
        candidates, "pass_type", "duel_type", only=event_type.isin("Pass", "Duel")
    )
    return parsed.select(*EVENT_COLUMNS)


def count_pressing_events(
    events: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count open-play `passes` and defensive `actions` in the pressing zone per match and team, in a single scan."""
    event_type = col("event_type")
    in_open_play = col("pass_type").isNull() | ~col("pass_type").isin(*SET_PIECES)
    is_tackle = expr("event_type = 'Duel' AND duel_type = 'Tackle'")
    per_team = filter_pressing_zone_events(events).groupBy(
        "match_id", "team_id", *group_cols
    )
    return per_team.agg(
        count_if((event_type == "Pass") & in_open_play).alias("passes"),
        count_if(event_type.isin(*DEFENSIVE_ACTIONS) | is_tackle).alias("actions"),
    )


def count_pressing_by_side(
    matches: DataFrame, events: DataFrame, *side_columns: str
) -> DataFrame:
    """Return opp_passes and def_actions for both sides of every match, plus `side_columns` from `team_matches`."""
    sides = team_matches(matches).select(
        "match_id", "side", "team_id", "opp_id", *side_columns
    )
    return with_team_totals(sides, count_pressing_events(events), SIDE_COUNTS)


def aggregate_team_totals(sides: DataFrame) -> DataFrame:
    """Sum the per-side counts by team name and add ppda, which is null if either total is 0."""
    totals = sides.groupBy("team").agg(
        count("*").alias("matches"), *ppda_count_aggregates()
    )
    return totals.withColumn("ppda", rounded_count_ratio(*COUNT_COLUMNS))


def opponent_passes(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Return the PPDA numerator, `n`, for each team name that allowed at least one pass."""
    totals = aggregate_team_totals(
        count_pressing_by_side(matches, events.where("event_type = 'Pass'"), "team")
    )
    return totals.selectExpr("team", "opp_passes AS n").where("n > 0")


def defensive_actions(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Return the PPDA denominator, `n`, for each team name with at least one defensive action."""
    totals = aggregate_team_totals(
        count_pressing_by_side(matches, events.where("event_type <> 'Pass'"), "team")
    )
    return totals.selectExpr("team", "def_actions AS n").where("n > 0")


def team_ppda(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Compute PPDA per team name over all matches, in ascending order. Teams with either total at 0 are excluded."""
    return (
        aggregate_team_totals(count_pressing_by_side(matches, events, "team"))
        .where("ppda IS NOT NULL")
        .orderBy("ppda", "team")
    )


def ppda_by_period(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Compute PPDA for both sides in every match period with at least one event, excluding shootouts."""
    played_periods = (
        events.where(f"period_no < {SHOOTOUT_PERIOD}")
        .select("match_id", "period_no")
        .distinct()
    )
    counts = count_pressing_events(events, ["period_no"]).unionByName(
        played_periods, allowMissingColumns=True
    )
    sides = team_matches(matches).select(
        "match_id", "side", "team_id", "opp_id", "team"
    )
    periods = with_team_totals(sides, counts, SIDE_COUNTS, ["period_no"]).where(
        "period_no IS NOT NULL"
    )
    return periods.select(
        "match_id",
        "side",
        "period_no",
        "team",
        *COUNT_COLUMNS,
        rounded_count_ratio(*COUNT_COLUMNS).alias("ppda"),
    )


def ppda_ranking(matches: DataFrame, events: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank teams by PPDA within each season and flag the `top_n` most and least intense. Ties share a rank.

    The window runs over a season's distinct rounded PPDA values rather than over its teams.
    """
    season_totals = (
        count_pressing_by_side(matches, events, *SEASON, "team")
        .groupBy(*SEASON, "team")
        .agg(*ppda_count_aggregates())
    )
    teams = checkpoint(
        season_totals.withColumn("ppda", rounded_count_ratio(*COUNT_COLUMNS)).where(
            "ppda IS NOT NULL"
        )
    )
    season_window = Window.partitionBy(*SEASON)
    value_counts = teams.groupBy(*SEASON, "ppda").agg(count("*").alias("tied"))
    value_counts = value_counts.withColumns(
        {
            "up_to": F.sum("tied").over(season_window.orderBy("ppda")),
            "teams": F.sum("tied").over(season_window),
        }
    )
    return salted_join(teams, value_counts, [*SEASON, "ppda"], ["team"]).selectExpr(
        *teams.columns,
        "up_to - tied + 1 AS ppda_rank",
        "teams",
        f"up_to - tied < {top_n:d} AS most_intense",
        f"teams - up_to < {top_n:d} AS least_intense",
    )


def adjusted_ppda(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each side's match PPDA with a `baseline`: the PPDA that its opponent faced in all other matches.

    A ratio below 1 means more intense pressing than that opponent usually faces.
    """
    sides = checkpoint(count_pressing_by_side(matches, events))
    opponent_totals = sides.groupBy("opp_id").agg(
        *(F.sum(name).alias(f"all_{name}") for name in COUNT_COLUMNS)
    )
    match_window = Window.partitionBy("match_id", "opp_id")
    baseline_counts = {
        f"other_{name}": col(f"all_{name}") - F.sum(name).over(match_window)
        for name in COUNT_COLUMNS
    }
    joined = salted_join(sides, opponent_totals, ["opp_id"], ["match_id"]).withColumns(
        baseline_counts
    )
    ppda = count_ratio(*COUNT_COLUMNS)
    baseline = count_ratio(*baseline_counts)
    with_baseline = joined.select(
        *sides.columns, ppda.alias("ppda"), baseline.alias("baseline")
    )
    return with_baseline.withColumn("ratio", expr("ppda / baseline"))


def ppda_rolling_form(
    matches: DataFrame, events: DataFrame, window_size: int = 5
) -> DataFrame:
    """Compute each side's rolling PPDA over up to `window_size` of the team's matches, ending with the current one."""

    def build_rolling_columns(window):
        frame = window.rowsBetween(1 - window_size, 0)
        return {"matches": count("*").over(frame)} | {
            f"recent_{name}": F.sum(name).over(frame) for name in COUNT_COLUMNS
        }

    sides = count_pressing_by_side(matches, events, "match_date")
    order_cols = ["match_date", "match_id", col("side") == "away"]
    month = trunc("match_date", "month")
    rolling = with_bounded_window_columns(
        sides,
        ["team_id"],
        order_cols,
        month,
        build_rolling_columns,
        before=window_size - 1,
    )
    rolling_totals = rolling.selectExpr(
        "match_id",
        "side",
        "team_id",
        "match_date",
        "matches",
        *(f"recent_{name} AS {name}" for name in COUNT_COLUMNS),
    )
    return rolling_totals.withColumn("ppda", rounded_count_ratio(*COUNT_COLUMNS))


def compare_all_and_validated_ppda(
    matches: DataFrame, events: DataFrame, scorecard: DataFrame
) -> DataFrame:
    """Compute each team's totals and PPDA over all matches and over the `validated` ones that passed every check."""
    sides = count_pressing_by_side(matches, events, "team").join(
        scorecard.select("match_id", "passed"), "match_id"
    )
    measures = {
        "matches": "1",
        "opp_passes": "opp_passes",
        "def_actions": "def_actions",
    }
    aggregates = []
    for scope, predicate in (("all", "true"), ("validated", "passed")):
        sum_exprs = {
            name: f"sum(IF({predicate}, {measure}, 0))"
            for name, measure in measures.items()
        }
        aggregates += [
            expr(sum_expr).alias(f"{name}_{scope}")
            for name, sum_expr in sum_exprs.items()
        ]
        aggregates.append(
            rounded_count_ratio(*(sum_exprs[name] for name in COUNT_COLUMNS)).alias(
                f"ppda_{scope}"
            )
        )
    totals = sides.groupBy("team").agg(*aggregates).where("ppda_all IS NOT NULL")
    return totals.withColumn("ppda_shift", expr("round(ppda_validated - ppda_all, 2)"))
