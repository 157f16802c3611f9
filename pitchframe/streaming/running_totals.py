"""Running totals over a stream of typed events: scores, pressing and xG.

Each job joins events to a static table. The join runs inside the micro-batch using the batch operators, which
pre-aggregate and leave skewed keys to adaptive query execution; a stateful streaming plan could do neither.
The batch's sums are then added to the published totals of the affected keys.

Filters and projections inside a micro-batch are not pushed down to the source, so each job applies them to the
stream first.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from pitchframe import filesystem
from pitchframe.functions.numbers import rounded_count_ratio
from pitchframe.operators.checks import IS_GOAL
from pitchframe.operators.logistic import XgModel, goal_probability
from pitchframe.operators.pressing import (
    COUNT_COLUMNS,
    SIDE_COUNTS,
    count_pressing_events,
    ppda_count_aggregates,
    filter_pressing_zone_events,
)
from pitchframe.operators.shots import (
    select_shot_events,
    shot_features,
    shot_count_aggregates,
)
from pitchframe.operators.sides import team_matches, with_team_totals
from pitchframe.sources.model_file import load_model, save_model
from pitchframe.sources.published import Changes, PublishedTables, Replace
from pitchframe.sources.store import MATCH_KEY
from pitchframe.streaming.sink import add_to_totals, publish_stream


def goal_reconciliation(
    events: DataFrame, matches: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Update `scores` with running event and goal counts per known match; `agrees` compares goals to the result."""

    def build_changes(batch: DataFrame, tables: PublishedTables) -> Changes:
        per_team = batch.groupBy("match_id", "team_id").agg(
            expr("count(*) AS n_events"), expr("count_if(is_goal) AS goals")
        )
        goal_exprs = (
            f"sum(IF(team_id = {side}_team_id, goals, 0)) AS {side}_from_events"
            for side in ("home", "away")
        )
        per_match = per_team.join(matches, "match_id").groupBy("match_id")
        batch_totals = per_match.agg(
            F.sum("n_events").alias("n_events"), *map(expr, goal_exprs)
        )
        running_totals = add_to_totals(tables, "scores", MATCH_KEY, batch_totals)
        scores = running_totals.join(matches, "match_id").selectExpr(
            *running_totals.columns,
            "home_from_events = home_score AND away_from_events = away_score AS agrees",
        )
        return {"scores": Replace(scores, MATCH_KEY)}

    return publish_stream(
        events.selectExpr("match_id", "team_id", f"{IS_GOAL} AS is_goal"),
        root,
        build_changes,
        every,
    )


def team_ppda(
    events: DataFrame, matches: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Update `teams` with running pressing counts per team name, and with PPDA once both counts are positive."""
    key = ("team",)
    sides = team_matches(matches).select(
        "match_id", "side", "team_id", "opp_id", "team"
    )

    def build_changes(batch: DataFrame, tables: PublishedTables) -> Changes:
        side_counts = with_team_totals(
            sides, count_pressing_events(batch), SIDE_COUNTS, how="inner"
        )
        batch_totals = (
            side_counts.where("opp_passes + def_actions > 0")
            .groupBy(*key)
            .agg(*ppda_count_aggregates())
        )
        running_totals = add_to_totals(tables, "teams", key, batch_totals)
        return {
            "teams": Replace(
                running_totals.withColumn("ppda", rounded_count_ratio(*COUNT_COLUMNS)),
                key,
            )
        }

    return publish_stream(
        filter_pressing_zone_events(events), root, build_changes, every
    )


def xg_scoring(
    events: DataFrame,
    lineups: DataFrame,
    train: Callable[[], XgModel | None],
    root: str,
    every: str | None = None,
) -> StreamingQuery:
    """Update `totals` with shots, goals and both models' xG per match and team.

    `train` is called only on the first run. The model is saved under `root`, so scoring is consistent across restarts.
    """
    spark = events.sparkSession
    model_path = f"{root}/model.json"
    key = ("match_id", "team_id")
    if not filesystem.exists(spark, model_path):
        save_model(spark, train(), model_path)
    # Cast to decimal so the sum does not depend on how shots are split across batches.
    own_xg = goal_probability(load_model(spark, model_path)).cast("decimal(26,25)")

    def build_changes(batch: DataFrame, tables: PublishedTables) -> Changes:
        shots = shot_features(batch, lineups).where("team_id IS NOT NULL")
        batch_totals = shots.groupBy(*key).agg(
            *shot_count_aggregates(),
            F.sum("provider_xg").alias("provider_xg"),
            F.sum(own_xg).alias("own_xg"),
        )
        return {
            "totals": Replace(add_to_totals(tables, "totals", key, batch_totals), key)
        }

    return publish_stream(
        select_shot_events(events).drop("event_id", "related_events"),
        root,
        build_changes,
        every,
    )
