"""Holdout evaluation of the xG model: feature ablation, freeze-frame gain and transfer across competitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, inline, lit, struct, when

from pitchframe.functions.numbers import squared_error, negative_log_likelihood
from pitchframe.operators.freeze_frames import FRAME_FEATURES, with_frame_features
from pitchframe.operators.logistic import TrainingSpec, fit_models, goal_probability
from pitchframe.operators.shots import (
    FEATURES,
    shot_features,
    shot_count_aggregates,
    split_by_date,
)
from pitchframe.schema import Tables
from pitchframe.vocabulary import LEAGUE_STAGE
from pitchframe.workspace import checkpoint


def _evaluate_on_temporal_split(
    shots: DataFrame,
    matches: DataFrame,
    feature_sets: dict[str, tuple[str, ...]],
    baseline_columns: dict[str, str],
) -> DataFrame:
    """Train a model per feature set on the earlier half of the matches; evaluate models and baselines on the rest."""
    required_columns = dict.fromkeys(
        name
        for names in (*feature_sets.values(), baseline_columns.values())
        for name in names
    )
    split = checkpoint(
        split_by_date(shots, matches).select("is_training", "goal", *required_columns)
    )
    models = fit_models(
        split,
        {
            name: TrainingSpec("is_training", features)
            for name, features in feature_sets.items()
        },
    )
    scores = {name: goal_probability(model) for name, model in models.items()}
    scores |= {name: col(column) for name, column in baseline_columns.items()}

    is_test = ~col("is_training")
    goal = col("goal")
    test_scores = (when(is_test, score).alias(name) for name, score in scores.items())
    scored = split.select("is_training", "goal", *test_scores)
    metric_structs = (
        struct(
            lit(name).alias("model"),
            expr("count_if(is_training) AS train_shots"),
            expr("count_if(NOT is_training) AS test_shots"),
            avg(negative_log_likelihood(goal, col(name))).alias("log_loss"),
            avg(squared_error(goal, col(name))).alias("brier"),
        )
        for name in scores
    )
    return scored.select(inline(array(*metric_structs)))


def feature_ablation(tables: Tables) -> DataFrame:
    """Return test losses for the full model ('none' dropped) and for models retrained with one feature removed."""
    feature_sets = {
        dropped: tuple(name for name in FEATURES if name != dropped)
        for dropped in ("none", *FEATURES)
    }
    shots = shot_features(tables.events, tables.lineups)
    return _evaluate_on_temporal_split(
        shots, tables.matches, feature_sets, {}
    ).withColumnRenamed("model", "dropped")


def freeze_frame_gain(tables: Tables) -> DataFrame:
    """Return test losses for the base model, a model with added freeze-frame features, and the provider's xG."""
    shots = shot_features(
        with_frame_features(tables.events), tables.lineups, *FRAME_FEATURES
    )
    feature_sets = {"base": FEATURES, "freeze_frame": (*FEATURES, *FRAME_FEATURES)}
    return _evaluate_on_temporal_split(
        shots, tables.matches, feature_sets, {"provider": "provider_xg"}
    ).drop("train_shots")


def competition_transfer(tables: Tables) -> DataFrame:
    """Train a model on league matches and compare it with the provider's xG on each competition's non-league stages."""
    match_stages = tables.matches.where("stage IS NOT NULL").select(
        "match_id", "competition_id", (col("stage") == LEAGUE_STAGE).alias("is_league")
    )
    shots = shot_features(tables.events, tables.lineups).join(match_stages, "match_id")
    shots = checkpoint(
        shots.select("competition_id", "is_league", "goal", "provider_xg", *FEATURES)
    )
    model = fit_models(shots, {"league": TrainingSpec("is_league")})["league"]
    scored = shots.where("NOT is_league").withColumn("own_xg", goal_probability(model))
    return scored.groupBy("competition_id").agg(
        *shot_count_aggregates(),
        F.sum("own_xg").alias("own_xg"),
        F.sum("provider_xg").cast("double").alias("provider_xg"),
        avg(squared_error(col("goal"), col("own_xg"))).alias("own_brier"),
        avg(squared_error(col("goal"), col("provider_xg"))).alias("provider_brier"),
    )
