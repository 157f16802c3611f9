"""Train, cross-validate and inspect the xG model on the output of `shot_features`."""

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, when

from pitchframe.functions.frames import create_small_dataframe
from pitchframe.functions.numbers import correlation
from pitchframe.operators.folds import FOLDS, SEED, assign_stratified_folds
from pitchframe.operators.logistic import (
    Scaling,
    TrainingSpec,
    XgModel,
    fit_models,
    goal_probability,
)
from pitchframe.operators.shots import FEATURES
from pitchframe.workspace import checkpoint


def fit_xg(shots: DataFrame) -> XgModel | None:
    """Fit the model on all shots. Return None unless they include at least one goal and one miss."""
    return fit_models(
        checkpoint(shots.select("goal", *FEATURES)), {"all": TrainingSpec()}
    )["all"]


class CrossValidation(NamedTuple):
    """Shots with their `fold` and out-of-fold `own_xg`, plus the model fitted on all shots."""

    scored: DataFrame
    model: XgModel | None


def cross_validate(
    shots: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> CrossValidation:
    """Assign shots to stratified folds and score each fold with a model trained on the others."""
    return out_of_fold_xg(
        checkpoint(assign_stratified_folds(checkpoint(shots), num_folds, seed)),
        num_folds,
    )


def out_of_fold_xg(shots: DataFrame, num_folds: int = FOLDS) -> CrossValidation:
    """Score each shot with a model whose scaling and training exclude that shot's `fold`.

    `own_xg` is null unless there are enough goals and misses for every fold to contain one of each.
    """
    models = fit_models(
        shots,
        {"all": TrainingSpec()}
        | {fold: TrainingSpec(f"fold <> {fold}") for fold in range(num_folds)},
    )
    full_model = models.pop("all")
    if (
        full_model is None
        or min(full_model.goals, full_model.shots - full_model.goals) < num_folds
    ):
        return CrossValidation(
            shots.withColumn("own_xg", goal_probability(None)), full_model
        )
    fold_scores = (
        when(col("fold") == fold, goal_probability(model))
        for fold, model in models.items()
    )
    return CrossValidation(
        shots.withColumn("own_xg", coalesce(*fold_scores)), full_model
    )


def coefficients(spark: SparkSession, model: XgModel | None) -> DataFrame:
    """Return the standardised coefficients in ascending order, with each feature's mean and scale."""
    weights = sorted(model.weights.items(), key=lambda item: item[1]) if model else []
    rows = [
        (name, weight, model.scaling.means[name], model.scaling.scales[name])
        for name, weight in weights
    ]
    return create_small_dataframe(
        spark,
        rows,
        "feature string, coefficient double, feature_mean double, feature_scale double",
    )


def standardize(shots: DataFrame) -> DataFrame:
    """Convert each shot's features to z-scores, using statistics from the `is_training` rows only."""
    shots = checkpoint(shots.select("match_id", "idx", "is_training", *FEATURES))
    train_stats = (
        shots.where("is_training")
        .agg(count("*").alias("shots"), *Scaling.aggregates(FEATURES))
        .first()
    )
    scaling = Scaling.from_row(FEATURES, train_stats)
    z_scores = (
        f"{scaling.z_score(name) if train_stats.shots else 'double(NULL)'} AS z_{name}"
        for name in FEATURES
    )
    return shots.selectExpr("match_id", "idx", "is_training", *z_scores)


def feature_correlations(shots: DataFrame) -> DataFrame:
    """Compute pairwise correlations among the features and the label. Correlated features share their effect."""
    variables = (*FEATURES, "goal")
    pairs = [f"'{a}', '{b}', {a}, {b}" for a, b in combinations(variables, 2)]
    numeric = shots.selectExpr(*(f"double({name}) AS {name}" for name in variables))
    # Add an all-null row so every pair appears even for empty input. The aggregates ignore it.
    padded = numeric.unionByName(
        shots.sparkSession.range(1).select(), allowMissingColumns=True
    )
    observations = padded.selectExpr(
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (variable_a, variable_b, a, b)"
    )
    return observations.groupBy("variable_a", "variable_b").agg(
        count("a").alias("shots"), correlation("a", "b").alias("correlation")
    )
