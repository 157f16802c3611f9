"""Evaluation metrics for predicted goal probabilities: log loss, Brier score and area under the ROC curve (AUC)."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from pitchframe.functions.frames import pad_missing_labels
from pitchframe.functions.numbers import (
    to_fixed_point,
    squared_error,
    negative_log_likelihood,
    total,
)
from pitchframe.operators.shots import shot_count_aggregates
from pitchframe.workspace import checkpoint

# `wins` counts concordant (goal, miss) pairs, with ties as half. Use doubles, as the count can overflow a bigint.
_TIED_PAIRS = "double(goals) * (shots - goals) / 2"
_AUC = "try_divide(sum(wins), double(sum(goals)) * sum(shots - goals)) AS auc"


def stack_scores(shots: DataFrame, scores: dict[str, str]) -> DataFrame:
    """Unpivot to one (`goal`, `model`, `score`) row per shot and model. `scores` maps models to SQL expressions."""
    stack_args = ", ".join(
        f"'{model}', double({score})" for model, score in scores.items()
    )
    return shots.selectExpr(
        "goal", f"stack({len(scores)}, {stack_args}) AS (model, score)"
    )


def count_by_score(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count shots and goals per non-null `score`, range-partitioned into ascending `score_range`s of similar size.

    Scores can then be ranked within each partition and then across partitions, avoiding a single-task global sort.
    The partition boundaries are sampled, so checkpoint the result before reusing it.
    """
    counts = (
        scored.where("score IS NOT NULL")
        .groupBy(*group_cols, "score")
        .agg(*shot_count_aggregates())
    )
    return counts.repartitionByRange(*group_cols, "score").withColumn(
        "score_range", spark_partition_id()
    )


def _count_concordant_pairs(partition_cols: Sequence[str], order_col: str) -> Column:
    """Count the pairs of a goal in the current row and a miss in any preceding row of the window."""
    misses = expr("shots - goals")
    preceding_misses = (
        F.sum(misses).over(Window.partitionBy(*partition_cols).orderBy(order_col))
        - misses
    )
    return col("goals").cast("double") * preceding_misses


def compute_score_metrics(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute shots, goals, total_xg, log_loss, brier and exact auc per group from `goal` and `score`.

    AUC is the fraction of (goal, miss) pairs that the score ranks correctly, with ties counting half. It is
    computed from running totals without materialising the pairs, and is null unless both classes are present.
    """
    return compute_metrics_from_counts(count_by_score(scored, group_cols), group_cols)


def compute_metrics_from_counts(
    counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the same metrics as `compute_score_metrics` from precomputed `count_by_score` output."""
    score = col("score")
    goals = col("goals")
    misses = expr("shots - goals")
    goal_label, miss_label = lit(True), lit(False)
    measures = {
        "shots": col("shots"),
        "goals": goals,
        "xg": to_fixed_point(score * col("shots")),
        "loss": to_fixed_point(
            goals * negative_log_likelihood(goal_label, score)
            + misses * negative_log_likelihood(miss_label, score)
        ),
        "error": to_fixed_point(
            goals * squared_error(goal_label, score)
            + misses * squared_error(miss_label, score)
        ),
        "wins": _count_concordant_pairs([*group_cols, "score_range"], "score")
        + expr(_TIED_PAIRS),
    }
    per_score = counts.withColumns(measures)
    per_range = per_score.groupBy(*group_cols, "score_range").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    per_range = per_range.withColumn(
        "wins", col("wins") + _count_concordant_pairs(group_cols, "score_range")
    )
    return per_range.groupBy(*group_cols).agg(
        expr("sum(shots) AS shots"),
        expr("sum(goals) AS goals"),
        expr("double(sum(xg)) AS total_xg"),
        expr("double(sum(loss)) / sum(shots) AS log_loss"),
        expr("double(sum(error)) / sum(shots) AS brier"),
        expr(_AUC),
    )


def compare_models(shots: DataFrame, scores: dict[str, str]) -> DataFrame:
    """Run `compute_score_metrics` for several models on the same shots. Returns one row per model that has scores."""
    return compute_score_metrics(stack_scores(shots, scores), ["model"])


def _build_bin_edges(quantiles: list[float]) -> list[float]:
    """Build Bucketizer splits that give each quantile value its own bin."""
    return sorted(
        {
            -math.inf,
            *quantiles,
            *(math.nextafter(q, math.inf) for q in quantiles),
            math.inf,
        }
    )


def approximate_auc(
    shots: DataFrame, scores: dict[str, str], max_error: float = 0.002
) -> DataFrame:
    """Estimate AUC within `max_error` for scores on any scale, in two passes that shuffle only sketches and counts.

    Scores are binned by the quantiles of the misses. Each quantile value gets its own bin, so heavy ties stay exact.
    Only pairs within a bin between quantiles are approximated, by counting them as ties. No such bin holds more than
    twice `max_error` of the misses, which bounds the error.
    """
    # Adding zero normalises -0.0 to 0.0, which Bucketizer would otherwise treat as distinct values.
    shots = checkpoint(
        shots.selectExpr(
            "goal", *(f"{score} + 0D AS {name}" for name, score in scores.items())
        )
    )
    num_intervals = math.ceil(1 / max_error)
    probabilities = ", ".join(f"{i / num_intervals}D" for i in range(num_intervals + 1))
    sketches = (
        f"percentile_approx({name}, array({probabilities}), {4 * num_intervals})"
        for name in scores
    )
    splits = [
        _build_bin_edges(quantiles or [0.0])
        for quantiles in shots.where("NOT goal").selectExpr(*sketches).first()
    ]
    bin_cols = {name: f"{name}_bin" for name in scores}
    binned = Bucketizer(
        splitsArray=splits, inputCols=list(bin_cols), outputCols=list(bin_cols.values())
    ).transform(shots)

    counts = (
        stack_scores(binned, bin_cols)
        .groupBy("model", "score")
        .agg(*shot_count_aggregates())
    )
    counts = counts.withColumn(
        "wins", _count_concordant_pairs(["model"], "score") + expr(_TIED_PAIRS)
    )
    return (
        pad_missing_labels(counts, "model", scores)
        .groupBy("model")
        .agg(total("shots").alias("shots"), total("goals").alias("goals"), expr(_AUC))
    )
