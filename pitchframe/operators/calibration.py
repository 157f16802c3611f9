"""Calibration tables comparing mean predicted probability with observed goal rate, by score quantile bin."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    get,
    lit,
    percentile_approx,
    size,
)

from pitchframe.functions.numbers import to_fixed_point
from pitchframe.operators.metrics import count_by_score, stack_scores
from pitchframe.operators.shots import shot_count_aggregates
from pitchframe.workspace import checkpoint

# Approximate bin edges have a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 2000


def quantile_edges(counts: DataFrame, bins: int) -> DataFrame:
    """Compute each model's sorted, distinct `edges` at exact quantiles 0, 1/bins, ..., 1 from `count_by_score` output.

    Each quantile is interpolated between the scores at two adjacent ranks. Per-range totals identify the score
    ranges containing those ranks, so only those few are sorted. Each edge is a struct of the score at or just below
    it (`floor`) and its interpolated `value`; a score exceeds the edge if and only if it exceeds the floor.
    """
    model_window = Window.partitionBy("model")
    ranges = counts.groupBy("model", "score_range").agg(F.sum("shots").alias("size"))
    ranges = ranges.withColumns(
        {
            "start": F.sum("size").over(model_window.orderBy("score_range"))
            - col("size"),
            "n": F.sum("size").over(model_window),
        }
    )
    ranks = (
        ranges.selectExpr("*", f"explode(sequence(0, {bins:d})) AS step")
        .selectExpr(
            "*",
            "explode(array(0, 1)) AS upper",
            f"(n - 1) * step % {bins:d} AS remainder",
        )
        .selectExpr(
            "*", f"least((n - 1) * step DIV {bins:d} + upper, n - 1) - start AS rank"
        )
        .where("rank >= 0 AND rank < size")
    )
    # Safe to broadcast: each model has 2 * (bins + 1) ranks regardless of the number of shots.
    candidates = counts.join(broadcast(ranks), ["model", "score_range"])
    reaches_rank = F.sum("shots").over(
        Window.partitionBy("model", "step", "upper").orderBy("score")
    ) > col("rank")
    quantile_bounds = (
        candidates.withColumn("reached", reaches_rank)
        .groupBy("model", "step", "remainder")
        .agg(
            expr("min(score) FILTER (WHERE reached AND upper = 0) AS floor"),
            expr("min(score) FILTER (WHERE reached AND upper = 1) AS ceiling"),
        )
    )
    edge_sql = f"""struct(
        floor,
        IF(ceiling > floor, remainder, 0) AS fraction,
        floor + (ceiling - floor) * remainder / {bins:d} AS value)"""
    return quantile_bounds.groupBy("model").agg(
        expr(f"sort_array(collect_set({edge_sql})) AS edges")
    )


def quantile_bins(counts: DataFrame, bins: int = 10) -> DataFrame:
    """Add each score's quantile `bin` and its edges to `count_by_score` output.

    Bins are right-closed and the first also includes the minimum, so tied scores always share a bin. A model with
    constant scores has no bins.
    """
    edges = quantile_edges(counts, bins).where("size(edges) > 1")
    bin_index_sql = "greatest(size(filter(edges, edge -> edge.floor < score)), 1) - 1"
    binned = counts.join(broadcast(edges), "model").withColumn(
        "bin", expr(bin_index_sql)
    )
    return binned.selectExpr(
        "* EXCEPT (edges)",
        "edges[bin].value AS lower_edge",
        "edges[bin + 1].value AS upper_edge",
    )


def calibration(shots: DataFrame, scores: dict[str, str], bins: int = 10) -> DataFrame:
    """Compute shots, goals, and `predicted` and `actual` goal rates for each model's non-empty exact quantile bins."""
    return calibration_from_counts(
        checkpoint(count_by_score(stack_scores(shots, scores), ["model"])), bins
    )


def calibration_from_counts(counts: DataFrame, bins: int = 10) -> DataFrame:
    """Compute the `calibration` table from checkpointed per-model `count_by_score` output."""
    return (
        quantile_bins(counts, bins)
        .withColumn("xg", to_fixed_point(expr("score * shots")))
        .groupBy("model", "bin", "lower_edge", "upper_edge")
        .agg(
            expr("sum(shots) AS shots"),
            expr("sum(goals) AS goals"),
            expr("double(sum(xg)) / sum(shots) AS predicted"),
            expr("sum(goals) / sum(shots) AS actual"),
        )
    )


def approximate_calibration(shots: DataFrame, score: str, bins: int = 10) -> DataFrame:
    """Compute a calibration table with bin edges from a quantile sketch. Statistics within each bin are exact."""
    scored = checkpoint(shots.selectExpr("goal", f"double({score}) AS score"))
    quantiles = percentile_approx(
        "score", [step / bins for step in range(1, bins)], _SKETCH_ACCURACY
    )
    inner_edges, max_score = scored.agg(quantiles, F.max("score")).first()
    edges = lit(sorted({*(inner_edges or []), max_score})).cast("array<double>")
    binned = scored.withColumn(
        "bin", size(F.filter(edges, lambda edge: edge < col("score")))
    )
    bin_stats = binned.groupBy("bin").agg(
        *shot_count_aggregates(),
        expr("avg(score) AS predicted"),
        expr("avg(int(goal)) AS actual"),
    )
    return bin_stats.select(
        "bin",
        get(edges, "bin").alias("upper_edge"),
        "shots",
        "goals",
        "predicted",
        "actual",
    )
