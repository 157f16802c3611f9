"""Test the xG model, cross-validation folds and evaluation metrics on synthetic shots."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, expr

from pitchframe.functions.frames import create_small_dataframe
from pitchframe.operators.calibration import calibration
from pitchframe.operators.folds import assign_stratified_folds
from pitchframe.operators.metrics import approximate_auc, compare_models
from pitchframe.operators.shots import FEATURES
from pitchframe.operators.xg import fit_xg, out_of_fold_xg
from pitchframe.sources.model_file import load_model, save_model
from pitchframe.workspace import checkpoint
from tests.support.dataset import assert_rows_equal, collect_as_dicts
from tests.support.plain_model import compute_calibration_table, compute_metrics


def generate_shots(spark, n_shots: int):
    """Generate shots whose goal probability decreases with distance. The free_kick feature is constant (always false)."""
    return spark.range(n_shots, numPartitions=3).selectExpr(
        "id DIV 20 AS match_id",
        "int(id % 20) AS idx",
        "30 * rand(1) AS distance",
        "rand(2) + 5 / (distance + 2) AS angle",
        "rand(3) < 0.2 AS header",
        "false AS free_kick",
        *(
            f"rand({seed}) < 0.3 AS {name}"
            for seed, name in enumerate(FEATURES[4:], start=40)
        ),
        "rand(99) < exp(-distance / 8) AS goal",
    )


@pytest.fixture(scope="module")
def shots(spark):
    return checkpoint(generate_shots(spark, 600))


def test_fitted_model_matches_mllib_and_round_trips_through_json(
    spark, shots, tmp_path
):
    model = fit_xg(shots)
    feature_vector = array_to_vector(
        array(*(expr(model.scaling.z_score(name)) for name in FEATURES))
    )
    training_df = shots.select(
        feature_vector.alias("features"), col("goal").cast("double").alias("label")
    )
    mllib_model = LogisticRegression(
        regParam=1 / shots.count(), standardization=False, tol=1e-12
    ).fit(training_df)

    assert list(model.weights.values()) == pytest.approx(
        list(mllib_model.coefficients), abs=1e-6
    )
    assert model.intercept == pytest.approx(mllib_model.intercept, abs=1e-6)
    assert (model.weights["free_kick"], model.scaling.scales["free_kick"]) == (0, 1)
    save_model(spark, model, str(tmp_path / "model.json"))
    assert load_model(spark, str(tmp_path / "model.json")) == model


@pytest.mark.parametrize(
    "goal", ["distance < 10", "match_id = 0 AND idx = 0"], ids=["separable", "one_goal"]
)
def test_fit_converges_to_zero_gradient_on_edge_case_samples(shots, goal):
    distance_with_outlier = expr("IF(match_id = 0 AND idx = 0, 1100, distance)")
    edge_case_df = shots.withColumn("distance", distance_with_outlier).withColumn(
        "goal", expr(goal)
    )
    model = fit_xg(edge_case_df)
    samples = np.array(
        edge_case_df.selectExpr(
            "double(goal)", *map(model.scaling.z_score, FEATURES)
        ).collect()
    )
    weights = np.array(list(model.weights.values()))
    errors = (
        1 / (1 + np.exp(-samples[:, 1:] @ weights - model.intercept)) - samples[:, 0]
    )
    assert [errors.sum(), *(errors @ samples[:, 1:] + weights)] == pytest.approx(
        [0] * 8, abs=1e-8
    )


def test_fit_returns_none_for_single_class(shots):
    assert fit_xg(shots.where("goal")) is None


def test_folds_are_randomized_and_independent_of_partitioning(shots):
    def collect_folds(df, **options):
        return [
            row.fold
            for row in assign_stratified_folds(df, **options)
            .orderBy("goal", "match_id", "idx")
            .collect()
        ]

    folds = collect_folds(shots)
    assert folds == collect_folds(shots.repartition(7, "angle"))
    assert folds != collect_folds(shots, seed=7)
    assert np.bincount(np.diff(folds) % 5).max() < len(folds) * 0.3


def test_out_of_fold_scores_have_no_label_leakage(shots):
    folds_df = checkpoint(assign_stratified_folds(shots))
    flipped_labels_df = folds_df.withColumn(
        "goal", expr("IF(fold = 2, NOT goal, goal)")
    )
    columns = ("match_id", "idx", "fold", "own_xg")
    before_df, after_df = (
        out_of_fold_xg(df).scored.select(*columns)
        for df in (folds_df, flipped_labels_df)
    )
    assert_rows_equal(
        after_df.where("fold = 2"), collect_as_dicts(before_df.where("fold = 2"))
    )
    assert after_df.where("fold <> 2").intersect(before_df).isEmpty()


def test_fewer_goals_than_folds_returns_model_with_null_scores(shots):
    few_goals_df = checkpoint(
        assign_stratified_folds(
            shots.withColumn("goal", expr("match_id = 0 AND idx < 4"))
        )
    )
    scored_df, model = out_of_fold_xg(few_goals_df)
    assert model is not None and scored_df.where("own_xg IS NOT NULL").isEmpty()


def test_metrics_match_known_values(spark):
    rows = list(
        zip([False, False, True, False, True, True], [0.1, 0.2, 0.2, 0.4, 0.6, 0.8])
    )
    metrics = compare_models(
        create_small_dataframe(spark, rows, "goal boolean, p double"), {"model": "p"}
    ).first()
    assert (
        metrics.log_loss,
        metrics.brier,
        metrics.auc,
        metrics.total_xg,
    ) == pytest.approx((0.530456, 0.175, 5 / 6, 2.3))


def test_exact_ranking_of_tied_constant_and_clustered_scores(shots):
    scores = {
        "tied": "IF(distance > 10, 0.1, round(distance / 10, 1))",
        "two_values": "double(header)",
        "constant": "0.25",
        "packed": "0.5 + angle / 1e5",
    }
    rows = collect_as_dicts(
        shots.selectExpr(
            "goal", *(f"double({score}) AS {name}" for name, score in scores.items())
        )
    )
    assert_rows_equal(
        calibration(shots, scores),
        [
            row | {"model": name}
            for name in scores
            for row in compute_calibration_table(rows, name)
        ],
    )
    expected = [compute_metrics(rows, name) | {"model": name} for name in scores]
    assert_rows_equal(compare_models(shots, scores).drop("total_xg"), expected)


def test_approximate_auc_is_within_error_bound_for_dense_bins(spark):
    shots_df = generate_shots(spark, 100_000)
    scores = {
        "smooth": "exp(-distance)",
        "tied": "IF(distance > 5, 0, angle / 4)",
        "packed": "0.5 - distance / 1e9",
    }
    exact_metrics = collect_as_dicts(compare_models(shots_df, scores))
    assert_rows_equal(
        approximate_auc(shots_df, scores, max_error=0.01).select("model", "auc"),
        exact_metrics,
        tolerance=0.01,
    )


def test_metrics_are_independent_of_range_partitioning(spark):
    shots_df = checkpoint(generate_shots(spark, 100_000))
    scores = {"smooth": "exp(-distance / 8)"}
    for report in (compare_models, calibration):
        assert sorted(report(shots_df, scores).collect()) == sorted(
            report(shots_df.repartition(5), scores).collect()
        )
