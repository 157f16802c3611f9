"""Shot queries: features, xG model training and evaluation, and finishing."""

from pyspark.sql import DataFrame, SparkSession

from pitchframe.functions.frames import cast_to_double
from pitchframe.operators import (
    bootstrap,
    calibration,
    experiments,
    finishing,
    folds,
    metrics,
    shots,
    xg,
)
from pitchframe.operators.logistic import goal_probability
from pitchframe.operators.records import flatten_events
from pitchframe.plans.xg import SCORES, publish_xg_reports
from pitchframe.sources.data_folder import DataFolder
from pitchframe.sources.model_file import load_model, save_model
from pitchframe.sources.published import PublishedTables
from pitchframe.workspace import checkpoint, new_scratch_path, write_new_table


def _load_shot_features(data: DataFolder) -> DataFrame:
    return shots.shot_features(data.events, data.lineups)


def xg_shot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-penalty shots with their label and seven features."""
    return cast_to_double(
        _load_shot_features(DataFolder(spark, data_dir)).drop("team_id", "player_id"),
        "x",
        "y",
        "provider_xg",
    )


def xg_shot_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shots used by the model and those excluded, by reason."""
    data = DataFolder(spark, data_dir)
    return shots.count_shot_exclusions(
        shots.shots_with_shooters(data.events, data.lineups)
    )


def xg_standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shot's features as z-scores, using statistics from the earlier half of the matches."""
    data = DataFolder(spark, data_dir)
    return xg.standardize(shots.split_by_date(_load_shot_features(data), data.matches))


def xg_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each shot to a stratified cross-validation fold."""
    return folds.assign_stratified_folds(
        checkpoint(
            _load_shot_features(DataFolder(spark, data_dir)).select(
                "match_id", "idx", "goal"
            )
        )
    )


def xg_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the goal label."""
    return xg.feature_correlations(_load_shot_features(DataFolder(spark, data_dir)))


def xg_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardised coefficients of the model fitted on all shots."""
    return xg.coefficients(
        spark, xg.fit_xg(_load_shot_features(DataFolder(spark, data_dir)))
    )


def xg_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold xG prediction for each shot."""
    scored = xg.cross_validate(_load_shot_features(DataFolder(spark, data_dir))).scored
    return cast_to_double(
        scored.select("match_id", "idx", "goal", "provider_xg", "fold", "own_xg"),
        "provider_xg",
    )


def xg_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all xG reports and return one row comparing the cross-validated model with the provider's xG."""
    data = DataFolder(spark, data_dir)
    return publish_xg_reports(
        data.events,
        data.lineups,
        PublishedTables(spark, new_scratch_path(spark, "xg-reports")),
    )


def xg_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the out-of-fold scores and compare predicted with observed goal rates by decile for both models."""
    scored = xg.cross_validate(_load_shot_features(DataFolder(spark, data_dir))).scored
    saved_scores = write_new_table(scored, new_scratch_path(spark, "xg-scores"))
    return calibration.calibration(saved_scores, SCORES).drop(
        "lower_edge", "upper_edge"
    )


def xg_score_landed_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model on stored shots, save and reload it, and score the landed shots."""
    data = DataFolder(spark, data_dir)
    model_path = f"{new_scratch_path(spark, 'xg-model')}/model.json"
    save_model(spark, xg.fit_xg(_load_shot_features(data)), model_path)
    landed_shots = shots.select_scorable_shots(flatten_events(data.read("event_files")))
    own_xg = goal_probability(load_model(spark, model_path)).alias("own_xg")
    return cast_to_double(
        landed_shots.select("match_id", "pos", "player_id", "provider_xg", own_xg),
        "provider_xg",
    )


def xg_competition_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a model trained on league shots against each competition's tournament matches."""
    return experiments.competition_transfer(DataFolder(spark, data_dir).tables)


def xg_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout loss on later matches, dropping one feature at a time."""
    return experiments.feature_ablation(DataFolder(spark, data_dir).tables)


def xg_freeze_frame_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much adding opponent positions narrows the gap to the provider's xG."""
    return experiments.freeze_frame_gain(DataFolder(spark, data_dir).tables)


def provider_xg_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the provider's total xG, log loss, Brier score and exact AUC per competition."""
    data = DataFolder(spark, data_dir)
    scored = (
        _load_shot_features(data)
        .join(data.matches, "match_id")
        .withColumnRenamed("provider_xg", "score")
    )
    return metrics.compute_score_metrics(scored, ["competition_id"])


def provider_xg_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the provider's mean xG with the observed goal rate by exact decile."""
    return calibration.calibration(
        _load_shot_features(DataFolder(spark, data_dir)), {"provider": "provider_xg"}
    ).drop("model")


def approx_xg_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the provider's mean xG with the observed goal rate by approximate decile."""
    return calibration.approximate_calibration(
        _load_shot_features(DataFolder(spark, data_dir)), "provider_xg"
    )


def approx_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate AUC of provider xG, shot angle and closeness to goal as goal predictors."""
    scores = {"provider_xg": "provider_xg", "angle": "angle", "closeness": "-distance"}
    return metrics.approximate_auc(
        _load_shot_features(DataFolder(spark, data_dir)), scores
    ).withColumnRenamed("model", "score")


def player_finishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shots, goals, out-of-fold xG and provider xG per player."""
    return finishing.player_finishing(
        xg.cross_validate(_load_shot_features(DataFolder(spark, data_dir))).scored
    )


def top_finishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight players by goals above provider xG, among those with at least five shots."""
    return finishing.top_finishers(_load_shot_features(DataFolder(spark, data_dir)))


def finishing_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's goals above xG as a z-score."""
    return finishing.finishing_significance(
        _load_shot_features(DataFolder(spark, data_dir))
    )


def goals_above_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare goals with the provider's xG per season, per competition and overall."""
    data = DataFolder(spark, data_dir)
    return finishing.goals_above_xg(_load_shot_features(data), data.matches)


def goals_above_xg_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bootstrap confidence interval for each competition's goals above xG."""
    data = DataFolder(spark, data_dir)
    return bootstrap.goals_above_xg_interval(_load_shot_features(data), data.matches)
