"""The xG job: cross-validate the model, compare it with the provider's xG, and publish the reports."""

from pyspark.sql import DataFrame

from pitchframe.operators.calibration import calibration_from_counts
from pitchframe.operators.finishing import top_finishers
from pitchframe.operators.folds import assign_stratified_folds
from pitchframe.operators.metrics import (
    compute_metrics_from_counts,
    count_by_score,
    stack_scores,
)
from pitchframe.operators.shots import (
    select_modelling_shots,
    count_shot_exclusions,
    shots_with_shooters,
)
from pitchframe.operators.xg import coefficients, out_of_fold_xg
from pitchframe.sources.published import PublishedTables
from pitchframe.workspace import checkpoint

SCORES = {"provider": "provider_xg", "own": "own_xg"}

_METRIC_COLUMNS = {
    "log_loss": "log_loss",
    "brier": "brier",
    "auc": "auc",
    "total": "total_xg",
}


def build_model_summary(score_counts: DataFrame) -> DataFrame:
    """Return one row with shots, goals, and each model's log loss, Brier score, AUC and total xG (null if unscored)."""
    metric_exprs = (
        f"max({column}) FILTER (WHERE model = '{model}') AS {model}_{name}"
        for model in SCORES
        for name, column in _METRIC_COLUMNS.items()
    )
    return compute_metrics_from_counts(score_counts, ["model"]).selectExpr(
        "coalesce(max(shots), 0) AS shots",
        "coalesce(max(goals), 0) AS goals",
        *metric_exprs,
    )


def build_xg_reports(events: DataFrame, lineups: DataFrame) -> dict[str, DataFrame]:
    """Train the five fold models and the full model once, and return all xG reports keyed by table name."""
    shots = checkpoint(
        shots_with_shooters(events, lineups).drop("event_id", "related_events")
    )
    scored, model = out_of_fold_xg(
        checkpoint(assign_stratified_folds(select_modelling_shots(shots)))
    )
    score_counts = checkpoint(count_by_score(stack_scores(scored, SCORES), ["model"]))
    return {
        "xg_summary": build_model_summary(score_counts),
        "xg_scores": scored,
        "xg_coefficients": coefficients(events.sparkSession, model),
        "xg_top_finishers": top_finishers(scored),
        "xg_calibration": calibration_from_counts(score_counts),
        "xg_exclusions": count_shot_exclusions(shots),
    }


def publish_xg_reports(
    events: DataFrame, lineups: DataFrame, output: PublishedTables
) -> DataFrame:
    """Publish all xG reports in a single commit and return the summary."""
    output.commit(build_xg_reports(events, lineups))
    return output.read("xg_summary")
