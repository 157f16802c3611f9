"""Test the xG queries against an in-memory reference model and metrics."""

from collections import Counter

import numpy as np
import pytest

from pitchframe import DataFolder
from pitchframe.operators.freeze_frames import FRAME_FEATURES
from pitchframe.operators.shots import FEATURES
from pitchframe.plans.xg import publish_xg_reports
from pitchframe.queries import expected_goals
from pitchframe.sources.published import PublishedTables
from tests.support.dataset import assert_rows_equal, collect_as_dicts, covers_queries
from tests.support.plain_loader import group_rows
from tests.support.plain_model import (
    ReferenceModel,
    summarize_bin,
    compute_calibration_table,
    extract_event_features,
    extract_freeze_frame_features,
    compute_metrics,
)


def key(shot: dict) -> tuple:
    return shot["match_id"], shot["idx"]


@pytest.fixture(scope="module")
def shots(dataset):
    """Return the shots used by the model, left-joined to their matches."""
    matches = {row["match_id"]: row for row in dataset.tables["stored_matches"]}
    rows = dataset.sql("shared/shots")
    return [
        matches.get(row["match_id"], {}) | row | {"provider_xg": float(row["shot_xg"])}
        for row in rows
    ]


@pytest.fixture(scope="module")
def scored(spark, dataset, shots):
    """Return shots with out-of-fold scores from the reference model, using the library's fold assignments."""
    folds = {
        key(row): row["fold"]
        for row in collect_as_dicts(
            expected_goals.xg_stratified_folds(spark, dataset.path)
        )
    }
    assert folds.keys() == set(map(key, shots))
    shots_by_fold = group_rows(
        (shot | {"fold": folds[key(shot)]} for shot in shots), "fold"
    )
    models = {
        fold: ReferenceModel([shot for shot in shots if folds[key(shot)] != fold])
        for fold in shots_by_fold
    }
    return [
        shot
        for fold, fold_shots in shots_by_fold.items()
        for shot in models[fold].score(fold_shots)
    ]


@pytest.fixture(scope="module")
def halves(dataset, shots):
    dates = sorted(row["match_date"] for row in dataset.tables["stored_matches"])
    dated_shots = [shot for shot in shots if "match_date" in shot]
    train_shots = [
        shot
        for shot in dated_shots
        if shot["match_date"] <= dates[(len(dates) - 1) // 2]
    ]
    return train_shots, [
        shot
        for shot in dated_shots
        if shot["match_date"] > dates[(len(dates) - 1) // 2]
    ]


def test_folds_are_balanced_within_each_class(scored):
    for class_shots in group_rows(scored, "goal").values():
        fold_sizes = Counter(shot["fold"] for shot in class_shots)
        assert (
            set(fold_sizes) == set(range(5))
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )


@covers_queries("xg_coefficients")
def test_coefficients(result, shots):
    assert_rows_equal(result, ReferenceModel(shots).coefficients())
    assert result == sorted(result, key=lambda row: row["coefficient"])


@covers_queries("xg_out_of_fold")
def test_out_of_fold_scores(result, scored):
    assert_rows_equal(result, scored)


@covers_queries("xg_model_report")
def test_model_report(result, scored):
    expected = compute_metrics(scored, "provider_xg")
    for model in ("provider", "own"):
        expected |= {
            f"{model}_{name}": value
            for name, value in compute_metrics(scored, f"{model}_xg").items()
        }
    assert_rows_equal(result, [expected])


def test_published_reports(spark, dataset, shots, scored, tmp_path):
    data = DataFolder(spark, dataset.path)
    output = PublishedTables(spark, str(tmp_path))
    publish_xg_reports(data.events, data.lineups, output)
    assert_rows_equal(
        output.read("xg_scores").select(
            "match_id", "idx", "goal", "fold", "provider_xg", "own_xg"
        ),
        scored,
    )
    assert_rows_equal(
        output.read("xg_coefficients"), ReferenceModel(shots).coefficients()
    )
    assert_rows_equal(
        output.read("xg_top_finishers").drop("own_xg"), dataset.sql("top_finishers")
    )
    assert_rows_equal(output.read("xg_exclusions"), dataset.sql("xg_shot_exclusions"))
    assert_rows_equal(
        expected_goals.xg_calibration(spark, dataset.path),
        collect_as_dicts(output.read("xg_calibration")),
    )


@covers_queries("xg_calibration")
def test_calibration_of_both_models(result, scored):
    expected = [
        row | {"model": model}
        for model in ("own", "provider")
        for row in compute_calibration_table(scored, f"{model}_xg")
    ]
    assert_rows_equal(result, expected)


def aggregate_group(group: list[dict]) -> dict:
    own = compute_metrics(group, "own_xg")
    provider = compute_metrics(group, "provider_xg")
    totals = dict(
        own_xg=own["total"],
        provider_xg=provider["total"],
        goals_minus_xg=own["goals"] - provider["total"],
    )
    return (
        group[0]
        | own
        | totals
        | dict(own_brier=own["brier"], provider_brier=provider["brier"])
    )


@covers_queries("player_finishing")
def test_player_finishing(result, scored):
    expected = [
        aggregate_group(group) for group in group_rows(scored, "player_name").values()
    ]
    assert_rows_equal(result, expected)


@covers_queries("xg_competition_transfer")
def test_competition_transfer(result, shots):
    model = ReferenceModel(
        [shot for shot in shots if shot.get("stage") == "Regular Season"]
    )
    predictions = model.score(
        [shot for shot in shots if shot.get("stage") not in (None, "Regular Season")]
    )
    expected = [
        aggregate_group(group)
        for group in group_rows(predictions, "competition_id").values()
    ]
    assert_rows_equal(result, expected)


@covers_queries("stream_xg_scoring")
def test_stream_scoring(result, shots):
    shots_by_match_team = group_rows(
        ReferenceModel(shots).score(shots), "match_id", "team_id"
    )
    expected = [
        aggregate_group(group)
        for (_, team_id), group in shots_by_match_team.items()
        if team_id is not None
    ]
    assert_rows_equal(result, expected)


@covers_queries("xg_score_landed_shots")
def test_scores_landed_shots_with_model_trained_on_stored_shots(dataset, result, shots):
    required_cols = (
        "period_no",
        "shot_type",
        "x",
        "y",
        "shot_body_part",
        "play_pattern",
        "under_pressure",
    )
    landed_shots = [
        extract_event_features(event) | {"provider_xg": event["shot_xg"]}
        for event in dataset.reload.records("events")
        if event["event_type"] == "Shot"
        and all(event[name] is not None for name in required_cols)
        if event["period_no"] < 5 and event["shot_type"] != "Penalty"
    ]
    assert_rows_equal(result, ReferenceModel(shots).score(landed_shots))


@covers_queries("xg_feature_ablation")
def test_feature_ablation(result, halves):
    train_shots, test_shots = halves
    expected = []
    for dropped_feature in ("none", *FEATURES):
        model = ReferenceModel(
            train_shots, [name for name in FEATURES if name != dropped_feature]
        )
        metadata = dict(
            dropped=dropped_feature,
            train_shots=len(train_shots),
            test_shots=len(test_shots),
        )
        expected.append(compute_metrics(model.score(test_shots), "own_xg") | metadata)
    assert_rows_equal(result, expected)


@covers_queries("xg_freeze_frame_model")
def test_freeze_frame_model(dataset, result, halves):
    events = {key(event): event for event in dataset.tables["stored_events"]}
    train_shots, test_shots = (
        [shot | extract_freeze_frame_features(events[key(shot)]) for shot in split]
        for split in halves
    )
    metrics_by_model = {
        "base": compute_metrics(
            ReferenceModel(train_shots).score(test_shots), "own_xg"
        ),
        "freeze_frame": compute_metrics(
            ReferenceModel(train_shots, (*FEATURES, *FRAME_FEATURES)).score(test_shots),
            "own_xg",
        ),
        "provider": compute_metrics(test_shots, "provider_xg"),
    }
    expected = [
        metrics | dict(model=model, test_shots=len(test_shots))
        for model, metrics in metrics_by_model.items()
    ]
    assert_rows_equal(result, expected)


@covers_queries("approx_score_auc")
def test_approximate_auc_is_within_error_bound(result, shots):
    shots = [shot | {"closeness": -shot["distance"]} for shot in shots]
    expected = [
        compute_metrics(shots, score_col) | {"score": score_col}
        for score_col in ("provider_xg", "angle", "closeness")
    ]
    assert_rows_equal(result, expected, tolerance=0.002)


@covers_queries("approx_xg_calibration")
def test_approximate_calibration_has_near_decile_edges_and_exact_bin_metrics(
    result, shots
):
    edges = sorted(row["upper_edge"] for row in result)
    scores = np.array([shot["provider_xg"] for shot in shots])
    assert set(edges) <= set(scores) and sum(row["shots"] for row in result) == len(
        shots
    )
    for quantile in np.arange(1, 10) / 10 if shots else []:
        assert any(
            (scores < edge).mean() <= quantile + 0.001
            and (scores <= edge).mean() >= quantile - 0.001
            for edge in edges
        )
    expected = [
        summarize_bin(
            [shot for shot in shots if low < shot["provider_xg"] <= high], "provider_xg"
        )
        | dict(bin=i, upper_edge=high)
        for i, (low, high) in enumerate(zip([-np.inf, *edges], edges))
    ]
    assert_rows_equal(result, expected)


@covers_queries("goals_above_xg_interval")
def test_bootstrap_interval_matches_reference_distribution(result, shots):
    shots_by_competition = group_rows(
        (shot for shot in shots if "competition_id" in shot), "competition_id"
    )
    assert sorted(row["competition_id"] for row in result) == sorted(
        shots_by_competition
    )
    for row in result:
        match_groups = group_rows(
            shots_by_competition[row["competition_id"]], "match_id"
        ).values()
        residuals = np.array(
            [
                sum(shot["goal"] - shot["provider_xg"] for shot in group)
                for group in match_groups
            ]
        )
        replicates = (
            np.random.default_rng(0)
            .choice(residuals, (200_000, len(residuals)))
            .sum(axis=1)
        )
        assert (row["matches"], row["difference"]) == (
            len(residuals),
            pytest.approx(residuals.sum()),
        )
        assert row["std_error"] == pytest.approx(
            residuals.std() * len(residuals) ** 0.5, rel=0.1
        )
        for bound, quantile in (("lower_bound", 0.025), ("upper_bound", 0.975)):
            low, high = np.quantile(replicates, [quantile - 0.02, quantile + 0.02])
            assert low - 1e-9 <= row[bound] <= high + 1e-9
