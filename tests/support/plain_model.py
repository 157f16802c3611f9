"""In-memory reference implementation of the xG model and its evaluation metrics."""

import math
from fractions import Fraction

import numpy as np

from pitchframe.operators.shots import FEATURES
from tests.support.plain_loader import get_nested_value, parse_json


def _feature_matrix(shots: list[dict], features) -> np.ndarray:
    return np.array(
        [[float(shot[name]) for name in features] for shot in shots]
    ).reshape(len(shots), len(features))


class ReferenceModel:
    """L2-regularized logistic regression using a fixed Hessian bound: slow, but reaches the same optimum independently."""

    def __init__(self, shots: list[dict], features=FEATURES):
        self.features = features
        self.trained = len({shot["goal"] for shot in shots}) == 2
        if not self.trained:
            return
        values = _feature_matrix(shots, features)
        labels = np.array([shot["goal"] for shot in shots])
        self.means = values.mean(axis=0)
        self.scales = np.where(np.ptp(values, axis=0) == 0, 1, values.std(axis=0))
        design_matrix = self._design(shots)
        penalty = np.r_[np.ones(len(features)), 0]
        inv_hessian_bound = np.linalg.inv(
            design_matrix.T @ design_matrix / 4 + np.diag(penalty)
        )
        self.weights = np.zeros(len(penalty))
        for _ in range(2000):
            errors = 1 / (1 + np.exp(-design_matrix @ self.weights)) - labels
            self.weights -= inv_hessian_bound @ (
                design_matrix.T @ errors + penalty * self.weights
            )

    def _design(self, shots: list[dict]) -> np.ndarray:
        return np.c_[
            (_feature_matrix(shots, self.features) - self.means) / self.scales,
            np.ones(len(shots)),
        ]

    def score(self, shots: list[dict]) -> list[dict]:
        scores = (
            1 / (1 + np.exp(-self._design(shots) @ self.weights))
            if self.trained
            else [None] * len(shots)
        )
        return [shot | {"own_xg": score} for shot, score in zip(shots, scores)]

    def coefficients(self) -> list[dict]:
        columns = ("feature", "coefficient", "feature_mean", "feature_scale")
        rows = (
            zip(self.features, self.weights, self.means, self.scales)
            if self.trained
            else []
        )
        return [dict(zip(columns, row)) for row in rows]


def compute_metrics(shots: list[dict], score_col: str) -> dict:
    """Return counts, total score, log loss, Brier score and pairwise AUC. Score metrics are None if scores are missing."""
    counts = {"shots": len(shots), "goals": sum(shot["goal"] for shot in shots)}
    if not shots or shots[0][score_col] is None:
        return counts | dict.fromkeys(("total", "log_loss", "brier", "auc"))
    labels = np.array([shot["goal"] for shot in shots])
    scores = _feature_matrix(shots, [score_col])[:, 0]
    clipped = scores.clip(2.0**-52, 1 - 2.0**-52)
    pair_signs = np.sign(np.subtract.outer(scores[labels], scores[~labels]))
    return counts | {
        "total": scores.sum(),
        "log_loss": -np.log(np.where(labels, clipped, 1 - clipped)).mean(),
        "brier": ((scores - labels) ** 2).mean(),
        "auc": (pair_signs.mean() + 1) / 2 if pair_signs.size else None,
    }


def compute_calibration_table(shots: list[dict], score_col: str) -> list[dict]:
    """Compute the calibration table, using exact fractions for the decile bin edges."""
    sorted_scores = sorted(
        Fraction(shot[score_col]) for shot in shots if shot[score_col] is not None
    )
    positions = (
        [Fraction((len(sorted_scores) - 1) * decile, 10) for decile in range(11)]
        if sorted_scores
        else []
    )
    edges = sorted(
        {
            sorted_scores[int(p)]
            + (sorted_scores[math.ceil(p)] - sorted_scores[int(p)]) * (p % 1)
            for p in positions
        }
    )
    table = []
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        bin_shots = [
            shot
            for shot in shots
            if (low if i else -math.inf) < Fraction(shot[score_col]) <= high
        ]
        if bin_shots:
            table.append(
                summarize_bin(bin_shots, score_col)
                | {"bin": i, "lower_edge": float(low), "upper_edge": float(high)}
            )
    return table


def summarize_bin(shots: list[dict], score_col: str) -> dict:
    metrics = compute_metrics(shots, score_col)
    return metrics | {
        "predicted": metrics["total"] / len(shots),
        "actual": metrics["goals"] / len(shots),
    }


def extract_event_features(event: dict) -> dict:
    """Return a parsed event with all seven model features. The angle between the posts is computed with complex numbers."""
    location = complex(event["x"], event["y"])
    rotation = (120 + 44j - location) * (120 + 36j - location).conjugate()
    first_time = get_nested_value(parse_json(event["raw_json"]), "shot.first_time")
    return event | {
        "distance": abs(120 + 40j - location),
        "angle": math.atan2(rotation.imag + 0.0, rotation.real + 0.0),
        "header": event["shot_body_part"] == "Head",
        "free_kick": event["shot_type"] == "Free Kick",
        "first_time": first_time is True or first_time == "true",
        "counter": event["play_pattern"] == "From Counter",
    }


def extract_freeze_frame_features(event: dict) -> dict:
    """Extract freeze-frame features. A point is inside the shot triangle if its three sub-triangles sum to the full area."""

    def double_area(a, b, c):
        return abs((b[0] - a[0]) * (c[1] - a[1]) - (c[0] - a[0]) * (b[1] - a[1]))

    freeze_frame = get_nested_value(parse_json(event["raw_json"]), "shot.freeze_frame")
    opponents = [
        entry
        for entry in (freeze_frame if isinstance(freeze_frame, list) else [])
        if entry.get("teammate") is False and len(entry.get("location") or []) == 2
    ]
    keepers = [
        entry["location"]
        for entry in opponents
        if get_nested_value(entry, "position.name") == "Goalkeeper"
    ]
    defenders = [
        entry["location"]
        for entry in opponents
        if get_nested_value(entry, "position.name") != "Goalkeeper"
    ]
    a = (event["x"], event["y"])
    b = (120, 36)
    c = (120, 44)
    blockers = [
        p
        for p in defenders
        if 0
        < double_area(a, b, c)
        == double_area(p, b, c) + double_area(a, p, c) + double_area(a, b, p)
    ]
    return {
        "has_frame": bool(opponents),
        "blockers": len(blockers),
        "keeper_offset": abs(keepers[0][1] - 40) if keepers else 0,
    }
