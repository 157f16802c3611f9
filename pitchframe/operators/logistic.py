"""The xG model: logistic regression on standardised features, with an L2 penalty on all weights but the intercept.

The objective is the summed log loss plus half the summed squared weights. Cross-validation and ablation need six to
eight such models on overlapping training sets. Fitting them separately with MLlib takes about twenty passes each;
Newton's method needs about six, and one grouped aggregation yields the gradient and Hessian of every model at once.
Only those aggregates, a few dozen numbers per model, are collected to the driver.
"""

import math
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr, lit

from pitchframe.operators.shots import FEATURES, shot_count_aggregates

_MAX_ITERATIONS = 100

# Newton's method converges quadratically, so a step this small leaves only rounding error.
_STEP_TOLERANCE = 1e-6


def _double_literal(value: float) -> str:
    return f"{float(value)!r}D"


def _matrix_literal(rows) -> str:
    """Build a nested SQL array literal. Codegen references it, so compiled code is reused when only values change."""
    arrays = (f"array({', '.join(map(_double_literal, row))})" for row in rows)
    return f"array({', '.join(arrays)})"


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and scale. The scale is the population standard deviation, or 1 for a constant feature."""

    means: dict[str, float]
    scales: dict[str, float]

    @staticmethod
    def aggregates(features: Sequence[str]) -> list[Column]:
        """Build the aggregates for `from_row`. Constants are detected by min = max, as variance has rounding error."""
        values = [f"double({name})" for name in features]
        means = ", ".join(
            f"IF(min({v}) = max({v}), min({v}), avg({v}))" for v in values
        )
        scales = ", ".join(
            f"IF(min({v}) = max({v}), 1D, stddev_pop({v}))" for v in values
        )
        return [expr(f"array({means}) AS means"), expr(f"array({scales}) AS scales")]

    @classmethod
    def from_row(cls, features: Sequence[str], row: Row) -> "Scaling":
        return cls(dict(zip(features, row.means)), dict(zip(features, row.scales)))

    def of(self, features: Sequence[str]) -> "Scaling":
        return Scaling(
            {name: self.means[name] for name in features},
            {name: self.scales[name] for name in features},
        )

    def z_score(self, name: str) -> str:
        return f"(double({name}) - {_double_literal(self.means[name])}) / {_double_literal(self.scales[name])}"


@dataclass(frozen=True)
class XgModel:
    """A fitted model, with the shot and goal counts of its training set."""

    scaling: Scaling
    weights: dict[str, float]
    intercept: float
    shots: int
    goals: int


def goal_probability(model: XgModel | None) -> Column:
    """Return a shot's predicted xG as a native expression for batch or streaming use. Null if `model` is None."""
    if model is None:
        return lit(None).cast("double")
    terms = (
        f"{_double_literal(weight)} * ({model.scaling.z_score(name)})"
        for name, weight in model.weights.items()
    )
    return expr(
        f"1 / (1 + exp(-({' + '.join([_double_literal(model.intercept), *terms])})))"
    )


class TrainingSpec(NamedTuple):
    """Training configuration for one model: a SQL predicate that selects its shots, and its features."""

    where: str = "true"
    features: tuple[str, ...] = FEATURES


class _NewtonSolver:
    """Newton solver for one model's coefficients, intercept first. A step that increases the objective is halved."""

    def __init__(self, size: int, shots: int, goals: int):
        self.point = np.r_[math.log(goals / (shots - goals)), np.zeros(size - 1)]
        self.converged = False
        self._penalty = np.r_[0.0, np.ones(size - 1)]
        self._best = (math.inf, self.point)

    def advance(self, aggregates: Row) -> None:
        objective = aggregates.loss + self._penalty @ self.point**2 / 2
        if objective > self._best[0] * (1 + 1e-9):
            self.point = (self.point + self._best[1]) / 2
            return
        self._best = (objective, self.point)
        hessian = np.zeros((len(self.point),) * 2)
        hessian[np.triu_indices_from(hessian)] = aggregates.curvature
        hessian += np.triu(hessian, 1).T + np.diag(self._penalty)
        step = np.linalg.solve(
            hessian, aggregates.gradient + self._penalty * self.point
        )
        self.point = self.point - step
        self.converged = np.abs(step).max() < _STEP_TOLERANCE


def _design(
    training_rows: DataFrame, features: Sequence[str], scalings: list[Scaling]
) -> DataFrame:
    """Build the design matrix: intercept z0 = 1 and z1, z2, ... standardised per model. Unused features are 0."""
    means = _matrix_literal(
        [scaling.means.get(name, 0) for name in features] for scaling in scalings
    )
    factors = _matrix_literal(
        [1 / scaling.scales.get(name, math.inf) for name in features]
        for scaling in scalings
    )
    with_scaling = training_rows.selectExpr(
        "*", f"{means}[model] AS means", f"{factors}[model] AS factors"
    )
    z_scores = (
        f"(double({name}) - means[{i}]) * factors[{i}] AS z{i + 1}"
        for i, name in enumerate(features)
    )
    return with_scaling.selectExpr(
        "model", "double(goal) AS label", "1D AS z0", *z_scores
    )


def _minimise(
    design_matrix: DataFrame,
    size: int,
    num_models: int,
    solvers: dict[int, _NewtonSolver],
) -> None:
    margin = " + ".join(f"point[{i}] * z{i}" for i in range(size))
    gradient = ", ".join(f"sum((p - label) * z{i})" for i in range(size))
    hessian = ", ".join(
        f"sum(p * (1 - p) * z{i} * z{j})" for i, j in zip(*np.triu_indices(size))
    )
    aggregates = [
        expr(
            "sum(greatest(margin, 0) - label * margin + log1p(exp(-abs(margin)))) AS loss"
        ),
        expr(f"array({gradient}) AS gradient"),
        expr(f"array({hessian}) AS curvature"),
    ]
    for _ in range(_MAX_ITERATIONS):
        if all(solver.converged for solver in solvers.values()):
            return
        coefficients = _matrix_literal(
            solvers[i].point if i in solvers else np.zeros(size)
            for i in range(num_models)
        )
        scored = design_matrix.selectExpr(
            "*",
            f"{coefficients}[model] AS point",
            f"{margin} AS margin",
            "1 / (1 + exp(-margin)) AS p",
        )
        for row in scored.groupBy("model").agg(*aggregates).collect():
            if row.model in solvers:
                solvers[row.model].advance(row)
    raise ArithmeticError("The xG model did not converge.")


def fit_models(
    shots: DataFrame, specs: dict[Hashable, TrainingSpec]
) -> dict[Hashable, XgModel | None]:
    """Fit all models together. `shots` is scanned several times, so it should be checkpointed.

    The result is None for any model whose training set has no goals or no misses.
    """
    features = list(
        dict.fromkeys(name for spec in specs.values() for name in spec.features)
    )
    predicates = ", ".join(spec.where for spec in specs.values())
    training_rows = shots.selectExpr(
        "goal", *features, f"posexplode(array({predicates})) AS (model, used)"
    ).where("used")
    stats = (
        training_rows.groupBy("model")
        .agg(*shot_count_aggregates(), *Scaling.aggregates(features))
        .collect()
    )

    trainable = {row.model: row for row in stats if 0 < row.goals < row.shots}
    scalings = [
        (
            Scaling.from_row(features, trainable[model_id]).of(spec.features)
            if model_id in trainable
            else Scaling({}, {})
        )
        for model_id, spec in enumerate(specs.values())
    ]
    solvers = {
        model_id: _NewtonSolver(len(features) + 1, row.shots, row.goals)
        for model_id, row in trainable.items()
    }
    _minimise(
        _design(training_rows, features, scalings),
        len(features) + 1,
        len(specs),
        solvers,
    )

    def build_model(model_id: int) -> XgModel:
        intercept, *weights = solvers[model_id].point.tolist()
        model_weights = {
            name: weight
            for name, weight in zip(features, weights)
            if name in scalings[model_id].means
        }
        return XgModel(
            scalings[model_id],
            model_weights,
            intercept,
            trainable[model_id].shots,
            trainable[model_id].goals,
        )

    return {
        name: build_model(model_id) if model_id in trainable else None
        for model_id, name in enumerate(specs)
    }
