"""Opponent-adjusted pressing ratings.

A side's defensive actions are modelled as league rate x opponent passes x its own `press` x the opponent's
`exposure`, and a prior shrinks both ratings towards 1. Given the exposures, every press has a closed form, and vice
versa.

Teams mostly play within their competition, so they are partitioned into blocks. In each iteration, a join aggregates
every team's cross-block terms, and each block then solves for its own ratings with those sums held fixed. The number
of iterations depends on how strongly the blocks are coupled, not on how many there are.

Plain updates converge slowly once teams have many actions. Updates within a block therefore use successive
over-relaxation (Young, 1954), with a bounded factor derived from the coupling strength. No cross-block factor can be
estimated from one block, especially if a team plays in many competitions. The outer loop instead uses Anderson
acceleration (Anderson, 1965): each iteration starts from the weighted combination of recent results that minimises
their combined step. Only one row per iteration in the history is collected to the driver.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    mode,
    zip_with,
)

from pitchframe.functions.frames import union_all
from pitchframe.functions.numbers import total
from pitchframe.operators.pressing import count_pressing_by_side
from pitchframe.workspace import checkpoint

# Competitions with more teams than this are hash-partitioned, limiting each task to about a million pairs.
MAX_TEAMS_PER_BLOCK = 1000

_MAX_UPDATES = 100_000
_HISTORY_SIZE = 32

# Maps each rating to (opposite rating, actions column, passes column).
_RATINGS = {
    "press": ("exposure", "actions", "passes"),
    "exposure": ("press", "actions_faced", "passes_made"),
}
_COUNT_COLUMNS = ("sides", "actions", "passes", "actions_faced", "passes_made")

_STATIC_COLUMNS = ("team_id", "block", "sides", "actions", "actions_faced")
# Per-rating history of each recent iteration's result and step, in log space and newest first.
_HISTORY_COLUMNS = tuple(
    f"{name}_{part}" for name in _RATINGS for part in ("results", "steps")
)
_STATE_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in _STATIC_COLUMNS),
        *(f"{name} array<double>" for name in _HISTORY_COLUMNS),
    ]
)


def pressing_ratings(
    matches: DataFrame,
    events: DataFrame,
    prior: float = 10.0,
    tolerance: float = 1e-11,
    block_teams: int = MAX_TEAMS_PER_BLOCK,
) -> DataFrame:
    """Compute each team's `press` and `exposure`, where 1 is average, and the number of `sides` used for its press.

    Sides that faced no passes carry no pressing information and are excluded. `prior` is in defensive actions.
    """
    matchups = checkpoint(_aggregate_matchups(matches, events))
    teams = checkpoint(_assign_team_blocks(matchups, block_teams))
    pairs = matchups.groupBy("team_id", "opp_id").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS[1:])
    )
    pairs = pairs.join(teams.select("team_id", "block"), "team_id")
    pairs = checkpoint(
        pairs.join(
            teams.selectExpr("team_id AS opp_id", "block AS opp_block"), "opp_id"
        )
    )
    intra_block_pairs = pairs.where("block = opp_block").select(
        "block", "team_id", "opp_id", "passes", "passes_made"
    )
    cross_block_pairs = pairs.where("block <> opp_block").select(
        *intra_block_pairs.columns
    )
    total_passes, total_actions = pairs.agg(total("passes"), total("actions")).first()

    def solve_group(rows: pa.Table) -> pa.Table:
        return _solve_block(
            rows, total_actions / max(total_passes, 1), prior, tolerance
        )

    initial_values = dict.fromkeys(_RATINGS, lit(1.0)) | dict.fromkeys(
        _HISTORY_COLUMNS, array().cast("array<double>")
    )
    state = (
        teams.where("team_id IS NOT NULL")
        .select(*_STATIC_COLUMNS)
        .withColumns(initial_values)
    )
    gram_matrix = np.zeros((0, 0))
    for _ in range(_MAX_UPDATES):
        # Blocks are small but compute-heavy, so Spark's size-based coalescing would put them all in one task.
        num_partitions = matches.sparkSession.sparkContext.defaultParallelism
        blocks = union_all(
            [
                state,
                _compute_cross_block_sums(state, cross_block_pairs),
                intra_block_pairs,
            ]
        ).repartition(num_partitions, "block")
        state = checkpoint(
            blocks.groupBy("block").applyInArrow(solve_group, _STATE_SCHEMA)
        )
        max_step, inner_products = _compute_step_stats(state, prior)
        if max_step <= tolerance:
            return state.selectExpr(
                "team_id",
                "sides",
                *(f"exp({name}_results[0]) AS {name}" for name in _RATINGS),
            )
        gram_matrix = np.pad(gram_matrix, (1, 0))[
            : len(inner_products), : len(inner_products)
        ]
        gram_matrix[0] = gram_matrix[:, 0] = inner_products
        weights = _solve_mixing_weights(gram_matrix)
        state = state.withColumns(
            {
                name: _extrapolate_rating(col(f"{name}_results"), weights)
                for name in _RATINGS
            }
        )
    raise ArithmeticError("The pressing ratings did not converge.")


def _compute_cross_block_sums(
    state: DataFrame, cross_block_pairs: DataFrame
) -> DataFrame:
    """Sum each team's passes faced and made against opponents in other blocks, weighted by opponent rating."""
    with_opp_ratings = cross_block_pairs.join(
        state.selectExpr("team_id AS opp_id", *_RATINGS), "opp_id"
    )
    sums = (
        expr(f"sum({passes_col} * {opposite}) AS outside_{name}")
        for name, (opposite, _, passes_col) in _RATINGS.items()
    )
    return with_opp_ratings.groupBy("block", "team_id").agg(*sums)


def _compute_step_stats(state: DataFrame, prior: float) -> tuple[float, list[float]]:
    """Return the latest step's max norm and its action-weighted inner product with each step in the history."""
    stack_args = (
        f"{name}_steps, {actions_col}" for name, (_, actions_col, _) in _RATINGS.items()
    )
    steps = state.selectExpr(f"stack(2, {', '.join(stack_args)}) AS (steps, actions)")
    by_age = steps.selectExpr(
        "actions", "steps[0] AS latest", "posexplode(steps) AS (age, step)"
    ).groupBy("age")
    inner_product = F.sum((col("actions") + prior) * expr("latest * step")).alias(
        "product"
    )
    stats = sorted(
        by_age.agg(inner_product, expr("max(abs(step)) AS longest")).collect()
    )
    return stats[0].longest if stats else 0.0, [row.product for row in stats]


def _solve_mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Solve for the Anderson mixing weights, which sum to 1 and minimise the norm of the combined step."""
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    # Steps may be collinear, so a small ridge term keeps the system non-singular.
    weights = scale * np.linalg.solve(
        gram_matrix * np.outer(scale, scale) + 1e-10 * np.eye(len(scale)), scale
    )
    return weights / weights.sum()


def _extrapolate_rating(history: Column, weights: np.ndarray) -> Column:
    """Extrapolate a rating from its weighted log-space history, clipped to within a factor of e of the latest value."""
    terms = zip_with(
        history,
        lit(weights.tolist()),
        lambda log_rating, weight: weight * (log_rating - history[0]),
    )
    delta = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return exp(history[0] + greatest(least(delta, lit(1.0)), lit(-1.0)))


def _aggregate_matchups(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Sum the defensive actions and passes, both made and faced, per competition, team and opponent."""
    sides = count_pressing_by_side(matches, events, "competition_id").withColumn(
        "counts", expr("bigint(opp_passes > 0)")
    )
    stack_expr = f"""stack(2,
        team_id, opp_id, counts, counts * def_actions, opp_passes, 0L, 0L,
        opp_id, team_id, 0L, 0L, 0L, counts * def_actions, opp_passes
    ) AS (team_id, opp_id, {", ".join(_COUNT_COLUMNS)})"""
    per_pair = sides.selectExpr("competition_id", stack_expr).groupBy(
        "competition_id", "team_id", "opp_id"
    )
    return per_pair.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _assign_team_blocks(matchups: DataFrame, block_teams: int) -> DataFrame:
    """Return each team's totals and `block`: the competition where it had most opponents, hash-split if too large."""
    teams = matchups.groupBy("team_id").agg(
        mode("competition_id", deterministic=True).alias("home"),
        *(F.sum(name).alias(name) for name in _STATIC_COLUMNS[2:]),
    )
    block_counts = teams.groupBy("home").agg(
        ceil(count("*") / block_teams).alias("parts")
    )
    block_id = expr("xxhash64(home, pmod(hash(team_id), parts))")
    return teams.join(checkpoint(block_counts), "home").withColumn("block", block_id)


def _relaxation_factor(actions: float, prior_weight: float) -> float:
    """Return the optimal over-relaxation (omega - 1) for ratings coupled by `actions` and shrunk by `prior_weight`."""
    return 2 / (1 + math.sqrt(1 - (actions / (actions + prior_weight)) ** 2)) - 1


def _relative_difference(target: np.ndarray, rating: np.ndarray) -> np.ndarray:
    return (target - rating) / np.maximum(target, rating)


def _solve_block(
    rows: pa.Table, league_rate: float, prior: float, tolerance: float
) -> pa.Table:
    """Compute a block's next state from its team rows, cross-block sums and intra-block pairs."""
    rows = rows.sort_by([("team_id", "ascending"), ("opp_id", "ascending")])
    teams, cross_block_sums, pairs = (
        rows.filter(rows[name].is_valid())
        for name in ("press", "outside_press", "opp_id")
    )
    team_idx, opponent_idx, cross_block_idx = (
        np.searchsorted(teams["team_id"], ids)
        for ids in (pairs["team_id"], pairs["opp_id"], cross_block_sums["team_id"])
    )
    initial_ratings = {name: teams[name].to_numpy() for name in _RATINGS}
    terms = {}
    for name, (opposite, actions_col, passes_col) in _RATINGS.items():
        cross_block = league_rate * np.bincount(
            cross_block_idx, cross_block_sums[f"outside_{name}"].to_numpy(), len(teams)
        )
        terms[name] = (
            opposite,
            prior + teams[actions_col].to_numpy(),
            cross_block,
            league_rate * pairs[passes_col].to_numpy(),
        )

    prior_weight = prior * len(teams)
    ratings = dict(initial_ratings)
    targets = {}
    relaxation = _relaxation_factor(teams["actions"].to_numpy().sum(), prior_weight)
    for _ in range(_MAX_UPDATES):
        max_residual = 0.0
        for name, (opposite, observed, cross_block, weights) in terms.items():
            intra_block = np.bincount(
                team_idx, weights * ratings[opposite][opponent_idx], len(teams)
            )
            targets[name] = observed / (prior + cross_block + intra_block)
            residual = _relative_difference(targets[name], ratings[name])
            ratings[name], max_residual = targets[name] * (
                1 + relaxation * residual
            ), max(max_residual, np.abs(residual).max())
        # Anderson mixing amplifies step errors, so converge to a tiny fraction of the block's total change.
        max_change = max(
            np.abs(_relative_difference(targets[name], initial_ratings[name])).max()
            for name in _RATINGS
        )
        if max_residual <= max(tolerance / 200, max_change * 1e-7):
            break

    history = {}
    for name, target in targets.items():
        for column, latest in (f"{name}_results", target), (
            f"{name}_steps",
            target / initial_ratings[name],
        ):
            previous = (
                teams[column]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(teams), -1)
            )
            history[column] = list(
                np.column_stack([np.log(latest), previous[:, : _HISTORY_SIZE - 1]])
            )
    return pa.table({name: teams[name] for name in _STATIC_COLUMNS} | history)
