"""Possession value: the xG eventually expected from possession in each zone, and the value added by each player."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, get, lit, when

from pitchframe.functions.numbers import clip, total
from pitchframe.functions.pitch import is_on_pitch
from pitchframe.vocabulary import PITCH_LENGTH, PITCH_WIDTH, SHOOTOUT_PERIOD
from pitchframe.workspace import checkpoint

CELL_SIZE = 10
GRID_COLUMNS = PITCH_LENGTH // CELL_SIZE
GRID_ROWS = PITCH_WIDTH // CELL_SIZE
NUM_CELLS = GRID_COLUMNS * GRID_ROWS


def _cell_index(x: str, y: str) -> Column:
    """Return a location's column-major cell index, or null off the pitch. Upper boundaries map to the last cells."""
    column = f"least(int({x}) DIV {CELL_SIZE}, {GRID_COLUMNS - 1})"
    row = f"least(int({y}) DIV {CELL_SIZE}, {GRID_ROWS - 1})"
    return when(
        is_on_pitch(col(x), col(y)), expr(f"int({column} * {GRID_ROWS} + {row})")
    )


def extract_ball_actions(events: DataFrame) -> DataFrame:
    """Select passes, carries and non-penalty shots with their `cell`. Completed in-bounds moves get an `end_cell`."""
    ball_events = events.where(
        f"period_no < {SHOOTOUT_PERIOD} AND event_type IN ('Pass', 'Carry', 'Shot') AND NOT shot_type <=> 'Penalty'"
    )
    is_shot = col("event_type") == "Shot"
    actions = ball_events.select(
        "match_id",
        "player_id",
        _cell_index("x", "y").alias("cell"),
        when(
            ~is_shot & col("pass_outcome").isNull(), _cell_index("end_x", "end_y")
        ).alias("end_cell"),
        is_shot.alias("is_shot"),
        when(is_shot, clip(col("shot_xg"), 0, 1)).alias("xg"),
    )
    return actions.where("cell IS NOT NULL")


def _count_transitions(actions: DataFrame) -> DataFrame:
    """Aggregate actions by start and end cell. Returns at most NUM_CELLS * (NUM_CELLS + 1) rows for any input size."""
    return actions.groupBy("cell", "end_cell").agg(
        count("*").alias("actions"),
        count_if("is_shot").alias("shots"),
        total("xg").cast("double").alias("xg"),
    )


def _solve_zone_values(transitions: DataFrame) -> Column:
    """Return an array of cell values: the minimal solution of value = (cell xG + sum of end cell values) / actions."""
    counts = transitions.fillna(NUM_CELLS, "end_cell").toArrow()
    cell = counts["cell"].to_numpy()
    end_cell = counts["end_cell"].to_numpy()
    count_matrix = np.zeros((NUM_CELLS, NUM_CELLS + 1))
    count_matrix[cell, end_cell] = counts["actions"].to_numpy()
    moves = count_matrix[:, :NUM_CELLS]
    xg = np.bincount(cell, counts["xg"].to_numpy(), NUM_CELLS)

    # Cells with no path to any xG have value 0. Excluding them gives the linear system a unique solution.
    reaches_xg = xg > 0
    for _ in range(NUM_CELLS):
        reaches_xg = reaches_xg | (moves @ reaches_xg > 0)
    values = np.zeros(NUM_CELLS)
    values[reaches_xg] = np.linalg.solve(
        (np.diag(count_matrix.sum(axis=1)) - moves)[np.ix_(reaches_xg, reaches_xg)],
        xg[reaches_xg],
    )
    return lit(values)


def possession_value_grid(events: DataFrame) -> DataFrame:
    """Return every grid cell with its `zone_value` and the counts of actions, shots and moves that start there."""
    transitions = checkpoint(_count_transitions(extract_ball_actions(events)))
    all_cells = events.sparkSession.range(NUM_CELLS, numPartitions=1).selectExpr(
        "int(id) AS cell"
    )
    cell_stats = (
        transitions.unionByName(all_cells, allowMissingColumns=True)
        .groupBy("cell")
        .agg(
            total("actions").alias("actions"),
            total("shots").alias("shots"),
            total(expr("IF(end_cell IS NULL, 0, actions)")).alias("moves"),
            get(_solve_zone_values(transitions), "cell").alias("zone_value"),
        )
    )
    return cell_stats.selectExpr(
        f"int(cell DIV {GRID_ROWS}) AS cell_x",
        f"cell % {GRID_ROWS} AS cell_y",
        "* EXCEPT (cell)",
    )


def player_possession_value(events: DataFrame) -> DataFrame:
    """Count each player's moves and sum their start and end zone values. The difference is the value added."""
    actions = extract_ball_actions(events)
    zone_values = _solve_zone_values(_count_transitions(actions))
    per_match = (
        actions.dropna(subset=["player_id", "end_cell"])
        .groupBy("player_id", "match_id")
        .agg(
            count("*").alias("moves"),
            F.sum(get(zone_values, "cell")).alias("start_value"),
            F.sum(get(zone_values, "end_cell")).alias("end_value"),
        )
    )
    return per_match.groupBy("player_id").agg(
        count("*").alias("matches"),
        *(F.sum(name).alias(name) for name in ("moves", "start_value", "end_value")),
    )
