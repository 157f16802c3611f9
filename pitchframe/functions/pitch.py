"""Pitch geometry, in the coordinates of a team attacking towards the goal line at x = PITCH_LENGTH."""

from pyspark.sql import Column
from pyspark.sql.functions import atan2, hypot

from pitchframe.vocabulary import GOAL_CENTRE_Y, GOAL_WIDTH, PITCH_LENGTH, PITCH_WIDTH

_POSTS_Y = (GOAL_CENTRE_Y - GOAL_WIDTH // 2, GOAL_CENTRE_Y + GOAL_WIDTH // 2)


def is_on_pitch(
    x: Column, y: Column, length: int = PITCH_LENGTH, width: int = PITCH_WIDTH
) -> Column:
    """Return whether a point is on the pitch, lines included. Null if one coordinate is null and none is out of range."""
    return x.between(0, length) & y.between(0, width)


def goal_distance(x: Column, y: Column) -> Column:
    """Return the distance to the centre of the goal."""
    return hypot(PITCH_LENGTH - x, GOAL_CENTRE_Y - y)


def goal_angle(x: Column, y: Column) -> Column:
    """Return the angle in radians between the vectors to the two posts, using their cross and dot products.

    The angle is 0 on a post, pi between the posts and negative behind the goal line.
    """
    dx = PITCH_LENGTH - x
    first_dy, second_dy = (post_y - y for post_y in _POSTS_Y)
    return atan2(dx * GOAL_WIDTH, dx * dx + first_dy * second_dy)


def blocks_goal(x: Column, y: Column, player_x: Column, player_y: Column) -> Column:
    """Return whether a player is inside or on the triangle formed by the shot and the posts. Exact for decimals.

    Returns false for a shot from the goal line, where the triangle is degenerate.
    """
    dx = PITCH_LENGTH - x
    first_cross, second_cross = (
        dx * (player_y - y) - (post_y - y) * (player_x - x) for post_y in _POSTS_Y
    )
    blocks_from_front = (
        (dx > 0) & (player_x <= PITCH_LENGTH) & (first_cross >= 0) & (second_cross <= 0)
    )
    blocks_from_behind = (
        (dx < 0) & (player_x >= PITCH_LENGTH) & (first_cross <= 0) & (second_cross >= 0)
    )
    return blocks_from_front | blocks_from_behind
