"""The eight data quality checks. Each returns the failing rows, so an empty result is a pass.

Every check is scoped to a single match, so its result does not depend on which other matches are in the tables.
This allows batches and individual deliveries to be validated independently.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from pitchframe.functions.frames import cast_to_double
from pitchframe.functions.payload import with_payload_fields
from pitchframe.functions.pitch import is_on_pitch
from pitchframe.operators.sides import with_team_totals
from pitchframe.operators.timeline import TOLERANCE_MS, find_backward_jumps
from pitchframe.schema import SEASON, Tables
from pitchframe.vocabulary import (
    ALLOWED_AFTER_DISMISSAL,
    ALLOWED_FROM_BENCH,
    DISMISSAL_CARDS,
    PITCH_LENGTH,
    PITCH_WIDTH,
    SHOOTOUT_PERIOD,
)

# Goals that count towards the official score. An own goal is recorded as an event of the benefiting team.
IS_GOAL = f"period_no < {SHOOTOUT_PERIOD} AND (event_type = 'Shot' AND shot_outcome = 'Goal' OR event_type = 'Own Goal For')"

IS_INCOMPLETE_SHOT = (
    "event_type = 'Shot' AND (shot_xg IS NULL OR x IS NULL OR shot_outcome IS NULL)"
)


def goal_mismatch(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Return matches whose official score differs from the goal counts in their events."""
    goals = (
        events.where(IS_GOAL)
        .groupBy("match_id", "team_id")
        .agg(count("*").alias("goals"))
    )
    match_totals = with_team_totals(
        matches.drop(*SEASON, "match_date", "stage"),
        goals,
        {
            "home_from_events": ("goals", "home_team_id"),
            "away_from_events": ("goals", "away_team_id"),
        },
    )
    return match_totals.where(
        "home_score <> home_from_events OR away_score <> away_from_events"
    ).select(
        "match_id",
        "home_team",
        "away_team",
        "home_score",
        "home_from_events",
        "away_score",
        "away_from_events",
    )


def _filter_on_pitch_events(
    events: DataFrame, exempt_types: tuple[str, ...]
) -> DataFrame:
    """Keep events that require the player to be on the pitch."""
    on_pitch_events = events.where(~col("event_type").isin(*exempt_types))
    return on_pitch_events.select(
        "match_id", "player_id", "idx", "clock_minute", "event_type"
    )


def events_after_red_card(events: DataFrame) -> DataFrame:
    """Return on-pitch events by players already sent off, with one row per event and earlier dismissal."""
    dismissals = events.where(col("card").isin(*DISMISSAL_CARDS)).selectExpr(
        "match_id",
        "player_id",
        "card",
        "clock_minute AS card_minute",
        "idx AS card_idx",
    )
    joined = dismissals.join(
        _filter_on_pitch_events(events, ALLOWED_AFTER_DISMISSAL),
        ["match_id", "player_id"],
    )
    return joined.where("idx > card_idx").drop("card_idx")


def explode_substitutions(events: DataFrame) -> DataFrame:
    """Unpivot each substitution into two rows: the incoming player (`comes_on`) and the outgoing player."""
    substitutions = with_payload_fields(
        events.where("event_type = 'Substitution'"), "replacement_id"
    )
    return substitutions.selectExpr(
        "match_id",
        "idx AS sub_idx",
        "clock_minute AS sub_minute",
        "stack(2, true, replacement_id, false, player_id) AS (comes_on, player_id)",
    )


def find_events_outside_sub_window(events: DataFrame) -> DataFrame:
    """Join each substitution to the incoming player's earlier and the outgoing player's later on-pitch events."""
    joined = explode_substitutions(events).join(
        _filter_on_pitch_events(events, ALLOWED_FROM_BENCH), ["match_id", "player_id"]
    )
    violations = joined.where("IF(comes_on, idx < sub_idx, idx > sub_idx)")
    return violations.withColumn(
        "issue", expr("IF(comes_on, 'before coming on', 'after going off')")
    )


def events_outside_sub_window(events: DataFrame) -> DataFrame:
    """Return events by players before they were substituted on or after they went off. May contain duplicates."""
    violations = find_events_outside_sub_window(events)
    return violations.select(
        "match_id", "issue", "player_id", "sub_minute", "clock_minute", "event_type"
    )


def bad_pass_recipient(events: DataFrame, lineups: DataFrame) -> DataFrame:
    """Return passes to an opponent or a player in neither lineup, unless both players' teams are unknown."""
    passes = events.where("event_type = 'Pass' AND pass_recipient_id IS NOT NULL")
    recipient_teams = lineups.selectExpr(
        "match_id", "player_id AS pass_recipient_id", "team_id AS recipient_team_id"
    )
    joined = passes.join(recipient_teams, ["match_id", "pass_recipient_id"], "left")
    return joined.where("NOT recipient_team_id <=> team_id").select(
        "match_id",
        "idx",
        "clock_minute",
        "team_id",
        "player_id",
        "pass_recipient_id",
        "recipient_team_id",
    )


def is_off_pitch(length: int = PITCH_LENGTH, width: int = PITCH_WIDTH) -> Column:
    """Check whether an event starts or ends off the pitch. Null coordinates neither fail nor mask invalid ones."""
    start_in_bounds, end_in_bounds = (
        is_on_pitch(col(x), col(y), length, width)
        for x, y in (("x", "y"), ("end_x", "end_y"))
    )
    return ~(start_in_bounds & end_in_bounds)


def location_out_of_bounds(
    events: DataFrame, length: int = PITCH_LENGTH, width: int = PITCH_WIDTH
) -> DataFrame:
    """Return events that start or end off the pitch."""
    coordinates = ("x", "y", "end_x", "end_y")
    output_columns = ("match_id", "idx", "clock_minute", "event_type", *coordinates)
    violations = events.where(is_off_pitch(length, width)).select(*output_columns)
    return cast_to_double(violations, *coordinates)


def broken_related_events(events: DataFrame) -> DataFrame:
    """Return `related_events` references with no target event in the same match, one row per array element."""
    references = events.selectExpr(
        "match_id", "idx", "event_type", "explode(related_events) AS related_id"
    )
    targets = events.selectExpr("match_id", "event_id AS related_id")
    # Put the id first in the join keys so that the join's sort only needs to compare key prefixes.
    return references.join(targets, ["related_id", "match_id"], "left_anti").select(
        *references.columns
    )


def time_goes_backwards(
    events: DataFrame, tolerance_ms: int = TOLERANCE_MS
) -> DataFrame:
    """Return events whose timestamp decreases by more than the tolerance. A clock reset flags only its first event."""
    jumps = find_backward_jumps(events, tolerance_ms)
    return jumps.select(
        "match_id", "period_no", "idx", "event_type", "ts_ms", "prev_ts_ms"
    )


def incomplete_shots(events: DataFrame) -> DataFrame:
    """Return shots, including penalties, that are missing an xG value, an x coordinate or an outcome."""
    incomplete = events.where(IS_INCOMPLETE_SHOT)
    violations = incomplete.select(
        "match_id",
        "idx",
        "clock_minute",
        "player_id",
        "shot_xg",
        "x",
        "y",
        "shot_outcome",
    )
    return cast_to_double(violations, "shot_xg", "x", "y")


class Check(NamedTuple):
    """A check function with its report number and input table names."""

    number: int
    function: Callable[..., DataFrame]
    reads: tuple[str, ...] = ("events",)

    @property
    def name(self) -> str:
        return self.function.__name__

    @property
    def label(self) -> str:
        return f"{self.number} {self.name}"

    def run(self, tables: Tables) -> DataFrame:
        return self.function(*(getattr(tables, table) for table in self.reads))


# Summaries, scorecards and views are built from this registry. To add a check, list it here and its columns below.
CHECKS = (
    Check(1, goal_mismatch, ("matches", "events")),
    Check(2, events_after_red_card),
    Check(3, events_outside_sub_window),
    Check(4, bad_pass_recipient, ("events", "lineups")),
    Check(5, location_out_of_bounds),
    Check(6, broken_related_events),
    Check(7, time_goes_backwards),
    Check(8, incomplete_shots),
)
EVENT_CHECKS = tuple(check for check in CHECKS if check.reads == ("events",))

# All event columns read by the checks.
CHECKED_EVENT_COLUMNS = (
    "event_id",
    "match_id",
    "idx",
    "period_no",
    "ts_ms",
    "clock_minute",
    "event_type",
    "team_id",
    "player_id",
    "x",
    "y",
    "end_x",
    "end_y",
    "related_events",
    "pass_recipient_id",
    "shot_outcome",
    "shot_xg",
    "card",
    "replacement_id",
)
