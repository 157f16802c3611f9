"""Hand-calculated results for two small synthetic matches. Every check reports a failure; all boundary values pass."""

import datetime
import json
from decimal import Decimal

import pytest

from pitchframe.queries import expected_goals, quality, team_play
from pitchframe.vocabulary import PERIOD_START_MINUTES
from tests.support.dataset import Dataset


def make_event(
    key: str,
    period: int,
    ts_ms: int,
    kind: str,
    player: int | None,
    x=None,
    y=40,
    payload=None,
    **overrides,
) -> dict:
    match_id, idx = map(int, key.split("/"))
    return {
        "event_id": key,
        "match_id": match_id,
        "idx": idx,
        "period_no": period,
        "ts_ms": ts_ms,
        "clock_minute": PERIOD_START_MINUTES[period] + ts_ms // 60000,
        "clock_second": ts_ms // 1000 % 60,
        "event_type": kind,
        "play_pattern": "Regular Play",
        "team_id": player and player // 100,
        "player_id": player,
        "x": x and Decimal(x),
        "y": x and Decimal(y),
        "under_pressure": False,
        "raw_json": json.dumps(payload or {}),
    } | overrides


def make_shot(
    key: str,
    period: int,
    ts_ms: int,
    player: int,
    kind: str,
    outcome: str,
    xg: str | None,
) -> dict:
    shot_fields = dict(
        shot_type=kind,
        shot_outcome=outcome,
        shot_xg=xg and Decimal(xg),
        shot_body_part="Left Foot",
    )
    return make_event(key, period, ts_ms, "Shot", player, 108, **shot_fields)


def make_type_payload(action: str, type_name: str) -> dict:
    return {action: {"type": {"name": type_name}}}


def match(match_id: int, home_id: int, away_id: int, home_score: int) -> dict:
    teams = dict(
        home_team_id=home_id,
        home_team="_ABC"[home_id],
        away_team_id=away_id,
        away_team="_ABC"[away_id],
    )
    season = dict(
        competition_id=1, season_id=1, match_date=datetime.date(2024, 1, match_id)
    )
    return dict(match_id=match_id, home_score=home_score, away_score=0) | teams | season


EVENTS = [
    make_event(
        "1/1",
        1,
        10_000,
        "Pass",
        101,
        "71.99",
        pass_recipient_id=102,
        related_events=["1/2"],
    ),
    make_event("1/2", 1, 9_000, "Pass", 102, 72, pass_recipient_id=201),
    make_event(
        "1/3",
        1,
        7_999,
        "Pass",
        201,
        30,
        pass_recipient_id=999,
        related_events=["1/1", "1/4"],
    ),
    make_event(
        "1/4", 1, 60_000, "Pass", 202, 30, 0, make_type_payload("pass", "Throw-in")
    ),
    make_event("1/5", 1, 120_000, "Interception", 103, "48.01"),
    make_event(
        "1/6", 1, 180_000, "Duel", 201, 48, payload=make_type_payload("duel", "Tackle")
    ),
    make_event(
        "1/7",
        1,
        240_000,
        "Duel",
        201,
        60,
        payload=make_type_payload("duel", "Aerial Lost"),
    ),
    make_event(
        "1/8", 1, 300_000, "Duel", 201, 60, payload=make_type_payload("duel", "Tackle")
    ),
    make_shot("1/9", 1, 360_000, 101, "Open Play", "Goal", "0.3"),
    make_event(
        "1/10",
        2,
        0,
        "Substitution",
        102,
        payload={"substitution": {"replacement": {"id": 103}}},
    ),
    make_event("1/11", 2, 60_000, "Bad Behaviour", 102, card="Yellow Card"),
    make_event(
        "1/12",
        2,
        120_000,
        "Carry",
        102,
        120,
        80,
        end_x=Decimal("120.01"),
        end_y=Decimal(80),
    ),
    make_event("1/13", 2, 180_000, "Foul Committed", 202, 50, card="Second Yellow"),
    make_event("1/14", 2, 240_000, "Player Off", 202),
    make_event("1/15", 2, 300_000, "Pressure", 202, 50, related_events=["9/9", "2/1"]),
    make_event("1/16", 3, 0, "Own Goal For", None, team_id=1),
    make_shot("1/17", 4, 0, 201, "Penalty", "Saved", None),
    make_shot("1/18", 5, 0, 201, "Penalty", "Goal", "0.78"),
    make_event("2/1", 1, 0, "Pass", 201, 20, pass_recipient_id=202),
    make_event("2/2", 1, 60_000, "Pass", 301, 20, pass_recipient_id=302),
    make_event("2/3", 1, 120_000, "Dribbled Past", 201, 70),
]
SQUADS = {1: (101, 102, 103, 201, 202), 2: (201, 202, 301, 302)}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    lineups = [
        dict(
            match_id=match_id,
            team_id=player // 100,
            player_id=player,
            player_name=f"Player {player}",
        )
        for match_id, players in SQUADS.items()
        for player in players
    ]
    tables = dict(
        stored_matches=[match(1, 1, 2, 2), match(2, 2, 3, 1)],
        stored_lineups=lineups,
        stored_events=EVENTS,
    )
    return Dataset.write(tmp_path_factory.mktemp("example"), **tables).path


EXPECTED_ROWS_BY_QUERY = {
    quality.goal_mismatch: [(2, "B", "C", 1, 0, 0, 0)],
    quality.events_after_red_card: [(1, 202, "Second Yellow", 48, 15, 50, "Pressure")],
    quality.events_outside_sub_window: [
        (1, "after going off", 102, 45, 47, "Carry"),
        (1, "before coming on", 103, 45, 2, "Interception"),
    ],
    quality.bad_pass_recipient: [
        (1, 2, 0, 1, 102, 201, 2),
        (1, 3, 0, 2, 201, 999, None),
    ],
    quality.location_out_of_bounds: [(1, 12, 47, "Carry", 120, 80, 120.01, 80)],
    quality.broken_related_events: [
        (1, 15, "Pressure", "2/1"),
        (1, 15, "Pressure", "9/9"),
    ],
    quality.time_goes_backwards: [(1, 1, 3, "Pass", 7_999, 9_000)],
    quality.incomplete_shots: [(1, 17, 105, 201, None, 108, 40, "Saved")],
    quality.clock_consistency: [],
    quality.repair_timestamps: [
        (
            1,
            3,
            1,
            7_999,
            10_000,
            60_000,
            10_000,
            "time jumped back; set to that of the linked event",
        )
    ],
    team_play.team_ppda: [("A", 1, 1, 1, 1.0), ("B", 2, 2, 3, 0.67)],
    expected_goals.xg_coefficients: [],
    expected_goals.xg_out_of_fold: [(1, 9, True, 0.3, 0, None)],
    expected_goals.xg_calibration: [],
    expected_goals.goals_above_xg_interval: [(1, 1, 0.7, 0, 0.7, 0.7)],
}


@pytest.mark.parametrize(
    "query", EXPECTED_ROWS_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_returns_expected_rows(spark, example, query):
    assert (
        sorted(map(tuple, query(spark, example).collect()))
        == EXPECTED_ROWS_BY_QUERY[query]
    )


def test_qa_summary_creates_or_replaces_summary_and_check_views(spark, example, empty):
    quality.qa_summary(spark, example)
    assert [row.failures for row in spark.table("qa_summary").collect()] == [
        1,
        1,
        2,
        2,
        1,
        2,
        1,
        1,
    ]
    assert spark.table("qa_broken_related_events").count() == 2
    quality.qa_summary(spark, empty.path)
    assert [row.failures for row in spark.table("qa_summary").collect()] == [0] * 8


def test_team_ppda_registers_view(spark, example):
    team_play.team_ppda(spark, example)
    assert [
        row.team for row in spark.sql("SELECT team FROM analytics_team_ppda").collect()
    ] == ["B", "A"]
