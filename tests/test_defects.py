"""Test the defect report on synthetic matches with an injected defect, random noise and load errors."""

import datetime
import json
import random
import uuid
from collections import Counter

from pitchframe.queries import quality
from tests.support.dataset import Dataset, collect_as_dicts, covers_queries
from tests.support.plain_loader import parse_json, read_event

EVENT_TYPES = ("Pressure", "Ball Receipt", "Clearance", "Dribble")
MATCH_COUNT = 24


def make_valid_raw_events(match_id: int) -> list[dict]:
    """Build twenty raw events across five players, followed by a Ball Receipt and a Half End."""
    return [
        {
            "id": str(uuid.UUID(int=match_id * 100 + idx)),
            "index": idx,
            "period": 1,
            "timestamp": f"00:{idx + 1:02d}:00",
            "type": {"name": event_type},
            "team": {"id": 1},
            "player": {"id": (idx + match_id) % 5},
            "location": [60, 40],
        }
        for idx, event_type in enumerate(
            [*(EVENT_TYPES * 5), "Ball Receipt", "Half End"]
        )
    ]


def parse_events(match_id: int, raw_events: list[dict]) -> list[dict]:
    return [
        read_event(parse_json(json.dumps(raw_event))) | {"match_id": match_id}
        for raw_event in raw_events
    ]


def write_dataset(folder, make_events, home_score: int = 0) -> Dataset:
    match_result = dict(
        home_team_id=1, away_team_id=2, home_score=home_score, away_score=0
    )
    matches = [
        dict(
            match_id=m,
            competition_id=m % 5,
            season_id=1,
            match_date=datetime.date(2024, 1, m + 1),
        )
        | match_result
        for m in range(MATCH_COUNT)
    ]
    return Dataset.write(
        folder,
        stored_matches=matches,
        stored_events=sum(map(make_events, range(MATCH_COUNT)), []),
    )


def test_failure_caused_by_another_corrupted_event_is_load_error(spark, tmp_path):
    def make_corrupted_events(match_id: int) -> list[dict]:
        raw_events = make_valid_raw_events(match_id)
        raw_events[3] |= {
            "type": {"name": "Shot"},
            "shot": {"outcome": {"name": "Goal"}, "provider_xg": 0.1},
        }
        raw_events[8]["related_events"] = [raw_events[7]["id"]]
        events = parse_events(match_id, raw_events)
        events[3]["event_type"] = "shot"
        events[5]["card"] = "Red Card"
        events[7]["event_id"] = str(uuid.UUID(int=match_id * 100 + 99))
        events[12]["ts_ms"] = 9_000_000
        events[14]["event_type"] = "Substitution"
        return events

    report = quality.provider_defect_report(
        spark, write_dataset(tmp_path, make_corrupted_events, home_score=1).path
    ).collect()
    assert sorted((row.check_name[0], row.verdict) for row in report) == [
        (check, "load_error") for check in "12367"
    ]


def test_detects_player_specific_defect(spark, tmp_path):
    def make_events(match_id: int) -> list[dict]:
        raw_events = make_valid_raw_events(match_id)
        raw_events[(3 - match_id) % 5 + 5 * (match_id % 4)]["location"] = [121, 40]
        return parse_events(match_id, raw_events)

    (defect,) = quality.provider_defect_report(
        spark, write_dataset(tmp_path, make_events).path
    ).collect()
    assert (defect.verdict, defect.focus, defect.matches) == (
        "systematic",
        "player 3",
        MATCH_COUNT,
    )


def test_systematic_defect_ranks_above_more_frequent_noise_and_load_errors(
    spark, tmp_path
):
    rng = random.Random(3)

    def make_events(match_id: int) -> list[dict]:
        raw_events = make_valid_raw_events(match_id)
        rng.choice(raw_events)["location"] = [121, 40]
        if match_id % 2 == 0:
            raw_events[-2]["timestamp"] = "00:00:00.275"
        events = parse_events(match_id, raw_events)
        if match_id % 3 == 0:
            events[10]["ts_ms"] = 5000
        return events

    data = write_dataset(tmp_path, make_events)
    defect, *other_rows = collect_as_dicts(
        quality.provider_defect_report(spark, data.path)
    )
    assert (defect["pattern"], defect["verdict"], defect["matches"]) == (
        "reset at the whistle",
        "systematic",
        12,
    )
    assert (defect["focus"], defect["example_match_id"], defect["example_idx"]) == (
        "event type Ball Receipt",
        22,
        20,
    )
    assert {
        (row["pattern"], row["verdict"], row["failures"]) for row in other_rows
    } == {
        ("starts off the pitch", "noise", MATCH_COUNT),
        ("jump back", "load_error", 8),
    }


@covers_queries("provider_defect_report")
def test_patterns_cover_all_failures_in_known_matches(dataset, result):
    reported, expected = Counter(), Counter()
    for row in result:
        reported[row["check_name"]] += row["failures"]
    for row in dataset.sql("qa_season_rates"):
        expected[row["check_name"]] += row["failures"]
    assert reported == expected
