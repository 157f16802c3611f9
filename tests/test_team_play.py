"""Compare ratings, possession value and approximate profiles with iterative reference solutions and exact counts."""

from collections import Counter
from itertools import count

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql.functions import col, expr

from pitchframe import DataFolder
from pitchframe.operators.pressing import count_pressing_by_side
from pitchframe.operators.ratings import pressing_ratings
from pitchframe.operators.seasons import ppda_versus_results
from pitchframe.schema import MATCHES, PROMOTED_EVENTS
from tests.support.dataset import assert_rows_equal, collect_as_dicts, covers_queries
from tests.support.plain_loader import group_rows


def compute_reference_ratings(all_sides: list[dict], prior: float = 10) -> list[dict]:
    sides = [side for side in all_sides if side["opp_passes"]]
    rate = sum(side["def_actions"] for side in sides) / max(
        1, sum(side["opp_passes"] for side in sides)
    )
    teams = {side["team_id"] for side in all_sides}
    by_team = group_rows(sides, "team_id")
    by_opponent = group_rows(sides, "opp_id")

    def compute_rating(
        team_sides: list[dict], other_ratings: dict, other_key: str
    ) -> float:
        expected = sum(
            rate * side["opp_passes"] * other_ratings[side[other_key]]
            for side in team_sides
        )
        return (prior + sum(side["def_actions"] for side in team_sides)) / (
            prior + expected
        )

    exposure = dict.fromkeys(teams, 3.0)
    for _ in range(3000):
        press = {
            team: compute_rating(by_team[team], exposure, "opp_id") for team in teams
        }
        exposure = {
            team: compute_rating(by_opponent[team], press, "team_id") for team in teams
        }
    return [
        dict(
            team_id=team,
            sides=len(by_team[team]),
            press=press[team],
            exposure=exposure[team],
        )
        for team in teams
    ]


@covers_queries("pressing_ratings")
def test_pressing_ratings(dataset, result):
    assert_rows_equal(
        result, compute_reference_ratings(dataset.sql("shared/side_pressing"))
    )


def test_both_rating_equations_hold_when_competitions_are_split_into_blocks(
    spark, hostile
):
    data = DataFolder(spark, hostile.path)
    ratings = {
        row.team_id: row
        for row in pressing_ratings(data.matches, data.events, block_teams=2).collect()
    }
    sides = [side for side in hostile.sql("shared/side_pressing") if side["opp_passes"]]
    rate = sum(side["def_actions"] for side in sides) / sum(
        side["opp_passes"] for side in sides
    )
    metric_keys = [("press", "team_id"), ("exposure", "opp_id")]
    for (metric, key), (other_metric, other_key) in metric_keys, metric_keys[::-1]:
        for team, team_sides in group_rows(sides, key).items():
            expected = sum(
                rate * side["opp_passes"] * ratings[side[other_key]][other_metric]
                for side in team_sides
            )
            observed = sum(side["def_actions"] for side in team_sides)
            assert ratings[team][metric] == pytest.approx(
                (10 + observed) / (10 + expected), rel=1e-9
            )


def test_ratings_converge_quickly_with_a_team_in_hundreds_of_competitions(
    spark, monkeypatch
):
    # Synthetic data: in each competition, team 0 plays away against three teams that also play each other.
    fixtures = spark.range(1800).selectExpr(
        "id AS match_id",
        "id DIV 6 AS competition_id",
        "1 + 3 * (id DIV 6) + id % 3 AS home_team_id",
        "IF(id % 6 < 3, 0, 1 + 3 * (id DIV 6) + (id + 1) % 3) AS away_team_id",
    )
    synthetic_events = fixtures.withColumn(
        "idx", expr("explode(sequence(1, 100))")
    ).selectExpr(
        "match_id",
        "IF(idx % 3 = 0, home_team_id, away_team_id) AS team_id",
        "IF(pmod(hash(match_id, idx), 4) = 0, 'Interception', 'Pass') AS event_type",
        "1 AS period_no",
        "60 AS x",
    )
    matches = fixtures.unionByName(MATCHES.empty(spark), allowMissingColumns=True)
    events = synthetic_events.unionByName(
        PROMOTED_EVENTS.empty(spark), allowMissingColumns=True
    )
    call_counter = count(1)
    apply_in_arrow = GroupedData.applyInArrow

    def apply_with_call_limit(*args):
        assert next(call_counter) <= 20
        return apply_in_arrow(*args)

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_with_call_limit)
    ratings = {row.team_id: row for row in pressing_ratings(matches, events).collect()}
    sides = collect_as_dicts(count_pressing_by_side(matches, events))
    rate = sum(side["def_actions"] for side in sides) / sum(
        side["opp_passes"] for side in sides
    )
    metric_keys = [("press", "team_id"), ("exposure", "opp_id")]
    assert len(ratings) == 901
    for (metric, key), (other_metric, other_key) in metric_keys, metric_keys[::-1]:
        for team, team_sides in group_rows(sides, key).items():
            expected = sum(
                rate * side["opp_passes"] * ratings[side[other_key]][other_metric]
                for side in team_sides
            )
            observed = sum(side["def_actions"] for side in team_sides)
            assert ratings[team][metric] == pytest.approx(
                (10 + observed) / (10 + expected), rel=1e-9
            )


def get_grid_cell(x, y) -> tuple | None:
    is_on_pitch = x is not None and y is not None and 0 <= x <= 120 and 0 <= y <= 80
    return (min(int(x // 10), 11), min(int(y // 10), 7)) if is_on_pitch else None


@pytest.fixture(scope="module")
def actions(dataset):
    action_rows = []
    for event in dataset.tables["stored_events"]:
        is_eligible = event["period_no"] < 5 and event["event_type"] in (
            "Pass",
            "Carry",
            "Shot",
        )
        if (
            is_eligible
            and event["shot_type"] != "Penalty"
            and (start := get_grid_cell(event["x"], event["y"]))
        ):
            is_shot = event["event_type"] == "Shot"
            end = (
                None
                if is_shot or event["pass_outcome"] is not None
                else get_grid_cell(event["end_x"], event["end_y"])
            )
            reward = min(max(float(event["shot_xg"] or 0), 0), 1) * is_shot
            action_rows.append(
                event | dict(start=start, end=end, is_shot=is_shot, reward=reward)
            )
    return action_rows


@pytest.fixture(scope="module")
def zone_values(actions):
    """Compute zone values by value iteration, starting at zero to converge to the least fixed point."""
    counts = Counter(action["start"] for action in actions)
    rewards = np.zeros((12, 8))
    transitions = np.zeros((12, 8, 12, 8))
    for action in actions:
        rewards[action["start"]] += action["reward"] / counts[action["start"]]
        if action["end"]:
            transitions[action["start"] + action["end"]] += 1 / counts[action["start"]]
    values = np.zeros((12, 8))
    for _ in range(5000):
        values = rewards + np.tensordot(transitions, values)
    return values


@covers_queries("possession_value_grid")
def test_possession_value_grid(result, actions, zone_values):
    by_cell = group_rows(actions, "start")
    expected = [
        dict(cell_x=x, cell_y=y, zone_value=value, actions=len(by_cell[x, y]))
        | dict(
            shots=sum(a["is_shot"] for a in by_cell[x, y]),
            moves=sum(a["end"] is not None for a in by_cell[x, y]),
        )
        for (x, y), value in np.ndenumerate(zone_values)
    ]
    assert_rows_equal(result, expected)


@covers_queries("player_possession_value")
def test_player_possession_value(result, actions, zone_values):
    moves_by_player = group_rows(
        (
            action
            for action in actions
            if action["end"] and action["player_id"] is not None
        ),
        "player_id",
    )
    expected = [
        dict(
            player_id=player,
            matches=len({move["match_id"] for move in moves}),
            moves=len(moves),
        )
        | {
            f"{endpoint}_value": sum(zone_values[move[endpoint]] for move in moves)
            for endpoint in ("start", "end")
        }
        for player, moves in moves_by_player.items()
    ]
    assert_rows_equal(result, expected)


@covers_queries("approx_event_coverage")
def test_event_coverage_estimates_are_within_tolerance(dataset, result):
    competition_by_match = {
        row["match_id"]: row["competition_id"]
        for row in dataset.tables["stored_matches"]
    }
    events = [
        row | {"competition_id": competition_by_match[row["match_id"]]}
        for row in dataset.tables["stored_events"]
        if row["match_id"] in competition_by_match
    ]
    events_by_scope = {
        ("competition", key): group
        for key, group in group_rows(events, "competition_id").items()
    }
    events_by_scope["all", None] = events
    assert len(result) == len(events_by_scope)
    for row in result:
        group = events_by_scope[row["scope"], row["competition_id"]]
        players = {event["player_id"] for event in group} - {None}
        possessions = {
            (event["match_id"], event["possession"])
            for event in group
            if event["possession"] is not None
        }
        assert row["n_events"] == len(group)
        assert (row["players"], row["possessions"]) == pytest.approx(
            (len(players), len(possessions)), rel=0.03
        )


@covers_queries("approx_event_gap_quantiles")
def test_gap_quantiles_are_observed_values_within_rank_tolerance(dataset, result):
    events_by_type = group_rows(
        (row for row in dataset.sql("shared/timeline") if row["drop_ms"] is not None),
        "event_type",
    )
    assert sorted(row["event_type"] for row in result) == sorted(events_by_type)
    for row in result:
        gaps = np.array(
            [-event["drop_ms"] for event in events_by_type[row["event_type"]]]
        )
        exact_stats = (len(gaps), (gaps < 0).sum(), gaps.min(), gaps.max())
        assert (
            row["n_gaps"],
            row["n_negative"],
            row["min_ms"],
            row["max_ms"],
        ) == exact_stats
        for name, quantile in (("p01_ms", 0.01), ("p50_ms", 0.5), ("p99_ms", 0.99)):
            assert row[name] in gaps
            assert (gaps < row[name]).mean() <= quantile + 0.001 and (
                gaps <= row[name]
            ).mean() >= quantile - 0.001


def test_correlation_is_null_with_only_two_team_seasons(spark, hostile):
    data = DataFolder(spark, hostile.path)
    one_match_per_competition = data.matches.withColumn(
        "competition_id", col("match_id")
    )
    rows = collect_as_dicts(ppda_versus_results(one_match_per_competition, data.events))
    assert any(row["team_seasons"] == 2 for row in rows)
    assert all(row["correlation"] is None for row in rows)
