"""Test physical plans for column pruning, predicate pushdown, scan counts and join strategies."""

import re

import pytest

from pitchframe import DataFolder, MatchStore, queries
from pitchframe.operators.pressing import team_ppda
from pitchframe.operators.records import flatten_events
from pitchframe.operators.scorecards import find_failing_rows
from pitchframe.operators.shots import select_scorable_shots, shot_features

LAZY_QUERIES = (
    "qa_summary",
    "qa_season_rates",
    "team_ppda",
    "ppda_by_period",
    "ppda_rolling_form",
    "team_season_report",
    "name_conflicts",
    "time_reset_patterns",
    "flatten_events",
    "orphan_violations",
    "raw_payload_audit",
    "provider_xg_metrics",
    "goals_above_xg",
)
BRANCHING_QUERIES = (
    "time_goes_backwards",
    "ppda_rolling_form",
    "approx_event_coverage",
    "flatten_events",
)


@pytest.fixture
def plan_of(spark, sample, capsys):
    def explain(name_or_df) -> str:
        (
            queries.get_query_registry()[name_or_df](spark, sample.path)
            if isinstance(name_or_df, str)
            else name_or_df
        ).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall("ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InArrow|InPandas", plan_of(name)
    )


def test_ppda_scans_events_once_with_predicate_pushdown(plan_of):
    plan = plan_of("team_ppda")
    assert plan.count("stored_events.parquet") == 1
    assert re.search(r"PushedFilters: .*LessThan\(period_no,5\).*LessThan\(x,72", plan)


@pytest.mark.parametrize(
    "name",
    [
        "top_finishers",
        "provider_xg_metrics",
        "xg_shot_exclusions",
        "time_goes_backwards",
    ],
)
def test_unused_payload_column_is_pruned(plan_of, name):
    assert "raw_json" not in get_scanned_columns(plan_of(name))


def test_queries_on_committed_store_do_not_read_payload(
    spark, sample, plan_of, tmp_path
):
    store = MatchStore(spark, str(tmp_path))
    store.commit(DataFolder(spark, sample.path).tables._asdict())
    matches, lineups, events = store.tables
    for result in (
        find_failing_rows(store.tables),
        team_ppda(matches, events),
        shot_features(events, lineups),
    ):
        assert "raw_json" not in get_scanned_columns(plan_of(result))


def test_filters_on_landed_events_do_not_reparse_json(spark, sample, plan_of):
    shots = select_scorable_shots(
        flatten_events(DataFolder(spark, sample.path).read("event_files"))
    )
    plan = plan_of(shots)
    # Each file is routed to one of two branches by size, and each branch parses once.
    assert (plan.count("from_json("), plan.count("try_cast(doc")) == (2, 1)


@pytest.mark.parametrize("name", BRANCHING_QUERIES)
def test_plan_branches_reuse_single_events_scan(spark, sample, capsys, name):
    result = queries.get_query_registry()[name](spark, sample.path)
    result.collect()
    result.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert (
        final_plan.count("stored_events.parquet")
        + final_plan.count("event_files.parquet")
        == 1
    )


def test_qa_summary_scans_events_at_most_seven_times_and_joins_twice(plan_of):
    plan = plan_of("qa_summary")
    assert plan.count("stored_events.parquet") <= 7
    assert len(re.findall(r"\(\d+\) \w+Join", plan)) == 2
