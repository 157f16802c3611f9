"""Test scan counts for large load inputs, and that scan optimizations preserve edge-case results. All data is synthetic."""

import json
import re
import shutil
import uuid
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from pitchframe import DataFolder, MatchStore
from pitchframe.functions.frames import create_small_dataframe, union_all
from pitchframe.operators import constraints
from pitchframe.operators.constraints import find_event_id_conflicts
from pitchframe.operators.scorecards import find_failing_rows
from pitchframe.operators.verdicts import assess_batch
from pitchframe.plans import quality
from pitchframe.plans.ingest import LoadStopped, ingest, parsed_once
from pitchframe.plans.quality import release_batch
from pitchframe.queries.loading import load_xg_coverage
from pitchframe.schema import DELIVERIES, EVENTS, LINEUPS, MATCHES, Landing, Tables
from pitchframe.workspace import stage
from tests.support.dataset import assert_rows_equal, collect_as_dicts, run_sql

PARSED_EVENTS_PATH_PATTERN = r"/events-\w+"


@pytest.fixture
def scans_of(monkeypatch, capsys):
    """Return a function that counts table scans by path suffix across the plans of the test's Parquet writes."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    def count_scans(path_suffix: str, column: str = "") -> int:
        for df in written_dfs:
            df.explain("formatted")
        return len(
            re.findall(
                rf"Location: .*{path_suffix}\]\n(?:.*\n)?ReadSchema: .*{column}",
                capsys.readouterr().out,
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return count_scans


def create_store_from_dataset(data: DataFolder, root) -> MatchStore:
    store = MatchStore(data.spark, str(root))
    store.adopt(*(data.path(f"stored_{name}") for name in Tables._fields))
    return store


def make_raw_event(event_number: int, **fields) -> dict:
    defaults = {
        "period": 1,
        "timestamp": "00:00:00",
        "minute": 0,
        "second": 0,
        "type": {"name": "Shot"},
    }
    return (
        defaults
        | {"id": str(uuid.UUID(int=event_number)), "index": event_number}
        | fields
    )


def make_landing(
    spark, events: dict[int, list | str | None], without_lineups=(), without_events=()
) -> Landing:
    """Build a single-season Landing with empty lineups from a mapping of match IDs to event lists or raw file text."""

    def make_deliveries(files: dict[str, list | str | None]):
        files = {
            path: json.dumps(content) if isinstance(content, list) else content
            for path, content in files.items()
        }
        rows = [
            (delivery_id, path, datetime(2024, 1, 1), text)
            for delivery_id, (path, text) in enumerate(files.items())
        ]
        return create_small_dataframe(spark, rows, DELIVERIES.ddl)

    listing = {
        "competition": {"competition_id": 1},
        "season": {"season_id": 1},
        "match_date": "2024-01-01",
    }
    for team_id, side in enumerate(("home", "away")):
        listing |= {
            f"{side}_team": {f"{side}_team_id": team_id, f"{side}_team_name": side},
            f"{side}_score": 0,
        }
    return Landing(
        make_deliveries(
            {
                "matches/1/1.json": [
                    listing | {"match_id": m} for m in (*events, *without_events, None)
                ]
            }
        ),
        make_deliveries(
            {
                f"lineups/{m}.json": []
                for m in (*events, *without_events)
                if m not in without_lineups
            }
        ),
        make_deliveries({f"events/{m}.json": content for m, content in events.items()}),
    )


def test_quality_gate_checks_only_candidate_match_events(
    spark, hostile, tmp_path, scans_of
):
    data = DataFolder(spark, hostile.path)
    store = create_store_from_dataset(data, tmp_path)
    blocked_ids = {
        row.match_id
        for row in release_batch(data.landing, store).where("NOT released").collect()
    }
    # One scan each for event ID conflicts, the candidate matches' events, and the retained rows.
    assert scans_of("stored_events.parquet") == 3
    assert scans_of(PARSED_EVENTS_PATH_PATTERN) <= 15

    failures = [
        row
        for row in run_sql("shared/failures", hostile.reload.after)
        if row["match_id"] in blocked_ids
    ]
    assert failures
    assert_rows_equal(
        store.read("held_back_failures").select("check_name", "match_id"), failures
    )


def test_staging_preserves_check_failures_with_nulls_and_duplicates(spark, hostile):
    matches, lineups, events = DataFolder(spark, hostile.path).tables
    nullify_exprs = (
        f"IF(pmod(hash(event_id, '{name}'), 7) = 0, NULL, {name}) AS {name}"
        for name in events.columns
    )
    tables = Tables(matches, lineups, events.union(events.selectExpr(*nullify_exprs)))
    assert_rows_equal(
        find_failing_rows(quality._staged_for_checks(tables, "odd-events")),
        collect_as_dicts(find_failing_rows(tables)),
    )


def test_assess_batch_detects_files_and_violations_in_same_scan(spark, scans_of):
    stored_df = create_small_dataframe(
        spark, [(str(uuid.UUID(int=9)), 9)], "event_id string, match_id bigint"
    )
    assess_batch(
        make_landing(
            spark,
            {
                1: [make_raw_event(1)],
                2: [make_raw_event(1)],
                3: [make_raw_event(3)] * 3,
            },
        ),
        stored_df,
    )
    # The other scans check for duplicate players, duplicate idx values and event ID conflicts.
    assert (scans_of(PARSED_EVENTS_PATH_PATTERN), scans_of(r"/lineups-\w+")) == (5, 2)


def test_aborted_and_resumed_loads_each_read_deliveries_once(
    spark, hostile, tmp_path, scans_of
):
    data = DataFolder(spark, hostile.path)
    store = create_store_from_dataset(data, tmp_path)
    with pytest.raises(LoadStopped):
        ingest(data.landing, store, strict=True)
    ingest(data.landing, store)
    # Each load scans lineup deliveries twice: for the file text and for the keys identifying each match's source files.
    assert (scans_of("match_files.parquet"), scans_of("lineup_files.parquet")) == (2, 4)


def test_file_counts_as_landed_when_empty_corrupt_or_first_record_is_invalid(spark):
    events = {
        1: [],
        2: "[",
        3: [make_raw_event(30, id=None), make_raw_event(31, id=None)],
        4: None,
        5: [make_raw_event(50)],
        6: [make_raw_event(60)],
    }
    landing = make_landing(spark, events, without_lineups=[5], without_events=[7])
    load_statuses = assess_batch(landing, EVENTS.empty(spark)).verdicts.collect()
    assert {row.match_id: (row.status, row.reasons) for row in load_statuses} == {
        1: ("loaded", []),
        2: ("unreadable", [("unreadable", "events", None)]),
        3: ("missing_value", [("missing_value", "events", "event_id")]),
        4: ("skipped", []),
        5: ("no_lineups", []),
        6: ("loaded", []),
        7: ("skipped", []),
    }


@pytest.mark.parametrize(
    "holders", [[1, 1], [1, 2], [1, 1, 1], [1, 1, 2], [1, 2, 3], [3, 1, 2, 2, 4]]
)
def test_finds_every_match_with_duplicate_event_id(spark, holders):
    rows = [
        *((m, "shared", pos) for pos, m in enumerate(holders)),
        (None, "shared", 0),
        (8, None, 0),
        (9, None, 0),
    ]
    landed_df = create_small_dataframe(
        spark, [*rows, (1, "own", 9)], "match_id bigint, event_id string, pos int"
    )
    conflicts = find_event_id_conflicts(landed_df, EVENTS.empty(spark)).collect()
    assert set(conflicts) == {(m, "shared", len(holders), 0) for m in holders}


def test_event_ids_occurring_twice_do_not_trigger_rescan(spark, capsys):
    landed_df = stage(
        spark.range(100).selectExpr(
            "id AS match_id", "string(id DIV 2) AS event_id", "0 AS pos"
        ),
        "landed",
    )
    conflicts_df = find_event_id_conflicts(landed_df, EVENTS.empty(spark))
    assert {row.match_id for row in conflicts_df.collect()} == set(range(100))
    conflicts_df.explain()
    assert "pos#" not in capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_loads_with_two_xg_keys_parse_files_once(spark, hostile, scans_of):
    assert {row.run_no for row in load_xg_coverage(spark, hostile.path).collect()} == {
        1,
        2,
    }
    # A single parse of the event files has two plan branches; each file is routed to one of them by size.
    assert (
        scans_of("event_files.parquet", "file_text"),
        scans_of("lineup_files.parquet", "file_text"),
    ) == (2, 1)


def test_shared_parse_equals_fresh_parse_for_edge_case_shots(spark, tmp_path):
    shots = [
        '"shot": {"a": "bad", "b": 0.25}',
        '"shot": {"a": 0.5, "b": "bad"}',
        '"shot": {"a": 0.5, "B": 0.1, "b": null}',
        '"shot": {"b": 0.1, "b": "0.2"}',
        '"shot": {"b": 1.234549999999999999999999e-1}',
        '"shot": {"b": 0.12345499999999999999999999999999999999999999}',
        '"shot": {"b": 0.000000100}',
        '"shot": {"b": 10.0}',
        '"shot": {"b": [0.1]}',
        r'"sh\u006ft": {"b": 0.3}',
        '"shot": "b", "pass": {"shot": {"b": "bad"}}',
        '"shot": {"a": "bad"}, "minute": "bad", "id": null',
    ]
    shot_files = {
        m: f"[{json.dumps(make_raw_event(m))[:-1]}, {shot}}}]"
        for m, shot in enumerate(shots)
    }
    initial_files = {20: [make_raw_event(20)], 21: [make_raw_event(21)]}
    edge_case_files = {
        22: [make_raw_event(20)],
        23: [make_raw_event(21)],
        24: [make_raw_event(24)] * 2,
        25: [],
        26: "[",
        27: None,
        28: [make_raw_event(28)],
    }
    landing = make_landing(
        spark,
        {20: initial_files[20]} | shot_files | edge_case_files,
        without_lineups=[28],
        without_events=[29],
    )

    ingest(
        make_landing(spark, initial_files),
        MatchStore(spark, str(tmp_path / "fresh")),
        xg_key="b",
    )
    shutil.copytree(tmp_path / "fresh", tmp_path / "shared")
    fresh_store, shared_store = (
        MatchStore(spark, str(tmp_path / name)) for name in ("fresh", "shared")
    )
    assert ingest(landing, fresh_store, xg_key="b").where("unchanged").count() == 1
    with parsed_once(landing, "a") as parsed:
        ingest(landing, shared_store, xg_key="b", parsed=parsed)
        with pytest.raises(ValueError, match="landing"):
            ingest(make_landing(spark, initial_files), shared_store, parsed=parsed)
    assert shared_store.table("events").where("shot_xg IS NOT NULL").count() == 6
    for name in (*Tables._fields, "verdicts", "quarantine", "sources"):
        assert_rows_equal(
            shared_store.read(name), collect_as_dicts(fresh_store.read(name))
        )


def test_fully_replaced_season_partition_is_not_read(spark, tmp_path):
    def make_tables(ids_df, idx: int) -> Tables:
        df = ids_df.selectExpr(
            "id AS match_id",
            "1 AS competition_id",
            "id DIV 2 AS season_id",
            f"{idx} AS idx",
        )
        return Tables(
            *(
                spec.conform(union_all([df, spec.empty(spark)]))
                for spec in (MATCHES, LINEUPS, EVENTS)
            )
        )

    # Match 4 has lineups and events, but no row in the matches table.
    store = MatchStore(spark, str(tmp_path))
    store.commit(
        make_tables(spark.range(5), 0)
        ._replace(matches=make_tables(spark.range(4), 0).matches)
        ._asdict()
    )
    changes = store.replacing(make_tables(spark.range(3), 1))
    assert set(
        re.findall(r"slice=(\w+)", " ".join(changes["events"].rows.inputFiles()))
    ) == {"1_1", "none"}
    store.commit(changes)
    assert sorted(store.table("events").select("match_id", "idx").collect()) == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
    ]
