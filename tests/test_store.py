"""Tests for table commits and the state of the store after ingestion and maintenance jobs."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from pitchframe import DataFolder, MatchStore, filesystem
from pitchframe.functions.frames import create_small_dataframe
from pitchframe.operators.checks import CHECKS
from pitchframe.operators.merge import keep_matches, replace_match_rows, upsert_matches
from pitchframe.operators.verdicts import assess_batch
from pitchframe.plans.end_to_end import raw_files_to_reports
from pitchframe.plans.ingest import LoadStopped, ingest
from pitchframe.plans.maintenance import (
    ConstraintViolation,
    reset_store,
    withdraw_matches,
)
from pitchframe.plans.pressing import refresh_ppda
from pitchframe.plans.quality import check_batch, publish_validated, release_batch
from pitchframe.schema import EVENTS, PROMOTED_COLUMNS, PROMOTED_EVENTS, Tables
from pitchframe.sources.published import PublishedTables, Replace
from pitchframe.sources.raw_folder import read_raw_folder, write_raw_folder
from tests.support.dataset import Dataset, assert_rows_equal, collect_as_dicts, run_sql
from tests.support.plain_loader import parse_json


def make_key_value_df(spark, *rows):
    return create_small_dataframe(spark, rows, "key int, value string")


def read_sorted_rows(tables: PublishedTables, name: str) -> list[tuple]:
    return sorted(map(tuple, tables.read(name).collect()))


def assert_store_matches_expected(store: MatchStore, expected: dict) -> None:
    matches, lineups, events = store.tables
    assert_rows_equal(matches, expected["stored_matches"])
    assert_rows_equal(lineups, expected["stored_lineups"])
    assert_rows_equal(
        EVENTS.conform(events).drop("raw_json"), expected["stored_events"]
    )
    assert_rows_equal(
        events.select("event_id", *PROMOTED_COLUMNS),
        run_sql("promote_raw_fields", expected),
    )
    payloads = {
        row.event_id: parse_json(row.raw_json)
        for row in events.select("event_id", "raw_json").collect()
    }
    assert payloads == {
        row["event_id"]: parse_json(row["raw_json"])
        for row in expected["stored_events"]
    }


def filter_by_match_ids(tables: dict, match_ids: set) -> dict:
    table_names = (name for name in tables if name.startswith("stored_"))
    return {
        name: [row for row in tables[name] if row["match_id"] in match_ids]
        for name in table_names
    }


def find_regressed_match_ids(dataset: Dataset, known_only: bool = False) -> set[int]:
    known_ids = {row["match_id"] for row in dataset.tables["stored_matches"]}
    snapshots = (
        filter_by_match_ids(dataset.tables, known_ids) if known_only else dataset.tables
    ), dataset.reload.after
    before, after = (
        Counter(tuple(row.values()) for row in run_sql("shared/failures", tables))
        for tables in snapshots
    )
    return {match_id for _, match_id in after - before} & dataset.reload.loaded


@pytest.fixture
def data(spark, hostile):
    return DataFolder(spark, hostile.path)


@pytest.fixture
def store(spark, data, tmp_path):
    match_store = MatchStore(spark, str(tmp_path / "store"))
    match_store.adopt(
        *(data.path(f"stored_{name}") for name in ("matches", "lineups", "events"))
    )
    return match_store


def test_replace_by_key_preserves_other_rows_and_reader_snapshots(spark, tmp_path):
    tables = PublishedTables(spark, str(tmp_path))
    tables.commit(
        {"rows": make_key_value_df(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d"))}
    )
    reader = PublishedTables(spark, str(tmp_path))
    replacement = Replace(
        make_key_value_df(spark, (1, "e")), ("key",), keys_from="touched"
    )
    tables.commit(
        {"rows": replacement, "touched": make_key_value_df(spark, (1, None), (2, None))}
    )
    assert read_sorted_rows(PublishedTables(spark, str(tmp_path)), "rows") == [
        (1, "e"),
        (3, "d"),
    ]
    assert len(read_sorted_rows(reader, "rows")) == 4


def test_bucketed_table_rewrites_only_affected_buckets_and_supports_rebucketing(
    spark, tmp_path
):
    tables = PublishedTables(spark, str(tmp_path))
    expected = dict.fromkeys(range(40), "old")
    tables.commit({"rows": make_key_value_df(spark, *expected.items())})
    for key, num_buckets, num_unchanged in (1, 4, 0), (2, 4, 3), (50, 4, 3), (3, 5, 0):
        paths_before = set(tables.folders("rows").values())
        tables.commit(
            {
                "rows": Replace(
                    make_key_value_df(spark, (key, "new")),
                    ("key",),
                    buckets=num_buckets,
                )
            }
        )
        expected[key] = "new"
        assert read_sorted_rows(
            PublishedTables(spark, str(tmp_path)), "rows"
        ) == sorted(expected.items())
        assert len(paths_before & set(tables.folders("rows").values())) == num_unchanged


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    writer = PublishedTables(spark, str(tmp_path))
    stale_writer = PublishedTables(spark, str(tmp_path))
    writer.commit({"rows": make_key_value_df(spark, (1, "first"))})
    with pytest.raises(FileExistsError):
        stale_writer.commit({"rows": make_key_value_df(spark, (1, "second"))})
    assert read_sorted_rows(PublishedTables(spark, str(tmp_path)), "rows") == [
        (1, "first")
    ]


def test_ingest_is_atomic_and_idempotent(spark, hostile, data, store, monkeypatch):
    def simulate_crash(*_):
        raise RuntimeError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated crash"
    ):
        patch.setattr(filesystem, "publish_text", simulate_crash)
        ingest(data.landing, store)
    assert_store_matches_expected(MatchStore(spark, store.root), hostile.tables)

    for _ in range(2):
        ingest(data.landing, MatchStore(spark, store.root))
        assert_store_matches_expected(
            MatchStore(spark, store.root), hostile.reload.after
        )


def test_batch_merge_is_idempotent(hostile, data, store):
    batch = assess_batch(data.landing, data.events, PROMOTED_EVENTS.columns)
    tables = data.tables
    listings, players, events = (
        batch.accepted(df.where("is_record")) for df in batch.records
    )
    for _ in range(2):
        store.commit(store.replacing(batch.incoming(store.table("matches"))))
        assert_store_matches_expected(store, hostile.reload.after)

        tables = Tables(
            upsert_matches(tables.matches, listings),
            replace_match_rows(tables.lineups, players, batch.loaded_ids).drop(
                "origin"
            ),
            replace_match_rows(tables.events, events, batch.loaded_ids).drop("origin"),
        )
        for name, df in tables._asdict().items():
            assert_rows_equal(
                df.drop("raw_json"), hostile.reload.after[f"stored_{name}"]
            )


def test_pipeline_failure_during_reset_preserves_existing_store(
    spark, hostile, data, store, tmp_path
):
    bad_landing = data.landing._replace(
        events=data.landing.events.withColumn("file_text", expr("string(1 DIV 0)"))
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        raw_files_to_reports(
            bad_landing, store, PublishedTables(spark, str(tmp_path / "reports"))
        )
    assert_store_matches_expected(MatchStore(spark, store.root), hostile.tables)


def test_release_batch_holds_back_regressed_matches_and_their_failing_rows(
    spark, hostile, data, store
):
    regressed_ids = find_regressed_match_ids(hostile, known_only=True)
    failing_rows = [
        row
        for row in run_sql("shared/failures", hostile.reload.after)
        if row["match_id"] in regressed_ids
    ]
    assert regressed_ids and hostile.reload.loaded - regressed_ids
    for _ in range(2):
        release_batch(data.landing, store)
        assert store.version == 2
    assert_store_matches_expected(
        store, hostile.reload.store_with(hostile.reload.loaded - regressed_ids)
    )
    assert_rows_equal(
        store.read("held_back_matches"),
        filter_by_match_ids(hostile.reload.after, regressed_ids)["stored_matches"],
    )
    assert_rows_equal(
        store.read("held_back_failures").drop("failing_row"), failing_rows
    )


def test_check_batch_publishes_exactly_the_failing_rows_of_regressed_matches(
    spark, hostile, data, tmp_path
):
    output = PublishedTables(spark, str(tmp_path))
    regressed_ids = find_regressed_match_ids(hostile)
    assert not check_batch(data.landing, data.tables, output).passed
    failing_rows = [
        row
        for row in run_sql("shared/failures", hostile.reload.after)
        if row["match_id"] in regressed_ids
    ]
    assert_rows_equal(output.read("regressions").drop("failing_row"), failing_rows)
    assert read_sorted_rows(output, "verdict") == [(False, len(regressed_ids))]


def test_invalid_match_raises_in_strict_mode_and_is_quarantined_otherwise(
    spark, hostile, data, store
):
    rejected = {
        m: status
        for m, status in hostile.reload.statuses.items()
        if status not in ("loaded", "skipped")
    }
    for _ in range(2):
        with pytest.raises(LoadStopped, match=f"Match {next(iter(rejected))} "):
            ingest(data.landing, store, strict=True)
    ingest(data.landing, store)
    with pytest.raises(LoadStopped, match=f"Match {next(iter(rejected))} "):
        ingest(data.landing, store, strict=True)

    assert_store_matches_expected(store, hostile.reload.after)
    quarantine = collect_as_dicts(store.read("quarantine"))
    assert {row["match_id"]: row["status"] for row in quarantine} == rejected
    for row in quarantine:
        assert row["status"] in [
            "no_lineups",
            *(reason["status"] for reason in row["reasons"]),
        ]


def test_corrected_match_is_removed_from_quarantine(spark, hostile, tmp_path):
    listing = hostile.reload.listings[50][0]
    files = {
        "match_files": [listing],
        "event_files": [hostile.reload.file("events", 50)],
    }
    store = MatchStore(spark, str(tmp_path / "store"))
    for lineups, quarantined_ids in (
        ([], [50]),
        ([listing | {"file_path": "lineups/50.json", "file_text": "[]"}], []),
    ):
        ingest(
            DataFolder(
                spark, Dataset.write(tmp_path, lineup_files=lineups, **files).path
            ).landing,
            store,
        )
        assert [
            row.match_id for row in store.read("quarantine").collect()
        ] == quarantined_ids
    assert [row.match_id for row in store.tables.matches.collect()] == [50]


def test_raw_folder_and_landing_tables_produce_same_load_statuses(
    spark, hostile, data, tmp_path
):
    root = tmp_path / "raw files"
    write_raw_folder(data.landing, str(root))
    written = {
        str(path.relative_to(root)): path.read_bytes().decode()
        for path in root.rglob("*")
        if path.is_file()
    }
    current_files = (
        file for files in hostile.reload.current.values() for file in files.values()
    )
    assert written == {file["file_path"]: file["file_text"] for file in current_files}

    load_statuses = assess_batch(
        read_raw_folder(spark, str(root)), data.events
    ).verdicts
    assert {
        row.match_id: row.status for row in load_statuses.collect()
    } == hostile.reload.statuses


def test_reset_preserves_values_and_quarantines_orphan_rows(
    spark, hostile, data, store
):
    store.commit({"leftover": make_key_value_df(spark, (1, "old"))})
    reset_store(data.tables, store)
    known_ids = {row["match_id"] for row in hostile.tables["stored_matches"]}
    assert_store_matches_expected(store, filter_by_match_ids(hostile.tables, known_ids))
    assert_rows_equal(
        store.read("orphan_events"),
        filter_by_match_ids(hostile.tables, {14})["stored_events"],
    )
    assert "leftover" not in store


@pytest.mark.parametrize(
    ("spoil", "rule"),
    [
        (lambda df: df.union(df.limit(1)), "primary_key"),
        (lambda df: df.replace("Ash 1", None), "required"),
    ],
)
def test_reset_rejects_constraint_violations(data, store, spoil, rule):
    version = store.version
    with pytest.raises(ConstraintViolation, match=f"lineups {rule}"):
        reset_store(data.tables._replace(lineups=spoil(data.lineups)), store)
    assert store.version == version


def test_reset_saves_all_constraint_violations(spark, data, store):
    with pytest.raises(ConstraintViolation) as exc_info:
        reset_store(data.tables._replace(events=data.events.union(data.events)), store)
    assert exc_info.value.path in str(exc_info.value)
    assert spark.read.parquet(exc_info.value.path).count() == data.events.count()


def test_publish_validated_includes_exactly_the_passing_matches(
    spark, sample, tmp_path
):
    validated = MatchStore(spark, str(tmp_path))
    publish_validated(DataFolder(spark, sample.path).tables, validated)
    scorecard = sample.sql("qa_match_scorecard")
    assert_store_matches_expected(
        validated,
        filter_by_match_ids(
            sample.tables, {row["match_id"] for row in scorecard if row["passed"]}
        ),
    )
    assert validated.read("held_back_matches").count() == sum(
        not row["passed"] for row in scorecard
    )
    assert validated.read("held_back_failures").count() == sum(
        row[check.name] for row in scorecard for check in CHECKS
    )


def test_refresh_ppda_overwrites_counts_with_zero_and_is_idempotent(
    spark, hostile, data, tmp_path
):
    output = PublishedTables(spark, str(tmp_path))
    refresh_ppda(data.matches, data.events, output)
    remaining_events = [
        row for row in hostile.tables["stored_events"] if row["match_id"] != 3
    ]
    expected = run_sql(
        "shared/team_pressing", hostile.tables | {"stored_events": remaining_events}
    )
    for _ in range(2):
        assert_rows_equal(
            refresh_ppda(
                data.matches.where("match_id = 3"), data.events.limit(0), output
            ),
            expected,
        )


def test_events_with_duplicate_idx_are_stored_and_reported(data, store):
    tables = keep_matches(data.tables, data.matches.where("match_id = 1"))
    reset_store(tables._replace(events=tables.events.withColumn("idx", lit(7))), store)
    assert store.table("events").count() == 70
    assert read_sorted_rows(store, "violations") == [
        ("events", "unique_key", '{"match_id":1,"idx":7}', 70)
    ]


def test_withdraw_matches_is_idempotent_and_preserves_other_rows(hostile, data, store):
    withdrawn_ids = {row["match_id"] for row in hostile.tables["withdrawn_matches"]}
    for _ in range(2):
        withdraw_matches(data.read("withdrawn_matches"), store)
    assert_store_matches_expected(
        store, filter_by_match_ids(hostile.tables, set(range(20)) - withdrawn_ids)
    )
