"""Compare landed-file queries with the row-by-row reference loader."""

import json
from collections import Counter

import pytest

from pitchframe.functions.frames import create_small_dataframe
from pitchframe.functions.payload import with_payload_fields
from pitchframe.operators.audit import PAYLOAD_COLUMNS, raw_payload_audit
from pitchframe.operators.records import XG_KEY_SETTING, event_records
from pitchframe.operators.verdicts import STATUSES
from pitchframe.schema import EVENTS
from pitchframe.workspace import checkpoint
from tests.support.dataset import assert_rows_equal, covers_queries
from tests.support.plain_loader import (
    FILE_TABLES,
    get_nested_value,
    group_rows,
    parse_json,
    read_event,
    count_duplicates,
)


@covers_queries("flatten_matches")
def test_flatten_matches(dataset, result):
    assert_rows_equal(result, dataset.reload.records("matches"))


@covers_queries("flatten_lineups")
def test_flatten_lineups(dataset, result):
    assert_rows_equal(result, dataset.reload.records("lineups"))


@covers_queries("flatten_events")
def test_flatten_events_casts_all_columns_and_preserves_payload(dataset, result):
    records = dataset.reload.records("events")
    payloads = {
        (row["match_id"], row["pos"]): parse_json(row.pop("raw_json")) for row in result
    }
    assert payloads == {
        (record["match_id"], record["pos"]): record["document"] for record in records
    }

    def concat_ids(ids):
        return None if ids is None else ",".join(ids)

    assert_rows_equal(
        result,
        [
            record | {"related_ids": concat_ids(record["related_events"])}
            for record in records
        ],
        tolerance=0,
    )


@covers_queries("loadable_matches")
def test_loadable_matches(dataset, result):
    loader = dataset.reload
    expected = [
        row
        for row in loader.records("matches")
        if loader.file("events", row["match_id"])
    ]
    assert_rows_equal(result, expected)


@pytest.mark.parametrize(
    ("query", "fault"),
    [("required_violations", "missing"), ("type_violations", "malformed")],
)
def test_value_violations(dataset, result, fault):
    records = (
        record for kind in FILE_TABLES for record in dataset.reload.records(kind)
    )
    counts = Counter(
        (record["file_path"], record["pos"], name)
        for record in records
        for name in record[fault]
    )
    expected = [
        dict(file_path=path, pos=pos, column_name=name, n_records=n)
        for (path, pos, name), n in counts.items()
    ]
    assert_rows_equal(result, expected)


@covers_queries("key_violations")
def test_key_violations(dataset, result):
    loader = dataset.reload
    violations = [
        ("match_id", value, value, n)
        for value, n in count_duplicates(loader.records("matches"), "match_id").items()
    ]
    for rule, kind, column in (
        ("lineup_player", "lineups", "player_id"),
        ("event_idx", "events", "idx"),
    ):
        for file in loader.current[kind].values():
            violations += [
                (rule, file["match_id"], value, n)
                for value, n in count_duplicates(file["records"], column).items()
            ]
    stored_by_id = group_rows(dataset.tables["stored_events"], "event_id")
    for event_id, records in group_rows(loader.records("events"), "event_id").items():
        for match_id in {record["match_id"] for record in records if event_id}:
            n = len(records) + sum(
                row["match_id"] != match_id for row in stored_by_id[event_id]
            )
            violations += [("event_id", match_id, event_id, n)] * (n > 1)
    expected = [
        dict(rule=rule, match_id=match_id, key_value=str(value), n=n)
        for rule, match_id, value, n in violations
    ]
    assert_rows_equal(result, expected)


@covers_queries("orphan_violations")
def test_orphan_violations(dataset, result):
    loader = dataset.reload
    stored_ids = {row["match_id"] for row in dataset.tables["stored_matches"]}
    orphans = []
    for kind in ("events", "lineups"):
        for file in loader.current[kind].values():
            if file["match_id"] not in loader.listings:
                row_count = None if file["elements"] is None else len(file["records"])
                orphans.append((FILE_TABLES[kind], file["match_id"], row_count))
        by_match = group_rows(dataset.tables[f"stored_{kind}"], "match_id")
        orphans += [
            (f"stored_{kind}", match_id, len(by_match[match_id]))
            for match_id in by_match.keys() - stored_ids
        ]
    expected = [
        dict(table_name=table, match_id=m, n_rows=n, in_store=m in stored_ids)
        for table, m, n in orphans
    ]
    assert_rows_equal(result, expected)


@covers_queries("load_verdicts")
def test_compute_load_statuses(dataset, result):
    loader = dataset.reload
    expected = [
        dict(match_id=m, listings=len(loader.listings[m]), status=status)
        for m, status in loader.statuses.items()
    ]
    assert_rows_equal(result, expected)


def test_edge_case_batch_covers_every_status(hostile):
    assert set(hostile.reload.statuses.values()) == set(STATUSES)
    assert len(hostile.reload.loaded) >= 10


@covers_queries("season_download_manifest")
def test_season_download_manifest(dataset, result):
    seasons = {
        (row["competition_id"], row["season_id"])
        for row in dataset.sql("competition_lookup")
    }
    expected = []
    for competition, season in (ids for ids in seasons if None not in ids):
        path = f"matches/{competition}/{season}.json"
        listings = dataset.reload.current["matches"].get(path, {"records": []})[
            "records"
        ]
        match_ids = {row["match_id"] for row in listings} - {None}
        required_files = [("matches", path, None)]
        required_files += [
            (kind, f"{kind}/{m}.json", m)
            for m in match_ids
            for kind in ("events", "lineups")
        ]
        for kind, file_path, match_id in required_files:
            present = any(
                file["file_path"] == file_path
                for file in dataset.tables[FILE_TABLES[kind]]
            )
            ids = dict(competition_id=competition, season_id=season, match_id=match_id)
            expected.append(dict(file_path=file_path, kind=kind, present=present) | ids)
    assert_rows_equal(result, expected)


@covers_queries("scan_raw_folder")
def test_scan_raw_folder(dataset, result):
    expected = []
    for kind, deliveries in dataset.reload.deliveries.items():
        for path, versions in group_rows(deliveries, "file_path").items():
            latest = versions[-1]
            row = dict(
                kind=kind, file_path=path, deliveries=len(versions), state="stray"
            )
            row |= dict.fromkeys(("delivery_id", "n_bytes", "n_elements"))
            if not latest["stray"]:
                n_bytes = len(latest["file_text"].encode())
                row |= dict(
                    state="unreadable",
                    delivery_id=latest["delivery_id"],
                    n_bytes=n_bytes,
                )
                if latest["elements"] is not None:
                    row |= dict(state="readable", n_elements=len(latest["elements"]))
            expected.append(row)
    assert_rows_equal(result, expected)


@covers_queries("reload_event_diff")
def test_reload_event_diff(dataset, result):
    stored_by_match = group_rows(dataset.tables["stored_events"], "match_id")
    expected = []
    for match_id in (row["match_id"] for row in dataset.tables["stored_matches"]):
        file = dataset.reload.file("events", match_id)
        if file is None or file["elements"] is None:
            continue
        old_events = {row["event_id"]: row for row in stored_by_match[match_id]}
        new_events = {
            row["event_id"]: row for row in reversed(file["records"]) if row["event_id"]
        }
        for event_id in old_events.keys() | new_events.keys():
            old, new = old_events.get(event_id), new_events.get(event_id)
            changed_columns = (
                ",".join(name for name in PAYLOAD_COLUMNS if old[name] != new[name])
                if old and new
                else None
            )
            if changed_columns != "":
                change = "changed" if changed_columns else "added" if new else "removed"
                indices = dict(old_idx=old and old["idx"], new_idx=new and new["idx"])
                event_key = dict(match_id=match_id, event_id=event_id)
                expected.append(
                    event_key
                    | dict(change=change, changed_columns=changed_columns)
                    | indices
                )
    assert_rows_equal(result, expected)


@covers_queries("raw_field_profile")
def test_raw_field_profile(dataset, result):
    def count_fields(payloads) -> Counter:
        counts = Counter()
        for payload in (payload for payload in payloads if isinstance(payload, dict)):
            event_type = get_nested_value(payload, "type.name")
            nested_fields = {
                f"{key}.{child}"
                for key, value in payload.items()
                if isinstance(value, dict)
                for child in value
            }
            counts.update(
                (event_type if isinstance(event_type, str) else "", field)
                for field in nested_fields | set(payload)
            )
        return counts

    stored = count_fields(
        parse_json(row["raw_json"]) for row in dataset.tables["stored_events"]
    )
    landed = count_fields(row["document"] for row in dataset.reload.records("events"))
    expected = [
        dict(event_type=k[0], field=k[1], n_stored=stored[k], n_landed=landed[k])
        for k in stored | landed
    ]
    assert_rows_equal(result, expected)


def get_stored_and_reparsed_events(dataset) -> list[tuple[dict, dict]]:
    return [
        (row, read_event(parse_json(row["raw_json"])))
        for row in dataset.tables["stored_events"]
    ]


@covers_queries("raw_payload_audit")
def test_raw_payload_audit(dataset, result):
    expected = [
        row
        | dict(
            column_name=name,
            stored_value=row[name] is not None,
            raw_value=reparsed[name] is not None,
        )
        for row, reparsed in get_stored_and_reparsed_events(dataset)
        for name in PAYLOAD_COLUMNS
        if row[name] != reparsed[name]
    ]
    actual = [
        row | {name: row[name] is not None for name in ("stored_value", "raw_value")}
        for row in result
    ]
    assert_rows_equal(actual, expected)


@covers_queries("raw_time_audit")
def test_raw_time_audit(dataset, result):
    events = [
        row | {"raw_ts_ms": reparsed["ts_ms"]}
        for row, reparsed in get_stored_and_reparsed_events(dataset)
    ]
    assert_rows_equal(
        result, [row for row in events if row["ts_ms"] != row["raw_ts_ms"]]
    )


def test_preserves_numbers_not_representable_as_doubles(spark):
    long_decimal = "0." + "123456789" * 6
    event = (
        f'{{"player": {{"id": 9007199254740993e0}}, "huge": [1e400, -2E-7, {long_decimal}], "note": "1e5, \\" [2e5]", '
        '"type": {"name": 1e0}, "substitution": {"replacement": {"id": 90071992547409950E-1}}}'
    )
    files_df = create_small_dataframe(
        spark, [("events/1.json", f"[{event}]")], "file_path string, file_text string"
    )
    (record,) = event_records(files_df).collect()
    assert (
        parse_json(record.raw_json) == parse_json(event)
        and "9007199254740993e0" in record.raw_json
    )
    assert (record.player_id, record.replacement_id) == (2**53 + 1, 2**53 + 3)
    assert record.malformed == ["event_type"]

    stored_df = checkpoint(EVENTS.conform(event_records(files_df)))
    assert raw_payload_audit(stored_df).collect() == []
    assert with_payload_fields(stored_df).first().replacement_id == 2**53 + 3


@pytest.mark.parametrize("key", ["Outcome", "a.b `c`", "xg"])
def test_any_xg_key_is_matched_exactly(spark, key):
    text = json.dumps(
        [{"shot": {key: 0.25, key.upper(): 0.5, "outcome": {"name": "Goal"}}}]
    )
    files_df = create_small_dataframe(
        spark, [("events/1.json", text)], "file_path string, file_text string"
    )
    assert event_records(files_df, key).select("shot_xg", "shot_outcome").collect() == [
        (0.25, "Goal")
    ]


def test_provider_xg_key_is_read_from_spark_conf(spark):
    text = '[{"shot": {"acme_xg": 0.25}}]'
    files_df = create_small_dataframe(
        spark, [("events/1.json", text)], "file_path string, file_text string"
    )
    spark.conf.set(XG_KEY_SETTING, "acme_xg")
    try:
        assert event_records(files_df).first().shot_xg == 0.25
    finally:
        spark.conf.unset(XG_KEY_SETTING)
    assert event_records(files_df).first().shot_xg is None
