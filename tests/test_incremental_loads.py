"""Test that incremental loads from a raw folder process only changed data. Matches and corrupt files are synthetic."""

import json
import re
import uuid

import pytest
from pyspark.sql.functions import lit

from pitchframe import MatchStore
from pitchframe.functions.frames import create_small_dataframe, union_all
from pitchframe.plans import ingest as ingest_module
from pitchframe.plans.ingest import LoadStopped, ingest
from pitchframe.plans.maintenance import withdraw_matches
from pitchframe.plans.views import register_check_views
from pitchframe.schema import EVENTS, LINEUPS, MATCHES, Tables
from pitchframe.sources.raw_folder import read_raw_folder


class IncrementalLoadHarness:
    """Manage a raw folder and a store. Match IDs encode the season (21 is season 2, match 1); each starts with one event."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.raw = folder / "raw"
        self.store = MatchStore(spark, str(folder / "store"))
        for season in (1, 2, 3):
            self.list_season(season, {10 * season + 1: 0, 10 * season + 2: 0})
        for match_id in (11, 12, 21, 22, 31, 32):
            self.deliver(match_id, [100 * match_id])

    def write(self, path: str, text: str) -> None:
        (self.raw / path).parent.mkdir(parents=True, exist_ok=True)
        (self.raw / path).write_text(text)

    def list_season(self, season: int, home_scores: dict[int, int]) -> None:
        common_fields = {
            "competition": {"competition_id": 1},
            "season": {"season_id": season},
            "match_date": "2024-01-01",
        }
        for team_id, side in enumerate(("home", "away")):
            common_fields[f"{side}_team"] = {
                f"{side}_team_id": team_id,
                f"{side}_team_name": side,
            }
        listings = [
            common_fields | dict(match_id=m, home_score=score, away_score=0)
            for m, score in home_scores.items()
        ]
        self.write(f"matches/1/{season}.json", json.dumps(listings))

    def deliver(self, match_id: int, event_indices) -> None:
        common_fields = {
            "period": 1,
            "timestamp": "00:00:00",
            "minute": 0,
            "second": 0,
            "type": {"name": "Pass"},
        }
        events = [
            common_fields | {"id": str(uuid.UUID(int=idx)), "index": idx}
            for idx in event_indices
        ]
        self.write(f"events/{match_id}.json", json.dumps(events))
        self.write(f"lineups/{match_id}.json", "[]")

    def load(self) -> dict[int, str]:
        """Ingest the raw folder and return the load status by match ID, excluding unchanged matches."""
        statuses_df = ingest(read_raw_folder(self.spark, str(self.raw)), self.store)
        return dict(
            statuses_df.where("NOT unchanged").select("match_id", "status").collect()
        )

    def sizes(self) -> dict[int, int]:
        return dict(self.store.table("events").groupBy("match_id").count().collect())

    def files(self) -> set[str]:
        return {path for df in self.store.tables for path in df.inputFiles()}


def seasons_of(paths: set[str]) -> set[str]:
    return {re.search(r"=1_(\d)/", path)[1] for path in paths}


@pytest.fixture
def feed(spark, tmp_path):
    harness = IncrementalLoadHarness(spark, tmp_path)
    assert set(harness.load().values()) == {"loaded"}
    return harness


def test_one_correction_parses_one_match_and_rewrites_one_season(feed, monkeypatch):
    parsed_paths = set()
    assess_batch = ingest_module.assess_batch
    files_before = feed.files()

    def assess_batch_spy(*args):
        batch = assess_batch(*args)
        parsed_paths.update(
            row.file_path for df in batch.records[1:] for row in df.collect()
        )
        return batch

    monkeypatch.setattr(ingest_module, "assess_batch", assess_batch_spy)
    feed.deliver(21, [2100, 2101, 2102])
    assert feed.load() == {21: "loaded"}
    assert parsed_paths == {"events/21.json", "lineups/21.json"}
    assert feed.sizes() == {11: 1, 12: 1, 21: 3, 22: 1, 31: 1, 32: 1}
    assert seasons_of(files_before ^ feed.files()) == {"2"}

    files_before = feed.files()
    withdraw_matches(
        create_small_dataframe(feed.spark, [(31,), (99,)], "match_id bigint"),
        feed.store,
    )
    assert feed.sizes().keys() == {11, 12, 21, 22, 32}
    assert seasons_of(files_before ^ feed.files()) == {"3"}


def test_small_seasons_share_partitions_and_change_rewrites_one_partition(
    spark, tmp_path
):
    def make_tables(ids_df, idx: int) -> Tables:
        df = ids_df.selectExpr(
            "id AS match_id",
            "1 AS competition_id",
            "least(id, 600) AS season_id",
            f"{idx} AS idx",
        )
        return Tables(
            *(
                spec.conform(union_all([df, spec.empty(spark)]))
                for spec in (MATCHES, LINEUPS, EVENTS)
            )
        )

    store = MatchStore(spark, str(tmp_path))
    expected = dict.fromkeys(range(1, 700), 0)
    store.commit(store.replacing(make_tables(spark.range(1, 700), 0)))
    for name in Tables._fields:
        assert len(store.folders(name)) < 80 and "1_600" in store.folders(name)

    for match_id, idx in (7, 1), (0, 2), (8, None):
        folders_before = set(store.folders("events").values())
        changes = make_tables(spark.range(match_id, match_id + 1), idx or 0)
        store.commit(
            store.replacing(changes) if idx else store.deleting(changes.matches)
        )
        assert len(folders_before - set(store.folders("events").values())) == 1
        expected[match_id] = idx
    del expected[8]
    assert sorted(store.table("events").select("match_id", "idx").collect()) == sorted(
        expected.items()
    )
    for df in store.tables:
        assert sorted(row.match_id for row in df.collect()) == sorted(expected)


def test_updated_season_file_affects_only_new_or_changed_matches(feed):
    feed.list_season(1, {13: 0, 11: 0, 12: 4, 14: 0})
    feed.deliver(13, [1300])
    assert feed.load() == {12: "loaded", 13: "loaded", 14: "skipped"}
    assert feed.store.table("matches").where("home_score > 0").select(
        "match_id", "home_score"
    ).collect() == [(12, 4)]


def test_invalid_corrections_are_quarantined_and_stored_rows_preserved(feed):
    feed.write("events/11.json", '[]],"x":[1')
    feed.write("events/12.json", "")
    feed.write("lineups/21.json", "")
    feed.deliver(22, [3100, 2200])
    rejected = {
        11: "unreadable",
        12: "unreadable",
        21: "unreadable",
        22: "repeated_key",
    }
    assert (
        feed.load()
        == rejected
        == dict(feed.store.read("quarantine").select("match_id", "status").collect())
    )
    assert feed.sizes() == dict.fromkeys((11, 12, 21, 22, 31, 32), 1)


def test_restart_does_not_reparse_event_files(feed):
    feed.deliver(11, [1100, 1101])
    feed.write("events/21.json", "[")
    feed.deliver(31, [3100, 3101, 3102])
    landing = read_raw_folder(feed.spark, str(feed.raw))
    with pytest.raises(LoadStopped, match="Match 21 "):
        ingest(landing, feed.store, strict=True)
    assert feed.sizes() == {11: 2, 12: 1, 21: 1, 22: 1, 31: 1, 32: 1}

    feed.store = MatchStore(feed.spark, feed.store.root)
    ingest(
        landing._replace(events=landing.events.withColumn("file_text", lit("[]"))),
        feed.store,
    )
    assert feed.sizes() == {11: 2, 12: 1, 21: 1, 22: 1, 31: 3, 32: 1}
    assert feed.store.read("waiting_events").isEmpty()


def test_read_cost_is_constant_after_many_loads(feed, capsys):
    def count_joins_and_files() -> tuple[int, int]:
        register_check_views(feed.store.tables).explain()
        return capsys.readouterr().out.count("Join"), len(feed.files())

    baseline_counts = count_joins_and_files()
    for event_count in range(2, 16):
        feed.deliver(11, range(1100, 1100 + event_count))
        feed.load()
    assert (feed.store.version, feed.sizes()[11]) == (15, 15)
    assert count_joins_and_files() == baseline_counts
