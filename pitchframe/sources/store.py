"""The match store: matches, lineups and events as Parquet tables, partitioned by season and committed atomically."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from pitchframe.functions.payload import with_payload_fields
from pitchframe.operators.merge import delete_matches
from pitchframe.schema import EVENTS, LINEUPS, MATCHES, PROMOTED_EVENTS, Tables
from pitchframe.sources.published import (
    PARTITION_COLUMN,
    UNPARTITIONED,
    Changes,
    PublishedTables,
    OverwritePartitions,
)
from pitchframe.workspace import stage

_SPECS = {spec.name: spec for spec in (MATCHES, LINEUPS, PROMOTED_EVENTS)}

# Sort order within each file. Most jobs read only a few event types, so Parquet statistics let them skip the rest.
_FILE_SORT_ORDER = {
    "matches": ("match_id",),
    "lineups": ("match_id", "player_id"),
    "events": ("event_type", "match_id", "idx"),
}

# A match never changes season. Orphaned lineups and events, whose match is not stored, get their own partition.
_SEASON_PARTITION_EXPR = "concat(competition_id, '_', season_id)"
_NO_SEASON_PARTITION = "none"

# Creating, listing and opening a partition directory costs more than processing a small season, so a commit that
# writes many small seasons hashes them into a bounded number of shared partitions. A season never spans partitions.
_SHARED_PARTITION_EXPR = f"concat('shared_', pmod(crc32({_SEASON_PARTITION_EXPR}), 64))"
_LARGE_SEASON_MATCHES = 100
_MIN_SEASONS_TO_SHARE = 4

MATCH_KEY = ("match_id",)


class MatchStore(PublishedTables):
    """A match store at `root`. A root that has never been written to is treated as an empty store."""

    def table(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        return (
            _conform_to_schema(name, self.read(name, partitions))
            if name in self
            else _SPECS[name].empty(self.spark)
        )

    @property
    def tables(self) -> Tables:
        return Tables(*map(self.table, Tables._fields))

    def adopt(self, matches_path: str, lineups_path: str, events_path: str) -> None:
        """Register three existing Parquet tables with the store. They are read in place and never modified.

        The first load or delete copies them into season partitions. Later ones rewrite only the affected partitions.
        """
        self.attach(
            {
                "matches": (matches_path, MATCHES.ddl),
                "lineups": (lineups_path, LINEUPS.ddl),
                "events": (events_path, EVENTS.ddl),
            }
        )

    def commit(self, changes: Changes, note: dict | None = None) -> None:
        """Commit `changes`, partitioning by season first if they fully overwrite all three tables."""
        table_changes = Tables(*map(changes.get, Tables._fields))
        overwrites = (
            _build_partition_overwrites(table_changes)
            if all(isinstance(change, DataFrame) for change in table_changes)
            else {}
        )
        super().commit(changes | overwrites, note)

    def seasons_of(self, match_ids: DataFrame) -> Tables:
        """Return the tables pruned to the partitions that may contain the given stored matches."""
        return self._in_folders(
            _get_candidate_partitions(
                self.table("matches").join(match_ids, "match_id", "left_semi")
            )
        )

    def replacing(self, incoming: Tables) -> Changes:
        """Build the changes that upsert the incoming matches, replacing all existing rows of each match."""
        incoming = incoming._replace(
            matches=stage(incoming.matches, "incoming-matches")
        )
        if "matches" not in self:
            return _build_partition_overwrites(incoming)
        affected_partitions = _get_candidate_partitions(incoming.matches)
        # Skip reading partitions in which every match is replaced, since they have no rows to retain.
        retained_partitions = _get_candidate_partitions(
            self.table("matches", affected_partitions).join(
                incoming.matches, "match_id", "left_anti"
            )
        )
        retained = delete_matches(
            self._in_folders(affected_partitions & retained_partitions),
            incoming.matches,
        )
        merged = (
            old.union(_conform_to_schema(name, new))
            for name, old, new in zip(Tables._fields, retained, incoming)
        )
        return _build_partition_overwrites(Tables(*merged), affected_partitions)

    def deleting(self, match_ids: DataFrame) -> Changes:
        """Build the changes that delete the given matches along with their lineups and events."""
        affected_partitions = _get_candidate_partitions(
            self.table("matches").join(match_ids, "match_id", "left_semi")
        )
        return _build_partition_overwrites(
            delete_matches(self._in_folders(affected_partitions), match_ids),
            affected_partitions,
        )

    def _in_folders(self, partitions: set[str]) -> Tables:
        return Tables(*(self.table(name, partitions) for name in Tables._fields))


def _build_partition_overwrites(
    tables: Tables, partitions: Collection[str] | None = None
) -> Changes:
    """Build the changes that overwrite the given season partitions (all by default) with `tables`."""
    match_partitions = _assign_match_partitions(tables.matches)

    def partition_and_sort(name: str, df: DataFrame) -> DataFrame:
        assigned = _conform_to_schema(name, df).join(
            match_partitions, "match_id", "left"
        )
        assigned = assigned.select(
            *_SPECS[name].columns,
            coalesce(PARTITION_COLUMN, lit(_NO_SEASON_PARTITION)).alias(
                PARTITION_COLUMN
            ),
        )
        # Rebalancing writes a small season to one file and splits a large one across many tasks.
        return assigned.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(
            PARTITION_COLUMN, *_FILE_SORT_ORDER[name]
        )

    return {
        name: OverwritePartitions(partition_and_sort(name, df), partitions)
        for name, df in tables._asdict().items()
    }


def _assign_match_partitions(matches: DataFrame) -> DataFrame:
    """Assign each match a partition, given complete seasons. The result is staged because all three tables join it."""
    candidates = matches.selectExpr(
        "match_id",
        f"{_SEASON_PARTITION_EXPR} AS own",
        f"{_SHARED_PARTITION_EXPR} AS shared",
    )
    is_small = col("count") < _LARGE_SEASON_MATCHES
    meets_share_threshold = (
        count_if(is_small).over(Window.partitionBy("shared")) >= _MIN_SEASONS_TO_SHARE
    )
    partition = when(is_small & meets_share_threshold, col("shared")).otherwise(
        col("own")
    )
    season_partitions = (
        candidates.groupBy("own", "shared")
        .count()
        .select("own", partition.alias(PARTITION_COLUMN))
    )
    return stage(
        candidates.join(season_partitions, "own")
        .select("match_id", PARTITION_COLUMN)
        .dropDuplicates(["match_id"]),
        "match-folders",
    )


def _conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    return _SPECS[name].conform(with_payload_fields(df) if name == "events" else df)


def _get_candidate_partitions(matches: DataFrame) -> set[str]:
    """Return the partitions that may contain rows of `matches`, including each season's dedicated and shared one."""
    partitions = matches.selectExpr(
        f"explode(array({_SEASON_PARTITION_EXPR}, {_SHARED_PARTITION_EXPR}))"
    ).distinct()
    return {
        UNPARTITIONED,
        _NO_SEASON_PARTITION,
        *(row[0] for row in partitions.collect()),
    }
