"""Constraint audits for the store: required values, types, key uniqueness and orphan rows."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from pitchframe.functions.frames import union_all
from pitchframe.functions.paths import FILE_KINDS
from pitchframe.operators.documents import (
    get_latest_files,
    get_latest_files_eager,
    filter_files_by_match,
)
from pitchframe.operators.records import (
    event_records,
    flatten_matches,
    listing_records,
    player_records,
)
from pitchframe.operators.skew import salted_join
from pitchframe.schema import EVENTS, LINEUPS, MATCHES, Landing, Tables
from pitchframe.workspace import checkpoint, run_concurrently, stage

# Landed event columns required by the audits.
EVENT_KEY_COLUMNS = ("match_id", "pos", "event_id", "idx")
AUDITED_EVENT_COLUMNS = (
    *EVENT_KEY_COLUMNS,
    "file_path",
    "readable",
    "is_record",
    "missing",
    "malformed",
)


def _read_records(files: DataFrame, kind: str, xg_key: str | None = None) -> DataFrame:
    readers = {
        "matches": listing_records,
        "lineups": player_records,
        "events": partial(event_records, xg_key=xg_key),
    }
    return readers[kind](files)


class Records(NamedTuple):
    """Records parsed from the latest version of each landed file."""

    listings: DataFrame
    players: DataFrame
    events: DataFrame

    @classmethod
    def of(cls, landing: Landing, xg_key: str | None = None) -> "Records":
        return cls(
            *(
                _read_records(get_latest_files(files, kind), kind, xg_key)
                for kind, files in zip(FILE_KINDS, landing)
            )
        )

    @classmethod
    def staged(
        cls, landing: Landing, event_columns: Sequence[str], xg_key: str | None = None
    ) -> "Records":
        """Parse the files once and stage the records for reuse, pruning events to `event_columns`."""

        def parse_and_stage(kind: str) -> DataFrame:
            records = _read_records(
                get_latest_files_eager(getattr(landing, kind), kind), kind, xg_key
            )
            return stage(
                (
                    records.select(*dict.fromkeys(event_columns))
                    if kind == "events"
                    else records
                ),
                kind,
            )

        return cls(
            *run_concurrently(
                landing.events.sparkSession,
                *(partial(parse_and_stage, kind) for kind in FILE_KINDS),
            )
        )

    @property
    def listed_ids(self) -> DataFrame:
        """The distinct valid match ids in the listings."""
        return self.listings.select("match_id").dropna().distinct()


def _count_column_violations(records: Records, violation_column: str) -> DataFrame:
    # With a plain explode, Catalyst would infer a filter on the array and cast every record again to evaluate it.
    exploded = (
        df.selectExpr(
            "file_path", "pos", f"explode_outer({violation_column}) AS column_name"
        )
        for df in records
    )
    violations = union_all(exploded).where("column_name IS NOT NULL")
    return violations.groupBy("file_path", "pos", "column_name").agg(
        count("*").alias("n_records")
    )


def required_violations(records: Records) -> DataFrame:
    """Report required values missing from landed records. For lineups, n_records counts the affected players."""
    return _count_column_violations(records, "missing")


def type_violations(records: Records) -> DataFrame:
    """Report landed values that do not fit their column type. For lineups, n_records counts the affected players."""
    return _count_column_violations(records, "malformed")


def find_duplicate_keys(
    df: DataFrame, *key_columns: str, aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Return the non-null keys that occur more than once, with their count `n` and any extra `aggregates`."""
    return (
        df.dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(count("*").alias("n"), *aggregates)
        .where("n > 1")
    )


def _find_duplicate_id_matches(landed_events: DataFrame) -> DataFrame:
    """Return each duplicate event id with its count `n` and every match that contains it.

    The counting aggregation also finds each id's min and max match_id. Only ids that may occur in further matches
    are joined back to the events. If there are none, adaptive query execution skips that scan.
    """
    match_id_bounds = [
        F.min("match_id").alias("lowest"),
        F.max("match_id").alias("highest"),
    ]
    duplicates = stage(
        find_duplicate_keys(landed_events, "event_id", aggregates=match_id_bounds),
        "repeated-ids",
    )
    boundary_matches = duplicates.selectExpr(
        "explode(array(lowest, highest)) AS match_id", "event_id", "n"
    )
    unresolved_ids = duplicates.where("n > 2 AND lowest < highest").select(
        "event_id", "n"
    )
    return boundary_matches.union(
        salted_join(
            landed_events, unresolved_ids, ["event_id"], ["match_id", "pos"]
        ).select(*boundary_matches.columns)
    )


def find_stored_event_id_conflicts(
    events: DataFrame, stored_events: DataFrame
) -> DataFrame:
    """Find landed events whose id is already stored under a different match, returned as `owner`."""
    stored_ids = stored_events.selectExpr("event_id", "match_id AS owner")
    return (
        events.select("match_id", "event_id")
        .join(stored_ids, "event_id")
        .where("owner <> match_id")
    )


def find_event_id_conflicts(events: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Return each landed match's event ids that conflict with other `landed` events or a `stored` event.

    The result may contain duplicates. A match's own stored events are not conflicts because they will be replaced.
    The landed events are scanned several times, so they should be staged.
    """
    landed_events = events.select("match_id", "event_id", "pos").dropna()
    landed_conflicts = _find_duplicate_id_matches(landed_events)
    stored_conflicts = find_stored_event_id_conflicts(landed_events, stored_events)
    return landed_conflicts.selectExpr(
        "match_id", "event_id", "n AS landed", "0 AS stored"
    ).union(
        stored_conflicts.selectExpr(
            "match_id", "event_id", "1 AS landed", "1 AS stored"
        )
    )


def key_violations(records: Records, stored_events: DataFrame) -> DataFrame:
    """Report uniqueness violations with their count `n`, one row per rule, landed match and key value."""
    grouped_conflicts = find_event_id_conflicts(records.events, stored_events).groupBy(
        "match_id", "event_id"
    )
    rules = {
        "match_id": (find_duplicate_keys(records.listings, "match_id"), "match_id"),
        "lineup_player": (
            find_duplicate_keys(records.players, "match_id", "player_id"),
            "player_id",
        ),
        "event_idx": (find_duplicate_keys(records.events, "match_id", "idx"), "idx"),
        "event_id": (
            grouped_conflicts.agg(expr("max(landed) + max(stored) AS n")),
            "event_id",
        ),
    }
    violations = (
        df.selectExpr(
            f"'{rule}' AS rule",
            "match_id",
            f"CAST({column} AS STRING) AS key_value",
            "n",
        )
        for rule, (df, column) in rules.items()
    )
    return union_all(violations)


def _count_orphan_rows(
    df: DataFrame, matches: DataFrame, count_column: str
) -> DataFrame:
    return (
        df.groupBy("match_id")
        .agg(count("*").alias(count_column))
        .join(matches, "match_id", "left_anti")
    )


def orphan_violations(landing: Landing, tables: Tables) -> DataFrame:
    """Report landed files for unlisted matches, and stored rows whose match is missing from the store.

    n_rows is null for an unreadable file. A file whose match is `in_store` is a correction that no load picks up.
    Event and lineup files are parsed only if they are orphaned.
    """
    listed_ids = checkpoint(
        flatten_matches(landing.matches).select("match_id").dropna().distinct()
    )
    stored_ids = tables.matches.selectExpr("match_id", "true AS in_store")

    def count_unlisted_records(kind: str) -> DataFrame:
        deliveries = filter_files_by_match(
            getattr(landing, kind), kind, listed_ids, "left_anti"
        )
        row_count = expr("IF(bool_and(readable), count_if(is_record), NULL) AS n_rows")
        return (
            _read_records(get_latest_files(deliveries, kind), kind)
            .groupBy("match_id")
            .agg(row_count)
        )

    orphans = {
        "event_files": count_unlisted_records("events"),
        "lineup_files": count_unlisted_records("lineups"),
        "stored_events": _count_orphan_rows(tables.events, tables.matches, "n_rows"),
        "stored_lineups": _count_orphan_rows(tables.lineups, tables.matches, "n_rows"),
    }
    violations = union_all(
        df.withColumn("table_name", lit(name)) for name, df in orphans.items()
    )
    return violations.join(stored_ids, "match_id", "left").selectExpr(
        "table_name", "match_id", "n_rows", "in_store IS NOT NULL AS in_store"
    )


def table_violations(tables: Tables) -> DataFrame:
    """Count typed rows with a missing required value, duplicate key or unknown match, per table, rule and key value.

    The rules are 'required', 'primary_key', 'unique_key' and 'orphan'.
    """
    violations = []
    for df, spec in zip(tables, (MATCHES, LINEUPS, EVENTS)):
        primary_key, *unique_keys = spec.keys
        incomplete = df.where(" OR ".join(f"{name} IS NULL" for name in spec.required))
        rules = [
            (
                "required",
                primary_key,
                incomplete.groupBy(*primary_key).agg(count("*").alias("n")),
            ),
            ("primary_key", primary_key, find_duplicate_keys(df, *primary_key)),
            *(
                ("unique_key", key, find_duplicate_keys(df, *key))
                for key in unique_keys
            ),
        ]
        if spec is not MATCHES:
            rules.append(
                ("orphan", ("match_id",), _count_orphan_rows(df, tables.matches, "n"))
            )
        for rule, key, counts in rules:
            key_value = f"to_json(struct({', '.join(key)})) AS key_value"
            violations.append(
                counts.selectExpr(
                    f"'{spec.name}' AS table_name", f"'{rule}' AS rule", key_value, "n"
                )
            )
    return union_all(violations)
