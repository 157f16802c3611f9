"""Streaming jobs that ingest files as they land, validating each delivery independently."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.streaming import StreamingQuery

from pitchframe.functions.frames import union_all
from pitchframe.functions.paths import is_invalid_path
from pitchframe.operators.checks import EVENT_CHECKS
from pitchframe.operators.constraints import AUDITED_EVENT_COLUMNS, find_duplicate_keys
from pitchframe.operators.documents import IS_FIRST_ROW_OF_FILE, deduplicate_deliveries
from pitchframe.operators.merge import UPDATABLE_COLUMNS, INSERT_ONLY_COLUMNS
from pitchframe.operators.records import event_records, listing_records
from pitchframe.operators.scorecards import failure_count_aggregates, label_failures
from pitchframe.operators.tallies import count_failing_rows
from pitchframe.operators.verdicts import find_record_errors
from pitchframe.schema import MATCHES, PROMOTED_EVENTS, TYPED_EVENT_COLUMNS
from pitchframe.sources.published import Changes, PublishedTables, Replace
from pitchframe.sources.store import MATCH_KEY
from pitchframe.streaming.sink import merge_into, publish_stream
from pitchframe.workspace import stage

DELIVERY_KEY = ("delivery_id",)

_FILE_COLUMNS = ("delivery_id", "file_path")


def _find_file_errors(records: DataFrame, kind: str) -> DataFrame:
    """Return invalid paths, unreadable files and invalid records as (delivery_id, file_path, pos, status, column_name)."""
    invalid_paths = (
        records.where(IS_FIRST_ROW_OF_FILE)
        .where(is_invalid_path(kind))
        .selectExpr(*_FILE_COLUMNS, "'stray' AS status")
    )
    return union_all(
        [find_record_errors(records, *_FILE_COLUMNS, "pos"), invalid_paths]
    )


class _EventDeliveries(NamedTuple):
    """A validated micro-batch of event files: records, errors and an `acceptable` flag per file with a valid path."""

    records: DataFrame
    faults: DataFrame
    verdicts: DataFrame

    def events_of(self, deliveries: DataFrame) -> DataFrame:
        return self.records.where("is_record").join(
            deliveries, "delivery_id", "left_semi"
        )


def _validate_event_files(
    batch: DataFrame, event_columns: Sequence[str]
) -> _EventDeliveries:
    columns = dict.fromkeys(
        ["delivery_id", "landed_at", *AUDITED_EVENT_COLUMNS, *event_columns]
    )
    records = stage(
        event_records(deduplicate_deliveries(batch)).select(*columns),
        "delivered-events",
    )
    duplicate_keys = (
        find_duplicate_keys(records, *_FILE_COLUMNS, key).selectExpr(
            *_FILE_COLUMNS, "'repeated_key' AS status", f"'{key}' AS column_name"
        )
        for key in ("idx", "event_id")
    )
    errors = stage(
        union_all([_find_file_errors(records, "events"), *duplicate_keys]),
        "delivery-faults",
    )

    valid_path_files = records.where(f"match_id IS NOT NULL AND {IS_FIRST_ROW_OF_FILE}")
    failed_deliveries = errors.selectExpr("delivery_id", "true AS faulty").distinct()
    validation_results = valid_path_files.join(
        failed_deliveries, "delivery_id", "left"
    ).selectExpr("delivery_id", "match_id", "landed_at", "faulty IS NULL AS acceptable")
    return _EventDeliveries(records, errors, validation_results)


def ingest_events(
    event_files: DataFrame,
    root: str,
    every: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Upsert each match's latest valid delivery into `events` and record that delivery in `sources`.

    An invalid correction goes to `quarantine` and leaves the last valid version in place; a late-arriving older
    delivery is ignored. Each micro-batch rewrites the buckets of its matches, so `buckets` should be much larger than
    the number of files per batch. It defaults to the session's number of shuffle partitions.
    """
    buckets = buckets or int(
        event_files.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def build_changes(batch: DataFrame, tables: PublishedTables) -> Changes:
        deliveries = _validate_event_files(batch, PROMOTED_EVENTS.columns)
        valid_deliveries = deliveries.verdicts.where("acceptable")
        latest = valid_deliveries.groupBy("match_id").agg(
            expr("max(struct(landed_at, delivery_id)) AS offered")
        )
        if "sources" in tables:
            existing = tables.read("sources").selectExpr(
                "match_id", "struct(landed_at, delivery_id) AS held"
            )
            latest = latest.join(existing, "match_id", "left").where(
                "held IS NULL OR offered > held"
            )
        new_sources = stage(latest.select("match_id", "offered.*"), "newest-deliveries")
        return {
            "sources": Replace(new_sources, MATCH_KEY),
            "events": Replace(
                PROMOTED_EVENTS.conform(deliveries.events_of(new_sources)),
                MATCH_KEY,
                "sources",
                buckets,
            ),
            "quarantine": Replace(deliveries.faults, DELIVERY_KEY),
        }

    return publish_stream(event_files, root, build_changes, every)


def summarize_ingested_matches(tables: PublishedTables) -> DataFrame:
    """Summarize the output of `ingest_events` per match: source delivery, event count, shot count and last idx."""
    match_stats = (
        tables.read("events")
        .groupBy("match_id")
        .agg(
            expr("count(*) AS n_events"),
            expr("count_if(event_type = 'Shot') AS n_shots"),
            expr("max(idx) AS last_idx"),
        )
    )
    sources = tables.read("sources").select("match_id", "delivery_id")
    return sources.join(match_stats, "match_id", "left").fillna(
        0, ["n_events", "n_shots"]
    )


def delivery_checks(
    event_files: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Run the event-only checks on every delivery, writing counts to `deliveries` and failing rows to `failures`.

    Counts are null for deliveries that fail validation. Previously checked deliveries are skipped.
    """
    check_names = [check.name for check in EVENT_CHECKS]

    def build_changes(batch: DataFrame, tables: PublishedTables) -> Changes:
        if "deliveries" in tables:
            batch = batch.join(tables.read("deliveries"), "delivery_id", "left_anti")
        deliveries = _validate_event_files(batch, TYPED_EVENT_COLUMNS)
        validation_results = stage(deliveries.verdicts, "delivery-verdicts")
        # Every check is scoped to one match, so using delivery_id as match_id checks each delivery in isolation.
        events = deliveries.events_of(
            validation_results.where("acceptable")
        ).withColumn("match_id", col("delivery_id"))
        failures = label_failures(
            {check: check.function(events) for check in EVENT_CHECKS}
        )
        failures = stage(
            failures.withColumnRenamed("match_id", "delivery_id"), "delivery-failures"
        )
        counts = (
            count_failing_rows(failures)
            .groupBy("delivery_id")
            .agg(*failure_count_aggregates(EVENT_CHECKS))
        )
        results = validation_results.join(counts, "delivery_id", "left").selectExpr(
            "delivery_id",
            "match_id",
            "acceptable",
            *(
                f"IF(acceptable, coalesce({name}, 0), NULL) AS {name}"
                for name in check_names
            ),
        )
        return {
            "deliveries": Replace(results, DELIVERY_KEY),
            "failures": Replace(failures, DELIVERY_KEY),
        }

    return publish_stream(event_files, root, build_changes, every)


def _merge_listings(rows: DataFrame) -> DataFrame:
    """Merge listings into one row per match, ordered by their `first_listed` and `last_listed` feed positions."""
    merged = rows.groupBy("match_id").agg(
        F.min(struct("first_listed", *INSERT_ONLY_COLUMNS)).alias("earliest"),
        F.max(struct("last_listed", *UPDATABLE_COLUMNS)).alias("latest"),
    )
    return merged.select("match_id", "earliest.*", "latest.*").select(
        *MATCHES.columns, "first_listed", "last_listed"
    )


def upsert_matches(
    match_files: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Upsert season files into `matches`, taking scores and stage from the last valid listing, the rest from the first.

    Each row stores the landing-order position of both listings, so the result is independent of arrival order.
    Unreadable files and invalid listings go to `quarantine`.
    """

    def build_changes(batch: DataFrame, tables: PublishedTables) -> Changes:
        records = stage(
            listing_records(deduplicate_deliveries(batch)), "delivered-listings"
        )
        valid_records = records.where(~is_invalid_path("matches")).where(
            "is_record AND size(missing) + size(malformed) = 0"
        )
        feed_position = struct("landed_at", "delivery_id", "pos")
        updates = _merge_listings(
            valid_records.withColumns(
                {"first_listed": feed_position, "last_listed": feed_position}
            )
        )
        return {
            "matches": Replace(
                merge_into(tables, "matches", MATCH_KEY, updates, _merge_listings),
                MATCH_KEY,
            ),
            "quarantine": Replace(_find_file_errors(records, "matches"), DELIVERY_KEY),
        }

    return publish_stream(match_files, root, build_changes, every)
