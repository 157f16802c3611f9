"""Audits that reconcile typed events, their stored raw payloads and newly landed versions of both."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    row_number,
    struct,
    to_json,
    try_variant_get,
)

from pitchframe.functions import values
from pitchframe.functions.json_text import guard_numbers, with_parsed_json
from pitchframe.functions.payload import with_payload
from pitchframe.operators.documents import (
    IS_FIRST_ROW_OF_FILE,
    get_latest_files,
    filter_files_by_match,
    read_documents_rebalanced,
)
from pitchframe.operators.records import event_records, parse_events
from pitchframe.schema import EVENTS, TYPED_EVENT_COLUMNS
from pitchframe.workspace import stage

# Columns parsed from the payload, sorted by code point.
PAYLOAD_COLUMNS = tuple(
    sorted(name for name in EVENTS.columns if name not in ("match_id", "raw_json"))
)

_PAYLOAD_KEYS_SCHEMA = "map<string, map<string, struct<>>>"


def _reparse_payloads(df: DataFrame) -> DataFrame:
    return parse_events(
        with_parsed_json(df, "doc", guard_numbers(col("raw_json")), "variant")
    )


def reparse_events(events: DataFrame) -> DataFrame:
    """Rebuild the typed event columns from the raw payloads, regardless of their stored values."""
    return _reparse_payloads(
        events.selectExpr("match_id", "idx AS pos", "raw_json")
    ).select(*TYPED_EVENT_COLUMNS)


def raw_payload_audit(events: DataFrame) -> DataFrame:
    """Return one row per stored value that differs from the value reparsed from its raw payload.

    A mismatch indicates a load error or a later edit. Errors not reported here originate with the provider.
    """
    stored = events.select(
        struct("match_id", *PAYLOAD_COLUMNS).alias("stored"),
        col("idx").alias("pos"),
        "raw_json",
    )
    reparsed = _reparse_payloads(stored)
    diffs_sql = ", ".join(
        f"IF(stored.{name} <=> {name}, NULL, struct('{name}', string(stored.{name}), string({name})))"
        for name in PAYLOAD_COLUMNS
    )
    return reparsed.selectExpr(
        "stored.event_id",
        "stored.match_id",
        "stored.idx",
        f"inline(array_compact(array({diffs_sql}))) AS (column_name, stored_value, raw_value)",
    )


def raw_time_audit(events: DataFrame) -> DataFrame:
    """Return events whose stored timestamp differs from the payload's. Check this first when time goes backwards."""
    timestamps = with_payload(events, "timestamp").select(
        "match_id",
        "idx",
        "ts_ms",
        values.parse_time_ms(col("payload.timestamp")).value.alias("raw_ts_ms"),
    )
    # Filter with explode, because predicate pushdown would repeat the parse for each column reference.
    return timestamps.withColumn(
        "raw_ts_ms", expr("explode(IF(ts_ms <=> raw_ts_ms, NULL, array(raw_ts_ms)))")
    )


def reload_event_diff(
    landed_files: DataFrame, matches: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the events that readable corrections to stored matches would add, remove or change, keyed by event_id.

    Landed events with a null id are ignored. Duplicate ids resolve to the first occurrence in the file.
    """
    corrections = get_latest_files(
        filter_files_by_match(landed_files, "events", matches), "events"
    )
    records = stage(
        event_records(corrections).select(
            "match_id", "readable", "pos", *PAYLOAD_COLUMNS
        ),
        "corrections",
    )
    corrected_match_ids = records.where(f"readable AND {IS_FIRST_ROW_OF_FILE}").select(
        "match_id"
    )

    join_keys = ["match_id", "event_id"]
    value_columns = [name for name in PAYLOAD_COLUMNS if name not in join_keys]
    occurrence = row_number().over(Window.partitionBy(*join_keys).orderBy("pos"))
    new_events = (
        records.where("event_id IS NOT NULL")
        .withColumn("occurrence", occurrence)
        .where("occurrence = 1")
    )
    old_events = events.join(corrected_match_ids, "match_id", "left_semi")
    joined = old_events.select(*join_keys, struct(*value_columns).alias("old")).join(
        new_events.select(*join_keys, struct(*value_columns).alias("new")),
        join_keys,
        "full",
    )
    changed_columns_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in value_columns
    )
    return joined.where("NOT old <=> new").selectExpr(
        *join_keys,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        f"IF(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
        "old.idx AS old_idx",
        "new.idx AS new_idx",
    )


def raw_field_profile(events: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Count the stored and landed payloads containing each key, per event type and up to two levels deep.

    A field that is common in one source and missing from the other indicates schema drift.
    """
    stored = with_parsed_json(events, "doc", col("raw_json"), "variant").selectExpr(
        "doc", "true AS is_stored"
    )
    landed = read_documents_rebalanced(
        get_latest_files(landed_files, "events")
    ).selectExpr("doc", "false AS is_stored")
    # Replace all values with empty structs to get the key structure, so only distinct structures are exploded.
    key_structure = to_json(col("doc").try_cast(_PAYLOAD_KEYS_SCHEMA))
    event_type = coalesce(
        values.text(try_variant_get("doc", "$.type.name", "variant")).value, lit("")
    )
    structure_counts = (
        stored.union(landed)
        .groupBy(event_type.alias("event_type"), key_structure.alias("outline"))
        .agg(
            expr("count_if(is_stored) AS n_stored"),
            expr("count_if(NOT is_stored) AS n_landed"),
        )
    )
    child_paths = "transform(coalesce(map_keys(top.value), array()), child -> concat(top.key, '.', child))"
    field_paths = f"transform(map_entries(from_json(outline, '{_PAYLOAD_KEYS_SCHEMA}')), top -> array_append({child_paths}, top.key))"
    occurrences = structure_counts.withColumn(
        "field", expr(f"explode(array_distinct(flatten({field_paths})))")
    )
    return occurrences.groupBy("event_type", "field").agg(
        *(F.sum(c).alias(c) for c in ("n_stored", "n_landed"))
    )
