"""Assign a load status and rejection reasons to each listed match in a batch. Loading a match is all-or-nothing."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, collect_set, expr, lit

from pitchframe.functions.frames import union_all
from pitchframe.operators.constraints import (
    AUDITED_EVENT_COLUMNS,
    Records,
    find_event_id_conflicts,
    find_duplicate_keys,
    find_stored_event_id_conflicts,
)
from pitchframe.operators.documents import IS_FIRST_ROW_OF_FILE
from pitchframe.operators.merge import build_match_updates
from pitchframe.operators.records import with_xg_key
from pitchframe.schema import Landing, Tables
from pitchframe.workspace import stage

# Load statuses in order of precedence. All except "skipped" and "loaded" reject the match.
STATUSES = (
    "skipped",
    "no_lineups",
    "unreadable",
    "missing_value",
    "malformed_value",
    "repeated_key",
    "loaded",
)
IS_REJECTED = "status NOT IN ('skipped', 'loaded')"


def find_record_errors(
    records: DataFrame, *select_exprs: str, every_file: bool = False
) -> DataFrame:
    """Return row-level validation errors as `select_exprs`, status and, for missing or malformed values, column_name.

    If `every_file` is true, the first row of each file is always included, with a null status if it has no errors.
    """
    errors_expr = """inline_outer(concat(
        IF(readable, array(), array(struct('unreadable', string(NULL) AS name))),
        transform(missing, name -> struct('missing_value', name AS name)),
        transform(malformed, name -> struct('malformed_value', name AS name))
    )) AS (status, column_name)"""
    has_errors = "NOT readable OR size(missing) > 0 OR size(malformed) > 0"
    return records.where(
        f"{has_errors} OR {IS_FIRST_ROW_OF_FILE}" if every_file else has_errors
    ).selectExpr(*select_exprs, errors_expr)


def _find_rejection_reasons(records: Records, stored_events: DataFrame) -> DataFrame:
    """Return all validation errors in the landed files as match_id and a `reason` struct of status, table and column.

    A reason with a null status only indicates that the table's file exists, which avoids another scan of its records.
    """
    # Unlisted matches are never loaded, so exclude them from the event ID conflict check.
    listed_events = records.events.join(records.listed_ids, "match_id", "left_semi")
    duplicates = {
        ("lineups", "player_id"): find_duplicate_keys(
            records.players, "match_id", "player_id"
        ),
        ("events", "idx"): find_duplicate_keys(records.events, "match_id", "idx"),
        ("events", "event_id"): find_event_id_conflicts(listed_events, stored_events),
    }
    errors = [
        find_record_errors(df, "match_id", f"'{table}' AS table_name", every_file=True)
        for table, df in zip(Tables._fields, records)
    ]
    for (table, column), df in duplicates.items():
        labels = (
            f"'{table}' AS table_name",
            "'repeated_key' AS status",
            f"'{column}' AS column_name",
        )
        errors.append(df.selectExpr("match_id", *labels))
    return union_all(errors).selectExpr(
        "match_id", "struct(status, table_name, column_name) AS reason"
    )


def load_verdicts(records: Records, stored_events: DataFrame) -> DataFrame:
    """Return one row per listed match with its `listings` count, `first_listing` location, `status` and `reasons`.

    Listings, file presence and errors share one aggregation. Reasons are per column, not per row, so arrays stay small.
    """
    listings_and_reasons = union_all(
        [
            records.listings.where("match_id IS NOT NULL").selectExpr(
                "match_id", "struct(file_path, pos) AS place"
            ),
            _find_rejection_reasons(records, stored_events),
        ]
    )
    has_lineups, has_events = (
        f"bool_or(reason.table_name = '{table}')" for table in ("lineups", "events")
    )
    matches = listings_and_reasons.groupBy("match_id").agg(
        expr("count(place) AS listings"),
        expr("min(place) AS first_listing"),
        expr(
            f"IF({has_events}, IF({has_lineups}, 'loaded', 'no_lineups'), 'skipped') AS by_files"
        ),
        expr(
            "sort_array(collect_set(IF(reason.status IS NULL, NULL, reason))) AS reasons"
        ),
    )
    return _resolve_status(matches.where("listings > 0"))


def _resolve_status(matches: DataFrame) -> DataFrame:
    """Select each match's highest-precedence status from its `reasons` and its file presence status (`by_files`)."""
    applicable_statuses = array_intersect(
        lit(list(STATUSES)), expr("array_append(reasons.status, by_files)")
    )
    return matches.select(
        "match_id",
        "listings",
        "first_listing",
        applicable_statuses[0].alias("status"),
        "reasons",
    )


class Batch(NamedTuple):
    """Landed records and the load status of each listed match."""

    records: Records
    verdicts: DataFrame

    @property
    def loaded_ids(self) -> DataFrame:
        return self.verdicts.where("status = 'loaded'").select("match_id")

    def accepted(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the matches accepted for loading."""
        return df.join(self.loaded_ids, "match_id", "left_semi")

    def incoming(self, stored_matches: DataFrame) -> Tables:
        """Return the accepted matches in their post-merge state, along with their lineups and events."""
        listings, players, events = (
            self.accepted(df.where("is_record")) for df in self.records
        )
        return Tables(build_match_updates(stored_matches, listings), players, events)


def assess_batch(
    landing: Landing,
    stored_events: DataFrame,
    event_columns: Sequence[str] = (),
    xg_key: str | None = None,
) -> Batch:
    """Parse the latest landed files once and compute the load status of every listed match.

    All values are validated, but the batch's events retain only their keys and `event_columns`.
    """
    records = Records.staged(landing, [*AUDITED_EVENT_COLUMNS, *event_columns], xg_key)
    return Batch(records, stage(load_verdicts(records, stored_events), "verdicts"))


def revalidate_batch(batch: Batch, stored_events: DataFrame, xg_key: str) -> Batch:
    """Revalidate a batch for `stored_events` and `xg_key`. It must have been assessed, with payloads, on an empty store.

    Only shot_xg depends on the key and only event ID conflicts depend on the store, so all other reasons are kept.
    """
    events = with_xg_key(batch.records.events, xg_key)
    id_conflicts = find_stored_event_id_conflicts(events, stored_events)
    errors = find_record_errors(events, "match_id").union(
        id_conflicts.selectExpr("match_id", "'repeated_key'", "'event_id'")
    )
    reason = expr("struct(status, 'events' AS table_name, column_name)")
    new_reasons = errors.groupBy("match_id").agg(collect_set(reason).alias("found"))
    retained_reasons = "filter(reasons, reason -> NOT reason.column_name <=> 'shot_xg')"
    updated_cols = {
        "reasons": expr(
            f"sort_array(array_union({retained_reasons}, coalesce(found, array())))"
        ),
        "by_files": expr("IF(status IN ('skipped', 'no_lineups'), status, 'loaded')"),
    }
    load_statuses = _resolve_status(
        batch.verdicts.join(new_reasons, "match_id", "left").withColumns(updated_cols)
    )
    return Batch(
        batch.records._replace(events=events), stage(load_statuses, "verdicts")
    )
