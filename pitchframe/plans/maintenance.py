"""Store maintenance jobs: overwrite the store from typed tables and delete withdrawn matches."""

import uuid

from pyspark.sql import DataFrame

from pitchframe.operators.constraints import table_violations
from pitchframe.operators.merge import delete_matches, keep_matches, build_load_report
from pitchframe.schema import Tables
from pitchframe.sources.store import MatchStore
from pitchframe.workspace import checkpoint, write_new_table

_FATAL_RULES = {"required", "primary_key"}


class ConstraintViolation(ValueError):
    """Raised for missing required values or duplicate primary keys. All `violations` are saved as Parquet at `path`."""

    def __init__(self, violations: DataFrame, path: str):
        counts = sorted(violations.groupBy("table_name", "rule").count().collect())
        summary = ", ".join(f"{table} {rule}: {count}" for table, rule, count in counts)
        super().__init__(
            f"The store is unchanged. All violations ({summary}) are in {path}"
        )
        self.violations, self.path = violations, path


def reset_store(tables: Tables, store: MatchStore) -> None:
    """Overwrite the entire contents of `store` with `tables`.

    A missing required value or a duplicate primary key raises ConstraintViolation before any table is written.
    Lineups and events of unknown matches are quarantined in `orphan_lineups` and `orphan_events`. Events with the
    same match and idx are still distinguishable, so they are stored and reported in `violations`.
    """
    violations = checkpoint(table_violations(tables))
    violated_rules = {
        row.rule for row in violations.select("rule").distinct().collect()
    }
    if violated_rules & _FATAL_RULES:
        path = f"{store.root}/refused/{uuid.uuid4().hex}"
        raise ConstraintViolation(
            write_new_table(violations.where(violations.rule.isin(_FATAL_RULES)), path),
            path,
        )

    audit_tables = {"violations": violations}
    if "orphan" in violated_rules:
        orphans = delete_matches(tables, tables.matches)
        audit_tables |= {
            "orphan_lineups": orphans.lineups,
            "orphan_events": orphans.events,
        }
        tables = keep_matches(tables, tables.matches)
    store.clear()
    store.commit(tables._asdict() | audit_tables)


def withdraw_matches(withdrawals: DataFrame, store: MatchStore) -> DataFrame:
    """Delete withdrawn matches by rewriting their seasons, and report remaining and removed rows per original match."""
    before = store.tables
    store.commit(store.deleting(checkpoint(withdrawals.select("match_id").distinct())))
    remaining = build_load_report(store.tables).selectExpr(
        "match_id", "n_events AS events_left", "n_players AS players_left"
    )
    report = (
        build_load_report(before)
        .join(remaining, "match_id", "left")
        .selectExpr("*", "events_left IS NULL AS deleted")
    )
    return report.fillna(0, ["events_left", "players_left"]).selectExpr(
        "match_id",
        "deleted",
        "events_left",
        "players_left",
        "n_events - events_left AS events_removed",
        "n_players - players_left AS players_removed",
    )
