"""Data quality jobs: publish validated matches, maintain a scorecard, and regression-test or gate a batch."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from pitchframe.functions.payload import with_payload_fields
from pitchframe.operators.checks import CHECKED_EVENT_COLUMNS
from pitchframe.operators.merge import keep_matches
from pitchframe.operators.scorecards import (
    find_failing_rows,
    compare_failure_counts,
    match_scorecard,
    regression_summary,
    decide_releases,
)
from pitchframe.operators.tallies import count_check_failures, count_failing_rows
from pitchframe.operators.verdicts import assess_batch
from pitchframe.plans.ingest import WAS_WRITTEN, Release, ingest
from pitchframe.schema import TYPED_EVENT_COLUMNS, Landing, Tables
from pitchframe.sources.published import PublishedTables, Replace
from pitchframe.sources.store import MATCH_KEY, MatchStore
from pitchframe.workspace import checkpoint, run_concurrently, stage, temporary_stages


def publish_validated(tables: Tables, target_store: MatchStore) -> DataFrame:
    """Overwrite `target_store` with the matches that pass every check, and return the scorecard of all matches.

    Also writes `scorecard`, `held_back_matches` and `held_back_failures` alongside the three core tables.
    """
    with temporary_stages(target_store.spark):
        failures = stage(find_failing_rows(tables), "failures")
        scorecard = stage(
            match_scorecard(tables.matches, count_failing_rows(failures)), "scorecard"
        )
        blocked = scorecard.where("NOT passed")
        audit_tables = {
            "scorecard": scorecard,
            "held_back_matches": tables.matches.join(blocked, "match_id", "left_semi"),
            "held_back_failures": failures.join(blocked, "match_id", "left_semi"),
        }
        target_store.clear()
        target_store.commit(
            keep_matches(tables, scorecard.where("passed"))._asdict() | audit_tables
        )
    return target_store.read("scorecard")


def refresh_scorecard(tables: Tables, output: PublishedTables) -> DataFrame:
    """Check the matches in `tables`, upsert the results into the published `scorecard`, and return it.

    Pass the whole store on the first run and only newly loaded matches afterwards. The refresh is
    idempotent.
    """
    updates = checkpoint(match_scorecard(tables.matches, count_check_failures(tables)))
    output.commit({"scorecard": Replace(updates, MATCH_KEY)})
    return output.read("scorecard")


def refresh_scorecard_after_load(
    store: MatchStore, output: PublishedTables
) -> DataFrame:
    """Recheck matches written by the latest load, reading only their seasons. Check all if no scorecard exists."""
    if "scorecard" not in output:
        return refresh_scorecard(store.tables, output)
    written = store.read("verdicts").where(WAS_WRITTEN)
    return refresh_scorecard(keep_matches(store.seasons_of(written), written), output)


def release_batch(
    landing: Landing, store: MatchStore, xg_key: str | None = None
) -> DataFrame:
    """Load only matches whose failure count does not increase for any check, and return the release decisions.

    New matches must pass every check. Blocked matches keep their stored rows, if any, and are listed in
    `held_back_matches` and `held_back_failures` until a later batch releases them. All writes share one commit.
    """
    ingest(landing, store, xg_key=xg_key, gate=_no_regression_gate)
    return store.read("release_decisions")


def _no_regression_gate(incoming: Tables, store: MatchStore) -> Release:
    candidates = incoming.matches
    seasons = store.seasons_of(incoming.matches)
    if "events" in store and "replacement_id" not in store.read("events").columns:
        # Imported tables lack this column. Drop it so the store does not parse every match's payloads to derive it.
        seasons = seasons._replace(events=seasons.events.drop("replacement_id"))
    existing = stage(
        seasons.matches.join(candidates, "match_id", "left_semi"), "known-candidates"
    )
    stored = _staged_for_checks(
        keep_matches(seasons, existing)._replace(matches=existing), "known-events"
    )
    comparison = compare_failure_counts(
        count_check_failures(stored), count_check_failures(incoming), candidates
    )
    decisions = stage(decide_releases(comparison, candidates), "decisions")
    blocked = _staged_for_checks(
        keep_matches(incoming, decisions.where("NOT released")), "held-back-events"
    )
    audit_tables = {
        "held_back_matches": blocked.matches,
        "held_back_failures": find_failing_rows(blocked),
    }
    changes = {
        name: Replace(df, MATCH_KEY, keys_from="release_decisions")
        for name, df in audit_tables.items()
    }
    return Release(
        decisions.where("released"), changes | {"release_decisions": decisions}
    )


def _staged_for_checks(tables: Tables, label: str) -> Tables:
    """Stage the filtered events once so that each check does not rescan and filter the full source."""
    events = with_payload_fields(tables.events, "replacement_id").select(
        *CHECKED_EVENT_COLUMNS
    )
    return tables._replace(events=stage(events, label))


class RegressionResult(NamedTuple):
    """Whether a batch is free of data quality regressions, with a summary of the changes per check."""

    passed: bool
    summary: DataFrame


def check_batch(
    landing: Landing, tables: Tables, output: PublishedTables
) -> RegressionResult:
    """Run the checks as regression tests on a landed batch, without loading it.

    Publishes `summary`, `verdict` and `regressions`, which holds the failing rows of matches that would regress.
    """
    with temporary_stages(output.spark):
        batch, baseline = run_concurrently(
            output.spark,
            lambda: assess_batch(landing, tables.events, TYPED_EVENT_COLUMNS),
            lambda: checkpoint(count_check_failures(tables).where("failures > 0")),
        )
        incoming = batch.incoming(tables.matches)
        comparison = stage(
            compare_failure_counts(
                baseline, count_check_failures(incoming), batch.loaded_ids
            ),
            "changes",
        )
        regressed = comparison.where("after > before")
        output.commit(
            {
                "summary": regression_summary(comparison),
                "regressions": find_failing_rows(keep_matches(incoming, regressed)),
                "verdict": regressed.selectExpr(
                    "count(*) = 0 AS passed",
                    "count(DISTINCT match_id) AS matches_worse",
                ),
            }
        )
    return RegressionResult(
        output.read("verdict").first().passed,
        output.read("summary").orderBy("check_name"),
    )
