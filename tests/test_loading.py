"""Compare ingestion queries with the row-by-row reference loader."""

from collections import Counter

from pitchframe.operators.checks import CHECKS
from tests.support.dataset import assert_rows_equal, run_sql, covers_queries
from tests.support.plain_loader import ReferenceLoader, group_rows
from tests.support.plain_model import ReferenceModel


def get_matches_with_counts(tables: dict) -> list[dict]:
    event_counts, player_counts = (
        Counter(row["match_id"] for row in tables[name])
        for name in ("stored_events", "stored_lineups")
    )
    return [
        row
        | {
            "n_events": event_counts[row["match_id"]],
            "n_players": player_counts[row["match_id"]],
        }
        for row in tables["stored_matches"]
    ]


@covers_queries("ingest_first_load")
def test_first_load(dataset, result):
    assert_rows_equal(result, get_matches_with_counts(dataset.first_load.after))


@covers_queries("ingest_reload")
def test_reload(dataset, result):
    loader = dataset.reload
    stored_ids = {row["match_id"] for row in dataset.tables["stored_matches"]}
    actions = {
        match_id: "replaced" if match_id in stored_ids else "inserted"
        for match_id in loader.loaded
    }
    expected = [
        row | {"action": actions.get(row["match_id"], "kept")}
        for row in get_matches_with_counts(loader.after)
    ]
    assert_rows_equal(result, expected)


@covers_queries("ingest_stop_and_resume")
def test_stop_and_resume(dataset, result):
    loader, outcomes = dataset.reload, {}
    for match_id, status in loader.statuses.items():
        stopped = "failed" in outcomes.values()
        outcome = {"loaded": "committed", "skipped": "skipped"}.get(status, "failed")
        outcomes[match_id] = "not_reached" if stopped else outcome
    committed_ids = {
        match_id for match_id, outcome in outcomes.items() if outcome == "committed"
    }
    counts_after_stop, counts_after_resume = (
        {row["match_id"]: row["n_events"] for row in get_matches_with_counts(tables)}
        for tables in (loader.store_with(committed_ids), loader.after)
    )
    expected = [
        dict(
            match_id=m,
            first_run=outcome,
            events_after_stop=counts_after_stop.get(m),
            events_after_resume=counts_after_resume.get(m),
        )
        for m, outcome in outcomes.items()
    ]
    assert_rows_equal(result, expected)


@covers_queries("upsert_matches")
def test_upsert_matches(dataset, result):
    assert_rows_equal(result, dataset.reload.after["stored_matches"])


@covers_queries("replace_events")
def test_replace_events(dataset, result):
    assert_rows_equal(result, dataset.reload.after["stored_events"])


@covers_queries("replace_lineups")
def test_replace_lineups(dataset, result):
    assert_rows_equal(result, dataset.reload.after["stored_lineups"])


@covers_queries("ppda_incremental_refresh")
def test_incremental_ppda_equals_full_refresh(dataset, result):
    ppda_before = {row["team"]: row["ppda"] for row in dataset.sql("team_ppda")}
    expected = [
        row | {"ppda_before": ppda_before.get(row["team"]), "ppda_after": row["ppda"]}
        for row in run_sql("shared/team_pressing", dataset.reload.after)
        if row["ppda"] is not None or row["team"] in ppda_before
    ]
    assert_rows_equal(result, expected)


@covers_queries("qa_batch_regression")
def test_batch_regression_equals_full_checks_before_and_after_load(dataset, result):
    snapshots = (dataset.tables, dataset.reload.after)
    snapshot_failures = [
        group_rows(run_sql("shared/failures", tables), "check_name")
        for tables in snapshots
    ]
    expected = []
    for check in CHECKS:
        before, after = (
            Counter(row["match_id"] for row in failures[check.label])
            for failures in snapshot_failures
        )
        counts = dict(failures_before=before.total(), failures_after=after.total())
        changes = dict(
            matches_worse=len(after - before), matches_better=len(before - after)
        )
        expected.append({"check_name": check.label} | counts | changes)
    assert_rows_equal(result, expected)


@covers_queries("qa_incremental_refresh")
def test_incremental_scorecard_equals_full_refresh(dataset, result):
    passed_before = {
        row["match_id"]: row["passed"] for row in dataset.sql("qa_match_scorecard")
    }
    expected = [
        row
        | {
            "passed_before": passed_before.get(row["match_id"]),
            "rechecked": row["match_id"] in dataset.reload.loaded,
        }
        for row in run_sql("qa_match_scorecard", dataset.reload.after)
    ]
    assert_rows_equal(result, expected)


@covers_queries("ingest_quality_gate")
def test_quality_gate_equals_full_scorecard_comparison(dataset, result):
    loader, decisions = dataset.reload, {}
    scorecards = [
        {row["match_id"]: row for row in run_sql("qa_match_scorecard", tables)}
        for tables in (loader.before, loader.after)
    ]
    for match_id in loader.loaded:
        stored, landed = (
            [scorecard.get(match_id, {}).get(check.name, 0) for check in CHECKS]
            for scorecard in scorecards
        )
        n_regressions = sum(after > before for before, after in zip(stored, landed))
        counts = dict(
            failures_stored=sum(stored),
            failures_landed=sum(landed),
            worse_checks=n_regressions,
        )
        decisions[match_id] = counts | {
            "match_id": match_id,
            "released": not n_regressions,
        }
    final_matches = group_rows(
        get_matches_with_counts(
            loader.store_with({m for m in decisions if decisions[m]["released"]})
        ),
        "match_id",
    )
    null_row = dict.fromkeys(["home_score", "away_score", "n_events", "n_players"])
    assert_rows_equal(
        result,
        [
            decision | final_matches.get(match_id, [null_row])[0]
            for match_id, decision in decisions.items()
        ],
    )


@covers_queries("load_xg_coverage")
def test_xg_coverage_with_incorrect_then_correct_key(dataset, result):
    store = dict.fromkeys(["stored_matches", "stored_lineups", "stored_events"], [])
    expected = []
    for run_no, xg_key in (1, "xg"), (2, "provider_xg"):
        store = ReferenceLoader(dataset.tables | store, xg_key).after
        events = group_rows(store["stored_events"], "match_id", "event_type")
        for match in store["stored_matches"]:
            xg_values = [shot["shot_xg"] for shot in events[match["match_id"], "Shot"]]
            counts = dict(
                shots=len(xg_values),
                shots_without_xg=xg_values.count(None),
                total_xg=sum(filter(None, xg_values)),
            )
            expected.append(match | counts | {"run_no": run_no})
    assert_rows_equal(result, expected)


@covers_queries("raw_files_to_reports")
def test_run_pipeline(dataset, result):
    tables = dataset.first_load.after
    shots = run_sql("xg_shot_features", tables)
    rows = [
        ("load", name, len(tables[f"stored_{name}"]), None)
        for name in ("matches", "lineups", "events")
    ]
    rows += [
        ("qa", row["check_name"], row["failures"], None)
        for row in run_sql("qa_summary", tables)
    ]
    rows += [
        ("ppda", row["team"], row["matches"], row["ppda"])
        for row in run_sql("team_ppda", tables)
    ]
    rows += [("xg", "shots", len(shots), sum(shot["provider_xg"] for shot in shots))]
    rows += [("xg", "goals", sum(shot["goal"] for shot in shots), None)]
    weights = ReferenceModel(shots).coefficients()
    rows += [
        ("coefficient", row["feature"], len(shots), row["coefficient"])
        for row in weights
    ]
    expected = [dict(zip(("section", "item", "n", "value"), row)) for row in rows]
    assert_rows_equal(result, expected)
