"""End-to-end CLI tests, from raw folder ingestion to reports."""

import json

import pytest

from pitchframe import MatchStore
from pitchframe.cli import main
from pitchframe.sources.published import PublishedTables
from tests.support.dataset import Dataset, assert_rows_equal, run_sql


@pytest.fixture(scope="module")
def raw(sample, tmp_path_factory):
    root = tmp_path_factory.mktemp("raw")
    for files in sample.reload.current.values():
        for path, file in files.items():
            (root / path).parent.mkdir(parents=True, exist_ok=True)
            (root / path).write_text(file["file_text"])
    catalog = sorted(sample.tables["competitions"], key=lambda entry: entry["entry_no"])
    (root / "competitions.json").write_text(json.dumps(catalog))
    return root


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, exit_code: int = 0) -> str:
        assert main([str(arg) for arg in args]) == exit_code
        return "".join(capsys.readouterr())

    return run_command


def test_manifest_filters_by_season_or_lists_available_labels(
    spark, sample, raw, run, tmp_path
):
    season = sample.sql("competition_lookup")[0]
    run(
        "manifest",
        "--raw",
        raw,
        "--out",
        tmp_path,
        "--season",
        season["competition_name"],
        season["season_name"],
    )
    output = PublishedTables(spark, str(tmp_path))
    manifest = output.read("manifest").collect()
    assert {row[:2] for row in manifest} == {
        (season["competition_id"], season["season_id"])
    }
    missing_paths = sorted(row.file_path for row in manifest if not row.present)
    assert (
        sorted(row.file_path for row in output.read("to_fetch").collect())
        == missing_paths
    )

    assert season["label"] in run(
        "manifest",
        "--raw",
        raw,
        "--out",
        tmp_path,
        "--season",
        "No",
        "Such",
        exit_code=1,
    )


def test_manifest_lists_all_labels_of_large_catalog(spark, run, tmp_path):
    entries = [
        dict(entry_no=i, competition_name=f"Cup {i:04d}", season_name="1")
        for i in range(1500)
    ]
    data = Dataset.write(tmp_path, competitions=entries)
    labels = [f"Cup {i:04d} | 1" for i in range(1500)]
    cli_output = run(
        "manifest",
        "--tables",
        data.path,
        "--out",
        tmp_path / "out",
        "--season",
        "No",
        "Such",
        exit_code=1,
    )
    header, *printed_labels = map(str.strip, cli_output.splitlines())
    assert str(tmp_path / "out") in header and printed_labels == labels
    labels_df = PublishedTables(spark, f"{tmp_path}/out").read("available_labels")
    assert sorted(row.label for row in labels_df.collect()) == labels


def test_wrong_xg_key_is_reported_and_fixed_by_reload(
    spark, sample, raw, run, tmp_path
):
    load_args = (
        "load",
        "--raw",
        raw,
        "--store",
        tmp_path / "store",
        "--scorecard",
        tmp_path / "card",
    )
    xg_values = [
        row["shot_xg"]
        for row in sample.first_load.after["stored_events"]
        if row["event_type"] == "Shot"
    ]
    assert f"|{len(xg_values)}|{len(xg_values)}|" in run(
        *load_args, "--xg-key", "xg"
    ).replace(" ", "")
    assert f"|{len(xg_values)}|{xg_values.count(None)}|" in run(*load_args).replace(
        " ", ""
    )
    scorecard_df = PublishedTables(spark, str(tmp_path / "card")).read("scorecard")
    assert_rows_equal(
        scorecard_df, run_sql("qa_match_scorecard", sample.first_load.after)
    )

    assert "worse_checks" in run("release", "--raw", raw, "--store", tmp_path / "gated")
    assert (
        MatchStore(spark, str(tmp_path / "gated")).table("matches").count()
        == scorecard_df.where("passed").count()
    )


def test_load_check_and_analyze_end_to_end(spark, sample, raw, run, tmp_path):
    store_dir = tmp_path / "store"
    reports_dir = tmp_path / "reports"
    assert "Match " in run(
        "load", "--raw", raw, "--store", store_dir, "--strict", exit_code=1
    )
    assert "loaded" in run("load", "--raw", raw, "--store", store_dir)
    assert {
        row.match_id
        for row in MatchStore(spark, str(store_dir)).tables.matches.collect()
    } == sample.first_load.loaded

    assert "malformed_value" in run("show", store_dir, "quarantine")
    assert "7 time_goes_backwards" in run("check", "--store", store_dir)
    assert "def_actions" in run("ppda", "--store", store_dir)
    assert "prev_ts_ms" in run(
        "sql", "--store", store_dir, "SELECT * FROM qa_time_goes_backwards"
    )
    run(
        "sql",
        "--store",
        store_dir,
        "SELECT * FROM qa_summary;",
        "--save",
        tmp_path / "summary",
    )
    run("show", tmp_path / "summary", "result", "--save", tmp_path / "plain")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "plain")),
        run_sql("qa_summary", sample.first_load.after),
    )
    run("query", "ppda_ranking", "--store", store_dir, "--save", tmp_path / "ranking")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "ranking")),
        run_sql("ppda_ranking", sample.first_load.after),
    )
    assert "own_auc" in run("xg", "--store", store_dir, "--out", reports_dir)
    assert PublishedTables(spark, str(reports_dir)).read("xg_coefficients").count() == 7


def test_fill_store_reject_bad_batch_and_withdraw_matches(spark, sample, run, tmp_path):
    store_dir = tmp_path / "store"
    output_dir = tmp_path / "output"
    run("fill", "--tables", sample.path, "--store", store_dir)
    assert "would get worse" in run(
        "try-batch",
        "--tables",
        sample.path,
        "--store",
        store_dir,
        "--out",
        output_dir,
        exit_code=1,
    )
    regressed_ids = {
        row.match_id
        for row in PublishedTables(spark, str(output_dir)).read("regressions").collect()
    }
    assert regressed_ids and regressed_ids <= sample.reload.loaded

    assert "passed" in run(
        "validate", "--store", store_dir, "--out", tmp_path / "validated"
    )
    run("withdraw", "--tables", sample.path, "--store", store_dir)
    remaining_matches = [
        row for row in sample.sql("delete_matches") if not row["deleted"]
    ]
    assert_rows_equal(
        MatchStore(spark, str(store_dir)).table("matches").select("match_id"),
        remaining_matches,
    )


def test_saves_named_query_result(spark, sample, run, tmp_path):
    run("query", "team_games", "--tables", sample.path, "--save", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        sample.sql("team_games")
    )


def test_nonexistent_folders_fail_instead_of_reading_as_empty(run, tmp_path):
    assert "no store" in run("check", "--store", tmp_path / "stroe", exit_code=1)
    assert "no raw folder" in run(
        "load", "--raw", tmp_path / "rwa", "--store", tmp_path / "store", exit_code=1
    )
