"""End-to-end pipeline: load landed files into a fresh store and publish the data quality, PPDA and xG reports."""

from functools import reduce

from pyspark.sql import DataFrame

from pitchframe.operators.pressing import team_ppda
from pitchframe.operators.scorecards import find_failing_rows, qa_summary
from pitchframe.operators.tallies import count_failing_rows
from pitchframe.plans.ingest import ingest
from pitchframe.plans.xg import build_xg_reports
from pitchframe.schema import Landing, Tables
from pitchframe.sources.published import PublishedTables
from pitchframe.sources.store import MatchStore
from pitchframe.workspace import run_concurrently, stage, temporary_stages


def raw_files_to_reports(
    landing: Landing, store: MatchStore, output: PublishedTables
) -> DataFrame:
    """Reset `store`, load the landed files, publish all reports on the loaded tables, and return an overview.

    Failed checks are reported but non-blocking. The reset and load share one commit and the reports use another,
    so readers never see an empty store and an interrupted run can be completed by rerunning it.
    """
    store.clear()
    ingest(landing, store)
    tables = store.tables
    with temporary_stages(store.spark):
        failures, model_reports = run_concurrently(
            store.spark,
            lambda: stage(find_failing_rows(tables), "failures"),
            lambda: build_xg_reports(tables.events, tables.lineups),
        )
        reports = {
            "qa_failures": failures,
            "qa_summary": qa_summary(count_failing_rows(failures)),
            "team_ppda": team_ppda(tables.matches, tables.events),
        }
        output.commit(reports | model_reports)
    return build_overview(tables, output)


def build_overview(tables: Tables, reports: PublishedTables) -> DataFrame:
    """Return a run's key metrics as rows of `section`, `item`, a count `n` and a nullable `value`."""
    null_value = "double(NULL)"
    xg_summary = reports.read("xg_summary")
    shot_count = xg_summary.first().shots
    sections = [
        *(
            df.selectExpr("'load'", f"'{name}'", "count(*)", null_value)
            for name, df in tables._asdict().items()
        ),
        reports.read("qa_summary").selectExpr(
            "'qa'", "check_name", "failures", null_value
        ),
        reports.read("team_ppda").selectExpr("'ppda'", "team", "matches", "ppda"),
        xg_summary.selectExpr(
            "'xg'", "'shots'", "shots", "coalesce(provider_total, 0)"
        ),
        xg_summary.selectExpr("'xg'", "'goals'", "goals", null_value),
        reports.read("xg_coefficients").selectExpr(
            "'coefficient'", "feature", f"{shot_count}L", "coefficient"
        ),
    ]
    return reduce(DataFrame.union, sections).toDF("section", "item", "n", "value")
