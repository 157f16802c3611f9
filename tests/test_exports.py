"""Test exported job outputs: SQL query results and repaired events."""

import pytest
from pyspark.errors import ParseException

from pitchframe import DataFolder
from pitchframe.operators.timing import repair_timestamps
from pitchframe.plans.views import export_query
from pitchframe.schema import EVENTS
from pitchframe.sources.published import PublishedTables
from tests.support.dataset import assert_rows_equal


@pytest.fixture
def export(spark, hostile, tmp_path):
    tables = DataFolder(spark, hostile.path).tables
    return lambda statement: export_query(
        tables, statement, PublishedTables(spark, str(tmp_path))
    )


def test_export_is_lossless_and_idempotent(hostile, export):
    for _ in range(2):
        assert_rows_equal(
            export("SELECT * FROM store_events -- all of them"),
            hostile.tables["stored_events"],
        )


def test_empty_result_preserves_columns_regardless_of_name(export):
    result_df = export(
        "SELECT team, Team, NULL AS note, ppda + 1 FROM analytics_team_ppda WHERE false;"
    )
    assert result_df.dtypes == [
        ("team", "string"),
        ("Team_", "string"),
        ("note", "string"),
        ("(ppda + 1)", "double"),
    ]
    assert result_df.collect() == []


@pytest.mark.parametrize(
    "statement",
    ["INSERT INTO store_matches SELECT * FROM store_matches", "DROP VIEW qa_summary"],
)
def test_rejects_non_query_statements(export, statement):
    with pytest.raises(ParseException):
        export(statement)


def test_repair_preserves_stored_values_and_corrects_only_flagged_timestamps(
    spark, hostile
):
    repaired_df = repair_timestamps(DataFolder(spark, hostile.path).events)
    corrections = {
        (row["match_id"], row["idx"]): row["corrected_ms"]
        for row in hostile.sql("repair_timestamps")
    }
    expected = [
        row
        | {"corrected_ms": corrections.get((row["match_id"], row["idx"]), row["ts_ms"])}
        for row in hostile.tables["stored_events"]
    ]
    assert_rows_equal(repaired_df.select(*EVENTS.columns, "corrected_ms"), expected)
