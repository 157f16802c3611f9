"""Test that every query with an equivalent SQL statement returns the same result as that statement."""

from pitchframe.queries import sql
from tests.support.dataset import assert_rows_equal, covers_queries

SORT_COLUMN_BY_QUERY = dict(
    team_ppda="team",
    qa_summary="check_name",
    competition_lookup="label",
    competition_catalog="label",
)


@covers_queries(*sql.get_statements())
def test_query_matches_sql_equivalent(dataset, query, columns, result):
    expected = dataset.sql(query)
    assert_rows_equal(result, expected)
    if dataset.tables["stored_events"]:
        assert expected, "an empty result would prove little"
        assert columns == list(expected[0])
    if sort_col := SORT_COLUMN_BY_QUERY.get(query):
        assert [row[sort_col] for row in result] == [row[sort_col] for row in expected]
