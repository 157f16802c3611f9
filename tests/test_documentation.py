"""Test that the documentation lists every query with the correct output columns."""

import re
from pathlib import Path

from pitchframe import queries
from tests.support.dataset import covers_queries

_QUERY_DOCS_TEXT = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
DOCUMENTED_QUERIES = dict(
    re.findall(r"^\| `(\w+)` \| .* \| (.*) \|$", _QUERY_DOCS_TEXT, re.MULTILINE)
)


def test_documented_queries_match_registry():
    assert DOCUMENTED_QUERIES.keys() == queries.get_query_registry().keys()


@covers_queries(*DOCUMENTED_QUERIES)
def test_documented_columns(query, columns):
    assert ", ".join(columns) == DOCUMENTED_QUERIES[query]
