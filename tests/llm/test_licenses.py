"""License notice detection matches a naive word search, and SPDX expressions evaluate to the expected terms."""

import random
import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pitchframe.llm import queries
from pitchframe.llm.license_expressions import TERMS, evaluate, get_license_terms
from pitchframe.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    sample_rows,
)

BASE_LICENSE_PHRASES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}


def plain_base(text: str | None) -> tuple:
    tokens = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    candidates = product(range(len(tokens)), BASE_LICENSE_PHRASES)
    matches = {
        start: BASE_LICENSE_PHRASES[phrase]
        for start, phrase in candidates
        if tuple(tokens[start : start + len(phrase)]) == phrase
    }
    return (
        len(tokens),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        ",".join(sorted({*matches.values()})),
    )


def test_report_matches_naive_word_search(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "CC by",
        "cc",
        "by",
        "All_Rights",
        "reserved",
        "general\n * public",
        "license",
        "é",
        "nc",
        "\xa0",
        "K",
    ]
    fuzz_texts = [
        "".join(
            rng.choice(fragments) + rng.choice(["", " ", "-", " "]) for _ in range(40)
        )
        for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        *fuzz_texts[:5],
        "cc by " * 100_000,
        *(row["text"] for row in sample_rows("documents")),
    ]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = collect_by_id(queries.license_report(spark, str(tmp_path)))
    assert {doc_id: row[1:6] for doc_id, row in report.items()} == dict(
        enumerate(map(plain_base, texts))
    )
    for row in report.values():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_resolves_terms_and_labels_from_spdx_tags_and_notices(spark):
    expected = {
        "é /* SPDX-License-Identifier: MIT OR GPL-2.0+ */ All rights reserved": (
            "permissive",
            ["gpl-2.0+", "mit", "reserved"],
        ),
        "SPDX-License-Identifier: MIT\nand more. spdx-license-identifier: (MPL-2.0)": (
            "weak-copyleft",
            ["mit", "mpl-2.0"],
        ),
        "SPDX-License-Identifier: MIT AND": ("unknown", []),
        "GNU Lesser General\n# Public License": ("weak-copyleft", ["gpl", "lgpl"]),
        "Licensed under CC BY-NC 4.0": ("restricted", ["cc-by", "cc-by-nc"]),
        "All rights reserved. MIT License": ("permissive", ["mit", "reserved"]),
        "Tous droits réservés.": ("reserved", ["reserved"]),
        "submit license": (None, []),
    }
    rows = (
        make_documents_df(spark, expected)
        .select("text", scan_licenses("text").alias("found"))
        .collect()
    )
    assert {row.text: (row.found.terms, row.found.labels) for row in rows} == expected


@pytest.mark.parametrize(
    ("text", "bracketed", "terms"),
    [
        (
            "mit or gpl-3.0 and cc-by-nc-4.0",
            "(mit or (gpl-3.0 and cc-by-nc-4.0))",
            "permissive",
        ),
        (
            "(mit or gpl-3.0) and cc-by-nc-4.0.",
            "((mit or gpl-3.0) and cc-by-nc-4.0)",
            "restricted",
        ),
        (
            "isc and gpl-2.0 with some-exception -->",
            "(isc and (gpl-2.0 with some-exception))",
            "weak-copyleft",
        ),
        ("mitre) or mit", "mitre", "unknown"),
        pytest.param(
            "(" * 5000 + "cc0-1.0" + ")" * 5000, "cc0-1.0", "public-domain", id="deep"
        ),
    ],
)
def test_evaluate_handles_precedence_parentheses_and_trailing_text(
    text, bracketed, terms
):
    assert evaluate(text)[:2] == (bracketed, terms)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "or mit",
        "mit and",
        "(mit",
        "()",
        "mit and or isc",
        "mit with (x)",
        "(mit isc)",
    ],
)
def test_malformed_expressions_return_none(text):
    assert evaluate(text) is None


def test_parses_long_expression_and_excludes_exceptions_from_licenses():
    count = 100_000
    result = evaluate("gpl-2.0 with some-exception" + " and mit" * count)
    assert (
        result.text
        == "(" * count + "(gpl-2.0 with some-exception)" + " and mit)" * count
    )
    assert (result.terms, result.licenses) == (
        "weak-copyleft",
        ("gpl-2.0", *["mit"] * count),
    )


def test_expression_parsing_stops_at_next_spdx_tag(spark):
    texts = [
        "SPDX-License-Identifier:MIT OR " * 20_000 + "ISC",
        "SPDX-License-Identifier: " * 2 + "MIT",
    ]
    results = collect_by_id(
        make_documents_df(spark, texts).select(
            "doc_id", scan_licenses("text").alias("found")
        )
    )
    assert (results[0].found.expressions, results[0].found.labels) == (
        ["(mit or isc)"],
        ["isc", "mit"],
    )
    assert (results[1].found.expressions, results[1].found.terms) == (
        ["mit"],
        "unknown",
    )


def _combine_license_expressions(parts):
    (left, left_terms), operator, (right, right_terms) = parts
    return f"({left} {operator} {right})", (min if operator == "or" else max)(
        left_terms, right_terms, key=TERMS.index
    )


@given(
    st.recursive(
        st.sampled_from(["mit", "gpl-2.0+", "0bsd", "lgpl-3.0", "other"]).map(
            lambda name: (name, get_license_terms(name))
        ),
        lambda children: st.tuples(
            children, st.sampled_from(["and", "or"]), children
        ).map(_combine_license_expressions),
    )
)
def test_expression_tree_round_trips(tree):
    assert evaluate(tree[0])[:2] == tree


def test_empty_input_returns_no_rows(spark):
    assert make_documents_df(spark, []).select(scan_licenses("text")).collect() == []
