"""Tests for PII patterns, the skip-chain model and redaction. All names, addresses, numbers and secrets are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchframe.llm import entity_tagger, queries, skip_chain
from pitchframe.llm.entity_examples import generate_synthetic_examples
from pitchframe.llm.entity_tagger import predict_spans
from pitchframe.llm.personal_data import (
    default_tagger,
    find_personal_data,
    redact_personal_data,
    train_tagger,
)
from pitchframe.llm.texts import Texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    sample_rows,
)


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    reversed_digits = extract_digits(text)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def extract_tagged_spans(texts: list[str], weights=None) -> list[list[tuple[str, str]]]:
    predictions = predict_spans(
        Texts.of(pa.array(texts, pa.string())), weights or default_tagger()
    )
    return [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in zip(texts, predictions)
    ]


def test_report_matches_reference_patterns(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"@..-+ (é😀_٣",
        "a",
        "b.c",
        "1.2",
        "255.",
        "256",
        "007.",
        "4111 1111 1111 1111",
        "+1 (555) ",
        "0123",
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        *fuzz_texts[:5],
        *(row["text"] for row in sample_rows("documents")),
    ]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = collect_by_id(queries.personal_data_report(spark, str(tmp_path)))
    for doc_id, spans in enumerate(map(plain_spans, texts)):
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert report[doc_id][1:6] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [
            span
            for span in report[doc_id].spans.split(",")
            if span.startswith((*REFERENCE_PATTERNS,))
        ] == spans


def test_marginals_are_exact_on_trees_and_approximate_on_loopy_graphs():
    rng = np.random.default_rng(1)
    weights = skip_chain.Weights(
        *(rng.normal(0, 0.6, shape) for shape in [(3, 5), (3, 3), (3, 3), (3, 1)])
    )
    for has_chain_edge, tolerance in (
        ([False, True, False, True, True], 1e-9),
        ([False, True, True, True, True], 0.02),
    ):
        graph = skip_chain.Graph(
            np.arange(5)[None],
            np.array(has_chain_edge),
            np.array([0, 4]),
            np.array([0, 2]),
        )
        exact = np.zeros((3, 5))
        for shared_label, *labels in product(range(3), repeat=6):
            score = (
                weights.feature[labels, range(5)].sum()
                + weights.shared[shared_label, 0]
            )
            score += sum(
                weights.chain[labels[i - 1], labels[i]]
                for i in range(5)
                if has_chain_edge[i]
            )
            exact[labels, range(5)] += np.exp(
                score
                + weights.skip[shared_label, labels[0]]
                + weights.skip[shared_label, labels[4]]
            )
        assert skip_chain.Beliefs(graph, weights).marginals() == pytest.approx(
            exact / exact.sum(axis=0), abs=tolerance
        )


@settings(deadline=None)
@given(st.lists(st.text("adrsAßé漢ǅ1.,'=_(", min_size=1, max_size=4)))
def test_token_encoding_fast_path_matches_per_token_encoding(tokens):
    features = entity_tagger._encode_tokens(pa.array(tokens, pa.binary()))
    assert [row.tobytes() for row in features] == [
        entity_tagger._encode_token(token.encode()) for token in tokens
    ]


def test_label_propagates_to_distant_mentions_only_within_document():
    suffix = " and so on" * 3000 + " then Vale left for Lisbon with VALE's car."
    texts = ["We met Dr. Ana Vale today" + suffix, "We met today" + suffix]
    assert extract_tagged_spans(texts) == [
        [("name", "Ana Vale"), ("name", "Vale"), ("name", "VALE")],
        [],
    ]
    no_skip_weights = default_tagger()._replace(
        skip=np.tile(default_tagger().skip[0], (5, 1))
    )
    assert ("name", "Vale") not in extract_tagged_spans(texts, no_skip_weights)[0]


# These account and phone numbers are synthetic.
@pytest.mark.parametrize(
    ("kind", "number", "other"),
    [
        ("account", "1234-567890", "1234-567891"),
        ("account", "1234 5678 9012", "1234 5678 9013"),
        ("tel", "555 123 4567", "555 123 4568"),
        ("tel", "(555) 123 4567", "(555) 123 4568"),
        ("tel", "0555 123456", "0555 123457"),
        ("tel", "05 55 12 34 56", "05 55 12 34 57"),
    ],
)
def test_label_propagates_to_repeated_multipart_numbers_without_context(
    kind, number, other
):
    suffix = (
        " and so on" * 300 + f" then {number} and {other} on 2020-01-02 for 555 days"
    )
    assert extract_tagged_spans([f"my {kind} is {number}{suffix}", suffix]) == [
        [(kind, number)] * 2,
        [],
    ]


def test_distinguishes_entities_from_non_sensitive_tokens_of_same_shape():
    hex_string = "9f" * 20
    expected = {
        f'é token = "{hex_string}" here': [("secret", hex_string)],
        f"fixed in commit {hex_string} today": [],
        "set DB_PASSWORD=tr0ub4dor, then type tr0ub4dor again": [
            ("secret", "tr0ub4dor")
        ]
        * 2,
        "call me at 555-0142 today": [("tel", "555-0142")],
        "it gives 000-12-3456 there": [("account", "000-12-3456")],
        "The key point. The name of New York in 1999 is dear to us.": [],
        "": [],
    }
    assert dict(zip(expected, extract_tagged_spans(list(expected)))) == expected


def test_tagger_is_accurate_on_held_out_examples_and_ignores_clean_text():
    texts, expected = zip(*generate_synthetic_examples(300, seed=7))
    predictions = predict_spans(Texts.of(pa.array(texts)), default_tagger())
    true_positives = sum(len({*a} & {*b}) for a, b in zip(predictions, expected))
    assert true_positives >= 0.95 * max(
        sum(map(len, predictions)), sum(map(len, expected))
    )

    clean_texts = [
        row["text"]
        for row in sample_rows("documents")
        if row["text"] and not re.search("[0-9]", row["text"])
    ]
    assert not any(
        extract_tagged_spans(
            [
                *clean_texts,
                "Word " * 5000,
                "Word. " * 5000,
                "WORD OTHER " * 5000,
                "a Word Other b " * 5000,
            ]
        )
    )


def test_trains_tagger_on_custom_labels(spark):
    rows = [(f"ticket {1000 + i} of {i}", [("account", 7, 11)]) for i in range(50)] + [
        (None, None)
    ]
    labelled_df = spark.createDataFrame(
        rows, "text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    assert extract_tagged_spans(
        ["see 4711 or 12"], train_tagger(labelled_df, max_documents=30)
    ) == [[("account", "4711")]]
    assert extract_tagged_spans(
        ["see 4711 or 12"], train_tagger(labelled_df.limit(0))
    ) == [[]]


def test_redaction_handles_overlapping_spans_edge_cases_and_long_texts(spark):
    long_prefix = "a" * 300_000 + " @ " + "1" * 300_000 + ".1.1.1 "
    expected = {text: text for text in EDGE_CASE_TEXTS} | {
        "😀 Dear Ana, mail 10.0.0.1@example.com or +1 (555) 555-0142.": "😀 Dear <name>, mail <email> or <phone>.",
        "4111111111111111 4111111111111111": "<account>",
        long_prefix + "x@example.com": long_prefix + "<email>",
    }
    assert (
        dict(
            make_documents_df(spark, expected)
            .select("text", redact_personal_data("text"))
            .collect()
        )
        == expected
    )
    assert (
        make_documents_df(spark, []).select(find_personal_data("text")).collect() == []
    )
