"""Hash-based comparisons match direct string comparisons."""

import os
import random
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from pitchframe.functions.frames import create_small_dataframe
from pitchframe.llm.fingerprints import (
    fingerprint,
    likeness,
    longest_common_extension,
    spans_equal,
)
from pitchframe.llm.prefix_hashes import WideHashes, common_extension
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df


def common_prefix_length(first: str, second: str) -> int:
    return len(os.path.commonprefix([first, second]))


def thue_morse(alphabet: str) -> str:
    """Return a Thue-Morse string, which collides with its complement under every polynomial hash modulo 2 ** 64."""
    return "".join(alphabet[i.bit_count() % 2] for i in range(4096))


@settings(deadline=None)
@given(st.text("ab\0", max_size=40))
def test_common_extension_matches_reference_for_all_suffix_pairs(text):
    left_starts, right_starts = np.array(
        list(product(range(len(text) + 1), repeat=2))
    ).T
    hashes = WideHashes(np.frombuffer(text.encode(), np.uint8))
    lengths = common_extension(
        hashes,
        left_starts,
        right_starts,
        len(text) - np.maximum(left_starts, right_starts),
    )
    assert lengths.tolist() == [
        common_prefix_length(text[a:], text[b:])
        for a, b in zip(left_starts, right_starts)
    ]


def test_fingerprints_are_equal_iff_texts_are_equal(spark):
    padding = "é" * 1_500_000
    texts = [
        *EDGE_CASE_TEXTS,
        "\0",
        "\0\0",
        thue_morse("ab"),
        thue_morse("ba"),
        padding + "x" + padding,
        padding + "y" + padding,
    ] * 2
    rows = (
        make_documents_df(spark, texts)
        .repartition(3)
        .select("doc_id", fingerprint("text"))
        .collect()
    )
    pairs = {(texts[doc_id] or "", digest) for doc_id, digest in rows}
    assert len(rows) == len(texts)
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({digest for _, digest in pairs})
    )


def test_likeness_approximates_common_prefix_and_suffix_ratio(spark):
    rng = random.Random(1)
    base = "".join(rng.choices("abcdé😀 ", k=3000))
    edit_spans = [(start, start + rng.randrange(900)) for start in range(0, 3000, 99)]
    variants = [
        base[:start] + "X" * rng.randrange(3) + base[end:] for start, end in edit_spans
    ]
    pairs_df = create_small_dataframe(
        spark,
        list(product([base, "", None], [base, *EDGE_CASE_TEXTS, *variants])),
        "a string, b string",
    )
    for a, b, estimate in pairs_df.select(
        "*", likeness(fingerprint("a"), fingerprint("b"))
    ).collect():
        a, b = a or "", b or ""
        shared_length = min(
            common_prefix_length(a, b) + common_prefix_length(a[::-1], b[::-1]),
            len(a),
            len(b),
        )
        exact = 1 if a == b else shared_length / max(len(a), len(b))
        assert 0.8 * exact <= estimate <= exact
        assert (estimate == 1) == (a == b)
    assert pairs_df.select(
        likeness(fingerprint("a"), lit(None).cast("string"))
    ).distinct().collect() == [(None,)]


def test_span_comparisons_handle_valid_null_and_out_of_range_offsets(spark):
    texts = [None, "", "aé😀aé😀a", "😀aé😀"]
    offsets = [None, -1, 0, 1, 3, 4, 9]
    rows = list(product(texts, offsets, texts, offsets, offsets))
    cases_df = create_small_dataframe(
        spark, rows, "a string, i int, b string, j int, n int"
    )
    i, j, n = map(col, "ijn")
    result_df = cases_df.select(
        "*", longest_common_extension("a", "b", i, j), spans_equal("a", i, "b", j, n)
    )
    for a, i, b, j, n, extension, is_equal in result_df.collect():
        a, b = a or "", b or ""
        in_bounds = i in range(len(a) + 1) and j in range(len(b) + 1)
        assert extension == (common_prefix_length(a[i:], b[j:]) if in_bounds else 0)
        assert is_equal == (in_bounds and n in range(extension + 1))


def test_empty_input_returns_no_rows(spark):
    assert make_documents_df(spark, []).select(fingerprint("text")).collect() == []
