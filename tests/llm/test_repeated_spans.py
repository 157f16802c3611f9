"""Check span removal against a brute-force set of windows, and the suffix sort against Python's byte ordering."""

import hashlib
import random
import re
from functools import partial

import numpy as np
import pytest

from pitchframe.llm import queries, repeated_spans, suffix_sort
from pitchframe.llm.blocks import Corpus, PartitionConfig
from pitchframe.llm.post import unpack_arrays
from pitchframe.llm.prefix_hashes import PrefixHashes
from pitchframe.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    sample_dir,
    sample_rows,
)


def reference_span_removal(texts: dict, width: int) -> dict:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows, removal_mask = [
            data[offset : offset + width] for offset in range(len(data) - width + 1)
        ], bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                removal_mask[offset : offset + width] = b"x" * width
        seen.update(windows)
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = (
            doc_id,
            len(data),
            [run.span() for run in re.finditer(b"x+", removal_mask)],
            retained_bytes,
        )
    return result


def generate_overlapping_texts(seed: int) -> dict:
    """Generate texts over a small alphabet that share substrings roughly one window long."""
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 49,
        "a" * 50,
        "a" * 51,
        "\0" * 60,
        "\0" * 70,
    ]
    for _ in range(250):
        text = ""
        for _ in range(rng.randrange(1, 7)):
            source = rng.choice(texts) or ""
            start = rng.randrange(len(source) + 1)
            text += source[start : start + rng.randrange(40, 70)]
            text += "".join(rng.choices("abé ", k=rng.choice([0, 1, 30])))
        texts.append(text)
    return dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "crowd"), [(50, 8192), (50, 3), (50, 1), (13, 6), (2, 8192)]
)
@pytest.mark.parametrize("fan_out", [8192, 4])
def test_span_removal_matches_reference(spark, width, crowd, fan_out):
    texts = generate_overlapping_texts(crowd)
    result_df = remove_repeated_spans(
        make_documents_df(spark, texts.items()),
        width,
        PartitionConfig(4096, fan_out),
        crowd,
    )
    assert collect_by_id(result_df) == reference_span_removal(texts, width)


def test_report_matches_reference_on_sample_data(spark):
    expected = reference_span_removal(
        {row["doc_id"]: row["text"] for row in sample_rows("documents")}, 50
    )
    assert collect_by_id(queries.repeated_span_removal(spark, sample_dir())) == {
        doc_id: (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in expected.values()
    }


def test_handles_long_texts_null_ids_and_duplicate_rows(spark):
    long_text = random.Random(1).randbytes(600_000).hex()
    texts = {1: long_text, 2: f"<{long_text[5000:900_000]}>", 3: "short", 4: "short"}
    rows = [*texts.items(), (2, texts[2]), (4, "short"), (None, long_text)]
    assert collect_by_id(
        remove_repeated_spans(make_documents_df(spark, rows))
    ) == reference_span_removal(texts, 50)


def test_common_phrase_does_not_skew_suffix_groups(spark):
    rng = random.Random(1)
    phrase = "a phrase that every one of the made-up documents holds, word for word"
    corpus = Corpus.of(
        make_documents_df(
            spark, [phrase + rng.randbytes(30).hex() for _ in range(6000)]
        )
    )

    def get_max_group_size(skew_threshold: int) -> int:
        stages = repeated_spans._SpanRemovalStages(50, skew_threshold, corpus.post)
        emit_suffixes = partial(
            corpus.map_blocks,
            corpus.count_keys(stages.anchor_hashes),
            stages.send_suffixes,
        )
        shuffled_table = corpus.post.deliver(
            emit_suffixes, "suffixes", "doc_ids", "numbers"
        ).toArrow()
        return np.unique(
            unpack_arrays(shuffled_table, "suffixes", stages.record)["group"],
            return_counts=True,
        )[1].max()

    assert (
        get_max_group_size(skew_threshold=500)
        <= 500
        < 5000
        < get_max_group_size(skew_threshold=10_000)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("colliding_lanes", [0, 2])
def test_suffix_sort_handles_hash_collisions(monkeypatch, colliding_lanes):
    attempted_lanes = []

    class CollidingPrefixHashes(PrefixHashes):
        def __init__(self, symbols, lane):
            attempted_lanes.append(lane)
            super().__init__(symbols // 2 if lane < colliding_lanes else symbols, lane)

    monkeypatch.setattr(suffix_sort, "PrefixHashes", CollidingPrefixHashes)
    rng = np.random.default_rng(1)
    group_offsets = np.array([0, 1, 4, 137, 500])
    rows = rng.integers(0, 3, (500, 9), np.uint8)
    lengths = rng.integers(0, 10, 500)
    order, _ = suffix_sort.sort_suffixes(rows, lengths, group_offsets)
    suffixes = [bytes(row[:length]) for row, length in zip(rows, lengths)]
    for start, end in zip(group_offsets, group_offsets[1:]):
        assert [suffixes[row] for row in order[start:end]] == sorted(
            suffixes[start:end]
        )
    assert attempted_lanes == list(range(colliding_lanes + 1))
