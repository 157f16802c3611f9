"""Decontamination detects exact and edited copies of benchmark items without flagging clean documents."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchframe.functions.frames import create_small_dataframe
from pitchframe.llm import decontamination, queries
from pitchframe.llm.decontamination import (
    SeedConfig,
    find_benchmark_matches,
    drop_contaminated,
    smith_waterman,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    sample_dir,
    sample_rows,
    with_conflicting_columns,
    words,
)


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "item_id bigint, text string")
    )


@pytest.fixture
def pairs(monkeypatch) -> list[int]:
    """Record the number of candidate pairs that each search passes to the alignment step."""
    original_aligned = decontamination._aligned
    counts = []

    def aligned_spy(candidates, threshold):
        counts.append(candidates.count())
        return original_aligned(candidates, threshold)

    monkeypatch.setattr(decontamination, "_aligned", aligned_spy)
    return counts


def reference_alignment_score(first: list, second: list) -> int:
    scores = [[0] * (len(second) + 1) for _ in range(len(first) + 1)]
    for i, a in enumerate(first):
        for j, b in enumerate(second):
            scores[i + 1][j + 1] = max(
                0,
                scores[i][j] + (2 if a == b else -1),
                scores[i][j + 1] - 1,
                scores[i + 1][j] - 1,
            )
    return max(map(max, scores))


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=15), st.lists(st.integers(0, 3), max_size=30)
)
def test_smith_waterman_matches_full_matrix_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.lists(st.integers(-3, 3), min_size=1, max_size=20)] * 2),
        min_size=1,
        max_size=6,
    )
)
def test_score_upper_bound_holds_and_is_independent_of_batch(rows):
    bounds = decontamination._score_upper_bound(*map(pa.array, zip(*rows)))
    for (first, second), bound in zip(rows, bounds, strict=True):
        unbatched_bound = decontamination._score_upper_bound(
            pa.array([first]), pa.array([second])
        )[0]
        assert bound == unbatched_bound >= reference_alignment_score(first, second)


def test_finds_edited_and_partial_copies_with_offsets(spark):
    rng = random.Random(1)
    item, short_item = words(rng, 40), words(rng, 6)
    contaminated = {
        100: item,
        101: [f"{word.upper()}!!" for word in item],
        102: ["changed" if i % 5 == 2 else word for i, word in enumerate(item)],
        103: item[:12] + ["an", "added", "clause"] + item[12:20] + item[23:],
        104: item[10:24],
    }
    clean = {200: item[:7], 201: rng.sample(item, 40), 202: short_item[:5]}
    texts = {
        doc_id: words(rng, 300) + body + words(rng, 50)
        for doc_id, body in (contaminated | clean).items()
    }
    texts |= {105: words(rng, 200_000) + item, 106: short_item}
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *((doc_id, " ".join(text)) for doc_id, text in texts.items()),
        ],
    )
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, " ".join(item)),
            (1, " ".join(item)),
            (None, " ".join(short_item)),
            (3, None),
            (4, "?!"),
        ],
    )

    matches = collect_by_id(find_benchmark_matches(docs_df, benchmark_df))
    assert matches.keys() == {*contaminated, 105, 106}
    for doc_id, body in contaminated.items():
        score = reference_alignment_score(
            item, [word.lower().strip("!") for word in body]
        )
        assert matches[doc_id] == (doc_id, 1, score / 80, 300, 300 + len(body))
    assert matches[105] == (105, 1, 1.0, 200_000, 200_040)
    assert matches[106] == (106, None, 1.0, 0, 6)


def test_finds_widely_leaked_item_without_seeding_on_common_phrases(spark, pairs):
    rng = random.Random(2)
    template = words(rng, 7)
    common_phrase = words(rng, 4)
    items = [template + words(rng, 25) for _ in range(40)] + [
        words(rng, 10) + common_phrase + words(rng, 10)
    ]
    texts = [
        [f"before{i}", *body, f"after{i}"]
        for body in [items[0], template, common_phrase]
        for i in range(150)
    ]
    matches_df = find_benchmark_matches(
        make_documents_df(spark, map(" ".join, texts)),
        make_benchmark_df(spark, list(enumerate(map(" ".join, items)))),
        SeedConfig(),
    )
    assert sorted((row.doc_id, row.item_id) for row in matches_df.collect()) == [
        (doc_id, 0) for doc_id in range(150)
    ]
    assert pairs == [150]


@pytest.mark.parametrize(("n_items", "length"), [(17, 200), (60, 13)])
def test_passage_shared_by_many_items_matches_each_item(spark, n_items, length):
    rng = random.Random(5)
    shared_passage = words(rng, length)
    items = [shared_passage + words(rng, 15) for _ in range(n_items)]
    docs_df = make_documents_df(
        spark, map(" ".join, [shared_passage, items[3], shared_passage[:12]])
    )
    matches_df = find_benchmark_matches(
        docs_df, make_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    )
    partial_match = (length / (length + 15), 0, length)
    expected = {
        (doc_id, item_id): partial_match
        for doc_id in (0, 1)
        for item_id in range(n_items)
    }
    assert {row[:2]: row[2:] for row in matches_df.collect()} == expected | {
        (1, 3): (1.0, 0, length + 15)
    }


@pytest.mark.parametrize(("n_edited", "n_verbatim"), [(150, 0), (1, 150)])
def test_finds_edited_copies_regardless_of_leak_frequency(spark, n_edited, n_verbatim):
    rng = random.Random(6)
    item = words(rng, 40)
    # The edits to the item are synthetic.
    edited_item = ["changed" if i % 5 == 2 else word for i, word in enumerate(item)]
    bodies = [edited_item] * n_edited + [item] * n_verbatim
    docs_df = make_documents_df(
        spark, [" ".join(words(rng, 30) + body + words(rng, 30)) for body in bodies]
    )
    matches_df = find_benchmark_matches(
        docs_df, make_benchmark_df(spark, [(1, " ".join(item))])
    )
    scores = [56 / 80] * n_edited + [1.0] * n_verbatim
    assert sorted(matches_df.collect()) == [
        (doc_id, 1, score, 30, 70) for doc_id, score in enumerate(scores)
    ]


def test_duplicate_passage_is_aligned_once_with_per_document_offsets(spark, pairs):
    rng = random.Random(4)
    context = SeedConfig().context
    item = words(rng, 20)
    passage = words(rng, context) + item + words(rng, context)
    docs_df = make_documents_df(
        spark,
        [
            " ".join(words(rng, offset) + passage + words(rng, 9) + passage)
            for offset in range(100)
        ],
    )
    matches_df = find_benchmark_matches(
        docs_df, make_benchmark_df(spark, [(1, " ".join(item))])
    )
    assert sorted(matches_df.collect()) == [
        (offset, 1, 1.0, offset + context, offset + context + 20)
        for offset in range(100)
    ]
    assert pairs == [1]


def test_report_flags_contaminated_sample_documents(spark):
    def normalize_and_pad(text: str | None) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", (text or "").lower()), ""])

    items = {
        normalize_and_pad(row["text"])
        for row in sample_rows("benchmark")
        if row["text"]
    }
    expected = {
        row["doc_id"]: sum(map(normalize_and_pad(row["text"]).__contains__, items))
        for row in sample_rows("documents")
    }
    report = collect_by_id(queries.benchmark_contamination(spark, sample_dir()))
    assert any(expected.values())
    assert {
        doc_id: (row.contaminated, row.n_items) for doc_id, row in report.items()
    } == {doc_id: (count > 0, count) for doc_id, count in expected.items()}


def test_handles_null_ids_duplicate_rows_and_empty_tables(spark):
    item = " ".join(words(random.Random(3), 20))
    docs_df = make_documents_df(
        spark,
        [(None, "clean"), (1, item), (1, item), (2, "clean"), (2, "clean"), (3, None)],
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(1, item)]))
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 2, 3]
    assert find_benchmark_matches(docs_df, make_benchmark_df(spark, [])).collect() == []
    assert (
        find_benchmark_matches(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, item)])
        ).collect()
        == []
    )
