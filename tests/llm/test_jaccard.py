"""The Jaccard similarity join matches a brute-force comparison of all pairs of sets."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from pitchframe.llm import jaccard, queries
from pitchframe.llm.blocks import PartitionConfig
from pitchframe.llm.jaccard import JaccardJoin, drop_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    sample_dir,
    sample_rows,
    words,
)


def shingles(text: str | None, n: int = 5) -> frozenset:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[start : start + n])
        for start in range(max(len(tokens) - n + 1, bool(tokens)))
    )


def brute_force_similar_pairs(sets: dict, threshold: Fraction) -> dict:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    similarities = {
        (a, b): Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    }
    return {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def reference_components(
    texts: dict, threshold: Fraction = Fraction(3, 4), n: int = 5
) -> dict:
    sets = {doc_id: shingles(text, n) for doc_id, text in texts.items()}
    component_ids = {doc_id: doc_id for doc_id in sets}
    edges = brute_force_similar_pairs(sets, threshold)
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return {
        doc_id: (doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets
    }


def reference_report(texts: dict) -> dict:
    edges = brute_force_similar_pairs(
        {doc_id: shingles(text) for doc_id, text in texts.items()}, Fraction(3, 4)
    )
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    return {
        doc_id: (*row, degrees[doc_id])
        for doc_id, row in reference_components(texts).items()
    }


def generate_near_duplicates(seed: int) -> dict:
    """Generate clusters above and below the threshold, a chain of cumulative edits, shared boilerplate and edge cases."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One two", "one\tTWO "]
    boilerplate = words(rng, 40)
    chain_tokens = words(rng, 90)
    for _ in range(25):
        base = words(rng, rng.randrange(3, 120))
        texts += [
            " ".join(apply_random_edits(rng, base, rng.randrange(4)))
            for _ in range(rng.randrange(1, 14))
        ]
        texts.append(" ".join(boilerplate + words(rng, rng.randrange(14))))
        texts.append(" ".join(chain_tokens := apply_random_edits(rng, chain_tokens, 2)))
    return dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))


@pytest.mark.parametrize(
    ("threshold", "n", "fan_out"), [(Fraction(3, 4), 5, 8192), (Fraction(9, 10), 2, 4)]
)
def test_links_and_components_match_brute_force(spark, threshold, n, fan_out):
    texts = generate_near_duplicates(n)
    join = JaccardJoin(
        make_documents_df(spark, texts.items()),
        float(threshold),
        n,
        PartitionConfig(4096, fan_out),
    )
    assert collect_by_id(join.components()) == reference_components(texts, threshold, n)

    original_ids = {row.original_id for row in join.members.collect()}
    assert len(original_ids) == len({text or "" for text in texts.values()})
    expected = brute_force_similar_pairs(
        {doc_id: shingles(texts[doc_id], n) for doc_id in original_ids}, threshold
    )
    assert sorted(join.links().collect()) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )

    degrees = Counter(
        sum(
            brute_force_similar_pairs(
                {doc_id: shingles(text, n) for doc_id, text in texts.items()}, threshold
            ),
            (),
        )
    )
    assert dict(join.link_counts().collect()) == {
        doc_id: degrees[doc_id] for doc_id in texts
    }


def test_report_matches_reference_on_sample(spark):
    texts = {row["doc_id"]: row["text"] for row in sample_rows("documents")}
    assert collect_by_id(
        queries.near_duplicate_components(spark, sample_dir())
    ) == reference_report(texts)


def test_report_counts_all_links_in_cluster_spanning_multiple_tiles(spark, tmp_path):
    rng = random.Random(2)
    base = words(rng, 70)
    cluster = [
        " ".join(apply_random_edits(rng, base, rng.choice([1, 1, 2])))
        for _ in range(1500)
    ]
    texts = dict(enumerate([*cluster, *cluster[:40]])) | generate_near_duplicates(3)
    make_documents_df(spark, texts.items()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report_df = queries.near_duplicate_components(spark, str(tmp_path))
    assert report_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert collect_by_id(report_df) == reference_report(texts)


def test_large_cluster_comparisons_are_bounded_and_unique(spark, monkeypatch):
    rng = random.Random(1)
    compared_pairs = []
    original_verified = JaccardJoin._verified

    def verified_spy(self, pairs):
        compared_pairs.extend((row.earlier, row.later) for row in pairs.collect())
        return original_verified(self, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", verified_spy)
    base = words(rng, 200)
    components_df = JaccardJoin(
        make_documents_df(
            spark, [" ".join(apply_random_edits(rng, base, 2)) for _ in range(1500)]
        )
    ).components()
    assert {row.component_id for row in components_df.collect()} == {0}
    assert len(compared_pairs) == len(set(compared_pairs)) < 15 * 1500


def test_suffix_filter_rejects_only_pairs_below_required_overlap():
    rng, n_rejected = np.random.default_rng(1), 0
    for _ in range(300):
        a, b = (np.union1d(rng.choice(400, 60), [30]) for _ in range(2))
        overlap = len(np.intersect1d(a, b))
        assert jaccard._compute_overlap(a, b, 30, overlap) == overlap
        n_rejected += jaccard._compute_overlap(a, b, 30, 50) == 0
    assert n_rejected > 250


def test_deduplication_handles_null_ids_duplicate_rows_and_exact_threshold(spark):
    at_threshold = [
        (7, "a b c d e f g"),
        (8, "a b c d e f g h"),
        (9, "z b c d e f g h"),
    ]
    docs_df = make_documents_df(
        spark,
        [
            (None, "p q"),
            (2, "p q"),
            (2, "p q"),
            (3, "P Q"),
            (4, None),
            (5, None),
            *at_threshold,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 4, 5, 7, 9]


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(make_documents_df(spark, []))
    assert join.components().collect() == join.link_counts().collect() == []
