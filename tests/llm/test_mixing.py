"""Source targets match iterative redistribution, and shard quota splits are exact and hypergeometrically distributed."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from pitchframe.functions.frames import create_small_dataframe
from pitchframe.llm import mixing, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    physical_plan,
    sample_dir,
    sample_rows,
    with_conflicting_columns,
)


def make_source_documents_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string, source string")
    )


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 600 + ["é", "Z", "a", None, ""] * 60 + ["tiny", "b", "b", "b"]
    rows = [("word " * rng.randrange(1, 80), source) for source in sources]
    rows += [
        *((text, "odd") for text in EDGE_CASE_TEXTS),
        (None, "wordless"),
        ("word " * 50_000, "hot"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_matches_reference_mix(report: dict, rows: list[tuple]) -> None:
    sizes_by_source = defaultdict(dict)
    for doc_id, text, source in rows:
        sizes_by_source[source][doc_id] = len((text or "").encode().split())
    targets = reference_targets(
        {source: sum(sizes.values()) for source, sizes in sizes_by_source.items()}
    )
    assert len(report) == len(rows)
    for source, sizes in sizes_by_source.items():
        for doc_id, size in sizes.items():
            assert report[doc_id][1:4] == (
                size,
                sum(sizes.values()),
                pytest.approx(targets[source]),
            )
            assert report[doc_id].taken in (0, size, 2 * size, 3 * size)
        assert (
            abs(sum(report[doc_id].taken for doc_id in sizes) - targets[source])
            <= max(sizes.values()) / 2
        )
        repeat_counts = {
            report[doc_id].taken // size for doc_id, size in sizes.items() if size
        }
        assert max(repeat_counts, default=0) - min(repeat_counts, default=0) <= 1


def test_mix_is_deterministic_with_skewed_sources_nulls_and_duplicates(spark, tmp_path):
    rows = make_skewed_rows()
    make_source_documents_df(
        spark, [*rows, rows[0], (None, "no id", "hot")]
    ).write.parquet(f"{tmp_path}/a/documents.parquet")
    make_source_documents_df(spark, rows[::-1]).repartition(3).write.parquet(
        f"{tmp_path}/b/documents.parquet"
    )
    report = collect_by_id(queries.source_mix(spark, f"{tmp_path}/a"))
    assert_matches_reference_mix(report, rows)
    assert report == collect_by_id(queries.source_mix(spark, f"{tmp_path}/b"))


def test_sample_report_matches_reference_without_python_udfs_or_cross_joins(spark):
    report_df = queries.source_mix(spark, sample_dir())
    rows = [
        (row["doc_id"], row["text"], row["source"]) for row in sample_rows("documents")
    ]
    assert_matches_reference_mix(collect_by_id(report_df), rows)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(report_df)
    )


def test_shard_allocation_assigns_each_block_once_and_is_hypergeometric(spark):
    quotas = {"a": 12_001, "b": 24_000, None: 4002}
    runs = mixing.allocate_shard_quotas(
        create_small_dataframe(
            spark, list(quotas.items()), "source string, quota bigint"
        ),
        10,
    ).collect()
    for source, quota in quotas.items():
        block_ids = [
            block_id
            for run in runs
            if run.source == source
            for block_id in range(run.first, run.first + run.n)
        ]
        assert sorted(block_ids) == list(range(quota))
    assert Counter(run.shard for run in runs for _ in range(run.n)) == dict.fromkeys(
        range(4000), 10
    ) | {4000: 3}

    source_a_counts = {run.shard: run.n for run in runs if run.source == "a"}
    observed = Counter(source_a_counts.get(shard, 0) for shard in range(4000))
    for k in range(11):
        expected = (
            4000
            * math.comb(12_001, k)
            * math.comb(28_002, 10 - k)
            / math.comb(40_003, 10)
        )
        assert abs(observed[k] - expected) <= 4 * math.sqrt(expected) + 1


def test_shards_have_equal_sizes_mixed_sources_and_contiguous_positions(spark):
    docs_df = make_source_documents_df(
        spark, [(doc_id, "ten words " * 5, "abc"[doc_id % 3]) for doc_id in range(3000)]
    )
    sizes_df = mixing.compute_document_sizes(docs_df)
    weights_df = create_small_dataframe(
        spark, [("a", 3.0), ("b", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    schedule_df = mixing.build_mix_schedule(
        sizes_df,
        mixing.compute_source_targets(sizes_df, weights_df),
        block_words=20,
        shard_blocks=100,
    )
    mixed_rows = mixing.apply_mix_schedule(docs_df, schedule_df).collect()
    assert Counter(row.source for row in mixed_rows) == {"a": 2250, "b": 750}
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == 3000
    for shard in range(15):
        shard_rows = [row for row in mixed_rows if row.shard == shard]
        assert [row.position for row in shard_rows] == list(range(200))
        assert 20 < sum(row.source == "b" for row in shard_rows) < 85


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_source_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.source_mix(spark, str(tmp_path)).collect() == []
