"""Each pipeline stage is applied to the previous stage's output. All injected texts and addresses are synthetic."""

import re

import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from pitchframe.functions.frames import create_small_dataframe
from pitchframe.workspace import stage
from tests.llm.corpora import sample_dir, sample_rows, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def make_corpus_df(spark, rows):
    """Build a corpus DataFrame with extra columns covering name collisions, quoted names and non-comparable types."""
    df = with_conflicting_columns(
        create_small_dataframe(
            spark, [(*row, row[1] and len(row[1]) or None) for row in rows], SCHEMA
        )
    )
    return df.withColumns(
        {"a.b": expr("map('k', 1)"), "row": lit(1), "rank": lit(None).cast("int")}
    )


def test_each_stage_drops_or_transforms_expected_rows(spark, tmp_path):
    prose_rows = [
        row
        for row in sample_rows("documents")
        if row["text"] and re.fullmatch(r"[^\d@]{2000,}", row["text"])
    ]
    prose_rows.sort(key=lambda row: len(set(row["text"].split())))
    vocabularies = {row["lang"]: row["text"].split() for row in prose_rows}
    languages = sorted(filter(None, vocabularies))

    def generate_text(seed: int, n_words: int = 150) -> str:
        vocabulary = vocabularies[languages[seed % len(languages)]]
        return " ".join(
            vocabulary[hash((seed, i)) % len(vocabulary)] for i in range(n_words)
        )

    clean = [
        (
            doc_id,
            generate_text(doc_id),
            languages[doc_id % len(languages)],
            f"s{doc_id % 3}",
        )
        for doc_id in range(120)
    ]
    unlabelled = [
        (200, generate_text(200), None, None),
        (201, generate_text(201, 60_000), None, "s0"),
    ]
    unknown_language = [
        (300 + i, text, None, "s0")
        for i, text in enumerate([None, "", "12 34", "漢字 " * 50])
    ]
    duplicates = [
        (400, clean[0][1], None, "s1"),
        (401, clean[1][1] + " and more", None, "s1"),
    ]
    duplicates.append((None, generate_text(402), None, "s1"))
    contaminated = [
        (
            500,
            f"{generate_text(500)} {generate_text(504, 30)} {generate_text(508)}",
            None,
            "s2",
        )
    ]
    with_pii = [
        (600, f"{generate_text(600)} ana@example.com {generate_text(604)}", None, "s0")
    ]
    docs_df = make_corpus_df(
        spark,
        [
            *clean,
            clean[2],
            *unlabelled,
            *unknown_language,
            *duplicates,
            *contaminated,
            *with_pii,
        ],
    )
    benchmark_df = create_small_dataframe(
        spark, [(1, generate_text(504, 30))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    stage_dfs = [docs_df]
    for name, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], str(tmp_path)), name))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    stage_rows = [df.collect() for df in stage_dfs]
    doc_ids = [{row.doc_id for row in rows} for rows in stage_rows]
    dropped_ids = [before - after for before, after in zip(doc_ids, doc_ids[1:-1])]
    assert dropped_ids == [{300, 301, 302, 303}, {400, 401, None}, {500}, set()]
    assert len(stage_rows[2]) == len(doc_ids[2])

    (redacted_row,) = [row for row in stage_rows[4] if row not in stage_rows[3]]
    assert redacted_row.text == with_pii[0][1].replace(
        "ana@example.com", "<email>"
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert {(row.doc_id, row.text) for row in stage_rows[5]} <= {
        (row.doc_id, row.text) for row in stage_rows[4]
    }
    assert [row.doc_id for row in stage_rows[5]].count(200) == 3


def test_language_filter_keeps_ambiguous_text_unless_too_short(spark):
    text = "the same long line of words in both languages"
    docs_df = make_corpus_df(
        spark,
        [
            (1, text, "a", "s"),
            (2, text, "b", "s"),
            (3, "of", None, "s"),
            (4, "qqq zzz", None, "s"),
        ],
    )
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs_df, "").collect()
    ) == [1, 2]


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, name, apply):
    assert apply(spark, make_corpus_df(spark, []), sample_dir()).collect() == []


def test_pipeline_end_to_end_on_sample(spark):
    mixed_rows = corpus_pipeline.run(spark, sample_dir()).collect()
    items = [row["text"] for row in sample_rows("benchmark") if row["text"]]
    assert (
        len({(row.shard, row.position) for row in mixed_rows})
        == len(mixed_rows)
        > len(sample_rows("documents")) / 2
    )
    assert len({row.text for row in mixed_rows}) == len(
        {row.doc_id for row in mixed_rows}
    )
    assert not any(
        "@" in row.text or any(item in row.text for item in items) for row in mixed_rows
    )
