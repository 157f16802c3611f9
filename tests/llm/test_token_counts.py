"""Check that token counts match the tokenizer libraries and that the cache avoids redundant encoding."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from pitchframe.llm import queries
from pitchframe.llm.token_counts import Tokenizer, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    sample_dir,
    sample_rows,
)


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(name: str, texts: list) -> list[int]:
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return list(
            map(
                len,
                sentencepiece.SentencePieceProcessor(
                    model_file=vocabulary_path(name)
                ).encode(texts),
            )
        )
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(name))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    ("name", "by_word"),
    [
        ("word_bpe_49k.json", True),
        ("byte_bpe_50k.json", False),
        ("piece_bpe_32k.model", False),
    ],
)
def test_counts_match_tokenizer_library_on_edge_cases(spark, tmp_path, name, by_word):
    rng = random.Random(1)
    fragments = [*" \t\n\r\x0b\x0c\x1c\x85\xa0 ́\0'.<|1Σİß😀漢", "  ", "'s", "word"]
    fragments += ["<|endoftext|>", "<|STARTOFTEXT|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(500)),
        "many words " * 30_000,
    ]
    counts_df = count_tokens(
        make_documents_df(spark, texts),
        Tokenizer.from_file(vocabulary_path(name), by_word),
        f"{tmp_path}/cache",
    )
    byte_lengths = [len((text or "").encode()) for text in texts]
    assert sorted(counts_df.collect()) == list(
        zip(range(len(texts)), byte_lengths, reference_token_counts(name, texts))
    )


def test_report_matches_reference_on_sample_data(spark):
    rows = sample_rows("documents")
    expected_counts = reference_token_counts(
        queries.TOKENIZER_FILE, [row["text"] for row in rows]
    )
    report = collect_by_id(queries.token_report(spark, sample_dir()))
    assert [report[row["doc_id"]][2:] for row in rows] == [
        (count, count > 2048) for count in expected_counts
    ]


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    cache_path = f"{tmp_path}/cache"
    word_tokenizer = Tokenizer.from_file(
        vocabulary_path("word_bpe_49k.json"), drops_white_space=True
    )
    first_batch_df = make_documents_df(
        spark,
        [
            (1, "one two"),
            (1, "one two"),
            (2, " one\n two"),
            (None, "three"),
            (3, None),
            (4, ""),
        ],
    )
    counts = Counter(
        (row.doc_id, row.n_tokens)
        for row in count_tokens(first_batch_df, word_tokenizer, cache_path).collect()
    )
    assert counts == {(1, 2): 2, (2, 2): 1, (None, 1): 1, (3, 0): 1, (4, 0): 1}
    assert spark.read.parquet(cache_path).count() == 3

    count_tokens(
        make_documents_df(spark, ["one two", "four"]), word_tokenizer, cache_path
    )
    assert spark.read.parquet(cache_path).count() == 4
    count_tokens(
        make_documents_df(spark, ["one two"]),
        Tokenizer.from_file(vocabulary_path("piece_bpe_32k.model")),
        cache_path,
    )
    assert spark.read.parquet(cache_path).count() == 5

    tampered_cache_df = spark.read.parquet(cache_path).selectExpr(
        "tokenizer", "digest", "n_tokens + 100 AS n_tokens"
    )
    tampered_cache_df.union(tampered_cache_df).write.parquet(f"{tmp_path}/falsified")
    assert count_tokens(
        make_documents_df(spark, ["one two"]), word_tokenizer, f"{tmp_path}/falsified"
    ).collect() == [(0, 7, 102)]


def test_rejects_incorrect_drops_white_space_flag():
    with pytest.raises(ValueError, match="does not drop white space"):
        Tokenizer.from_file(
            vocabulary_path("byte_bpe_50k.json"), drops_white_space=True
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    assert (
        count_tokens(
            make_documents_df(spark, []), tokenizer, f"{tmp_path}/cache"
        ).collect()
        == []
    )
