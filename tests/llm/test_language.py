"""Suffix automaton parsing matches a substring search, and language identification is accurate on held-out documents."""

import random
import string
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from pitchframe.llm import queries
from pitchframe.llm.language import (
    SEGMENT_BYTES,
    identify_language,
    learn_languages,
    normalised,
    count_phrases,
)
from pitchframe.llm.suffix_automaton import CrossParser
from pitchframe.llm.texts import Texts
from tests.llm.corpora import collect_by_id, make_documents_df, sample_dir, sample_rows


def reference_phrase_count(text: str, sample: str) -> int:
    count = 0
    for start in range(0, len(text), SEGMENT_BYTES):
        phrase = None
        for char in text[start : start + SEGMENT_BYTES]:
            if phrase is None or phrase + char not in sample:
                phrase, count = "", count + 1
            phrase += char
    return count


@pytest.fixture(scope="module")
def labelled(spark):
    return queries.read_table(spark, sample_dir(), "documents")


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=60),
    st.lists(st.text("abcd", max_size=50), min_size=1, max_size=4),
)
def test_phrase_counts_match_greedy_substring_search(sample, texts):
    texts = [*texts, sample * 12]
    counts = count_phrases(Texts.of(pa.array(texts)), [CrossParser(sample.encode())])
    assert counts[0].tolist() == [
        reference_phrase_count(text, sample) for text in texts
    ]


def test_normalization_preserves_text_boundaries():
    actual = normalised(pa.array(["ÉTÉ, 12 Ans!", "", "x"])).to_arrow().to_pylist()
    assert [text.decode() for text in actual] == [" été ans ", " ", " x "]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, labelled, tmp_path
):
    report = collect_by_id(queries.language_predictions(spark, sample_dir()))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in report.items()
    )
    valid_rows = [
        row for row in sample_rows("documents") if row["text"] and row["lang"]
    ]
    held_out = [row for row in valid_rows if report[row["doc_id"]].held_out]
    assert sum(
        report[row["doc_id"]].lang_pred == row["lang"] for row in held_out
    ) >= 0.98 * len(held_out)

    mislabelled_df = labelled.withColumn(
        "lang", expr("IF(crc32(string(doc_id)) % 3 = 1, 'xx', lang)")
    ).repartition(3)
    mislabelled_df.withColumn("source", lit("other")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_by_id(queries.language_predictions(spark, str(tmp_path))) == report


def test_handles_edge_cases_unknown_languages_and_long_texts(spark, labelled):
    model = learn_languages(labelled, bytes_per_language=20_000)
    assert set(map(len, model.samples)) == {20_000}
    rows = sample_rows("documents")
    text_by_lang = {
        lang: " ".join(row["text"] or "" for row in rows if row["lang"] == lang)
        for lang in ("en", "de")
    }
    gibberish = "".join(random.Random(1).choices(string.ascii_lowercase + " ", k=500))
    texts = [
        None,
        "",
        "12 + 3 ½ 😀",
        "漢字のテキスト" * 9,
        gibberish,
        text_by_lang["en"][:30_000] + text_by_lang["de"] * 4,
    ]
    predictions = dict(
        make_documents_df(spark, texts)
        .select("doc_id", identify_language("text", model))
        .collect()
    )
    assert predictions[0] == predictions[1] == predictions[2] == ("und", 0, None, 1)
    assert all(
        predictions[doc_id].lang in model.languages and predictions[doc_id].score < 0.01
        for doc_id in (3, 4)
    )
    assert predictions[5][:2] == ("de", 1)
    assert [predictions[doc_id].foreign for doc_id in (3, 4, 5)] == pytest.approx(
        [1, 1, 0]
    )


def test_emails_urls_and_keys_do_not_affect_prediction(spark, labelled):
    longest_text = max(
        (row["text"] or "" for row in sample_rows("documents") if row["lang"] == "en"),
        key=len,
    )
    sentence = " ".join(longest_text.split()[:12])
    # The email address, URL and key are synthetic.
    noise = "qz.kovx@mail.example.com https://example.org/zxq/wvk?jq=xz 7qzxkvjwqpzmxkq9vbzjxw"
    docs_df = make_documents_df(spark, [sentence, f"{noise} {sentence}", noise])
    predictions = dict(
        docs_df.select(
            "doc_id", identify_language("text", learn_languages(labelled))
        ).collect()
    )
    assert (
        predictions[0] == predictions[1]
        and predictions[1].lang == "en"
        and predictions[1].foreign < 0.01
    )
    assert (
        predictions[2].lang != "und" and predictions[2].score < predictions[2].foreign
    )


def test_normalization_keeps_words_adjacent_to_digits_in_unspaced_scripts():
    assert (
        normalised(pa.array(["漢字2024年のテキスト"])).data.tobytes().decode()
        == " 漢字 年のテキスト "
    )


def test_ties_resolve_to_first_language_and_empty_model_predicts_undetermined(spark):
    docs_df = make_documents_df(
        spark, ["the same long line of words in both languages"] * 4
    )
    tied_model = learn_languages(
        docs_df.withColumn("lang", expr("elt(int(doc_id) + 1, 'b', 'a', NULL, 'und')"))
    )
    predictions = [
        row[0][:2]
        for row in docs_df.select(identify_language("text", tied_model)).collect()
    ]
    assert predictions == [("a", pytest.approx(0.5))] * 4

    empty_df = make_documents_df(spark, []).withColumn("lang", lit("a"))
    assert docs_df.select(
        identify_language("text", learn_languages(empty_df))["lang"]
    ).distinct().collect() == [("und",)]
    assert empty_df.select(identify_language("text", tied_model)).collect() == []
