"""Full-table reports for each corpus operator, exposed as functions of (spark, data_dir).

`data_dir` contains `documents.parquet` (doc_id, text, lang, source), `benchmark.parquet` (item_id, text) and
`pages.parquet` (page_id, url). Each report requires only the tables it reads.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    expr,
    sha2,
    size,
    transform,
)

from pitchframe.llm import mixing
from pitchframe.llm.decontamination import find_benchmark_matches
from pitchframe.llm.jaccard import JaccardJoin
from pitchframe.llm.language import identify_language, learn_languages
from pitchframe.llm.licenses import scan_licenses
from pitchframe.llm.patterns import PATTERN_KINDS
from pitchframe.llm.personal_data import find_personal_data
from pitchframe.llm.repeated_spans import remove_repeated_spans
from pitchframe.llm.session import prepare_session
from pitchframe.llm.token_counts import Tokenizer, count_tokens
from pitchframe.llm.url_filter import apply_url_rules, create_rule_table
from pitchframe.workspace import new_scratch_path

# Notice phrases whose occurrences are counted in the license report.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Reference implementation of `url_verdicts` as a plain join in DuckDB SQL.
URL_VERDICTS_SQL = f"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts
LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) AS rules(verdict, domain, prefix)
    ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of matching benchmark items and the highest-scoring match for each document."""
    documents = read_table(spark, data_dir, "documents")
    matches = find_benchmark_matches(
        documents, read_table(spark, data_dir, "benchmark")
    )
    combined = matches.unionByName(
        documents.select("doc_id").dropna(), allowMissingColumns=True
    )
    best = "min_by(struct(item_id, score, first_word, end_word), IF(score > 0, struct(-score, item_id), NULL)) AS best"
    return (
        combined.groupBy("doc_id")
        .agg(count("score").alias("n_items"), expr(best))
        .selectExpr(
            "doc_id",
            "n_items > 0 AS contaminated",
            "n_items",
            "coalesce(best.score, 0) AS score",
            "best.item_id",
            "best.first_word",
            "best.end_word",
        )
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's five-word shingle count, connected component and degree at a Jaccard threshold of 0.75."""
    jaccard_join = JaccardJoin(read_table(spark, data_dir, "documents"))
    return jaccard_join.components().join(jaccard_join.link_counts(), "doc_id")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's `BASE_PHRASES` occurrences, all its license labels and the resulting license terms."""
    scanned = read_table(spark, data_dir, "documents").select(
        "doc_id", scan_licenses("text").alias("found")
    )
    base_notices = F.filter(
        "found.notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return scanned.withColumn("base", base_notices).selectExpr(
        "doc_id",
        "found.n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(found.labels, ',') AS labels",
        "found.score",
        "array_join(found.expressions, ',') AS expressions",
        "found.terms",
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and report removal counts and the remainder's SHA-256."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_report(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Report each document's token count and whether it exceeds the context window.

    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR. Without `cache_dir` the cache starts empty.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path, drops_white_space=True)
    documents = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        documents, tokenizer, cache_dir or new_scratch_path(spark, "token-cache")
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's host, path, longest matching rule and verdict. Pages that match no rule are allowed."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and assigned shards, for a data mix the same size as the corpus."""
    sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )
    shards = expr("array_join(array_sort(collect_list(shard)), ',') AS shards")
    sampled = (
        mixing.build_mix_schedule(sizes, targets)
        .groupBy("doc_id")
        .agg(F.sum("size").alias("taken"), shards)
    )
    joined = sizes.join(sampled, "doc_id", "left").join(
        targets.withColumnRenamed("source", "of"), expr("source <=> of")
    )
    return joined.select(
        "doc_id", "size", "source_size", "target", "taken", "shards"
    ).fillna({"taken": 0, "shards": ""})


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on two thirds and flagging the rest as `held_out` for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = expr("crc32(string(doc_id)) % 3 <=> 1")
    prediction = identify_language("text", learn_languages(documents.where(~held_out)))
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "found.bits_per_byte",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's pattern match counts by kind, a hash of those spans, and all pattern and tagger spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", find_personal_data("text").alias("found"))
        .select(
            "doc_id",
            *(
                size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
                for kind in PATTERN_KINDS
            ),
            sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias(
                "base_sha256"
            ),
            format_spans(col("found")).alias("spans"),
        )
    )
