"""Deterministic deduplication of rows that share a doc_id."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, row_number, struct, to_json


def text_digest() -> Column:
    """Return the SHA-256 of `text`, treating null as empty. Deduplication keeps the smallest digest per doc_id."""
    return expr("unhex(sha2(coalesce(text, ''), 256))").alias("digest")


def deduplicate_by_doc_id(documents: DataFrame, *tiebreakers: str) -> DataFrame:
    """Keep the first row per non-null doc_id, ordered by digest, then `tiebreakers`, then the remaining columns."""
    keyed_docs = documents.where("doc_id IS NOT NULL").select(
        "doc_id", text_digest(), *tiebreakers, struct("*").alias("row")
    )
    window = Window.partitionBy("doc_id").orderBy(
        "digest", *tiebreakers, to_json(col("row").dropFields("text"))
    )
    deduplicated = keyed_docs.withColumn("rank", row_number().over(window)).where(
        "rank = 1"
    )
    return deduplicated.select(
        *(
            name if name == "doc_id" else col("row")[name].alias(name)
            for name in documents.columns
        )
    )
