"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the input table directory. All but the last
preserve the input columns, including any extra ones. Every stage accepts empty input and nulls in any column.
See the docstrings of the stage and its operator for how these are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from pitchframe import get_session
from pitchframe.llm import mixing
from pitchframe.llm.decontamination import drop_contaminated
from pitchframe.llm.jaccard import drop_near_duplicates
from pitchframe.llm.language import identify_language, learn_languages
from pitchframe.llm.personal_data import redact_personal_data
from pitchframe.llm.queries import SOURCE_WEIGHTS, read_table
from pitchframe.llm.session import prepare_session
from pitchframe.workspace import new_scratch_path, temporary_stages, write_new_table

MIN_LANGUAGE_SCORE = 0.5
MAX_FOREIGN_PROBABILITY = 0.01


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep rows whose text scores at least `MIN_LANGUAGE_SCORE` for one of the languages in the `lang` column.

    Text that is almost certainly in a known language is also kept when two languages tie. Text that is null, has no
    letters, is in an unknown language or is too short to classify is dropped. A row does not need its own label, but
    if no row is labelled there are no known languages.
    """
    prepare_session(spark)
    prediction = identify_language("text", learn_languages(docs))
    return docs.where(
        (prediction["score"] >= MIN_LANGUAGE_SCORE)
        | (prediction["foreign"] <= MAX_FOREIGN_PROBABILITY)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per group with the lowest doc_id. Null doc_ids are dropped."""
    prepare_session(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or edited item from the `benchmark` table, and rows with a null doc_id."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders and recompute `n_chars` if present. No rows are dropped."""
    prepare_session(spark)
    redacted_df = docs.withColumn("text", redact_personal_data("text"))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights, adding each copy's epoch, shard and position."""
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )
    return mixing.apply_mix_schedule(docs, mixing.build_mix_schedule(sizes, targets))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is written under `spark.checkpoint.dir` and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        with temporary_stages(spark):
            docs = write_new_table(
                stage_fn(spark, docs, sf_dir), new_scratch_path(spark, name)
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled training shards."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the shards")
    arguments = parser.parse_args()
    shards = run(get_session(), arguments.tables).sortWithinPartitions(
        "shard", "position"
    )
    shards.write.partitionBy("shard").parquet(arguments.out)
