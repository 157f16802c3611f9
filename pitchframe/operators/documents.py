"""Deduplicate raw file deliveries and parse them into JSON documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    octet_length,
    posexplode_outer,
    row_number,
)

from pitchframe.functions.json_text import guard_numbers, with_parsed_json
from pitchframe.functions.paths import file_path, is_invalid_path

# Selects one row per file without a shuffle: its first document or its placeholder row.
IS_FIRST_ROW_OF_FILE = "coalesce(pos, 0) = 0"

# Several times the size of a full match's events.
LARGE_FILE_BYTES = 16 * 2**20
_DOCUMENTS_PER_CHUNK = 1000
_FILES_PER_TASK = 400


def _get_latest_per_key(deliveries: DataFrame, key: str) -> DataFrame:
    """Return the latest delivery per key. Spark also applies the limit map-side, so each task shuffles one row per key."""
    latest_first_window = Window.partitionBy(key).orderBy(
        desc("landed_at"), desc("delivery_id")
    )
    return (
        deliveries.withColumn("_rank", row_number().over(latest_first_window))
        .where("_rank = 1")
        .drop("_rank")
    )


def get_latest_files(deliveries: DataFrame, kind: str) -> DataFrame:
    """Return the latest delivery for each valid path by landed_at, breaking ties by highest delivery_id."""
    return _get_latest_per_key(deliveries.where(~is_invalid_path(kind)), "file_path")


def get_latest_files_eager(deliveries: DataFrame, kind: str) -> DataFrame:
    """Like `get_latest_files`, but count the paths first and skip the shuffle if they are unique, as in a directory.

    Otherwise, large batches are repartitioned evenly across cores. Sizing partitions by compressed bytes, Spark
    would create a few long parsing tasks and leave most cores idle waiting for stragglers.
    """
    valid_deliveries = deliveries.where(~is_invalid_path(kind))
    delivery_count, path_count = valid_deliveries.selectExpr(
        "count(*)", "count(DISTINCT file_path)"
    ).first()
    if delivery_count == path_count:
        return valid_deliveries
    latest = _get_latest_per_key(valid_deliveries, "file_path")
    cores = deliveries.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = path_count // (cores * _FILES_PER_TASK)
    return (
        latest.repartition(cores * tasks_per_core, "file_path")
        if tasks_per_core
        else latest
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return one row per delivery_id, keeping the latest."""
    return _get_latest_per_key(deliveries, "delivery_id")


def filter_files_by_match(
    files: DataFrame, kind: str, match_ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter event or lineup files to the given matches without parsing. Use 'left_anti' to exclude those matches."""
    paths = match_ids.select(file_path(lit(kind), "match_id").alias("file_path"))
    return files.join(paths, "file_path", how)


def with_elements(files: DataFrame) -> DataFrame:
    """Replace file_text with `elements`, its JSON array parsed as variants, or null if the file is unreadable."""
    return with_parsed_json(
        files, "elements", guard_numbers(col("file_text")), "array<variant>"
    ).drop("file_text")


def read_documents(files: DataFrame) -> DataFrame:
    """Explode each file into one row per array element, with `pos`, `doc` and the file's `readable` flag.

    An empty or unreadable file yields one placeholder row with a null pos, so it remains visible downstream.
    """
    parsed = with_elements(files).withColumn("readable", col("elements").isNotNull())
    return parsed.select("*", posexplode_outer("elements").alias("pos", "doc")).drop(
        "elements"
    )


def read_documents_rebalanced(files: DataFrame) -> DataFrame:
    """Like `read_documents`, but repartition the documents of very large files across tasks.

    A single task still has to split each file, but that is cheap compared with processing its documents. Documents
    from normal-sized files are not shuffled.
    """
    is_large = octet_length("file_text") > LARGE_FILE_BYTES
    repartitioned = read_documents(files.where(is_large)).repartition(
        "file_path", expr(f"pos DIV {_DOCUMENTS_PER_CHUNK}")
    )
    return read_documents(files.where(~is_large)).union(repartitioned)
