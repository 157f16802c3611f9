"""The feed as a folder of JSON files: `competitions.json` beside `matches/`, `lineups/` and `events/`."""

import posixpath
import re
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from pitchframe import filesystem, session
from pitchframe.functions import values
from pitchframe.functions.frames import union_all
from pitchframe.functions.paths import FILE_KINDS, file_path
from pitchframe.operators.documents import get_latest_files, read_documents
from pitchframe.operators.records import flatten_matches
from pitchframe.schema import DELIVERIES, Landing
from pitchframe.workspace import checkpoint

CATALOG_SCHEMA = "struct<competition_id: string, season_id: string, competition_name: variant, season_name: variant>"


def _arrow_uri(spark: SparkSession, root: str) -> str:
    return re.sub(
        "^s3a:", "s3:", quote(filesystem.qualify_path(spark, root), safe=":/@")
    )


def write_raw_folder(landing: Landing, root: str) -> None:
    """Write the latest file for each valid path as UTF-8 under `root`, which must not exist yet.

    Spark's writers choose their own file names, so tasks write through Arrow. Each file is written to a temporary
    path and renamed once complete, which makes task retries idempotent.
    """
    spark = landing.events.sparkSession
    filesystem.create_folder(spark, root)
    uri = _arrow_uri(spark, root)

    def write_files(batches):
        arrow_fs, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for path, text in zip(batch["file_path"].to_pylist(), batch["file_text"]):
                parent_dir = posixpath.dirname(f"{base_path}/{path}")
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
                arrow_fs.create_dir(parent_dir)
                with arrow_fs.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                arrow_fs.move(temp_path, f"{base_path}/{path}")
            yield batch.select(["file_path"])

    files = union_all(
        get_latest_files(df, kind) for kind, df in landing._asdict().items()
    )
    files.select("file_path", "file_text").mapInArrow(
        write_files, "file_path string"
    ).count()


def _read_files(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Read non-empty files at `root/path` recursively. Invalid UTF-8 yields empty text, which counts as unreadable."""
    files = session.configure_session(spark).read.load(
        f"{root}/{path}", "binaryFile", recursiveFileLookup=True
    )
    return files.selectExpr(
        "xxhash64(path, modificationTime, length) AS delivery_id",
        f"substring(path, {len(filesystem.qualify_path(spark, root).rstrip('/')) + 2}) AS file_path",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS landed_at",
        "coalesce(try_validate_utf8(CAST(content AS STRING)), '') AS file_text",
    )


def _find_empty_files(scanned: Landing, root: str) -> DataFrame:
    """Find the zero-byte files of listed matches. Spark's readers skip them, but they still count as deliveries.

    Only paths expected from the match listings and missing from the scan are looked up, on the executors.
    """
    uri = _arrow_uri(scanned.matches.sparkSession, root)

    def stat_empty_files(batches):
        arrow_fs, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            file_infos = arrow_fs.get_file_info(
                [f"{base_path}/{path}" for path in batch["file_path"].to_pylist()]
            )
            mtimes_ns = [
                info.mtime_ns if info.is_file and info.size == 0 else None
                for info in file_infos
            ]
            yield batch.append_column(
                "nanos", pa.array(mtimes_ns, pa.int64())
            ).drop_null()

    match_ids = flatten_matches(scanned.matches).select("match_id").dropna().distinct()
    expected = match_ids.select(
        explode(array(*(file_path(lit(kind), "match_id") for kind in FILE_KINDS[1:])))
    )
    missing = expected.toDF("file_path").join(
        scanned.lineups.union(scanned.events), "file_path", "left_anti"
    )
    return missing.mapInArrow(
        stat_empty_files, "file_path string, nanos bigint"
    ).selectExpr(
        "xxhash64(file_path, nanos) AS delivery_id",
        "file_path",
        "CAST(timestamp_micros(nanos DIV 1000) AS TIMESTAMP_NTZ) AS landed_at",
        "'' AS file_text",
    )


def scan_raw_files(spark: SparkSession, root: str) -> Landing:
    """Read the non-empty files of a raw folder as deliveries, using the modification time as `landed_at`."""
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(f"There is no raw folder at {root}")

    def read_deliveries(kind: str) -> DataFrame:
        return (
            _read_files(spark, root, kind)
            if filesystem.exists(spark, f"{root}/{kind}")
            else DELIVERIES.empty(spark)
        )

    return Landing(*map(read_deliveries, FILE_KINDS))


def read_raw_folder(spark: SparkSession, root: str) -> Landing:
    """Read a raw folder for loading: the result of `scan_raw_files` plus the empty files of listed matches."""
    scanned = scan_raw_files(spark, root)
    empty_files = checkpoint(_find_empty_files(scanned, root))
    combined = (
        getattr(scanned, kind).union(
            empty_files.where(col("file_path").startswith(kind))
        )
        for kind in FILE_KINDS[1:]
    )
    return Landing(scanned.matches, *combined)


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The competitions table from a raw folder's `competitions.json`, numbered in file order."""
    documents = read_documents(_read_files(spark, root, "competitions.json")).where(
        "pos IS NOT NULL"
    )
    entries = documents.select(
        "pos", col("doc").try_cast(CATALOG_SCHEMA).alias("entry")
    )
    return entries.select(
        col("pos").cast("bigint").alias("entry_no"),
        *(
            values.integer(col(f"entry.{name}")).value.alias(name)
            for name in ("competition_id", "season_id")
        ),
        *(
            values.text(col(f"entry.{name}")).value.alias(name)
            for name in ("competition_name", "season_name")
        ),
    )
