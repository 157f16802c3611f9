"""Versioned Parquet tables with atomic multi-table commits, so readers never see a job's partial output.

A job writes its data to new directories under `data/`, then commits a numbered manifest under `versions/` that
lists every table's directories. Nothing is visible until the manifest exists, so a failed job can safely be
retried. Large tables have one directory per partition, and a change rewrites only the affected partitions. A read is
always a single plain scan. Published files are never modified or deleted. Each root supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from pitchframe import filesystem, session
from pitchframe.workspace import run_concurrently

# The partition column used at write time, and the placeholder partition value for unpartitioned tables.
PARTITION_COLUMN = "slice"
UNPARTITIONED = ""


@dataclass(frozen=True)
class OverwritePartitions:
    """Overwrites the partitions in `slices` (default: all). The `slice` column holds each row's partition value."""

    rows: DataFrame
    slices: Collection[str] | None = None


@dataclass(frozen=True)
class Replace:
    """Upserts `rows` into a table, replacing all existing rows with the same `key`.

    If `keys_from` is set, the keys to delete come from that table's rows in the same commit, so a key can be
    deleted without replacement. Set `buckets` to hash-partition by key when a table is too large to rewrite each time.
    """

    rows: DataFrame
    key: tuple[str, ...]
    keys_from: str | None = None
    buckets: int = 1


Changes = dict[str, DataFrame | Replace | OverwritePartitions]


class _TableMetadata(TypedDict):
    schema: dict
    folders: dict[str, str]


class PublishedTables:
    """A snapshot of the tables under `root` at a given version (default: latest). Version 0 has no tables."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = session.configure_session(spark)
        self.root = root
        self.version = self._latest_version() if version is None else version
        manifest = (
            json.loads(filesystem.read_text(spark, self._version_file(self.version)))
            if self.version
            else {}
        )
        self._tables: dict[str, _TableMetadata] = manifest.get("tables", {})
        self.note: dict = manifest.get("note", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> dict[str, str]:
        """Return the path of each partition. Managed paths are stored relative to the root so that it can be moved."""
        if name not in self:
            raise LookupError(
                f"No table '{name}' is published in {self.root}. It has: {sorted(self._tables)}"
            )
        entries = self._tables[name]["folders"].items()
        return {
            partition: f"{self.root}/{path}" if path.startswith("data/") else path
            for partition, path in entries
        }

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, or only the given partitions. Later commits do not affect the result."""
        paths = [
            path
            for partition, path in self.folders(name).items()
            if partitions is None or partition in partitions
        ]
        return self.spark.read.schema(
            StructType.fromJson(self._tables[name]["schema"])
        ).parquet(*paths)

    def clear(self) -> None:
        """Start the next commit from an empty snapshot. Other readers see no change until that commit."""
        self._tables, self.note = {}, {}

    def commit(self, changes: Changes, note: dict | None = None) -> None:
        """Write the changes and publish them as one version, with `note` as metadata on the writer's progress.

        A plain DataFrame overwrites the whole table. Tables not in `changes` are left unchanged.
        """
        commit_dir = f"data/{self.version + 1}-{uuid.uuid4().hex}"
        write_tasks = (
            partial(self._write, name, changes, f"{commit_dir}/{name}")
            for name in changes
        )
        table_metadata = run_concurrently(self.spark, *write_tasks)
        self._publish(self._tables | dict(zip(changes, table_metadata)), note or {})

    def attach(self, sources: dict[str, tuple[str, str]]) -> None:
        """Replace all tables with external Parquet tables, each given as (path, schema), without copying data."""
        tables = {}
        for name, (path, ddl) in sources.items():
            partition_paths = {UNPARTITIONED: filesystem.qualify_path(self.spark, path)}
            tables[name] = _TableMetadata(
                schema=StructType.fromDDL(ddl).jsonValue(), folders=partition_paths
            )
        self._publish(tables, {})

    def _write(self, name: str, changes: Changes, table_dir: str) -> _TableMetadata:
        change = changes[name]
        if isinstance(change, Replace):
            key_source = changes[change.keys_from or name]
            key_source = (
                key_source if isinstance(key_source, DataFrame) else key_source.rows
            )
            change = self._merged(name, change, key_source.select(*change.key))
        if isinstance(change, DataFrame):
            change.write.parquet(f"{self.root}/{table_dir}")
            return _TableMetadata(
                schema=change.schema.jsonValue(), folders={UNPARTITIONED: table_dir}
            )

        change.rows.write.partitionBy(PARTITION_COLUMN).parquet(
            f"{self.root}/{table_dir}"
        )
        existing_paths = (
            self._tables[name]["folders"]
            if name in self and change.slices is not None
            else {}
        )
        partition_paths = {
            partition: path
            for partition, path in existing_paths.items()
            if partition not in change.slices
        }
        for partition_dir in filesystem.list_subfolders(
            self.spark, f"{self.root}/{table_dir}"
        ):
            partition_paths[partition_dir.removeprefix(f"{PARTITION_COLUMN}=")] = (
                f"{table_dir}/{partition_dir}"
            )
        return _TableMetadata(
            schema=change.rows.drop(PARTITION_COLUMN).schema.jsonValue(),
            folders=partition_paths,
        )

    def _merged(
        self, name: str, change: Replace, keys: DataFrame
    ) -> DataFrame | OverwritePartitions:
        """Union the new rows with the existing rows in the affected buckets whose key is not in `keys`."""

        def merge_with_existing(partitions: set[str] | None) -> DataFrame:
            if name not in self:
                return change.rows
            return change.rows.unionByName(
                self.read(name, partitions).join(keys, list(change.key), "left_anti")
            )

        if change.buckets == 1:
            return merge_with_existing(None)
        suffix = f"-of-{change.buckets}"
        bucket = concat(pmod(xxhash64(*change.key), lit(change.buckets)), lit(suffix))
        affected_partitions = {
            row[0] for row in keys.select(bucket).distinct().collect()
        }
        if name in self:
            affected_partitions |= {
                partition
                for partition in self.folders(name)
                if not partition.endswith(suffix)
            }
        return OverwritePartitions(
            merge_with_existing(affected_partitions)
            .withColumn(PARTITION_COLUMN, bucket)
            .hint("rebalance", PARTITION_COLUMN),
            affected_partitions,
        )

    def _publish(self, tables: dict[str, _TableMetadata], note: dict) -> None:
        manifest = json.dumps({"tables": tables, "note": note}, indent=1)
        filesystem.publish_text(
            self.spark, self._version_file(self.version + 1), manifest
        )
        self.version, self._tables, self.note = self.version + 1, tables, note

    def _version_file(self, version: int) -> str:
        return f"{self.root}/versions/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so an exponential search avoids listing every manifest."""
        version, step = 0, 1
        while step:
            if filesystem.exists(self.spark, self._version_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version
