"""Corpus-wide counts of high-cardinality keys, such as shingles, that occur about once per word.

One Spark row per key would be several times the size of the text. Instead, distinct texts are hash-partitioned into
blocks of bounded size, and keys into the same number of buckets. Each block pre-aggregates its keys and shuffles
them to their buckets as packed arrays. Each bucket sums the counts and returns the repeated keys to their blocks.
Even a hot key takes only one entry per block. Block assignment depends only on the ids, so a retried task emits the
same rows.
"""

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, octet_length, struct

from pitchframe.llm.identity import text_digest
from pitchframe.llm.post import FAN_OUT, PackedShuffle, unpack_arrays
from pitchframe.llm.texts import run_offsets
from pitchframe.operators.skew import salted_join
from pitchframe.workspace import checkpoint

# Above this many blocks, each task processes several blocks sequentially.
_MAX_TASKS = 100_000


class PartitionConfig(NamedTuple):
    """Partitioning settings, which do not affect results. Task memory scales with `block_bytes`."""

    block_bytes: int = 6 << 20
    fan_out: int = FAN_OUT


class Block(NamedTuple):
    """A block of distinct texts, sorted by doc_id."""

    number: int
    doc_ids: np.ndarray
    texts: pa.ChunkedArray

    @classmethod
    def of(cls, key: tuple, rows: pa.Table) -> "Block":
        """Build a block from grouped rows. A null text is a tombstone that excludes its doc_id as a duplicate."""
        doc_ids = np.asarray(rows["doc_id"])
        indices = np.flatnonzero(
            ~np.isin(doc_ids, doc_ids[np.asarray(rows["text"].is_null())])
        )
        if len(np.unique(doc_ids[indices])) < len(indices):
            indices = np.array(
                sorted(
                    indices,
                    key=lambda i: hashlib.sha256(rows["text"][i].as_buffer()).digest(),
                )
            )
        doc_ids, first_indices = np.unique(doc_ids[indices], return_index=True)
        return cls(key[0].as_py(), doc_ids, rows["text"].take(indices[first_indices]))


def _addresses(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Encode each hash as its bucket id in the high 32 bits and its key within that bucket in the low 32 bits."""
    return ((hashes & np.uint64(0xFFFFFFFF)) * np.uint64(n_buckets) >> 32 << 32) | (
        hashes >> 32
    )


class KeyCounts:
    """Lookup of corpus-wide counts for one block's keys, built from that block's `Corpus.count_keys` rows.

    Two hashes occasionally collide on a key, in which case their counts are summed. Counts are therefore never
    underestimated, and every block sees the same count for the same hash.
    """

    def __init__(self, rows: pa.Table, shuffle: PackedShuffle):
        rows = rows.filter(rows["keys"].is_valid())
        addresses = shuffle.senders(rows).astype(np.uint64) << 32 | unpack_arrays(
            rows, "keys", np.uint32
        )
        order = np.argsort(addresses)
        self._addresses = np.append(addresses[order], np.uint64(2**64 - 1))
        self._counts = np.append(unpack_arrays(rows, "counts", np.int64)[order], 1)
        self._n_buckets = shuffle.n

    def of(self, hashes: np.ndarray) -> np.ndarray:
        addresses = _addresses(hashes, self._n_buckets)
        indices = np.searchsorted(self._addresses, addresses)
        return np.where(self._addresses[indices] == addresses, self._counts[indices], 1)


def _sum_key_counts(shuffle: PackedShuffle, bucket: int, rows: pa.Table) -> pa.Table:
    keys = unpack_arrays(rows, "keys", np.uint32)
    sorted_entries = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = sorted_entries.astype(np.uint32)
    offsets = run_offsets(sorted_entries >> 32)
    sums = np.add.reduceat(
        unpack_arrays(rows, "counts", np.uint32)[order], offsets[:-1], dtype=np.int64
    )
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.repeat(sums, np.diff(offsets))
    is_repeated = counts > 1
    return shuffle.pack(
        shuffle.senders(rows)[is_repeated],
        bucket,
        keys=keys[is_repeated],
        counts=counts[is_repeated],
    )


@dataclass(frozen=True)
class Corpus:
    """Documents partitioned into blocks.

    `members` has the columns doc_id, n_bytes and original_id, the lowest doc_id with the same text.
    """

    members: DataFrame
    rows: DataFrame
    post: PackedShuffle

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        config: PartitionConfig = PartitionConfig(),
        min_copy_bytes: int = 0,
    ) -> "Corpus":
        """Partition (doc_id, text) rows into blocks. Null text is treated as empty, and null doc_ids are dropped.

        Rows that share a doc_id are one document. If their texts differ, the one with the lowest SHA-256 is used.
        Texts shorter than `min_copy_bytes` are not deduplicated across documents.
        """
        texts = documents.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
        ).dropna()
        content = struct(
            text_digest(), octet_length("text").cast("bigint").alias("n_bytes")
        ).alias("content")
        digests = (
            texts.select("doc_id", content)
            .groupBy("doc_id")
            .agg(F.min("content").alias("content"))
        )
        digests = checkpoint(digests.select("doc_id", "content.*"))
        digest_groups = digests.where(col("n_bytes") >= min_copy_bytes).groupBy(
            "digest"
        )
        duplicates = digest_groups.agg(
            F.min("doc_id").alias("least"), count("*").alias("n")
        ).where("n > 1")
        members = salted_join(digests, duplicates, ["digest"], ["doc_id"], "left")
        members = checkpoint(
            members.selectExpr(
                "doc_id", "n_bytes", "coalesce(least, doc_id) AS original_id"
            )
        )

        total_bytes = members.selectExpr("coalesce(sum(n_bytes + 32), 0)").first()[0]
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(math.ceil(total_bytes / config.block_bytes), 2 * parallelism)
        rows = texts.union(
            members.where("doc_id <> original_id").selectExpr(
                "doc_id", "string(NULL) AS text"
            )
        )
        rows = rows.withColumn(
            "block", expr(f"int(pmod(xxhash64(doc_id), {n_blocks}))")
        )
        return cls(
            members,
            rows.repartition(min(n_blocks, _MAX_TASKS), "block"),
            PackedShuffle(n_blocks, config.fan_out),
        )

    def count_keys(self, hash_fn: Callable[[pa.ChunkedArray], np.ndarray]) -> DataFrame:
        """Count the uniform 64-bit hashes that `hash_fn` extracts from the texts. Returns rows for `KeyCounts`."""
        shuffle = self.post

        def count_block_keys(key: tuple, rows: pa.Table) -> pa.Table:
            block = Block.of(key, rows)
            addresses, counts = np.unique(
                _addresses(hash_fn(block.texts), shuffle.n), return_counts=True
            )
            keys = addresses.astype(np.uint32)
            counts = counts.astype(np.uint32)
            return shuffle.pack(addresses >> 32, block.number, keys=keys, counts=counts)

        def merge_counts(key: tuple, rows: pa.Table) -> pa.Table:
            return _sum_key_counts(shuffle, key[0].as_py(), rows)

        block_counts = shuffle.deliver(
            partial(self.rows.groupBy("block").applyInArrow, count_block_keys),
            "keys",
            "counts",
        )
        return shuffle.deliver(
            partial(block_counts.groupBy("target").applyInArrow, merge_counts),
            "keys",
            "counts",
        )

    def map_blocks(
        self,
        packed_df: DataFrame,
        block_fn: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `block_fn` to each block and the packed rows that target it. Texts are shuffled only once per query."""

        def process_block(
            key: tuple, rows: pa.Table, packed_rows: pa.Table
        ) -> pa.Table:
            return block_fn(Block.of(key, rows), packed_rows)

        return (
            self.rows.groupBy("block")
            .cogroup(packed_df.groupBy("target"))
            .applyInArrow(process_block, schema)
        )
