"""Exact substring deduplication across documents, using a sparse suffix array.

A window is a substring of `min_bytes` bytes. Its anchor (minimizer) is the shorter substring within it that has the
smallest hash, so identical windows have identical anchors at the same offsets. The job has three stages:

1. Count anchors across the corpus. A window can only be a duplicate if its anchor is.
2. Partition the suffixes that start at repeated anchors by anchor and sort them. Do the same for the reversed prefixes
   that end there. Two windows match if their common prefixes are long enough in both sort orders, which is determined
   by comparing adjacent entries.
3. Remove from each document the windows that also occur in a document with a smaller doc_id.

Suffixes are truncated to the window length and deduplicated per block before the shuffle. Around a hot anchor, every
position emits a suffix partitioned by its full window, so that common phrases do not cause partition skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from pitchframe.llm.blocks import Block, Corpus, KeyCounts, PartitionConfig
from pitchframe.llm.post import PackedShuffle, unpack_arrays
from pitchframe.llm.prefix_hashes import WideHashes
from pitchframe.llm.suffix_sort import sort_suffixes
from pitchframe.llm.texts import (
    Texts,
    batches,
    iter_chunks,
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    run_offsets,
    splitmix64,
)

MIN_BYTES = 50

# Anchors that occur more often than this are hot keys. The threshold affects load balancing, not results.
HOT_KEY_THRESHOLD = 8192

_SUFFIX_BATCH_SIZE = 16_384
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    config: PartitionConfig = PartitionConfig(),
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs in a document with a smaller doc_id.

    Returns one row per document: doc_id, n_bytes, the maximal `removed` spans as byte offsets (start, end), and the
    `kept` bytes. `kept` is binary because a span boundary can split a multibyte character. Matches are computed on the
    original input and never cross document boundaries. Repeats within a single document are preserved.

    Null text is treated as empty, and text shorter than `min_bytes` is kept even if it is a duplicate. Rows with a
    null doc_id are dropped, rows with the same doc_id are treated as one document, and columns other than doc_id and
    text are ignored. Empty input produces an empty result.
    """
    if not 2 <= min_bytes < 2**15:
        raise ValueError("min_bytes must lie between 2 and 32767.")
    corpus = Corpus.of(documents, config, min_copy_bytes=min_bytes)
    shuffle = corpus.post
    stages = _SpanRemovalStages(min_bytes, hot_key_threshold, corpus.post)
    counts = corpus.count_keys(stages.anchor_hashes)
    suffixes = shuffle.deliver(
        partial(corpus.map_blocks, counts, stages.send_suffixes),
        "suffixes",
        "doc_ids",
        "numbers",
    )
    find_repeats = partial(
        suffixes.groupBy("target").applyInArrow,
        lambda key, rows: stages.find_repeats(key[0].as_py(), rows),
    )
    repeats = shuffle.deliver(find_repeats, "numbers", "back", "ahead")
    originals = corpus.map_blocks(
        counts.unionByName(repeats, allowMissingColumns=True),
        stages.cut,
        _RESULT_SCHEMA,
    )

    # Exact duplicates of earlier documents are excluded from blocks, so mark their entire text as removed here.
    full_span_expr = "array(struct(0L AS start, n_bytes AS end)) AS removed"
    duplicates = corpus.members.where("doc_id <> original_id").selectExpr(
        "doc_id", "n_bytes", full_span_expr, "binary('') AS kept"
    )
    return originals.unionByName(duplicates)


def _sliding_extremum(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of each sliding window of `width` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


class _SuffixOccurrences(NamedTuple):
    """A block's distinct `suffixes` and their occurrences.

    `first_text` is the index of the first text containing each suffix. Each occurrence has a byte offset (`place`),
    a text index (`text`) and an index into `suffixes` (`number`).
    """

    suffixes: np.ndarray
    first_text: np.ndarray
    place: np.ndarray
    text: np.ndarray
    number: np.ndarray


@dataclass(frozen=True)
class _SpanRemovalStages:
    """Executor-side stages of the span removal job, in execution order."""

    window: int
    crowd: int
    post: PackedShuffle

    @property
    def slack(self) -> int:
        """Maximum offset of an anchor from the start of its window."""
        return max(1, self.window * 15 // 32)

    @property
    def record(self) -> np.dtype:
        """Structured dtype for a suffix: its sort group, its leading bytes, and the preceding bytes in reverse."""
        context_fields = [
            ("after", "u1", (self.window,)),
            ("before", "u1", (self.slack,)),
        ]
        return np.dtype(
            [("group", "u8"), *context_fields, ("n_after", "i2"), ("n_before", "i2")]
        )

    def anchor_hashes(self, texts: pa.ChunkedArray) -> np.ndarray:
        chunks = map(Texts.of, iter_chunks(texts))
        return np.concatenate(
            [self._anchors(chunk, WideHashes(chunk.data))[1] for chunk in chunks]
        )

    def send_suffixes(self, block: Block, shuffled_rows: pa.Table) -> pa.Table:
        occurrences = self._starts(block, shuffled_rows)
        bucket = occurrences.suffixes["group"] % np.uint64(self.post.n)
        order = np.argsort(bucket, kind="stable").astype(np.uint32)
        suffixes = occurrences.suffixes[order]
        doc_ids = block.doc_ids[occurrences.first_text[order]]
        return self.post.pack(
            bucket[order],
            block.number,
            suffixes=suffixes,
            doc_ids=doc_ids,
            numbers=order,
        )

    def find_repeats(self, bucket: int, rows: pa.Table) -> pa.Table:
        """Match suffixes against earlier documents and pack the match lengths (`back`, `ahead`) by source block."""
        suffixes = unpack_arrays(rows, "suffixes", self.record)
        doc_ids = unpack_arrays(rows, "doc_ids", np.int64)
        order = np.argsort(suffixes["group"])
        group_offsets = run_offsets(suffixes["group"][order])
        back, ahead = np.zeros((2, len(suffixes)), np.int16)
        for first, last in batches(group_offsets, _SUFFIX_BATCH_SIZE):
            batch = order[group_offsets[first] : group_offsets[last]]
            batch_offsets = group_offsets[first : last + 1] - group_offsets[first]
            back[batch], ahead[batch] = self._repeated_reach(
                suffixes[batch], doc_ids[batch], batch_offsets
            )
        matched = ahead > 0
        block_ids = self.post.senders(rows)
        suffix_ids = unpack_arrays(rows, "numbers", np.uint32)
        return self.post.pack(
            block_ids[matched],
            bucket,
            numbers=suffix_ids[matched],
            back=back[matched],
            ahead=ahead[matched],
        )

    def cut(self, block: Block, shuffled_rows: pa.Table) -> pa.Table:
        occurrences = self._starts(block, shuffled_rows)
        texts = Texts.of(block.texts)
        match_lengths = np.zeros((2, len(occurrences.suffixes)), np.int16)
        match_lengths[:, unpack_arrays(shuffled_rows, "numbers", np.uint32)] = (
            unpack_arrays(shuffled_rows, "back", np.int16),
            unpack_arrays(shuffled_rows, "ahead", np.int16),
        )
        full_lengths = np.array(
            [occurrences.suffixes["n_before"], occurrences.suffixes["n_after"]]
        )
        is_first = occurrences.text == occurrences.first_text[occurrences.number]
        back, ahead = np.where(
            is_first,
            match_lengths[:, occurrences.number],
            full_lengths[:, occurrences.number],
        )

        # Double the offsets so that adjacent spans merge, and add the text index to prevent merging across texts.
        matched = ahead >= self.window - back
        positions = (occurrences.place + occurrences.text)[matched]
        start, end = (
            bound // 2
            for bound in merge_spans(
                2 * (positions - back[matched]), 2 * (positions + ahead[matched]) + 1
            )
        )
        text_starts = texts.offsets + np.arange(len(texts.offsets))
        text_idx = np.searchsorted(text_starts, start, "right") - 1
        span_offsets = np.searchsorted(start, text_starts)
        removed = pa.StructArray.from_arrays(
            [start - text_starts[text_idx], end - text_starts[text_idx]],
            ["start", "end"],
        )

        bounds = np.concatenate(
            [
                [0],
                np.column_stack([start - text_idx, end - text_idx]).ravel(),
                [len(texts.data)],
            ]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        deduplicated = Texts(
            texts.data[keep_mask],
            texts.offsets - lengths_to_offsets(end - start)[span_offsets],
        )
        columns = [
            block.doc_ids,
            np.diff(texts.offsets),
            to_list_array(span_offsets, removed),
            deduplicated.to_arrow(),
        ]
        return pa.table(columns, ["doc_id", "n_bytes", "removed", "kept"])

    def _anchors(
        self, texts: Texts, hashes: WideHashes
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of all window anchors, including ties."""
        anchor_length = self.window - self.slack
        candidate_hashes = hashes.low.windows(anchor_length).astype(np.int32)
        minima = _sliding_extremum(np.minimum, candidate_hashes, self.slack + 1)
        cross_text_starts = (
            texts.offsets[1:, None] - np.arange(1, self.window)
        ).ravel()
        minima[
            cross_text_starts[
                (cross_text_starts >= 0) & (cross_text_starts < len(minima))
            ]
        ] = -1
        max_of_minima = _sliding_extremum(
            np.maximum, np.pad(minima, self.slack, constant_values=-1), self.slack + 1
        )
        positions = np.flatnonzero(
            max_of_minima[: len(candidate_hashes)] == candidate_hashes
        )
        return positions, splitmix64(hashes.span(positions, positions + anchor_length))

    def _chunk_suffixes(
        self, texts: Texts, counts: KeyCounts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (positions, records) for suffixes that may start a duplicate span."""
        hashes = WideHashes(texts.data)
        anchor_positions, anchor_hashes = self._anchors(texts, hashes)
        anchor_counts = counts.of(anchor_hashes)
        is_sparse_repeat = (anchor_counts > 1) & (anchor_counts <= self.crowd)
        is_hot_anchor = np.zeros(len(texts.data) + self.slack, bool)
        is_hot_anchor[anchor_positions[anchor_counts > self.crowd]] = True
        dense_starts = np.flatnonzero(
            _sliding_extremum(np.maximum, is_hot_anchor, self.slack + 1)
        )
        dense_starts = dense_starts[
            dense_starts + self.window
            <= texts.offsets[np.searchsorted(texts.offsets, dense_starts, "right")]
        ]

        contexts = sliding_window_view(
            np.pad(texts.data, (self.slack, self.window)), self.slack + self.window
        )
        for candidates, is_dense in (anchor_positions[is_sparse_repeat], False), (
            dense_starts,
            True,
        ):
            for positions in np.array_split(
                candidates, len(candidates) // _SUFFIX_BATCH_SIZE + 1
            ):
                text_idx = np.searchsorted(texts.offsets, positions, "right") - 1
                context = contexts[positions]
                slack = 0 if is_dense else self.slack
                records = np.zeros(len(positions), self.record)
                records["group"] = splitmix64(
                    hashes.span(positions, positions + self.window - slack)
                )
                records["n_after"] = np.minimum(
                    texts.offsets[text_idx + 1] - positions, self.window
                )
                records["n_before"] = np.minimum(
                    positions - texts.offsets[text_idx], slack
                )
                for side, rows in ("after", context[:, self.slack :]), (
                    "before",
                    context[:, self.slack - 1 :: -1],
                ):
                    records[side] = rows * (
                        np.arange(rows.shape[1], dtype=np.int16)
                        < records[f"n_{side}"][:, None]
                    )
                yield positions, records

    def _starts(self, block: Block, shuffled_rows: pa.Table) -> _SuffixOccurrences:
        counts = KeyCounts(shuffled_rows, self.post)
        position_batches = []
        encoded_batches = []
        chunk_offset = 0
        binary_type = pa.binary(self.record.itemsize)
        for texts in map(Texts.of, iter_chunks(block.texts)):
            for positions, records in self._chunk_suffixes(texts, counts):
                position_batches.append(positions + chunk_offset)
                buffers = [None, pa.py_buffer(records.view(np.uint8))]
                encoded_batches.append(
                    pa.Array.from_buffers(
                        binary_type, len(records), buffers
                    ).dictionary_encode()
                )
            chunk_offset += len(texts.data)
        encoded = pa.concat_arrays(encoded_batches)
        positions = np.concatenate(position_batches)
        suffixes = Texts.of(encoded.dictionary).data.view(self.record)
        suffix_ids = np.asarray(encoded.indices)
        text_idx = (
            np.searchsorted(Texts.of(block.texts).offsets, positions, "right") - 1
        ).astype(np.int32)
        first_text_idx = np.full(len(suffixes), len(block.doc_ids), np.int32)
        np.minimum.at(first_text_idx, suffix_ids, text_idx)
        return _SuffixOccurrences(
            suffixes, first_text_idx, positions, text_idx, suffix_ids
        )

    def _repeated_reach(
        self, suffixes: np.ndarray, doc_ids: np.ndarray, group_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the backward and forward match lengths around each suffix, or 0 where nothing matches.

        A window matches if it also occurs in a document with a smaller doc_id.
        """
        forward_index = sort_suffixes(
            suffixes["after"], suffixes["n_after"], group_offsets
        )
        backward_index = sort_suffixes(
            suffixes["before"], suffixes["n_before"], group_offsets
        )

        def assign_prefix_ids(
            order: np.ndarray, lcp: np.ndarray, prefix_length: int
        ) -> np.ndarray:
            prefix_ids = np.empty(len(order), np.int64)
            prefix_ids[order] = np.cumsum(lcp < prefix_length)
            return prefix_ids

        match_lengths = np.zeros((2, len(suffixes)), np.int16)
        for back in range(self.slack + 1):
            window_keys = assign_prefix_ids(
                *forward_index, self.window - back
            ) << 32 | assign_prefix_ids(*backward_index, back)
            order = np.argsort(window_keys)
            offsets = run_offsets(window_keys[order])
            ids = doc_ids[order]
            repeats = order[
                ids
                > np.repeat(np.minimum.reduceat(ids, offsets[:-1]), np.diff(offsets))
            ]
            match_lengths[0, repeats] = back
            match_lengths[1, repeats] = np.maximum(
                match_lengths[1, repeats], self.window - back
            )
        return match_lengths
