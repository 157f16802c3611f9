"""Vectorised word and word n-gram hashing over a batch of texts stored in a single NumPy byte buffer."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from pitchframe.llm.prefix_hashes import WideHashes

# Tasks process texts in chunks of about this size to bound memory usage and fit in the CPU cache.
CHUNK_BYTES = 1 << 18

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_WHITE_SPACE = np.array([byte not in WHITE_SPACE for byte in range(256)])
LETTER_OR_DIGIT = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])


def well_formed(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences in the text and convert null to an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit values."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def batches(offsets: np.ndarray, batch_size: int) -> Iterator[tuple[int, int]]:
    """Group whole segments into index ranges of about `batch_size` elements. Empty input still yields one range."""
    bounds = run_offsets(offsets[:-1] // batch_size).tolist()
    return zip(bounds, bounds[1:] or [0])


def merge_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans and return them in sorted order. Adjacent spans are not merged."""
    start, end = np.sort(start), np.sort(end)
    is_boundary = np.ones(len(start) + 1, bool)
    is_boundary[1:-1] = start[1:] >= end[:-1]
    return start[is_boundary[:-1]], end[is_boundary[1:]]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class Texts(NamedTuple):
    """A batch of texts in one byte buffer, where text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow string or binary column, treating nulls as empty."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if len(array) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(np.ascontiguousarray(self.data)),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def word_spans(self, word_byte_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each maximal run of bytes set in `word_byte_mask`, within each text."""
        in_word = word_byte_mask.take(self.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        return (
            np.flatnonzero(in_word & ~continues_word[:-1]),
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        )

    def split(self) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split on whitespace and return the dictionary-encoded words and their start offsets."""
        start, end = self.word_spans(NOT_WHITE_SPACE)
        words = Texts(
            self.data[NOT_WHITE_SPACE.take(self.data)], lengths_to_offsets(end - start)
        )
        return words.to_arrow().dictionary_encode(), start


def iter_chunks(
    column: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES
) -> Iterator[pa.Array | pa.ChunkedArray]:
    """Yield consecutive slices of a text column, about `size` bytes each, without splitting any text."""
    lengths = np.asarray(pc.binary_length(column).fill_null(0))
    return (
        column[start:end] for start, end in batches(lengths_to_offsets(lengths), size)
    )


class Hashes(NamedTuple):
    """Per-text lists of 64-bit hashes, where the list for text i is values[offsets[i]:offsets[i + 1]]."""

    values: np.ndarray
    offsets: np.ndarray

    def where(self, mask: np.ndarray) -> "Hashes":
        return Hashes(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def as_sets(self) -> "Hashes":
        """Sort and deduplicate each text's hashes."""
        values = self.values.copy()
        bounds = self.offsets.tolist()
        for start, end in zip(bounds, bounds[1:]):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return Hashes(values, self.offsets).where(is_first[:-1])

    def to_arrow(self) -> pa.ListArray:
        return to_list_array(self.offsets, self.values.view(np.int64))


def hash_words(texts: Texts, word_byte_mask: np.ndarray) -> Hashes:
    """Hash the words of each text, preserving order."""
    start, end = texts.word_spans(word_byte_mask)
    return Hashes(
        splitmix64(WideHashes(texts.data).span(start, end) + 1),
        np.searchsorted(start, texts.offsets),
    )


def hash_ngrams(words: Hashes, n: int) -> Hashes:
    """Hash each text's word n-grams in order. A text under `n` words yields one n-gram, or none if it has no words."""
    text_ids = offsets_to_segment_ids(words.offsets)
    positions = np.arange(len(text_ids))
    padded_positions = positions + text_ids * np.int64(n - 1)
    n_windows = len(text_ids) + len(words.offsets) * (n - 1)
    padded = np.zeros(n_windows + n, np.uint64)
    padded[padded_positions] = words.values
    window_hashes = np.zeros(n_windows, np.uint64)
    for shift in range(n):
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes += padded[shift : shift + n_windows]
    last_start = np.maximum(words.offsets[1:] - n, words.offsets[:-1])
    return Hashes(splitmix64(window_hashes[padded_positions]), words.offsets).where(
        positions <= last_start[text_ids]
    )
