"""Column functions for document fingerprinting and span comparison, based on polynomial prefix hashes.

A fingerprint has the format `length:hash:prefixes:suffixes`. The 124-bit hash covers the whole text. The last two
fields hold short hashes of its prefixes and suffixes at fixed lengths, so binary search over two stored fingerprints
estimates their common prefix and suffix without rereading the texts. The hashes are not cryptographically secure.

Lengths and zero-based positions are in code points. Null text is treated as empty. Rows are processed independently
with no shuffle, so duplicate rows get identical results and other columns are ignored.
"""

from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from pitchframe.llm.prefix_hashes import WideHashes, common_extension
from pitchframe.llm.texts import (
    CHUNK_BYTES,
    Texts,
    batches,
    iter_chunks,
    lengths_to_offsets,
    offsets_to_segment_ids,
    well_formed,
)

# Four lengths per doubling, so at least 80% of any common prefix or suffix is detected.
PREFIX_LENGTHS = np.unique(
    [step << shift for shift in range(30) for step in range(1, 8)]
)

_PREFIX_HASH_DIGITS = 6


def fingerprint(text: Column | str) -> Column:
    """Compute the text's fingerprint. The result is deterministic across machines."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(_compute_fingerprints(chunk), pa.string())
                for chunk in iter_chunks(texts)
            ]
        )

    return arrow_udf(fingerprint_batch, "string")(well_formed(text))


def likeness(first: Column | str, second: Column | str) -> Column:
    """Estimate from two fingerprints the fraction of the longer text covered by their common prefix and suffix.

    Returns 1 only for identical texts, and null if either fingerprint is null.
    """

    def estimate_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array(
            [_estimate_similarity(a, b) if a and b else None for a, b in pairs],
            pa.float64(),
        )

    return arrow_udf(estimate_similarities, "double")(first, second)


def longest_common_extension(
    first: Column | str,
    second: Column | str,
    first_start: Column | int = 0,
    second_start: Column | int = 0,
) -> Column:
    """Return the match length of two texts from the given positions, or 0 if a position is null or out of bounds."""

    def compute_extensions(
        left: pa.Array, right: pa.Array, left_starts: pa.Array, right_starts: pa.Array
    ) -> pa.Array:
        chunks = _iter_pair_chunks((left, right), (left_starts, right_starts))
        lengths = [
            common_extension(hashes, a, b, max_length.clip(min=0))
            for _, hashes, a, b, max_length in chunks
        ]
        return pa.array(np.concatenate(lengths))

    return arrow_udf(compute_extensions, "bigint")(
        *map(well_formed, (first, second)),
        *_to_bigint_columns(first_start, second_start),
    )


def spans_equal(
    first: Column | str,
    first_start: Column | int,
    second: Column | str,
    second_start: Column | int,
    length: Column | int,
) -> Column:
    """Check whether two spans contain the same text.

    Returns false if a start or the length is null or negative, or if a span extends past the end of its text.
    """

    def compare_spans(
        left: pa.Array,
        right: pa.Array,
        left_starts: pa.Array,
        right_starts: pa.Array,
        lengths: pa.Array,
    ) -> pa.Array:
        results = []
        for rows, hashes, a, b, max_length in _iter_pair_chunks(
            (left, right), (left_starts, right_starts)
        ):
            span_length = np.asarray(lengths[rows])
            in_bounds = (span_length >= 0) & (span_length <= max_length)
            results.append(
                in_bounds
                & (
                    hashes.span(a, a + span_length * in_bounds)
                    == hashes.span(b, b + span_length * in_bounds)
                )
            )
        return pa.array(np.concatenate(results))

    span_columns = _to_bigint_columns(first_start, second_start, length)
    return arrow_udf(compare_spans, "boolean")(
        *map(well_formed, (first, second)), *span_columns
    )


def _to_bigint_columns(*values: Column | int) -> list[Column]:
    return [coalesce(lit(value), lit(-1)).cast("bigint") for value in values]


def _decode_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and each text's offset into them."""
    code_points = np.frombuffer(
        Texts.of(texts).data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(np.asarray(pc.utf8_length(texts)))


def _iter_pair_chunks(
    texts: tuple[pa.Array, pa.Array], starts: tuple[pa.Array, pa.Array]
):
    """Yield the row slice, prefix hashes, both start positions and maximum span length for each chunk of pairs.

    Positions index into the prefix hashes. The maximum length is -1 if either start is out of bounds.
    """
    for first, last in batches(
        sum(Texts.of(side).offsets for side in texts), CHUNK_BYTES
    ):
        rows = slice(first, last)
        code_points, offsets = _decode_code_points(
            pa.concat_arrays([side[rows] for side in texts])
        )
        start = np.concatenate([side[rows] for side in starts])
        length = np.diff(offsets)
        in_bounds = (start >= 0) & (start <= length)
        a, b = np.split(offsets[:-1] + start * in_bounds, 2)
        yield rows, WideHashes(code_points), a, b, np.minimum(
            *np.split(np.where(in_bounds, length - start, -1), 2)
        )


def _compute_fingerprints(texts: pa.Array) -> list[str]:
    code_points, offsets = _decode_code_points(texts)
    start = offsets[:-1]
    end = offsets[1:]
    hashes = WideHashes(code_points)
    prefix_offsets = lengths_to_offsets(
        np.searchsorted(PREFIX_LENGTHS, end - start, "right")
    )
    text_idx = offsets_to_segment_ids(prefix_offsets)
    span_lengths = PREFIX_LENGTHS[np.arange(len(text_idx)) - prefix_offsets[text_idx]]

    def to_hex(values: np.ndarray) -> str:
        return (
            values.astype("<u4")
            .view(np.uint8)
            .reshape(-1, 4)[:, : _PREFIX_HASH_DIGITS // 2]
            .tobytes()
            .hex()
        )

    prefix_hashes = to_hex(
        hashes.low.span(start[text_idx], start[text_idx] + span_lengths)
    )
    suffix_hashes = to_hex(hashes.low.span(end[text_idx] - span_lengths, end[text_idx]))
    fields = (
        end - start,
        hashes.span(start, end),
        WideHashes(code_points, 2).span(start, end),
    )
    hex_offsets = (prefix_offsets * _PREFIX_HASH_DIGITS).tolist()
    return [
        f"{length}:{high:016x}{low:016x}:{prefix_hashes[first:last]}:{suffix_hashes[first:last]}"
        for length, high, low, first, last in zip(
            *(field.tolist() for field in fields), hex_offsets, hex_offsets[1:]
        )
    ]


def _estimate_similarity(first: str, second: str) -> float:
    if first == second:
        return 1.0
    (a_length, _, *a_hashes), (b_length, _, *b_hashes) = first.split(":"), second.split(
        ":"
    )
    shorter, longer = sorted([int(a_length), int(b_length)])
    return (
        min(sum(map(_matching_prefix_length, a_hashes, b_hashes)), shorter, longer - 1)
        / longer
    )


def _matching_prefix_length(first: str, second: str) -> int:
    def hashes_differ(start: int) -> bool:
        return (
            first[start : start + _PREFIX_HASH_DIGITS]
            != second[start : start + _PREFIX_HASH_DIGITS]
        )

    match_count = bisect_left(
        range(0, min(len(first), len(second)), _PREFIX_HASH_DIGITS),
        True,
        key=hashes_differ,
    )
    return int(PREFIX_LENGTHS[match_count - 1]) if match_count else 0
