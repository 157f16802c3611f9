"""Merge sort for suffixes, with logarithmic-time comparisons.

Each comparison finds the longest common prefix (LCP) by binary search over prefix hashes, then compares the next byte.
Because hashes can collide, the result is verified byte by byte and the sort is retried with a new base on failure.
"""

from itertools import count

import numpy as np

from pitchframe.llm.prefix_hashes import PrefixHashes, common_extension
from pitchframe.llm.texts import offsets_to_segment_ids


class _Suffixes:
    def __init__(self, rows: np.ndarray, lengths: np.ndarray, seed: int):
        self._rows = rows
        self._lengths = lengths
        self._width = rows.shape[1]
        self._hashes = PrefixHashes(rows.ravel(), seed)

    def hashed_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return common_extension(
            self._hashes, a * self._width, b * self._width, self._shorter(a, b)
        )

    def true_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        differs = self._rows[a] != self._rows[b]
        return np.minimum(
            np.where(differs.any(axis=1), differs.argmax(axis=1), self._width),
            self._shorter(a, b),
        )

    def in_order(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return whether suffix a <= suffix b lexicographically, given their LCP length."""
        position = np.minimum(lcp, self._width - 1)
        has_smaller_byte = (lcp < self._lengths[b]) & (
            self._rows[a, position] < self._rows[b, position]
        )
        return (lcp == self._lengths[a]) | has_smaller_byte

    def _shorter(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.minimum(self._lengths[a], self._lengths[b])


def sort_suffixes(
    rows: np.ndarray, lengths: np.ndarray, group_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array for the suffixes rows[i, :lengths[i]].

    `group_offsets` delimits groups of consecutive rows that are sorted independently. Each group's first LCP is 0.
    """
    rows = np.ascontiguousarray(rows)
    lengths = lengths.astype(np.int64)
    group_ids = offsets_to_segment_ids(group_offsets)
    successors = np.flatnonzero(group_ids[1:] == group_ids[:-1]) + 1
    lcp = np.zeros(len(rows), np.int64)
    for seed in count():
        suffixes = _Suffixes(rows, lengths, seed)
        order = _mergesort(suffixes, group_offsets[group_ids])
        previous = order[successors - 1]
        current = order[successors]
        lcp[successors] = suffixes.true_extension(previous, current)
        if suffixes.in_order(previous, current, lcp[successors]).all():
            return order, lcp


def _mergesort(suffixes: _Suffixes, group_start: np.ndarray) -> np.ndarray:
    """Run a bottom-up merge sort, vectorized over all merges at each level.

    For each entry in a right run, binary search finds its insertion point in the left run.
    """
    order = np.arange(len(group_start))
    rank = order - group_start
    for level in range(int(rank.max(initial=0)).bit_length()):
        run_length = 1 << level
        in_right_run = (rank & run_length) > 0
        right_indices = np.flatnonzero(in_right_run)
        offset_in_run = rank[right_indices] % run_length
        low = right_indices - offset_in_run - run_length
        high = low + run_length
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            left = order[middle]
            right = order[right_indices[active]]
            is_ordered = suffixes.in_order(
                left, right, suffixes.hashed_extension(left, right)
            )
            low[active[is_ordered]], high[active[~is_ordered]] = (
                middle[is_ordered] + 1,
                middle[~is_ordered],
            )
        # The running maximum keeps `order` a valid permutation after a hash collision, and is otherwise a no-op.
        from_right = np.zeros(len(order), bool)
        from_right[np.maximum.accumulate(low) + offset_in_run] = True
        merged = np.empty_like(order)
        merged[from_right], merged[~from_right] = (
            order[in_right_run],
            order[~in_right_run],
        )
        order = merged
    return order
