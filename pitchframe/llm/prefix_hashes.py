"""Polynomial prefix hashes for constant-time hashing of any span after a single pass over the sequence."""

import random
from functools import lru_cache

import numpy as np

PRIME = 2**31 - 1

# Hash long sequences in chunks of this many symbols to keep memory usage at eight bytes per symbol.
_CHUNK_SIZE = 1 << 19


def _mod_prime(values: np.ndarray) -> np.ndarray:
    """Reduce `values` modulo `PRIME` in place. In NumPy, division by a constant is much faster than `%`."""
    values -= values // PRIME * PRIME
    return values


@lru_cache(maxsize=16)
def _build_power_table(base: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < _CHUNK_SIZE:
        powers = np.concatenate(
            [powers, _mod_prime(powers * pow(base, len(powers), PRIME))]
        )
    return powers.astype(np.int32)


def _powers(base: int, start: int, count: int) -> np.ndarray:
    """Return `count` powers of `base` modulo `PRIME`, beginning at exponent `start` and limited to one chunk."""
    powers = _build_power_table(base)[:count]
    return _mod_prime(powers * np.int64(pow(base, start, PRIME))) if start else powers


class PrefixHashes:
    """Modular prefix hashes of `symbols`. Each `seed` selects its own base, giving an independent 31-bit hash.

    All methods are vectorized over positions.
    """

    def __init__(self, symbols: np.ndarray, seed: int = 0):
        base = 2**21 + int(random.Random(seed).random() * 2**30)
        self._sums, self._shifts = np.zeros((2, len(symbols) + 1), np.int32)
        for start in range(0, len(symbols), _CHUNK_SIZE):
            terms = symbols[start : start + _CHUNK_SIZE].astype(np.int64) + 1
            terms *= _powers(base, start, len(terms))
            terms[0] += self._sums[start]
            self._sums[start + 1 : start + 1 + len(terms)] = _mod_prime(
                np.cumsum(_mod_prime(terms), out=terms)
            )
            self._shifts[start : start + len(terms)] = _powers(
                pow(base, -1, PRIME), start, len(terms)
            )

    def span(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Return the position-independent hash of symbols[start:end]."""
        return _mod_prime(
            np.multiply(
                self._sums[end] - self._sums[start], self._shifts[start], dtype=np.int64
            )
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of `length` symbols."""
        count = max(len(self._sums) - length, 0)
        return self.span(slice(0, count), slice(length, length + count))


class WideHashes:
    """Combines two prefix hashes into a 62-bit hash, for spans that are not later verified by direct comparison."""

    def __init__(self, symbols: np.ndarray, first_seed: int = 0):
        self.low = PrefixHashes(symbols, first_seed)
        self.high = PrefixHashes(symbols, first_seed + 1)

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self.high.span(start, end) << 31 | self.low.span(start, end)


def common_extension(
    hashes: PrefixHashes | WideHashes,
    left: np.ndarray,
    right: np.ndarray,
    limit: np.ndarray,
) -> np.ndarray:
    """Binary search for the longest common prefix (LCP) length at positions `left` and `right`, up to `limit`."""
    lcp = np.zeros(len(left), np.int64)
    for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
        candidate = np.minimum(lcp + (1 << bit), limit)
        lcp = np.where(
            hashes.span(left, left + candidate)
            == hashes.span(right, right + candidate),
            candidate,
            lcp,
        )
    return lcp
