"""Bloom filter cascade for exact membership tests over a known universe of keys, as a native Spark expression.

The first level contains the member keys. The second contains the first level's false positives from the universe,
the third contains the member keys that are false positives of the second, and so on until a level has no false
positives. See Larisch et al., "CRLite" (2017). The cascade uses a few bytes per member key, regardless of key length.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    conv,
    expr,
    forall,
    lit,
    pmod,
    sequence,
    shiftright,
    substring,
    when,
    xxhash64,
)

from pitchframe.workspace import checkpoint

# Each level after the first has a false positive rate of 1 in 2 ** _LATER_LEVEL_HASH_COUNT.
_LATER_LEVEL_HASH_COUNT = 3


def _bit_index(key: Column, depth: int, hash_index: Column, n_bits: int) -> Column:
    return pmod(xxhash64(lit(depth), hash_index, key), lit(n_bits))


class Level(NamedTuple):
    """One Bloom filter in the cascade. Its depth seeds its hash functions."""

    depth: int
    n_hashes: int
    bits: bytes

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int, depth: int, n_hashes: int) -> "Level":
        """Build a filter of `keys` with a 50% fill ratio. Executors aggregate the bits; only the filter is collected."""
        bits = bytearray(8 * math.ceil(n_keys * n_hashes / math.log(2) / 64))
        exploded_df = keys.selectExpr(
            "key", f"explode(sequence(1, {n_hashes})) AS number"
        )
        bit_indices = exploded_df.select(
            _bit_index(col("key"), depth, col("number"), 8 * len(bits)).alias("place")
        )
        words = bit_indices.groupBy(expr("place DIV 64")).agg(
            expr("bit_or(shiftleft(1L, int(place % 64)))")
        )
        for word_index, word in words.collect():
            bits[8 * word_index : 8 * word_index + 8] = word.to_bytes(
                8, "little", signed=True
            )
        return cls(depth, n_hashes, bytes(bits))

    def passes(self, key: Column) -> Column:
        def is_bit_set(hash_index: Column) -> Column:
            bit_index = _bit_index(key, self.depth, hash_index, 8 * len(self.bits))
            byte = substring(
                lit(self.bits), shiftright(bit_index, 3).cast("int") + 1, 1
            )
            return (
                bit_get(
                    conv(F.hex(byte), 16, 10).cast("int"), (bit_index % 8).cast("int")
                )
                == 1
            )

        return forall(sequence(lit(1), lit(self.n_hashes)), is_bit_set)


class BloomCascade(NamedTuple):
    levels: tuple[Level, ...]

    @classmethod
    def of(cls, members: DataFrame, universe: DataFrame) -> "BloomCascade":
        """Build a cascade that distinguishes `members` from all other keys in `universe`. Both have one column, `key`.

        The first level is sized to yield about as many false positives as there are members. The universe is therefore
        only scanned, and all later work is proportional to the size of `members`, which the caller must bound.
        A null key is never a member.
        """
        level_keys = members = checkpoint(members.dropna().distinct())
        probe_keys, levels = universe, []
        while n_keys := level_keys.count():
            n_hashes = (
                _LATER_LEVEL_HASH_COUNT
                if levels
                else max((universe.count() // n_keys).bit_length(), 1)
            )
            levels.append(Level.of(level_keys, n_keys, len(levels), n_hashes))
            false_positives = probe_keys.where(levels[-1].passes(col("key")))
            if len(levels) == 1:
                false_positives = checkpoint(false_positives.distinct()).join(
                    members, "key", "left_anti"
                )
            level_keys, probe_keys = checkpoint(false_positives), level_keys
        return cls(tuple(levels))

    def holds(self, key: Column) -> Column:
        """Return whether a key from the universe is a member. The first level to reject it determines the result."""
        is_member = lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            is_member = when(level.passes(key), is_member).otherwise(
                level.depth % 2 == 1
            )
        return is_member
