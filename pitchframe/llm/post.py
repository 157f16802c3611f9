"""Shuffle packed arrays between numbered tasks, for entries too small and numerous to store one per Spark row."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchframe.llm.texts import Texts, run_offsets

# Approximate limit on packed rows per sender. Prevents tiny rows when the number of targets is large.
FAN_OUT = 8192


def unpack_arrays(rows: pa.Table, column: str, dtype: np.dtype) -> np.ndarray:
    """Concatenate the packed arrays in `column` into a single array of `dtype`."""
    return Texts.of(rows[column]).data.view(dtype)


def _rows(
    targets: np.ndarray,
    sender: int,
    members: np.ndarray,
    columns: dict[str, np.ndarray],
) -> pa.Table:
    """Build one row per run of equal `targets`, serializing the matching slice of each array as bytes."""
    offsets = run_offsets(targets)
    packed_columns = {
        name: Texts(
            np.ascontiguousarray(values).view(np.uint8), offsets * values.itemsize
        ).to_arrow()
        for name, values in ({"members": members.astype(np.uint16)} | columns).items()
    }
    routing = {
        "target": targets[offsets[:-1]].astype(np.int32),
        "sender": np.full(len(offsets) - 1, sender, np.int32),
    }
    return pa.table(routing | packed_columns)


@dataclass(frozen=True)
class PackedShuffle:
    """Shuffles entries between `n` senders and `n` receivers, using one packed row per sender-receiver pair.

    When `n` exceeds `fan_out`, those rows would be nearly empty, so the shuffle runs in two stages. Task IDs are split
    into groups of size `district` (about sqrt(n)), and one relay task per pair of groups repacks the rows. Both modes
    deliver the same entries.
    """

    n: int
    fan_out: int = FAN_OUT

    @property
    def district(self) -> int:
        return 1 if self.n <= self.fan_out else math.isqrt(self.n - 1) + 1

    def pack(self, targets: np.ndarray, sender: int, **columns: np.ndarray) -> pa.Table:
        """Pack rows that route element i of each column to targets[i].

        Entries with nearby target IDs should be contiguous so that they can share a row.
        """
        return _rows(targets // self.district, sender, targets % self.district, columns)

    def deliver(self, send: Callable[[str], DataFrame], *columns: str) -> DataFrame:
        """Call `send(schema)` to pack the named columns, and return rows that are each keyed by a single `target`."""
        schema = ", ".join(
            [
                "target int",
                "sender int",
                *(f"{name} binary" for name in ("members", *columns)),
            ]
        )
        packed_df = send(schema)
        if self.district == 1:
            return packed_df
        relays = packed_df.withColumn(
            "origin", expr(f"sender DIV {self.district}")
        ).groupBy("target", "origin")
        return relays.applyInArrow(lambda rows: self._relayed(rows, columns), schema)

    def senders(self, rows: pa.Table) -> np.ndarray:
        """Return the sender ID of each entry in the shuffled rows."""
        members = Texts.of(rows["members"])
        sender_groups = np.repeat(
            np.asarray(rows["sender"]), np.diff(members.offsets) // 2
        )
        return sender_groups * self.district + members.data.view(np.uint16)

    def _relayed(self, rows: pa.Table, columns: tuple[str, ...]) -> pa.Table:
        """Repack the rows for one pair of groups by final target.

        `members` holds a within-group index for each entry: its target's on input, and its sender's on output.
        """
        dst_group = rows["target"][0].as_py()
        src_group = rows["origin"][0].as_py()
        members = Texts.of(rows["members"])
        targets = members.data.view(np.uint16)
        senders = np.repeat(
            np.asarray(rows["sender"]) % self.district, np.diff(members.offsets) // 2
        )
        order = np.argsort(targets, kind="stable")
        buffers = {name: Texts.of(rows[name]).data for name in columns}
        entries = {
            name: data.view(f"V{len(data) // len(order)}")[order]
            for name, data in buffers.items()
        }
        return _rows(
            targets[order] + np.int64(dst_group * self.district),
            src_group,
            senders[order],
            entries,
        )
