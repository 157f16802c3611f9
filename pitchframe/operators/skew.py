"""Window and join helpers that mitigate data skew by distributing hot keys across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, lit, pmod, row_number

SALTS = 16


def with_bounded_window_columns(
    df: DataFrame,
    partition_keys: Sequence[str],
    order_cols: Sequence[Column | str],
    block_id: Column,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that read at most `before` preceding and `after` following rows within each key.

    Equivalent to a window partitioned by key, but avoids sending all of a key's rows to one task. `block_id`
    splits each key into contiguous blocks and must be non-decreasing when sorted by `order_cols`. Rows whose
    frame fits within their block are computed there. A second window, over only the few rows near block
    boundaries, computes the rest.
    """
    block_window = Window.partitionBy(*partition_keys, "_block").orderBy(*order_cols)
    key_window = Window.partitionBy(*partition_keys).orderBy(*order_cols)

    def frame_fits_in_block(preceding: int, following: int) -> Column:
        return (row_number().over(block_window) > preceding) & lead(
            "_block", following
        ).over(block_window).isNotNull()

    boundary_width = before + after
    flagged = df.withColumn("_block", block_id).withColumns(
        {
            "_settled": frame_fits_in_block(before, after),
            "_inner": frame_fits_in_block(boundary_width, boundary_width),
        }
    )
    interior_rows = flagged.withColumns(build_columns(block_window)).where("_settled")
    boundary_rows = (
        flagged.where("NOT _inner")
        .withColumns(build_columns(key_window))
        .where("NOT _settled")
    )
    return interior_rows.unionByName(boundary_rows).drop("_block", "_settled", "_inner")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a much smaller aggregate, salting the join keys with a hash of `salt_cols`.

    Adaptive query execution (AQE) only splits skewed partitions when both sides read directly from a shuffle,
    which is not the case for an aggregate on the join key. Salting distributes hot keys up front and lets AQE
    split the resulting partitions further.
    """
    salted = df.withColumn("_salt", pmod(F.hash(*salt_cols), lit(SALTS)))
    replicated_lookup = lookup.withColumn(
        "_salt", expr(f"explode(sequence(0, {SALTS - 1}))")
    )
    return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")
