"""Stratified cross-validation folds, deterministic for a given set of shots and seed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, row_number, shiftright, xxhash64

# Default number of folds, and the seed for all pseudo-random operations.
FOLDS = 5
SEED = 42

# Each class is ranked within 2^12 hash range buckets, which caps the broadcast offsets table at 8,192 rows.
_RANGE_BITS = 12


def assign_stratified_folds(
    shots: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a `fold` from 0 to num_folds - 1. Within each class (goal or miss), fold sizes differ by at most one.

    Each class is ordered by a seeded hash of the shot key and assigned to folds round-robin. A shot's rank is its
    rank within its hash bucket plus the sizes of all lower buckets, so no task has to rank a whole class.
    """
    shot_hash = xxhash64(lit(seed), "match_id", "idx")
    bucketed = shots.withColumns(
        {"_draw": shot_hash, "_range": shiftright(shot_hash, 64 - _RANGE_BITS)}
    )
    bucket_sizes = bucketed.groupBy("goal", "_range").count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("goal").orderBy("_range")
    ) - col("count")
    offsets = bucket_sizes.select("goal", "_range", bucket_offset.alias("_offset"))

    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("goal", "_range").orderBy("_draw", "match_id", "idx")
        )
        - 1
    )
    ranked = bucketed.withColumn("_place", rank_in_bucket).join(
        broadcast(offsets), ["goal", "_range"]
    )
    return ranked.selectExpr(
        *shots.columns, f"int((_offset + _place) % {num_folds:d}) AS fold"
    )
