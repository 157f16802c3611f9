"""Distributed bootstrap over each competition's matches, for competitions of any size.

Each replicate samples n of n matches with replacement. Large competitions are sharded and sampled in two stages that
are exactly equivalent: a multinomial allocates the draws across shards, then each shard samples that many of its own
matches. All shards derive the same allocation from the competition's seed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, expr

from pitchframe.operators.finishing import goals_above_xg_by_match
from pitchframe.operators.folds import SEED
from pitchframe.operators.skew import salted_join
from pitchframe.workspace import checkpoint

REPLICATES = 2000
SHARD_SIZE = 5000

# xG has five decimal places. Scaling to integers makes sums exact and independent of order.
_FIXED_POINT_SCALE = 100_000

_DRAW_BATCH_SIZE = 2**20


def _split_into_shards(matches: DataFrame, shard_size: int) -> DataFrame:
    shard_counts = matches.groupBy("competition_id").agg(
        ceil(count("*") / shard_size).alias("shards")
    )
    joined = salted_join(matches, shard_counts, ["competition_id"], ["match_id"])
    return joined.selectExpr(
        *matches.columns, "pmod(xxhash64(match_id), shards) AS shard"
    )


def _resample_shards(matches: DataFrame, replicates: int, seed: int) -> DataFrame:
    """Return one row per shard with its `matches` count, `observed` sum and `resampled` partial sum per replicate."""
    shard_sizes = matches.groupBy("competition_id", "shard").agg(
        count("*").alias("size")
    )
    layouts = (
        shard_sizes.groupBy("competition_id")
        .agg(expr("sort_array(collect_list(struct(shard, size))) AS shards"))
        .selectExpr(
            "competition_id AS competition",
            "shards.size AS sizes",
            "posexplode(shards.shard) AS (slot, part)",
        )
    )

    def resample(shard: pa.Table, layout: pa.Table) -> pa.Table:
        competition, sizes, shard_idx = (
            layout[name][0].as_py() for name in ("competition", "sizes", "slot")
        )
        xg_diffs = shard.sort_by("match_id")["units"].to_numpy()
        shared_rng, local_rng = (
            np.random.default_rng([seed, stream, competition % 2**64])
            for stream in (0, shard_idx + 1)
        )
        draw_counts = shared_rng.multinomial(
            sum(sizes), np.divide(sizes, sum(sizes)), replicates
        )[:, shard_idx]
        partial_sums = []
        for batch_counts in np.array_split(
            draw_counts, min(replicates, 1 + draw_counts.sum() // _DRAW_BATCH_SIZE)
        ):
            prefix_sums = np.r_[
                0, local_rng.choice(xg_diffs, batch_counts.sum()).cumsum()
            ]
            partial_sums.append(np.diff(prefix_sums[np.r_[0, batch_counts.cumsum()]]))
        row = dict(
            competition_id=competition, matches=len(xg_diffs), observed=xg_diffs.sum()
        )
        return pa.Table.from_pylist([row | {"resampled": np.concatenate(partial_sums)}])

    shards = matches.groupBy("competition_id", "shard").cogroup(
        layouts.groupBy("competition", "part")
    )
    schema = "competition_id bigint, matches bigint, observed bigint, resampled array<bigint>"
    return shards.applyInArrow(resample, schema)


def _summarise(shards: DataFrame) -> DataFrame:
    def compute_interval(competition_shards: pa.Table) -> pa.Table:
        observed = competition_shards["observed"].to_numpy().sum()
        replicates = np.stack(competition_shards["resampled"].to_numpy()).sum(axis=0)
        row = {
            "competition_id": competition_shards["competition_id"][0].as_py(),
            "matches": competition_shards["matches"].to_numpy().sum(),
            "difference": observed / _FIXED_POINT_SCALE,
            "std_error": np.std(replicates - observed, ddof=1) / _FIXED_POINT_SCALE,
            "lower_bound": np.quantile(replicates, 0.025) / _FIXED_POINT_SCALE,
            "upper_bound": np.quantile(replicates, 0.975) / _FIXED_POINT_SCALE,
        }
        return pa.Table.from_pylist([row])

    stats_schema = (
        "difference double, std_error double, lower_bound double, upper_bound double"
    )
    return shards.groupBy("competition_id").applyInArrow(
        compute_interval, f"competition_id bigint, matches bigint, {stats_schema}"
    )


def goals_above_xg_interval(
    shots: DataFrame,
    matches: DataFrame,
    replicates: int = REPLICATES,
    seed: int = SEED,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Compute each competition's goals above the provider's xG, with a standard error and a 95% percentile interval.

    If the interval contains 0, the over- or under-performance may be due to chance.
    """
    fixed_point_sql = f"bigint(difference * {_FIXED_POINT_SCALE}) AS units"
    xg_diffs = checkpoint(
        goals_above_xg_by_match(shots, matches).selectExpr(
            "competition_id", "match_id", fixed_point_sql
        )
    )
    return _summarise(
        _resample_shards(_split_into_shards(xg_diffs, shard_size), replicates, seed)
    )
