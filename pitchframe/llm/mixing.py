"""Mix sources to target weights and shuffle the result into shards, using only native Spark expressions.

Each source is a stream of its documents in seeded order, repeated until the target is met and split into blocks of
equal word count. A binary tree over the shards then divides the sources' block quotas. Each node samples its left
child's share from the multivariate hypergeometric distribution, so shard contents are distributed as in a uniform
shuffle of all blocks, and every quota is met exactly. The tree handles counts only. Its leaves take disjoint ranges of
a permutation of each source's blocks, and each shard is shuffled independently. No global sort is needed.

A null source is treated as a regular source and sorts last. A null text or one with no words has size 0 and is never
sampled. Rows with a null doc_id are dropped, and rows are deduplicated by doc_id. Other columns are ignored, and empty
input produces empty results. All randomness comes from seeded hashes, so reruns and task retries are deterministic.
The root of the tree holds one count per source, so sources should be document categories (up to a few thousand)
rather than individual sites.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    ln,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from pitchframe.llm.identity import deduplicate_by_doc_id, text_digest
from pitchframe.workspace import checkpoint, stage

MAX_REPEATS = 3
BLOCK_WORDS = 4096
SHARD_BLOCKS = 256

# Number of hash buckets per source. Each bucket is sorted in its own window partition.
_RANGES = 1024

# A prime larger than any quota, so multiplying by it modulo the quota is a permutation.
_STRIDE = 2**61 - 1

# Repartition and checkpoint the tree nodes after this many levels.
_LEVELS_PER_STAGE = 6


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return doc_id, source and `size` (word count, split on ASCII whitespace). Later steps do not need the text."""
    size = coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )
    sizes = documents.where("doc_id IS NOT NULL").select(
        "doc_id", text_digest(), "source", size.alias("size")
    )
    ranked = sizes.withColumn(
        "rank",
        row_number().over(Window.partitionBy("doc_id").orderBy("digest", "source")),
    )
    return stage(ranked.where("rank = 1").select("doc_id", "source", "size"), "sizes")


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return source and weight, assigning `weight_cycle` round-robin to the sources in code point order."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weight = get(
        array(*(lit(float(weight)) for weight in weight_cycle)),
        source_index % len(weight_cycle),
    )
    return sizes.select("source").distinct().select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    fraction: float = 1,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Return source, source_size and `target` word count, dividing `fraction` of all words among sources by weight.

    Each target is capped at `max_repeats` times the source size, and the excess is redistributed by weight until no
    target exceeds its cap. A source with a missing or non-positive weight gets a target of 0. Multiple weights for the
    same source are summed.
    """
    clamped_weights = weights.selectExpr(
        "source", "greatest(double(weight), 0) AS weight"
    )
    sources = (
        sizes.select("source", "size")
        .unionByName(clamped_weights, allowMissingColumns=True)
        .groupBy("source")
    )
    sources = sources.agg(
        F.sum("size").alias("source_size"), expr("coalesce(sum(weight), 0) AS weight")
    )
    sources = sources.where("source_size IS NOT NULL").withColumn(
        "cap", col("source_size") * float(max_repeats)
    )

    # Water-filling: assume all sources that saturate earlier are capped. The highest level is the words per unit weight.
    saturation_window = Window.orderBy(
        try_divide("cap", "weight").asc_nulls_last(), "source"
    )
    capped_words = F.sum("cap").over(saturation_window) - col("cap")
    remaining_weight = F.sum("weight").over(
        Window.orderBy(try_divide("cap", "weight").desc_nulls_first(), desc("source"))
    )
    global_window = Window.partitionBy()
    levels = sources.withColumn(
        "level",
        try_divide(
            fraction * F.sum("source_size").over(global_window) - capped_words,
            remaining_weight,
        ),
    )
    target = least(
        "cap", col("weight") * coalesce(F.max("level").over(global_window), lit(0.0))
    )
    return stage(
        levels.select("source", "source_size", target.alias("target")), "targets"
    )


def build_mix_schedule(
    sizes: DataFrame,
    targets: DataFrame,
    seed: int = 0,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
) -> DataFrame:
    """Return one row per sampled copy: doc_id, size, `epoch` (zero-based copy index), `shard` and `position` within it.

    Documents are never split. A copy is assigned to the block containing its midpoint, so a source misses its target by
    at most half a document, and copy counts within a source differ by at most one.
    """
    quotas = targets.where("target > 0").withColumn(
        "quota", ceil(col("target") / block_words)
    )
    allocations = allocate_shard_quotas(quotas, shard_blocks, seed)
    draws = allocations.selectExpr(
        "shard", "source", "quota", "explode(sequence(first, first + n - 1)) AS draw"
    )
    permutation_expr = f"pmod(CAST(draw AS DECIMAL(18)) * {_STRIDE} + xxhash64({seed:d}, source), quota)"
    blocks = draws.selectExpr(
        "shard", "struct(source) AS stream", f"bigint({permutation_expr}) AS block"
    )

    copies = _expand_copies(sizes, quotas, seed).withColumn(
        "block", floor(col("middle") / block_words)
    )
    shuffle_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "epoch", "doc_id"), "doc_id", "epoch"
    )
    position = (row_number().over(shuffle_window) - 1).alias("position")
    return copies.join(blocks, ["stream", "block"]).select(
        "doc_id", "size", "epoch", "shard", position
    )


def apply_mix_schedule(documents: DataFrame, schedule: DataFrame) -> DataFrame:
    """Join documents to a schedule from `build_mix_schedule`, partitioned by shard and sorted by position.

    Existing `epoch`, `shard` and `position` columns are replaced.
    """
    schedule_columns = ["epoch", "shard", "position"]
    scheduled_docs = deduplicate_by_doc_id(
        documents.drop(*schedule_columns), "source"
    ).join(schedule.select("doc_id", *schedule_columns), "doc_id")
    return scheduled_docs.repartition("shard").sortWithinPartitions("shard", "position")


def allocate_shard_quotas(
    quotas: DataFrame, shard_blocks: int = SHARD_BLOCKS, seed: int = 0
) -> DataFrame:
    """Split (source, quota) across shards. Each row gives `shard` a run of `n` draws from `quota`, starting at `first`.

    Every shard except the last gets `shard_blocks` blocks.
    """
    full_run_expr = "struct(source, quota, 0L AS first, quota AS n)"
    root = checkpoint(
        quotas.selectExpr(f"array_sort(collect_list({full_run_expr})) AS runs")
    )
    n_shards = math.ceil(root.select(_sum_draws(col("runs"))).first()[0] / shard_blocks)
    nodes = root.selectExpr("0L AS shard", "runs")
    for depth, height in enumerate(
        reversed(range(max(n_shards - 1, 0).bit_length())), start=1
    ):
        nodes = _split_nodes(nodes, 1 << height, shard_blocks, seed)
        if depth % _LEVELS_PER_STAGE == 0:
            nodes = checkpoint(
                nodes.repartition(
                    nodes.sparkSession.sparkContext.defaultParallelism, "shard"
                )
            )
    return nodes.selectExpr("shard", "inline(runs)")


def _sum_draws(runs: Column) -> Column:
    return aggregate(runs, lit(0).cast("bigint"), lambda total, run: total + run["n"])


def _split_nodes(
    nodes: DataFrame, shards_per_child: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Split each node, whose shard range starts at `shard`, into its children.

    The left child's share is sampled one source at a time, conditional on the draws from earlier sources.
    """

    def sample_source(acc: Column, run: Column) -> Column:
        def update_state(n_drawn: Column) -> Column:
            remaining_blocks = (acc["pool"] - run["n"]).alias("pool")
            remaining_draws = (acc["wanted"] - n_drawn).alias("wanted")
            return struct(
                remaining_blocks,
                remaining_draws,
                concat(acc["drawn"], array(n_drawn)).alias("drawn"),
            )

        draw_seed = xxhash64(lit(seed), lit(shards_per_child), "shard", acc["pool"])
        return _sample_hypergeometric(
            acc["pool"], run["n"], acc["wanted"], draw_seed, update_state
        )

    total_blocks = _sum_draws(col("runs"))
    empty_array = array().cast("array<bigint>")
    left_blocks = least(total_blocks, lit(shards_per_child * shard_blocks))
    initial_state = struct(
        total_blocks.alias("pool"),
        left_blocks.alias("wanted"),
        empty_array.alias("drawn"),
    )
    sampled_nodes = nodes.withColumn(
        "drawn",
        aggregate("runs", initial_state, sample_source, lambda acc: acc["drawn"]),
    )

    def build_child_expr(shard: str, first: str, n: str) -> str:
        runs = f"zip_with(runs, drawn, (run, k) -> struct(run.source, run.quota, {first} AS first, {n} AS n))"
        return f"struct({shard} AS shard, filter({runs}, run -> run.n > 0) AS runs)"

    left = build_child_expr("shard", "run.first", "k")
    right = build_child_expr(
        f"shard + {shards_per_child}", "run.first + k", "run.n - k"
    )
    return sampled_nodes.selectExpr(f"inline(array({left}, {right}))").where(
        "size(runs) > 0"
    )


def _sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column, finish: Callable
) -> Column:
    """Sample the number of successes in `draws` draws without replacement from `population`, and apply `finish` to it.

    Uses the Gumbel-max trick: compute each outcome's log weight from its probability ratio to the previous outcome, add
    Gumbel noise and take the argmax. Outcomes more than `max_deviation` from the mean are skipped, as their total
    probability is below 1e-21 by Hoeffding's bound.
    """
    mean = successes / population * draws
    max_deviation = 5 * sqrt(least(successes, draws)) + 1
    low = greatest(floor(mean - max_deviation), draws + successes - population, lit(0))
    high = least(ceil(mean + max_deviation), successes, draws)

    def make_candidate(key: Column, k: Column) -> Column:
        return struct(key.alias("key"), k.alias("number"))

    def update_argmax(acc: Column, k: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, k), 12) + 0.5) / 2.0**52
        best = greatest(
            make_candidate(acc["log_weight"] - ln(-ln(uniform)), k), acc["best"]
        )
        ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        return struct(
            (acc["log_weight"] + ln(ratio)).alias("log_weight"), best.alias("best")
        )

    initial_state = struct(
        lit(0.0).alias("log_weight"), make_candidate(lit(-math.inf), low).alias("best")
    )
    return aggregate(
        sequence(low, high),
        initial_state,
        update_argmax,
        lambda acc: finish(acc["best"]["number"]),
    )


def _expand_copies(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Return one row per document copy, with the word offset of its midpoint (`middle`) in the source's stream.

    The source is wrapped in a struct to make the join key null-safe.
    """
    bucketed_docs = sizes.where("size > 0").selectExpr(
        "doc_id",
        "size",
        "struct(source) AS stream",
        f"pmod(xxhash64({seed:d}, doc_id), {_RANGES}) AS range",
    )
    bucket_offset = F.sum("words").over(
        Window.partitionBy("stream").orderBy("range")
    ) - col("words")
    buckets = (
        bucketed_docs.groupBy("stream", "range")
        .agg(F.sum("size").alias("words"))
        .withColumn("start", bucket_offset)
    )
    buckets = buckets.join(
        targets.selectExpr("struct(source) AS stream", "source_size", "target"),
        "stream",
    )

    bucket_window = Window.partitionBy("stream", "range").orderBy(
        xxhash64(lit(seed), "doc_id"), "doc_id"
    )
    with_offsets = bucketed_docs.withColumn(
        "end", F.sum("size").over(bucket_window)
    ).join(buckets, ["stream", "range"])
    copies = with_offsets.withColumn(
        "epoch", expr("explode(sequence(0, int(ceil(target / source_size)) - 1))")
    )
    copies = copies.withColumn(
        "middle", expr("epoch * source_size + start + end - size / 2")
    )
    return copies.where("middle < target").select(
        "doc_id", "size", "stream", "epoch", "middle"
    )
