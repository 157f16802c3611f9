"""Exact Jaccard similarity join on word shingles, using prefix filtering.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). All sets are sorted
with the rarest shingles first. Two sets can reach the threshold only if their short prefixes overlap, so only prefixes
are joined. Length, positional and suffix filters prune further candidates before the overlap of each remaining pair
is computed once.

Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle size yields one
shingle. A null text or one with no words has an empty set and matches nothing, not even its exact duplicates. Shingles
are compared by 55-bit hashes. Rows with a null doc_id are dropped, rows are deduplicated by doc_id, and columns other
than doc_id and text are ignored. Empty input produces empty results.
"""

from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count

from pitchframe.llm.blocks import Block, Corpus, KeyCounts, PartitionConfig
from pitchframe.llm.identity import deduplicate_by_doc_id
from pitchframe.llm.texts import (
    NOT_WHITE_SPACE,
    Hashes,
    Texts,
    iter_chunks,
    hash_ngrams,
    offsets_to_segment_ids,
    hash_words,
)
from pitchframe.operators.graph import contract_to_stars
from pitchframe.workspace import checkpoint, stage

SHINGLE_WORDS = 5
THRESHOLD = 0.75

# Number of segments the suffix filter splits a suffix into, equivalent to four levels of binary splitting.
_SUFFIX_PARTS = 16

# For link counting, each component is hash-partitioned into tiles averaging at most this many sets and shingles.
_TILE_SETS, _TILE_SHINGLES = 512, 1 << 18

# The set-by-shingle matrix is multiplied in column blocks of about this many entries.
_MAX_MATRIX_ENTRIES = 1 << 22

# Combined length and positional filter: neither set may exceed the largest size the other can match.
_LENGTH_FILTER = "a.size <= b.largest_partner AND b.size <= a.largest_partner"


class JaccardJoin:
    """Self-join `documents` to find links: pairs whose shingle sets have a Jaccard similarity of at least `threshold`.

    The constructor counts and ranks the shingles of all documents. The methods reuse that result.
    """

    def __init__(
        self,
        documents: DataFrame,
        threshold: float = THRESHOLD,
        shingle_words: int = SHINGLE_WORDS,
        partition_config: PartitionConfig = PartitionConfig(),
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle needs at least one word."
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        corpus = Corpus.of(documents, partition_config)
        self.members = corpus.members.select("doc_id", "original_id")
        self._sets = stage(
            _build_ranked_sets(corpus, shingle_words, self._threshold), "shingle-sets"
        )
        self._prefixes = _prefixes(self._sets, self._threshold)

    def links(self) -> DataFrame:
        """Return all links between distinct texts as (earlier, later, jaccard).

        `members` maps exact duplicates to these ids. A cluster of m near-duplicates has up to m * (m - 1) / 2 links,
        so use `components` instead for deduplication.
        """
        return self._verified(
            _find_cross_component_pairs(
                self._prefixes.withColumn("component_id", col("doc_id"))
            )
        )

    def link_counts(self) -> DataFrame:
        """Return `n_links` per document: the number of other documents it matches, including exact duplicates.

        Links never cross components, so they are counted per tile pair within each component, without materialising
        a row per document pair.
        """
        non_empty_ids = self._sets.where("size > 0").selectExpr("doc_id AS original_id")
        copy_counts = checkpoint(
            self.members.groupBy("original_id")
            .count()
            .join(non_empty_ids, "original_id")
        )
        weighted_sets = self._sets.join(
            copy_counts.toDF("doc_id", "copies"), "doc_id"
        ).where("size(shared) > 0")
        tiled_sets = stage(_assign_tiles(weighted_sets, self._stars), "tiles")
        neighbour_counts = _count_neighbours(
            _build_tile_pairs(tiled_sets, self._threshold), self._threshold
        )
        totals = (
            copy_counts.selectExpr("original_id", "count - 1 AS n")
            .union(neighbour_counts)
            .groupBy("original_id")
            .sum("n")
        )
        doc_counts = self.members.join(
            checkpoint(totals.toDF("original_id", "n_links")), "original_id", "left"
        )
        return doc_counts.selectExpr("doc_id", "coalesce(n_links, 0) AS n_links")

    def components(self) -> DataFrame:
        """Return doc_id, n_shingles and component_id (the smallest doc_id in its connected component) per document."""
        with_sizes = self.members.join(
            self._sets.selectExpr("doc_id AS original_id", "size"), "original_id"
        )
        initial_labels = with_sizes.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "IF(size > 0, original_id, doc_id) AS component_id",
        )
        return _relabel_components(initial_labels, self._stars).select(
            "doc_id", "n_shingles", "component_id"
        )

    @cached_property
    def _stars(self) -> DataFrame:
        """Connected components of distinct texts, as edges from the smallest id (`earlier`) to each other id (`later`).

        Pairs that are already connected cannot change a component, so they are never generated. The first pass compares
        each set with two hubs per prefix shingle, which connects a cluster of near-duplicates in linear work. The
        second pass joins all prefixes that overlap across the resulting components, so no link is missed.
        """
        hub_pairs = checkpoint(_find_hub_pairs(self._prefixes))
        initial_stars = contract_to_stars(
            self._verified(hub_pairs).select("earlier", "later")
        )
        prefixes = _relabel_components(
            self._prefixes.withColumn("component_id", col("doc_id")), initial_stars
        )
        remaining_pairs = _find_cross_component_pairs(stage(prefixes, "prefixes")).join(
            hub_pairs, ["earlier", "later"], "left_anti"
        )
        new_edges = checkpoint(
            self._verified(remaining_pairs).select("earlier", "later")
        )
        return (
            initial_stars
            if new_edges.count() == 0
            else contract_to_stars(initial_stars.unionByName(new_edges))
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs (earlier, later, shingle) and keep those that reach the threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()

        def verify_batches(batches):
            for batch in batches:
                total_size = np.asarray(batch["earlier_size"]) + np.asarray(
                    batch["later_size"]
                )
                min_overlap = -(-numerator * total_size // (numerator + denominator))
                candidates = zip(
                    batch["earlier_set"],
                    batch["later_set"],
                    batch["shingle"].to_pylist(),
                    min_overlap.tolist(),
                )
                overlap = np.array(
                    [
                        _compute_overlap(
                            a.values.to_numpy(), b.values.to_numpy(), *rest
                        )
                        for a, b, *rest in candidates
                    ]
                )
                jaccard = pa.array(overlap / (total_size - overlap), pa.float64())
                yield batch.select(["earlier", "later"]).append_column(
                    "jaccard", jaccard
                ).filter(overlap >= min_overlap)

        sets = self._sets.where("size(shared) > 0")
        for side in ("earlier", "later"):
            pairs = pairs.join(sets.toDF(side, f"{side}_size", f"{side}_set"), side)
        return pairs.mapInArrow(
            verify_batches, "earlier bigint, later bigint, jaccard double"
        )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the row with the smallest doc_id in each connected component. All columns are preserved."""
    representatives = (
        JaccardJoin(documents, threshold, shingle_words)
        .components()
        .where("doc_id = component_id")
    )
    return (
        deduplicate_by_doc_id(documents)
        .join(representatives.select("doc_id"), "doc_id", "left_semi")
        .to(documents.schema)
    )


def _build_shingle_sets(texts: pa.ChunkedArray, shingle_words: int) -> Hashes:
    return hash_ngrams(
        hash_words(Texts.of(pc.ascii_lower(texts)), NOT_WHITE_SPACE), shingle_words
    ).as_sets()


def _build_ranked_sets(
    corpus: Corpus, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each distinct text's set `size` and the shingles `shared` with other texts, rarest first.

    A shingle is encoded as an integer whose high bits increase with document frequency, so numeric order is the global
    order. Shingles that occur once sort first and never match, so only their count is needed. A text with too many of
    them cannot reach the threshold, so its `shared` array is left empty.
    """
    router, (numerator, denominator) = corpus.post, threshold.as_integer_ratio()

    def extract_shingles(texts: pa.ChunkedArray) -> np.ndarray:
        return np.concatenate(
            [
                _build_shingle_sets(chunk, shingle_words).values
                for chunk in iter_chunks(texts)
            ]
        )

    def rank_shingles(block: Block, messages: pa.Table) -> pa.Table:
        counts = KeyCounts(messages, router)
        sizes = []
        shared = []
        for chunk in iter_chunks(block.texts):
            sets = _build_shingle_sets(chunk, shingle_words)
            frequency = counts.of(sets.values)
            size = np.diff(sets.offsets)
            frequency_bucket = (4 * np.log2(frequency + 0.5)).astype(np.uint64)
            repeated = Hashes(
                frequency_bucket << 55 | sets.values >> 9, sets.offsets
            ).where(frequency > 1)
            can_match = denominator * np.diff(repeated.offsets) >= numerator * size
            sizes.append(size)
            shared.append(
                repeated.where(can_match[offsets_to_segment_ids(repeated.offsets)])
                .as_sets()
                .to_arrow()
            )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "size": np.concatenate(sizes),
                "shared": pa.concat_arrays(shared),
            }
        )

    return corpus.map_blocks(
        corpus.count_keys(extract_shingles),
        rank_shingles,
        "doc_id bigint, size bigint, shared array<bigint>",
    )


def _prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each set into one row per prefix shingle.

    `largest_partner` is the largest set size it can match if that shingle is the first one the two have in common.
    """
    numerator, denominator = threshold.as_integer_ratio()
    prefix_length = f"int(size(shared) - ({numerator} * size + {denominator - 1}) DIV {denominator} + 1)"
    prefixes = sets.where("size(shared) > 0").selectExpr(
        "doc_id",
        "size",
        "bigint(size(shared)) AS n_shared",
        f"slice(shared, 1, {prefix_length}) AS prefix",
    )
    return prefixes.selectExpr(
        "doc_id", "size", "n_shared", "posexplode(prefix) AS (place, shingle)"
    ).selectExpr(
        "shingle",
        "doc_id",
        "size",
        f"{numerator + denominator} * (n_shared - place) DIV {numerator} - size AS largest_partner",
    )


def _deduplicate_pairs(prefix_matches: DataFrame) -> DataFrame:
    pairs = prefix_matches.selectExpr(
        "least(a.doc_id, b.doc_id) AS earlier",
        "greatest(a.doc_id, b.doc_id) AS later",
        "a.shingle",
    )
    return pairs.groupBy("earlier", "later").agg(F.min("shingle").alias("shingle"))


def _find_hub_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair each set with two hubs per prefix shingle: the set with the least unique content and one chosen by hash."""
    rank_exprs = {
        "central": "-1000000 * largest_partner DIV size",
        "arbitrary": "xxhash64(doc_id)",
    }
    hubs_by_shingle = prefixes.groupBy("shingle").agg(
        *(
            F.expr(
                f"min(struct({expr} AS rank, doc_id, size, largest_partner)) AS {name}"
            )
            for name, expr in rank_exprs.items()
        ),
        count("*").alias("n"),
    )
    hubs = (
        hubs_by_shingle.where("n > 1")
        .selectExpr("shingle", "inline(array(central, arbitrary))")
        .drop("rank")
    )
    prefix_matches = prefixes.alias("a").join(
        stage(hubs, "hubs").alias("b"),
        F.expr(f"a.shingle = b.shingle AND {_LENGTH_FILTER}"),
    )
    return _deduplicate_pairs(prefix_matches.where("a.doc_id <> b.doc_id"))


def _find_cross_component_pairs(prefixes: DataFrame) -> DataFrame:
    """Return all pairs from different components that share a prefix shingle and pass the length and positional filters.

    Components are joined first, using the loosest bounds of their sets, and only matching components are expanded to
    their members. The smaller set of a pair must be able to match a set of its own size, which shortens the prefixes on
    one side of the join.
    """

    def aggregate_bounds(df: DataFrame) -> DataFrame:
        bound_exprs = F.min("size").alias("size"), F.max("largest_partner").alias(
            "largest_partner"
        )
        return df.groupBy("shingle", "component_id").agg(*bound_exprs)

    def join_members(probes: DataFrame, members: DataFrame) -> DataFrame:
        join_condition = (
            f"a.shingle = b.shingle AND a.visits = b.component_id AND {_LENGTH_FILTER}"
        )
        return probes.alias("a").join(members.alias("b"), F.expr(join_condition))

    short_prefixes = prefixes.where("size <= largest_partner")
    cross_component_condition = F.expr(
        f"a.shingle = b.shingle AND a.component_id <> b.component_id AND {_LENGTH_FILTER}"
    )
    component_pairs = (
        aggregate_bounds(short_prefixes)
        .alias("a")
        .join(aggregate_bounds(prefixes).alias("b"), cross_component_condition)
    )
    component_doc_pairs = join_members(
        component_pairs.selectExpr("b.*", "a.component_id AS visits"), short_prefixes
    )
    doc_pairs = join_members(
        component_doc_pairs.selectExpr("b.*", "a.component_id AS visits"), prefixes
    )
    return _deduplicate_pairs(
        doc_pairs.where("(a.size, a.doc_id) < (b.size, b.doc_id)")
    )


def _compute_overlap(
    a: np.ndarray, b: np.ndarray, common_shingle: int, min_overlap: int
) -> int:
    """Return the intersection size of two sorted sets that both contain `common_shingle`.

    Returns 0 early if the suffix filter shows the overlap is below `min_overlap`. The filter splits both sets at evenly
    spaced shingles from one suffix. The overlap within each segment is at most the length of its shorter side.
    """
    start = b.searchsorted(common_shingle)
    pivots = start + (len(b) - start) * np.arange(_SUFFIX_PARTS) // _SUFFIX_PARTS
    offsets = np.array(
        [
            [0, *a.searchsorted(b[pivots]).tolist(), len(a)],
            [0, *pivots.tolist(), len(b)],
        ]
    )
    if (offsets[:, 1:] - offsets[:, :-1]).min(axis=0).sum() < min_overlap:
        return 0
    return np.count_nonzero(a.take(a.searchsorted(b), mode="clip") == b)


def _assign_tiles(sets: DataFrame, stars: DataFrame) -> DataFrame:
    """Return the sets that have a link, adding component_id, the component's `n_tiles` and a hash-assigned `tile`."""
    linked_docs = stars.selectExpr(
        "explode(array(earlier, later)) AS doc_id", "earlier AS component_id"
    ).distinct()
    with_sizes = checkpoint(linked_docs.join(sets.select("doc_id", "size"), "doc_id"))
    n_tiles = F.expr(
        f"ceil(greatest(count(*) / {_TILE_SETS}, sum(size) / {_TILE_SHINGLES})) AS n_tiles"
    )
    with_tile_counts = with_sizes.join(
        checkpoint(with_sizes.groupBy("component_id").agg(n_tiles)), "component_id"
    ).drop("size")
    return sets.join(with_tile_counts, "doc_id").withColumn(
        "tile", F.expr("pmod(xxhash64(doc_id), n_tiles)")
    )


def _build_tile_pairs(tiled_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Replicate each set to the tile pairs (low, high) in which it may have a link.

    A set's tile is paired with itself and with every tile that shares one of the set's prefix shingles.
    """
    multi_tile_sets = tiled_sets.where("n_tiles > 1")
    prefixes = _prefixes(multi_tile_sets, threshold).join(
        multi_tile_sets.select("doc_id", "component_id", "tile"), "doc_id"
    )
    tiles_by_shingle = checkpoint(
        prefixes.groupBy("component_id", "shingle").agg(
            collect_set("tile").alias("tiles")
        )
    )
    matches_by_doc = prefixes.join(
        tiles_by_shingle, ["component_id", "shingle"]
    ).groupBy("doc_id")
    candidate_tiles = matches_by_doc.agg(
        F.expr("array_distinct(flatten(collect_list(tiles))) AS tiles")
    )
    replicated = tiled_sets.join(candidate_tiles, "doc_id", "left").withColumn(
        "other", F.expr("explode(coalesce(tiles, array(tile)))")
    )
    pair_exprs = "least(tile, other) AS low", "greatest(tile, other) AS high"
    return replicated.selectExpr(
        "component_id", *pair_exprs, "tile", "doc_id", "size", "copies", "shared"
    )


def _count_neighbours(tile_pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """For each set in each tile pair, count the matching documents (`n`), excluding exact duplicates of its text."""
    numerator, denominator = threshold.as_integer_ratio()

    def count_links(group: pa.Table) -> pa.Table:
        low, high, tile, size, copies = (
            np.asarray(group[name])
            for name in ("low", "high", "tile", "size", "copies")
        )
        left = np.flatnonzero(tile == low)
        right = np.flatnonzero(tile == high)
        overlaps = _compute_pairwise_overlaps(
            group["shared"].combine_chunks(), left, right
        )
        adjacency = (numerator + denominator) * overlaps >= numerator * (
            size[left, None] + size[right]
        )
        if low[0] == high[0]:
            adjacency = np.triu(adjacency, 1)
        counts = np.zeros(len(group), np.int64)
        counts[left] += adjacency @ copies[right]
        counts[right] += copies[left] @ adjacency
        return pa.table({"doc_id": group["doc_id"], "n": counts})

    return tile_pairs.groupBy("component_id", "low", "high").applyInArrow(
        count_links, "doc_id bigint, n bigint"
    )


def _compute_pairwise_overlaps(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the overlap of each set indexed by `left` with each other set in `right`, as a binary matrix product."""
    _, shingle_ids, frequency = np.unique(
        np.asarray(sets.flatten()), return_inverse=True, return_counts=True
    )
    is_shared = frequency[shingle_ids] > 1
    row = np.asarray(sets.value_parent_indices())[is_shared]
    column = (np.cumsum(frequency > 1) - 1)[shingle_ids[is_shared]]
    n_columns = np.count_nonzero(frequency > 1)
    block_width = -(-_MAX_MATRIX_ENTRIES // len(sets))
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns, block_width):
        in_block = (start <= column) & (column < start + block_width)
        incidence = np.zeros(
            (len(sets), min(block_width, n_columns - start)), np.float32
        )
        incidence[row[in_block], column[in_block] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _relabel_components(df: DataFrame, stars: DataFrame) -> DataFrame:
    centres = stars.selectExpr("later AS component_id", "earlier AS centre")
    labelled = df.join(centres, "component_id", "left")
    return labelled.withColumn("component_id", coalesce("centre", "component_id")).drop(
        "centre"
    )
