"""Connected components and path-to-root traversal for event graphs, with nodes keyed by (match_id, idx).

Most edges connect nearby events in a match, so both algorithms process each block of consecutive idx values in one
task. A typical match needs only a single shuffle. For longer matches, the cross-block edges form a much smaller
graph, which is resolved with joins in a logarithmic number of iterations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pitchframe.workspace import checkpoint, stage, temporary_stages

# idx is unique within a match, so a task only holds the edges among at most this many events.
BLOCK_SIZE = 16_384


def _block_id_expr(column: str, block_size: int) -> str:
    return f"({column} DIV {block_size:d})"


def connected_components(edges: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Label each node in `edges` (match_id, earlier, later) with its `root`, the minimum idx in its component."""
    intra_block, cross_block = split_edges(edges, block_size)
    if cross_block.isEmpty():
        return _label_blocks(intra_block)

    labels = checkpoint(_label_blocks(intra_block))
    boundary_nodes = cross_block.selectExpr(
        "match_id", "explode(array(earlier, later)) AS idx"
    ).distinct()
    boundary_labels = labels.where("root <> idx").join(
        boundary_nodes, ["match_id", "idx"], "left_semi"
    )
    boundary_edges = cross_block.unionByName(
        boundary_labels.selectExpr("match_id", "root AS earlier", "idx AS later")
    )
    merged_roots = contract_to_stars(boundary_edges, "match_id").selectExpr(
        "match_id", "later AS root", "earlier AS merged_root"
    )
    relabelled = labels.unionByName(boundary_nodes.withColumn("root", col("idx"))).join(
        merged_roots, ["match_id", "root"], "left"
    )
    return relabelled.groupBy("match_id", "idx").agg(
        expr("min(coalesce(merged_root, root)) AS root")
    )


def split_edges(
    edges: DataFrame, block_size: int = BLOCK_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Split distinct edges into intra-block edges (one task per `block`) and cross-block edges (kept distributed)."""
    distinct_edges = checkpoint(edges.select("match_id", "earlier", "later").distinct())
    is_intra_block = expr(
        f"{_block_id_expr('earlier', block_size)} = {_block_id_expr('later', block_size)}"
    )
    return distinct_edges.where(is_intra_block).withColumn(
        "block", expr(_block_id_expr("later", block_size))
    ), distinct_edges.where(~is_intra_block)


def _label_blocks(edges: DataFrame) -> DataFrame:
    def label_components(key: tuple, block: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            np.concatenate([block["earlier"], block["later"]]), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        return pa.table(
            {
                "match_id": pa.repeat(key[0], len(nodes)),
                "idx": nodes,
                "root": nodes[root],
            }
        )

    return edges.groupBy("match_id", "block").applyInArrow(
        label_components, "match_id bigint, idx int, root int"
    )


def contract_to_stars(edges: DataFrame, *keys: str) -> DataFrame:
    """Contract each component to a star on its minimum node. Edges are (*keys, earlier, later), with earlier < later.

    Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which never increase the edge count. Both sides of each join are staged, so Spark knows their
    actual sizes and can split skewed partitions. A checkpoint would propagate size estimates, which square per join.
    """

    def find_min_neighbours(current_edges: DataFrame) -> DataFrame:
        return stage(
            current_edges.groupBy(*keys, "later").agg(F.min("earlier").alias("least")),
            "least-neighbours",
        )

    with temporary_stages(edges.sparkSession):
        edges = stage(edges.distinct(), "star-edges")
        while not _is_star_forest(edges, keys):
            min_neighbours = find_min_neighbours(edges).withColumnRenamed(
                "later", "earlier"
            )
            joined = edges.join(min_neighbours, [*keys, "earlier"], "left")
            large_star = stage(
                joined.selectExpr(
                    *keys, "coalesce(least, earlier) AS earlier", "later"
                ),
                "large-star",
            )
            small_star = large_star.join(
                find_min_neighbours(large_star), [*keys, "later"]
            ).selectExpr(
                *keys,
                "least AS earlier",
                "IF(earlier = least, later, earlier) AS later",
            )
            edges = stage(small_star.distinct(), "small-star")
        return checkpoint(edges)


def _is_star_forest(edges: DataFrame, keys: tuple[str, ...]) -> bool:
    """Return whether each node is only a centre or the leaf of one edge. High-degree nodes are aggregated map-side."""
    endpoints = edges.selectExpr(
        *keys, "stack(2, earlier, 1, 0, later, 0, 1) AS (node, as_centre, as_leaf)"
    )
    nodes = endpoints.groupBy(*keys, "node").agg(
        expr("max(as_centre) + sum(as_leaf) AS roles")
    )
    return nodes.where("roles > 1").count() == 0


def trace_origins(parents: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Follow parent pointers (match_id, idx, parent, weight), where parent < idx, to the root node, `origin`.

    Returns each idx that has a parent, along with its origin, the number of `hops` and the total path `weight`.
    """
    paths = checkpoint(_trace_blocks(parents, block_size))
    is_cross_block = (
        f"{_block_id_expr('idx', block_size)} <> {_block_id_expr('origin', block_size)}"
    )
    cross_block = paths.where(is_cross_block)
    if cross_block.isEmpty():
        return paths

    # Pointer doubling runs only on nodes where a path enters another block. One final join resolves all other paths.
    entry_nodes = cross_block.selectExpr("match_id", "origin AS idx").distinct()
    with temporary_stages(parents.sparkSession):
        entry_paths = stage(
            paths.join(entry_nodes, ["match_id", "idx"], "left_semi"), "relays"
        )
        while _can_extend(entry_paths):
            entry_paths = stage(_extend_paths(entry_paths, entry_paths), "relays")
        return _extend_paths(paths, checkpoint(entry_paths))


def _can_extend(paths: DataFrame) -> bool:
    start_nodes = paths.selectExpr("match_id", "idx AS origin")
    return not paths.join(start_nodes, ["match_id", "origin"], "left_semi").isEmpty()


def _extend_paths(paths: DataFrame, next_paths: DataFrame) -> DataFrame:
    """Extend each path with the path in `next_paths` that starts at its origin, if there is one."""
    extensions = next_paths.selectExpr(
        "match_id", "idx AS origin", "struct(origin, hops, weight) AS rest"
    )
    return paths.join(extensions, ["match_id", "origin"], "left").selectExpr(
        "match_id",
        "idx",
        "coalesce(rest.origin, origin) AS origin",
        "hops + coalesce(rest.hops, 0) AS hops",
        "weight + coalesce(rest.weight, 0) AS weight",
    )


def _trace_blocks(parents: DataFrame, block_size: int) -> DataFrame:
    def trace_paths(block: pa.Table) -> pa.Table:
        block = block.sort_by("idx")
        idx, origin, weight = (
            block[name].to_numpy().copy() for name in ("idx", "parent", "weight")
        )
        hops = np.ones(len(idx), np.int64)
        while True:
            origin_pos = np.searchsorted(idx, origin)
            is_extendable = idx[origin_pos] == origin
            if not is_extendable.any():
                break
            origin_pos = origin_pos[is_extendable]
            hops[is_extendable] += hops[origin_pos]
            weight[is_extendable] += weight[origin_pos]
            origin[is_extendable] = origin[origin_pos]
        return pa.table(
            {
                "match_id": block["match_id"],
                "idx": idx,
                "origin": origin,
                "hops": hops,
                "weight": weight,
            }
        )

    blocks = parents.selectExpr(
        "match_id",
        f"{_block_id_expr('idx', block_size)} AS block",
        "idx",
        "parent",
        "bigint(weight)",
    )
    return blocks.groupBy("match_id", "block").applyInArrow(
        trace_paths, "match_id bigint, idx int, origin int, hops bigint, weight bigint"
    )
