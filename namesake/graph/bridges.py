"""Find bridges (edges that lie on no cycle) by cycle-space sampling (Pritchard and Thurimella 2011)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from namesake.graph.blocks import MAX_BLOCK_EDGES, symmetrize_edges
from namesake.graph.paths import shortest_path_tree
from namesake.operators.joins import find_hot_keys, lookup_join, salted_lookup_join
from namesake.runtime import checkpoint, checkpoint_to_parquet

_SUBTREE_AGGREGATES = (
    "sum(weight) AS weight",
    "bit_xor(mark1) AS mark1",
    "bit_xor(mark2) AS mark2",
)


def _edge_hash_sql(half: int, src_col: str, dst_col: str) -> str:
    """Build the SQL for one 64-bit half of an edge's 128-bit hash, which is independent of edge direction."""
    return (
        f"xxhash64({half}, least({src_col}, {dst_col}), greatest({src_col}, {dst_col}))"
    )


def find_bridges(
    edges: DataFrame, weights: DataFrame, max_block_edges: int = MAX_BLOCK_EDGES
) -> DataFrame:
    """Return each bridge as ``id1 < id2``, ``score``, ``component`` and its sides' weights, ``side1`` and ``side2``.

    ``edges`` has ``block``, ``id1``, ``id2`` and ``score``, with one row per edge; ``weights`` has ``id`` and
    ``weight``.

    Every bridge belongs to every spanning tree. Each edge's hash is XORed into both of its endpoints, so in the XOR
    over a subtree all edges cancel out except those leaving it. If the result equals the hash of the subtree's parent
    edge, that edge is a bridge. The false positive probability is 2^-128.
    """
    tree = checkpoint(shortest_path_tree(edges, max_block_edges))
    vertex_hashes = (
        symmetrize_edges(edges)
        .groupBy("id")
        .agg(
            *(
                expr(
                    f"bit_xor({_edge_hash_sql(half, 'id', 'neighbour')}) AS mark{half}"
                )
                for half in (1, 2)
            )
        )
    )
    vertices = vertex_hashes.join(weights, "id").join(
        tree.selectExpr("id", "via AS ancestor"), "id", "left"
    )
    subtrees = _aggregate_subtrees(
        vertices, depth=tree.agg(F.max("hops")).first()[0] or 0
    )
    bridges = tree.join(subtrees, "id").filter(
        f"mark1 = {_edge_hash_sql(1, 'id', 'via')} AND mark2 = {_edge_hash_sql(2, 'id', 'via')}"
    )
    component_weights = subtrees.selectExpr("id AS component", "weight AS total")
    return lookup_join(
        bridges,
        component_weights,
        "component",
        "inner",
        find_hot_keys(tree, "component"),
    ).selectExpr(
        "least(id, via) AS id1",
        "greatest(id, via) AS id2",
        "score",
        "component",
        "IF(id < via, weight, total - weight) AS side1",
        "IF(id < via, total - weight, weight) AS side2",
    )


def _aggregate_subtrees(vertices: DataFrame, depth: int) -> DataFrame:
    """Sum weights and XOR hashes over every subtree by pointer doubling, in about log2(depth) iterations.

    Before each iteration, a vertex holds the aggregates over ``levels_covered`` levels, including its own, and
    ``ancestor`` is that many levels above it. Propagating the aggregates to the ancestor doubles the levels covered.
    """
    state = checkpoint_to_parquet(
        vertices.select("id", "ancestor", "weight", "mark1", "mark2")
    )
    levels_covered = 1
    while levels_covered <= depth:
        active = state.filter("ancestor IS NOT NULL")
        joined = salted_lookup_join(
            state,
            active.selectExpr("id AS ancestor", "ancestor AS further"),
            "ancestor",
        )
        own_values = joined.selectExpr(
            "id", "further AS ancestor", "weight", "mark1", "mark2"
        )
        propagated = active.selectExpr("ancestor", "NULL", "weight", "mark1", "mark2")
        agg_exprs = map(expr, ("max(ancestor) AS ancestor", *_SUBTREE_AGGREGATES))
        state = checkpoint_to_parquet(
            own_values.union(propagated).groupBy("id").agg(*agg_exprs)
        )
        levels_covered = 2 * levels_covered
    return state.drop("ancestor")
