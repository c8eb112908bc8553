"""Shortest paths from every vertex to the smallest id of its component."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by

from namesake.graph.blocks import (
    MAX_BLOCK_EDGES,
    symmetrize_edges,
    compute_block_stats,
    solve_blocks,
)
from namesake.graph.components import connected_components
from namesake.operators.joins import (
    balanced_lookup,
    find_hot_keys,
    lookup_join,
    salted_lookup_join,
)
from namesake.runtime import checkpoint, ship_to_executors, checkpoint_to_parquet

_TREE_COLUMNS = ("id", "component", "hops", "via", "score")
_TREE_SCHEMA = "id long, component long, hops int, via long, score double"


def shortest_path_tree(
    edges: DataFrame, block_edges: int = MAX_BLOCK_EDGES
) -> DataFrame:
    """Return one row per non-root vertex: ``id``, ``component``, ``hops``, parent ``via`` and that edge's ``score``.

    ``via`` is the smallest neighbour that is one hop closer to the root. ``edges`` has ``block``, ``id1``, ``id2``
    and ``score``. Distributed BFS is used only for components with more than ``block_edges`` edges; all others are
    solved in memory.
    """
    edges = edges.select("block", "id1", "id2", "score")
    stats = compute_block_stats(edges)
    if stats.largest_block <= block_edges:
        return solve_blocks(edges, stats, _bfs_in_memory, _TREE_SCHEMA)
    components = connected_components(edges, block_edges).selectExpr(
        "id AS id1", "component AS block"
    )
    edges = checkpoint(
        salted_lookup_join(edges.drop("block"), components, "id1", "inner")
    )
    large_components = checkpoint_to_parquet(
        edges.groupBy("block").count().where(col("count") > block_edges).select("block")
    )
    small_component_edges, large_component_edges = (
        balanced_lookup(edges, large_components, "block", how, ["id1", "id2"])
        for how in ("left_anti", "left_semi")
    )
    small_trees = solve_blocks(
        small_component_edges, stats, _bfs_in_memory, _TREE_SCHEMA
    )
    return reduce(
        DataFrame.unionByName,
        _bfs_by_level(large_component_edges, large_components),
        small_trees,
    )


def _bfs_by_level(edges: DataFrame, roots: DataFrame) -> list[DataFrame]:
    """Run a distributed BFS from ``roots`` and return one DataFrame per level.

    Edges into visited vertices are dropped, so each iteration reads less data than the last.
    """
    directed_edges = symmetrize_edges(
        edges, "block AS component", "score"
    ).withColumnRenamed("neighbour", "via")
    frontier = roots
    levels = []
    hot_keys = find_hot_keys(directed_edges, "id")
    while not frontier.isEmpty():
        directed_edges = checkpoint_to_parquet(
            lookup_join(
                directed_edges, frontier.toDF("id"), "id", "left_anti", hot_keys
            )
        )
        reached = lookup_join(
            directed_edges, frontier.toDF("via"), "via", "left_semi", hot_keys
        ).groupBy("id", "component")
        level = reached.agg(
            F.min("via").alias("via"), min_by("score", "via").alias("score")
        )
        levels.append(
            checkpoint_to_parquet(level.withColumn("hops", lit(len(levels) + 1)))
        )
        frontier = levels[-1].select("id")
    return levels


@ship_to_executors
def _bfs_in_memory(edges: pd.DataFrame) -> pd.DataFrame:
    """Run BFS from each component's smallest id. Each level is expanded in id order, so ties take the lowest ``via``."""
    neighbours = defaultdict(list)
    for id1, id2, score in edges[["id1", "id2", "score"]].itertuples(
        index=False, name=None
    ):
        neighbours[id1].append((id2, score))
        neighbours[id2].append((id1, score))
    visited, tree = set(), []
    for root in sorted(neighbours):
        frontier = [] if root in visited else [root]
        hops = 0
        visited.add(root)
        while frontier:
            parents = sorted(frontier)
            frontier = []
            hops = hops + 1
            for parent in parents:
                for vertex, score in neighbours[parent]:
                    if vertex not in visited:
                        visited.add(vertex)
                        frontier.append(vertex)
                        tree.append((vertex, root, hops, parent, score))
    return pd.DataFrame(tree, columns=_TREE_COLUMNS)
