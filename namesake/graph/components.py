"""Connected components by repeated contraction (Łącki, Mirrokni and Włodarczyk 2018)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, xxhash64

from namesake.graph.blocks import (
    MAX_BLOCK_EDGES,
    symmetrize_edges,
    compute_block_stats,
    solve_blocks,
)
from namesake.operators.joins import find_hot_keys, lookup_join, salted_lookup_join
from namesake.runtime import checkpoint, ship_to_executors, checkpoint_to_parquet


def connected_components(
    edges: DataFrame, block_edges: int = MAX_BLOCK_EDGES
) -> DataFrame:
    """Return ``id`` and ``component``, the smallest reachable id, for every vertex that has an edge.

    ``edges`` has ``id1`` and ``id2`` and should be checkpointed. It may have a ``block`` key, provided no path crosses
    blocks, and an integer ``graph`` that distinguishes multiple graphs over the same ids. If present, ``graph`` is
    included in the result.

    While any block has more than ``block_edges`` edges, every vertex is merged into the lowest-hashing vertex among
    itself and its neighbours. This contracts a clique to a single vertex and shortens a chain by a constant factor,
    so few iterations are needed and each is smaller than the last, even for one giant component.
    """
    input_columns = edges.columns
    defaults = {
        name: lit(0) for name in ("block", "graph") if name not in input_columns
    }
    edges = edges.withColumns(defaults).select("block", "graph", "id1", "id2")
    merge_maps = []
    # Without blocks there is no key to partition the work by, so such a graph is always contracted first.
    stats = compute_block_stats(edges, ["graph"]) if "block" in input_columns else None
    while stats is None or stats.largest_block > block_edges:
        merge_maps.append(
            checkpoint_to_parquet(_choose_merge_targets(edges, seed=len(merge_maps)))
        )
        edges = checkpoint_to_parquet(_contract_edges(edges, merge_maps[-1]))
        stats = compute_block_stats(edges, ["graph"])
    labels = solve_blocks(
        edges, stats, _label_in_memory, "graph int, id long, component long", ["graph"]
    )
    if merge_maps:
        labels = _propagate_labels(labels, merge_maps)
    return labels if "graph" in input_columns else labels.drop("graph")


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to the ``target`` vertex it merges into."""
    candidates = symmetrize_edges(edges, "graph").selectExpr(
        "graph", "id", "explode(array(id, neighbour)) AS target"
    )
    return candidates.groupBy("graph", "id").agg(
        min_by("target", xxhash64(lit(seed), "target")).alias("target")
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    hot_keys = {
        id_col: find_hot_keys(edges, ["graph", id_col]) for id_col in ("id1", "id2")
    }
    for id_col in hot_keys:
        joined = lookup_join(
            edges,
            merge_map.withColumnRenamed("id", id_col),
            ["graph", id_col],
            hot=hot_keys[id_col],
        )
        edges = joined.withColumn(id_col, col("target")).drop("target")
    ordered_ids = ("least(id1, id2) AS id1", "greatest(id1, id2) AS id2")
    return (
        edges.where("id1 != id2").selectExpr("block", "graph", *ordered_ids).distinct()
    )


def _propagate_labels(labels: DataFrame, merge_maps: list[DataFrame]) -> DataFrame:
    """Propagate the contracted graph's labels to the original vertices and relabel each component by its minimum id."""
    for merge_map in reversed(merge_maps):
        inherited = salted_lookup_join(
            merge_map, labels.withColumnRenamed("id", "target"), ["graph", "target"]
        )
        labels = inherited.selectExpr(
            "graph", "id", "coalesce(component, target) AS component"
        )
    labels = checkpoint(labels)
    min_ids = labels.groupBy("graph", "component").agg(F.min("id").alias("smallest"))
    return salted_lookup_join(labels, min_ids, ["graph", "component"]).selectExpr(
        "graph", "id", "smallest AS component"
    )


@ship_to_executors
def find_component_roots(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vertex ids in a two-column edge array and the smallest id reachable from each.

    Uses vectorized union-find: link the larger root of each edge to the smaller one, compress the paths, and repeat
    until no edge connects different roots.
    """
    ids, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(ids))
    while len(endpoints):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return ids, ids[root]


def _label_in_memory(edges: pd.DataFrame) -> pd.DataFrame:
    ids, components = find_component_roots(edges[["id1", "id2"]].to_numpy())
    return pd.DataFrame(
        {"graph": edges["graph"].iat[0], "id": ids, "component": components}
    )
