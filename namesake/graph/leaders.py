"""Greedy leader clustering, equivalent to a sequential pass over the vertices in id order.

A vertex is a leader unless it has a leader among its lower-id neighbours, in which case it follows the smallest such
neighbour. The leaders therefore form the lexicographically first maximal independent set, which can be computed in
parallel (Blelloch, Fineman and Shun 2012).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from namesake.graph.blocks import MAX_BLOCK_EDGES, compute_block_stats, solve_blocks
from namesake.operators.joins import salted_lookup_join
from namesake.runtime import (
    ship_to_executors,
    compute_task_count,
    checkpoint_to_parquet,
)

_ROWS_PER_BATCH = 10_000


def assign_greedy_leaders(
    edges: DataFrame, block_edges: int = MAX_BLOCK_EDGES
) -> DataFrame:
    """Return ``id`` and ``leader`` for every follower vertex. ``edges`` has ``block`` and ``id1 < id2``.

    While any block has more than ``block_edges`` edges, the edges are range-partitioned by block and id. Each
    partition resolves the vertices that do not depend on an unresolved vertex in an earlier partition, and the edges
    incident to the resulting followers are dropped.
    """
    edges = edges.select("block", "id1", "id2")
    unresolved, followers = edges, []
    while (stats := compute_block_stats(unresolved)).largest_block > block_edges:
        num_partitions = compute_task_count(
            edges.sparkSession, stats.edges, block_edges
        )
        followers.append(
            checkpoint_to_parquet(_find_resolved_followers(unresolved, num_partitions))
        )
        unresolved = checkpoint_to_parquet(
            _drop_incident_edges(
                _drop_incident_edges(unresolved, followers[-1], "id1"),
                followers[-1],
                "id2",
            )
        )
    remaining_followers = solve_blocks(
        unresolved, stats, _assign_leaders_in_memory, "id long, leader long"
    )
    if not followers:
        return remaining_followers
    leader_edges = _drop_incident_edges(
        edges,
        reduce(DataFrame.union, followers, remaining_followers.select("id")),
        "id1",
    )
    return leader_edges.groupBy(col("id2").alias("id")).agg(
        F.min("id1").alias("leader")
    )


def _drop_incident_edges(
    edges: DataFrame, vertices: DataFrame, id_col: str
) -> DataFrame:
    return salted_lookup_join(edges, vertices.toDF(id_col), id_col, "left_anti")


def _find_resolved_followers(edges: DataFrame, num_partitions: int) -> DataFrame:
    dependent_vertices = edges.selectExpr("id2 AS id1", "true AS waits").distinct()
    return (
        salted_lookup_join(edges, dependent_vertices, "id1")
        .repartitionByRange(num_partitions, "block", "id2")
        .selectExpr("id2", "id1", "waits IS NULL AS leads")
        .sortWithinPartitions("id2")
        .mapInPandas(_resolve_partition, "id long")
    )


@ship_to_executors
def _resolve_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the ``id2`` vertices that this partition can resolve as followers. Edges must be sorted by ``id2``."""

    def iter_followers() -> Iterator[int]:
        is_leader: dict[int, bool] = {}
        edges = (
            edge
            for batch in batches
            for edge in batch.itertuples(index=False, name=None)
        )
        for vertex, incoming in groupby(edges, key=itemgetter(0)):
            neighbour_states = {
                is_known_leader or is_leader.get(neighbour)
                for _, neighbour, is_known_leader in incoming
            }
            if True in neighbour_states:
                is_leader[vertex] = False
                yield vertex
            elif None not in neighbour_states:
                is_leader[vertex] = True

    follower_ids = iter_followers()
    while ids := list(islice(follower_ids, _ROWS_PER_BATCH)):
        yield pd.DataFrame({"id": ids})


@ship_to_executors
def _assign_leaders_in_memory(edges: pd.DataFrame) -> pd.DataFrame:
    """Scan the edges in ``id1`` order, making ``id1`` the leader of ``id2`` if neither is a follower yet."""
    leader_by_id: dict[int, int] = {}
    for id1, id2 in (
        edges[["id1", "id2"]].sort_values("id1").itertuples(index=False, name=None)
    ):
        if id1 not in leader_by_id:
            leader_by_id.setdefault(id2, id1)
    return pd.DataFrame(
        {"id": list(leader_by_id), "leader": list(leader_by_id.values())}
    )
