"""Finish small parts of a graph inside tasks.

An edge table has ``id1``, ``id2`` and a ``block`` that no path leaves, such as the zone. A block of a measured,
bounded size is cheapest to solve in memory. Each algorithm works with joins until its blocks are that small.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from namesake.runtime import compute_task_count

# The most edges of one block that a task takes on: some tens of megabytes, and seconds of work.
MAX_BLOCK_EDGES = 1_000_000


class BlockStats(NamedTuple):
    edges: int
    largest_block: int


def compute_block_stats(edges: DataFrame, scope: Sequence[str] = ()) -> BlockStats:
    sizes = edges.groupBy("block", *scope).count()
    return BlockStats(
        *(value or 0 for value in sizes.agg(F.sum("count"), F.max("count")).first())
    )


def solve_blocks(
    edges: DataFrame,
    load: BlockStats,
    solver: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Give ``solver`` the edges of whole blocks, packed into groups of about :data:`BLOCK_EDGES` or fewer."""
    groups = compute_task_count(edges.sparkSession, load.edges, MAX_BLOCK_EDGES)
    packed = edges.withColumn(
        "block", pmod(F.hash("block"), lit(groups))
    ).repartitionById(groups, "block")
    return packed.groupBy("block", *scope).applyInPandas(solver, schema)


def symmetrize_edges(edges: DataFrame, *columns: str) -> DataFrame:
    """Each edge twice, as ``id`` and ``neighbour``, with ``columns``."""
    ends = "inline(array(struct(id1 AS id, id2 AS neighbour), struct(id2 AS id, id1 AS neighbour)))"
    return edges.selectExpr(ends, *columns)
