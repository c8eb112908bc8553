"""Find near-duplicate vectors by comparing within spherical k-means cells (as in SemDeDup, Abbas et al. 2023).

Exact duplicates are collapsed first. Each distinct vector is assigned to its few nearest cells, so that pairs across a
cell boundary are still compared, and a pair is counted only in the first cell it shares. To handle skew, an oversized
cell is split into stripes, and each pair of stripes (a tile) goes to one task, distributing the cell across the
cluster. Each task runs a blocked matrix multiplication and immediately reduces every product to link counts and a
spanning forest, so the full list of pairs is never materialized.

The vectors within half the threshold angle of a centroid form its *core*. By the triangle inequality they are all
linked to each other, so they are counted instead of compared, and the cost of a dense cluster is linear in its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from namesake.graph.components import connected_components, find_component_roots
from namesake.llm.kmeans import to_matrix, fit_centroids, nearest_cells, to_unit_matrix
from namesake.llm.rows import index_range
from namesake.operators.joins import balanced_lookup, find_hot_keys, lookup_join
from namesake.runtime import (
    ship_to_executors,
    compute_task_count,
    checkpoint_to_parquet,
)

_CELL_KEY = ["dimensions", "cell"]
_TILE_KEY = [*_CELL_KEY, "low", "high"]
_COSINES_PER_TASK = 200 << 20
_NO_CORE = -1


@dataclass(frozen=True)
class CellSearchConfig:
    """Settings for the near-duplicate vector search.

    Two vectors are linked if their cosine similarity is at least ``threshold`` and they share one of their ``probes``
    nearest cells.

    n distinct vectors of the same dimension get about 2 √n cells, which balances assignment and comparison cost,
    provided the centroids fit in ``max_centre_bytes``. Centroids are fitted on about ``sample_per_cell`` vectors each.
    Stripe and block sizes affect only performance. Unless ``stripe_rows`` is set, the stripe size grows with the cell
    size, up to ``max_stripe_bytes``.
    """

    threshold: float = 0.95
    probes: int = 5
    sample_per_cell: int = 64
    iterations: int = 4
    max_centre_bytes: int = 1 << 27
    stripe_rows: int | None = None
    max_stripe_bytes: int = 1 << 26
    block_rows: int = 1024

    @property
    def core_cosine(self) -> float:
        """The cosine of half the threshold angle, plus an epsilon to guard against rounding errors."""
        return math.sqrt((1 + self.threshold) / 2) + 1e-9

    def cells(self, vector_count: int, dimensions: int) -> int:
        return max(
            1,
            min(
                math.ceil(2 * math.sqrt(vector_count)),
                self.max_centre_bytes // (8 * dimensions),
            ),
        )

    def rows_per_stripe(self, vector_count: int, dimensions: int) -> int:
        """Return the stripe size, targeting twice the mean cell size.

        A vector is shuffled once per stripe of its cell, so a typical cell must fit in a single stripe.
        """
        target_rows = math.ceil(
            2 * vector_count * self.probes / self.cells(vector_count, dimensions)
        )
        return self.stripe_rows or max(
            self.block_rows, min(target_rows, self.max_stripe_bytes // (8 * dimensions))
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    config: CellSearchConfig = CellSearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the integer id, ``n_links``, ``component_id`` and ``kept`` flag for every row.

    ``n_links`` is the number of other rows directly linked to the row. ``component_id`` is the smallest id in its
    connected component, and the row with that id is kept as the representative. Cosine similarity is computed in
    double precision, and no link falls below the threshold.

    A row has no links and is kept if its id is null, or if its vector is null, empty, zero, or has a null or non-finite
    element. Vectors of different dimensions are never linked. Duplicate rows are all returned and are linked to each
    other; rows with the same id share a component. Vectors are never truncated for assignment or comparison. Empty
    input gives an empty result, and other columns are ignored.
    """
    ids = col(id_column).cast("long")
    vector = col(vector_column)
    digest = struct(
        xxhash64(vector).alias("first"), xxhash64(lit(1), vector).alias("second")
    )
    is_valid = ids.isNotNull() & _is_finite_nonzero(vector)
    rows = vectors.select(
        ids.alias("own_id"),
        when(is_valid, digest).alias("digest"),
        vector.alias("vector"),
    )
    distinct_vectors = checkpoint_to_parquet(
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("own_id").alias("id"),
            F.count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    links = checkpoint_to_parquet(_compare(distinct_vectors, config))

    link_counts = links.groupBy("digest").agg(F.sum("links").alias("links"))
    components = connected_components(
        checkpoint_to_parquet(
            links.filter("root != id").selectExpr("root id1", "id id2").distinct()
        )
    )
    labels = (
        distinct_vectors.drop("vector")
        .join(link_counts, "digest", "left")
        .join(components, "id", "left")
    )
    row_digests = checkpoint_to_parquet(rows.drop("vector"))
    labelled = lookup_join(
        row_digests, labels, "digest", hot=find_hot_keys(row_digests, "digest")
    )
    component = coalesce("component", "id", "own_id")
    return labelled.select(
        col("own_id").alias(id_column),
        expr("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("own_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _compare(distinct_vectors: DataFrame, config: CellSearchConfig) -> DataFrame:
    """Return ``digest``, ``id``, the local ``links`` count and component ``root`` per vector and tile or core."""
    with_dimensions = distinct_vectors.withColumn("dimensions", size("vector"))
    # Safe to collect: the number of distinct dimensions is bounded by the length of the longest vector.
    counts_by_dim = dict(with_dimensions.groupBy("dimensions").count().collect())
    output_template = distinct_vectors.selectExpr(
        "digest", "id", "copies AS links", "id AS root"
    )
    if not counts_by_dim:
        return output_template
    # Vectors with a rare dimension fit in one block, so they are compared in a single cell.
    most_common_dim = max(sorted(counts_by_dim), key=counts_by_dim.get)
    clustered_dims = [
        dim
        for dim, count in counts_by_dim.items()
        if count > config.block_rows or dim == most_common_dim
    ]
    unclustered = with_dimensions.filter(
        ~col("dimensions").isin(clustered_dims)
    ).withColumns(
        {
            "cells": lit([0]),
            "core": lit(_NO_CORE),
            "stripe_rows": lit(config.block_rows),
        }
    )
    clustered_dfs = (
        _assign_cells(
            with_dimensions.filter(f"dimensions = {dim}"),
            counts_by_dim[dim],
            dim,
            config,
        )
        for dim in clustered_dims
    )
    assigned = reduce(DataFrame.union, clustered_dfs, unclustered)

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, config.threshold, config.block_rows)

    tile_links = (
        _partition_into_tiles(assigned)
        .groupBy(*_TILE_KEY)
        .applyInArrow(compare, output_template.schema)
    )
    return tile_links.union(
        _link_core_members(assigned.filter(col("core") != _NO_CORE))
    )


def _assign_cells(
    vectors: DataFrame, count: int, dimensions: int, config: CellSearchConfig
) -> DataFrame:
    """Add the nearest ``cells``, ``core`` and ``stripe_rows`` to ``count`` vectors of the same dimension."""
    cell_count = config.cells(count, dimensions)
    with_sample_keys = vectors.select(
        "vector", col("digest.first").alias("draw"), "digest.second"
    )
    sample = checkpoint_to_parquet(
        with_sample_keys.filter(
            pmod("second", lit(count)) < cell_count * config.sample_per_cell
        )
    )
    centroids = fit_centroids(
        sample, cell_count, dimensions, config.iterations, config.threshold
    )
    assigned = vectors.withColumn(
        "near", nearest_cells(vectors.sparkSession, "vector", centroids, config.probes)
    )
    core = when(
        col("near.cosine") >= config.core_cosine, col("near.cells")[0]
    ).otherwise(_NO_CORE)
    stripe_rows = lit(config.rows_per_stripe(count, dimensions)).alias("stripe_rows")
    return checkpoint_to_parquet(
        assigned.select(*vectors.columns, "near.cells", core.alias("core"), stripe_rows)
    )


def _link_core_members(members: DataFrame) -> DataFrame:
    core_key = ["dimensions", "core"]
    core_stats = checkpoint_to_parquet(
        members.groupBy(*core_key).agg(
            F.sum("copies").alias("rows"), F.min("id").alias("root")
        )
    )
    joined = balanced_lookup(
        members.drop("vector"), core_stats, core_key, "inner", salt_by=["digest"]
    )
    return joined.selectExpr("digest", "id", "rows - copies AS links", "root")


def _partition_into_tiles(assigned: DataFrame) -> DataFrame:
    """Replicate each vector once per cell and tile, then repartition by tile.

    If a cell's largest core fills a stripe, it gets dedicated stripes, which are not paired with each other.
    """
    members = assigned.withColumn("cell", explode("cells"))
    largest_core = expr(
        f"max(IF(core != {_NO_CORE} AND count >= stripe_rows, struct(count, core), NULL)) AS crowd"
    )
    core_counts = members.groupBy(*_CELL_KEY, "stripe_rows", "core").count()
    cell_stats = core_counts.groupBy(*_CELL_KEY, "stripe_rows").agg(
        F.sum("count").alias("rows"), largest_core
    )
    cell_layouts = checkpoint_to_parquet(
        cell_stats.selectExpr(
            *_CELL_KEY,
            "crowd.core AS crowd",
            "pow(stripe_rows, 2) AS cosines",
            f"int(ceil(coalesce(crowd.count, 0) / stripe_rows)) AS crowded",
            f"int(ceil((rows - coalesce(crowd.count, 0)) / stripe_rows)) AS loose",
        )
    )
    tile_count, cosines_per_tile = cell_layouts.selectExpr(
        "sum(loose * (loose + 1L) div 2 + bigint(loose) * crowded)",
        "bigint(max(cosines))",
    ).first()
    striped = balanced_lookup(
        members, cell_layouts, _CELL_KEY, "inner", salt_by=["digest"]
    ).select(
        *members.columns,
        expr(
            "IF(core = crowd, loose + pmod(hash(digest), crowded), pmod(hash(digest), loose)) AS stripe"
        ),
        explode(index_range(expr("IF(core = crowd, loose, loose + crowded)"))).alias(
            "other"
        ),
    )
    tiles = striped.withColumns(
        {"low": least("stripe", "other"), "high": greatest("stripe", "other")}
    )
    tiles_per_task = max(1, _COSINES_PER_TASK // cosines_per_tile)
    return tiles.repartition(
        compute_task_count(assigned.sparkSession, tile_count, tiles_per_task),
        *_TILE_KEY,
    )


@ship_to_executors
def _compare_tile(tile: pa.Table, threshold: float, block_rows: int) -> pa.Table:
    cell = tile["cell"][0].as_py()
    cells = to_matrix(tile["cells"], len(tile["cells"][0]))
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    forest = np.empty((0, 2), np.int64)
    for left, right in _find_similar_pairs(tile, threshold, block_rows):
        for probe_cells in cells.T:
            shares_earlier_cell = (probe_cells[left] < cell) & (
                cells[right] == probe_cells[left, None]
            ).any(axis=1)
            left = left[~shares_earlier_cell]
            right = right[~shares_earlier_cell]
        if len(left):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            forest = np.column_stack(
                find_component_roots(
                    np.concatenate([forest, np.column_stack([left, right])])
                )
            )
    linked_indices, root_indices = forest.T
    linked_rows = tile.select(["digest", "id"]).take(linked_indices)
    return linked_rows.append_column(
        "links", pa.array(link_counts[linked_indices])
    ).append_column("root", tile["id"].take(root_indices))


def _find_similar_pairs(
    tile: pa.Table, threshold: float, block_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of a tile's similar pairs, one block pair at a time, excluding pairs in the same core."""
    dimensions, low, high = (
        tile[name][0].as_py() for name in ("dimensions", "low", "high")
    )
    unit_vectors = to_unit_matrix(tile["vector"], dimensions)
    stripes = tile["stripe"].to_numpy()
    cores = tile["core"].to_numpy()

    def split_into_blocks(stripe: int) -> list[np.ndarray]:
        indices = np.flatnonzero(stripes == stripe)
        return np.split(indices, range(block_rows, len(indices), block_rows))

    block_pairs = (
        combinations_with_replacement(split_into_blocks(low), 2)
        if low == high
        else product(split_into_blocks(low), split_into_blocks(high))
    )
    for left, right in block_pairs:
        in_same_core = (cores[left, None] == cores[right]) & (cores[right] != _NO_CORE)
        is_similar = (
            unit_vectors[left] @ unit_vectors[right].T >= threshold
        ) & ~in_same_core
        left_offsets, right_offsets = np.nonzero(
            np.triu(is_similar, 1) if left is right else is_similar
        )
        yield left[left_offsets], right[right_offsets]
