"""Spherical k-means (Dhillon and Modha 2001): cluster vectors into cells by cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from namesake.runtime import ship_to_executors

# Maximum number of vector-centroid similarities a task holds in memory at once.
_DOT_PRODUCTS_PER_BATCH = 1 << 22


def fit_centroids(
    sample: DataFrame,
    cells: int,
    dimensions: int,
    iterations: int,
    max_cosine: float = 1.0,
) -> np.ndarray:
    """Fit up to ``cells`` unit centroids on a materialized ``sample`` with ``vector`` and pseudo-random ``draw`` columns.

    Centroids are initialized from the vectors with the smallest ``draw`` values. In each iteration, tasks sum their
    vectors by nearest centroid, and only the totals are collected. The centroid of an empty cell is left unchanged.

    A dense cluster of near-duplicates seeds many centroids, which would split it arbitrarily. Before the last
    iteration, a centroid is therefore dropped if its cosine similarity to an earlier one exceeds ``max_cosine``.
    """
    centroids = to_unit_matrix(
        sample.orderBy("draw").limit(cells).select("vector").toArrow()["vector"],
        dimensions,
    )
    for remaining in reversed(range(iterations)):
        centroids = _update_centroids(
            centroids if remaining else _deduplicate_centroids(centroids, max_cosine),
            sample,
        )
    return centroids


def nearest_cells(
    spark: SparkSession, vector: Column | str, centres: np.ndarray, count: int
) -> Column:
    """Return a struct of a vector's ``count`` nearest ``cells``, in order, and its ``cosine`` to the nearest centroid."""
    broadcast_centroids = spark.sparkContext.broadcast(centres)

    @arrow_udf("cells array<int>, cosine double")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        unit_vectors = to_unit_matrix(vectors, broadcast_centroids.value.shape[1])
        cells = _find_nearest_centroids(unit_vectors, broadcast_centroids.value, count)
        cosines = (unit_vectors * broadcast_centroids.value[cells[:, 0]]).sum(axis=1)
        return pa.StructArray.from_arrays(
            [to_list_array(cells), cosines], ["cells", "cosine"]
        )

    return find_nearest(vector)


def _update_centroids(centres: np.ndarray, sample: DataFrame) -> np.ndarray:
    broadcast_centroids = sample.sparkSession.sparkContext.broadcast(centres)
    partial_sums = sample.select("vector").mapInArrow(
        partial(_sum_vectors_by_cell, centres=broadcast_centroids),
        "cell int, sum array<double>",
    )
    totals = (
        partial_sums.groupBy("cell")
        .applyInArrow(_merge_partial_sums, partial_sums.schema)
        .toArrow()
    )
    broadcast_centroids.unpersist()
    updated = np.zeros_like(centres)
    updated[totals["cell"].to_numpy()] = to_unit_matrix(totals["sum"], centres.shape[1])
    return np.where(updated.any(axis=1, keepdims=True), updated, centres)


def _deduplicate_centroids(centres: np.ndarray, max_cosine: float) -> np.ndarray:
    batch_size = max(1, _DOT_PRODUCTS_PER_BATCH // len(centres))
    duplicate_masks = [
        np.tril(
            centres[start : start + batch_size] @ centres[: start + batch_size].T
            > max_cosine,
            start - 1,
        ).any(axis=1)
        for start in range(0, len(centres), batch_size)
    ]
    return centres[~np.concatenate(duplicate_masks)]


@ship_to_executors
def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert finite vectors of size ``dimensions`` to L2-normalized float64 rows. Zero vectors are left unchanged."""
    matrix = to_matrix(vectors, dimensions).astype(np.float64)
    # Rescale first, since squaring very large or very small elements would overflow or underflow.
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    np.divide(matrix, max_abs, out=matrix, where=max_abs > 0)
    return np.divide(
        matrix,
        np.linalg.norm(matrix, axis=1, keepdims=True),
        out=matrix,
        where=max_abs > 0,
    )


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return list_array.flatten().to_numpy().reshape(len(list_array), width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centres: np.ndarray, count: int
) -> np.ndarray:
    nearest = []
    for batch in np.array_split(
        unit_vectors, 1 + len(unit_vectors) * len(centres) // _DOT_PRODUCTS_PER_BATCH
    ):
        order = np.argpartition(-batch @ centres.T, range(min(count, len(centres))))
        nearest.append(order[:, :count].astype(np.int32))
    return np.concatenate(nearest)


def _sum_vectors_by_cell(
    batches: Iterator[pa.RecordBatch], centres: Broadcast
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros_like(centres.value)
    for batch in batches:
        unit_vectors = to_unit_matrix(batch["vector"], sums.shape[1])
        np.add.at(
            sums,
            _find_nearest_centroids(unit_vectors, centres.value, 1)[:, 0],
            unit_vectors,
        )
    cells = np.flatnonzero(sums.any(axis=1)).astype(np.int32)
    yield pa.record_batch({"cell": cells, "sum": to_list_array(sums[cells])})


def _merge_partial_sums(sums: pa.Table) -> pa.Table:
    total = to_matrix(sums["sum"], len(sums["sum"][0])).sum(axis=0, keepdims=True)
    return pa.table({"cell": sums["cell"][:1], "sum": to_list_array(total)})
