"""Helpers for Python code that runs inside Spark tasks."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from namesake.runtime import ship_to_executors

RowFunction = Callable[[Iterator[tuple]], Iterable[tuple]]

_ROWS_PER_BATCH = 4096
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def arrow_batch_limit(spark: SparkSession, batch_bytes: int) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to about ``batch_bytes``. A larger row is still sent whole.

    A task holds several copies of its batch off-heap, where Spark can neither track nor spill them.
    """
    previous_limit = spark.conf.get(_BATCH_BYTES_CONF)
    spark.conf.set(_BATCH_BYTES_CONF, batch_bytes)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_CONF, previous_limit)


def map_rows(df: DataFrame, function: RowFunction, schema: str) -> DataFrame:
    """Stream each partition through ``function`` as tuples, using Arrow batches for serialization."""
    return df.mapInArrow(
        partial(_map_batches, function, to_arrow_schema(StructType.fromDDL(schema))),
        schema,
    )


@ship_to_executors
def _map_batches(
    function: RowFunction, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for results in itertools.batched(function(rows), _ROWS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*results))), schema=schema)


def iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield slices of ``texts`` of about ``chunk_bytes`` each, to bound task memory. A text is never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    boundaries = 1 + np.flatnonzero(np.diff(end_offsets // chunk_bytes))
    return itertools.starmap(
        slice, itertools.pairwise([0, *boundaries.tolist(), len(texts)])
    )


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, for consecutive groups of the given ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
