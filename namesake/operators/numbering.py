"""Number rows in a given order without shuffling a whole table or a skewed group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from namesake.runtime import checkpoint, compute_task_count, checkpoint_to_parquet

# monotonically_increasing_id() stores the row number in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33
ROWS_PER_RANGE = 250_000


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort keys with nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def next_id(table: DataFrame | None, column: str) -> int:
    """Return the largest existing id plus one, or 1 if there are no ids."""
    max_id = None if table is None else table.agg(F.max(column)).first()[0]
    return 1 if max_id is None else max_id + 1


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their 1-based row number in ``place``.

    Spark also applies the window group limit before the shuffle, so each task sends only a few rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {count}")


def add_sequential_ids(
    df: DataFrame, order_by: Sequence[Column | str], id_column: str, start: int = 1
) -> DataFrame:
    """Add ``id_column`` with consecutive ids from ``start``, in ``order_by`` order.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the partition sizes are collected,
    to compute each partition's offset. Checkpointing to Parquet keeps the ids stable if a task is retried.

    Spark collects a sample per partition to find the range bounds, so the partition count is based on the row count of
    ``df`` rather than on the session's shuffle partitions, which are sized for its largest table.
    """
    df = checkpoint(df)
    partitioned = df.repartitionByRange(
        compute_task_count(df.sparkSession, df.count(), ROWS_PER_RANGE), *order_by
    )
    numbered = checkpoint_to_parquet(
        partitioned.sortWithinPartitions(*order_by).withColumn(
            id_column, monotonically_increasing_id()
        )
    )
    partition_expr = f"CAST(shiftright({id_column}, {_ROW_BITS}) AS INT)"
    partition_sizes = dict(numbered.groupBy(expr(partition_expr)).count().collect())
    offsets = []
    for partition_id in range(max(partition_sizes, default=0) + 1):
        offsets.append(f"{start - (partition_id << _ROW_BITS)}L")
        start += partition_sizes.get(partition_id, 0)
    return numbered.withColumn(
        id_column, expr(f"{id_column} + array({', '.join(offsets)})[{partition_expr}]")
    )
