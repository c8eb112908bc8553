"""Helpers for joining documents without requiring unique ids or risking column name collisions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    isnull,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it in a higher-order function."""
    return transform(array(value), lambda x: body(x))[0]


def index_range(count: Column, step: int = 1) -> Column:
    """Return ``range(0, count, step)`` as an array, which is empty if ``count`` is null or not positive."""
    return when(count > 0, sequence(lit(0), count - 1, lit(step))).otherwise(
        array().cast("array<int>")
    )


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a 128-bit surrogate key that tolerates null or duplicate ids. Only duplicate rows share a key."""
    hash_inputs = [
        expr for name in content_columns for expr in (isnull(name), col(name))
    ]
    # Use nullable fields to match the schema read back from Parquet. Otherwise a join adds a cast and an extra shuffle.
    return struct(xxhash64(id_column), xxhash64(*hash_inputs)).cast(
        "struct<id_hash: long, content_hash: long>"
    )


def pack_rows(df: DataFrame, **columns: Column | str) -> DataFrame:
    """Nest all columns of ``df`` in a ``row`` struct to avoid name collisions, and add the working ``columns``."""
    aliased = (
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    )
    return df.select(struct("*").alias("row"), *aliased)


def unpack_rows(packed_df: DataFrame, **columns: Column | str) -> DataFrame:
    """Flatten the ``row`` struct. Each of ``columns`` replaces the column of the same name or is appended."""
    new_columns = {
        name.lower(): (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    }
    row_columns = [
        new_columns.pop(name.lower(), col("row")[name].alias(name))
        for name in packed_df.schema["row"].dataType.names
    ]
    return packed_df.select(*row_columns, *new_columns.values())
