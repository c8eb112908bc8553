"""Source and store interfaces for jobs, shared write helpers, and a read-only Parquet export source."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from namesake.operators.joins import (
    balanced_lookup,
    fits_broadcast,
    prefilter_by_keys,
    split_by_prefilter,
)
from namesake.runtime import (
    checkpoint,
    escape_glob_path,
    run_concurrently,
    checkpoint_to_parquet,
)
from namesake.tables import Table


@dataclass(frozen=True)
class Edit:
    """A row-level update or delete. Materialize the DataFrames that define it, since they are read repeatedly."""

    select: Callable[[DataFrame], DataFrame]
    """Selects the rows affected by the edit."""
    apply: Callable[[DataFrame], DataFrame]
    """Applies the edit to any subset of the table's rows and returns the result."""

    @classmethod
    def remove_where(cls, condition: Column) -> Edit:
        return cls(
            lambda rows: rows.filter(condition),
            lambda rows: rows.filter(~condition.eqNullSafe(True)),
        )

    @classmethod
    def remove(cls, key: str, keys_df: DataFrame) -> Edit:
        """Delete the rows whose ``key`` appears in ``keys_df``."""
        join = _make_lookup_join(key, keys_df.toDF(key))
        return cls(partial(join, "left_semi"), partial(join, "left_anti"))

    @classmethod
    def assign(cls, column: str, key: str, updates_df: DataFrame) -> Edit:
        """Update ``column`` from ``updates_df``, whose two columns are a unique ``key`` and the new value."""
        join = _make_lookup_join(key, updates_df.toDF(key, "_assigned"))

        def apply(rows: DataFrame) -> DataFrame:
            return (
                join("left", rows)
                .withColumn(column, coalesce("_assigned", column))
                .drop("_assigned")
            )

        return cls(partial(join, "left_semi"), apply)


def _make_lookup_join(
    key: str, lookup_df: DataFrame
) -> Callable[[str, DataFrame], DataFrame]:
    count = lookup_df.count()
    lookup = partial(balanced_lookup, table=lookup_df, on=key, count=count)

    def join(how: str, rows: DataFrame) -> DataFrame:
        if fits_broadcast(count):
            return lookup(rows, how=how)
        candidates_df, unmatched_df = split_by_prefilter(
            rows,
            lookup_df.select(lookup_df[key].cast(rows.schema[key].dataType)),
            [key],
            count,
        )
        joined_df = lookup(candidates_df, how=how, salt_by=rows.columns[:2])
        return (
            joined_df
            if how == "left_semi"
            else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        )

    return join


def apply_edits(
    table: Table, rows: DataFrame, edits: Sequence[Edit], added: DataFrame | None
) -> DataFrame:
    """Apply ``edits`` in order to ``rows`` of ``table``, then union the result with ``added``, if given."""
    for edit in edits:
        rows = edit.apply(rows)
    return rows if added is None else table.conform(rows).union(table.conform(added))


class Source(Protocol):
    spark: SparkSession

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` with its declared schema."""


class Store(Source, Protocol):
    """A warehouse or database with atomic writes."""

    def exists(self, table: Table) -> bool:
        """Return whether ``table`` exists."""

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append ``rows`` to ``table``. Like :meth:`overwrite`, this creates a missing table with its declared schema."""

    def overwrite(self, table: Table, rows: DataFrame) -> None:
        """Replace the contents of ``table`` with ``rows``, which may be derived from the table itself."""

    def revise(
        self, table: Table, *edits: Edit, added: DataFrame | None = None
    ) -> None:
        """Atomically apply ``edits`` to the stored rows and append the ``added`` rows."""

    def is_written(self, table: Table) -> bool:
        """Return whether an earlier attempt of the current run already committed its write to ``table``."""


def append_missing(store: Store, table: Table, rows: DataFrame) -> None:
    """Append only the ``rows`` that are not already in the table."""
    if store.exists(table):
        rows = checkpoint(table.conform(rows))
        rows = rows.exceptAll(prefilter_by_keys(store.read(table), rows, table.columns))
    store.append(table, rows)


def upsert(store: Store, table: Table, rows: DataFrame) -> None:
    """Insert or replace ``rows`` by ID. Unchanged rows are not written."""
    rows = checkpoint_to_parquet(table.conform(rows))
    changed_df = checkpoint_to_parquet(
        rows.exceptAll(prefilter_by_keys(store.read(table), rows, [table.id]))
    )
    store.revise(
        table, Edit.remove(table.id, changed_df.select(table.id)), added=changed_df
    )


def overwrite_all(store: Store, contents: Mapping[Table, DataFrame]) -> None:
    """Overwrite several tables concurrently."""
    run_concurrently(
        store.spark,
        *(partial(store.overwrite, table, rows) for table, rows in contents.items()),
    )


def append_all(store: Store, rows_by_table: Mapping[Table, DataFrame]) -> None:
    """Append to several tables concurrently. The tables must not reference each other."""
    run_concurrently(
        store.spark,
        *(partial(store.append, table, rows) for table, rows in rows_by_table.items()),
    )


@dataclass(frozen=True)
class Export:
    """A read-only directory with one ``<table>.parquet`` file or subdirectory per table."""

    spark: SparkSession
    folder: str

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self._path(table))

    def read_as_delivered(self, table: Table) -> DataFrame:
        """Read ``table`` with the schema of its files. Unlike :meth:`read`, this does not null-fill missing columns."""
        return self.spark.read.parquet(self._path(table))

    def _path(self, table: Table) -> str:
        return escape_glob_path(f"{self.folder}/{table.export_name}.parquet")
