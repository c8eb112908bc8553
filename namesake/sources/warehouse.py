"""Parquet tables with atomic writes, so that an interrupted job cannot leave a table partially written.

Every write goes to a new directory, ``<root>/<table>/<number>-<mode>-<run>``, and is committed once Spark has written
its ``_SUCCESS`` marker there. An ``append`` adds to the earlier writes, an ``overwrite`` replaces them all, the mode
``from<n>`` replaces writes numbered n and above, and ``revise`` replaces the individual files listed in its manifest.
Nothing is modified in place or deleted, so writes never affect readers; removing superseded directories is left to the
storage retention policy. Each table supports only one writer at a time.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from namesake.functions.text import is_one_of
from namesake.operators.joins import semi_join_keys
from namesake.runtime import (
    checkpoint,
    resolve_hadoop_path,
    escape_glob_path,
    new_scratch_dir,
)
from namesake.sources.layout import Manifest, find_candidate_partitions
from namesake.sources.stores import Edit, Source, append_all, apply_edits, overwrite_all
from namesake.sources.withdrawals import to_changelog, net_changes, get_active_rows
from namesake.tables import WITHDRAWN, Table

# Compaction factor: this many writes of the same tier are compacted into one directory.
FOLD = 8

_RUN_NAME_PATTERN = r"[\w.-]+"
_WRITE_DIR_PATTERN = re.compile(
    rf"(\d+)-(append|overwrite|revise|from\d+)(?:-({_RUN_NAME_PATTERN}))?"
)
_FOLLOWING_RUN_PATTERN = re.compile(r"following-(\d+)-\w+")
# A file's parent directory and name. Spark uses filters on this expression to prune files before opening any.
_RELATIVE_PATH_EXPR = "substring_index(_metadata.file_path, '/', -2)"


class Write(NamedTuple):
    number: int
    mode: str
    run: str | None
    path: str

    @property
    def first(self) -> int:
        """The number of the oldest write that this write covers."""
        first_by_mode = {"append": self.number, "revise": self.number, "overwrite": 0}
        return int(first_by_mode.get(self.mode, self.mode.removeprefix("from")))


class RewrittenRows(NamedTuple):
    """Rows from the files removed (``before``) and added (``after``) between two versions of a table."""

    before: DataFrame
    after: DataFrame


@dataclass(frozen=True)
class Warehouse:
    """The tables stored under ``root``, on any file system that Spark supports.

    With a ``run`` name, writes are idempotent: each table is written at most once, and a write committed by an earlier
    attempt of the same run is skipped. An interrupted job or a replayed micro-batch can therefore be rerun from the
    start, as long as its input is the same.

    With ``folds``, an append periodically compacts the newest directories together with its own rows, using the schema
    of the table passed to it. After n appends a table has O(log n) directories and O(log n) rewrites per row.

    Each file holds at most ``file_rows`` rows, which bounds how much :meth:`revise` rewrites for one changed row.
    """

    spark: SparkSession
    root: str
    run: str | None = None
    folds: bool = field(default=False, kw_only=True)
    file_rows: int = field(default=1_000_000, kw_only=True)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory, for a dry run."""
        return cls(spark, new_scratch_dir(spark, "warehouse"))

    def for_run(self, run_name: str) -> Warehouse:
        if not re.fullmatch(_RUN_NAME_PATTERN, run_name):
            raise ValueError(
                f"A run name may hold only letters, digits, '_', '.' and '-': {run_name!r}"
            )
        return replace(self, run=run_name)

    def copy_from(self, source: Source, *tables: Table) -> Warehouse:
        overwrite_all(self, {table: source.read(table) for table in tables})
        return self

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows, or return an empty DataFrame if it was never written."""
        return self._scan(table, self.current_writes(table))

    def read_before_run(self, table: Table) -> DataFrame:
        """Read the table's pre-run snapshot, which excludes writes from any attempt of the current run."""
        return self._scan(table, self._before_run(table))

    def read_matching(self, table: Table, batch_df: DataFrame) -> DataFrame:
        """Read the rows of a partitioned table's pre-run snapshot whose partition key appears in ``batch_df``.

        Only the partitions for those keys are read, further pruned by Bloom filter if the table has one.
        :mod:`Retracted <namesake.sources.withdrawals>` entries are excluded, and the ``withdrawn`` column is dropped.
        """
        key = table.partitioned_by
        writes = self._before_run(table)
        if not writes:
            return table.empty(self.spark).drop(WITHDRAWN)
        keys_df = checkpoint(
            batch_df.select(batch_df[key].cast(table.schema[key].dataType)).distinct()
        )
        key_count = keys_df.count()
        manifests = {
            write.path: Manifest.read(self.spark, write.path) for write in writes
        }
        df = self._scan(
            table,
            writes,
            (
                find_candidate_partitions(keys_df, key_count, manifests)
                if key_count
                else []
            ),
        )
        matched_df = semi_join_keys(df, keys_df, key, table.columns, key_count)
        return (
            get_active_rows(matched_df)
            if any(m.withdrawals for m in manifests.values())
            else matched_df.drop(WITHDRAWN)
        )

    def read_standing(self, table: Table) -> DataFrame:
        """Read all active rows in one scan. Equivalent to :meth:`read_matching` for every key."""
        df = self.read_before_run(table)
        retraction_counts = (
            Manifest.read(self.spark, write.path).withdrawals
            for write in self._before_run(table)
        )
        return get_active_rows(df) if any(retraction_counts) else df.drop(WITHDRAWN)

    def count_standing(self, table: Table) -> int:
        """Count the pre-run active rows from manifests alone. The table must only be appended to or overwritten."""
        manifests = (
            Manifest.read(self.spark, write.path) for write in self._before_run(table)
        )
        return sum(manifest.rows - 2 * manifest.withdrawals for manifest in manifests)

    def read_run(self, table: Table) -> DataFrame:
        """Read only the rows that the current run wrote to the table."""
        return self._scan(
            table, self._current(list(filter(self._is_own, self._begun(table))))
        )

    def read_rewritten(self, table: Table, since_version: int) -> RewrittenRows:
        """Read all rows that may have changed since :meth:`version` ``since_version``, skipping unchanged files.

        The directories of that version must not have expired.
        """
        history = self.history(table)
        if since_version and since_version not in (write.number for write in history):
            raise ValueError(
                f"{self.root} holds no version {since_version} of {table.name}."
            )
        previous = self._current(
            [write for write in history if write.number <= since_version]
        )
        current = self._current(history)
        new_writes = [write for write in current if write not in previous]
        shared_paths = [write.path for write in previous if write in current]
        before_df = self._scan(
            table, previous, [write.path for write in previous if write not in current]
        )
        if shared_paths and (replaced_files := self._replaced_by(new_writes)):
            before_df = before_df.union(
                self._scan(table, previous, shared_paths).filter(
                    is_one_of(_RELATIVE_PATH_EXPR, replaced_files)
                )
            )
        return RewrittenRows(
            before_df, self._scan(table, current, [write.path for write in new_writes])
        )

    def exists(self, table: Table) -> bool:
        return any(map(self._is_complete, reversed(self._begun(table))))

    def append(self, table: Table, df: DataFrame) -> None:
        to_compact = (
            _select_writes_to_compact(self.current_writes(table)) if self.folds else []
        )
        if to_compact:
            self._write(
                table,
                self._scan(table, to_compact).union(table.conform(df)),
                f"from{to_compact[0].first}",
            )
        else:
            self._write(table, df, "append")

    def overwrite(self, table: Table, df: DataFrame) -> None:
        self._write(table, df, "overwrite")

    def revise(
        self, table: Table, *edits: Edit, added: DataFrame | None = None
    ) -> None:
        """Apply ``edits`` and insert the ``added`` rows copy-on-write, rewriting only the files with affected rows.

        Finding those files reads only the columns that the edits reference. Nothing is written if there are no changes.
        """
        writes = self.current_writes(table)
        existing_df, files = self._scan(table, writes), []
        if writes and edits:
            affected_dfs = (
                edit.select(
                    existing_df.selectExpr("*", f"{_RELATIVE_PATH_EXPR} AS _file")
                ).select("_file")
                for edit in edits
            )
            files = sorted(
                name
                for name, in reduce(DataFrame.union, affected_dfs).distinct().collect()
            )
        if files:
            self._write(
                table,
                apply_edits(
                    table,
                    existing_df.filter(is_one_of(_RELATIVE_PATH_EXPR, files)),
                    edits,
                    added,
                ),
                "revise",
                files,
            )
        elif added is not None and not (added := checkpoint(added)).isEmpty():
            self.append(table, added)

    def version(self, table: Table) -> int:
        """Return the table version, which starts at 0 and increases with every committed write."""
        return next(
            (
                write.number
                for write in reversed(self._begun(table))
                if self._is_complete(write)
            ),
            0,
        )

    def following(self, table: Table) -> Warehouse:
        """Return a run for writing tables derived from ``table``. Its name records the source :meth:`version`."""
        return self.for_run(f"following-{self.version(table)}-{uuid.uuid4().hex[:8]}")

    def followed_version(self, *derived_tables: Table) -> int | None:
        """Return the source version of ``derived_tables``, or None unless one :meth:`following` run last wrote them all."""
        run_names = {
            writes[-1].run if writes else None
            for writes in map(self.current_writes, derived_tables)
        }
        match = _FOLLOWING_RUN_PATTERN.fullmatch(run_names.pop() or "")
        return int(match[1]) if match and not run_names else None

    def keep_derived(
        self,
        table: Table,
        derived_tables: Sequence[Table],
        transform: Callable[[DataFrame], Mapping[Table, DataFrame]],
    ) -> None:
        """Refresh the tables derived from ``table`` by the row-wise ``transform``, incrementally where possible.

        ``transform`` receives the :meth:`pending_changes`, or all rows on a full refresh, and must preserve the
        ``withdrawn`` column.
        """
        if self.followed_version(*derived_tables) == self.version(table):
            return
        changes_df = self.pending_changes(table, derived_tables)
        if changes_df is None:
            overwrite_all(
                self.following(table), transform(to_changelog(self.read(table)))
            )
        else:
            append_all(
                replace(self.following(table), folds=True), transform(changes_df)
            )

    def pending_changes(
        self, table: Table, derived_tables: Sequence[Table]
    ) -> DataFrame | None:
        """Return the changelog of ``table`` since ``derived_tables`` were refreshed, with removed rows as ``withdrawn``.

        Only appended or revised files are read. None means that a full refresh is needed: the derived tables are
        missing or partially written, their source directories were superseded and may have expired, or they hold more
        retractions than active entries.
        """
        synced_version = self.followed_version(*derived_tables)
        new_writes = (
            []
            if synced_version is None
            else [
                write
                for write in self.current_writes(table)
                if write.number > synced_version
            ]
        )
        if (
            not new_writes
            or new_writes[0].first <= synced_version
            or self._mostly_withdrawn(derived_tables)
        ):
            return None
        if any(write.mode == "revise" for write in new_writes):
            return net_changes(*self.read_rewritten(table, synced_version), table.id)
        return to_changelog(self._scan(table, new_writes))

    def is_written(self, table: Table) -> bool:
        return self.run is not None and any(
            map(self._is_complete, filter(self._is_own, self._begun(table)))
        )

    def history(self, table: Table) -> list[Write]:
        """Return the table's committed writes, oldest first."""
        return list(filter(self._is_complete, self._begun(table)))

    def current_writes(self, table: Table) -> list[Write]:
        """Return the writes in the current snapshot. The manifest of a ``revise`` lists which of their files to skip."""
        return self._current(self._begun(table))

    def _before_run(self, table: Table) -> list[Write]:
        return self._current(
            [write for write in self._begun(table) if not self._is_own(write)]
        )

    def _current(self, writes: list[Write]) -> list[Write]:
        """Select the committed writes still in effect, iterating newest first to avoid accessing superseded ones."""
        current: list[Write] = []
        for write in reversed(writes):
            if (not current or write.number < current[-1].first) and self._is_complete(
                write
            ):
                current.append(write)
        return current[::-1]

    def _mostly_withdrawn(self, tables: Sequence[Table]) -> bool:
        manifests = [
            Manifest.read(self.spark, write.path)
            for table in tables
            for write in self.current_writes(table)
        ]
        retraction_count = sum(manifest.withdrawals for manifest in manifests)
        return (
            retraction_count
            > sum(manifest.rows for manifest in manifests) - 2 * retraction_count
        )

    def _is_own(self, write: Write) -> bool:
        return self.run is not None and write.run == self.run

    def _is_complete(self, write: Write) -> bool:
        file_system, success_marker = resolve_hadoop_path(
            self.spark, f"{write.path}/_SUCCESS"
        )
        return file_system.exists(success_marker)

    def _write(
        self, table: Table, df: DataFrame, mode: str, replaced_files: Sequence[str] = ()
    ) -> None:
        if self.is_written(table):
            return
        all_writes = self._begun(table)
        write_number = all_writes[-1].number + 1 if all_writes else 1
        path = f"{self.root}/{table.name}/{write_number:08d}-{mode}" + (
            f"-{self.run}" if self.run else ""
        )
        df, manifest = table.conform(df), Manifest()
        if table.partitioned_by:
            df = checkpoint(df)
            is_retraction = col(WITHDRAWN) if WITHDRAWN in table.columns else lit(False)
            row_count, retraction_count = df.agg(
                count("*"), count_if(is_retraction)
            ).first()
            manifest = Manifest.for_rows(row_count, table.filtered, retraction_count)
        replace(manifest, replaces=replaced_files).write(self.spark, path)
        if table.filtered:
            manifest.write_filter(df, table.partitioned_by, path)
        writer = (
            manifest.writer(df, table.partitioned_by)
            .mode("append")
            .option("maxRecordsPerFile", self.file_rows)
        )
        self._save(table, writer, path)

    def _save(self, table: Table, writer: DataFrameWriter, path: str) -> None:
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)

    def _scan(
        self, table: Table, writes: list[Write], paths: list[str] | None = None
    ) -> DataFrame:
        """Read the rows of ``writes``, optionally restricted to the directories in ``paths``."""
        paths = [write.path for write in writes] if paths is None else paths
        if not paths:
            return table.empty(self.spark)
        reader = self.spark.read.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(*map(escape_glob_path, paths))
        replaced_files = self._replaced_by(writes)
        return (
            df.filter(~is_one_of(_RELATIVE_PATH_EXPR, replaced_files))
            if replaced_files
            else df
        )

    def _replaced_by(self, writes: list[Write]) -> list[str]:
        manifests = (
            Manifest.read(self.spark, write.path)
            for write in writes
            if write.mode == "revise"
        )
        return [name for manifest in manifests for name in manifest.replaces]

    def _begun(self, table: Table) -> list[Write]:
        """List all writes that have a directory, committed or not, oldest first."""
        file_system, table_dir = resolve_hadoop_path(
            self.spark, f"{self.root}/{table.name}"
        )
        statuses = (
            file_system.listStatus(table_dir) if file_system.exists(table_dir) else ()
        )
        matches = filter(
            None,
            (
                _WRITE_DIR_PATTERN.fullmatch(status.getPath().getName())
                for status in statuses
            ),
        )
        return sorted(
            Write(int(m[1]), m[2], m[3], f"{self.root}/{table.name}/{m[0]}")
            for m in matches
        )


def _select_writes_to_compact(writes: list[Write]) -> list[Write]:
    """Select the newest writes that, together with the next append, cover a power of :data:`FOLD` appends.

    This is tiered compaction: merging a full tier can fill the next one, in which case that tier is merged too.
    """
    appends = list(
        itertools.takewhile(
            lambda write: write.mode not in ("overwrite", "revise"), writes[::-1]
        )
    )[::-1]
    start, tier_size = len(appends), FOLD
    while start >= FOLD - 1 and all(
        write.number - write.first + 1 < tier_size
        for write in appends[start - FOLD + 1 :]
    ):
        start, tier_size = start - FOLD + 1, tier_size * FOLD
    return appends[start:]
