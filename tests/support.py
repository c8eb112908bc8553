"""Test helpers for building small DataFrames, comparing results and injecting job failures."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from namesake.sources.warehouse import Warehouse
from namesake.tables import Table


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def make_df(
    spark: SparkSession, table_or_ddl: Table | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from a table definition or DDL schema. Columns missing from a dict row are null."""
    schema = (
        StructType.fromDDL(table_or_ddl)
        if isinstance(table_or_ddl, str)
        else table_or_ddl.schema
    )
    return spark.createDataFrame(make_arrow_table(schema, rows))


def read_exported_rows(export_dir: str | Path, table: Table) -> list[dict]:
    return pq.read_table(f"{export_dir}/{table.export_name}.parquet").to_pylist()


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset. Doubles are rounded to 12 decimal places because their sums are order-dependent."""

    def normalize(value):
        return (
            f"{value:.12f}"
            if isinstance(value, float)
            else tuple(value) if isinstance(value, list) else value
        )

    return Counter(
        tuple(map(normalize, row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def project_to_multiset(rows: Iterable[dict], columns: Iterable[str]) -> Counter:
    return to_multiset([row.get(name) for name in columns] for row in rows)


def assert_matches_sql(result_df: DataFrame, sql: str, input_dir: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        expected = connection.sql(sql)
        assert result_df.columns == list(expected.columns)
        assert to_multiset(result_df) == to_multiset(expected.fetchall())


@contextmanager
def override_conf(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def capture_job_metrics(spark: SparkSession):
    """Yield a counter that is populated on exit with metrics for the jobs run inside the block.

    Its keys are ``read`` and ``shuffled`` (row counts), ``shuffled_bytes``, and ``result_bytes`` (sent to the driver).
    """
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {job_stage_id for job in jobs for job_stage_id in job.stageIds}:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
        metrics.update(
            shuffled_bytes=stage.shuffleWriteBytes(), result_bytes=stage.resultSize()
        )


class InjectedFailure(Exception):
    """Raised by a test to simulate a job failure."""


@dataclass(frozen=True)
class FailingWarehouse(Warehouse):
    """Warehouse that simulates a crash by writing one table without its ``_SUCCESS`` marker and then raising."""

    stop_in: str = ""
    after_writes: int = 0

    def _save(self, table: Table, writer: DataFrameWriter, path: str) -> None:
        if table.name != self.stop_in or len(self.history(table)) < self.after_writes:
            return super()._save(table, writer, path)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(path)
        raise InjectedFailure


def make_failing_warehouse(
    warehouse: Warehouse, table: Table, after_writes: int = 0
) -> Warehouse:
    return FailingWarehouse(
        warehouse.spark, warehouse.root, warehouse.run, table.name, after_writes
    )
