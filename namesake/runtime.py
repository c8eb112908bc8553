"""Spark session setup and reliable checkpointing of intermediate results, so they survive executor loss."""

from __future__ import annotations

import math
import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")
Function = TypeVar("Function", bound=Callable)

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and micro-batches rerun the same stages. These settings let them reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}
# Thread-local Spark property holding the staging directory for Parquet checkpoints. Child threads inherit it.
_STAGING_DIR_KEY = "namesake.stepFolder"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("namesake").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return the number of tasks needed for ``rows`` at ``rows_per_task`` each, with at least one task per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a one-row DataFrame for building placeholder rows, which preserve empty groups in an aggregation."""
    return spark.range(1, numPartitions=1)


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate results, ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="namesake-")
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` in the checkpoint directory. Use this for results that are read more than once."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back. Use this for iteration state or wide join results.

    A regular :func:`checkpoint` inherits its plan's size estimate, and these estimates multiply with every join.
    A Parquet table is planned from its actual size and supports column pruning.
    """
    spark = rows.sparkSession
    staging_dir = spark.sparkContext.getLocalProperty(
        _STAGING_DIR_KEY
    ) or get_checkpoint_dir(spark)
    path = f"{staging_dir}/step-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob_path(path))


@contextmanager
def parquet_checkpoint_scope(spark: SparkSession) -> Iterator[None]:
    """Redirect :func:`checkpoint_to_parquet` output to a new staging directory that is deleted on exit.

    The block must save its results elsewhere. This keeps a stream or pipeline from filling the checkpoint directory.
    """
    sc = spark.sparkContext
    staging_dir = new_scratch_dir(spark, "steps")
    previous_dir = sc.getLocalProperty(_STAGING_DIR_KEY)
    file_system, path = resolve_hadoop_path(spark, staging_dir)
    file_system.mkdirs(path)
    sc.setLocalProperty(_STAGING_DIR_KEY, staging_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_STAGING_DIR_KEY, previous_dir)
        file_system.delete(path, True)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that none is blocked by another's straggler tasks."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_to_executors(function: Function) -> Function:
    """Pickle ``function`` and its module's helpers by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
