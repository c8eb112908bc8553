"""Test the warehouse, the database, and the shared checkpoint directory."""

import datetime
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from namesake.runtime import (
    parquet_checkpoint_scope,
    run_concurrently,
    get_checkpoint_dir,
    checkpoint_to_parquet,
)
from namesake.sources.stores import append_missing
from namesake.sources.warehouse import Warehouse
from namesake.tables import APPLICANT, CONTACT, LABELS, REQUEST
from tests.samples import applicant
from tests.support import InjectedFailure, to_multiset, make_df, make_failing_warehouse


def test_warehouse_reads_only_committed_writes(spark, warehouse):
    assert not warehouse.exists(LABELS) and warehouse.read(LABELS).collect() == []
    warehouse.append(LABELS, make_df(spark, LABELS, [(1, 1)]))
    append_missing(warehouse, LABELS, make_df(spark, LABELS, [(1, 1), (2, 1)]))
    with pytest.raises(InjectedFailure):
        make_failing_warehouse(warehouse, LABELS).overwrite(
            LABELS, make_df(spark, LABELS, [(3, 3)])
        )
    snapshot = warehouse.read(LABELS)
    warehouse.overwrite(LABELS, snapshot.filter("applicantid = 2"))
    assert to_multiset(snapshot) == to_multiset([(1, 1), (2, 1)])
    assert warehouse.read(LABELS).collect() == [(2, 1)]


def test_writes_are_idempotent_per_run_and_table(spark, warehouse):
    warehouse.append(LABELS, make_df(spark, LABELS, [(1, 1)]))
    run = warehouse.for_run("night-1")
    for _ in range(2):
        run.append(LABELS, make_df(spark, LABELS, [(2, 2)]))
    assert to_multiset(warehouse.read(LABELS)) == to_multiset([(1, 1), (2, 2)])
    assert run.read_before_run(LABELS).collect() == [(1, 1)]
    assert run.read_run(LABELS).collect() == [(2, 2)]
    assert not warehouse.for_run("night-10").is_written(LABELS)
    with pytest.raises(ValueError):
        warehouse.for_run("../elsewhere")


@pytest.mark.parametrize("name", ["w[1]", "w{a,b}*?"])
def test_warehouse_path_may_contain_glob_characters(spark, tmp_path, name):
    warehouse = Warehouse(spark, str(tmp_path / name))
    warehouse.append(LABELS, make_df(spark, LABELS, [(1, 1)]))
    assert warehouse.exists(LABELS) and warehouse.read(LABELS).collect() == [(1, 1)]


def test_compaction_limits_directory_count_across_appends(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("namesake.sources.warehouse.FOLD", 3)
    directory_counts = []
    for number in range(14):
        run = replace(warehouse.for_run(f"batch-{number}"), folds=True)
        for _ in range(2):
            run.append(LABELS, make_df(spark, LABELS, [(number, 0)]))
        assert run.read_before_run(LABELS).count() == number
        directory_counts.append(len(warehouse.current_writes(LABELS)))
    assert directory_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2, 3, 4]
    assert to_multiset(warehouse.read(LABELS)) == to_multiset(
        (number, 0) for number in range(14)
    )


def test_checkpoint_scope_deletes_only_its_own_checkpoints(spark):
    def write_checkpoint() -> Path:
        return Path(
            urlparse(checkpoint_to_parquet(spark.range(1)).inputFiles()[0]).path
        )

    unscoped_path = write_checkpoint()
    with parquet_checkpoint_scope(spark):
        scoped_paths = [write_checkpoint(), *run_concurrently(spark, write_checkpoint)]
        assert all(path.exists() for path in scoped_paths)
    assert (
        unscoped_path.exists()
        and write_checkpoint().exists()
        and not any(path.exists() for path in scoped_paths)
    )


def test_null_in_required_column_fails_write(spark, warehouse):
    with pytest.raises(PySparkException, match="uapplicantid may not be null"):
        warehouse.append(LABELS, make_df(spark, LABELS, [(1, None)]))
    assert not warehouse.exists(LABELS)


def test_cluster_requires_configured_checkpoint_dir():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
