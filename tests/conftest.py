from __future__ import annotations

import os
from pathlib import Path

import pytest

from namesake.runtime import build_session
from namesake.sources.stores import Export
from namesake.sources.warehouse import Warehouse
from tests import samples


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        # Some tests aggregate metrics over hundreds of stages, which Spark would evict too early by default.
        "spark.ui.retainedJobs": "100000",
        "spark.ui.retainedStages": "100000",
        "spark.sql.ui.retainedExecutions": "20",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the given tables.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(data_dir, tmp_path_factory) -> str:
    """Return a directory with the smallest input dataset plus the edge-case rows from :mod:`tests.samples`."""
    export_dir = tmp_path_factory.mktemp("export")
    samples.write_edge_case_export(data_dir / "sf0.001", export_dir)
    return str(export_dir)


@pytest.fixture(scope="session")
def export(spark, odd_folder) -> Export:
    return Export(spark, odd_folder)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
