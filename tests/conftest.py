"""Shared fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pytest
from pyspark import SparkContext

from rinkbook.session import build_session
from tests.awkward import write_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
    # A stopped stream's batch callback retains its traceback, which DuckDB would report as a leak on exit.
    SparkContext._gateway.gateway_property.pool.clear()


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Return the directory of the single-league dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the directory of the ten-league dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(small_tables, tmp_path_factory) -> str:
    """Write a corrupted, skewed copy of the single-league dataset and return its directory."""
    return write_dirty_tables(small_tables, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request) -> str:
    """Parametrize a test over the sample and corrupted datasets."""
    return request.getfixturevalue(request.param)
