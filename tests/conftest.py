"""Shared fixtures for the Spark session, source folders and warehouse."""

import os
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from farehouse import Warehouse
from farehouse.session import local_session
from tests.building import (
    Inbox,
    deliver_edge_case_files,
    deliver_empty_files,
    open_warehouse,
)
from tests.comparing import load_duckdb


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # A time zone with daylight saving exposes accidental conversions of wall-clock times to instants.
    config = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
    }
    session = local_session(8, config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample datasets at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    """Return the path to a sample dataset with enough trips for model training."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_database(sample: str) -> duckdb.DuckDBPyConnection:
    return load_duckdb(sample)


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a full set of small source files covering edge cases and data quality issues."""
    inbox = Inbox(spark, tmp_path_factory.mktemp("awkward"))
    deliver_edge_case_files(inbox)
    return inbox.path


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a full set of source files with no rows."""
    inbox = Inbox(spark, tmp_path_factory.mktemp("empty"))
    deliver_empty_files(inbox)
    return inbox.path


@pytest.fixture
def inbox(spark: SparkSession, tmp_path: Path) -> Inbox:
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return open_warehouse(spark, tmp_path / "warehouse")
