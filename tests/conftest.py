"""Shared fixtures for the Spark session, the lake and test data snapshots."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from meterlake.session import build_session
from meterlake.sources.lake import Lake
from tests import awkward
from tests.rows import RUN_TIME, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Use all cores and retry failed tasks once to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    """Create an empty lake with its clock fixed at ``RUN_TIME``."""
    return Lake.at(spark, str(tmp_path / "lake"), clock=lambda: RUN_TIME)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to a snapshot of realistic data."""
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def thin_folder() -> str:
    """Return the path to a small, realistic snapshot in which most groups have very few rows."""
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a snapshot of edge-case rows, ties and hot keys, and return its path."""
    return write_snapshot(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a snapshot of empty tables and return its path."""
    return write_snapshot(tmp_path_factory.mktemp("empty"))


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
