"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import odd_rows
from tests.support.tables import read_rows, write_table
from wirewatch.schemas import TABLE_SCHEMAS
from wirewatch.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Far from UTC, so jobs that depend on the session time zone produce wrong dates and hours.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Directory containing the smallest sample tables."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def _copy_with_edge_case_rows(source_dir: str, target_dir: Path) -> str:
    for name in TABLE_SCHEMAS:
        write_table(
            target_dir,
            name,
            [*read_rows(source_dir, name), *odd_rows.get_edge_case_rows(name)],
        )
    return str(target_dir)


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Directory containing the smallest sample tables plus handwritten edge-case rows."""
    return _copy_with_edge_case_rows(small_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def sample_dir(tmp_path_factory) -> str:
    """Directory containing sample tables large enough for model evaluation, plus edge-case rows."""
    return _copy_with_edge_case_rows(
        f"{os.environ['TEST_DATA_DIR']}/sf0.01", tmp_path_factory.mktemp("large")
    )


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    """Directory in which every table except ``saved_forests`` is empty."""
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name in TABLE_SCHEMAS:
        write_table(
            data_dir,
            name,
            read_rows(small_dir, name) if name == "saved_forests" else [],
        )
    return data_dir
