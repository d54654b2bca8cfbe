"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from ordermart.session import build_session
from ordermart.sources.tables import TABLE_COLUMNS
from tests.awkward_rows import with_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a deliberately non-UTC Spark session, since results must not depend on the session time zone."""
    session = build_session(
        "ordermart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    yield session
    session.stop()


def _data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory containing the small tables with handwritten edge-case rows appended."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for table in TABLE_COLUMNS:
        rows = with_edge_case_rows(table, pq.read_table(f"{small_dir}/{table}.parquet"))
        pq.write_table(rows, data_dir / f"{table}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory containing an empty copy of every raw table."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLE_COLUMNS:
        pq.write_table(
            pq.read_schema(f"{small_dir}/{table}.parquet").empty_table(),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)
