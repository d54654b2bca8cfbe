"""Helpers for comparing Spark results with expected rows and with cross-check SQL run in DuckDB."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermart.crosscheck import prepend_shared_definitions
from ordermart.sources.tables import TABLE_COLUMNS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    for table in TABLE_COLUMNS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    """Run a query in DuckDB with the shared SQL definitions prepended, and return its rows."""
    return connect_duckdb(data_dir).sql(prepend_shared_definitions(sql)).fetchall()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        tuple(map(_normalize_timestamp, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_rows_equal(result: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    expected_rows = sorted(
        rows_of(expected) if isinstance(expected, DataFrame) else expected,
        key=_sort_key,
    )
    actual_rows = sorted(rows_of(result), key=_sort_key)
    differences = [
        pair for pair in zip(actual_rows, expected_rows) if not _rows_equal(*pair)
    ]
    assert (
        not differences
    ), f"{len(differences)} rows differ; the first (actual, expected): {differences[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert result.columns == expected.column_names
    assert_rows_equal(result, rows_of(expected))


def _normalize_timestamp(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ],
        repr(row),
    )


def _rows_equal(actual: tuple, expected: tuple) -> bool:
    return len(actual) == len(expected) and all(map(_values_equal, actual, expected))


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-12)
    return actual == expected
