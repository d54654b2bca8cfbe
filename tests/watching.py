"""Helpers to capture a job's file scans, and its writes and shuffles with automatic broadcast joins disabled."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from threading import Lock
from typing import NamedTuple
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.builders import settings


class CapturedWrite(NamedTuple):
    """A Parquet write: its path, column types, the table's row count afterwards, and the columns of each shuffle."""

    path: str
    types: dict[str, str]
    rows: int
    shuffles: list[set[str]]


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle in the DataFrame's physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan.getvalue(), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@contextmanager
def watched_writes(spark: SparkSession) -> Iterator[list[CapturedWrite]]:
    """Capture the Parquet writes made within the context, with automatic broadcast joins disabled."""
    writes = []
    write_parquet = DataFrameWriter.parquet
    explain_lock = Lock()

    def write_spy(writer: DataFrameWriter, path: str, **options) -> None:
        with explain_lock:
            shuffles = get_shuffle_columns(writer._df)
        write_parquet(writer, path, **options)
        row_count = sum(
            pq.read_metadata(file).num_rows
            for file in Path(path.removeprefix("file:")).rglob("*.parquet")
        )
        writes.append(CapturedWrite(path, dict(writer._df.dtypes), row_count, shuffles))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with patch.object(DataFrameWriter, "parquet", write_spy):
            yield writes


@contextmanager
def watched_scans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the first path of each file scan planned for a count, collect or Parquet write within the context."""
    scan_paths = []
    dataframe_cls = type(spark.range(0))

    def patch_action(cls: type, method_name: str):
        original_action = getattr(cls, method_name)

        def action_spy(instance, *args, **kwargs):
            df = instance._df if cls is DataFrameWriter else instance
            plan = df._jdf.queryExecution().sparkPlan().toString()
            scan_paths.extend(
                re.findall(r"Location: \w+\(\d+ paths\)\[([^,\]]+)", plan)
            )
            return original_action(instance, *args, **kwargs)

        return patch.object(cls, method_name, action_spy)

    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        with patch_action(DataFrameWriter, "parquet"), patch_action(
            dataframe_cls, "collect"
        ), patch_action(dataframe_cls, "count"):
            yield scan_paths


def count_shuffles_with_column(writes: list[CapturedWrite], column: str) -> int:
    """Count the shuffles in the captured writes that include the given column."""
    return sum(column in columns for write in writes for columns in write.shuffles)
