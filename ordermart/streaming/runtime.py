"""Shared streaming infrastructure: the file source, the base job class, and idempotent micro-batch sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ordermart import files
from ordermart.schemas import create_empty_df
from ordermart.session import default_settings
from ordermart.sources import lake
from ordermart.sources.tables import get_table_schema

_STATE_STORE = "spark.sql.streaming.stateStore"
STREAM_SETTINGS = {
    # Keep state off-heap so that it can grow beyond executor memory.
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup before every write.
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    # No job emits rows when a watermark advances, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Tune for many small files. The defaults use one listing task per file and only 32 files per read task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.files.openCostInBytes": "256k",
}


def read_table_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a raw table as a stream from Parquet files in ``landing_dir`` and its subdirectories."""
    reader = spark.readStream.schema(get_table_schema(table))
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(landing_dir, recursiveFileLookup=True)


def format_batch_id(batch_id: int) -> str:
    """Zero-pad a batch ID, since commit markers are compared as strings."""
    return f"{batch_id:012d}"


class StreamingJob:
    """Base class for jobs that write checkpoints and outputs under ``home`` and resume from there on restart.

    Runs indefinitely with a trigger ``interval`` such as ``"1 minute"``; otherwise stops once it has caught up.
    """

    def __init__(self, spark: SparkSession, home: str, interval: str | None = None):
        self.spark = spark
        self.home = home
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def _append_to(self, df: DataFrame, output: str) -> StreamingQuery:
        """Append a stream to the dataset ``<home>/<output>`` with exactly-once semantics."""
        return self._start(
            df.writeStream.format("parquet").option("path", f"{self.home}/{output}"),
            output,
        )

    def _for_each_batch(
        self, df: DataFrame, name: str, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each batch's new or updated rows to ``handler``, which must be idempotent as batches may be replayed."""
        return self._start(
            df.writeStream.outputMode("update").foreachBatch(handler), name
        )

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        with default_settings(self.spark, STREAM_SETTINGS):
            return writer.trigger(**self._trigger).start(
                checkpointLocation=f"{self.home}/checkpoints/{name}"
            )


class BatchLog:
    """A Parquet dataset partitioned by micro-batch ID. A replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return a DataFrame that reads it back."""
        columns = [
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(self._schema)
        ]
        lake.save(df.select(*columns), self._folder(batch_id))
        return self.read_batch(batch_id)

    def read(self, without: int | None = None) -> DataFrame:
        """Read all batches. Use ``without`` to exclude the in-progress batch, which may be a replay."""
        df = lake.read_if_present(
            self._spark, self._path, f"{self._schema}, batch_id bigint"
        )
        return (df if without is None else df.filter(col("batch_id") != without)).drop(
            "batch_id"
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if it was never written."""
        return lake.read_if_present(self._spark, self._folder(batch_id), self._schema)

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/batch_id={batch_id}"


class BatchState(BatchLog):
    """State carried from one batch to the next. Writes alternate between two directories to bound storage."""

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the state snapshot for a batch and return a DataFrame that reads it back."""
        written_df = super().write(df, batch_id)
        files.touch(self._spark, f"{self._folder(batch_id)}/_after/{batch_id}")
        return written_df

    def last_batch_id(self) -> int:
        """Return the latest batch ID, or -1 if no batch has been written."""
        markers = (
            name
            for slot in (0, 1)
            for name in files.list_directory(
                self._spark, f"{self._folder(slot)}/_after"
            )
        )
        return max(map(int, markers), default=-1)

    def _folder(self, batch_id: int) -> str:
        return super()._folder(batch_id % 2)


class DateIndexedBatchLog(BatchLog):
    """A ``BatchLog`` that records each batch's ``extract_date`` range for partition pruning."""

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, record its date range, and return a DataFrame that reads it back."""
        written_df = super().write(df, batch_id)
        if date_range := _get_extract_date_range(written_df):
            files.touch(
                self._spark,
                f"{self._path}/_spans/{batch_id}_{date_range[0]}_{date_range[1]}",
            )
        return written_df

    def read_near(
        self,
        df: DataFrame,
        days_before: int,
        days_after: int,
        without: int | None = None,
    ) -> DataFrame:
        """Read rows in the extract date range of ``df``, widened by the given days, excluding batch ``without``."""
        if not (date_range := _get_extract_date_range(df)):
            return create_empty_df(self._spark, self._schema)
        earliest = date_range[0] - days_before
        latest = date_range[1] + days_after
        batch_ranges = [
            map(int, name.split("_"))
            for name in files.list_directory(self._spark, f"{self._path}/_spans")
        ]
        batch_ids = {
            batch_id
            for batch_id, start, end in batch_ranges
            if start <= latest and earliest <= end
        } - {without}
        if not batch_ids:
            return create_empty_df(self._spark, self._schema)
        log_df = self._spark.read.schema(self._schema).parquet(
            *map(self._folder, batch_ids)
        )
        return log_df.filter(unix_date("extract_date").between(earliest, latest))


def _get_extract_date_range(df: DataFrame) -> tuple[int, int] | None:
    min_day, max_day = df.agg(
        unix_date(F.min("extract_date")), unix_date(F.max("extract_date"))
    ).first()
    return None if min_day is None else (min_day, max_day)
