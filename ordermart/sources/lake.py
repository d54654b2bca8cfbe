"""Read and write Parquet datasets in the data lake."""

import random
import uuid
from collections.abc import Callable, Collection, Mapping
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, nullif, when
from pyspark.sql.types import StructType

from ordermart import files
from ordermart.schemas import as_ddl, create_empty_df
from ordermart.scratch import COMPRESSION

TARGET_FILE_BYTES = 128 * 1024 * 1024
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Layout = Callable[[DataFrame], DataFrame]


def as_they_lie(rows: DataFrame) -> DataFrame:
    """Keep the existing layout to avoid a shuffle. Use when each task already covers few output partitions."""
    return rows


def save(rows: DataFrame, path: str, mode: str = "overwrite") -> bool:
    """Write a dataset with the given Spark save mode and return whether the write ran.

    If the path exists, ``ignore`` skips the write and ``error`` raises an ``AnalysisException``.
    """
    if mode == "ignore" and files.exists(rows.sparkSession, path):
        return False
    _with_unique_attempt_id(rows.write).parquet(
        path, mode=mode, compression=COMPRESSION
    )
    return True


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a dataset and return a scan of it. The old data is kept until the new data is fully staged."""
    spark = rows.sparkSession
    with staging_folder(spark, files.get_parent_dir(spark, path)) as staging_dir:
        promote(stage(rows, f"{staging_dir}/rows"), f"{staging_dir}/rows", path)
    return spark.read.schema(rows.schema).parquet(path)


def staging_folder(spark: SparkSession, parent_dir: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary staging directory that readers of ``parent_dir`` ignore."""
    return files.temporary_folder(spark, parent_dir, prefix="_staging-")


def stage(rows: DataFrame, path: str) -> DataFrame:
    """Write a dataset to a staging path and return a scan of it."""
    save(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def promote(staged_df: DataFrame, staged_path: str, path: str) -> None:
    """Replace the dataset at ``path`` by moving the staged files into place without rewriting them."""
    spark = staged_df.sparkSession
    if not files.exists(spark, path):
        files.move(spark, staged_path, path)
        return
    save(staged_df.limit(0), path)
    move_data_files(spark, staged_path, path)


def move_data_files(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    """Move data files from ``source_dir`` into ``target_dir``, skipping hidden and metadata files."""
    for name in files.list_directory(spark, source_dir):
        if not name.startswith(("_", ".")):
            files.move(spark, f"{source_dir}/{name}", f"{target_dir}/{name}")


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a dataset with the given schema, or return an empty DataFrame if it does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else create_empty_df(spark, schema)
    )


class PartitionedDataset:
    """A dataset partitioned by a single column. Concurrent writers are not supported.

    Partition values must be low-cardinality dates or integers, such as days or hash buckets, that fit on the driver.
    If ``data_columns`` declares the types of the remaining columns, the dataset can be read even when empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        column: str,
        column_type: str,
        data_columns: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.column = column
        self.column_type = column_type
        self._journals = f"{path}/_rewrites"
        self._appended = f"{path}/_appended"
        self._schema = (
            StructType.fromDDL(as_ddl({**data_columns, column: column_type}))
            if data_columns
            else None
        )

    def has_partitions(self) -> bool:
        """Return whether any partition has been written."""
        return any(
            name.startswith(f"{self.column}=")
            for name in files.list_directory(self.spark, self.path)
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole dataset, or only the given partitions without listing files in the others."""
        paths = [self.path] if partitions is None else self._folders_of(partitions)
        if self._schema and not (paths and files.exists(self.spark, self.path)):
            return create_empty_df(self.spark, self._schema.toNullable().toDDL())
        if not paths:
            return self.read().limit(0)
        reader = self.spark.read.option("basePath", self.path)
        if self._schema:
            return reader.schema(self._schema).parquet(*paths)
        return reader.parquet(*paths).withColumn(self.column, self._typed_column())

    def partitions_of(self, rows: DataFrame) -> list:
        """Collect the distinct partition values in ``rows``."""
        return [value for (value,) in rows.select(self.column).distinct().collect()]

    def within(self, partitions: Collection, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to the given partitions."""
        value = col(self.column)
        return rows.filter(
            when(value.isNull(), None in partitions).otherwise(
                value.isin(list(partitions))
            )
        )

    def mark(self, name: str, value: str) -> None:
        """Record a short value, such as a load watermark, as a marker file. ``overwrite`` clears all markers."""
        files.touch(self.spark, f"{self.path}/_{name}/{value}")

    def latest_mark(self, name: str) -> str | None:
        """Return the lexicographically greatest value recorded for a marker, or None if there is none."""
        return max(
            files.list_directory(self.spark, f"{self.path}/_{name}"), default=None
        )

    def overwrite(self, rows: DataFrame, layout: Layout | None = None) -> None:
        """Overwrite the whole dataset."""
        self._writer(rows, layout).option("partitionOverwriteMode", "static").parquet(
            self.path, mode="overwrite"
        )

    def append(self, rows: DataFrame, **markers: str) -> None:
        """Append rows and record ``markers``. An interrupted append is all-or-nothing once ``finish_writes`` runs."""
        self.finish_writes()
        self._writer(rows).option("partitionOverwriteMode", "static").parquet(
            self._appended, mode="overwrite"
        )
        self._note_marks(self._appended, markers)
        files.touch(self.spark, f"{self._appended}/_complete")
        self.finish_writes()

    def upsert_partitions(self, rows: DataFrame) -> None:
        """Overwrite or add the partitions present in ``rows``, which must not be derived from this dataset."""
        self.finish_writes()
        self._replace(rows)

    def replace_partitions(self, partitions: Collection, rows: DataFrame) -> None:
        """Overwrite the given partitions with ``rows``, dropping any that receive no rows.

        The rows must belong to these partitions and must not be derived from this dataset; see ``rewrite``.
        """
        self.finish_writes()
        old_files = {
            value: files.list_directory(self.spark, self._folder_of(value))
            for value in partitions
        }
        self._replace(rows)
        for value, file_names in old_files.items():
            if (
                file_names
                and files.list_directory(self.spark, self._folder_of(value))
                == file_names
            ):
                self._replace_with_nothing(value)

    def rewrite(
        self, rows: DataFrame, layout: Layout | None = None, **markers: str
    ) -> None:
        """Overwrite partitions with rows derived from them, and record ``markers``.

        Spark swaps partition directories one at a time, so a crash midway could lose data.
        The new rows are therefore written to a journal first, from which ``finish_writes`` can complete the swap.
        Call ``finish_writes`` before reading the rows to be rewritten. The journal holds only the latest rewrite.
        If given, ``layout`` is applied to the journal's files, which are then moved into place instead of rewritten.
        """
        with files.temporary_folder(
            self.spark, self._journals, keep_on_error=True, prefix="rewrite="
        ) as journal:
            output_df = layout(rows) if layout else rows
            writer = output_df.withColumn(
                "rewrite", lit(journal.rpartition("=")[2])
            ).write
            writer.partitionBy(
                ["rewrite", self.column] if layout else ["rewrite"]
            ).option("compression", COMPRESSION)
            writer.option("partitionOverwriteMode", "static").parquet(
                self._journals, mode="overwrite"
            )
            self._note_marks(journal, markers)
            with files.temporary_folder(
                self.spark, f"{journal}/_swapping", keep_on_error=True
            ):
                if layout:
                    self._empty_partitions(self._partition_names(journal), rows.schema)
                    files.touch(self.spark, f"{journal}/_moving")
                    self._move_partitions(journal)
                else:
                    self._replace(self.spark.read.schema(rows.schema).parquet(journal))
                self._adopt_marks(journal)

    def finish_writes(self) -> None:
        """Complete any append or rewrite that was interrupted after its data was staged."""
        if files.exists(self.spark, f"{self._appended}/_complete"):
            self._move_partitions(self._appended)
            self._adopt_marks(self._appended)
            files.move(
                self.spark, f"{self._appended}/_complete", f"{self._appended}/_finished"
            )
        for journal in (
            f"{self._journals}/{name}"
            for name in files.list_directory(self.spark, self._journals)
        ):
            entries = files.list_directory(self.spark, journal)
            if "_finished" not in entries and files.list_directory(
                self.spark, f"{journal}/_swapping"
            ):
                if "_moving" in entries:
                    self._move_partitions(journal)
                elif any(
                    name.endswith(".parquet") or name.startswith(f"{self.column}=")
                    for name in entries
                ):
                    self._replace(
                        self.spark.read.parquet(journal).withColumn(
                            self.column, self._typed_column()
                        )
                    )
                self._adopt_marks(journal)
                files.touch(self.spark, f"{journal}/_finished")

    def file_sizes(self) -> DataFrame:
        """Return each partition's data file count (``files``) and size (``bytes``) without reading file contents."""
        listing_df = self.spark.read.format("binaryFile").load(self.path)
        if self.column not in listing_df.columns:
            listing_df = listing_df.withColumn(self.column, lit(None))
        by_partition = listing_df.groupBy(self._typed_column().alias(self.column))
        return by_partition.agg(
            count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def _replace(
        self, rows: DataFrame, layout: Layout | None = None, file_prefix: str = "part"
    ) -> None:
        writer = self._writer(rows, layout).option(
            "mapreduce.output.basename", file_prefix
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def _empty_partitions(self, partition_names: list[str], schema: StructType) -> None:
        """Truncate partitions using placeholder rows in hidden files, as Spark only overwrites those that get rows."""
        values = lit([name.partition("=")[2] for name in partition_names])
        partitions_df = self.spark.range(1, numPartitions=1).select(
            explode(values).alias(self.column)
        )
        value = nullif(self.column, lit(_NULL_PARTITION)).cast(self.column_type)
        partition_dirs = [f"{self.path}/{name}" for name in partition_names]
        with files.temporary_prefix(self.spark, partition_dirs) as prefix:
            self._replace(
                partitions_df.withColumn(self.column, value).to(schema.toNullable()),
                as_they_lie,
                prefix,
            )
        if any(
            files.list_directory(self.spark, partition_dir)
            for partition_dir in partition_dirs
        ):
            raise OSError(f"Partitions of {self.path} could not be emptied")

    def _move_partitions(self, source_dir: str) -> None:
        for name in self._partition_names(source_dir):
            move_data_files(self.spark, f"{source_dir}/{name}", f"{self.path}/{name}")

    def _partition_names(self, directory: str) -> list[str]:
        return [
            name
            for name in files.list_directory(self.spark, directory)
            if name.startswith(f"{self.column}=")
        ]

    def _replace_with_nothing(self, partition: object) -> None:
        """Overwrite a single partition with no rows, which Spark only supports through SQL."""
        view_name = f"dataset_{uuid.uuid4().hex}"
        existing_df = self.read()
        existing_df.createTempView(view_name)
        try:
            value = "NULL" if partition is None else f"'{partition}'"
            empty_query = (
                f"SELECT {', '.join(['NULL'] * (len(existing_df.columns) - 1))} LIMIT 0"
            )
            self.spark.sql(
                f"INSERT OVERWRITE {view_name} PARTITION ({self.column} = {value}) {empty_query}"
            )
        finally:
            self.spark.catalog.dropTempView(view_name)

    def _note_marks(self, staging_dir: str, markers: Mapping[str, str]) -> None:
        for name, value in markers.items():
            files.touch(self.spark, f"{staging_dir}/_marks/{name}/{value}")

    def _adopt_marks(self, staging_dir: str) -> None:
        for name in files.list_directory(self.spark, f"{staging_dir}/_marks"):
            self.mark(
                name, *files.list_directory(self.spark, f"{staging_dir}/_marks/{name}")
            )

    def _writer(self, rows: DataFrame, layout: Layout | None = None) -> DataFrameWriter:
        """Build a writer. By default, small partitions get one file each and large ones are split across tasks."""
        self._schema = rows.schema
        output_df = layout(rows) if layout else rows.hint("rebalance", self.column)
        return output_df.write.partitionBy(self.column).option(
            "compression", COMPRESSION
        )

    def _folder_of(self, partition: object) -> str:
        return f"{self.path}/{self.column}={_NULL_PARTITION if partition is None else partition}"

    def _folders_of(self, partitions: Collection) -> list[str]:
        existing_paths = {
            f"{self.path}/{name}"
            for name in files.list_directory(self.spark, self.path)
        }
        return sorted(existing_paths.intersection(map(self._folder_of, partitions)))

    def _typed_column(self) -> Column:
        return col(self.column).cast(self.column_type)


def order_day_dataset(
    spark: SparkSession, path: str, data_columns: Mapping[str, str] | None = None
) -> PartitionedDataset:
    """Return a dataset partitioned by ``order_day``, with undated rows in the null partition."""
    return PartitionedDataset(spark, path, "order_day", "date", data_columns)


def _with_unique_attempt_id(writer: DataFrameWriter) -> DataFrameWriter:
    """Set a unique attempt ID so the write cannot commit stale task output left by a killed job."""
    return writer.option(
        "mapreduce.job.application.attempt.id",
        random.SystemRandom().randrange(1, 2**31),
    )
