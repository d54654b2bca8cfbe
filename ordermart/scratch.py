"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ordermart import files

# IDs rarely repeat but use a small alphabet. Snappy only compresses repeated sequences, so it does not shrink them.
COMPRESSION = "zstd"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_session_folder(spark: SparkSession) -> str:
    """Create a shared directory that is deleted when the application or the enclosing ``scratch_scope`` exits."""
    return files.create_temp_dir(spark, _scope_folder.get() or get_shared_root(spark))


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that creates a shared directory and deletes it on exit."""
    return files.temporary_folder(spark, get_shared_root(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit, so they do not accumulate in a long-running application.

    DataFrames built inside the block may read those results, so write them out before it exits.
    """
    with temporary_folder(spark) as temp_dir:
        token = _scope_folder.set(temp_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet at a new ``path`` and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner accurate size
    statistics, so that later joins broadcast the result only when it is small.
    """
    spark = rows.sparkSession
    path = path or f"{create_session_folder(spark)}/rows"
    # These tables are mostly IDs, for which dictionary encoding takes a quarter of the write time with no benefit.
    rows.write.option("parquet.enable.dictionary", False).parquet(
        path, compression=COMPRESSION
    )
    return spark.read.schema(rows.schema).parquet(path)
