"""Hadoop FileSystem helpers for file operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files at or below the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute, percent-encoded URI, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def to_uri_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded path without its scheme and host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def ensure_directory(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to ``path``, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system. ``target`` must not already exist."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    target_path = _resolve_hadoop_path(spark, target)[1]
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"{source} could not be moved to {target}")


def get_parent_dir(spark: SparkSession, path: str) -> str:
    """Return the fully qualified parent directory of a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString()


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a unique temporary directory under ``parent`` that is deleted when the application exits."""
    temp_dir = f"{parent}/ordermart-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def temporary_folder(
    spark: SparkSession,
    parent: str,
    keep_on_error: bool = False,
    prefix: str = "ordermart-",
) -> Iterator[str]:
    """Yield a unique temporary directory under ``parent`` and delete it when the context exits."""
    temp_dir = f"{parent}/{prefix}{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    succeeded = False
    try:
        yield temp_dir
        succeeded = True
    finally:
        if succeeded or not keep_on_error:
            fs.delete(hadoop_path, True)


@contextmanager
def temporary_prefix(spark: SparkSession, folders: Iterable[str]) -> Iterator[str]:
    """Yield a unique prefix for temporary files in ``folders``. Readers ignore them, and they are deleted on exit."""
    prefix = f"_ordermart-{uuid.uuid4().hex}"
    try:
        yield prefix
    finally:
        for folder in folders:
            for name in list_directory(spark, folder):
                if name.startswith(prefix):
                    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
                    fs.delete(hadoop_path, False)
