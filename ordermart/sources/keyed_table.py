"""A persistent table with one row per key, updated by merging a change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermart import files
from ordermart.operators.changes import (
    LOG_COLUMNS,
    snapshot_to_changes,
    is_not_deleted,
    get_latest_changes,
)
from ordermart.operators.joins import splittable_join
from ordermart.sources import lake

# Compact when the delta files are too numerous, or exceed both a fraction of the base size and a minimum size.
_MAX_RECENT_FILES = 1_000
_MAX_RECENT_SHARE = 0.25
_MIN_FOLDED_BYTES = 16 * 1024 * 1024


class KeyedTable:
    """A merge-on-read table of base and delta files. A merge only appends, so its cost scales with the batch size.

    Each row stores the change that produced it, and deleted keys keep a tombstone. Merges are therefore
    idempotent and order-independent: a stale change never overwrites a newer one or restores a deleted key.

    Compaction (``fold``) writes the next generation to the inactive one of two directories, with parallelism
    suited to the table's current size, and only then switches to it. A crash always leaves a consistent table.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self._spark = spark
        self._path = path
        self._key = key

    def exists(self) -> bool:
        """Return whether ``create`` has completed."""
        return self._generation() >= 0

    def create(self, snapshot_df: DataFrame) -> None:
        """Create or replace the table from a snapshot with unique keys."""
        self._start_generation(snapshot_to_changes(snapshot_df))

    def merge(self, changes_df: DataFrame) -> None:
        """Apply inserts, updates and deletes. Changes with a null key are ignored."""
        base_dir = self._folder()
        latest_df = get_latest_changes(
            changes_df.filter(col(self._key).isNotNull()), self._key
        )
        lake.save(
            latest_df.to(self._spark.read.parquet(base_dir).schema),
            f"{base_dir}/_recent",
            "append",
        )
        delta_bytes, total_bytes = (
            files.get_total_bytes(self._spark, path)
            for path in (f"{base_dir}/_recent", base_dir)
        )
        file_limit = _MAX_RECENT_FILES + len(
            files.list_directory(self._spark, base_dir)
        )
        exceeds_size_limit = delta_bytes > max(
            _MAX_RECENT_SHARE * (total_bytes - delta_bytes), _MIN_FOLDED_BYTES
        )
        if (
            exceeds_size_limit
            or len(files.list_directory(self._spark, f"{base_dir}/_recent"))
            > file_limit
        ):
            self.fold()

    def fold(self) -> None:
        """Compact the table to the latest version of each key, so that reads need no shuffle."""
        self._start_generation(self._versions())

    def read(self, with_change_id: bool = False) -> DataFrame:
        """Return the current rows, optionally with their ``change_id`` (null for rows from the initial snapshot)."""
        current_df = self._versions().filter(is_not_deleted())
        data_columns = [name for name in current_df.columns if name not in LOG_COLUMNS]
        return (
            current_df.select(*data_columns, "change_id")
            if with_change_id
            else current_df.select(*data_columns)
        )

    def latest_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest change for each key in ``keys_df``, including deletes."""
        matched_df = splittable_join(
            self._stored(), keys_df.select(self._key), self._key, "left_semi"
        )
        return get_latest_changes(matched_df, self._key)

    def _versions(self) -> DataFrame:
        return (
            get_latest_changes(self._stored(), self._key)
            if self._has_recent()
            else self._stored()
        )

    def _stored(self) -> DataFrame:
        base_dir = self._folder()
        base_df = self._spark.read.parquet(base_dir)
        if not self._has_recent():
            return base_df
        return base_df.union(
            self._spark.read.schema(base_df.schema).parquet(f"{base_dir}/_recent")
        )

    def _has_recent(self) -> bool:
        return files.exists(self._spark, f"{self._folder()}/_recent")

    def _start_generation(self, df: DataFrame) -> None:
        generation = self._generation() + 1
        lake.save(df, f"{self._path}/slot-{generation % 2}")
        files.touch(self._spark, f"{self._path}/generations/{generation}")

    def _generation(self) -> int:
        return max(
            map(int, files.list_directory(self._spark, f"{self._path}/generations")),
            default=-1,
        )

    def _folder(self) -> str:
        if not self.exists():
            raise FileNotFoundError(f"No keyed table has been created at {self._path}")
        return f"{self._path}/slot-{self._generation() % 2}"
