"""Salted joins for keys that are skewed by row count.

Adaptive query execution (AQE) detects skew by compressed size, and millions of identical rows compress to almost
nothing. Salting costs an extra scan of the join key, so it is reserved for joins on the largest table, the order lines.
The choice of salted keys affects only partitioning, never the join result.
"""

from contextlib import suppress
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from ordermart.operators.joins import splittable_join
from ordermart.schemas import column_named
from ordermart.session import run_concurrently, get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
_MIN_SKEWED_KEY_ROWS = 10_000
# Keys beyond this limit each account for under 1% of the rows and are left to AQE.
_MAX_SKEWED_KEYS = 100


class SkewedKeys(NamedTuple):
    """The key values on each side of a join that have too many rows for a single task."""

    left: frozenset = frozenset()
    right: frozenset = frozenset()


def find_skewed_keys(
    key: str, left: DataFrame, right: DataFrame | None = None
) -> SkewedKeys:
    """Estimate the skewed keys of one or both join sides by sampling. The inputs should be cheap to scan."""
    sides = {"left": left} if right is None else {"left": left, "right": right}
    jobs = {
        side: partial(_estimate_skewed_keys, rows, key) for side, rows in sides.items()
    }
    return SkewedKeys(**run_concurrently(left.sparkSession, jobs))


def salted_join(
    left: DataFrame, right: DataFrame, key: str, heavy: SkewedKeys, how: str = "inner"
) -> DataFrame:
    """Run a ``splittable_join``, salting the skewed keys and replicating the other side's matches for every salt."""
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        heavy.right and how != "inner"
    ):
        raise ValueError(f"A {how} join would return copied rows more than once")
    if not any(heavy):
        return splittable_join(left, right, key, how)
    num_salts = get_shuffle_partitions(left.sparkSession)

    def add_salt(
        rows: DataFrame, salted_keys: frozenset, replicated_keys: frozenset
    ) -> DataFrame:
        row_salts = when(
            col(key).isin(*replicated_keys), sequence(lit(0), lit(num_salts - 1))
        )
        if salted_keys:
            row_salts = row_salts.when(
                col(key).isin(*salted_keys),
                array(pmod(_deterministic_row_hash(rows), num_salts)),
            )
        row_salts = row_salts.otherwise(array(lit(0)))
        return (
            rows.withColumn("_salts", row_salts)
            .withColumn("_salt", explode("_salts"))
            .drop("_salts")
        )

    right_only = heavy.right - heavy.left
    sides = add_salt(
        left, salted_keys=heavy.left, replicated_keys=right_only
    ), add_salt(right, salted_keys=right_only, replicated_keys=heavy.left)
    return splittable_join(*sides, [key, "_salt"], how).drop("_salt")


def _deterministic_row_hash(rows: DataFrame) -> Column:
    """Return a per-row hash that, unlike a random value, is stable across task retries.

    Rows read directly from Parquet are hashed by file name and row index, which distributes even identical rows.
    """
    with suppress(AnalysisException):
        metadata = rows.metadataColumn("_metadata")
        if "row_index" in rows.select(metadata).schema[0].dataType.fieldNames():
            return F.hash(metadata["file_name"], metadata["row_index"])
    return F.hash(spark_partition_id(), *map(column_named, rows.columns))


def _estimate_skewed_keys(rows: DataFrame, key: str) -> frozenset:
    counts = (
        rows.select(key).dropna().sample(_SAMPLE_FRACTION, seed=0).rollup(key).count()
    )
    # Fetch one extra row for the rollup's grand total, which has a null key and sorts first.
    top_counts = dict(
        counts.orderBy(desc("count")).limit(1 + _MAX_SKEWED_KEYS).collect()
    )
    rows_per_partition = top_counts.pop(None, 0) / get_shuffle_partitions(
        rows.sparkSession
    )
    threshold = max(rows_per_partition, _MIN_SKEWED_KEY_ROWS * _SAMPLE_FRACTION)
    return frozenset(value for value, count in top_counts.items() if count > threshold)
