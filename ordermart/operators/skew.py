"""Detection and isolation of hot keys, which have too many rows for a single task.

Operators use this to run a cheap plan (a window or an array per key) for ordinary keys, and a plan that
distributes each key across many tasks only for hot keys. Both plans are exact.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from ordermart.operators.joins import splittable_join
from ordermart.scratch import materialize


class HotKeySplit(NamedTuple):
    """Rows split by whether their key is ordinary or hot."""

    ordinary: DataFrame
    hot: DataFrame


def find_hot_keys(rows: DataFrame, key: str, threshold: int) -> DataFrame:
    """Return a materialized table of non-null keys with over ``threshold`` rows, with their counts as ``key_rows``."""
    key_counts = (
        rows.filter(col(key).isNotNull()).groupBy(key).agg(count("*").alias("key_rows"))
    )
    return materialize(key_counts.filter(col("key_rows") > threshold))


def split_by_hot_keys(rows: DataFrame, hot_keys: DataFrame, key: str) -> HotKeySplit:
    """Split rows by whether their key is in ``hot_keys`` (see ``find_hot_keys``). Null keys count as ordinary."""
    return HotKeySplit(
        splittable_join(rows, hot_keys, key, "left_anti"),
        splittable_join(rows, hot_keys, key, "left_semi"),
    )
