"""Deduplication and top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from ordermart.schemas import column_named


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    position: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in the ``position`` column.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the limit within
    each input partition before the shuffle, so a hot key shuffles only a few rows per partition.
    """
    ranked = rows.withColumn(
        position, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(position) <= limit)


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Keep one row per key, chosen deterministically regardless of partitioning.

    Rows are ranked by ``order_by``. Ties are broken by the non-key columns from left to right, nulls last.
    """
    sort_columns = [
        *order_by,
        *(
            column_named(name).asc_nulls_last()
            for name in rows.columns
            if name not in keys
        ),
    ]
    if not sort_columns:
        return rows.distinct()
    return top_per_group(rows, keys, sort_columns, 1, "_position").drop("_position")


def get_latest_records(rows: DataFrame, key: str) -> DataFrame:
    """Return the record with the latest ``extract_date`` for each non-null key."""
    return deduplicate_by_key(
        rows.filter(col(key).isNotNull()), [key], [desc("extract_date")]
    )
