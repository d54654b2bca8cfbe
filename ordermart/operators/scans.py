"""Distributed prefix scans (running aggregates) over groups of any size, up to the whole table.

A window function sorts each group in a single task. Here the rows are first range-partitioned into slices of
roughly equal size. Each slice is scanned independently, then combined with the carry-over from the other slices.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from ordermart.scratch import materialize

_SLICE = "_slice"


class Scan(NamedTuple):
    """A running aggregate of ``value`` over the preceding or following rows, excluding the current row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column]
    default: int | None = None

    def or_default(self, result: Column) -> Column:
        """Replace a null result, such as that of an empty window frame, with the default if one is set."""
        return result if self.default is None else coalesce(result, lit(self.default))

    def over(
        self, value: Column | str, groups: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Build the window expression that applies this scan to ``value``."""
        window = Window.partitionBy(*groups).orderBy(*map(self.direction, order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column | str) -> Scan:
    """Return a scan for the sum over preceding rows, which is 0 if there are none."""
    return Scan(
        value,
        F.sum,
        lambda local_sum, carry: zeroifnull(local_sum) + zeroifnull(carry),
        asc,
        default=0,
    )


def max_before(value: Column | str) -> Scan:
    """Return a scan for the maximum over preceding rows, which is null if there are none."""
    return Scan(value, F.max, greatest, asc)


def min_after(value: Column | str) -> Scan:
    """Return a scan for the minimum over following rows, which is null if there are none."""
    return Scan(value, F.min, least, desc)


def with_window_scans(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add the same columns as ``with_scans`` using plain window functions, for groups known to be small."""
    return rows.withColumns(
        {
            name: scan.or_default(scan.over(scan.value, keys, order))
            for name, scan in scans.items()
        }
    )


def with_scans(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per named scan, within groups of ``keys`` in ascending ``order``, nulls first."""
    sliced = _slice(rows, [*keys, *order])
    carries = _compute_slice_carries(sliced, keys, scans)
    join_conditions = [
        col(name).eqNullSafe(col(f"_carry.{name}")) for name in (_SLICE, *keys)
    ]
    # Safe to broadcast: only a slice's first and last groups can span slices, so it has at most two carries.
    with_carries = sliced.join(broadcast(carries), join_conditions, "left")
    results = {
        name: scan.combine(
            scan.over(scan.value, [_SLICE, *keys], order), col(f"_carry.{name}")
        )
        for name, scan in scans.items()
    }
    return with_carries.withColumns(results).drop(_SLICE, "_carry")


def _slice(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows and add the partition id as their slice number.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    with_tiebreaker = rows.withColumn("_origin", spark_partition_id())
    partitioned = with_tiebreaker.repartitionByRange(*order, "_origin")
    return materialize(
        partitioned.withColumn(_SLICE, spark_partition_id()).drop("_origin")
    )


def _compute_slice_carries(
    sliced: DataFrame, keys: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    """Compute the aggregates carried into each slice by groups that span multiple slices."""
    partials = sliced.groupBy(_SLICE, *keys).agg(
        *(scan.aggregate(scan.value).alias(name) for name, scan in scans.items())
    )
    carries = partials.withColumns(
        {name: scan.over(name, keys, [_SLICE]) for name, scan in scans.items()}
    )
    return carries.dropna(how="all", subset=list(scans)).select(
        struct("*").alias("_carry")
    )
