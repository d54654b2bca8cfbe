"""Helpers for daily time series.

A series has one row per day regardless of order volume, so it is small enough to sort in a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, date_add, datediff, expr, lead, lit


def daily_window() -> WindowSpec:
    """Return an unpartitioned window ordered by ``order_day``."""
    return Window.orderBy("order_day")


def fill_missing_days(daily: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per ``order_day`` from the first to the last, filling missing and null measures with 0."""
    next_day = lead("order_day").over(daily_window())
    spans = daily.withColumn("_span", coalesce(datediff(next_day, "order_day"), lit(1)))
    days = spans.withColumn("_offset", expr("explode(sequence(0, _span - 1))"))
    return days.select(
        date_add("order_day", "_offset").alias("order_day"),
        *(
            expr(f"coalesce(CASE WHEN _offset = 0 THEN {name} END, 0)").alias(name)
            for name in measures
        ),
    )
