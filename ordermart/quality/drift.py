"""Detection of distribution drift between a delivery and the preceding ones, even when every row is valid.

Prices sent in cents, a new spelling of a status or a missing customer column all pass row-level checks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    floor,
    isnull,
    least,
    lit,
    ln,
    log2,
    when,
)

from ordermart.schemas import ORDER_STATUSES

# Pseudocount added to each bin of both distributions, so the index stays finite when one has an empty bin.
_SMOOTHING = 0.5


def log2_bin(column_name: str) -> Column:
    """Bin a numeric column by powers of two, with separate bins for null and non-positive values."""
    value = col(column_name)
    return when(value > 0, floor(log2(least(value, lit(1e18)))).cast("string")).when(
        value <= 0, "none"
    )


def get_monitored_features(dataset: str) -> dict[str, Column]:
    """Return the features monitored for drift in ``orders`` or ``order_items``."""
    if dataset == "order_items":
        return {"quantity": log2_bin("quantity"), "unit_price": log2_bin("unit_price")}
    status = col("order_status")
    return {
        "order_status": when(status.isin(*ORDER_STATUSES), status),
        "is_guest": isnull("customer_id"),
    }


def detect_delivery_drift(
    df: DataFrame,
    features: Mapping[str, Column],
    lookback_days: int = 28,
    threshold: float = 0.25,
    min_rows: int = 100,
) -> DataFrame:
    """Compute the population stability index (PSI) per delivery and feature against the prior ``lookback_days``.

    Each feature maps a row to one of a few bins. Rows are counted per bin in a single scan, and later steps use
    only those counts. A delivery has ``drifted`` if its ``stability_index`` exceeds ``threshold`` and both the
    delivery and its baseline have at least ``min_rows`` rows. The index is null if there is no history.
    """
    binned_df = df.select(
        "extract_date",
        *(bin_expr.cast("string").alias(name) for name, bin_expr in features.items()),
    )
    long_df = binned_df.unpivot("extract_date", list(features), "feature", "band")
    lagged_counts = (
        long_df.groupBy(*long_df.columns)
        .count()
        .withColumn("age", expr(f"explode(sequence(0, {lookback_days}))"))
    )
    bin_counts = lagged_counts.groupBy(
        date_add("extract_date", "age").alias("extract_date"), "feature", "band"
    ).agg(
        expr("sum(IF(age = 0, count, 0)) AS now"),
        expr("sum(IF(age > 0, count, 0)) AS before"),
    )

    def bin_share(count_column: str) -> Column:
        smoothed = col(count_column) + _SMOOTHING
        return smoothed / F.sum(smoothed).over(
            Window.partitionBy("extract_date", "feature")
        )

    psi_terms = bin_counts.withColumn(
        "shift",
        (bin_share("now") - bin_share("before"))
        * ln(bin_share("now") / bin_share("before")),
    )
    psi_scores = psi_terms.groupBy("extract_date", "feature").agg(
        F.sum("now").alias("row_count"),
        F.sum("before").alias("history_rows"),
        when(F.sum("before") > 0, F.sum("shift")).alias("stability_index"),
    )
    has_enough_rows = least("row_count", "history_rows") >= max(min_rows, 1)
    return psi_scores.filter("row_count > 0").withColumn(
        "drifted", has_enough_rows & (col("stability_index") > threshold)
    )
