"""Bounded-size sketches that approximate metrics whose exact computation would shuffle every key."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from ordermart.functions.dates import month_start, week_start
from ordermart.marts.customers import purchases

_NUM_MERGE_GROUPS = 1_000


def daily_buyer_sketches(orders: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return the purchase count and a HyperLogLog sketch of buyers per day (default: 16 kB, 0.8% standard error)."""
    sketch = hll_sketch_agg(xxhash64("customer_id"), precision_bits)
    return (
        purchases(orders)
        .groupBy("order_day")
        .agg(count("*").alias("order_rows"), sketch.alias("buyer_sketch"))
    )


def estimate_buyers_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per day, week, month and overall by merging daily sketches."""
    periods = {
        "day": col("order_day"),
        "week": week_start("order_day"),
        "month": month_start("order_day"),
        "all": lit(None).cast("date"),
    }
    period_sketches = daily_sketches.withColumns(periods).unpivot(
        ["order_rows", "buyer_sketch"], list(periods), "grain", "period_start"
    )
    return period_sketches.groupBy("grain", "period_start").agg(
        F.sum("order_rows").alias("order_rows"),
        hll_sketch_estimate(hll_union_agg("buyer_sketch")).alias("buyers"),
    )


def estimate_order_value_quantiles(
    sales: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate monthly order value percentiles. Each is an observed value within ``rank_error`` in relative rank."""
    order_values = sales.groupBy(
        month_start("order_day").alias("order_month"), "order_id"
    ).agg(F.sum("amount").cast("double").alias("value"))
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        "value", probabilities, accuracy=math.ceil(1 / rank_error)
    )
    monthly = (
        order_values.filter("value IS NOT NULL")
        .groupBy("order_month")
        .agg(
            count("*").alias("num_orders"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("values"),
        )
    )
    exploded = monthly.select("*", explode("values").alias("percentile", "order_value"))
    return exploded.select("order_month", "percentile", "num_orders", "order_value")


def estimate_frequent_products(
    lines: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find products on at least ``min_share`` of the lines, with count error at most ``max_error * total_lines``.

    Uses a mergeable frequent-items sketch instead of exact counts per product. Its error is at most
    ``3.5 * total_lines / sketch_size``, and it is sized to stay within half of ``max_error``. A threshold of
    ``min_share - max_error / 2`` then gives no false negatives and no products below ``min_share - max_error``.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must lie between 0 and min_share")
    top_k = math.ceil(1 / (min_share - max_error))
    sketch_size = max(math.ceil(7 / max_error), top_k)
    # Merge in two stages so that no single task receives a sketch from every input partition.
    grouped = lines.filter("product_id IS NOT NULL").withColumn(
        "merger", spark_partition_id() % _NUM_MERGE_GROUPS
    )
    partial_sketches = grouped.groupBy("merger").agg(
        expr(f"approx_top_k_accumulate(product_id, {sketch_size}) AS sketch"),
        count("*").alias("lines"),
    )
    # Group by a constant: without a grouping key, Spark also runs the combine on empty partitions and fails.
    summary = partial_sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {top_k}) AS leaders"
        ),
        F.sum("lines").alias("total_lines"),
    )
    candidates = summary.selectExpr(
        "inline(leaders) AS (product_id, line_estimate)", "total_lines"
    )
    return candidates.filter(
        col("line_estimate") >= col("total_lines") * (min_share - max_error / 2)
    )
