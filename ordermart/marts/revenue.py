"""Revenue time series marts.

``sales`` is the result of ``line_sales`` or ``order_sales``, or of ``day_sales`` when customer ids are not needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lag,
    lit,
    size,
    sort_array,
    when,
)

from ordermart.functions.money import (
    EXACT_TOTAL_TYPE,
    mean_rounded_to_cents,
    safe_divide,
)
from ordermart.operators.calendar import daily_window, fill_missing_days
from ordermart.operators.changes import apply_changes
from ordermart.operators.joins import splittable_join, union_all
from ordermart.plans.facts import (
    as_sales,
    line_sales,
    order_amounts,
    select_order_headers,
    with_order_day,
)
from ordermart.scratch import materialize

DAILY_REVENUE_COLUMNS = {
    "order_day": "date",
    "num_orders": "bigint",
    "total_revenue": "double",
    "avg_line_value": "double",
}


def _revenue_measures() -> list[Column]:
    """Return aggregates for ``total_revenue`` and ``avg_line_value``, the mean over lines with a non-null amount."""
    revenue = F.sum("amount")
    return [
        revenue.cast("double").alias("total_revenue"),
        mean_rounded_to_cents(revenue, F.sum("priced_lines")).alias("avg_line_value"),
    ]


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate distinct orders, revenue and mean line value per day, sorted by day with nulls first.

    ``sales`` is a fact table, or the result of ``line_sales`` or ``order_sales``.
    """
    num_orders = count_distinct("order_id").alias("num_orders")
    return (
        as_sales(sales)
        .groupBy("order_day")
        .agg(num_orders, *_revenue_measures())
        .orderBy("order_day")
    )


def aggregate_day_sales(day_sales: DataFrame) -> DataFrame:
    """Build the ``daily_revenue`` mart from ``day_sales``, which is cheaper when starting from raw orders and lines."""
    return (
        merge_daily_aggregates(day_sales)
        .select(*DAILY_REVENUE_COLUMNS)
        .orderBy("order_day")
    )


def merge_daily_aggregates(
    partial_aggregates: DataFrame, extra_measures: Sequence[Column] = ()
) -> DataFrame:
    """Merge partial aggregates of ``num_orders``, ``amount`` and ``priced_lines`` into the daily mart.

    The result retains those three columns, so it can be merged again later.
    """
    sums = [
        F.sum(name).alias(name) for name in ("num_orders", "amount", "priced_lines")
    ]
    return partial_aggregates.groupBy("order_day").agg(
        *sums, *_revenue_measures(), *extra_measures
    )


def summarize_fact_by_day(fact: DataFrame) -> DataFrame:
    """Aggregate a fact table into line count, distinct orders and revenue per day."""
    return (
        line_sales(fact)
        .groupBy("order_day")
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("num_orders"),
            F.sum("amount").cast("double").alias("revenue"),
        )
    )


def _build_revenue_series(sales: DataFrame) -> DataFrame:
    daily = sales.filter("order_day IS NOT NULL").groupBy("order_day")
    return fill_missing_days(
        daily.agg(F.sum("amount").cast(EXACT_TOTAL_TYPE).alias("amount")), ["amount"]
    )


def compute_revenue_trend(sales: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue with its rolling seven-day total, running total and week-over-week ratio."""
    window_7d = daily_window().rowsBetween(-6, 0)
    cumulative_window = daily_window().rowsBetween(Window.unboundedPreceding, 0)
    return _build_revenue_series(sales).select(
        "order_day",
        col("amount").cast("double").alias("revenue"),
        F.sum("amount").over(window_7d).cast("double").alias("revenue_7d"),
        F.sum("amount")
        .over(cumulative_window)
        .cast("double")
        .alias("cumulative_revenue"),
        safe_divide(col("amount"), lag("amount", 7).over(daily_window())).alias(
            "week_ratio"
        ),
    )


def detect_revenue_anomalies(
    sales: DataFrame, lookback_days: int = 28, mad_threshold: float = 4.5
) -> DataFrame:
    """Flag days whose revenue is more than ``mad_threshold`` MADs from the median of the previous ``lookback_days``.

    The median absolute deviation (MAD) is robust to outliers, so one promotion or outage does not mask the next.
    Days without a full lookback window have no baseline and are not flagged.
    """

    def median(sorted_array: str, scale: int) -> Column:
        middle_sum = f"{sorted_array}[{(lookback_days - 1) // 2}] + {sorted_array}[{lookback_days // 2}]"
        return expr(f"CAST(({middle_sum}) * 0.5 AS decimal(32, {scale}))")

    history = sort_array(
        collect_list("amount").over(daily_window().rowsBetween(-lookback_days, -1))
    )
    # Each division by two needs one more decimal place to stay exact.
    daily_stats = (
        _build_revenue_series(sales)
        .withColumn("history", when(size(history) == lookback_days, history))
        .withColumn("baseline", median("history", scale=9))
        .withColumn(
            "distances",
            expr("sort_array(transform(history, day -> abs(day - baseline)))"),
        )
        .withColumn("spread", median("distances", scale=10))
    )
    return daily_stats.selectExpr(
        "order_day",
        "CAST(amount AS double) AS revenue",
        "CAST(baseline AS double)",
        "CAST(spread AS double)",
        f"coalesce(abs(amount - baseline) > {float(mad_threshold)} * spread, false) AS is_anomaly",
    )


def compute_revenue_by_customer_type(sales: DataFrame) -> DataFrame:
    """Aggregate daily customers, orders and revenue by type: guest, new (first purchase day) or returning."""
    dated_sales = materialize(
        sales.filter("order_day IS NOT NULL").select(
            "order_day", "customer_id", "order_id", "amount"
        )
    )
    first_order_days = dated_sales.groupBy("customer_id").agg(
        F.min("order_day").alias("first_day")
    )
    customer_type = expr(
        "CASE WHEN customer_id IS NULL THEN 'guest' WHEN order_day = first_day THEN 'new' ELSE 'returning' END"
    )
    return (
        splittable_join(dated_sales, first_order_days, "customer_id", "left")
        .groupBy("order_day", customer_type.alias("customer_type"))
        .agg(
            count_distinct("customer_id").alias("num_customers"),
            count_distinct("order_id").alias("num_orders"),
            F.sum("amount").cast("double").alias("revenue"),
        )
    )


def find_restated_days(
    orders: DataFrame, lines: DataFrame, order_updates: DataFrame
) -> DataFrame:
    """Return days whose order count or revenue changes after applying ``order_updates``, with old and new values."""
    versions = {"old": orders, "new": apply_changes(orders, order_updates, "order_id")}
    headers = union_all(
        select_order_headers(df).withColumn("version", lit(name))
        for name, df in versions.items()
    )
    sales = with_order_day(splittable_join(headers, order_amounts(lines), "order_id"))
    daily = sales.groupBy("order_day", "version").agg(
        count_distinct("order_id").alias("orders"), F.sum("amount").alias("revenue")
    )
    pivoted = daily.groupBy("order_day").agg(
        *(
            expr(
                f"coalesce(sum({measure}) FILTER (WHERE version = '{name}'), 0)"
            ).alias(f"{name}_{measure}")
            for measure in ("orders", "revenue")
            for name in versions
        )
    )
    return pivoted.filter(
        "old_orders != new_orders OR old_revenue != new_revenue"
    ).selectExpr(
        "order_day",
        "old_orders",
        "new_orders",
        "CAST(old_revenue AS double)",
        "CAST(new_revenue AS double)",
    )
