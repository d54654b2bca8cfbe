"""Customer marts. ``sales`` is the output of ``order_sales`` or ``line_sales``.

Per-customer windows and arrays operate on distinct days or weeks, so their size is bounded by the date range
even when orders are heavily skewed towards one customer.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    lead,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from ordermart.functions.dates import week_start
from ordermart.functions.money import EXACT_TOTAL_TYPE
from ordermart.operators.calendar import daily_window, fill_missing_days
from ordermart.operators.scans import sum_before, with_scans
from ordermart.plans.facts import filter_orders_by_status, with_order_day
from ordermart.scratch import materialize

_SCORE_LEVELS = 5


def filter_attributable_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``customer_id`` and ``order_day``."""
    return df.filter("customer_id IS NOT NULL AND order_day IS NOT NULL")


def purchases(orders: DataFrame) -> DataFrame:
    """Return completed order rows with a customer and an order day, including orders without lines."""
    return filter_attributable_rows(with_order_day(filter_orders_by_status(orders)))


def compute_customer_lifetime_value(
    sales: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Compute lifetime orders, revenue and median gap between purchase days for each customer in the dimension."""
    lifetime_totals = sales.groupBy("customer_id").agg(
        count_distinct("order_id").alias("num_orders"),
        F.sum("amount").alias("amount"),
        sort_array(collect_set("order_day")).alias("days"),
    )
    gaps_expr = "sort_array(transform(slice(days, 2, size(days)), (day, i) -> datediff(day, days[i])))"
    metrics = lifetime_totals.withColumn("gaps", expr(gaps_expr)).selectExpr(
        "customer_id",
        "num_orders",
        "CAST(amount AS double) AS revenue",
        "array_min(days) AS first_day",
        "array_max(days) AS last_day",
        "(get(gaps, shiftright(size(gaps) - 1, 1)) + get(gaps, shiftright(size(gaps), 1))) / 2 AS median_gap_days",
    )
    customers = dim_customer.select("customer_id", "country")
    return customers.join(metrics, "customer_id", "left").fillna(
        0, ["num_orders", "revenue"]
    )


def compute_rfm_metrics(sales: DataFrame) -> DataFrame:
    """Compute ``recency_days`` (as of the latest sale overall), ``frequency`` and exact ``monetary`` per buyer."""
    buyers = materialize(
        filter_attributable_rows(sales)
        .groupBy("customer_id")
        .agg(
            F.max("order_day").alias("last_day"),
            count_distinct("order_id").alias("frequency"),
            zeroifnull(F.sum("amount")).cast(EXACT_TOTAL_TYPE).alias("monetary"),
        )
    )
    as_of_date = buyers.agg(F.max("last_day")).scalar()
    return buyers.select(
        "customer_id",
        datediff(as_of_date, "last_day").alias("recency_days"),
        "frequency",
        "monetary",
    )


def compute_rfm_scores(sales: DataFrame) -> DataFrame:
    """Score buyers from 1 to 5 on each RFM metric by the share of buyers who rank strictly lower.

    Only distinct metric values are ranked, which gives the exact lower threshold of each score.
    Buyers are then compared against those few thresholds, avoiding a global sort of all buyers.
    """
    buyers = compute_rfm_metrics(sales)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    histogram = (
        buyers.select(
            *(
                metric.cast(EXACT_TOTAL_TYPE).alias(name)
                for name, metric in metrics.items()
            )
        )
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    ranked = with_scans(histogram, ["measure"], ["merit"], worse=sum_before("count"))
    score = expr(f"CAST(1 + {_SCORE_LEVELS} * worse DIV buyers AS int)").alias("score")
    with_total = ranked.withColumn("buyers", buyers.agg(count("*")).scalar())
    thresholds = with_total.groupBy("measure", score).agg(F.min("merit")).collect()
    scores = {name: lit(1) for name in metrics}
    for name, level, threshold in sorted(thresholds):
        scores[name] = when(metrics[name] >= threshold, level).otherwise(scores[name])
    return buyers.withColumns(scores).withColumn(
        "monetary", col("monetary").cast("double")
    )


def build_weekly_cohorts(sales: DataFrame) -> DataFrame:
    """Compute weekly active customers, retention and revenue for cohorts defined by first purchase week."""
    customer_weeks = (
        filter_attributable_rows(sales)
        .groupBy("customer_id", week_start("order_day").alias("week"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
    )
    weeks_since = expr("CAST(datediff(week, cohort_week) DIV 7 AS int)").alias(
        "weeks_since"
    )
    activity = customer_weeks.groupBy("cohort_week", weeks_since).agg(
        count("*").alias("active_customers"),
        F.sum("amount").cast("double").alias("revenue"),
    )
    # Every member is active in the cohort's first week, so the maximum weekly count is the cohort size.
    with_cohort_size = activity.withColumn(
        "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort_week"))
    )
    return with_cohort_size.selectExpr(
        "cohort_week",
        "weeks_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "revenue",
    )


def active_customers(
    orders: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute the exact distinct buyer count for each day over each trailing window in ``window_days``.

    Each purchase day starts an active interval that lasts for the window length or until the next purchase.
    A customer's intervals never overlap, so the count is a running sum of starts minus ends for any window length.
    """
    column_names = {days: f"active_{days}d" for days in window_days}
    purchase_days = purchases(orders).select("customer_id", "order_day").distinct()
    next_day = lead("order_day").over(
        Window.partitionBy("customer_id").orderBy("order_day")
    )
    intervals = (
        purchase_days.withColumn("next_day", next_day)
        .groupBy("order_day", "next_day")
        .count()
    )
    boundary_events = intervals.withColumn(
        "span", explode(lit(list(column_names)))
    ).selectExpr(
        "span",
        "stack(2, order_day, count, least(date_add(order_day, span), next_day), -count) AS (order_day, step)",
    )
    last_day = intervals.agg(F.max("order_day")).scalar()
    daily_deltas = (
        boundary_events.filter(col("order_day") <= last_day)
        .groupBy("order_day")
        .agg(
            *(
                expr(f"sum(IF(span = {days}, step, 0)) AS {name}")
                for days, name in column_names.items()
            )
        )
    )
    return fill_missing_days(daily_deltas, list(column_names.values())).select(
        "order_day",
        *(
            F.sum(name)
            .over(daily_window().rowsBetween(Window.unboundedPreceding, 0))
            .alias(name)
            for name in column_names.values()
        ),
    )
