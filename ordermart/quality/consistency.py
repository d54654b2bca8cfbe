"""Cross-dataset and date consistency reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lit,
    when,
    zeroifnull,
)

from ordermart.functions.money import line_amount, multiply_by_count
from ordermart.operators.joins import splittable_join
from ordermart.operators.salting import find_skewed_keys, salted_join
from ordermart.plans.dimensions import filter_valid_products
from ordermart.plans.facts import with_order_day
from ordermart.schemas import COMPLETED


def reconcile_revenue(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Reconcile raw and fact revenue by grouping raw lines by how often they appear in the fact table.

    ``raw_lines`` and ``raw_amount`` sum to the raw totals; ``fact_lines`` and ``fact_amount`` to the fact totals.
    """
    multipliers = orders.groupBy("order_id").agg(
        count_if(col("order_status") == COMPLETED).alias("multiplier")
    )
    catalog = (
        filter_valid_products(products)
        .select("product_id", lit(True).alias("in_catalog"))
        .distinct()
    )
    enriched_lines = lines
    for key, lookup_df in (("order_id", multipliers), ("product_id", catalog)):
        enriched_lines = salted_join(
            enriched_lines, lookup_df, key, find_skewed_keys(key, lines), "left"
        )
    totals = (
        enriched_lines.fillna(False, ["in_catalog"])
        .groupBy("multiplier", "in_catalog")
        .agg(
            count("*").alias("lines"), zeroifnull(F.sum(line_amount())).alias("amount")
        )
    )
    bucket = expr(
        """CASE WHEN multiplier IS NULL THEN 'no_order' WHEN multiplier = 0 THEN 'not_completed'
                WHEN multiplier = 1 THEN 'counted_once' ELSE 'counted_repeatedly' END"""
    )
    weight = zeroifnull("multiplier")
    return totals.groupBy(bucket.alias("bucket"), "in_catalog").agg(
        F.sum("lines").alias("raw_lines"),
        F.sum("amount").cast("double").alias("raw_amount"),
        F.sum(col("lines") * weight).alias("fact_lines"),
        F.sum(multiply_by_count(col("amount"), weight))
        .cast("double")
        .alias("fact_amount"),
    )


def find_pre_signup_buyers(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Find customers with orders of any status dated before their signup."""
    order_days = with_order_day(orders.filter("order_id IS NOT NULL")).select(
        "customer_id", "order_id", "order_day"
    )
    return (
        splittable_join(
            order_days, dim_customer.select("customer_id", "signup_date"), "customer_id"
        )
        .filter("order_day < signup_date")
        .groupBy("customer_id", "signup_date")
        .agg(
            count_distinct("order_id").alias("early_orders"),
            F.min("order_day").alias("first_order_day"),
        )
        .withColumn("days_early", datediff("signup_date", "first_order_day"))
    )


def summarize_late_arrivals(orders: DataFrame, expected_lag_days: int = 1) -> DataFrame:
    """Count late-arriving order rows and the previously closed days they affect, per extract date."""
    daily_counts = with_order_day(orders).groupBy("extract_date", "order_day").count()
    lag_days = datediff("extract_date", "order_day")
    is_late = lag_days > expected_lag_days
    return daily_counts.groupBy("extract_date").agg(
        F.sum("count").alias("row_count"),
        expr("sum(IF(order_day IS NULL, count, 0)) AS undated_rows"),
        F.sum(when(is_late, col("count")).otherwise(0)).alias("late_rows"),
        count_if(is_late).alias("reopened_days"),
        F.max(lag_days).alias("max_lag_days"),
        F.max("order_day").alias("newest_day"),
    )
