"""Publish additional marts from the star schema written by a refresh.

All marts read the stored fact table, so orders and lines are joined once a day rather than once per mart.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ordermart.jobs.refresh import CUSTOMERS, FACT, PRODUCTS
from ordermart.marts import customers, finance, products, revenue, sketches
from ordermart.plans.facts import line_sales
from ordermart.scratch import scratch_scope
from ordermart.sources.warehouse import Warehouse


class StarSchema(NamedTuple):
    """DataFrames for the three lake datasets, with ``line_sales`` applied to the fact table."""

    sales: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame


MARTS: dict[str, Callable[[StarSchema], DataFrame]] = {
    "daily_revenue_trend": lambda star: revenue.compute_revenue_trend(star.sales),
    "daily_revenue_anomalies": lambda star: revenue.detect_revenue_anomalies(
        star.sales
    ),
    "new_and_returning_revenue": lambda star: revenue.compute_revenue_by_customer_type(
        star.sales
    ),
    "revenue_bridge": lambda star: finance.build_price_volume_bridge(
        star.sales, star.dim_product
    ),
    "approx_order_value_quantiles": lambda star: sketches.estimate_order_value_quantiles(
        star.sales
    ),
    "product_sales_totals": lambda star: products.aggregate_product_sales(
        star.sales, star.dim_product
    ),
    "top_products_per_category": lambda star: products.get_top_products_by_category(
        star.sales, star.dim_product
    ),
    "product_abc_classes": lambda star: products.assign_abc_classes(star.sales),
    "idle_products": lambda star: products.find_unsold_products(
        star.sales, star.dim_product
    ),
    "price_elasticity": lambda star: products.estimate_category_elasticities(
        star.sales, star.dim_product
    ),
    "customer_value_mart": lambda star: customers.compute_customer_lifetime_value(
        star.sales, star.dim_customer
    ),
    "customer_rfm_scores": lambda star: customers.compute_rfm_scores(star.sales),
    "cohort_retention": lambda star: customers.build_weekly_cohorts(star.sales),
}


def publish_marts(
    spark: SparkSession,
    lake_dir: str,
    warehouse: Warehouse,
    mart_names: Iterable[str] = tuple(MARTS),
) -> dict[str, int]:
    """Overwrite each named mart's warehouse table and return the row count per table."""
    fact, *dimensions = (
        spark.read.parquet(f"{lake_dir}/{name}") for name in (FACT, CUSTOMERS, PRODUCTS)
    )
    star = StarSchema(line_sales(fact), *dimensions)
    row_counts = {}
    for name in mart_names:
        with scratch_scope(spark):
            row_counts[name] = warehouse.replace(MARTS[name](star), name)
    return row_counts
