"""Queries that build the star schema tables from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.changes import apply_changes
from ordermart.plans.dimensions import standardize_catalog_changes, diff_catalogs
from ordermart.plans.facts import build_deduplicated_fact
from ordermart.plans.star import StarSchema


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer ID, with a normalised email and a parsed signup date."""
    return StarSchema(spark, data_dir).dim_customer


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product ID, with a positive price at cent precision."""
    return StarSchema(spark, data_dir).dim_product


def dim_product_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, deletes and updates that the change log makes to the product dimension."""
    tables = StarSchema(spark, data_dir)
    before = tables.dim_product
    after = apply_changes(
        before,
        standardize_catalog_changes(tables.read("product_updates")),
        "product_id",
    )
    return diff_catalogs(before, after)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of completed orders, with customer, order timestamp and line total."""
    return StarSchema(spark, data_dir).fact


def fact_orders_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table built from only the latest record of each order and line."""
    tables = StarSchema(spark, data_dir)
    return build_deduplicated_fact(tables.orders, tables.order_items)
