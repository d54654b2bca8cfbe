"""Batch job entry points. Each reads a directory of raw tables, writes to scratch storage and returns the result."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermart.jobs import (
    documents,
    incremental,
    maintenance,
    merges,
    sampling,
    surrogate_keys,
)
from ordermart.jobs.change_refresh import ChangeBatch, ChangeRefresh
from ordermart.jobs.refresh import DAILY_MART, FACT, compute_control_totals
from ordermart.marts.revenue import summarize_fact_by_day, aggregate_day_sales
from ordermart.operators.changes import (
    apply_changes,
    get_deleted_keys,
    split_change_log,
)
from ordermart.operators.joins import union_all
from ordermart.plans.star import StarSchema
from ordermart.quality.gates import build_row_count_report
from ordermart.scratch import create_session_folder
from ordermart.sources import csv_files, json_files, lake
from ordermart.sources.tables import ShopTables


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four raw tables as a CSV extract and read the products back from it."""
    raw_dir = create_session_folder(spark)
    csv_files.write_extract(ShopTables(spark, data_dir).extract, raw_dir)
    return csv_files.read_dataset(spark, raw_dir, "products")


def sales_star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table joined to both dimensions as one denormalized table for BI tools."""
    denormalized = StarSchema(spark, data_dir).sales_star.select(
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        "order_day",
        "quantity",
        "line_total",
        "country",
        "product_name",
        "category",
        "catalog_price",
    )
    return lake.publish(denormalized, f"{create_session_folder(spark)}/sales_star")


def order_documents_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each order as a JSON document with nested lines, then read the documents back and explode the lines."""
    shop = ShopTables(spark, data_dir)
    order_docs = documents.build_order_documents(shop.orders, shop.order_items)
    return documents.explode_order_lines(
        json_files.publish_json(order_docs, f"{create_session_folder(spark)}/orders")
    )


def fact_partitioned_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by day and summarize each partition."""
    shop = ShopTables(spark, data_dir)
    fact = lake.order_day_dataset(spark, f"{create_session_folder(spark)}/{FACT}")
    incremental.overwrite_fact(fact, shop.orders, shop.order_items)
    return summarize_fact_by_day(fact.read())


def incremental_fact_load(
    spark: SparkSession, data_dir: str, num_deliveries: int = 3
) -> DataFrame:
    """Load the latest deliveries into the fact table one by one, rerun the last load, and return the load reports."""
    shop = ShopTables(spark, data_dir)
    orders, lines = shop.orders, shop.order_items
    latest_date = incremental.get_latest_delivery_date(orders, lines) or date.today()
    baseline_date, *load_dates = (
        latest_date - timedelta(days) for days in range(num_deliveries, -1, -1)
    )
    fact = lake.order_day_dataset(spark, f"{create_session_folder(spark)}/{FACT}")
    incremental.rebuild_fact(fact, orders, lines, baseline_date)
    return union_all(
        [
            incremental.load_delivery(fact, orders, lines, day)
            for day in (*load_dates, latest_date)
        ]
    )


def incremental_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart as of the previous delivery, then apply the latest delivery twice."""
    shop = ShopTables(spark, data_dir)
    orders, lines = shop.orders, shop.order_items
    latest_date = incremental.get_latest_delivery_date(orders, lines) or date.today()
    mart = lake.order_day_dataset(spark, f"{create_session_folder(spark)}/{DAILY_MART}")
    for delivery_date in (latest_date - timedelta(1), latest_date, latest_date):
        incremental.update_daily_mart(mart, orders, lines, delivery_date)
    return incremental.read_daily_mart(mart, latest_date)


def backfill_day_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 2, 1),
    last_day: date = date(2026, 2, 28),
) -> DataFrame:
    """Write the partitioned fact table, backfill a date range from the updated orders, and summarize all days."""
    shop = ShopTables(spark, data_dir)
    fact = lake.order_day_dataset(spark, f"{create_session_folder(spark)}/{FACT}")
    incremental.overwrite_fact(fact, shop.orders, shop.order_items)
    updated_orders = apply_changes(shop.orders, shop.read("order_updates"), "order_id")
    incremental.backfill(fact, updated_orders, shop.order_items, first_day, last_day)
    is_backfilled = col("order_day").between(first_day, last_day).eqNullSafe(True)
    return (
        summarize_fact_by_day(fact.read())
        .drop("num_orders")
        .withColumn("backfilled", is_backfilled)
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the partitioned fact table, then erase the IDs of customers who have closed their accounts."""
    shop = ShopTables(spark, data_dir)
    fact = lake.order_day_dataset(spark, f"{create_session_folder(spark)}/{FACT}")
    incremental.overwrite_fact(fact, shop.orders, shop.order_items)
    maintenance.forget_customers(
        fact, get_deleted_keys(shop.read("customer_updates"), "customer_id")
    )
    return fact.read().drop("order_day")


def fact_with_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the fact table's string customer and product IDs with stable integer surrogate keys."""
    star = StarSchema(spark, data_dir)
    output_dir = create_session_folder(spark)
    fact = lake.publish(star.fact, f"{output_dir}/{FACT}")
    return surrogate_keys.add_surrogate_keys(
        fact, star.dim_customer, star.dim_product, output_dir
    )


def orders_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current orders and merge the order change log into them."""
    shop = ShopTables(spark, data_dir)
    table = merges.create_order_table(
        shop.orders, f"{create_session_folder(spark)}/orders"
    )
    merges.merge_order_updates(table, shop.read("order_updates"))
    return table.read(with_change_id=True)


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension and merge the customer change log into it."""
    shop = ShopTables(spark, data_dir)
    table = merges.create_customer_table(
        shop.customers, f"{create_session_folder(spark)}/dim_customer"
    )
    merges.merge_customer_updates(table, shop.read("customer_updates"))
    return table.read()


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each customer's email and country."""
    shop = ShopTables(spark, data_dir)
    path = f"{create_session_folder(spark)}/dim_customer_history"
    return merges.write_customer_history(
        shop.customers, shop.read("customer_updates"), path
    )


def customer_sample_extract(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write a deterministic sample of customers and their related rows, and return row counts per customer."""
    sample = sampling.write_sample(
        ShopTables(spark, data_dir).extract,
        create_session_folder(spark),
        fraction,
        seed,
    )
    return sampling.count_rows_per_customer(sample)
