"""Tables maintained by merging the shop's change logs (CDC) instead of by full rebuilds."""

from pyspark.sql import DataFrame

from ordermart.operators.changes import build_scd2_history
from ordermart.operators.dedupe import get_latest_records
from ordermart.plans.dimensions import (
    standardize_catalog_changes,
    customer_dimension,
    product_dimension,
    standardize_customers,
)
from ordermart.plans.facts import with_order_time
from ordermart.sources import lake
from ordermart.sources.keyed_table import KeyedTable


def create_order_table(orders: DataFrame, path: str) -> KeyedTable:
    """Create a keyed table from the latest record of each order, regardless of status."""
    table = KeyedTable(orders.sparkSession, path, "order_id")
    table.create(
        with_order_time(get_latest_records(orders, "order_id")).drop("extract_date")
    )
    return table


def merge_order_updates(table: KeyedTable, order_updates: DataFrame) -> None:
    """Apply status changes, corrections, new orders and deletes."""
    table.merge(with_order_time(order_updates))


def create_customer_table(customers: DataFrame, path: str) -> KeyedTable:
    """Create the customer dimension as a keyed table."""
    table = KeyedTable(customers.sparkSession, path, "customer_id")
    table.create(customer_dimension(customers))
    return table


def merge_customer_updates(table: KeyedTable, customer_updates: DataFrame) -> None:
    """Apply customer changes, standardized in the same way as the dimension."""
    table.merge(standardize_customers(customer_updates))


def create_product_table(products: DataFrame, path: str) -> KeyedTable:
    """Create the product dimension as a keyed table."""
    table = KeyedTable(products.sparkSession, path, "product_id")
    table.create(product_dimension(products))
    return table


def merge_product_updates(table: KeyedTable, product_updates: DataFrame) -> None:
    """Apply catalog changes, deleting any product left without a valid list price."""
    table.merge(standardize_catalog_changes(product_updates))


def write_customer_history(
    customers: DataFrame, customer_updates: DataFrame, path: str
) -> DataFrame:
    """Write and return the SCD Type 2 history of each customer's email and country."""
    history = build_scd2_history(
        customer_dimension(customers),
        standardize_customers(customer_updates),
        "customer_id",
        ["email", "country"],
    )
    return lake.publish(history, path)
