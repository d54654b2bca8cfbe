"""Queries that build the data quality reports from a directory of raw tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.joins import union_with_label
from ordermart.plans.star import StarSchema
from ordermart.quality import consistency, deliveries, drift, keys, quarantine
from ordermart.quality.profile import profile_columns
from ordermart.quality.rules import check_extract
from ordermart.schemas import DATASET_KEYS
from ordermart.scratch import create_session_folder
from ordermart.sources.tables import ShopTables


def _report_on_raw_tables(
    tables: ShopTables, build_report: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    reports = {
        f"raw_{dataset}": build_report(dataset, df)
        for dataset, df in tables.extract.items()
    }
    return union_with_label("table_name", reports)


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table that violate its key, date, range and status rules."""
    return check_extract(ShopTables(spark, data_dir).extract)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count, skew and maximum string length of every raw column."""
    return _report_on_raw_tables(
        ShopTables(spark, data_dir), lambda _, df: profile_columns(df)
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keys that arrive more than once, as plain copies or in conflicting versions."""
    tables = ShopTables(spark, data_dir)
    return _report_on_raw_tables(
        tables, lambda dataset, df: keys.find_duplicate_keys(df, DATASET_KEYS[dataset])
    )


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report references to unknown customers, orders and products, as well as orders without lines."""
    return keys.find_orphan_keys(ShopTables(spark, data_dir).extract)


def dimension_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer and product rows that cleaning retains, and those it rejects by reason."""
    tables = ShopTables(spark, data_dir)
    return quarantine.audit_cleaning(
        tables.customers, tables.products, create_session_folder(spark)
    )


def order_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that fail validation, each with its rejection reason."""
    tables = ShopTables(spark, data_dir)
    path = f"{create_session_folder(spark)}/order_lines"
    return quarantine.validate_and_write_lines(
        tables.order_items, tables.orders, tables.products, path
    ).quarantined


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the total value of raw order lines with the revenue in the marts."""
    tables = ShopTables(spark, data_dir)
    return consistency.reconcile_revenue(
        tables.orders, tables.order_items, tables.products
    )


def orders_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with orders dated before their signup."""
    tables = StarSchema(spark, data_dir)
    return consistency.find_pre_signup_buyers(tables.orders, tables.dim_customer)


def extract_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving orders per delivery and the previously closed days they affect."""
    return consistency.summarize_late_arrivals(ShopTables(spark, data_dir).orders)


def delivery_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each delivery's drift in status, guest share, quantity and price against the prior four weeks."""
    tables = ShopTables(spark, data_dir)
    reports = {
        f"raw_{dataset}": drift.detect_delivery_drift(
            tables.read(f"raw_{dataset}"), drift.get_monitored_features(dataset)
        )
        for dataset in ("orders", "order_items")
    }
    return union_with_label("table_name", reports)


def drop_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered files whose header differs from the declared schema."""
    return deliveries.detect_header_drift(
        ShopTables(spark, data_dir).read("drop_files")
    )


def drop_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records accepted and those quarantined as malformed, per delivered file."""
    output_dir = create_session_folder(spark)
    drop_files = ShopTables(spark, data_dir).read("drop_files")
    return deliveries.validate_and_write_records(
        drop_files, f"{output_dir}/accepted", f"{output_dir}/quarantine"
    )
