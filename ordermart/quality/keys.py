"""Duplicate key and referential integrity checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from ordermart.operators.joins import union_all
from ordermart.schemas import Extract


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Find duplicate non-null keys and flag whether their rows are exact duplicates or conflicting versions."""
    keyed_df = df.filter(col(key).isNotNull()).drop("extract_date")
    versions = keyed_df.groupBy(*keyed_df.columns).agg(count("*").alias("_copies"))
    return (
        versions.groupBy(col(key).alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("version_count"))
        .filter("row_count > 1")
        .withColumn("conflicting", expr("version_count > 1"))
    )


def find_orphan_keys(extract: Extract) -> DataFrame:
    """Find IDs with no match in the related dataset, with their row count and earliest extract date.

    Each side is reduced to one row per ID before the join.
    """

    def summarize_keys(df: DataFrame, key: str, alias: str = "use") -> DataFrame:
        key_stats = struct(
            count("*").alias("row_count"), F.min("extract_date").alias("first_seen")
        )
        return (
            df.filter(col(key).isNotNull())
            .groupBy(col(key).alias("key_value"))
            .agg(key_stats.alias(alias))
        )

    def find_unmatched_keys(
        problem: str, child_df: DataFrame, parent_df: DataFrame, key: str
    ) -> DataFrame:
        parent_ids = parent_df.select(col(key).alias("key_value")).distinct()
        return (
            summarize_keys(child_df, key)
            .join(parent_ids, "key_value", "left_anti")
            .withColumn("problem", lit(problem))
        )

    unmatched_orders = (
        summarize_keys(extract.orders, "order_id", "header")
        .join(
            summarize_keys(extract.order_items, "order_id", "line"), "key_value", "full"
        )
        .filter("header IS NULL OR line IS NULL")
        .selectExpr(
            "IF(header IS NULL, 'unknown_order', 'order_without_lines') AS problem",
            "key_value",
            "coalesce(header, line) AS use",
        )
    )
    violations = [
        find_unmatched_keys(
            "unknown_customer", extract.orders, extract.customers, "customer_id"
        ),
        find_unmatched_keys(
            "unknown_product", extract.order_items, extract.products, "product_id"
        ),
        unmatched_orders,
    ]
    return union_all(violations).select("problem", "key_value", "use.*")
