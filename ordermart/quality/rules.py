"""Non-blocking data quality rules: violations are counted and reported without failing the job."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if

from ordermart.functions.dates import coerce_to_date, coerce_to_timestamp
from ordermart.operators.joins import union_with_label
from ordermart.schemas import DATASET_KEYS, ORDER_STATUSES, Extract


def count_failing_rows(condition: Column) -> Column:
    """Return an aggregate that counts the rows where ``condition`` is false or null."""
    return count_if(~condition.eqNullSafe(True))


def count_duplicate_rows(key: str) -> Column:
    """Return an aggregate that counts the rows beyond the first for each non-null key."""
    return count(key) - count_distinct(key)


def get_dataset_rules(dataset: str, df: DataFrame) -> dict[str, Column]:
    """Return the quality rules for one of the four raw datasets."""
    key = DATASET_KEYS[dataset]
    rules = {
        "key_present": count_failing_rows(col(key).isNotNull()),
        "key_unique": count_duplicate_rows(key),
    }
    if dataset == "customers":
        rules["date_valid"] = count_failing_rows(
            coerce_to_date(df, "signup_date").isNotNull()
        )
    if dataset == "orders":
        rules["date_valid"] = count_failing_rows(
            coerce_to_timestamp(df, "order_date").isNotNull()
        )
        rules["status_known"] = count_failing_rows(
            col("order_status").isin(*ORDER_STATUSES)
        )
    if dataset in ("products", "order_items"):
        rules["price_positive"] = count_failing_rows(col("unit_price") > 0)
    if dataset == "order_items":
        rules["quantity_positive"] = count_failing_rows(col("quantity") > 0)
    return rules


def check_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Evaluate rules in a single scan and return one row per rule. Each rule is an aggregate that counts failures."""
    counts = df.agg(
        count("*").alias("checked_rows"),
        *(failures.alias(name) for name, failures in rules.items()),
    )
    return counts.unpivot(
        "checked_rows", list(rules), "rule", "failed_rows"
    ).selectExpr("rule", "checked_rows", "failed_rows", "failed_rows = 0 AS passed")


def check_extract(extract: Extract) -> DataFrame:
    """Run ``check_rules`` on all four datasets and label each result with its raw ``table_name``."""
    reports = {
        f"raw_{dataset}": check_rules(df, get_dataset_rules(dataset, df))
        for dataset, df in extract.items()
    }
    return union_with_label("table_name", reports)
