"""Build a small, referentially consistent sample of the extract for development."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from ordermart.operators.joins import splittable_join
from ordermart.operators.salting import find_skewed_keys, salted_join
from ordermart.schemas import Extract
from ordermart.sources import lake

_HASH_BUCKETS = 2**32


def is_sampled(key: str, fraction: float, seed: int) -> Column:
    """Return a sampling predicate that depends only on the key and seed. Null keys are never sampled."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    return col(key).isNotNull() & (
        pmod(xxhash64(lit(seed), key), lit(_HASH_BUCKETS)) < fraction * _HASH_BUCKETS
    )


def write_sample(
    extract: Extract, out_dir: str, fraction: float = 0.1, seed: int = 0
) -> Extract:
    """Sample customers and write them with all their orders, order lines and referenced products.

    The output uses the raw table names, so ``out_dir`` can be used as a data directory.
    """

    def write_dataset(dataset: str, df: DataFrame) -> DataFrame:
        return lake.publish(df, f"{out_dir}/raw_{dataset}.parquet")

    def filter_by_keys(keys_df: DataFrame, df: DataFrame, key: str) -> DataFrame:
        matched = salted_join(
            df,
            keys_df.select(key).distinct(),
            key,
            find_skewed_keys(key, df),
            "left_semi",
        )
        return matched.select(*df.columns)

    in_sample = is_sampled("customer_id", fraction, seed)
    customers = write_dataset("customers", extract.customers.filter(in_sample))
    orders = write_dataset(
        "orders",
        filter_by_keys(customers, extract.orders.filter(in_sample), "customer_id"),
    )
    lines = write_dataset(
        "order_items", filter_by_keys(orders, extract.order_items, "order_id")
    )
    products = write_dataset(
        "products", filter_by_keys(lines, extract.products, "product_id")
    )
    return Extract(customers, products, orders, lines)


def count_rows_per_customer(extract: Extract) -> DataFrame:
    """Count the order rows and order line rows for each customer ID."""
    line_counts = extract.order_items.groupBy("order_id").agg(
        count("*").alias("line_rows")
    )
    order_counts = extract.orders.groupBy("customer_id", "order_id").agg(
        count("*").alias("order_rows")
    )
    totals = (
        splittable_join(order_counts, line_counts, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.sum("line_rows").alias("line_rows"),
        )
    )
    customer_ids = extract.customers.select("customer_id").distinct()
    return customer_ids.join(totals, "customer_id", "left").fillna(
        0, ["order_rows", "line_rows"]
    )
