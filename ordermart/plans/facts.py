"""Order fact table and the line-, order- and day-level sales views that the marts aggregate.

A sales line is an order line joined to a completed row of its order. Inputs are not deduplicated or
validated: an order that was sent twice doubles its lines, and negative amounts are included.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from ordermart.functions.dates import coerce_to_timestamp, to_utc_date
from ordermart.functions.money import line_amount, multiply_by_count
from ordermart.operators.dedupe import get_latest_records
from ordermart.operators.joins import splittable_join
from ordermart.operators.salting import SkewedKeys, find_skewed_keys, salted_join
from ordermart.schemas import COMPLETED

FACT_COLUMNS = {
    "order_item_id": "string",
    "order_id": "string",
    "customer_id": "string",
    "product_id": "string",
    "order_date": "timestamp",
    "quantity": "int",
    "unit_price": "double",
    "line_total": "double",
}


def order_day(df: DataFrame) -> Column:
    """Return the UTC date of ``order_date``, which may be a raw string or a timestamp."""
    return to_utc_date(coerce_to_timestamp(df, "order_date"))


def with_order_day(df: DataFrame) -> DataFrame:
    """Add ``order_day``, which is null if ``order_date`` cannot be parsed."""
    return df.withColumn("order_day", order_day(df))


def with_order_time(orders: DataFrame) -> DataFrame:
    """Convert ``order_date`` to a timestamp, or null if it cannot be parsed."""
    return orders.withColumn("order_date", coerce_to_timestamp(orders, "order_date"))


def with_line_total(lines: DataFrame) -> DataFrame:
    """Add ``line_total``: the quantity times the price charged, unrounded."""
    return lines.withColumn("line_total", expr("quantity * unit_price"))


def filter_orders_by_status(orders: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Return the orders with the given status. Matching is case- and whitespace-sensitive."""
    return orders.filter(col("order_status") == status)


def select_order_headers(
    orders: DataFrame, status: str = COMPLETED, carried: Sequence[str] = ()
) -> DataFrame:
    """Select the order ID, customer ID, timestamp and ``carried`` columns of orders with the given status."""
    order_time = coerce_to_timestamp(orders, "order_date").alias("order_date")
    return filter_orders_by_status(orders, status).select(
        "order_id", "customer_id", order_time, *carried
    )


def join_lines(
    lines: DataFrame, order_level_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join stored order lines to a table with few rows per ``order_id``, salting skewed keys."""
    return salted_join(
        lines, order_level_df, "order_id", find_skewed_keys("order_id", lines), how
    )


def order_fact(
    orders: DataFrame,
    lines: DataFrame,
    status: str = COMPLETED,
    heavy: SkewedKeys | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Build the fact table: one row per sales line, with its customer, order timestamp and line total.

    Both inputs are scanned eagerly for skewed order IDs unless these are passed as ``heavy``.
    ``carried`` lists additional order columns to include on each line.
    """
    headers = select_order_headers(orders, status, carried)
    if heavy is None:
        heavy = find_skewed_keys("order_id", lines, headers)
    return with_line_total(salted_join(lines, headers, "order_id", heavy)).select(
        *FACT_COLUMNS, *carried
    )


def build_deduplicated_fact(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the fact table from the latest record of each order and line, so resent rows do not inflate revenue."""
    # No identical rows remain, so adaptive query execution can detect any skew on its own.
    return order_fact(
        get_latest_records(orders, "order_id"),
        get_latest_records(lines, "order_item_id"),
        heavy=SkewedKeys(),
    )


def line_sales(fact: DataFrame) -> DataFrame:
    """Add ``order_day``, the exact ``amount`` and ``priced_lines`` (1 if the amount is non-null, otherwise 0)."""
    sales = fact.withColumns({"order_day": order_day(fact), "amount": line_amount()})
    return sales.withColumn("priced_lines", expr("CAST(amount IS NOT NULL AS bigint)"))


def as_sales(df: DataFrame) -> DataFrame:
    """Apply ``line_sales`` unless the input already has an ``amount`` column."""
    return df if "amount" in df.columns else line_sales(df)


def scaled_sales(
    orders: DataFrame, lines: DataFrame, per: Sequence[Column | str] = ()
) -> DataFrame:
    """Weight sales lines by their order's row count, for marts that only sum ``quantity`` and ``amount``.

    This avoids join fan-out: an order with M rows and N lines costs M + N instead of M * N.
    ``per`` lists the order columns that the mart needs, such as ``order_day``.
    """
    return scale_lines_by_copies(lines, count_header_copies(orders, per))


def count_header_copies(
    orders: DataFrame, per: Sequence[Column | str] = ()
) -> DataFrame:
    """Count completed order rows as ``copies``, grouped by order ID and ``per`` columns such as ``order_day``."""
    return (
        with_order_day(filter_orders_by_status(orders))
        .groupBy("order_id", *per)
        .agg(count("*").alias("copies"))
    )


def scale_lines_by_copies(lines: DataFrame, header_counts: DataFrame) -> DataFrame:
    """Join lines to the ``count_header_copies`` output and multiply ``quantity`` and ``amount`` by ``copies``."""
    sales = join_lines(lines, header_counts)
    copies = col("copies")
    amount = when(copies == 1, line_amount()).otherwise(
        multiply_by_count(line_amount(), copies)
    )
    return sales.withColumns({"amount": amount, "quantity": col("quantity") * copies})


def order_amounts(lines: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate lines by order ID into an exact ``amount`` and a count of non-null amounts, ``priced_lines``."""
    by_order = lines.withColumn("amount", line_amount()).groupBy("order_id", *per)
    return by_order.agg(
        F.sum("amount").alias("amount"), count("amount").alias("priced_lines")
    )


def order_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the ``line_sales`` measures per completed order row, for marts that ignore products.

    Lines are pre-aggregated map-side before the join, so only one narrow row per order is shuffled.
    """
    return with_order_day(
        splittable_join(select_order_headers(orders), order_amounts(lines), "order_id")
    )


def day_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return a few rows per day whose ``num_orders``, ``amount`` and ``priced_lines`` sum to the daily totals.

    Each order is aggregated to one row per day before the join. This removes hot keys and makes the row count
    equal the distinct order count, which avoids another shuffle of the joined rows.
    """
    header_counts = count_header_copies(orders, ["order_day"])
    return (
        header_counts.join(order_amounts(lines), "order_id")
        .groupBy("order_day", "copies")
        .agg(
            count("*").alias("num_orders"),
            multiply_by_count(F.sum("amount"), col("copies")).alias("amount"),
            (F.sum("priced_lines") * col("copies")).alias("priced_lines"),
        )
    )


def sales_star(
    orders: DataFrame, lines: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Return ``line_sales`` enriched with customer and product attributes, which are null for unmatched IDs.

    Customers are joined at order level, before the join to lines increases the row count and width.
    """
    customers = dim_customer.select("customer_id", "country")
    products = dim_product.selectExpr(
        "product_id", "product_name", "category", "unit_price AS catalog_price"
    )
    orders_with_country = splittable_join(orders, customers, "customer_id", "left")
    skewed_keys = find_skewed_keys("order_id", lines, select_order_headers(orders))
    fact = order_fact(
        orders_with_country, lines, heavy=skewed_keys, carried=["country"]
    )
    return line_sales(splittable_join(fact, products, "product_id", "left"))
