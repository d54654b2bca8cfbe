"""Order marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if

from ordermart.functions.money import line_amount, multiply_by_count
from ordermart.plans.facts import select_order_headers, with_order_day
from ordermart.schemas import ORDER_STATUSES


def compute_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Roll up the fact table to one row per order, with its lowest customer id and earliest timestamp.

    Both inputs are pre-aggregated to one row per order. Totals are then multiplied by the order's number of
    header rows, matching the join fan-out that duplicate headers cause in the fact table.
    """
    headers = (
        select_order_headers(orders)
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("order_date").alias("order_date"),
            count("*").alias("copies"),
        )
    )
    line_totals = lines.groupBy("order_id").agg(
        count("*").alias("lines"),
        count_distinct("product_id").alias("product_count"),
        F.sum("quantity").alias("quantity"),
        F.sum(line_amount()).alias("amount"),
    )
    header_count = col("copies")
    return headers.join(line_totals, "order_id").select(
        "order_id",
        "customer_id",
        "order_date",
        (col("lines") * header_count).alias("line_count"),
        "product_count",
        (col("quantity") * header_count).alias("units"),
        multiply_by_count(col("amount"), header_count)
        .cast("double")
        .alias("order_total"),
    )


def count_daily_orders_by_status(orders: DataFrame) -> DataFrame:
    """Count distinct orders per day and status.

    An order with multiple statuses counts under each, but only once in ``num_orders``.
    """
    status = col("order_status")
    status_conditions = {name: status.eqNullSafe(name) for name in ORDER_STATUSES}
    status_conditions["other_status"] = status.isNull() | ~status.isin(*ORDER_STATUSES)
    order_flags = (
        with_order_day(orders.filter("order_id IS NOT NULL"))
        .groupBy("order_day", "order_id")
        .agg(
            *(
                bool_or(condition).alias(name)
                for name, condition in status_conditions.items()
            )
        )
    )
    daily_counts = order_flags.groupBy("order_day").agg(
        count("*").alias("num_orders"),
        *(count_if(name).alias(name) for name in status_conditions)
    )
    return daily_counts.selectExpr(
        "*",
        "cancelled / num_orders AS cancel_rate",
        "returned / num_orders AS return_rate",
    )
