"""Sales cube by month, category and country, including all subtotals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, grouping_id, row_number

from ordermart.functions.dates import month_start
from ordermart.functions.money import line_amount, multiply_by_count
from ordermart.operators.joins import splittable_join
from ordermart.plans.facts import order_day, filter_orders_by_status

_DIMENSIONS = ("order_month", "category", "country")


def build_sales_cube(
    orders: DataFrame, lines: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Compute line count, distinct order count and revenue for every grouping set.

    Unmatched ids get a null category or country. ``rollup_level`` is a bitmask of the rolled-up dimensions:
    4 for month, 2 for category and 1 for country.

    A distinct count in a plain cube would shuffle every order id once per level. Instead, wherever a rollup would
    merge several cells of one order, only one is flagged to be counted. This makes order counts additive, so the
    cube runs on pre-aggregated totals.
    """
    cells = _build_line_cells(lines, dim_product).join(
        _build_header_cells(orders, dim_customer), "order_id"
    )
    flag_columns = ("first_category", "first_country", "first_month", "first_header")
    totals = cells.groupBy(*_DIMENSIONS, *flag_columns, "copies").agg(
        count("*").alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("amount").alias("amount"),
    )
    cube = totals.cube(*_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rollup_level"),
        expr("sum(lines * copies) AS line_count"),
        array(*(_count_orders_at_level(level) for level in range(8))).alias("orders"),
        F.sum(multiply_by_count(col("amount"), col("copies")))
        .cast("double")
        .alias("revenue"),
    )
    return cube.selectExpr(
        "rollup_level",
        *_DIMENSIONS,
        "line_count",
        "orders[rollup_level] AS num_orders",
        "revenue",
    )


def _build_line_cells(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    with_category = splittable_join(
        lines, dim_product.select("product_id", "category"), "product_id", "left"
    )
    cells = with_category.groupBy("order_id", "category").agg(
        count("*").alias("lines"), F.sum(line_amount()).alias("amount")
    )
    return cells.withColumn(
        "first_category", _is_first_in_order(by=["category"], per=[])
    )


def _build_header_cells(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    month = month_start(order_day(orders)).alias("order_month")
    headers = filter_orders_by_status(orders).select("order_id", "customer_id", month)
    with_country = splittable_join(
        headers, dim_customer.select("customer_id", "country"), "customer_id", "left"
    )
    cells = with_country.groupBy("order_id", "order_month", "country").agg(
        count("*").alias("copies")
    )
    return cells.withColumns(
        {
            "first_header": _is_first_in_order(by=["order_month", "country"], per=[]),
            "first_country": _is_first_in_order(by=["country"], per=["order_month"]),
            "first_month": _is_first_in_order(by=["order_month"], per=["country"]),
        }
    )


def _is_first_in_order(by: list[str], per: list[str]) -> Column:
    return row_number().over(Window.partitionBy("order_id", *per).orderBy(*by)) == 1


def _count_orders_at_level(level: int) -> Column:
    """Count the distinct orders in a group. Only valid for groups at the given rollup level."""
    header_filter = {
        0: "true",
        1: "first_country",
        4: "first_month",
        5: "first_header",
    }[level & 5]
    category_filter = "first_category" if level & 2 else "true"
    return expr(f"sum(orders) FILTER (WHERE {header_filter} AND {category_filter})")
