"""Product marts. ``sales`` is the result of ``line_sales`` or ``scaled_sales``.

Sales are aggregated by product before the catalogue join, so best sellers do not skew it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    covar_pop,
    datediff,
    desc_nulls_last,
    expr,
    lit,
    ln,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from ordermart.functions.dates import month_start
from ordermart.functions.money import EXACT_TOTAL_TYPE, line_amount, safe_divide
from ordermart.operators.as_of import as_of_join
from ordermart.operators.changes import is_not_deleted
from ordermart.operators.dedupe import top_per_group
from ordermart.operators.scans import sum_before, with_scans
from ordermart.plans.facts import as_sales, join_lines
from ordermart.schemas import COMPLETED, RETURNED
from ordermart.scratch import materialize


def revenue_sort_order() -> list[Column]:
    """Return sort keys for exact revenue descending, nulls last, with ties broken by ascending product id."""
    return [desc_nulls_last("amount"), asc("product_id")]


def product_totals(
    sales: DataFrame,
    group_by: Sequence[Column | str] = (),
    extra_measures: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate ``units_sold`` and the exact ``amount`` by product and any additional ``group_by`` columns."""
    return sales.groupBy(*group_by, "product_id").agg(
        F.sum("quantity").alias("units_sold"),
        F.sum("amount").cast(EXACT_TOTAL_TYPE).alias("amount"),
        *extra_measures
    )


def get_top_products(
    sales: DataFrame, dim_product: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by revenue, with all their catalogue attributes.

    ``sales`` may also be a fact table. Products missing from the catalogue are excluded before ranking.
    """
    catalog_totals = product_totals(as_sales(sales)).join(dim_product, "product_id")
    top_products = catalog_totals.orderBy(*revenue_sort_order()).limit(top_n)
    return top_products.withColumn(
        "amount", col("amount").cast("double")
    ).withColumnRenamed("amount", "revenue")


def aggregate_product_sales(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Aggregate units, orders and revenue for every product sold, including those missing from the catalogue."""
    totals = product_totals(
        sales, extra_measures=[count_distinct("order_id").alias("num_orders")]
    )
    return totals.join(dim_product, "product_id", "left").selectExpr(
        "product_id",
        "units_sold",
        "num_orders",
        "CAST(amount AS double) AS revenue",
        "unit_price IS NOT NULL AS in_catalog",
        "product_name",
        "category",
    )


def get_top_products_by_category(
    sales: DataFrame, dim_product: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by revenue per category and month, with their share of the group's revenue."""
    monthly = product_totals(
        sales.filter("order_day IS NOT NULL"),
        [month_start("order_day").alias("order_month")],
    )
    enriched = materialize(
        monthly.drop("units_sold").join(
            dim_product.select("product_id", "category"), "product_id"
        )
    )
    # A struct join key makes the join null-safe, so rows with a null category still match.
    keyed = enriched.withColumn("shelf", struct("order_month", "category"))
    totals = keyed.groupBy("shelf").agg(F.sum("amount").alias("total"))
    top_products = top_per_group(
        keyed, ["order_month", "category"], revenue_sort_order(), top_n
    )
    return top_products.join(totals, "shelf").select(
        "order_month",
        "category",
        "position",
        "product_id",
        col("amount").cast("double").alias("revenue"),
        safe_divide(col("amount"), col("total")).alias("revenue_share"),
    )


def assign_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share.

    By default, class A covers the first 80% of revenue and class B the next 15%.
    """
    totals = product_totals(sales).filter("product_id IS NOT NULL AND amount > 0")
    product_revenue = materialize(totals.select("product_id", "amount"))
    ranked = with_scans(
        product_revenue.withColumn("best_first", -col("amount")),
        keys=[],
        order=["best_first", "product_id"],
        products_ahead=sum_before(lit(1)),
        amount_ahead=sum_before("amount"),
    )
    prefix_sum = col("amount_ahead").cast(EXACT_TOTAL_TYPE)
    total = product_revenue.agg(F.sum("amount").cast(EXACT_TOTAL_TYPE)).scalar()
    abc_class = (
        when(prefix_sum * 100 < total * a_percent, "A")
        .when(prefix_sum * 100 < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        col("amount").cast("double").alias("revenue"),
        (col("products_ahead") + 1).alias("position"),
        safe_divide(prefix_sum + col("amount"), total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def find_unsold_products(
    sales: DataFrame, dim_product: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Return catalogue products with no sales in the ``lookback_days`` ending on the latest date in ``sales``."""
    last_sales = materialize(
        sales.groupBy("product_id").agg(F.max("order_day").alias("last_sale_day"))
    )
    as_of_date = last_sales.agg(F.max("last_sale_day")).scalar()
    catalog = dim_product.filter("product_id IS NOT NULL").select(
        "product_id", "category"
    )
    recency = catalog.join(last_sales, "product_id", "left").withColumn(
        "idle_days", datediff(as_of_date, "last_sale_day")
    )
    return recency.filter(coalesce(col("idle_days") >= lookback_days, lit(True)))


def compute_return_rates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute shipped units, returned units, return rate and returned value per product.

    An order counts as returned if any of its rows has the returned status.
    """
    shipped_orders = (
        orders.filter(col("order_status").isin(COMPLETED, RETURNED))
        .groupBy("order_id")
        .agg(bool_or(col("order_status") == RETURNED).alias("returned"))
    )
    shipped_lines = join_lines(
        lines.filter("product_id IS NOT NULL AND quantity > 0"), shipped_orders
    )
    returned_units = expr("sum(IF(returned, quantity, 0))")
    return shipped_lines.groupBy("product_id").agg(
        F.sum("quantity").alias("shipped_units"),
        returned_units.alias("returned_units"),
        safe_divide(returned_units, F.sum("quantity")).alias("return_rate"),
        zeroifnull(F.sum(when(col("returned"), line_amount())))
        .cast("double")
        .alias("returned_value"),
    )


def with_list_price(
    fact: DataFrame, dim_product: DataFrame, product_updates: DataFrame
) -> DataFrame:
    """Add ``list_price`` as of ``order_date`` from the latest product update, or the catalogue if there is none."""
    initial_prices = dim_product.selectExpr(
        "product_id",
        "CAST(NULL AS timestamp) AS changed_at",
        "CAST(NULL AS bigint) AS change_id",
        "CAST(unit_price AS double) AS price",
    )
    price_changes = product_updates.select(
        "product_id",
        "changed_at",
        "change_id",
        when(is_not_deleted(), col("unit_price")).alias("price"),
    )
    priced = as_of_join(
        fact,
        initial_prices.unionByName(price_changes),
        "product_id",
        "order_date",
        "list_price",
    )
    return priced.withColumn("list_price", col("list_price.price"))


def estimate_category_elasticities(
    sales: DataFrame, dim_product: DataFrame, weight: str | None = None
) -> DataFrame:
    """Estimate price elasticity per category as the within-product slope of log quantity on log price.

    This is the within estimator of a regression with product fixed effects. It needs only each
    product's variance and covariance, so the lines are read once and never joined with product means.
    Each row is one observation unless ``weight`` names a frequency weight column, in which case
    ``quantity`` is the total across the observations that the row represents.
    """
    frequency = col(weight) if weight else lit(1)
    variables = {
        "copies": frequency,
        "x": ln("unit_price"),
        "y": ln(col("quantity") / frequency),
    }
    stats = (
        sales.filter("quantity > 0 AND unit_price > 0")
        .withColumns(variables)
        .groupBy("product_id", "copies")
        .agg(
            F.sum("copies").alias("lines"),
            avg("x").alias("x"),
            avg("y").alias("y"),
            covar_pop("x", "y").alias("covariance"),
            var_pop("x").alias("variance"),
            F.min("unit_price").alias("lowest"),
            F.max("unit_price").alias("highest"),
        )
    )
    window = Window.partitionBy("product_id")
    means = {
        name: F.sum(col("lines") * col(name)).over(window) / F.sum("lines").over(window)
        for name in "xy"
    }
    moments = (
        stats.withColumns({name: col(name) - mean for name, mean in means.items()})
        .groupBy("product_id")
        .agg(
            expr("sum(lines) AS lines"),
            expr("sum(lines * (covariance + x * y)) AS co_moment"),
            expr("sum(lines * (variance + x * x)) AS price_moment"),
            expr("min(lowest) < max(highest) AS repriced"),
        )
    )
    slope = "try_divide(sum(co_moment) FILTER (WHERE repriced), sum(price_moment) FILTER (WHERE repriced))"
    return (
        moments.join(dim_product, "product_id")
        .groupBy("category")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("product_count"),
            expr(slope).alias("elasticity"),
        )
    )
