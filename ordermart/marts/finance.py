"""Finance marts for the monthly close: price-volume bridge, revenue by country and return rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    greatest,
    lit,
    product,
    when,
    zeroifnull,
)

from ordermart.functions.dates import month_start, to_utc_date
from ordermart.functions.money import EXACT_TOTAL_TYPE, multiply_by_count
from ordermart.marts.products import product_totals
from ordermart.operators.as_of import as_of_join
from ordermart.operators.changes import snapshot_to_changes, is_not_deleted
from ordermart.operators.joins import union_all
from ordermart.plans.facts import filter_orders_by_status, with_order_day
from ordermart.schemas import RETURNED
from ordermart.scratch import materialize


def build_price_volume_bridge(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month revenue change into five effects that sum to it exactly.

    For a product sold in both months, ``volume_effect`` is the change in units times the previous average price,
    truncated to cents, and ``price_effect`` is the remainder. Other products fall under ``new_products`` or
    ``lost_products``. Lines without a product or without a positive quantity and price are ``adjustments``.

    Revenue covers all dated sales lines, as in the cube; products missing from the dimension get a null category.
    ``is_complete`` is true only if the sales date range fully covers both the month and the previous month.
    """
    is_valid = F.expr(
        "product_id IS NOT NULL AND quantity > 0 AND amount > 0"
    ).eqNullSafe(True)
    classified_sales = sales.filter("order_day IS NOT NULL").select(
        "order_day",
        "product_id",
        *(when(is_valid, col(name)).alias(name) for name in ("quantity", "amount")),
        when(~is_valid, col("amount")).alias("other"),
    )
    extra_aggs = [
        F.sum("other").cast(EXACT_TOTAL_TYPE).alias("other"),
        F.min("order_day").alias("first_day"),
        F.max("order_day").alias("last_day"),
    ]
    monthly = materialize(
        product_totals(
            classified_sales,
            [month_start("order_day").alias("order_month")],
            extra_aggs,
        )
    )
    first_day = monthly.agg(F.min("first_day")).scalar()
    last_day = monthly.agg(F.max("last_day")).scalar()
    previous_month = monthly.selectExpr(
        "add_months(order_month, 1) AS order_month",
        "product_id",
        "units_sold AS old_units",
        "amount AS old_amount",
        "other AS old_other",
    )
    units_delta = col("units_sold") - col("old_units")
    volume_cents = call_function(
        "div", multiply_by_count(col("old_amount") * 100, units_delta), col("old_units")
    )
    product_changes = (
        monthly.join(previous_month, ["order_month", "product_id"], "full")
        .filter(col("order_month") <= last_day)
        .join(dim_product.select("product_id", "category"), "product_id", "left")
        .withColumn("volume", volume_cents * F.expr("0.01"))
    )
    measure_exprs = {
        "previous_revenue": "zeroifnull(old_amount) + zeroifnull(old_other)",
        "volume_effect": "volume",
        "price_effect": "amount - old_amount - volume",
        "new_products": "IF(old_amount IS NULL, amount, NULL)",
        "lost_products": "IF(amount IS NULL, -old_amount, NULL)",
        "adjustments": "zeroifnull(other) - zeroifnull(old_other)",
        "revenue": "zeroifnull(amount) + zeroifnull(other)",
    }
    bridge = product_changes.groupBy("order_month", "category").agg(
        *(
            zeroifnull(F.sum(F.expr(expr))).cast("double").alias(name)
            for name, expr in measure_exprs.items()
        )
    )
    is_complete = (first_day <= add_months("order_month", -1)) & (
        F.last_day("order_month") <= last_day
    )
    return bridge.withColumn("is_complete", is_complete)


def compute_monthly_revenue_by_country(
    sales: DataFrame, dim_customer: DataFrame, customer_updates: DataFrame
) -> DataFrame:
    """Aggregate orders and revenue by month and the customer's country as of the order time.

    Joining the current dimension instead would restate closed months whenever a customer changes country.
    The country is null for guests and for customers who were unknown or deleted at that time.
    """
    change_log = union_all(
        [
            snapshot_to_changes(dim_customer.select("customer_id", "country")),
            customer_updates,
        ]
    )
    country_history = change_log.select(
        "customer_id",
        "changed_at",
        "change_id",
        when(is_not_deleted(), col("country")).alias("name"),
    )
    dated_sales = sales.filter("order_day IS NOT NULL").select(
        "customer_id", "order_id", "order_date", "order_day", "amount"
    )
    with_country = as_of_join(
        dated_sales, country_history, "customer_id", "order_date", "home"
    )
    return with_country.groupBy(
        month_start("order_day").alias("order_month"), col("home.name").alias("country")
    ).agg(
        count_distinct("order_id").alias("num_orders"),
        F.sum("amount").cast("double").alias("revenue"),
    )


def compute_return_rates_by_age(
    orders: DataFrame, order_updates: DataFrame
) -> DataFrame:
    """Estimate the cumulative return rate of completed orders by age in days, for the returns provision.

    Recent orders may still be returned, so a simple ratio would underestimate the rate. This uses the Kaplan-Meier
    estimator: unreturned orders are right-censored at their age on the last day of the change log.
    The result has one row per age with at least one return.
    """
    completed_orders = (
        with_order_day(filter_orders_by_status(orders))
        .groupBy("order_id")
        .agg(F.min("order_day").alias("order_day"))
    )
    returns = filter_orders_by_status(order_updates.filter(is_not_deleted()), RETURNED)
    first_returns = returns.groupBy("order_id").agg(
        to_utc_date(F.min("changed_at")).alias("return_day")
    )
    last_day = order_updates.agg(to_utc_date(F.max("changed_at"))).scalar()
    age = greatest(datediff(coalesce("return_day", "last_day"), "order_day"), lit(0))
    counts_by_age = (
        completed_orders.withColumn("last_day", last_day)
        .filter("order_id IS NOT NULL AND order_day <= last_day")
        .join(first_returns, "order_id", "left")
        .groupBy(age.alias("age_days"))
        .agg(count("*").alias("orders"), count("return_day").alias("returns"))
    )
    # Unpartitioned windows are safe here: with one row per age, their size is bounded by the date range.
    age_desc_window = Window.orderBy(desc("age_days"))
    age_asc_window = Window.orderBy("age_days")
    at_risk = counts_by_age.withColumn(
        "orders_at_risk", F.sum("orders").over(age_desc_window)
    ).filter("returns > 0")
    survival_rate = product(1 - col("returns") / col("orders_at_risk")).over(
        age_asc_window
    )
    return at_risk.select(
        "age_days",
        "orders_at_risk",
        "returns",
        (1 - survival_rate).alias("returned_share"),
    )
