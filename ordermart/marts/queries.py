"""Query entry points that build each mart from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.marts import customers, finance, orders, products, revenue, sketches
from ordermart.marts.cube import build_sales_cube
from ordermart.marts.ledger import build_ledger_entries
from ordermart.marts.sql_models import WEEKLY_KPI_MODELS, publish_model
from ordermart.plans.star import StarSchema
from ordermart.scratch import create_session_folder
from ordermart.sources import lake


def daily_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and mean line value per day."""
    return revenue.aggregate_day_sales(StarSchema(spark, data_dir).day_sales)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for every calendar day, with seven-day and running totals and the week-over-week ratio."""
    return revenue.compute_revenue_trend(StarSchema(spark, data_dir).day_sales)


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue with the median of the previous four weeks to detect outages and promotions."""
    return revenue.detect_revenue_anomalies(StarSchema(spark, data_dir).day_sales)


def new_and_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily orders and revenue for new customers, returning customers and guests."""
    return revenue.compute_revenue_by_customer_type(
        StarSchema(spark, data_dir).order_sales
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and revenue by month, category and country, with all subtotals."""
    shop = StarSchema(spark, data_dir)
    return build_sales_cube(
        shop.orders, shop.order_items, shop.dim_customer, shop.dim_product
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose published totals are restated by later returns, cancellations and corrections."""
    shop = StarSchema(spark, data_dir)
    return revenue.find_restated_days(
        shop.orders, shop.order_items, shop.read("order_updates")
    )


def revenue_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sales, returns, cancellations and corrections as ledger entries posted on their event dates."""
    shop = StarSchema(spark, data_dir)
    entries = build_ledger_entries(
        shop.orders, shop.order_items, shop.read("order_updates")
    )
    ledger = lake.publish(entries, f"{create_session_folder(spark)}/revenue_ledger")
    return ledger.withColumn("amount", ledger["amount"].cast("double"))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's month-over-month revenue change into volume, price, new and lost products."""
    shop = StarSchema(spark, data_dir)
    return finance.build_price_volume_bridge(
        shop.scaled_sales("order_day"), shop.dim_product
    )


def revenue_by_country_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly orders and revenue by the customer's country at order time."""
    shop = StarSchema(spark, data_dir)
    return finance.compute_monthly_revenue_by_country(
        shop.order_sales, shop.dim_customer, shop.read("customer_updates")
    )


def return_lag_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative return rate of completed orders by age in days."""
    shop = StarSchema(spark, data_dir)
    return finance.compute_return_rates_by_age(shop.orders, shop.read("order_updates"))


def top_products_mart(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the top catalogue products by revenue, with units sold and product attributes."""
    shop = StarSchema(spark, data_dir)
    return products.get_top_products(shop.scaled_sales(), shop.dim_product, top_n)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per category and month."""
    shop = StarSchema(spark, data_dir)
    return products.get_top_products_by_category(
        shop.scaled_sales("order_day"), shop.dim_product
    )


def product_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, orders and revenue for every product sold, including those missing from the catalogue."""
    shop = StarSchema(spark, data_dir)
    return products.aggregate_product_sales(shop.scaled_sales(), shop.dim_product)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return products.assign_abc_classes(StarSchema(spark, data_dir).scaled_sales())


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unit return rate and returned value per product."""
    shop = StarSchema(spark, data_dir)
    return products.compute_return_rates(shop.orders, shop.order_items)


def idle_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalogue products with no sales in the last thirty days."""
    shop = StarSchema(spark, data_dir)
    return products.find_unsold_products(
        shop.scaled_sales("order_day"), shop.dim_product
    )


def list_price_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales line's charged price and the list price at order time."""
    shop = StarSchema(spark, data_dir)
    charged_prices = shop.fact.select(
        "order_item_id", "product_id", "order_date", "unit_price"
    )
    return products.with_list_price(
        charged_prices, shop.dim_product, shop.read("product_updates")
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of order line quantity per category."""
    shop = StarSchema(spark, data_dir)
    return products.estimate_category_elasticities(
        shop.scaled_sales(), shop.dim_product, weight="copies"
    )


def order_totals_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket size and value of each completed order."""
    shop = StarSchema(spark, data_dir)
    return orders.compute_order_totals(shop.orders, shop.order_items)


def order_status_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts and rates of completed, cancelled and returned orders."""
    return orders.count_daily_orders_by_status(StarSchema(spark, data_dir).orders)


def customer_value_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime orders, revenue and purchase frequency per customer, including those with no purchases."""
    shop = StarSchema(spark, data_dir)
    return customers.compute_customer_lifetime_value(
        shop.order_sales, shop.dim_customer
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from one to five on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(StarSchema(spark, data_dir).order_sales)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for buyer cohorts defined by week of first purchase."""
    return customers.build_weekly_cohorts(StarSchema(spark, data_dir).order_sales)


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct buyer counts over trailing 1, 7 and 28-day windows for every day."""
    return customers.active_customers(StarSchema(spark, data_dir).orders)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per day, week, month and overall from persisted daily sketches."""
    daily = sketches.daily_buyer_sketches(StarSchema(spark, data_dir).orders)
    return sketches.estimate_buyers_by_period(
        lake.publish(daily, f"{create_session_folder(spark)}/daily_buyer_sketches")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of order value per month."""
    return sketches.estimate_order_value_quantiles(
        StarSchema(spark, data_dir).order_sales
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear on at least 0.5% of raw order lines, with estimated counts."""
    return sketches.estimate_frequent_products(StarSchema(spark, data_dir).order_items)
