"""Model entry points. Each query reads a directory of raw tables and logs its evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.models.categories import predict_categories
from ordermart.models.demand import forecast_demand
from ordermart.models.recommendations import recommend_products
from ordermart.models.repeat_purchases import predict_repeat_purchases
from ordermart.models.returns import predict_returns
from ordermart.models.segments import segment_customers
from ordermart.plans.star import StarSchema


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten previously unpurchased products to each customer."""
    sales = StarSchema(spark, data_dir).scaled_sales("customer_id", "order_day")
    return recommend_products(sales, weight="copies").reported("Recommendations")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(StarSchema(spark, data_dir).order_sales).reported(
        "Customer segments"
    )


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the return risk of each order in the last three weeks, alongside the actual outcome."""
    star = StarSchema(spark, data_dir)
    return predict_returns(star.orders, star.order_items, star.dim_product).reported(
        "Return risk"
    )


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each existing buyer's probability of ordering in the last three weeks, alongside the actual outcome."""
    return predict_repeat_purchases(StarSchema(spark, data_dir).orders).reported(
        "Repeat purchases"
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily units per category for the last fourteen days."""
    star = StarSchema(spark, data_dir)
    return forecast_demand(star.scaled_sales("order_day"), star.dim_product).reported(
        "Demand forecast"
    )


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name and price."""
    return predict_categories(StarSchema(spark, data_dir).dim_product).reported(
        "Product categories"
    )
