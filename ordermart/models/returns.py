"""Order return risk model based on basket contents and customer return history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    expr,
    ln,
    log1p,
    when,
    zeroifnull,
)

from ordermart.models.evaluation import (
    EvaluationResult,
    area_under_roc,
    get_last_training_day,
)
from ordermart.models.logistic import fit_logistic_regression
from ordermart.operators.joins import splittable_join
from ordermart.plans.facts import with_order_day
from ordermart.schemas import COMPLETED, RETURNED
from ordermart.scratch import materialize

# Smoothing priors, in units of expected returns, that shrink small samples toward the base rate.
_CATEGORY_PRIOR = 5.0
_CUSTOMER_PRIOR = 1.0


def predict_returns(
    orders: DataFrame,
    order_items: DataFrame,
    dim_product: DataFrame,
    held_out_days: int = 21,
) -> EvaluationResult:
    """Train on earlier shipped orders and predict the return ``risk`` of those in the last ``held_out_days``.

    To prevent target leakage, held-out order statuses are masked before any feature is built, and each
    training order's own status is excluded from its customer's return history (leave-one-out).
    """
    shipped = materialize(_get_shipped_orders(orders))
    is_training = col("order_day") <= get_last_training_day(shipped, held_out_days)
    shipped = shipped.withColumn(
        "known_return", when(is_training, col("returned").cast("int"))
    )
    base_rate = shipped.agg(avg("known_return")).first()[0] or 0.0

    customer_stats = shipped.groupBy("customer_id").agg(
        F.sum("known_return").alias("returns"), count("known_return").alias("shipments")
    )
    basket_risks = _compute_basket_risks(order_items, dim_product, shipped, base_rate)
    examples = materialize(
        splittable_join(shipped, customer_stats, "customer_id", "left").join(
            basket_risks, "order_id", "left"
        )
    )

    other_returns = expr("returns - coalesce(known_return, 0)")
    other_shipments = expr("shipments - IF(known_return IS NULL, 0, 1)")
    customer_risk = _log_observed_to_expected(
        other_returns, other_shipments * base_rate, _CUSTOMER_PRIOR
    )
    features = (
        customer_risk,
        "mean_category_risk",
        "max_category_risk",
        log1p("lines"),
    )
    risk = fit_logistic_regression(
        examples.filter(is_training),
        "returned",
        [zeroifnull(feature) for feature in features],
    )
    predictions = examples.filter(~is_training).select(
        "order_id", "order_day", "returned", risk.alias("risk")
    )
    return EvaluationResult(
        predictions, {"area_under_roc": area_under_roc(predictions, "returned", "risk")}
    )


def _log_observed_to_expected(
    observed_returns: Column, expected_returns: Column, prior: float
) -> Column:
    """Compute the log ratio of observed to expected returns, smoothed by ``prior``."""
    return ln((observed_returns + prior) / (expected_returns + prior))


def _compute_basket_risks(
    order_items: DataFrame, dim_product: DataFrame, shipped: DataFrame, base_rate: float
) -> DataFrame:
    """Compute each order's line count and its line-weighted mean and maximum category return risk."""
    categorised = splittable_join(
        order_items, dim_product.select("product_id", "category"), "product_id", "left"
    )
    order_categories = categorised.groupBy("order_id", "category").agg(
        count("*").alias("lines")
    )
    order_categories = materialize(
        splittable_join(
            order_categories, shipped.select("order_id", "known_return"), "order_id"
        )
    )
    category_risk = _log_observed_to_expected(
        F.sum("known_return"), count("known_return") * base_rate, _CATEGORY_PRIOR
    )
    return (
        splittable_join(
            order_categories,
            order_categories.groupBy("category").agg(
                category_risk.alias("category_risk")
            ),
            "category",
            "left",
        )
        .groupBy("order_id")
        .agg(
            expr("sum(lines) AS lines"),
            expr("sum(lines * category_risk) / sum(lines) AS mean_category_risk"),
            expr("max(category_risk) AS max_category_risk"),
        )
    )


def _get_shipped_orders(orders: DataFrame) -> DataFrame:
    shipped = with_order_day(
        orders.filter(col("order_status").isin(COMPLETED, RETURNED))
    )
    return (
        shipped.filter("order_id IS NOT NULL AND order_day IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.min("order_day").alias("order_day"),
            F.min("customer_id").alias("customer_id"),
            bool_or(col("order_status") == RETURNED).alias("returned"),
        )
    )
