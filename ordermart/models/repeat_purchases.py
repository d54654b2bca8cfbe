"""Repeat purchase propensity model."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, datediff, expr, lit

from ordermart.marts.customers import purchases
from ordermart.models.evaluation import (
    EvaluationResult,
    area_under_roc,
    get_last_training_day,
)
from ordermart.models.logistic import fit_logistic_regression
from ordermart.scratch import materialize

_FEATURES = (
    "ln(past_orders)",
    "log1p(recent_orders)",
    "log1p(days_since_last)",
    "log1p(days_since_first)",
    # Expected number of orders since the last one, at the customer's historical order rate.
    "log1p(days_since_last * (past_orders - 1) / (days_since_first - days_since_last + 7))",
)


def predict_repeat_purchases(
    orders: DataFrame, horizon_days: int = 21
) -> EvaluationResult:
    """Hold out the last ``horizon_days`` and predict each existing buyer's ``probability`` of buying in that period.

    The model is trained with a cutoff one horizon earlier, for which the labels are already known.
    """
    history = materialize(
        purchases(orders.filter("order_id IS NOT NULL")).select(
            "customer_id", "order_id", "order_day"
        )
    )
    cutoff_day = get_last_training_day(history, horizon_days)
    examples = _build_buyer_examples(
        history, cutoff_day - timedelta(horizon_days), horizon_days
    )
    probability = fit_logistic_regression(
        examples, "bought_again", [expr(feature) for feature in _FEATURES]
    )
    buyers = _build_buyer_examples(history, cutoff_day, horizon_days).withColumn(
        "probability", probability
    )
    predictions = materialize(
        buyers.select("customer_id", "past_orders", "bought_again", "probability")
    )
    return EvaluationResult(
        predictions,
        {"area_under_roc": area_under_roc(predictions, "bought_again", "probability")},
    )


def _build_buyer_examples(
    history: DataFrame, cutoff_day: date, horizon_days: int
) -> DataFrame:
    """Build buyer features as of the end of ``cutoff_day``, labelled by whether they bought again within the horizon."""
    with_age = history.withColumn("age", datediff(lit(cutoff_day), "order_day")).filter(
        col("age") >= -horizon_days
    )
    per_order = with_age.groupBy("customer_id", "order_id").agg(
        expr("min(age) FILTER (WHERE age >= 0) AS past_age"),
        expr("bool_or(age < 0) AS in_horizon"),
    )
    buyers = per_order.groupBy("customer_id").agg(
        count("past_age").alias("past_orders"),
        count_if(col("past_age") < horizon_days).alias("recent_orders"),
        F.min("past_age").alias("days_since_last"),
        F.max("past_age").alias("days_since_first"),
        bool_or("in_horizon").alias("bought_again"),
    )
    return buyers.filter("past_orders > 0")
