"""Daily demand forecasts per category, based on weekly seasonality."""

from datetime import date, timedelta
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_set,
    date_add,
    datediff,
    expr,
    lit,
    size,
    try_divide,
    zeroifnull,
)

from ordermart.marts.products import product_totals
from ordermart.models.evaluation import EvaluationResult
from ordermart.scratch import materialize


def forecast_demand(
    sales: DataFrame, dim_product: DataFrame, horizon_days: int = 14
) -> EvaluationResult:
    """Hold out the last ``horizon_days`` and forecast daily units per category for that period.

    Each forecast is the interquartile mean of the training period's trading days on the same weekday. This captures
    weekly seasonality and is robust to one-off promotions and outages. The baseline is the category's mean per
    calendar day.
    """
    daily_product_totals = product_totals(
        sales.filter("order_day IS NOT NULL"), ["order_day"]
    )
    daily = materialize(
        daily_product_totals.join(
            dim_product.filter("category IS NOT NULL"), "product_id"
        )
        .groupBy("category", "order_day")
        .agg(zeroifnull(F.sum("units_sold")).alias("units"))
    )
    first_day, last_day = (
        day or date.today()
        for day in daily.agg(F.min("order_day"), F.max("order_day")).first()
    )
    cutoff_date = last_day - timedelta(horizon_days)
    num_training_days = max((cutoff_date - first_day).days + 1, 1)

    # Days are offsets from the cutoff, so held-out days are positive. Each category's map has one entry per day.
    daily = daily.withColumn("day", datediff("order_day", lit(cutoff_date)))
    trading_days = daily.filter("day <= 0").agg(collect_set("day")).scalar()
    series = (
        daily.groupBy("category")
        .agg(
            expr("map_from_entries(collect_list(struct(day, units))) AS units_on"),
            expr(
                f"sum(units) FILTER (WHERE day <= 0) / {num_training_days} AS baseline"
            ),
        )
        .filter("baseline IS NOT NULL")
        .withColumn("trading_days", trading_days)
    )
    same_weekdays = "filter(trading_days, past -> pmod(day - past, 7) = 0)"
    forecasts = (
        series.withColumn("day", expr(f"explode(sequence(1, {horizon_days}))"))
        .withColumn(
            "history",
            expr(
                f"sort_array(transform({same_weekdays}, past -> coalesce(units_on[past], 0)))"
            ),
        )
        .withColumn("trimmed", expr("CAST(size(history) DIV 4 AS int)"))
        .withColumn(
            "typical", expr("slice(history, trimmed + 1, size(history) - 2 * trimmed)")
        )
        .withColumn(
            "weekday_mean",
            try_divide(aggregate("typical", lit(0.0), add), size("typical")),
        )
        .select(
            "category",
            date_add(lit(cutoff_date), "day").alias("order_day"),
            expr("coalesce(units_on[day], 0) AS actual_units"),
            expr("greatest(coalesce(weekday_mean, baseline), 0) AS forecast_units"),
            "baseline",
        )
    )
    errors = forecasts.selectExpr(
        "sum(abs(actual_units - forecast_units)) AS absolute_error",
        "sum(abs(actual_units - baseline)) AS baseline_absolute_error",
    )
    return EvaluationResult(forecasts.drop("baseline"), errors.first().asDict())
