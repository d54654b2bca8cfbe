"""Layered SQL models on top of the warehouse.

A model is a named ``SELECT``. It references published tables or other models with placeholders such as
``{fact_orders}``. Escape a literal brace by doubling it.
"""

from collections.abc import Mapping
from graphlib import TopologicalSorter
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from ordermart.functions.money import EXACT_PRICE_TYPE
from ordermart.sources.warehouse import Warehouse

WEEKLY_KPI_MODELS = {
    "weekly_sales_lines": f"""
        SELECT
            order_id,
            customer_id,
            trunc(date_from_unix_date(CAST(floor(unix_seconds(order_date) / 86400) AS int)), 'week') AS week_start,
            quantity * try_cast(unit_price AS {EXACT_PRICE_TYPE}) AS amount
        FROM {{fact_orders}}
    """,
    "weekly_kpis": """
        SELECT
            week_start,
            count(DISTINCT order_id) AS num_orders,
            count(DISTINCT customer_id) AS num_customers,
            CAST(sum(amount) AS double) AS revenue,
            CAST(sum(amount) AS double) / count(DISTINCT order_id) AS avg_order_value
        FROM {weekly_sales_lines}
        GROUP BY week_start
    """,
}


def plan_models(
    spark: SparkSession, warehouse: Warehouse, models: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Build a lazy DataFrame for each model, so that Spark optimises a chain of models as one query.

    Models may be given in any order. A circular dependency raises ``graphlib.CycleError``.
    """
    dependencies = {
        name: {field for _, field, _, _ in Formatter().parse(sql) if field}
        for name, sql in models.items()
    }
    plans = {}
    for name in TopologicalSorter(dependencies).static_order():
        if name not in models:
            plans[name] = warehouse.read(name)
        elif dependencies[name]:
            plans[name] = spark.sql(
                models[name], **{source: plans[source] for source in dependencies[name]}
            )
        else:
            plans[name] = spark.sql(models[name].format())
    return {name: plans[name] for name in models}


def publish_model(
    spark: SparkSession, warehouse: Warehouse, models: Mapping[str, str], name: str
) -> DataFrame:
    """Publish the model ``name`` as a warehouse table of the same name and return that table."""
    return warehouse.publish(plan_models(spark, warehouse, models)[name], name)
