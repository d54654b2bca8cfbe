"""Sessionization of customer orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lag, timestamp_micros, when

from ordermart.operators.joins import splittable_join


def sessionize(events: DataFrame, gap: timedelta) -> DataFrame:
    """Group orders into sessions per ``customer_id``, splitting where ``order_date`` advances by more than ``gap``.

    Orders are bucketed into time slots of length ``gap``, so all orders in a slot belong to the same session. Only
    non-empty slots are sorted per customer, so the sort size is bounded by the time range regardless of order volume.
    """
    gap_micros = gap // timedelta(microseconds=1)
    order_times = events.selectExpr(
        "customer_id", "order_id", "unix_micros(order_date) AS time"
    )
    slotted_orders = order_times.withColumn(
        "slot", expr(f"time - pmod(time, {gap_micros})")
    )
    window = Window.partitionBy("customer_id").orderBy("slot")
    is_same_session = col("first_time") - lag("last_time").over(window) <= gap_micros
    slot_sessions = (
        slotted_orders.groupBy("customer_id", "slot")
        .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))
        .withColumn("opening", when(is_same_session, None).otherwise(col("first_time")))
        .select(
            "customer_id",
            "slot",
            timestamp_micros(F.max("opening").over(window)).alias("session_start"),
        )
    )
    return (
        splittable_join(slotted_orders, slot_sessions, ["customer_id", "slot"])
        .groupBy("customer_id", "session_start")
        .agg(
            timestamp_micros(F.max("time")).alias("session_end"),
            count_distinct("order_id").alias("num_orders"),
        )
    )
