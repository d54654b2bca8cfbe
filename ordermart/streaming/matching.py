"""Streaming jobs that join orders to their lines, regardless of arrival order.

A stream-stream join would process all rows of an order in one task, require several state lookups per row,
and drop rows behind its watermark. These jobs instead log incoming rows and join each micro-batch to the
logged rows within a range of extract dates. Because that is a batch join, Spark can split skewed join keys.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, datediff
from pyspark.sql.streaming import StreamingQuery

from ordermart.operators.bloom import build_bloom_filter
from ordermart.operators.joins import splittable_join, union_all, union_with_label
from ordermart.operators.salting import find_skewed_keys, salted_join
from ordermart.plans.facts import (
    FACT_COLUMNS,
    filter_orders_by_status,
    with_line_total,
    with_order_time,
)
from ordermart.schemas import as_ddl
from ordermart.sources.tables import get_table_schema
from ordermart.streaming.runtime import (
    BatchLog,
    BatchState,
    DateIndexedBatchLog,
    StreamingJob,
)


class FactStream(StreamingJob):
    """Builds the fact table from streams of orders and order lines. Both may arrive out of order."""

    def __init__(self, spark: SparkSession, home: str, interval: str | None = None):
        super().__init__(spark, home, interval)
        combined_schema = f"side string, {get_table_schema('raw_order_items')}, customer_id string, order_date timestamp"
        self._deliveries = DateIndexedBatchLog(
            spark, f"{home}/deliveries", combined_schema
        )
        self._fact = BatchLog(spark, f"{home}/fact_orders", as_ddl(FACT_COLUMNS))

    def start(
        self, orders: DataFrame, lines: DataFrame, max_days_apart: int = 30
    ) -> StreamingQuery:
        """Join orders and lines whose extract dates differ by at most ``max_days_apart`` days."""
        events = union_with_label(
            "side",
            {"header": with_order_time(filter_orders_by_status(orders)), "line": lines},
        )
        return self._for_each_batch(
            events, "fact_orders", partial(self._add_batch, max_days_apart)
        )

    def fact(self) -> DataFrame:
        """Return the fact rows for all orders and lines matched so far."""
        return self._fact.read()

    def _add_batch(
        self, max_days_apart: int, batch_df: DataFrame, batch_id: int
    ) -> None:
        def join_headers(line_source: DataFrame, header_source: DataFrame) -> DataFrame:
            lines = line_source.filter("side = 'line'").drop(
                "customer_id", "order_date"
            )
            headers = header_source.filter("side = 'header'").selectExpr(
                "order_id", "customer_id", "order_date", "extract_date AS header_date"
            )
            days_apart = F.abs(datediff("extract_date", "header_date"))
            return salted_join(lines, headers, "order_id", skewed_keys).filter(
                days_apart <= max_days_apart
            )

        new_df = self._deliveries.write(batch_df, batch_id)
        skewed_keys = find_skewed_keys(
            "order_id", new_df.filter("side = 'line'"), new_df.filter("side = 'header'")
        )
        in_range_df = self._deliveries.read_near(
            new_df, max_days_apart, max_days_apart, without=batch_id
        )
        prior_df = in_range_df.transform(build_bloom_filter(new_df, "order_id"))
        self._fact.write(
            with_line_total(
                union_all(
                    [
                        join_headers(new_df, prior_df.union(new_df)),
                        join_headers(prior_df, new_df),
                    ]
                )
            ),
            batch_id,
        )


class MissingLineAlerts(StreamingJob):
    """Emits one alert per completed order and extract date when no order line arrives in time.

    An order stays pending until a matching line arrives or the line stream advances past its due date.
    """

    _ALERT = "order_id string, extract_date date, due_date date"

    def __init__(self, spark: SparkSession, home: str, interval: str | None = None):
        super().__init__(spark, home, interval)
        self._deliveries = DateIndexedBatchLog(
            spark,
            f"{home}/deliveries",
            "side string, order_id string, extract_date date",
        )
        self._unmatched = BatchState(
            spark, f"{home}/unmatched", f"{self._ALERT}, is_overdue boolean"
        )
        self._alerts = DateIndexedBatchLog(spark, f"{home}/alerts", self._ALERT)

    def start(
        self,
        orders: DataFrame,
        lines: DataFrame,
        grace_days: int = 2,
        lookback_days: int = 30,
        max_lag_days: int = 0,
    ) -> StreamingQuery:
        """Alert on orders with no line from ``lookback_days`` before to ``grace_days`` after their extract date.

        Lines may lag the latest line extract date by up to ``max_lag_days``; alerts are delayed by the same amount.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_df = self._deliveries.write(batch_df.distinct(), batch_id)
            headers = new_df.filter("side = 'header' AND order_id IS NOT NULL").select(
                "order_id",
                "extract_date",
                date_add("extract_date", grace_days).alias("due_date"),
            )
            pending_orders = headers.union(self._waiting_after(batch_id - 1))
            in_range_df = self._deliveries.read_near(
                pending_orders, lookback_days, grace_days
            )
            candidate_lines = in_range_df.filter("side = 'line'").selectExpr(
                "order_id", "extract_date AS line_date"
            )
            is_on_time = col("line_date").between(
                date_sub("extract_date", lookback_days), col("due_date")
            )
            unmatched_df = splittable_join(
                pending_orders, candidate_lines, "order_id", "left_anti", is_on_time
            ).distinct()

            watermark = (
                new_df.filter("side = 'line'")
                .agg(date_sub(F.max("extract_date"), max_lag_days))
                .scalar()
            )
            flagged_df = unmatched_df.withColumn(
                "is_overdue", (col("due_date") < watermark).eqNullSafe(True)
            )
            self._raise(
                self._unmatched.write(flagged_df, batch_id).filter("is_overdue"),
                batch_id,
            )

        events = union_with_label(
            "side", {"header": filter_orders_by_status(orders), "line": lines}
        )
        return self._for_each_batch(
            events.select("side", "order_id", "extract_date"), "alerts", process_batch
        )

    def finish(self) -> None:
        """Emit alerts for all pending orders. Call this after the input has ended and the job has stopped."""
        last_batch_id = self._unmatched.last_batch_id()
        if last_batch_id >= 0:
            # Use a negative batch ID to avoid colliding with later batches if the job is restarted.
            self._raise(self._waiting_after(last_batch_id), -1 - last_batch_id)

    def alerts(self) -> DataFrame:
        """Return the alerts emitted so far."""
        return self._alerts.read()

    def _waiting_after(self, batch_id: int) -> DataFrame:
        return (
            self._unmatched.read_batch(batch_id)
            .filter("NOT is_overdue")
            .drop("is_overdue")
        )

    def _raise(self, alerts: DataFrame, batch_id: int) -> None:
        existing_alerts = self._alerts.read_near(alerts, 0, 0, without=batch_id)
        self._alerts.write(
            alerts.join(existing_alerts, ["order_id", "extract_date"], "left_anti"),
            batch_id,
        )
