"""Streaming jobs that monitor order rates and customer sessions."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions.dates import coerce_to_timestamp, to_utc_date
from ordermart.operators.joins import splittable_join, union_all
from ordermart.operators.sessions import sessionize
from ordermart.plans.facts import with_order_day, with_order_time
from ordermart.schemas import CANCELLED, COMPLETED, as_ddl
from ordermart.scratch import materialize, scratch_scope
from ordermart.sources import lake
from ordermart.sources.tables import get_table_schema
from ordermart.streaming.runtime import BatchLog, StreamingJob, format_batch_id


class OrderRateWindows(StreamingJob):
    """Counts order rows in sliding event-time windows and routes late or undated rows to a side output."""

    _COUNTS = ("order_rows", "completed_rows", "cancelled_rows")

    def __init__(self, spark: SparkSession, home: str, interval: str | None = None):
        super().__init__(spark, home, interval)
        columns = {"window_start": "timestamp"} | dict.fromkeys(self._COUNTS, "bigint")
        self._count_log = BatchLog(spark, f"{home}/window_counts", as_ddl(columns))

    def start(
        self,
        orders: DataFrame,
        window_duration: str = "1 hour",
        slide_duration: str = "15 minutes",
        max_lag_days: int = 3,
    ) -> list[StreamingQuery]:
        """Start the window count query and the side output query.

        Counts are computed per batch and summed on read. This needs no state or watermark, so
        data may arrive out of order.
        """

        def count_batch(batch_df: DataFrame, batch_id: int) -> None:
            counts = batch_df.groupBy(
                window("ordered_at", window_duration, slide_duration)
            ).agg(
                count("*").alias("order_rows"),
                count_if(col("order_status") == COMPLETED).alias("completed_rows"),
                count_if(col("order_status") == CANCELLED).alias("cancelled_rows"),
            )
            self._count_log.write(
                counts.withColumn("window_start", col("window.start")), batch_id
            )

        timestamped_df = orders.withColumn(
            "ordered_at", coerce_to_timestamp(orders, "order_date")
        )
        lag = datediff("extract_date", to_utc_date("ordered_at"))
        flagged_df = timestamped_df.withColumn(
            "reason", when(lag.isNull(), "undated").when(lag > max_lag_days, "late")
        )
        return [
            self._for_each_batch(
                flagged_df.filter("reason IS NULL"), "window_counts", count_batch
            ),
            self._append_to(
                flagged_df.filter("reason IS NOT NULL").drop("ordered_at"), "set_aside"
            ),
        ]

    def windows(self) -> DataFrame:
        """Return the counts for every non-empty window, including windows that are still open."""
        return (
            self._count_log.read()
            .groupBy("window_start")
            .agg(*(F.sum(name).alias(name) for name in self._COUNTS))
        )

    def set_aside(self) -> DataFrame:
        """Return the raw rows excluded from the counts, with a ``reason`` of late or undated."""
        schema = f"{get_table_schema('raw_orders')}, reason string"
        return lake.read_if_present(self.spark, f"{self.home}/set_aside", schema)


class OrderSessions(StreamingJob):
    """Sessionizes each customer's orders. An order may arrive arbitrarily late and merge two sessions.

    Sessions are therefore never final, which rules out Spark's watermarked session windows. Instead, they are
    stored with the orders as a changelog of inserts and retractions, in every day partition they span. A batch
    reads only the partitions around its own orders and recomputes only the sessions found there.
    """

    _ORDER = {"customer_id": "string", "order_id": "string", "order_date": "timestamp"}
    _SESSION = {
        "customer_id": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "num_orders": "bigint",
    }
    _PLACE = ("customer_id", "order_day")

    def __init__(self, spark: SparkSession, home: str, interval: str | None = None):
        super().__init__(spark, home, interval)
        # Orders and sessions share a log so that one append commits both. The sign column is null for orders.
        self._log = lake.order_day_dataset(
            spark, f"{home}/log", self._ORDER | self._SESSION | {"sign": "bigint"}
        )

    def start(
        self, orders: DataFrame, gap: timedelta = timedelta(minutes=30)
    ) -> StreamingQuery:
        """Sessionize a stream of raw orders. Inactivity longer than ``gap`` ends a session."""
        events = with_order_time(orders).select(*self._ORDER).dropna()
        return self._for_each_batch(events, "sessions", partial(self._add_batch, gap))

    def sessions(self) -> DataFrame:
        """Return the sessions for all orders processed so far."""
        return self._balances(
            self._log.read().filter(col("order_day") == to_utc_date("session_start"))
        ).drop("sign")

    def _balances(self, changelog: DataFrame) -> DataFrame:
        sessions = changelog.filter("sign IS NOT NULL").groupBy(*self._SESSION)
        return sessions.agg(F.sum("sign").alias("sign")).filter("sign != 0")

    def _add_batch(self, gap: timedelta, batch_df: DataFrame, batch_id: int) -> None:
        self._log.finish_writes()
        if self._log.latest_mark("batch") == format_batch_id(batch_id):
            return
        with scratch_scope(self.spark):
            new_orders = materialize(with_order_day(batch_df))
            lookup_keys = _explode_date_range(
                new_orders, col("order_date") - gap, col("order_date") + gap
            ).select(*self._PLACE)
            affected_sessions = materialize(
                self._balances(self._filed_at(lookup_keys)).drop("sign")
            )
            session_days = _explode_date_range(
                affected_sessions, "session_start", "session_end"
            )
            session_days = session_days.selectExpr(
                *self._PLACE, "session_start AS since", "session_end AS until"
            )
            existing_orders = self._filed_at(
                session_days, expr("order_date BETWEEN since AND until")
            )
            new_sessions = sessionize(union_all([existing_orders, new_orders]), gap)
            changes = new_sessions.withColumn(
                "sign", lit(1)
            ), affected_sessions.withColumn("sign", lit(-1))
            net_changes = _explode_date_range(
                self._balances(union_all(changes)), "session_start", "session_end"
            )
            self._log.append(
                union_all([new_orders, net_changes]), batch=format_batch_id(batch_id)
            )

    def _filed_at(
        self, lookup_keys: DataFrame, extra_condition: Column | None = None
    ) -> DataFrame:
        log_df = self._log.read(self._log.partitions_of(lookup_keys))
        return splittable_join(
            log_df, lookup_keys.distinct(), self._PLACE, "left_semi", extra_condition
        )


def _explode_date_range(
    df: DataFrame, start: Column | str, end: Column | str
) -> DataFrame:
    """Explode each row into one row per UTC ``order_day`` from ``start`` to ``end``, inclusive."""
    return df.withColumn(
        "order_day", explode(sequence(to_utc_date(start), to_utc_date(end)))
    )
