"""Incremental marts that join streaming order lines to a static orders table. Late lines are never dropped.

Joins run inside each micro-batch, where Spark can split skewed join keys; it cannot in a stateful streaming
plan. Orders are indexed once per run and state is pre-aggregated, so a batch reads history only for the order
buckets and weeks it affects. State is tagged with the batch ID, which makes replays idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions.dates import week_start
from ordermart.functions.money import EXACT_TOTAL_TYPE, multiply_by_count
from ordermart.jobs.maintenance import compact
from ordermart.marts.products import revenue_sort_order, product_totals
from ordermart.marts.revenue import DAILY_REVENUE_COLUMNS, merge_daily_aggregates
from ordermart.operators.dedupe import top_per_group
from ordermart.plans.facts import (
    count_header_copies,
    order_amounts,
    scale_lines_by_copies,
)
from ordermart.schemas import as_ddl
from ordermart.scratch import materialize, scratch_scope, create_session_folder
from ordermart.sources import lake
from ordermart.sources.key_index import KeyIndex, compute_num_buckets
from ordermart.streaming.runtime import BatchState, StreamingJob, format_batch_id

LEADERBOARD_COLUMNS = {
    "week_start": "date",
    "position": "int",
    "product_id": "string",
    "units_sold": "bigint",
    "revenue": "double",
}

_SUM_COLUMNS = ("amount", "priced_lines")
_BATCHES_PER_COMPACTION = 32


def _build_header_index(orders: DataFrame, buckets: int) -> KeyIndex:
    """Index the order days and header counts of completed orders for the lifetime of the application."""
    spark = orders.sparkSession
    schema = "order_id string, order_day date, copies bigint"
    header_index = KeyIndex(
        spark, create_session_folder(spark), schema, "order_id", buckets
    )
    header_index.add(count_header_copies(orders, ["order_day"]))
    return header_index


class DailyRevenueStream(StreamingJob):
    """Incrementally updates the daily revenue mart. An order whose lines span batches is counted once."""

    def __init__(self, spark: SparkSession, home: str, interval: str | None = None):
        super().__init__(spark, home, interval)
        schema = f"{as_ddl(DAILY_REVENUE_COLUMNS)}, amount {EXACT_TOTAL_TYPE}, priced_lines bigint"
        self._day_totals = BatchState(spark, f"{home}/day_totals", schema)
        self._mart_path = f"{home}/daily_revenue_mart"

    def start(self, lines: DataFrame, orders: DataFrame) -> StreamingQuery:
        """Consume a stream of raw order lines and publish the mart after each batch."""
        buckets = compute_num_buckets(orders)
        schema = f"order_id string, amount {EXACT_TOTAL_TYPE}, priced_lines bigint, batch_id bigint"
        amount_index = KeyIndex(
            self.spark, f"{self.home}/order_amounts", schema, "order_id", buckets
        )
        process_batch = partial(
            self._add_batch, _build_header_index(orders, buckets), amount_index
        )
        return self._for_each_batch(lines, "daily_revenue_mart", process_batch)

    def mart(self) -> DataFrame:
        """Return the current daily revenue mart, sorted by day."""
        return lake.read_if_present(
            self.spark, self._mart_path, as_ddl(DAILY_REVENUE_COLUMNS)
        ).orderBy("order_day")

    def _add_batch(
        self,
        header_index: KeyIndex,
        amount_index: KeyIndex,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        amount_index.dataset.finish_writes()
        if amount_index.dataset.latest_mark("batch") != format_batch_id(batch_id):
            amounts = order_amounts(batch_df).withColumn(
                "batch_id", lit(batch_id).cast("bigint")
            )
            amount_index.add(amounts, batch=format_batch_id(batch_id))
        per_order = (
            amount_index.candidates_for(batch_df)
            .groupBy("order_id")
            .agg(
                *(
                    expr(f"sum({name}) FILTER (WHERE batch_id = {batch_id}) AS {name}")
                    for name in _SUM_COLUMNS
                ),
                F.min("batch_id").alias("first_batch"),
                F.max("batch_id").alias("last_batch"),
            )
        )
        sales = per_order.filter(col("last_batch") == batch_id).join(
            header_index.candidates_for(batch_df), "order_id"
        )
        batch_totals = sales.groupBy("order_day").agg(
            count_if(col("first_batch") == batch_id).alias("num_orders"),
            F.sum(multiply_by_count(col("amount"), col("copies"))).alias("amount"),
            expr("sum(priced_lines * copies) AS priced_lines"),
        )
        previous_totals = self._day_totals.read_batch(batch_id - 1).select(
            *batch_totals.columns
        )
        totals = self._day_totals.write(
            merge_daily_aggregates(previous_totals.unionByName(batch_totals)), batch_id
        )
        lake.publish(totals.select(*DAILY_REVENUE_COLUMNS), self._mart_path)
        if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
            compact(amount_index.dataset)


class WeeklyLeaderboard(StreamingJob):
    """Maintains each week's top catalog products by revenue. A batch reranks only the weeks it affects."""

    def __init__(self, spark: SparkSession, home: str, interval: str | None = None):
        super().__init__(spark, home, interval)
        self._totals = lake.PartitionedDataset(
            spark, f"{home}/product_totals", "week_start", "date"
        )
        self._board = lake.PartitionedDataset(
            spark, f"{home}/leaderboard", "week_start", "date"
        )

    def start(
        self,
        lines: DataFrame,
        orders: DataFrame,
        dim_product: DataFrame,
        top_n: int = 10,
    ) -> StreamingQuery:
        """Consume a stream of raw order lines and write the ``top_n`` products per week after each batch."""
        header_index = _build_header_index(orders, compute_num_buckets(orders))
        catalog = materialize(dim_product.select("product_id"))
        return self._for_each_batch(
            lines, "leaderboard", partial(self._add_batch, header_index, catalog, top_n)
        )

    def leaderboard(self) -> DataFrame:
        """Return the current top products for each week."""
        rankings = lake.read_if_present(
            self.spark, self._board.path, as_ddl(LEADERBOARD_COLUMNS)
        )
        return rankings.select(*LEADERBOARD_COLUMNS)

    def _add_batch(
        self,
        header_index: KeyIndex,
        catalog: DataFrame,
        top_n: int,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        with scratch_scope(self.spark):
            lines = materialize(
                batch_df.select("order_id", "product_id", "quantity", "unit_price")
            )
            sales = scale_lines_by_copies(
                lines,
                header_index.candidates_for(lines).filter("order_day IS NOT NULL"),
            )
            weekly_totals = product_totals(
                sales, [week_start("order_day").alias("week_start")]
            )
            batch_totals = materialize(
                weekly_totals.join(catalog, "product_id", "left_semi")
            )
            if not (weeks := self._totals.partitions_of(batch_totals)):
                return
            self._fold(batch_totals, weeks, batch_id)
        top_products = top_per_group(
            self._totals.read(weeks), ["week_start"], revenue_sort_order(), top_n
        )
        top_products = top_products.withColumn("revenue", col("amount").cast("double"))
        self._board.upsert_partitions(top_products.select(*LEADERBOARD_COLUMNS))

    def _fold(self, batch_totals: DataFrame, weeks: list, batch_id: int) -> None:
        """Merge a batch into the stored weekly totals, unless it has already been applied."""
        self._totals.finish_writes()
        if self._totals.latest_mark("batch") == format_batch_id(batch_id):
            return
        subtotals = (
            batch_totals.unionByName(self._totals.read(weeks))
            if self._totals.has_partitions()
            else batch_totals
        )
        totals = product_totals(
            subtotals.withColumnRenamed("units_sold", "quantity"), ["week_start"]
        )
        self._totals.rewrite(totals, batch=format_batch_id(batch_id))
