"""Launch streaming jobs against a landing directory.

New rows for a raw table arrive as Parquet files anywhere under ``<landing_dir>/<table>``, and branch shop
CSV files arrive under ``<landing_dir>/drops``. Static tables are read from ``data_dir``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermart import files
from ordermart.plans.star import StarSchema
from ordermart.schemas import DATASET_COLUMNS
from ordermart.sources.drops import read_drop_folder
from ordermart.streaming.ingest import CatalogUpsert, DropIngest, LineDeduplication
from ordermart.streaming.marts import DailyRevenueStream, WeeklyLeaderboard
from ordermart.streaming.matching import FactStream, MissingLineAlerts
from ordermart.streaming.monitoring import OrderRateWindows, OrderSessions
from ordermart.streaming.runtime import StreamingJob, read_table_stream


@dataclass(frozen=True)
class _Inputs:
    fixed: StarSchema
    landing_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table_stream(self.fixed.spark, f"{self.landing_dir}/{name}", name)

    def drops(self, dataset: str) -> DataFrame:
        return read_drop_folder(
            self.fixed.spark, f"{self.landing_dir}/drops", dataset, streaming=True
        )

    @property
    def orders(self) -> DataFrame:
        return self.table("raw_orders")

    @property
    def lines(self) -> DataFrame:
        return self.table("raw_order_items")


STREAMING_JOBS: dict[
    str, tuple[type[StreamingJob], Callable[..., list[StreamingQuery]]]
] = {
    "drop-ingest": (
        DropIngest,
        lambda job, src: [job.start(src.drops(name), name) for name in DATASET_COLUMNS],
    ),
    "line-dedupe": (LineDeduplication, lambda job, src: [job.start(src.lines)]),
    "catalog": (
        CatalogUpsert,
        lambda job, src: [job.start(src.table("product_updates"), src.fixed.products)],
    ),
    "fact": (FactStream, lambda job, src: [job.start(src.orders, src.lines)]),
    "missing-lines": (
        MissingLineAlerts,
        lambda job, src: [job.start(src.orders, src.lines)],
    ),
    "daily-revenue": (
        DailyRevenueStream,
        lambda job, src: [job.start(src.lines, src.fixed.orders)],
    ),
    "leaderboard": (
        WeeklyLeaderboard,
        lambda job, src: [
            job.start(src.lines, src.fixed.orders, src.fixed.dim_product)
        ],
    ),
    "order-rate": (OrderRateWindows, lambda job, src: job.start(src.orders)),
    "sessions": (OrderSessions, lambda job, src: [job.start(src.orders)]),
}


def launch(
    spark: SparkSession,
    job_name: str,
    landing_dir: str,
    data_dir: str,
    home: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start or resume one of ``STREAMING_JOBS`` in the directory ``home``, and return its active queries."""
    is_relative_local_path = files.qualify_path(spark, home).startswith(
        "file:"
    ) and not home.startswith(("/", "file:"))
    if is_relative_local_path and not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"{home} is a folder of this machine; a stream needs one that all executors share"
        )
    job_class, start_queries = STREAMING_JOBS[job_name]
    return start_queries(
        job_class(spark, home, interval),
        _Inputs(StarSchema(spark, data_dir), landing_dir),
    )
