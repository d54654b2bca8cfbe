"""Streaming jobs that ingest raw data into the data lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from ordermart.jobs.merges import create_product_table, merge_product_updates
from ordermart.schemas import DATASET_COLUMNS, as_ddl
from ordermart.sources import lake
from ordermart.sources.drops import parse_typed_records
from ordermart.sources.keyed_table import KeyedTable
from ordermart.streaming.runtime import BatchLog, StreamingJob


class DropIngest(StreamingJob):
    """Ingests branch shop CSV files from the drop folder as typed records, processing each file exactly once."""

    def start(self, drop_files: DataFrame, dataset: str) -> StreamingQuery:
        """Append parsed records to ``<home>/<dataset>``. ``drop_files`` is a stream from ``read_drop_folder``."""
        return self._append_to(parse_typed_records(drop_files, dataset), dataset)

    def records(self, dataset: str) -> DataFrame:
        """Return the records ingested so far for a dataset, with their source ``file_path``."""
        schema = f"file_path string, {as_ddl(DATASET_COLUMNS[dataset])}"
        return lake.read_if_present(self.spark, f"{self.home}/{dataset}", schema)


class LineDeduplication(StreamingJob):
    """Deduplicates order lines, emitting each once with its ``first_seen`` extract date.

    Duplicates may arrive arbitrarily late, so the state is unbounded. Uses an aggregation rather than
    ``dropDuplicates``, which would shuffle every duplicate and keep an arbitrary one within a micro-batch.
    """

    def __init__(self, spark: SparkSession, home: str, interval: str | None = None):
        super().__init__(spark, home, interval)
        schema = f"{as_ddl(DATASET_COLUMNS['order_items'])}, first_seen date"
        self._first_arrivals = BatchLog(spark, f"{home}/lines", schema)

    def start(self, lines: DataFrame) -> StreamingQuery:
        """Start deduplicating a stream of raw order lines."""
        distinct_lines = (
            lines.withColumn("batch_time", current_timestamp())
            .groupBy(*DATASET_COLUMNS["order_items"])
            .agg(
                F.min("extract_date").alias("first_seen"),
                expr("min(batch_time) = max(batch_time) AS is_new"),
            )
        )
        return self._for_each_batch(
            distinct_lines.filter("is_new"), "lines", self._first_arrivals.write
        )

    def lines(self) -> DataFrame:
        """Return the deduplicated order lines written so far."""
        return self._first_arrivals.read()


class CatalogUpsert(StreamingJob):
    """Merges a stream of change events into the product dimension. Events may arrive out of order."""

    def __init__(self, spark: SparkSession, home: str, interval: str | None = None):
        super().__init__(spark, home, interval)
        self._path = f"{home}/dim_product"
        self._table = KeyedTable(spark, self._path, "product_id")

    def start(self, product_updates: DataFrame, products: DataFrame) -> StreamingQuery:
        """Start merging change events. The first run initializes the dimension from the raw ``products``."""
        if not self._table.exists():
            self._table = create_product_table(products, self._path)
        return self._for_each_batch(product_updates, "dim_product", self._merge_batch)

    def dimension(self) -> DataFrame:
        """Return the current product dimension."""
        return self._table.read()

    def _merge_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        merge_product_updates(self._table, batch_df)
