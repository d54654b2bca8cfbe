"""Full refresh: build three lake datasets and three warehouse tables from four CSV extracts."""

import logging
import time
from collections.abc import Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ordermart.functions.money import EXACT_TOTAL_TYPE, line_amount
from ordermart.marts.products import get_top_products
from ordermart.marts.revenue import daily_revenue
from ordermart.operators.joins import union_with_label
from ordermart.plans.dimensions import customer_dimension, product_dimension
from ordermart.plans.facts import FACT_COLUMNS, order_fact, filter_orders_by_status
from ordermart.quality.gates import require_published_rows, require_rows
from ordermart.schemas import Extract, as_ddl
from ordermart.scratch import materialize, scratch_scope
from ordermart.session import run_concurrently
from ordermart.sources import lake
from ordermart.sources.origin import read_raw_dataset
from ordermart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

FACT = "fact_orders"
CUSTOMERS = "dim_customer"
PRODUCTS = "dim_product"
DAILY_MART = "daily_revenue_mart"
TOP_PRODUCTS_MART = "top_products_mart"

LAKE_DATASETS = (FACT, CUSTOMERS, PRODUCTS)
WAREHOUSE_TABLES = (DAILY_MART, TOP_PRODUCTS_MART, CUSTOMERS)


def refresh(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str,
    warehouse: Warehouse,
    top_n: int = 10,
    allow_empty: bool = False,
    jdbc_options: Mapping[str, str] | None = None,
    retries: int = 0,
    retry_delay_seconds: float = 300,
) -> dict[str, int]:
    """Rebuild all six outputs from the extract in ``raw_dir`` and return the row count per warehouse table.

    Each CSV file is parsed once, and every table is staged before any output is modified. An unreadable extract
    therefore leaves the outputs unchanged. An extract with no sales raises ``EmptyTableError`` before publishing,
    unless ``allow_empty`` is set. Staged files are promoted to the lake without being rewritten.
    ``raw_dir`` may also be the JDBC URL of a database with the four tables, which is read with ``jdbc_options``.

    Failures are retried up to ``retries`` times. If only the warehouse load failed, the retry reuses the staged
    and validated tables; after any other failure it restarts from the extract.
    """
    staged = None
    with ExitStack() as stack:
        for retries_left in range(max(retries, 0), -1, -1):
            try:
                if staged is None:
                    stack.close()
                    stack.enter_context(scratch_scope(spark))
                    staging_dir = stack.enter_context(
                        lake.staging_folder(spark, lake_dir)
                    )
                    staged = _build_validated_tables(
                        _parse_extract(spark, raw_dir, jdbc_options),
                        staging_dir,
                        top_n,
                        allow_empty,
                    )
                load_tasks = {
                    name: partial(warehouse.replace, staged[name], name)
                    for name in WAREHOUSE_TABLES
                }
                row_counts = run_concurrently(spark, load_tasks)

                # Promotion moves the staged files into the lake, so a retry cannot reuse them.
                tables, staged = staged, None
                for name in LAKE_DATASETS:
                    lake.promote(
                        tables[name], f"{staging_dir}/{name}", f"{lake_dir}/{name}"
                    )
                break
            except Exception:
                if not retries_left:
                    raise
                logger.warning(
                    "The refresh failed; trying again in %s s",
                    retry_delay_seconds,
                    exc_info=True,
                )
                time.sleep(retry_delay_seconds)
    return row_counts


def daily_run(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str,
    warehouse: Warehouse,
    top_n: int = 10,
    retries: int = 1,
    retry_delay_seconds: float = 300,
    jdbc_options: Mapping[str, str] | None = None,
) -> dict[str, int]:
    """Run the scheduled daily ``refresh`` with retries, then check that the published mart is not empty.

    A refresh fully overwrites every output, so a retry does not duplicate rows published by a failed attempt.
    """
    retry_options = {"retries": retries, "retry_delay_seconds": retry_delay_seconds}
    row_counts = refresh(
        spark,
        raw_dir,
        lake_dir,
        warehouse,
        top_n,
        jdbc_options=jdbc_options,
        **retry_options,
    )
    require_published_rows(warehouse, DAILY_MART)
    return row_counts


def compute_control_totals(
    spark: SparkSession, lake_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Return each output's row count and monetary total. The fact table and daily mart totals must match."""
    amount_cols = {
        FACT: line_amount(),
        CUSTOMERS: lit(None),
        PRODUCTS: col("unit_price"),
        DAILY_MART: col("total_revenue"),
        TOP_PRODUCTS_MART: col("revenue"),
    }

    def aggregate_totals(df: DataFrame, name: str) -> DataFrame:
        total = F.sum(amount_cols[name].cast(EXACT_TOTAL_TYPE)).cast("double")
        return df.agg(count("*").alias("row_count"), total.alias("control_total"))

    def read_lake_dataset(name: str) -> DataFrame:
        # An empty partitioned fact table has no files to infer the schema from.
        reader = spark.read.schema(as_ddl(FACT_COLUMNS)) if name == FACT else spark.read
        return reader.parquet(f"{lake_dir}/{name}")

    totals_by_store = {
        "lake": {
            name: aggregate_totals(read_lake_dataset(name), name)
            for name in LAKE_DATASETS
        },
        "warehouse": {
            name: aggregate_totals(warehouse.read(name), name)
            for name in WAREHOUSE_TABLES
        },
    }
    return union_with_label(
        "store",
        {
            store: union_with_label("table_name", totals)
            for store, totals in totals_by_store.items()
        },
    )


def _build_validated_tables(
    extract: Extract, folder: str, top_n: int, allow_empty: bool
) -> dict[str, DataFrame]:
    """Build and stage all tables, validating the daily mart early so a rejected extract fails fast."""
    stage = partial(_stage_tables, extract.orders.sparkSession, folder)
    tables = _build_star_tables(extract, allow_empty)
    tables |= stage(tables, FACT)
    tables |= stage(_build_marts(tables[FACT], tables[PRODUCTS], top_n), DAILY_MART)
    if not allow_empty:
        require_rows(tables[DAILY_MART], f"The new {DAILY_MART}")
    tables |= stage(tables, CUSTOMERS, PRODUCTS)
    tables |= stage(
        _build_marts(tables[FACT], tables[PRODUCTS], top_n), TOP_PRODUCTS_MART
    )
    return tables


def _parse_extract(
    spark: SparkSession, raw_dir: str, jdbc_options: Mapping[str, str] | None
) -> Extract:
    """Read the raw tables. Orders are materialized because status and skew checks scan them before the join."""

    def read_dataset(dataset: str) -> DataFrame:
        df = read_raw_dataset(spark, raw_dir, dataset, jdbc_options)
        return materialize(df) if dataset == "orders" else df

    return Extract(
        **run_concurrently(
            spark,
            {dataset: partial(read_dataset, dataset) for dataset in Extract._fields},
        )
    )


def _build_star_tables(extract: Extract, allow_empty: bool) -> dict[str, DataFrame]:
    """Build the fact and dimension tables, materializing the lines unless the extract is certain to be rejected."""
    has_completed_orders = not filter_orders_by_status(extract.orders).isEmpty()
    lines = (
        materialize(extract.order_items)
        if has_completed_orders or allow_empty
        else extract.order_items
    )
    return {
        # Without limit(0), Spark would shuffle all lines before detecting that the other side of the join is empty.
        FACT: order_fact(
            extract.orders, lines if has_completed_orders else lines.limit(0)
        ),
        CUSTOMERS: customer_dimension(extract.customers),
        PRODUCTS: product_dimension(extract.products),
    }


def _build_marts(
    fact: DataFrame, dim_product: DataFrame, top_n: int
) -> dict[str, DataFrame]:
    return {
        DAILY_MART: daily_revenue(fact),
        TOP_PRODUCTS_MART: get_top_products(fact, dim_product, top_n),
    }


def _stage_tables(
    spark: SparkSession, folder: str, plans: dict[str, DataFrame], *names: str
) -> dict[str, DataFrame]:
    return run_concurrently(
        spark,
        {name: partial(lake.stage, plans[name], f"{folder}/{name}") for name in names},
    )
