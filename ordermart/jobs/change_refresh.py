"""Incrementally apply batches from the three CDC logs to all six outputs of the refresh.

The lake's ``_changes`` directory holds the state that lets a batch avoid scanning the full history: the latest
change per key, all order lines in their input partitions, narrow indexes mapping each order to its day and line
partitions, and the running totals per day and per product from which both marts are built.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    negative,
    spark_partition_id,
    xxhash64,
)

from ordermart.functions.money import EXACT_TOTAL_TYPE
from ordermart.jobs import merges
from ordermart.jobs.incremental import overwrite_fact
from ordermart.jobs.maintenance import mask_erased_customers
from ordermart.jobs.refresh import (
    CUSTOMERS,
    DAILY_MART,
    FACT,
    PRODUCTS,
    TOP_PRODUCTS_MART,
)
from ordermart.marts.products import get_top_products
from ordermart.marts.revenue import aggregate_day_sales
from ordermart.operators.changes import is_not_deleted, get_latest_changes
from ordermart.operators.joins import (
    can_broadcast_hashes,
    splittable_join,
    union_all,
    with_possible_match,
)
from ordermart.plans.dimensions import customer_dimension, product_dimension
from ordermart.plans.facts import (
    FACT_COLUMNS,
    line_sales,
    order_fact,
    filter_orders_by_status,
    with_order_day,
    with_order_time,
)
from ordermart.schemas import DATASET_COLUMNS, Extract, as_ddl, create_empty_df
from ordermart.scratch import materialize, scratch_scope
from ordermart.session import run_concurrently
from ordermart.sources import lake
from ordermart.sources.keyed_table import KeyedTable
from ordermart.sources.warehouse import Warehouse

# These aggregates support retraction: the counts show when no lines, quantities or amounts remain in a sum.
_MEASURE_TYPES = {
    "num_orders": "bigint",
    "lines": "bigint",
    "quantity": "bigint",
    "counted_lines": "bigint",
    "amount": EXACT_TOTAL_TYPE,
    "priced_lines": "bigint",
}
# Each totals row is keyed by either a day or a product.
_TOTALS_KEY_TYPES = {"is_day": "boolean", "order_day": "date", "product_id": "string"}


class ChangeBatch(NamedTuple):
    """A batch of records from each CDC log. Logs with no new changes may be omitted."""

    customer_updates: DataFrame | None = None
    product_updates: DataFrame | None = None
    order_updates: DataFrame | None = None


class ChangeRefresh:
    """Maintain the outputs of ``refresh`` from CDC batches, with the fact table partitioned by day. Single writer only.

    Each key converges to its latest change, regardless of how changes are ordered, batched or duplicated.
    To recover from an interrupted batch, apply it again.
    """

    def __init__(
        self, spark: SparkSession, lake_dir: str, warehouse: Warehouse, top_n: int = 10
    ):
        self._spark = spark
        self._lake_dir = lake_dir
        self._warehouse = warehouse
        self._top_n = top_n
        state_dir = f"{lake_dir}/_changes"
        self._fact = lake.order_day_dataset(spark, f"{lake_dir}/{FACT}", FACT_COLUMNS)
        self._lines = lake.PartitionedDataset(
            spark, f"{state_dir}/lines", "part", "int", DATASET_COLUMNS["order_items"]
        )
        self._totals_dir = f"{state_dir}/totals"
        self._day_index = f"{state_dir}/order_days"
        self._part_index = f"{state_dir}/order_parts"
        self._customers = KeyedTable(spark, f"{state_dir}/customers", "customer_id")
        self._products = KeyedTable(spark, f"{state_dir}/products", "product_id")
        self._changed_orders = KeyedTable(spark, f"{state_dir}/orders", "order_id")

    def is_started(self) -> bool:
        """Return whether ``start`` has completed."""
        return self._fact.latest_mark("follows_changes") is not None

    def start(self, extract: Extract) -> None:
        """Bootstrap all six outputs from an extract, discarding any previously applied changes."""
        overwrite_fact(self._fact, extract.orders, extract.order_items)
        empty_orders = create_empty_df(self._spark, as_ddl(DATASET_COLUMNS["orders"]))
        init_tasks = {
            "customers": partial(
                self._customers.create, customer_dimension(extract.customers)
            ),
            "products": partial(
                self._products.create, product_dimension(extract.products)
            ),
            "orders": partial(self._changed_orders.create, empty_orders),
            "days": partial(
                lake.save, _build_order_day_index(extract.orders), self._day_index
            ),
            "lines": partial(self._store_lines, extract.order_items),
            "totals": partial(
                lake.save, _aggregate_totals(self._fact.read()), self._totals_path(0)
            ),
        }
        run_concurrently(self._spark, init_tasks)
        self._fact.mark("totals", _format_version_marker(0))
        publish_tasks = {
            CUSTOMERS: self._publish_customers,
            PRODUCTS: self._publish_products,
            "marts": self._publish_marts,
        }
        run_concurrently(self._spark, publish_tasks)
        self._fact.mark("follows_changes", "yes")

    def apply(self, batch: ChangeBatch) -> None:
        """Merge a batch into the dimension and fact tables, then refresh both marts."""
        if not self.is_started():
            raise FileNotFoundError(
                f"The fact in {self._lake_dir} does not follow changes yet; start it first"
            )
        if self._fact.latest_mark("totals") is None:
            raise FileNotFoundError(
                f"The fact in {self._lake_dir} has no running totals; start it again"
            )
        handlers = self._change_customers, self._change_products, self._change_orders
        merge_tasks = {
            name: partial(handler, updates)
            for name, handler, updates in zip(batch._fields, handlers, batch)
            if updates is not None
        }
        with scratch_scope(self._spark):
            self._finish_fact()
            merge_results = run_concurrently(self._spark, merge_tasks)
            self._publish_marts(merge_results.get("product_updates"))

    def _store_lines(self, lines: DataFrame) -> None:
        """Store and index the lines of all orders, since any order may later become a sale."""
        valid_lines = lines.filter("order_id IS NOT NULL").select(
            *DATASET_COLUMNS["order_items"]
        )
        self._lines.overwrite(
            valid_lines.withColumn("part", spark_partition_id()), lake.as_they_lie
        )
        lake.save(
            self._lines.read().select(_order_hash(), "part").distinct(),
            self._part_index,
        )

    def _change_customers(self, updates: DataFrame) -> None:
        merges.merge_customer_updates(self._customers, updates)
        self._publish_customers()

    def _change_products(self, updates: DataFrame) -> DataFrame:
        merges.merge_product_updates(self._products, updates)
        return self._publish_products()

    def _change_orders(self, updates: DataFrame) -> None:
        """Apply order changes, updating the day index before the fact table so it always covers every stored row."""
        changes = materialize(
            get_latest_changes(
                with_order_time(updates).filter("order_id IS NOT NULL"), "order_id"
            )
        )
        lake.save(_build_order_day_index(changes), self._day_index, "append")
        self._changed_orders.merge(changes)

        num_changes = changes.count()
        lookup_tasks = {
            "near": partial(self._near_sales, changes, num_changes),
            "new": partial(self._new_sales, changes, num_changes),
        }
        candidates, new_sales = run_concurrently(self._spark, lookup_tasks).values()
        if changed_days := self._fact.partitions_of(
            _find_changed_order_days(candidates.filter("is_changed"), new_sales)
        ):
            non_candidates = (
                _flag_candidate_rows(
                    self._fact.read(changed_days), changes, num_changes
                )
                .filter("NOT is_near")
                .drop("is_near")
            )
            self._replace_sales(
                non_candidates,
                self._fact.within(changed_days, candidates),
                self._fact.within(changed_days, new_sales),
            )

    def _near_sales(self, changes: DataFrame, num_changes: int) -> DataFrame:
        """Return the existing fact rows flagged by ``_flag_candidate_rows``.

        ``is_changed`` distinguishes rows of the batch's orders from false positives.
        """
        existing_sales = self._fact.read(
            [None, *self._holders(self._fact, self._day_index, changes, num_changes)]
        )
        candidates = (
            _flag_candidate_rows(existing_sales, changes, num_changes)
            .filter("is_near")
            .drop("is_near")
        )
        joined = splittable_join(
            candidates,
            changes.selectExpr("order_id", "true AS is_changed"),
            "order_id",
            "left",
        )
        return materialize(joined.withColumn("is_changed", isnotnull("is_changed")))

    def _new_sales(self, changes: DataFrame, num_changes: int) -> DataFrame:
        """Build the updated fact rows for the batch's orders.

        The join scans the lines twice because it first detects skewed orders, so the few candidate lines are
        materialized.
        """
        headers = materialize(
            filter_orders_by_status(
                self._changed_orders.latest_of(changes).filter(is_not_deleted())
            )
        )
        lines = self._lines.read(
            self._holders(self._lines, self._part_index, headers, num_changes)
        )
        if can_broadcast_hashes(num_changes):
            lines = materialize(
                _flag_candidate_rows(lines, headers, num_changes)
                .filter("is_near")
                .drop("is_near")
            )
        return materialize(
            mask_erased_customers(
                self._fact, with_order_day(order_fact(headers, lines))
            )
        )

    def _replace_sales(
        self, non_candidates: DataFrame, candidates: DataFrame, new_sales: DataFrame
    ) -> None:
        """Rewrite the changed fact partitions and update the running totals.

        The new totals are staged alongside the current version and take effect when the fact rewrite commits.
        ``non_candidates`` and ``candidates`` together hold all existing rows of the changed partitions.
        Non-candidates are copied without a shuffle.
        """
        next_version = self._version() + 1
        totals_and_deltas = union_all(
            [
                self._totals(),
                _aggregate_totals(candidates.filter("is_changed"), taken_back=True),
                _aggregate_totals(new_sales),
            ]
        )
        agg_exprs = (
            F.sum(name).cast(data_type).alias(name)
            for name, data_type in _MEASURE_TYPES.items()
        )
        lake.save(
            totals_and_deltas.groupBy(*_TOTALS_KEY_TYPES)
            .agg(*agg_exprs)
            .filter("is_day OR lines > 0"),
            self._totals_path(next_version),
        )

        false_positives = candidates.filter("NOT is_changed").drop("is_changed")
        merged_sales = union_all(
            [
                non_candidates,
                union_all([false_positives, new_sales]).hint("rebalance", "order_day"),
            ]
        )
        self._fact.rewrite(
            merged_sales, lake.as_they_lie, totals=_format_version_marker(next_version)
        )
        self._finish_fact()

    def _finish_fact(self) -> None:
        """Complete any pending rewrite and drop day partitions whose totals show no remaining sales."""
        self._fact.finish_writes()
        empty_days = self._fact.partitions_of(
            self._totals().filter("is_day AND lines = 0")
        )
        if empty_days and (
            stale_partitions := self._fact.partitions_of(self._fact.read(empty_days))
        ):
            self._fact.replace_partitions(stale_partitions, self._fact.read([]))

    def _holders(
        self,
        dataset: lake.PartitionedDataset,
        index_path: str,
        orders: DataFrame,
        max_orders: int,
    ) -> list:
        """Look up the partitions that may contain rows for these orders."""
        index_df = self._spark.read.schema(
            f"order_hash bigint, {dataset.column} {dataset.column_type}"
        ).parquet(index_path)
        flagged = with_possible_match(
            index_df, orders.select(_order_hash()), "order_hash", "is_near", max_orders
        )
        return dataset.partitions_of(flagged.filter("is_near"))

    def _version(self) -> int:
        return int(self._fact.latest_mark("totals"))

    def _totals_path(self, version: int) -> str:
        return f"{self._totals_dir}/slot-{version % 2}"

    def _totals(self) -> DataFrame:
        return self._spark.read.schema(
            as_ddl(_TOTALS_KEY_TYPES | _MEASURE_TYPES)
        ).parquet(self._totals_path(self._version()))

    def _publish_customers(self) -> None:
        self._warehouse.replace(
            lake.publish(self._customers.read(), f"{self._lake_dir}/{CUSTOMERS}"),
            CUSTOMERS,
        )

    def _publish_products(self) -> DataFrame:
        return lake.publish(self._products.read(), f"{self._lake_dir}/{PRODUCTS}")

    def _publish_marts(self, dim_product: DataFrame | None = None) -> None:
        """Publish both marts. Pass a newly published ``dim_product`` to avoid deduplicating product changes again."""
        products = self._products.read() if dim_product is None else dim_product
        nullable_measures = {
            "quantity": "IF(counted_lines > 0, quantity, NULL)",
            "amount": "IF(priced_lines > 0, amount, NULL)",
        }
        totals = (
            self._totals()
            .filter("lines > 0")
            .withColumns(
                {name: F.expr(expr) for name, expr in nullable_measures.items()}
            )
        )
        marts = {
            DAILY_MART: aggregate_day_sales(totals.filter("is_day")),
            TOP_PRODUCTS_MART: get_top_products(
                totals.filter("NOT is_day"), products, self._top_n
            ),
        }
        run_concurrently(
            self._spark,
            {
                name: partial(self._warehouse.replace, df, name)
                for name, df in marts.items()
            },
        )


def _format_version_marker(version: int) -> str:
    return f"{version:012}"


def _order_hash() -> Column:
    """Hash ``order_id`` for use as an index key. A collision only causes an unnecessary partition read."""
    return xxhash64("order_id").alias("order_hash")


def _build_order_day_index(orders: DataFrame) -> DataFrame:
    return (
        with_order_day(orders)
        .dropna(subset=["order_id", "order_day"])
        .select(_order_hash(), "order_day")
    )


def _flag_candidate_rows(
    df: DataFrame, orders: DataFrame, max_orders: int
) -> DataFrame:
    """Add an ``is_near`` flag that is true for all rows of these orders, with occasional false positives."""
    return with_possible_match(df, orders, "order_id", "is_near", max_orders)


def _find_changed_order_days(
    existing_sales: DataFrame, new_sales: DataFrame
) -> DataFrame:
    """Return the orders and days whose fact rows differ. Lines are immutable, so row counts per header suffice."""
    signed_rows = union_all(
        [
            existing_sales.withColumn("sign", lit(-1)),
            new_sales.withColumn("sign", lit(1)),
        ]
    )
    count_diffs = signed_rows.groupBy(
        "order_day", "order_id", "customer_id", "order_date"
    ).agg(F.sum("sign").alias("balance"))
    return count_diffs.filter("balance != 0")


def _aggregate_totals(fact: DataFrame, taken_back: bool = False) -> DataFrame:
    """Aggregate totals per day and per product, negated for retraction if ``taken_back`` is set.

    Totals are additive across disjoint sets of orders.
    """
    sales = line_sales(fact)
    agg_exprs = [
        F.sum(name).alias(name) for name in ("quantity", "amount", "priced_lines")
    ]
    agg_exprs += [count("*").alias("lines"), count("quantity").alias("counted_lines")]
    product_totals = (
        sales.groupBy("product_id").agg(*agg_exprs).withColumn("is_day", lit(False))
    )
    daily_totals = sales.groupBy("order_day").agg(
        count_distinct("order_id").alias("num_orders"), *agg_exprs
    )
    signed_measures = (
        negative(name) if taken_back else col(name) for name in _MEASURE_TYPES
    )
    typed_measures = (
        value.cast(data_type).alias(name)
        for value, (name, data_type) in zip(signed_measures, _MEASURE_TYPES.items())
    )
    return union_all(
        [product_totals, daily_totals.withColumn("is_day", lit(True))]
    ).select(*_TOTALS_KEY_TYPES, *typed_measures)
