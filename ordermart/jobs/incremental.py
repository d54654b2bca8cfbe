"""Incremental loads of the fact table and the daily mart, both partitioned by order day.

``orders`` and ``lines`` are the raw rows of all deliveries so far, tagged with their ``extract_date``.
A line may be delivered before or after its order; the sale's arrival date is the later of the two.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    expr,
    greatest,
    lit,
    when,
    xxhash64,
)

from ordermart.jobs.maintenance import mask_erased_customers
from ordermart.marts.revenue import DAILY_REVENUE_COLUMNS, merge_daily_aggregates
from ordermart.operators.bloom import build_bloom_filter
from ordermart.operators.joins import splittable_join, union_all
from ordermart.operators.salting import find_skewed_keys
from ordermart.plans.facts import (
    order_amounts,
    order_day,
    order_fact,
    filter_orders_by_status,
    with_order_day,
)
from ordermart.schemas import create_empty_df
from ordermart.scratch import materialize, scratch_scope, temporary_folder
from ordermart.sources.lake import PartitionedDataset, save

LOAD_REPORT_SCHEMA = (
    "load_date date, order_day date, added_lines bigint, total_lines bigint"
)

_LOAD_FINISHED_MARKER = "load_finished"
_INDEXED_MARKER = "indexed"


def filter_delivered_through(df: DataFrame, delivery_date: date) -> DataFrame:
    """Return the rows delivered on or before ``delivery_date``."""
    return df.filter(col("extract_date") <= delivery_date)


def filter_delivered_after(df: DataFrame, delivery_date: date) -> DataFrame:
    """Return the rows delivered after ``delivery_date``."""
    return df.filter(col("extract_date") > delivery_date)


def get_latest_delivery_date(*tables: DataFrame) -> date | None:
    """Return the maximum ``extract_date`` across the tables."""
    return (
        union_all(df.select("extract_date") for df in tables)
        .agg(F.max("extract_date"))
        .first()[0]
    )


def overwrite_fact(
    fact: PartitionedDataset, orders: DataFrame, lines: DataFrame
) -> None:
    """Overwrite the entire fact table."""
    fact.overwrite(
        mask_erased_customers(fact, with_order_day(order_fact(orders, lines)))
    )


def rebuild_fact(
    fact: PartitionedDataset, orders: DataFrame, lines: DataFrame, delivery_date: date
) -> None:
    """Rebuild the fact table as of ``delivery_date`` and set the watermark that ``load_delivery`` resumes from."""
    overwrite_fact(
        fact,
        filter_delivered_through(orders, delivery_date),
        filter_delivered_through(lines, delivery_date),
    )
    fact.mark(_LOAD_FINISHED_MARKER, delivery_date.isoformat())


def load_delivery(
    fact: PartitionedDataset, orders: DataFrame, lines: DataFrame, delivery_date: date
) -> DataFrame:
    """Append the sales that arrived since the last load; report ``added_lines`` and ``total_lines`` per day.

    A watermark stored with the fact table makes loads idempotent and lets the next load catch up on a skipped
    one. The first load builds the table. An interrupted load is recovered from the files it had already
    written, so previously corrected or erased rows are never modified.
    """
    fact.finish_writes()
    watermark = fact.latest_mark(_LOAD_FINISHED_MARKER)
    if watermark is None:
        rebuild_fact(fact, orders, lines, delivery_date)
        return _build_load_report(delivery_date, added=fact.read(), stored=fact.read())
    loaded_through = date.fromisoformat(watermark)
    if loaded_through >= delivery_date:
        return create_empty_df(fact.spark, LOAD_REPORT_SCHEMA)

    orders, lines = _get_affected_orders_and_lines(
        fact, orders, lines, loaded_through, delivery_date
    )
    with temporary_folder(fact.spark) as temp_dir:
        added = materialize(
            mask_erased_customers(
                fact, _get_incremental_sales(orders, lines, loaded_through)
            ),
            f"{temp_dir}/added",
        )
        fact.append(added, **{_LOAD_FINISHED_MARKER: delivery_date.isoformat()})
        return _build_load_report(
            delivery_date, added, stored=fact.read(fact.partitions_of(added))
        )


def backfill(
    fact: PartitionedDataset,
    orders: DataFrame,
    lines: DataFrame,
    first_day: date,
    last_day: date,
) -> None:
    """Recompute the partitions in an inclusive date range from corrected orders, leaving the rest unchanged.

    If the fact table is loaded incrementally, rows delivered after its watermark are left for the next load.
    """
    if first_day > last_day:
        raise ValueError(
            f"The range ends on {last_day}, before it begins on {first_day}"
        )
    fact.finish_writes()
    if watermark := fact.latest_mark(_LOAD_FINISHED_MARKER):
        # Order rows from the change log are not part of a delivery, so their extract_date is null.
        is_loaded = col("extract_date").isNull() | (
            col("extract_date") <= date.fromisoformat(watermark)
        )
        orders = orders.filter(is_loaded)
        lines = lines.filter(is_loaded)
    days = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    with scratch_scope(fact.spark):
        headers = materialize(
            filter_orders_by_status(orders).filter(
                order_day(orders).between(first_day, last_day)
            )
        )
        candidate_lines = lines.transform(build_bloom_filter(headers, "order_id"))
        fact.replace_partitions(
            days,
            mask_erased_customers(
                fact, with_order_day(order_fact(headers, candidate_lines))
            ),
        )


def update_daily_mart(
    mart: PartitionedDataset, orders: DataFrame, lines: DataFrame, delivery_date: date
) -> None:
    """Merge the sales that arrived since the last update, through ``delivery_date``, into the daily mart.

    Alongside its metrics, the mart stores exact sums and each day's latest arrival date. An update therefore
    applies deltas instead of recomputing days, rewrites only the affected partitions, and is idempotent.
    The first call builds the mart.
    """
    mart.finish_writes()
    orders, lines = filter_delivered_through(
        orders, delivery_date
    ), filter_delivered_through(lines, delivery_date)
    if not mart.has_partitions():
        mart.rewrite(
            merge_daily_aggregates(
                _compute_order_increments(orders, lines, since=None),
                _arrival_range_aggs(),
            )
        )
        return
    since = mart.read().agg(F.max("last_arrival")).first()[0]
    if since >= delivery_date:
        return
    orders, lines = _get_affected_orders_and_lines(
        mart, orders, lines, since, delivery_date
    )
    with scratch_scope(mart.spark):
        delivered_ids = union_all(
            filter_delivered_after(df, since).select("order_id")
            for df in (orders, lines)
        )
        affected_ids = materialize(delivered_ids.distinct())
        bloom_filter = build_bloom_filter(affected_ids, "order_id")
        orders, lines = (
            splittable_join(bloom_filter(df), affected_ids, "order_id", "left_semi")
            for df in (orders, lines)
        )
        deltas = materialize(
            merge_daily_aggregates(
                _compute_order_increments(orders, lines, since), _arrival_range_aggs()
            )
        )
        mart.rewrite(
            merge_daily_aggregates(
                deltas.unionByName(mart.read(mart.partitions_of(deltas))),
                _arrival_range_aggs(),
            )
        )


def read_daily_mart(mart: PartitionedDataset, delivery_date: date) -> DataFrame:
    """Read the daily mart with an ``action`` column showing how the latest delivery affected each day."""
    action = (
        when(col("first_arrival") == delivery_date, "inserted")
        .when(col("last_arrival") == delivery_date, "updated")
        .otherwise("unchanged")
    )
    return mart.read().select(*DAILY_REVENUE_COLUMNS, action.alias("action"))


def _get_affected_orders_and_lines(
    target: PartitionedDataset,
    orders: DataFrame,
    lines: DataFrame,
    since: date,
    until: date,
) -> list[DataFrame]:
    """Return the orders and lines of deliveries in ``(since, until]`` and of earlier ones sharing an order with them.

    An index stored with the target takes twelve bytes per order per delivery. New deliveries are appended to it,
    and it is used to look up the related ones, so the raw rows of unrelated deliveries are never scanned.
    """
    index_path = f"{target.path}/_deliveries"
    indexed_through = target.latest_mark(_INDEXED_MARKER)
    entries = union_all(df.select("order_id", "extract_date") for df in (orders, lines))
    entries = entries.dropna().select(xxhash64("order_id").alias("key"), "extract_date")
    new_entries = (
        filter_delivered_after(entries, min(since, date.fromisoformat(indexed_through)))
        if indexed_through
        else entries
    )
    save(filter_delivered_through(new_entries, until).distinct(), index_path, "append")
    target.mark(_INDEXED_MARKER, until.isoformat())
    index = filter_delivered_through(
        target.spark.read.schema(entries.schema).parquet(index_path), until
    )
    related_entries = index.join(
        filter_delivered_after(index, since).select("key"), "key", "left_semi"
    )
    delivery_dates = [
        value
        for (value,) in related_entries.select("extract_date").distinct().collect()
    ]
    return [
        df.filter(col("extract_date").isin(delivery_dates)) for df in (orders, lines)
    ]


def _get_incremental_sales(
    orders: DataFrame, lines: DataFrame, since: date
) -> DataFrame:
    """Build fact rows by joining new lines to all orders and earlier lines to new orders."""
    new_orders = filter_delivered_after(orders, since)
    new_lines = filter_delivered_after(lines, since)
    # Spark cannot tell at planning time that a filtered table is small, so even a small delivery needs the Bloom filter.
    candidate_orders = orders.transform(
        build_bloom_filter(new_lines, "order_id", min_keys=0)
    )
    earlier_lines = filter_delivered_through(lines, since).transform(
        build_bloom_filter(new_orders, "order_id", min_keys=0)
    )
    build_sales = partial(
        order_fact, heavy=find_skewed_keys("order_id", new_lines, new_orders)
    )
    return with_order_day(
        build_sales(candidate_orders, new_lines).union(
            build_sales(new_orders, earlier_lines)
        )
    )


def _build_load_report(
    delivery_date: date, added: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count added and total lines per day, materializing the result because the next load changes its input."""
    added_lines = added.groupBy("order_day").agg(count("*").alias("added_lines"))
    total_lines = stored.groupBy(col("order_day").alias("day")).agg(
        count("*").alias("total_lines")
    )
    report = added_lines.join(total_lines, expr("order_day <=> day")).withColumn(
        "load_date", lit(delivery_date)
    )
    return materialize(
        report.select("load_date", "order_day", "added_lines", "total_lines")
    )


def _arrival_range_aggs() -> list[Column]:
    return [
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    ]


def _compute_order_increments(
    orders: DataFrame, lines: DataFrame, since: date | None
) -> DataFrame:
    """Compute per-order deltas to daily totals after ``since``. Only an order's first sale adds to ``num_orders``."""
    completed_orders = with_order_day(filter_orders_by_status(orders))
    headers = completed_orders.selectExpr(
        "order_id", "order_day", "extract_date AS header_date"
    )
    sales = splittable_join(
        headers, order_amounts(lines, per=["extract_date"]), "order_id"
    )
    arrival_date = greatest("header_date", "extract_date")
    is_new = arrival_date > since if since else lit(True)
    per_order = sales.groupBy("order_day", "order_id").agg(
        bool_or(is_new).alias("has_news"),
        bool_and(is_new).cast("bigint").alias("num_orders"),
        F.sum(when(is_new, col("amount"))).alias("amount"),
        F.sum(when(is_new, col("priced_lines"))).alias("priced_lines"),
        F.min(arrival_date).alias("first_arrival"),
        F.max(arrival_date).alias("last_arrival"),
    )
    return per_order.filter("has_news")
