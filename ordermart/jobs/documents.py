"""Denormalized order documents with nested order lines, for services that cannot join tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    flatten,
    isnull,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ordermart.operators.dedupe import get_latest_records
from ordermart.plans.facts import with_order_time

_HEADER_COLUMNS = ("order_id", "customer_id", "order_date", "order_status")
_LINE_COLUMNS = ("order_item_id", "product_id", "quantity", "unit_price")


def build_order_documents(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the latest record per order, regardless of status, with nested ``lines`` sorted by value, nulls last.

    Duplicate lines are preserved and orphan lines are dropped. Duplicates are pre-aggregated map-side and
    shuffled as one row with a count. Each document is still a single value, so an order must fit in the
    memory of one task, as well as that of the consuming service.
    """
    headers = with_order_time(
        get_latest_records(orders.select(*_HEADER_COLUMNS, "extract_date"), "order_id")
    )
    line_counts = lines.groupBy("order_id", *_LINE_COLUMNS).agg(
        count("*").cast("int").alias("copies")
    )
    nulls_last_keys = [
        key
        for name in _LINE_COLUMNS
        for key in (isnull(name).alias(f"no_{name}"), name)
    ]
    line_struct = when(col("copies").isNotNull(), struct(*nulls_last_keys, "copies"))
    line_arrays = transform(
        sort_array(collect_list(line_struct)),
        lambda line: array_repeat(
            struct(*(line[name].alias(name) for name in _LINE_COLUMNS)), line["copies"]
        ),
    )
    return (
        headers.join(line_counts, "order_id", "left")
        .groupBy(*_HEADER_COLUMNS)
        .agg(flatten(line_arrays).alias("lines"))
    )


def explode_order_lines(documents: DataFrame) -> DataFrame:
    """Explode the output of ``build_order_documents`` into one row per line, numbered from 1.

    An order without lines produces one row with line number 0.
    """
    with_line_count = documents.withColumn("line_count", size("lines"))
    exploded = with_line_count.select(
        *_HEADER_COLUMNS, "line_count", posexplode_outer("lines").alias("place", "line")
    )
    return exploded.selectExpr(
        *_HEADER_COLUMNS,
        "line_count",
        "coalesce(place + 1, 0) AS line_number",
        "line.*",
    )
