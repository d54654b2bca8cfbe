"""Helpers for building small inline test inputs."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermart.sources.tables import TABLE_COLUMNS, get_table_schema


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2026-01-01."""
    return date(2025, 12, 31) + timedelta(number)


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or a raw table name. Naive timestamps are treated as UTC."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(
            get_table_schema(schema) if schema in TABLE_COLUMNS else schema
        )
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def order(
    order_id,
    order_day=1,
    delivered=None,
    customer="c1",
    status="completed",
    at="10:00:00",
) -> tuple:
    """Build a ``raw_orders`` row, extracted the next day by default. ``order_day=None`` gives an unparseable date."""
    return (
        order_id,
        customer,
        "unknown" if order_day is None else f"{day(order_day)} {at}",
        status,
        day(delivered or order_day + 1),
    )


def line(line_id, order_id, delivered=2, product="p1", quantity=1, price=10.0) -> tuple:
    """Build a ``raw_order_items`` row."""
    return line_id, order_id, product, quantity, price, day(delivered)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
