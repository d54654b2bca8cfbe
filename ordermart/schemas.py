"""Schema definitions for the shop's tables."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

COMPLETED = "completed"
CANCELLED = "cancelled"
RETURNED = "returned"
ORDER_STATUSES = (COMPLETED, CANCELLED, RETURNED)

# Columns of the four datasets in an extract, in file order. The first column of each is its intended primary key.
DATASET_COLUMNS = {
    "customers": {
        "customer_id": "string",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "country": "string",
        "signup_date": "date",
    },
    "products": {
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "unit_price": "double",
    },
    "orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_date": "timestamp",
        "order_status": "string",
    },
    "order_items": {
        "order_item_id": "string",
        "order_id": "string",
        "product_id": "string",
        "quantity": "int",
        "unit_price": "double",
    },
}

DATASET_KEYS = {
    dataset: next(iter(columns)) for dataset, columns in DATASET_COLUMNS.items()
}


def as_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def column_named(name: str) -> Column:
    """Return a quoted column reference, since names from file headers may contain dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema string."""
    return spark.range(0).select().to(StructType.fromDDL(schema))


class Extract(NamedTuple):
    """The shop's four raw datasets."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        """Return a ``(name, DataFrame)`` pair for each dataset."""
        return list(zip(self._fields, self))
