"""The shop's raw tables, stored as ``<name>.parquet`` in one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.changes import LOG_COLUMNS
from ordermart.schemas import DATASET_COLUMNS, Extract, as_ddl


def _raw_columns(dataset: str) -> dict[str, str]:
    """Return a dataset's raw column types. Dates and timestamps are strings because some are unparseable."""
    return {
        name: "string" if data_type in ("date", "timestamp") else data_type
        for name, data_type in DATASET_COLUMNS[dataset].items()
    }


TABLE_COLUMNS = {
    "raw_customers": _raw_columns("customers"),
    "raw_products": _raw_columns("products"),
    "raw_orders": _raw_columns("orders") | {"extract_date": "date"},
    "raw_order_items": _raw_columns("order_items") | {"extract_date": "date"},
    "customer_updates": LOG_COLUMNS | _raw_columns("customers"),
    "product_updates": LOG_COLUMNS | _raw_columns("products"),
    "order_updates": LOG_COLUMNS | _raw_columns("orders"),
    "drop_files": {
        "file_path": "string",
        "dataset": "string",
        "extract_date": "date",
        "content": "string",
    },
}


def get_table_schema(table: str) -> str:
    """Return the declared schema of a raw table as a DDL string."""
    return as_ddl(TABLE_COLUMNS[table])


@dataclass(frozen=True)
class ShopTables:
    """Reader for the raw tables in ``data_dir``. Explicit schemas avoid triggering a schema inference job."""

    spark: SparkSession
    data_dir: str

    def read(self, table: str) -> DataFrame:
        """Read one of the tables in ``TABLE_COLUMNS``."""
        return self.spark.read.schema(get_table_schema(table)).parquet(
            f"{self.data_dir}/{table}.parquet"
        )

    @property
    def customers(self) -> DataFrame:
        """The initial customer snapshot."""
        return self.read("raw_customers")

    @property
    def products(self) -> DataFrame:
        """The initial product catalogue snapshot."""
        return self.read("raw_products")

    @property
    def orders(self) -> DataFrame:
        """The order headers from all extracts."""
        return self.read("raw_orders")

    @property
    def order_items(self) -> DataFrame:
        """The order line items from all extracts."""
        return self.read("raw_order_items")

    @property
    def extract(self) -> Extract:
        """All four raw datasets as an ``Extract``."""
        return Extract(self.customers, self.products, self.orders, self.order_items)
