"""Read raw datasets from a directory of CSV files or from the shop's operational database."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_format

from ordermart.schemas import DATASET_COLUMNS
from ordermart.sources.csv_files import read_dataset
from ordermart.sources.database import read_database_table


def read_raw_dataset(
    spark: SparkSession,
    source: str,
    dataset: str,
    jdbc_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``<source>/<dataset>.csv``, or the ``dataset`` table if ``source`` is a JDBC URL, with dates as strings."""
    if not source.startswith("jdbc:"):
        return read_dataset(spark, source, dataset, parse_dates=False)
    df = read_database_table(spark, source, dataset, options=jdbc_options)
    df = df.toDF(*map(str.lower, df.columns))
    schema = DATASET_COLUMNS[dataset]
    columns = {
        name: _cast_to_raw_type(name, dtype, schema[name])
        for name, dtype in df.dtypes
        if name in schema
    }
    return df.withColumns(columns)


def _cast_to_raw_type(name: str, source_type: str, declared_type: str) -> Column:
    if source_type == "timestamp":
        return date_format(name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return col(name).try_cast(
        "string" if declared_type in ("date", "timestamp") else declared_type
    )
