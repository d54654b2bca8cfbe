"""Column-level data profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from ordermart.schemas import column_named

_DESCRIPTION_SCHEMA = """
    position int, column_name string, data_type string, row_count bigint, null_count bigint, text_length bigint
"""


def describe_columns(df: DataFrame) -> DataFrame:
    """Compute each column's position, type, row and null counts and total text length in one scan without a shuffle."""

    def build_column_stats(position: int, name: str, data_type: str) -> Column:
        value = column_named(name)
        text_length = (
            zeroifnull(F.sum(length(value)))
            if data_type == "string"
            else lit(None).cast("bigint")
        )
        null_count = count_if(value.isNull())
        return struct(
            lit(position),
            lit(name),
            lit(data_type),
            count("*"),
            null_count,
            text_length,
        )

    column_stats = [
        build_column_stats(position, *column)
        for position, column in enumerate(df.dtypes, start=1)
    ]
    # The cast gives the array a type even if there are no columns, as with an empty CSV file.
    stats_array = array(*column_stats).cast(f"array<struct<{_DESCRIPTION_SCHEMA}>>")
    return df.agg(stats_array.alias("columns")).select(inline("columns"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, top value frequency and maximum string length.

    All columns are unpivoted and counted by value in one aggregation, so the table is scanned once.
    """
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    # Adding zero normalises -0.0 to 0.0; the two are equal but cast to different strings.
    string_casts = {
        name: (col(name) + 0 if data_type in ("float", "double") else col(name)).cast(
            "string"
        )
        for name, data_type in df.dtypes
    }
    long_df = df.withColumns(string_casts).unpivot(
        [], df.columns, "column_name", "value"
    )
    value_counts = long_df.groupBy("column_name", "value").count()
    profiles = value_counts.groupBy("column_name").agg(
        expr("sum(count) AS row_count"),
        expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
        expr("count(value) AS distinct_count"),
        expr("max(count) FILTER (WHERE value IS NOT NULL) AS top_count"),
        when(col("column_name").isin(string_columns), F.max(length("value"))).alias(
            "max_length"
        ),
    )
    all_columns = df.sparkSession.tvf.explode(lit(df.columns)).toDF("column_name")
    count_columns = ["row_count", "null_count", "distinct_count", "top_count"]
    return all_columns.join(profiles, "column_name", "left").fillna(0, count_columns)
