"""Read and write RFC 4180 CSV: embedded quotes are doubled, and a backslash is a literal character."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    bool_and,
    coalesce,
    col,
    concat,
    from_csv,
    lit,
    lower,
    when,
)

from ordermart.functions.text import parse_value
from ordermart.schemas import DATASET_COLUMNS, Extract, column_named
from ordermart.session import run_concurrently
from ordermart.sources.csv_records import (
    has_only_single_line_records,
    assemble_multiline_records,
)

_INFERRED_TYPES = ("int", "bigint", "double", "date", "timestamp")
# How ``write_csv`` serializes non-finite doubles. These must be parsed so that exports round-trip.
_NON_FINITE = ("NaN", "Infinity", "-Infinity")


def write_csv(rows: DataFrame, path: str, header: bool = True) -> None:
    """Overwrite the CSV dataset at ``path``. Whitespace is preserved; nulls and empty strings become empty fields."""
    rows.write.csv(
        path,
        mode="overwrite",
        header=header,
        escape='"',
        emptyValue="",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession, path: str, header: bool = True, infer_types: bool = True
) -> DataFrame:
    """Read a CSV file or directory in parallel, regardless of file size.

    Both LF and CRLF terminate a record, quoted text is preserved, a quote in the middle of a field is a literal,
    and blank lines are skipped. Mismatched headers fail the read instead of being resolved by position.
    The read also fails if a file ends inside a quoted field.

    With ``infer_types``, each column is cast to the first of int, bigint, double, date and timestamp that fits all
    its values. It remains a string if inference is disabled, no type fits, or all its values are null.
    """
    scan_csv = partial(
        spark.read.csv, path, header=header, enforceSchema=False, escape='"'
    )
    lines_df = spark.read.text(path, lineSep="\n")
    if has_only_single_line_records(lines_df):
        raw_df = scan_csv()
    else:
        raw_df = _split_fields(
            assemble_multiline_records(lines_df),
            scan_csv(multiLine=True).columns,
            header,
        )
    return _with_inferred_types(raw_df) if infer_types and raw_df.columns else raw_df


def read_dataset(
    spark: SparkSession, raw_dir: str, dataset: str, parse_dates: bool = True
) -> DataFrame:
    """Read ``<dataset>.csv`` with its declared types, matching columns by header name regardless of order or case.

    Unparseable values become null. Declared columns come first, followed by any extra columns as strings.
    """
    raw_df = read_csv(spark, f"{raw_dir}/{dataset}.csv", infer_types=False)
    source_columns = {name.lower(): column_named(name) for name in raw_df.columns}
    declared_columns = []
    for name, data_type in DATASET_COLUMNS[dataset].items():
        if name not in source_columns:
            continue
        value = source_columns.pop(name)
        if data_type == "double":
            value = when(value.isin(*_NON_FINITE), value.cast(data_type)).otherwise(
                parse_value(value, data_type)
            )
        elif parse_dates or data_type not in ("date", "timestamp"):
            value = parse_value(value, data_type)
        declared_columns.append(value.alias(name))
    return raw_df.select(*declared_columns, *source_columns.values())


def read_extract(
    spark: SparkSession, raw_dir: str, parse_dates: bool = True
) -> Extract:
    """Read ``customers.csv``, ``products.csv``, ``orders.csv`` and ``order_items.csv`` under one folder."""
    readers = {
        dataset: partial(read_dataset, spark, raw_dir, dataset, parse_dates)
        for dataset in Extract._fields
    }
    return Extract(**run_concurrently(spark, readers))


def write_extract(extract: Extract, raw_dir: str) -> None:
    """Overwrite the four CSV datasets in ``raw_dir``, dropping ``extract_date``, which is not part of an extract."""
    writers = {
        dataset: partial(write_csv, df.drop("extract_date"), f"{raw_dir}/{dataset}.csv")
        for dataset, df in extract.items()
    }
    run_concurrently(extract.orders.sparkSession, writers)


def _split_fields(records_df: DataFrame, columns: list[str], header: bool) -> DataFrame:
    schema = ", ".join(f"field_{position} string" for position in range(len(columns)))
    parsed_df = records_df.withColumn(
        "fields", from_csv("value", schema, {"escape": '"'})
    )
    if header:
        header_names = array(
            *(lower(f"fields.field_{position}") for position in range(len(columns)))
        )
        error_message = concat(
            lit("A CSV header does not conform to that of the first file: "), "value"
        )
        header_check = assert_true(
            header_names == lit([name.lower() for name in columns]), error_message
        )
        parsed_df = parsed_df.filter(
            when(col("number") == 0, header_check.isNotNull()).otherwise(True)
        )
    return parsed_df.select("fields.*").toDF(*columns)


def _with_inferred_types(raw_df: DataFrame) -> DataFrame:
    def infer_type(value: Column) -> Column:
        checks = {
            data_type: parse_value(value, data_type).isNotNull()
            for data_type in _INFERRED_TYPES
        }
        checks["date"] &= ~value.rlike(r"\d[ T]\d")
        candidates = [
            when(bool_and(when(value.isNotNull(), check)), dtype)
            for dtype, check in checks.items()
        ]
        return coalesce(*candidates, lit("string"))

    columns = {name: column_named(name) for name in raw_df.columns}
    inferred_types = raw_df.agg(
        *(infer_type(value).alias(name) for name, value in columns.items())
    ).first()
    return raw_df.select(
        *(
            parse_value(value, inferred_types[name]).alias(name)
            for name, value in columns.items()
        )
    )
