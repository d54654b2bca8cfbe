"""Validation of the CSV files delivered by branch shops."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    create_map,
    lit,
    sort_array,
    when,
)

from ordermart.functions.text import parse_value
from ordermart.schemas import DATASET_COLUMNS
from ordermart.scratch import materialize, temporary_folder
from ordermart.session import run_concurrently
from ordermart.sources import lake
from ordermart.sources.drops import parse_text_records, typed_columns, with_header

ACCEPTED = "accepted"
WRONG_FIELD_COUNT = "wrong_width"
BAD_VALUE = "bad_value"

_COLUMN_TYPES = {
    name: data_type
    for columns in DATASET_COLUMNS.values()
    for name, data_type in columns.items()
}


def detect_header_drift(drop_files: DataFrame) -> DataFrame:
    """Find files whose header has missing, extra or reordered columns compared with the declared schema."""

    def format_column_list(array_column: str) -> Column:
        return array_join(sort_array(array_column), ",").alias(array_column)

    declared_columns = create_map(
        *(
            lit(item)
            for dataset, columns in DATASET_COLUMNS.items()
            for item in (dataset, list(columns))
        )
    )
    headers = with_header(drop_files.filter(col("dataset").isin(*DATASET_COLUMNS)))
    header_diffs = headers.withColumn(
        "declared", declared_columns[col("dataset")]
    ).selectExpr(
        "file_path",
        "dataset",
        "array_except(declared, header) AS missing_columns",
        "array_except(header, declared) AS extra_columns",
        "array_intersect(header, declared) != array_intersect(declared, header) AS reordered",
    )
    drifted = header_diffs.filter(
        "size(missing_columns) > 0 OR size(extra_columns) > 0 OR reordered"
    )
    return drifted.select(
        "file_path",
        "dataset",
        format_column_list("missing_columns"),
        format_column_list("extra_columns"),
        "reordered",
    )


def validate_records(drop_files: DataFrame) -> DataFrame:
    """Add a ``verdict`` to the ``parse_text_records`` output. Empty fields and missing or extra columns are allowed."""
    verdict = when(~col("fits_header"), WRONG_FIELD_COUNT)
    for name, data_type in _COLUMN_TYPES.items():
        if data_type != "string":
            verdict = verdict.when(
                col(name).isNotNull() & parse_value(col(name), data_type).isNull(),
                BAD_VALUE,
            )
    records = parse_text_records(
        drop_files.select("file_path", "dataset", "content"), _COLUMN_TYPES
    )
    return records.withColumn("verdict", verdict.otherwise(ACCEPTED))


def validate_and_write_records(
    drop_files: DataFrame, accepted_dir: str, quarantine_path: str
) -> DataFrame:
    """Write valid records with their declared types to ``<accepted_dir>/<dataset>`` and quarantine the rest.

    Returns one row per file with the record count for each verdict.
    """
    spark = drop_files.sparkSession
    with temporary_folder(spark) as temp_dir:
        records = materialize(validate_records(drop_files), f"{temp_dir}/records")
        outputs = {
            f"{accepted_dir}/{dataset}": _select_accepted_records(records, dataset)
            for dataset in DATASET_COLUMNS
        }
        outputs[quarantine_path] = records.filter(
            col("verdict") != ACCEPTED
        ).selectExpr("file_path", "dataset", "record AS content", "verdict AS reason")
        run_concurrently(
            spark, {path: partial(lake.save, df, path) for path, df in outputs.items()}
        )
        counts = records.groupBy("file_path").agg(
            count("*").alias("record_count"),
            *(
                count_if(col("verdict") == verdict).alias(verdict)
                for verdict in (ACCEPTED, WRONG_FIELD_COUNT, BAD_VALUE)
            ),
        )
        return materialize(
            drop_files.select("file_path", "dataset")
            .join(counts, "file_path", "left")
            .fillna(0)
        )


def _select_accepted_records(records: DataFrame, dataset: str) -> DataFrame:
    accepted_records = records.filter(
        (col("verdict") == ACCEPTED) & (col("dataset") == dataset)
    )
    return accepted_records.select("file_path", *typed_columns(dataset))
