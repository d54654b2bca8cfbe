"""Parse CSV file drops from branch shops: many small files, each with its own header.

Spark's CSV reader applies one header to all files. Here each file is a row with ``file_path``, ``dataset``
and ``content``, and column expressions split it into records and map fields using that file's header.
Each file is parsed in a single task, so use ``csv_files`` for gigabyte-scale extracts.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    transform,
    url_decode,
    when,
)

from ordermart import files
from ordermart.functions.text import parse_value
from ordermart.schemas import DATASET_COLUMNS
from ordermart.scratch import materialize

# Possessive quantifiers keep matching linear. The closing quote may be missing in a truncated file.
# A record cannot start with a line break or a byte-order mark, so both are skipped.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n\uFEFF]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def read_drop_folder(
    spark: SparkSession, drop_dir: str, dataset: str, streaming: bool = False
) -> DataFrame:
    """Recursively read ``<dataset>*.csv`` as one row per file, with paths relative to ``drop_dir``."""
    reader = spark.readStream if streaming else spark.read
    files_df = reader.text(
        drop_dir,
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter=f"{dataset}*.csv",
    )
    root_pattern = rf"\A[^/]*(?://[^/]*)?\Q{files.to_uri_path(spark, drop_dir)}\E/"
    encoded_path = regexp_replace("_metadata.file_path", root_pattern, "")
    return files_df.select(
        url_decode(replace(encoded_path, lit("+"), lit("%2B"))).alias("file_path"),
        lit(dataset).alias("dataset"),
        col("value").alias("content"),
    )


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unquoted = regexp_replace(field, rf'\A"({_QUOTED_TEXT_PATTERN})"?', "$1")
        return when(
            field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
        ).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )


def with_header(files_df: DataFrame) -> DataFrame:
    """Add a ``header`` array of lowercase column names from each file's first record (empty for an empty file)."""
    raw_header_df = files_df.withColumn(
        "header", lower(regexp_extract("content", _RECORD_PATTERN, 0))
    )
    header = col("header")
    return raw_header_df.withColumn(
        "header", when(header == "", array()).otherwise(_fields(header))
    )


def parse_text_records(files_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return one row per data record, with the file's metadata and a string column for each name in ``columns``.

    Fields that are empty or missing from the header or record are null. ``record`` holds the raw record,
    and ``fits_header`` indicates whether its field count matches the header's.
    """
    columns = list(columns)
    metadata_columns = [name for name in files_df.columns if name != "content"]
    indexed_df = with_header(files_df).selectExpr(
        *metadata_columns,
        "content",
        "size(header) AS width",
        *(
            f"CAST(array_position(header, '{name}') - 1 AS int) AS {name}"
            for name in columns
        ),
    )
    records_df = indexed_df.select(
        *metadata_columns,
        "width",
        *columns,
        posexplode(regexp_extract_all("content", lit(_RECORD_PATTERN), 0)).alias(
            "record_number", "record"
        ),
    )
    parsed_df = records_df.filter("record_number > 0").withColumn(
        "fields", _fields(col("record"))
    )
    return parsed_df.selectExpr(
        *metadata_columns,
        "record",
        "size(fields) = width AS fits_header",
        *(f"nullif(get(fields, {name}), '') AS {name}" for name in columns),
    )


def typed_columns(dataset: str) -> list[Column]:
    """Return expressions that parse the strings from ``parse_text_records`` into the dataset's declared types."""
    return [
        parse_value(col(name), data_type).alias(name)
        for name, data_type in DATASET_COLUMNS[dataset].items()
    ]


def parse_typed_records(files_df: DataFrame, dataset: str) -> DataFrame:
    """Parse a dataset's files into typed records with their ``file_path``. Unparseable values become null."""
    dataset_files_df = files_df.filter(col("dataset") == dataset).select(
        "file_path", "content"
    )
    return parse_text_records(dataset_files_df, DATASET_COLUMNS[dataset]).select(
        "file_path", *typed_columns(dataset)
    )


def deduplicate_files(files_df: DataFrame) -> DataFrame:
    """Deduplicate files by dataset and content, keeping the one whose path sorts first.

    Files are compared by SHA-256 digest, so finding duplicates does not shuffle their contents.
    """
    digests_df = materialize(
        files_df.select("file_path", "dataset", sha2("content", 256).alias("digest"))
    )
    originals_df = digests_df.groupBy("dataset", "digest").agg(
        F.min("file_path").alias("file_path")
    )
    duplicates_df = materialize(
        digests_df.select("file_path").join(originals_df, "file_path", "left_anti")
    )
    return files_df.join(duplicates_df, "file_path", "left_anti")
