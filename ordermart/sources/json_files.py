"""JSON Lines exports: UTF-8 text with one document per line."""

from pyspark.sql import DataFrame

from ordermart import files
from ordermart.sources import lake

_JSON_OPTIONS = {
    "lineSep": "\n",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def publish_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a JSON export and return a scan of it. The old export is kept until the new one is fully staged.

    Nulls are written explicitly, and timestamps are UTC with microsecond precision. Malformed records fail the read.
    """
    spark = df.sparkSession
    with lake.staging_folder(spark, files.get_parent_dir(spark, path)) as staging_dir:
        df.write.options(**_JSON_OPTIONS).json(
            f"{staging_dir}/documents", ignoreNullFields=False
        )
        df.limit(0).write.json(path, mode="overwrite")
        lake.move_data_files(spark, f"{staging_dir}/documents", path)
    return spark.read.options(**_JSON_OPTIONS).json(path, df.schema, mode="FAILFAST")
