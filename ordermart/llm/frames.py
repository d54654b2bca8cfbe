"""DataFrame helpers shared by the text operators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct

from ordermart.operators.dedupe import top_per_group
from ordermart.scratch import materialize
from ordermart.session import default_settings

_BROADCAST_ROWS = 500_000
# Clean up shuffle files once a table is written: they are never read again and can be as large as the corpus.
_MATERIALIZE_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage, so it survives executor loss, and clean up its shuffle files."""
    with default_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df, path)


def broadcast_if_small(
    df: DataFrame, gathered_from: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint if the row count is within the threshold; otherwise leave ``df`` to be shuffled.

    The threshold assumes a few numeric columns. For a table of collected arrays, pass the pre-aggregation
    DataFrame as ``gathered_from`` to count its rows instead.
    """
    row_count = (df if gathered_from is None else gathered_from).count()
    return broadcast(df) if row_count <= _BROADCAST_ROWS else df


def deduplicate_by_id(df: DataFrame, key: str, content_col: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the smallest ``content_col`` per key, nulls last.

    Checks for duplicate keys first, to avoid shuffling the full table when they are already unique.
    """
    valid_df = df.filter(col(key).isNotNull())
    if valid_df.groupBy(key).count().filter("count > 1").isEmpty():
        return valid_df
    nested_df = valid_df.select(col(key).alias("id"), struct("*").alias("row"))
    order_by = [col("row")[content_col].asc_nulls_last(), col("row").cast("string")]
    return top_per_group(nested_df, ["id"], order_by, 1).select("row.*")


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, deduplicated with ``deduplicate_by_id``. Null texts become empty strings."""
    deduplicated = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    return deduplicated.select("doc_id", coalesce("text", lit("")).alias("text"))
