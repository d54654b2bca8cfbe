"""A persistent index for key lookups across batches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from ordermart.operators.bloom import build_bloom_filter
from ordermart.schemas import create_empty_df
from ordermart.sources.lake import PartitionedDataset

_BUCKET = "key_bucket"
_ROWS_PER_BUCKET = 2_000_000


def compute_num_buckets(df: DataFrame) -> int:
    """Return the number of buckets needed to index ``df``, based on its row count."""
    return max(math.ceil(df.count() / _ROWS_PER_BUCKET), 1)


class KeyIndex:
    """An index hash-partitioned by key. A lookup reads only the buckets that its keys hash to."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, buckets: int
    ):
        """Open the index. An existing index keeps its stored bucket count and ignores ``buckets``."""
        self.dataset = PartitionedDataset(spark, path, _BUCKET, "int")
        self._schema = schema
        self._key = key
        self._buckets = int(self.dataset.latest_mark("buckets") or buckets)

    def add(self, df: DataFrame, **markers: str) -> None:
        """Append rows and record ``markers`` in one all-or-nothing write."""
        self.dataset.append(self._bucketed(df), buckets=str(self._buckets), **markers)

    def candidates_for(self, batch_df: DataFrame) -> DataFrame:
        """Return all rows with a key in ``batch_df``, plus any false positives. The batch should be cheap to read."""
        if not self.dataset.has_partitions():
            return create_empty_df(self.dataset.spark, self._schema)
        if self._buckets == 1:
            return self.dataset.read().drop(_BUCKET)
        pruned_df = self.dataset.read(
            self.dataset.partitions_of(self._bucketed(batch_df))
        )
        return pruned_df.drop(_BUCKET).transform(
            build_bloom_filter(batch_df, self._key)
        )

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            _BUCKET, pmod(xxhash64(self._key), lit(self._buckets)).cast("int")
        )
