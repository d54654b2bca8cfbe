"""Replace long string IDs with integer surrogate keys for a narrower fact table and cheaper joins."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from ordermart.operators.joins import splittable_join, union_all
from ordermart.operators.scans import sum_before, with_scans
from ordermart.scratch import materialize, scratch_scope
from ordermart.sources import lake

UNKNOWN_MEMBER_KEY = 0


class SurrogateKeyMap:
    """A persistent mapping from IDs to immutable surrogate keys starting at 1. Not safe for concurrent writers."""

    def __init__(self, spark: SparkSession, path: str, id_column: str, key_column: str):
        self._spark = spark
        self._path = path
        self._id = id_column
        self._key = key_column

    def read(self) -> DataFrame:
        """Return all registered IDs with their surrogate keys."""
        return lake.read_if_present(
            self._spark, self._path, f"{self._id} string, {self._key} bigint"
        )

    def register(self, *tables: DataFrame) -> None:
        """Assign sequential keys to the unregistered IDs in these tables, in ID order.

        Pass the fact table as well as the dimension. Late-arriving dimension members then get their keys
        immediately, so no fact rows need rewriting when the dimension row arrives.
        """
        existing_keys = self.read()
        max_key = existing_keys.agg(F.max(self._key)).first()[0] or UNKNOWN_MEMBER_KEY
        ids = union_all(df.select(self._id) for df in tables).dropna().distinct()
        with scratch_scope(self._spark):
            new_ids = materialize(ids.join(existing_keys, self._id, "left_anti"))
            numbered = with_scans(new_ids, [], [self._id], ids_ahead=sum_before(lit(1)))
            new_keys = numbered.select(
                self._id, (col("ids_ahead") + max_key + 1).alias(self._key)
            )
            lake.save(new_keys, self._path, mode="append")

    def short_code(self) -> Column:
        """Return a null-preserving hash of the ID, verified to be collision-free across all registered IDs."""
        for seed in count():
            id_hash = when(isnotnull(self._id), xxhash64(lit(seed), self._id))
            if (
                self.read()
                .groupBy(id_hash)
                .agg(count_distinct(self._id).alias("ids"))
                .filter("ids > 1")
                .isEmpty()
            ):
                return id_hash

    def with_keys(self, df: DataFrame, id_hash: Column | None = None) -> DataFrame:
        """Replace IDs with surrogate keys. Null IDs map to ``UNKNOWN_MEMBER_KEY`` and unregistered IDs to null.

        If all IDs are registered, the ID column may hold their ``short_code``; pass that expression as ``id_hash``.
        """
        key = (
            when(isnull(self._id), UNKNOWN_MEMBER_KEY)
            .otherwise(col(self._key))
            .alias(self._key)
        )
        lookup = (
            self.read()
            if id_hash is None
            else self.read().withColumn(self._id, id_hash)
        )
        joined = splittable_join(df, lookup, self._id, "left")
        return joined.select(
            *(key if name == self._id else name for name in df.columns)
        )


def add_surrogate_keys(
    fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, key_dir: str
) -> DataFrame:
    """Register new IDs in the key maps in ``key_dir`` and return the fact with ``customer_key`` and ``product_key``."""
    key_maps, id_hashes = {}, {}
    for entity, dimension in (("customer", dim_customer), ("product", dim_product)):
        key_map = SurrogateKeyMap(
            fact.sparkSession,
            f"{key_dir}/{entity}_keys",
            f"{entity}_id",
            f"{entity}_key",
        )
        key_map.register(dimension, fact)
        key_maps[f"{entity}_id"], id_hashes[f"{entity}_id"] = (
            key_map,
            key_map.short_code(),
        )
    # Hash both ID columns before the first lookup to avoid shuffling the long strings with every fact row.
    keyed_fact = fact.withColumns(id_hashes)
    for id_column, key_map in key_maps.items():
        keyed_fact = key_map.with_keys(keyed_fact, id_hashes[id_column])
    return keyed_fact
