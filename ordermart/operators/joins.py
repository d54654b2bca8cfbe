"""Skew-tolerant joins and union helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ordermart.session import get_shuffle_partitions

_MAX_BROADCAST_HASHES = 4_000_000


def splittable_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. That rules out joins against a table just deduplicated or aggregated by
    the join key, and joins followed by an aggregation on that key, which leave a hot key in a single task.
    Adding a hash of the keys to the join condition gives the join a partitioning that no other operator shares.
    A side that turns out to be small is still broadcast.

    Key types must match on both sides. ``also`` is an additional join condition.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = xxhash64(*keys)
    left = left.withColumn("_key_hash", key_hash)
    right = right.withColumn("_key_hash", key_hash)
    if also is None:
        return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")
    right_names = {name: f"_right_{name}" for name in ("_key_hash", *keys)}
    conditions = [
        also,
        *(col(name) == col(right_name) for name, right_name in right_names.items()),
    ]
    return left.join(right.withColumnsRenamed(right_names), conditions, how).drop(
        "_key_hash", *right_names.values()
    )


def can_broadcast_hashes(key_count: int) -> bool:
    """Return whether this many key hashes can be broadcast. If not, ``with_possible_match`` flags every row."""
    return key_count <= _MAX_BROADCAST_HASHES


def with_possible_match(
    rows: DataFrame,
    lookup_keys: DataFrame,
    key: str,
    flag_column: str,
    key_count: int | None = None,
) -> DataFrame:
    """Add a ``flag_column`` that is false only if the row's ``key`` is absent from the materialized ``lookup_keys``.

    False positives are possible, but only flagged rows need to be shuffled for an exact join. The keys are broadcast
    as integer hashes, which are much smaller than string ids. If there are too many to broadcast, every row is flagged.
    Pass an upper bound as ``key_count`` to avoid counting the keys.
    """
    if not can_broadcast_hashes(
        lookup_keys.count() if key_count is None else key_count
    ):
        return rows.withColumn(flag_column, lit(True))
    hashes = lookup_keys.groupBy(F.hash(key).alias("_known_hash")).agg(
        lit(True).alias(flag_column)
    )
    joined = rows.join(broadcast(hashes), F.hash(key) == col("_known_hash"), "left")
    return joined.withColumn(flag_column, isnotnull(flag_column)).drop("_known_hash")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = 128
) -> DataFrame:
    """Inner-join on a many-to-many key, where the output is much larger than the input.

    Spark detects skew by input size and would process such a key in a single task. Instead, its left rows are
    hashed into tiles of about ``tile_rows`` rows, and its right rows are replicated to every tile.
    """
    tile_counts = (
        left.groupBy(key)
        .agg(ceil(count("*") / tile_rows).alias("_tiles"))
        .filter("_tiles > 1")
    )
    num_partitions = get_shuffle_partitions(left.sparkSession)
    num_tiles = coalesce("_tiles", lit(1))

    def partition_by_tile(rows: DataFrame, tile: Column) -> DataFrame:
        with_tile = splittable_join(rows, tile_counts, key, "left").withColumn(
            "_tile", tile
        )
        return with_tile.drop("_tiles").repartition(num_partitions, key, "_tile")

    tiled_left = partition_by_tile(left, pmod(xxhash64(*left.columns), num_tiles))
    replicated_right = partition_by_tile(
        right, explode(sequence(lit(0), num_tiles - 1))
    )
    return tiled_left.join(replicated_right, [key, "_tile"]).drop("_tile")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply ``union_all``, adding a leading ``label_column`` with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
