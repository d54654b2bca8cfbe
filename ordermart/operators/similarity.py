"""Set similarity join that avoids an all-pairs comparison.

MinHash locality-sensitive hashing (LSH) assigns similar sets to a common bucket. Small buckets generate all their
pairs. Large buckets use prefix filtering, which pairs only sets that share one of their rarest tokens and adds no false
negatives. A bitmap filter prunes most candidates as they are generated, and the rest are verified exactly.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    first,
    md5,
    row_number,
    size,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from ordermart.operators.joins import splittable_join, tiled_join
from ordermart.scratch import materialize
from ordermart.session import get_shuffle_partitions

LARGE_BUCKET_THRESHOLD = 64

# Target per-band collision probability for a pair exactly at the threshold. Determines the hashes per band.
_BAND_HIT_RATE = 0.17
# Prevents floating-point error from excluding a pair exactly at the threshold.
_EPSILON = 1e-9


def find_similar_pairs(
    records: DataFrame,
    threshold: float,
    miss_rate: float = 0.005,
    crowded_bucket: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return pairs ``id_a`` < ``id_b`` whose ``tokens`` have a Jaccard ``similarity`` of at least ``threshold``.

    ``records`` must have a unique ``id`` and ``tokens``, a sorted array of distinct strings. Identical sets are
    processed once and always matched. For other pairs, the false negative rate is at most ``miss_rate`` at the
    threshold and decreases as similarity increases. All returned similarities are exact.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    fingerprint = unhex(md5(to_json("tokens")))
    records = materialize(records.withColumn("set_id", fingerprint)).filter(
        "size(tokens) > 0"
    )
    sets = materialize(
        records.groupBy("set_id").agg(
            first("tokens").alias("tokens"), count("*").alias("copies")
        )
    )
    matches = sets.filter("copies > 1").selectExpr(
        "set_id AS set_a", "set_id AS set_b", "1D AS similarity"
    )
    if threshold < 1:
        candidates = _generate_candidate_pairs(
            sets, threshold, miss_rate, crowded_bucket
        )
        matches = matches.unionByName(
            _compute_jaccard_similarity(candidates, sets).filter(
                col("similarity") >= threshold
            )
        )

    with_first_id = splittable_join(
        materialize(matches),
        records.selectExpr("set_id AS set_a", "id AS first_id"),
        "set_a",
    )
    pairs = tiled_join(
        with_first_id, records.selectExpr("set_id AS set_b", "id AS second_id"), "set_b"
    )
    return pairs.filter("set_a != set_b OR first_id < second_id").selectExpr(
        "least(first_id, second_id) AS id_a",
        "greatest(first_id, second_id) AS id_b",
        "similarity",
    )


def _generate_candidate_pairs(
    sets: DataFrame, threshold: float, miss_rate: float, crowded_bucket: int
) -> DataFrame:
    buckets = materialize(_compute_lsh_buckets(sets, threshold, miss_rate))
    bucket_sizes = (
        buckets.groupBy("bucket").agg(count("*").alias("members")).filter("members > 1")
    )
    signatures = sets.select("set_id", _bitmap_signature().alias("outline"))
    members = materialize(
        splittable_join(buckets, bucket_sizes, "bucket").join(signatures, "set_id")
    )

    small_buckets = members.filter(col("members") <= crowded_bucket).select(
        "bucket", "outline"
    )
    pairs = (
        small_buckets.toDF("bucket", "smaller")
        .join(small_buckets.toDF("bucket", "larger"), "bucket")
        .drop("bucket")
    )
    large_buckets = members.filter(col("members") > crowded_bucket)
    if not large_buckets.isEmpty():
        pairs = pairs.unionByName(
            _apply_prefix_filter(large_buckets.join(sets, "set_id"), threshold)
        )
    candidates = pairs.filter(
        (col("smaller") < col("larger")) & _passes_similarity_bounds(threshold)
    )
    return candidates.selectExpr(
        "smaller.set_id AS set_a", "larger.set_id AS set_b"
    ).distinct()


def _compute_lsh_buckets(
    sets: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    hashes_per_band = min(max(round(math.log(_BAND_HIT_RATE, threshold)), 1), 16)
    num_bands = math.ceil(math.log(miss_rate, 1 - threshold**hashes_per_band))
    num_partitions = get_shuffle_partitions(sets.sparkSession)
    # Partition by set before exploding, so the exploded rows are aggregated without another shuffle.
    tokens = sets.repartition(num_partitions, "set_id").select(
        "set_id", explode("tokens").alias("token")
    )
    hashed = tokens.withColumn("token", xxhash64("token"))
    banded = hashed.withColumn("band", expr(f"explode(sequence(1, {num_bands}))"))
    minhashes = ", ".join(
        f"min(xxhash64(token, band, {seed}))" for seed in range(hashes_per_band)
    )
    return (
        banded.groupBy("set_id", "band")
        .agg(expr(f"xxhash64({minhashes}) AS bucket"))
        .drop("band")
    )


def _bitmap_signature() -> Column:
    """Build a struct of a set's size, id and a 64-bit mask where each token flips one bit. Signatures sort by size."""
    mask = expr(
        "aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft(1L, hash(token) & 63))"
    )
    return struct(size("tokens").alias("size"), "set_id", mask.alias("mask"))


def _passes_similarity_bounds(threshold: float) -> Column:
    """Return whether a pair passes the length and bitmap filters (Sandes et al., 2020).

    The size difference and the masks' Hamming distance are both lower bounds on the number of differing tokens.
    """
    min_distance = expr(
        "greatest(larger.size - smaller.size, bit_count(larger.mask ^ smaller.mask))"
    )
    return min_distance <= expr("larger.size + smaller.size") * (
        (1 - threshold) / (1 + threshold) + _EPSILON
    )


def _apply_prefix_filter(members: DataFrame, threshold: float) -> DataFrame:
    """Pair the sets in each bucket that share one of their rarest tokens (prefix filtering, Xiao et al., 2008)."""
    tokens = members.select(
        "bucket", "set_id", "outline", explode("tokens").alias("token")
    )
    # Include the bucket in the hash so that token counts and joins are scoped to a bucket.
    tokens = tokens.withColumn("token", xxhash64("bucket", "token"))
    frequency_window = Window.partitionBy("bucket", "set_id").orderBy("count", "token")
    with_counts = splittable_join(tokens, tokens.groupBy("token").count(), "token")
    ranked = with_counts.withColumn("rank", row_number().over(frequency_window))

    def select_prefix(rows: DataFrame, min_overlap_ratio: float) -> DataFrame:
        return rows.filter(
            col("rank") <= col("outline.size") * (1 - min_overlap_ratio + _EPSILON) + 1
        )

    probe_prefix = materialize(select_prefix(ranked, threshold).filter("count > 1"))
    index_prefix = select_prefix(probe_prefix, 2 * threshold / (1 + threshold))
    sides = index_prefix.selectExpr(
        "token", "outline AS smaller"
    ), probe_prefix.selectExpr("token", "outline AS larger")
    return tiled_join(*sides, "token").drop("token")


def _compute_jaccard_similarity(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        tokens = sets.selectExpr(f"set_id AS set_{side}", f"tokens AS {side}")
        candidates = splittable_join(candidates, tokens, f"set_{side}")
    return candidates.withColumn(
        "shared", expr("size(array_intersect(a, b))")
    ).selectExpr(
        "set_a", "set_b", "shared / (size(a) + size(b) - shared) AS similarity"
    )
