"""Build a suffix array by prefix doubling in Spark SQL, and find its longest common prefix (LCP) intervals.

The input has one row per symbol: ``doc_id``, ``position`` and ``symbol``, a non-negative long.
A repeated substring cannot contain a symbol that occurs only once, so unique symbols split the documents into
*segments*, and each suffix stops at the end of its segment.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ordermart.llm.frames import stored
from ordermart.operators.joins import splittable_join, union_all
from ordermart.operators.scans import (
    max_before,
    sum_before,
    with_scans,
    with_window_scans,
)
from ordermart.session import get_shuffle_partitions

_MAX_SYMBOL = (1 << 63) - 1
_SEGMENT_KEYS = ("doc_id", "stop")
_DIAGONAL_KEYS = ("doc_id", "other_id", "shift")


def find_candidate_suffixes(symbols: DataFrame, min_length: int) -> DataFrame:
    """Return the rows in segments of at least ``min_length``, with the segment's ``stop`` and a suffix hash, ``tail``."""
    repeated_symbols = (
        symbols.groupBy("symbol").count().filter("count > 1").select("symbol")
    )
    occurrences = splittable_join(symbols, repeated_symbols, "symbol", "left_semi")
    # Gaps and islands: the number of unique symbols before a row is constant within its segment.
    segment_id = col("position") - row_number().over(
        Window.partitionBy("doc_id").orderBy("position")
    )
    segment_window = Window.partitionBy("doc_id", "gaps")
    segment_columns = {
        "stop": F.max("position").over(segment_window) + 1,
        "size": count("*").over(segment_window),
    }
    segments = (
        occurrences.withColumn("gaps", segment_id)
        .withColumns(segment_columns)
        .filter(col("size") >= min_length)
    )
    suffix_window = segment_window.orderBy(desc("position")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    suffix_hash = (
        bit_xor(xxhash64("symbol", expr("stop - position")))
        .over(suffix_window)
        .alias("tail")
    )
    return stored(segments.select("doc_id", "position", "symbol", "stop", suffix_hash))


def sort_suffixes(suffixes: DataFrame) -> DataFrame:
    """Assign each suffix a ``rank``, the count of smaller suffixes, so that equal suffixes share a rank.

    Each iteration sorts the groups that share their first ``prefix_length`` symbols by the rank of the suffix
    ``prefix_length`` positions ahead (Manber and Myers, 1993). A group of equal suffixes is marked ``settled``, and
    fully settled segments are excluded from later iterations. ``agreed`` is the prefix length at which a rank split
    from the previous one: their LCP is at least that length and less than twice that length.
    """
    suffix_count = suffixes.count()
    initial_columns = {
        "rank": lit(0).cast("long"),
        "agreed": lit(0),
        "settled": lit(False),
    }
    pending = suffixes.withColumnRenamed("symbol", "key").withColumns(initial_columns)
    finished = []
    prefix_length = 0
    max_key = _MAX_SYMBOL
    while not finished or not pending.isEmpty():
        refined = _refine_ranks(pending, prefix_length, max_key)
        prefix_length = max(2 * prefix_length, 1)
        max_key = suffix_count
        segment_window = Window.partitionBy(*_SEGMENT_KEYS)
        sort_key = lead("rank", prefix_length, -1).over(
            segment_window.orderBy("position")
        )
        ranked = stored(
            refined.withColumns(
                {"key": sort_key, "done": bool_and("settled").over(segment_window)}
            )
        )
        finished.append(
            ranked.filter("done").select("doc_id", "position", "stop", "rank", "agreed")
        )
        pending = ranked.filter("NOT done").drop("done")
    return union_all(finished)


def compute_lcp(ranked: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Return each ``rank`` with its ``copies`` count, ``length``, first occurrence and ``lcp`` with the previous rank.

    Adjacent suffixes in the suffix array usually remain adjacent when advanced by one symbol, and their match ends
    at the same position. Only the last pair of each such run is compared symbol by symbol (Kärkkäinen et al., 2009).
    """
    ranks = stored(
        ranked.groupBy("rank", "agreed", expr("stop - position").alias("length"))
        .agg(
            count("*").alias("copies"),
            F.min(struct("doc_id", "position")).alias("first"),
        )
        .select("rank", "agreed", "length", "copies", "first.*")
    )
    predecessors = ranks.selectExpr(
        "rank + copies AS rank",
        "doc_id AS other_id",
        "position AS other",
        "length AS limit",
    )
    diagonal_window = Window.partitionBy(*_DIAGONAL_KEYS).orderBy(desc("position"))
    is_reducible = lag("position").over(diagonal_window) <= expr("position + agreed")
    pairs = stored(
        ranks.filter("agreed > 0")
        .join(predecessors, "rank")
        .withColumns(
            {
                "shift": expr("other - position"),
                "limit": expr("least(limit, length, 2 * agreed - 1)"),
            }
        )
        .withColumn("compared", ~coalesce(is_reducible, lit(False)))
    )
    match_end = F.min("match_end").over(
        diagonal_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_match_ends = pairs.join(
        _find_match_ends(pairs.filter("compared"), suffixes), "rank", "left"
    )
    lcp_dfs = with_match_ends.withColumn(
        "lcp", match_end - col("position")
    ), ranks.filter("agreed = 0")
    return union_all(lcp_dfs).select(
        "rank", "copies", "length", "doc_id", "position", zeroifnull("lcp").alias("lcp")
    )


def find_lcp_intervals(lcp_df: DataFrame, min_length: int) -> DataFrame:
    """Map each ``rank`` to its maximal interval of suffixes that share a prefix of at least ``min_length`` symbols.

    ``depth`` is the length of the prefix common to all suffixes in the interval. ``source_id`` and
    ``source_position`` locate the earliest of them.
    """
    interval_start = when(col("lcp") < min_length, col("rank"))
    candidates = stored(lcp_df.filter(col("length") >= min_length))
    members = with_scans(candidates, [], ["rank"], opened=max_before(interval_start))
    members = members.withColumn("interval", coalesce(interval_start, "opened"))
    intervals = members.groupBy("interval").agg(
        F.min(when(interval_start.isNull(), col("lcp")).otherwise(col("length"))).alias(
            "depth"
        ),
        F.min(
            struct(
                col("doc_id").alias("source_id"),
                col("position").alias("source_position"),
            )
        ).alias("first"),
    )
    return splittable_join(members, intervals, "interval").select(
        "rank", "depth", "first.*"
    )


def _refine_ranks(suffixes: DataFrame, prefix_length: int, max_key: int) -> DataFrame:
    """Increase each unsettled rank by the number of rows in its group with a smaller ``key``.

    To avoid skew, rows are counted before the shuffle and each group's prefix sum is split into key ranges (zones),
    so that no single task handles a whole group with many rows or many keys.
    """
    zone_size = max_key // max(get_shuffle_partitions(suffixes.sparkSession), 2) + 1
    unsettled = suffixes.filter("NOT settled").withColumn(
        "zone", expr(f"key div {zone_size}")
    )
    zone_offsets = with_window_scans(
        unsettled.groupBy("rank", "zone").count(),
        ["rank"],
        ["zone"],
        far=sum_before("count"),
    )
    key_groups = unsettled.groupBy("rank", "zone", "key").agg(
        count("*").alias("size"), (F.min("tail") == F.max("tail")).alias("alike")
    )
    key_groups = with_window_scans(
        key_groups, ["rank", "zone"], ["key"], near=sum_before("size")
    )
    rank_offsets = key_groups.join(zone_offsets, ["rank", "zone"]).selectExpr(
        "rank", "key", "far + near AS smaller", "alike"
    )
    return splittable_join(suffixes, rank_offsets, ["rank", "key"], "left").selectExpr(
        *_SEGMENT_KEYS,
        "position",
        "tail",
        "rank + zeroifnull(smaller) AS rank",
        f"if(smaller > 0, {prefix_length}, agreed) AS agreed",
        "settled OR alike AS settled",
    )


def _find_match_ends(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Find the first mismatch of each suffix pair by comparing the symbols at offsets ``agreed`` through ``limit``."""
    comparisons = pairs.selectExpr(
        "rank",
        *_DIAGONAL_KEYS,
        "position + limit AS last",
        "explode(sequence(position + agreed, position + limit)) AS at",
    ).withColumn("other", expr("at + shift"))
    symbols = suffixes.select("doc_id", "position", "symbol")
    comparisons = comparisons.join(
        symbols.toDF("doc_id", "at", "ours"), ["doc_id", "at"], "left"
    )
    comparisons = comparisons.join(
        symbols.toDF("other_id", "other", "theirs"), ["other_id", "other"], "left"
    )
    return (
        comparisons.filter("at = last OR ours != theirs")
        .groupBy("rank")
        .agg(F.min("at").alias("match_end"))
    )
