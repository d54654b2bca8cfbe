"""Exact frequent pair and frequent itemset mining for baskets of any size."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    inline_outer,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from ordermart.operators.dedupe import top_per_group
from ordermart.operators.joins import splittable_join, tiled_join, union_all
from ordermart.operators.skew import find_hot_keys
from ordermart.scratch import materialize
from ordermart.session import run_concurrently

LARGE_BASKET_THRESHOLD = 64
_PAIR_COLUMNS = ["item_a", "item_b"]


class Baskets(NamedTuple):
    """Materialized baskets, split by size.

    ``small`` has one row per basket with a sorted ``items`` array. ``large`` has one row per basket and ``item``.
    """

    small: DataFrame
    large: DataFrame

    def members(self) -> DataFrame:
        """Return one row per ``basket`` and ``item``."""
        return self.small.selectExpr("basket", "explode(items) AS item").union(
            self.large.select("basket", "item")
        )

    def ids(self) -> DataFrame:
        """Return the distinct ``basket`` ids."""
        return self.small.select("basket").union(self.large.select("basket").distinct())


class PairBlocks(NamedTuple):
    """All frequent pairs, with those that occur only in large baskets compressed into blocks.

    Attributes:
        pairs: Frequent pairs ``item_a`` < ``item_b`` that co-occur in a small basket, with their total ``support``
            and the portion of it that is also counted in ``blocks`` (``in_block``).
        kinds: Maps each ``item`` of a large basket to its ``kind``, the equivalence class of items that appear in
            exactly the same large baskets.
        blocks: The large-basket ``support`` between any item of ``kind`` and any other item of ``other_kind``.
            Includes both directions and pairs within a kind.
    """

    pairs: DataFrame
    kinds: DataFrame
    blocks: DataFrame


def build_baskets(
    basket_items: DataFrame,
    basket_ids: DataFrame | None = None,
    large_basket: int = LARGE_BASKET_THRESHOLD,
) -> Baskets:
    """Build and materialize baskets from (``basket``, ``item``) rows, ignoring nulls and duplicates.

    If ``basket_ids`` is given, only those baskets are kept. No array holds more than ``large_basket`` items.
    """
    basket_items = basket_items.select("basket", "item").dropna()
    large_sizes = find_hot_keys(basket_items, "basket", large_basket)
    items = sort_array(collect_set("item")).alias("items")
    small = (
        splittable_join(basket_items, large_sizes, "basket", "left_anti")
        .groupBy("basket")
        .agg(items)
    )
    if basket_ids is not None:
        small = small.join(basket_ids.distinct(), "basket")
        large_sizes = splittable_join(basket_ids, large_sizes, "basket").distinct()
    large = splittable_join(basket_items, large_sizes, "basket").distinct()
    jobs = {"small": partial(materialize, small), "large": partial(materialize, large)}
    return Baskets(**run_concurrently(basket_items.sparkSession, jobs))


def frequent_pairs(baskets: Baskets, min_support: int) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` found in at least ``min_support`` baskets, with their ``support``."""
    return _PairSearch(baskets, min_support).frequent_pairs()


def build_pair_blocks(baskets: Baskets, min_support: int) -> PairBlocks:
    """Compute ``frequent_pairs`` in block form, which avoids quadratic output from a few very large baskets."""
    checksums = [bit_xor(xxhash64(lit(seed), "basket")) for seed in range(2)]
    signatures = baskets.large.groupBy("item").agg(
        count("*").alias("baskets"), array(*checksums).alias("checksum")
    )
    kind_ids = signatures.groupBy("baskets", "checksum").agg(
        F.min("item").alias("kind")
    )
    kinds = materialize(
        splittable_join(signatures, kind_ids, ["baskets", "checksum"]).select(
            "item", "kind", "baskets"
        )
    )
    representatives = kinds.filter("item = kind")
    kind_baskets = Baskets(
        baskets.small.limit(0),
        splittable_join(baskets.large, representatives, "item", "left_semi"),
    )
    search = _PairSearch(kind_baskets, min_support)

    def build_blocks() -> DataFrame:
        symmetrize_expr = (
            "stack(2, item_a, item_b, item_b, item_a) AS (kind, other_kind)"
        )
        same_kind = representatives.filter(col("baskets") >= min_support).select(
            "kind", "item", "baskets"
        )
        return materialize(
            search.frequent_pairs()
            .selectExpr(symmetrize_expr, "support")
            .union(same_kind)
        )

    def build_pairs() -> DataFrame:
        pair_counts = _count_small_basket_pairs(baskets.small, kinds, search).filter(
            col("support") >= min_support
        )
        in_block_expr = f"IF(in_large >= {min_support}, in_large, 0) AS in_block"
        return materialize(
            pair_counts.selectExpr(*_PAIR_COLUMNS, "support", in_block_expr)
        )

    results = run_concurrently(
        kinds.sparkSession, {"pairs": build_pairs, "blocks": build_blocks}
    )
    return PairBlocks(kinds=kinds.drop("baskets"), **results)


def find_frequent_itemsets(baskets: Baskets, min_support: int) -> DataFrame:
    """Return all itemsets of two or more sorted ``items`` with a ``support`` of at least ``min_support`` baskets.

    Itemsets are extended level by level, as in Eclat: two frequent itemsets in the same basket that differ only
    in their last item form a candidate. Each itemset starts with its lowest-degree item in the frequent pair
    graph, which avoids the candidate explosion of using a very popular item as a prefix.
    """
    search = _PairSearch(baskets, min_support)
    pairs = materialize(search.frequent_pairs())
    levels = [pairs.select(array(*_PAIR_COLUMNS).alias("items"), "support")]
    occurrences = splittable_join(
        search.occurrences(pairs), _orient_pairs_by_degree(pairs), _PAIR_COLUMNS
    )
    while True:
        keyed_items = materialize(
            occurrences.select(struct("basket", "prefix").alias("stem"), "item")
        )
        candidates = (
            tiled_join(
                keyed_items, keyed_items.withColumnRenamed("item", "next_item"), "stem"
            )
            .filter("item < next_item")
            .selectExpr(
                "stem.basket",
                "array_append(stem.prefix, item) AS prefix",
                "next_item AS item",
            )
        )
        candidate_counts = candidates.groupBy("prefix", "item").agg(
            count("*").alias("support")
        )
        itemsets = materialize(candidate_counts.filter(col("support") >= min_support))
        if itemsets.isEmpty():
            return union_all(levels)
        levels.append(
            itemsets.selectExpr(
                "sort_array(array_append(prefix, item)) AS items", "support"
            )
        )
        occurrences = splittable_join(
            candidates, itemsets, ["prefix", "item"], "left_semi"
        )


def _explode_item_pairs(small_baskets: DataFrame) -> DataFrame:
    exploded = small_baskets.select("*", posexplode("items").alias("index", "item_a"))
    return exploded.selectExpr(
        "basket", "item_a", "explode(slice(items, index + 2, size(items))) AS item_b"
    )


def _count_small_basket_pairs(
    small_baskets: DataFrame, kinds: DataFrame, kind_search: "_PairSearch"
) -> DataFrame:
    """Return small-basket pairs with their total ``support`` and their support in large baskets (``in_large``)."""
    pairs = materialize(
        _explode_item_pairs(small_baskets)
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("support"))
    )
    lookups = pairs.select(*_PAIR_COLUMNS)
    for side in ("a", "b"):
        lookups = splittable_join(
            lookups,
            kinds.toDF(f"item_{side}", f"kind_{side}", f"large_{side}"),
            f"item_{side}",
        )
    kind_exprs = "least(kind_a, kind_b) AS item_a", "greatest(kind_a, kind_b) AS item_b"
    lookups = materialize(
        lookups.selectExpr(
            "item_a AS first", "item_b AS second", *kind_exprs, "large_a AS shared"
        )
    )
    cross_kind = kind_search.shared_baskets(
        lookups.filter("item_a != item_b").drop("shared")
    )
    large_counts = union_all([lookups.filter("item_a = item_b"), cross_kind]).select(
        "first", "second", "shared", "shared"
    )
    counts = pairs.withColumn("in_large", lit(0)).union(large_counts)
    return counts.groupBy(*_PAIR_COLUMNS).agg(
        F.sum("support").alias("support"), F.sum("in_large").alias("in_large")
    )


def _orient_pairs_by_degree(pairs: DataFrame) -> DataFrame:
    """Split each pair into a ``prefix`` holding the lower-degree item, and the remaining ``item``."""
    degrees = (
        pairs.select(explode(array(*_PAIR_COLUMNS)).alias("item"))
        .groupBy("item")
        .count()
    )
    for side in ("a", "b"):
        pairs = splittable_join(
            pairs, degrees.toDF(f"item_{side}", f"partners_{side}"), f"item_{side}"
        )
    return pairs.selectExpr(
        *_PAIR_COLUMNS,
        "array(IF(partners_a <= partners_b, item_a, item_b)) AS prefix",
        "IF(partners_a <= partners_b, item_b, item_a) AS item",
    )


class _PairSearch:
    """Finds all frequent pairs without enumerating every pair in the large baskets.

    A small basket has a bounded number of pairs, but a large one may have billions, nearly all infrequent.
    Candidate generation therefore excludes each item from its ``min_support - 1`` largest such baskets (its
    ``withheld`` baskets). A frequent pair is still generated from the smallest basket that contains it.
    Only candidate pairs are then looked up in the withheld baskets.
    """

    def __init__(self, baskets: Baskets, min_support: int):
        if min_support < 1:
            raise ValueError("min_baskets must be at least 1")
        self._min_baskets = min_support
        self._large = baskets.large.select("basket", "item")
        largest = top_per_group(
            baskets.large, ["item"], [desc("key_rows"), "basket"], min_support - 1
        )
        self._withheld = materialize(
            largest.groupBy("item").agg(collect_list("basket").alias("withheld"))
        )
        is_withheld = expr("array_contains(withheld, basket)")
        pruned = materialize(
            splittable_join(
                self._large, self._withheld, "item", "left_anti", is_withheld
            )
        )
        large_pairs = tiled_join(
            pruned.toDF("basket", "item_a"), pruned.toDF("basket", "item_b"), "basket"
        )
        self._meetings = _explode_item_pairs(baskets.small).unionByName(
            large_pairs.filter("item_a < item_b")
        )

    def frequent_pairs(self) -> DataFrame:
        pairs = self._meetings.groupBy(*_PAIR_COLUMNS).agg(count("*").alias("meetings"))
        shortfall = self._min_baskets - col("meetings")
        for side in ("a", "b"):
            pairs = self._with_withheld(pairs, side).filter(
                (shortfall <= 0) | col(f"withheld_{side}").isNotNull()
            )
        counts = (
            self._look_up(pairs)
            .groupBy(*_PAIR_COLUMNS, "meetings")
            .agg(count("is_shared").alias("found"))
        )
        return counts.filter(col("found") >= shortfall).selectExpr(
            *_PAIR_COLUMNS, "meetings + found AS support"
        )

    def shared_baskets(self, pairs: DataFrame) -> DataFrame:
        """Return partial counts (``shared``) for each input row that sum to the support of its pair.

        The number of output rows per input row is bounded, regardless of item frequency.
        """
        counts = splittable_join(
            pairs,
            self._meetings.groupBy(*_PAIR_COLUMNS).agg(count("*").alias("shared")),
            _PAIR_COLUMNS,
        )
        return counts.unionByName(
            self._in_withheld(pairs).select(*pairs.columns, lit(1).alias("shared"))
        )

    def occurrences(self, pairs: DataFrame) -> DataFrame:
        """Return (``basket``, ``item_a``, ``item_b``) rows, guaranteed to be complete only for the given pairs."""
        return self._meetings.unionByName(
            self._in_withheld(pairs).select("basket", *_PAIR_COLUMNS)
        )

    def _in_withheld(self, pairs: DataFrame) -> DataFrame:
        return self._look_up(
            self._with_withheld(self._with_withheld(pairs, "a"), "b")
        ).filter("is_shared")

    def _with_withheld(self, pairs: DataFrame, side: str) -> DataFrame:
        return splittable_join(
            pairs,
            self._withheld.toDF(f"item_{side}", f"withheld_{side}"),
            f"item_{side}",
            "left",
        )

    def _look_up(self, pairs: DataFrame) -> DataFrame:
        """Look up each item of a pair in the other item's withheld baskets, keeping at least one row per pair."""
        probes = """
            concat(
                transform(withheld_a, basket -> struct(basket AS basket, item_b AS item)),
                transform(array_except(withheld_b, withheld_a), basket -> struct(basket AS basket, item_a AS item))
            )
        """
        members = self._large.withColumn("is_shared", lit(True))
        return splittable_join(
            pairs.select("*", inline_outer(expr(probes))),
            members,
            ["basket", "item"],
            "left",
        )
