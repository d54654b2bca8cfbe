"""Product recommendations based on association rules (market basket analysis)."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from ordermart.models.evaluation import EvaluationResult, get_last_training_day
from ordermart.operators.cooccurrence import build_baskets, build_pair_blocks
from ordermart.operators.dedupe import top_per_group
from ordermart.operators.graphs import symmetrize_edges
from ordermart.operators.joins import splittable_join, union_all, union_with_label
from ordermart.operators.scans import sum_before, with_scans
from ordermart.scratch import materialize
from ordermart.session import get_shuffle_partitions

# Pseudo-count of baskets added to the confidence denominator to down-weight rules for rarely sold products.
_SHRINKAGE = 10
# Weight of a product's share of all purchases relative to the confidences of the rules that recommend it.
_POPULARITY_WEIGHT = 4.0
_PRODUCTS_PER_PIECE = 1024
_VOTES_PER_TASK = 500_000


class _AssociationRules(NamedTuple):
    """Rules whose confidence is the sum of two terms: ``for_kinds`` (``PairBlocks`` item classes) and ``for_products``."""

    for_products: DataFrame
    for_kinds: DataFrame
    kinds: DataFrame


def recommend_products(
    sales: DataFrame,
    top_n: int = 10,
    held_out_days: int = 21,
    min_orders: int = 2,
    min_confidence: float = 0.02,
    weight: str | None = None,
) -> EvaluationResult:
    """Recommend ``top_n`` unpurchased products to each customer who bought before the last ``held_out_days``.

    Each purchased product votes for the products frequently bought with it, weighted by rule confidence.
    A popularity score is added, and serves as the fallback where rules are lacking. This avoids scoring every
    customer against the full catalogue. A hit is a recommendation that was purchased in the held-out period.
    ``weight`` names a column with the number of sales lines that each row represents.
    """
    line_count = (col(weight) if weight else lit(1)).alias("lines")
    purchases = materialize(
        sales.select(
            "customer_id", "order_id", "product_id", "order_day", line_count
        ).dropna()
    )
    is_training = col("order_day") <= get_last_training_day(purchases, held_out_days)
    training = purchases.filter(is_training)
    history = materialize(
        training.groupBy("customer_id", "product_id").agg(
            F.sum("lines").alias("purchases")
        )
    )

    # Votes are numerous, so key them by integer indices, which are far cheaper to shuffle and group than ids.
    customers = _index_customers(history)
    products = _rank_products_by_popularity(history)
    interactions = materialize(
        splittable_join(
            splittable_join(history, customers, "customer_id"), products, "product_id"
        ).select("customer", "product", "purchases")
    )
    baseline_size = 2 * interactions.count() + top_n * customers.count()
    baseline = materialize(
        _select_top_unpurchased(
            _get_popular_candidates(customers, products, top_n),
            interactions,
            top_n,
            baseline_size,
        )
    )
    rules = _mine_association_rules(training, products, min_orders, min_confidence)
    votes = splittable_join(interactions, rules.for_products, "product").selectExpr(
        "customer", "suggestion AS product", "purchases * confidence AS score"
    )
    class_scores = _score_item_classes(interactions, customers, rules, top_n)
    size = (
        baseline_size
        + _count_votes(interactions, rules.for_products)
        + (class_scores.agg(F.sum("depth")).first()[0] or 0)
    )
    candidates = _with_item_class_scores(
        votes.unionByName(baseline.drop("position")), class_scores, rules.kinds, size
    )

    def with_original_ids(ranked: DataFrame) -> DataFrame:
        joined = splittable_join(
            ranked.join(customers, "customer"),
            products.select("product", "product_id"),
            "product",
        )
        return joined.select("customer_id", "position", "product_id", "score")

    recommendations = materialize(
        with_original_ids(
            _select_top_unpurchased(candidates, interactions, top_n, size)
        )
    )
    model_and_baseline = union_with_label(
        "list", {"model": recommendations, "popularity": with_original_ids(baseline)}
    )
    held_out = (
        purchases.filter(~is_training).select("customer_id", "product_id").distinct()
    )
    hits = model_and_baseline.join(held_out, ["customer_id", "product_id"]).selectExpr(
        "count_if(list = 'model') AS hits",
        "count_if(list = 'popularity') AS popularity_hits",
    )
    return EvaluationResult(recommendations, hits.first().asDict())


def _index_customers(history: DataFrame) -> DataFrame:
    """Assign each customer a unique integer ``customer`` index, materialized so that it stays stable.

    A negative index flags a hot key: a customer with so many products that their votes must be split across tasks.
    """
    customers = history.groupBy("customer_id").agg(count("*").alias("products_owned"))
    sign = when(col("products_owned") > _PRODUCTS_PER_PIECE, -1).otherwise(1)
    return materialize(
        customers.withColumn("customer", sign * (monotonically_increasing_id() + 1))
    )


def _rank_products_by_popularity(history: DataFrame) -> DataFrame:
    """Assign a zero-based ``product`` index by descending buyer count, along with a ``popularity`` score."""
    buyer_counts = materialize(
        history.groupBy("product_id").agg(count("*").alias("buyers"))
    )
    with_sort_key = buyer_counts.withColumn("most_first", -col("buyers"))
    ranked = with_scans(
        with_sort_key, [], ["most_first", "product_id"], product=sum_before(lit(1))
    )
    popularity = (
        _POPULARITY_WEIGHT * col("buyers") / buyer_counts.agg(F.sum("buyers")).scalar()
    )
    return materialize(
        ranked.select("product_id", "product", popularity.alias("popularity"))
    )


def _mine_association_rules(
    training: DataFrame, products: DataFrame, min_orders: int, min_confidence: float
) -> _AssociationRules:
    basket_items = splittable_join(training, products, "product_id").selectExpr(
        "order_id AS basket", "product AS item"
    )
    baskets = build_baskets(materialize(basket_items))
    pairs, kinds, blocks = build_pair_blocks(baskets, min_orders)
    basket_counts = materialize(
        baskets.members().groupBy(col("item").alias("source")).count()
    )

    def compute_confidence(support_col: str) -> Column:
        confidence = col(support_col) / (col("count") + _SHRINKAGE)
        return when(confidence >= min_confidence, confidence)

    def build_rules(
        edges: DataFrame, target_expr: str, confidence: Column
    ) -> DataFrame:
        scored = splittable_join(edges, basket_counts, "source").withColumn(
            "confidence", confidence
        )
        return materialize(
            scored.selectExpr("source AS product", target_expr, "confidence").dropna()
        )

    pair_edges = symmetrize_edges(pairs.toDF("source", "target", "support", "in_block"))
    block_edges = splittable_join(kinds.toDF("source", "kind"), blocks, "kind")
    return _AssociationRules(
        build_rules(
            pair_edges,
            "target AS suggestion",
            compute_confidence("support") - zeroifnull(compute_confidence("in_block")),
        ),
        build_rules(block_edges, "other_kind AS kind", compute_confidence("support")),
        kinds.toDF("product", "kind"),
    )


def _count_votes(interactions: DataFrame, rules: DataFrame) -> int:
    buyer_counts = interactions.groupBy("product").agg(count("*").alias("buyers"))
    return (
        buyer_counts.join(rules.groupBy("product").count(), "product")
        .agg(expr("sum(buyers * count)"))
        .first()[0]
        or 0
    )


def _repartition_and_group_votes(
    votes: DataFrame, candidate_col: str, size: int
) -> GroupedData:
    """Repartition about ``size`` votes to bound the rows per task, then group by customer and ``candidate_col``.

    Otherwise Spark would aggregate the votes map-side, in tasks sized for the much smaller purchases input.
    """
    num_partitions = max(
        size // _VOTES_PER_TASK + 1, votes.sparkSession.sparkContext.defaultParallelism
    )
    salted = votes.withColumn("piece", expr(f"IF(customer < 0, {candidate_col}, 0)"))
    return salted.repartition(num_partitions, "customer", "piece").groupBy(
        "customer", "piece", candidate_col
    )


def _score_item_classes(
    interactions: DataFrame, customers: DataFrame, rules: _AssociationRules, top_n: int
) -> DataFrame:
    """Compute the ``score`` and the number of candidate products (``depth``) per customer and item class.

    Products in a class tie unless they have other votes, so only the first ``top_n`` unpurchased ones can qualify.
    """
    votes = splittable_join(interactions, rules.for_kinds, "product")
    votes = votes.selectExpr("customer", "kind", "purchases * confidence AS score")
    scores = _repartition_and_group_votes(
        votes, "kind", _count_votes(interactions, rules.for_kinds)
    ).agg(F.sum("score").alias("score"))
    with_counts = splittable_join(
        splittable_join(scores, rules.kinds.groupBy("kind").count(), "kind"),
        customers,
        "customer",
    )
    depth = f"least(count, products_owned + {top_n}) AS depth"
    return materialize(with_counts.selectExpr("customer", "kind", "score", depth))


def _with_item_class_scores(
    votes: DataFrame, class_scores: DataFrame, kinds: DataFrame, size: int
) -> DataFrame:
    """Append item class scores as votes for every product that could reach a customer's top N."""
    candidate_ranks = class_scores.selectExpr(
        "customer", "kind", "explode(sequence(0, depth - 1)) AS place"
    )
    product_ranks = with_scans(kinds, ["kind"], ["product"], place=sum_before(lit(1)))
    candidate_dfs = splittable_join(
        candidate_ranks, product_ranks, ["kind", "place"]
    ), splittable_join(votes, kinds, "product")
    candidates = union_all(
        df.select("customer", "kind", "product") for df in candidate_dfs
    )
    deduplicated = _repartition_and_group_votes(candidates, "product", size).agg(
        F.min("kind").alias("kind")
    )
    return votes.unionByName(
        splittable_join(deduplicated, class_scores, ["customer", "kind"]).select(
            *votes.columns
        )
    )


def _get_popular_candidates(
    customers: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return enough of the most popular products per customer to include ``top_n`` unpurchased ones."""
    depths = customers.select(
        "customer", (col("products_owned") + top_n).alias("depth")
    )
    # Generate candidates in chunks so that a customer who bought much of the catalogue is spread across tasks.
    chunks = depths.selectExpr(
        "*", f"explode(sequence(0, depth - 1, {_PRODUCTS_PER_PIECE})) AS first"
    )
    candidates = chunks.repartition(
        get_shuffle_partitions(customers.sparkSession), "customer", "first"
    ).selectExpr(
        "customer",
        f"explode(sequence(first, least(first + {_PRODUCTS_PER_PIECE}, depth) - 1)) AS product",
    )
    return splittable_join(candidates, products, "product").selectExpr(
        "customer", "product", "popularity AS score"
    )


def _select_top_unpurchased(
    candidates: DataFrame, interactions: DataFrame, top_n: int, size: int
) -> DataFrame:
    # Round to float precision so that summation order does not decide ties.
    totals = _repartition_and_group_votes(
        union_all([candidates, interactions]), "product", size
    ).agg(
        expr("CAST(CAST(sum(score) AS float) AS double) AS score"),
        expr("count(purchases) = 0 AS is_new"),
    )
    unpurchased = totals.filter("is_new").select("customer", "product", "score")
    return top_per_group(unpurchased, ["customer"], [desc("score"), "product"], top_n)
