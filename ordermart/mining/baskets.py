"""Market basket analysis. A basket is the set of products in one completed order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, expr, when

from ordermart.operators.communities import EdgeBlocks, find_communities
from ordermart.operators.cooccurrence import (
    Baskets,
    find_frequent_itemsets,
    frequent_pairs,
    build_baskets,
    build_pair_blocks,
)
from ordermart.operators.graphs import page_rank
from ordermart.operators.joins import splittable_join
from ordermart.operators.numbering import encode_baskets
from ordermart.plans.facts import filter_orders_by_status
from ordermart.scratch import materialize


def build_order_baskets(orders: DataFrame, lines: DataFrame) -> Baskets:
    """Build and materialize a basket for each completed order."""
    completed_orders = filter_orders_by_status(orders).selectExpr("order_id AS basket")
    return build_baskets(
        lines.selectExpr("order_id AS basket", "product_id AS item"), completed_orders
    )


def compute_pair_affinity(baskets: Baskets, min_orders: int = 3) -> DataFrame:
    """Compute confidence and lift for product pairs that co-occur in at least ``min_orders`` baskets."""
    pairs = frequent_pairs(baskets, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    item_counts = baskets.members().groupBy("item").count()
    for side in ("a", "b"):
        pairs = splittable_join(
            pairs,
            item_counts.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    return pairs.withColumn(
        "baskets", baskets.ids().agg(count("*")).scalar()
    ).selectExpr(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        "pair_orders / orders_a AS confidence_a_to_b",
        "pair_orders / orders_b AS confidence_b_to_a",
        "CAST(pair_orders AS double) * baskets / (CAST(orders_a AS double) * orders_b) AS lift",
    )


def find_product_bundles(baskets: Baskets, min_orders: int = 5) -> DataFrame:
    """Find all itemsets of two or more products that occur in at least ``min_orders`` baskets."""
    baskets, item_lookup = encode_baskets(baskets)
    exploded = find_frequent_itemsets(baskets, min_orders).withColumn(
        "item", explode("items")
    )
    itemsets = (
        splittable_join(exploded, item_lookup, "item")
        .groupBy("items", "support")
        .agg(collect_list("name").alias("ids"))
    )
    return itemsets.selectExpr(
        "concat_ws(',', sort_array(ids)) AS products",
        "size(items) AS set_size",
        "support AS basket_count",
    )


def compute_product_centrality(
    baskets: Baskets, min_orders: int = 3, iterations: int = 10
) -> DataFrame:
    """Compute PageRank on the co-purchase graph, with edges weighted by the number of shared baskets."""
    edges = frequent_pairs(baskets, min_orders).toDF("source", "target", "weight")
    return page_rank(edges, iterations).withColumnRenamed("node", "product_id")


def find_product_communities(
    baskets: Baskets, min_orders: int = 2, min_lift: float = 3.0
) -> DataFrame:
    """Assign every product sold to one community in the co-purchase graph.

    An edge requires at least ``min_orders`` shared baskets and a lift of at least ``min_lift``; without the
    lift threshold, a best seller would merge all products into one community. A product with no edges is
    assigned the community that is most often dominant in its baskets, or else forms a singleton. All pairs in
    wholesale baskets are counted, but in blocks (``build_pair_blocks``) rather than individually.

    ``community_id`` is the id of the community's product with the highest basket count.
    """
    baskets, item_lookup = encode_baskets(baskets)
    edges, blocks = _build_affinity_edges(baskets, min_orders, min_lift)
    core_communities = find_communities(
        edges, blocks=blocks, names=item_lookup.withColumnRenamed("item", "node")
    )
    basket_items = materialize(
        splittable_join(
            baskets.members(),
            core_communities.toDF("item", "community"),
            "item",
            "left",
        )
    )

    def get_most_frequent_community(df: DataFrame, key: str) -> DataFrame:
        votes = df.groupBy(key, "community").count()
        most_frequent = expr(
            "max(struct(community IS NOT NULL, count, community)).community AS community"
        )
        return votes.groupBy(key).agg(most_frequent, F.sum("count").alias("votes"))

    basket_labels = get_most_frequent_community(basket_items, "basket").selectExpr(
        "basket", "community AS leader"
    )
    item_labels = splittable_join(basket_items, basket_labels, "basket").selectExpr(
        "item", "coalesce(community, leader) AS community"
    )
    products = materialize(
        splittable_join(
            get_most_frequent_community(item_labels, "item"), item_lookup, "item"
        ).selectExpr(
            "name AS product_id",
            "coalesce(community, item) AS community",
            "votes AS num_orders",
        )
    )
    communities = products.groupBy("community").agg(
        expr("min(struct(-num_orders, product_id)).product_id AS community_id"),
        count("*").alias("community_size"),
    )
    assignments = splittable_join(products, communities, "community")
    return assignments.select(
        "product_id", "community_id", "community_size", "num_orders"
    )


def _build_affinity_edges(
    baskets: Baskets, min_orders: int, min_lift: float
) -> tuple[DataFrame, EdgeBlocks]:
    """Build individual edges and edge blocks whose weights sum to each connected pair's co-occurrence count."""
    pairs, item_kinds, blocks = build_pair_blocks(baskets, min_orders)
    item_counts = materialize(baskets.members().groupBy("item").count())
    num_baskets = baskets.ids().count()

    def edge_weight(support_col: str) -> Column:
        lift = (
            col(support_col).cast("double")
            * num_baskets
            / (col("orders_a").cast("double") * col("orders_b"))
        )
        return when(lift >= min_lift, col(support_col)).otherwise(0)

    # Products with the same kind and basket count have identical lifts, so they can share a group.
    item_stats = splittable_join(item_kinds, item_counts, "item")
    groups = materialize(
        item_stats.groupBy("kind", "count").agg(F.min("item").alias("group"))
    )
    members = splittable_join(item_stats, groups, ["kind", "count"]).selectExpr(
        "item AS node", "group"
    )
    for side, kind_col, group_col in (
        ("a", "kind", "group"),
        ("b", "other_kind", "other_group"),
    ):
        pairs = splittable_join(
            pairs, item_counts.toDF(f"item_{side}", f"orders_{side}"), f"item_{side}"
        )
        blocks = splittable_join(
            blocks, groups.toDF(kind_col, f"orders_{side}", group_col), kind_col
        )
    edges = pairs.select(
        "item_a", "item_b", edge_weight("support") - edge_weight("in_block")
    ).toDF("source", "target", "weight")
    block_edges = blocks.select(
        "group", "other_group", edge_weight("support").alias("weight")
    )
    return edges.filter("weight > 0"), EdgeBlocks(
        members, block_edges.filter("weight > 0")
    )
