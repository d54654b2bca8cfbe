"""Query entry points that run each mining job on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.mining import baskets, duplicates
from ordermart.operators.cooccurrence import Baskets
from ordermart.plans.star import StarSchema
from ordermart.sources.tables import ShopTables


def _load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    shop = ShopTables(spark, data_dir)
    return baskets.build_order_baskets(shop.orders, shop.order_items)


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought together at least three times, with confidence and lift."""
    return baskets.compute_pair_affinity(_load_baskets(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two or more products bought together at least five times."""
    return baskets.find_product_bundles(_load_baskets(spark, data_dir))


def copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank centrality in the co-purchase graph."""
    return baskets.compute_product_centrality(_load_baskets(spark, data_dir))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of co-purchased products for merchandising and navigation."""
    return baskets.find_product_communities(_load_baskets(spark, data_dir))


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of likely duplicate products by name similarity."""
    return duplicates.find_duplicate_listings(StarSchema(spark, data_dir).dim_product)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids linked by a shared current or historical email."""
    shop = ShopTables(spark, data_dir)
    return duplicates.find_identity_clusters(
        shop.customers, shop.read("customer_updates")
    )
