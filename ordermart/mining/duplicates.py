"""Entity resolution for products and customers that appear under more than one id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from ordermart.functions.text import normalize_email, normalize_name, trigrams
from ordermart.operators.graphs import connected_components
from ordermart.operators.joins import splittable_join, union_all
from ordermart.operators.similarity import find_similar_pairs
from ordermart.scratch import materialize


def find_duplicate_listings(
    dim_product: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Find product pairs whose names have a trigram similarity of at least ``threshold``."""
    products = dim_product.filter("product_id IS NOT NULL AND product_name IS NOT NULL")
    records = products.select(
        col("product_id").alias("id"),
        trigrams(normalize_name("product_name")).alias("tokens"),
    )
    return find_similar_pairs(records, threshold).toDF(
        "product_a", "product_b", "similarity"
    )


def find_identity_clusters(*accounts: DataFrame) -> DataFrame:
    """Cluster customer ids that have ever shared an email, directly or transitively.

    ``accounts`` are any tables with ``customer_id`` and ``email``. Each id is linked only to the minimum
    id for its email, so a guest address shared by millions produces a star graph rather than a clique.
    """
    customer_emails = materialize(
        union_all(
            df.select("customer_id", normalize_email("email").alias("email"))
            for df in accounts
        )
        .filter("customer_id IS NOT NULL")
        .distinct()
    )
    valid_emails = customer_emails.filter(col("email").contains("@"))
    min_ids = valid_emails.groupBy("email").agg(F.min("customer_id").alias("target"))
    edges = splittable_join(valid_emails, min_ids, "email").withColumnRenamed(
        "customer_id", "source"
    )
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    customers = (
        customer_emails.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
    )
    members = materialize(
        customers.withColumn("component", coalesce("component", "customer_id"))
    )
    clusters = members.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return splittable_join(members, clusters, "component").drop("component")
