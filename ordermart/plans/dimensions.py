"""Customer and product dimensions. Columns without a cleaning rule pass through unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from ordermart.functions.dates import coerce_to_date
from ordermart.functions.money import catalog_price, is_valid_catalog_price
from ordermart.functions.text import normalize_email
from ordermart.operators.changes import DELETE
from ordermart.operators.dedupe import deduplicate_by_key


def filter_customers_with_id(customers: DataFrame) -> DataFrame:
    """Keep rows with a non-null customer id."""
    return customers.filter("customer_id IS NOT NULL")


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Deduplicate raw rows by customer id, keeping the first in sort order."""
    return deduplicate_by_key(filter_customers_with_id(customers), ["customer_id"])


def standardize_customers(customers: DataFrame) -> DataFrame:
    """Normalise ``email`` and convert ``signup_date`` to a date."""
    return customers.withColumns(
        {
            "email": normalize_email("email"),
            "signup_date": coerce_to_date(customers, "signup_date"),
        }
    )


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Return one row per customer id, with a normalised email and a signup date that is null if unparseable."""
    return standardize_customers(deduplicate_customers(customers))


def filter_valid_products(products: DataFrame) -> DataFrame:
    """Keep rows whose price rounds to at least one cent and is within the catalogue's supported range."""
    return products.filter(is_valid_catalog_price(col("unit_price")))


def standardize_products(products: DataFrame) -> DataFrame:
    """Round ``unit_price`` to whole cents."""
    return products.withColumn("unit_price", catalog_price(col("unit_price")))


def product_dimension(products: DataFrame) -> DataFrame:
    """Return one row per product id, with a positive price rounded to cents. All null ids count as one product.

    Invalid prices are filtered out before deduplication, so an invalid duplicate cannot replace a valid row.
    """
    return deduplicate_by_key(
        standardize_products(filter_valid_products(products)), ["product_id"]
    )


def standardize_catalog_changes(product_updates: DataFrame) -> DataFrame:
    """Standardize a product change log to match the dimension, treating changes with an invalid price as deletes."""
    change_type = when(
        is_valid_catalog_price(col("unit_price")), col("change_type")
    ).otherwise(DELETE)
    return standardize_products(product_updates.withColumn("change_type", change_type))


def diff_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the products added, removed or changed between two snapshots of the product dimension."""

    def pack_attributes(snapshot: DataFrame, alias: str) -> DataFrame:
        attributes = struct("product_name", "category", "unit_price").alias(alias)
        return snapshot.filter("product_id IS NOT NULL").select(
            "product_id", attributes
        )

    joined = pack_attributes(old, "old").join(
        pack_attributes(new, "new"), "product_id", "full"
    )
    return joined.filter("old IS DISTINCT FROM new").selectExpr(
        "product_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS difference",
        "old.product_name AS old_name",
        "new.product_name AS new_name",
        "old.category AS old_category",
        "new.category AS new_category",
        "old.unit_price AS old_price",
        "new.unit_price AS new_price",
    )
