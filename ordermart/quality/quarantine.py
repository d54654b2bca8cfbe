"""Quarantine rejected rows with a rejection reason, so that no row is silently dropped."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
)

from ordermart.functions.money import is_valid_catalog_price
from ordermart.operators.dedupe import deduplicate_by_key
from ordermart.operators.joins import union_all, union_with_label, with_possible_match
from ordermart.operators.salting import find_skewed_keys, salted_join
from ordermart.plans.dimensions import filter_customers_with_id, filter_valid_products
from ordermart.scratch import materialize, scratch_scope
from ordermart.session import run_concurrently
from ordermart.sources import lake


class LineValidationResult(NamedTuple):
    """Accepted lines and quarantined lines with their ``reason``, both read back from storage."""

    accepted: DataFrame
    quarantined: DataFrame


def with_rejection_reason(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``reason``: the first check that each order line fails, or null if the line is valid.

    Orphan foreign keys are found among the distinct IDs, so only lines that may contain one are shuffled.
    """
    parent_tables = {"order_id": orders, "product_id": products}
    lookups = {
        key: partial(_find_unknown_ids, lines, parent_df, key)
        for key, parent_df in parent_tables.items()
    }
    unknown_ids = run_concurrently(lines.sparkSession, lookups)
    flagged_lines = lines
    for key, ids in unknown_ids.items():
        flagged_lines = with_possible_match(flagged_lines, ids, key, f"_suspect_{key}")
    is_orphan_candidate = expr("_suspect_order_id OR _suspect_product_id")
    orphan_candidates = flagged_lines.filter(is_orphan_candidate)
    for key, ids in unknown_ids.items():
        flagged_ids = ids.withColumn(f"_unknown_{key}", lit(True))
        orphan_candidates = salted_join(
            orphan_candidates, flagged_ids, key, find_skewed_keys(key, lines), "left"
        )
    checked_lines = union_all(
        [flagged_lines.filter(~is_orphan_candidate), orphan_candidates]
    )
    reason_sql = """
        CASE
            WHEN order_item_id IS NULL OR order_id IS NULL OR product_id IS NULL THEN 'missing_key'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
            WHEN unit_price IS NULL OR unit_price <= 0 THEN 'bad_price'
            WHEN _unknown_order_id THEN 'unknown_order'
            WHEN _unknown_product_id THEN 'unknown_product'
        END
    """
    return checked_lines.select(*lines.columns, expr(reason_sql).alias("reason"))


def validate_and_write_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame, path: str
) -> LineValidationResult:
    """Write valid lines to ``<path>/verdict=accepted`` and the rest to ``<path>/verdict=quarantined``.

    A single write produces both partitions, so the lookups run once and each input row lands in exactly one.
    """
    verdict = expr("IF(reason IS NULL, 'accepted', 'quarantined')")
    validated_lines = with_rejection_reason(lines, orders, products).withColumn(
        "verdict", verdict
    )
    validated_lines.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy="verdict"
    )
    stored_lines = lines.sparkSession.read.schema(validated_lines.schema).parquet(path)
    return LineValidationResult(
        accepted=stored_lines.filter("verdict = 'accepted'").drop("verdict", "reason"),
        quarantined=stored_lines.filter("verdict = 'quarantined'").drop("verdict"),
    )


def audit_cleaning(
    customers: DataFrame, products: DataFrame, review_dir: str
) -> DataFrame:
    """Write rows excluded from the dimensions to ``<review_dir>/<table>`` and return row counts per outcome."""
    audits = {
        "raw_customers": partial(
            _audit_table,
            usable=filter_customers_with_id(customers),
            unusable=customers.filter("customer_id IS NULL"),
            fault="null_key",
            key="customer_id",
            path=f"{review_dir}/raw_customers",
        ),
        "raw_products": partial(
            _audit_table,
            usable=filter_valid_products(products),
            unusable=products.filter(~is_valid_catalog_price(col("unit_price"))),
            fault="invalid_price",
            key="product_id",
            path=f"{review_dir}/raw_products",
        ),
    }
    return union_with_label(
        "table_name", run_concurrently(customers.sparkSession, audits)
    )


def _find_unknown_ids(lines: DataFrame, known: DataFrame, key: str) -> DataFrame:
    ids = union_all(
        [
            lines.selectExpr(key, "false AS is_known"),
            known.selectExpr(key, "true AS is_known"),
        ]
    ).dropna()
    return materialize(
        ids.groupBy(key)
        .agg(bool_or("is_known").alias("is_known"))
        .filter("NOT is_known")
        .select(key)
    )


def _audit_table(
    usable: DataFrame, unusable: DataFrame, fault: str, key: str, path: str
) -> DataFrame:
    with scratch_scope(usable.sparkSession):
        # Anti-join on a row ID, because ``exceptAll`` would regenerate all duplicates of a row in a single task.
        indexed_df = materialize(
            usable.withColumn("_row", monotonically_increasing_id())
        )
        duplicates = indexed_df.join(
            deduplicate_by_key(indexed_df, [key]), "_row", "left_anti"
        ).drop("_row")
        rejected_df = lake.publish(
            union_with_label("outcome", {fault: unusable, "duplicate": duplicates}),
            path,
        )
    retained_keys = usable.select(key).distinct().withColumn("outcome", lit("kept"))
    outcomes = [fault, "kept", "duplicate"]
    counts = union_all([rejected_df, retained_keys]).agg(
        *(count_if(col("outcome") == name).alias(name) for name in outcomes)
    )
    return counts.unpivot([], outcomes, "outcome", "row_count")
