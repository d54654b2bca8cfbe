"""Integer encoding of basket and item ids, for algorithms that shuffle them repeatedly."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from ordermart.operators.cooccurrence import Baskets
from ordermart.operators.joins import splittable_join
from ordermart.operators.scans import sum_before, with_scans
from ordermart.scratch import materialize
from ordermart.session import run_concurrently


def encode_baskets(baskets: Baskets) -> tuple[Baskets, DataFrame]:
    """Return integer-encoded baskets and a lookup table from each encoded ``item`` to its original ``name``.

    The encoding preserves the sort order of items.
    """
    item_names = materialize(
        baskets.members().select(col("item").alias("name")).distinct()
    )
    item_lookup = materialize(
        with_scans(item_names, [], ["name"], item=sum_before(lit(1)))
    )

    def encode_small() -> DataFrame:
        # The baskets are materialized, so the generated ids are stable across task retries.
        rows = baskets.small.select(
            monotonically_increasing_id().alias("basket"), "items"
        )
        members = splittable_join(
            rows.selectExpr("basket", "explode(items) AS name"), item_lookup, "name"
        )
        return materialize(
            members.groupBy("basket").agg(
                sort_array(collect_list("item")).alias("items")
            )
        )

    def encode_large() -> DataFrame:
        basket_ids = baskets.large.select("basket").distinct()
        basket_lookup = materialize(
            basket_ids.withColumn("number", -1 - monotonically_increasing_id())
        )
        members = splittable_join(
            baskets.large.withColumnRenamed("item", "name"), basket_lookup, "basket"
        )
        return materialize(
            splittable_join(members, item_lookup, "name").selectExpr(
                "number AS basket", "item", "key_rows"
            )
        )

    return (
        Baskets(
            **run_concurrently(
                item_lookup.sparkSession, {"small": encode_small, "large": encode_large}
            )
        ),
        item_lookup,
    )
