"""Tests for product bundle (frequent itemset) mining."""

from ordermart.mining.baskets import find_product_bundles
from ordermart.operators.cooccurrence import build_baskets
from tests.builders import create_dataframe
from tests.comparison import assert_rows_equal
from tests.watching import watched_writes


def test_itemsets_are_mined_as_integers_and_reported_by_product_id(spark):
    rows = [
        (f"o{n}", item)
        for n in range(5)
        for item in ["é", "b", "Z", *["extra"] * (n < 2)]
    ]
    baskets = build_baskets(
        create_dataframe(spark, "basket string, item string", rows), large_basket=3
    )
    with watched_writes(spark) as writes:
        assert_rows_equal(
            find_product_bundles(baskets),
            [("Z,b", 2, 5), ("Z,é", 2, 5), ("b,é", 2, 5), ("Z,b,é", 3, 5)],
        )
    prefix_schemas = [write.types for write in writes if "stem" in write.types]
    assert prefix_schemas and "string" not in str(prefix_schemas)
