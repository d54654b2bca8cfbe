"""Test the join of the fact table to the customer and product dimensions."""

import pyarrow.parquet as pq

from ordermart.jobs.queries import sales_star_export
from tests.builders import create_arrow_table, line, order
from tests.comparison import assert_rows_equal
from tests.watching import count_shuffles_with_column, watched_writes


def test_customer_join_does_not_shuffle_order_lines(spark, tmp_path):
    # The customer record is synthetic test data.
    tables = {
        "raw_customers": [
            ("c1", "Ada", "Berg", "ada@example.com", "Norway", "2025-01-01")
        ]
        * 2,
        "raw_products": [("p1", "Lamp", "Home", 1.0)],
        "raw_orders": [
            order("o1"),
            order("o2", customer=None),
            order("o3", customer="unknown"),
        ],
        "raw_order_items": [
            line("a", "o1"),
            line("b", "o2"),
            line("c", "o3", product=None),
        ],
    }
    for table, rows in tables.items():
        pq.write_table(create_arrow_table(table, rows), tmp_path / f"{table}.parquet")
    with watched_writes(spark) as writes:
        denormalized_df = sales_star_export(spark, str(tmp_path)).select(
            "order_item_id", "country", "product_name"
        )
    assert_rows_equal(
        denormalized_df,
        [("a", "Norway", "Lamp"), ("b", None, "Lamp"), ("c", None, None)],
    )
    assert count_shuffles_with_column(writes, "order_item_id") == 2
