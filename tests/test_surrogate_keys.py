"""Tests for adding integer surrogate keys to the fact table."""

from ordermart.jobs.surrogate_keys import add_surrogate_keys
from tests.builders import create_dataframe
from tests.comparison import assert_rows_equal


def test_string_ids_are_excluded_from_fact_side_of_joins(spark, tmp_path, monkeypatch):
    left_dtypes = []

    def join_spy(left_df, right_df, join_key, how):
        left_dtypes.extend(dict(left_df.dtypes).values())
        return left_df.join(right_df, join_key, how)

    monkeypatch.setattr("ordermart.jobs.surrogate_keys.splittable_join", join_spy)
    sales = [(1, "c2", "p1"), (2, None, "p2"), (3, "c2", None)]
    fact_df = create_dataframe(
        spark, "line int, customer_id string, product_id string", sales
    )
    dimension_dfs = create_dataframe(
        spark, "customer_id string", [("c1",)]
    ), create_dataframe(spark, "product_id string", [("p2",)])
    assert_rows_equal(
        add_surrogate_keys(fact_df, *dimension_dfs, str(tmp_path)),
        [(1, 2, 1), (2, 0, 2), (3, 2, 0)],
    )
    assert left_dtypes and "string" not in left_dtypes
