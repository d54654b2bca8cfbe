"""Test that sketch estimates stay within their documented error bounds."""

from collections import defaultdict

import pytest

from ordermart.marts import queries
from ordermart.marts.sketches import estimate_frequent_products
from tests.comparison import run_duckdb_query, rows_of

EXACT_BUYER_COUNTS_SQL = """
    SELECT grain, period_start, count(*), count(DISTINCT customer_id)
    FROM (
        SELECT customer_id, unnest(['day', 'week', 'month', 'all']) AS grain,
            unnest([order_day, date_trunc('week', order_day), date_trunc('month', order_day), NULL])::DATE
                AS period_start
        FROM dated_orders WHERE order_status = 'completed' AND customer_id IS NOT NULL AND order_day IS NOT NULL
    )
    GROUP BY ALL
"""
ORDER_VALUES_SQL = """
    SELECT date_trunc('month', order_day)::DATE AS order_month, sum(amount)::DOUBLE
    FROM sales_lines GROUP BY order_month, order_id HAVING sum(amount) IS NOT NULL
"""


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_buyer_estimates_are_within_tolerance_for_every_period(
    spark, data_dir
):
    exact_counts = {
        (grain, period_start): counts
        for grain, period_start, *counts in run_duckdb_query(
            data_dir, EXACT_BUYER_COUNTS_SQL
        )
    }
    estimates = rows_of(queries.approx_distinct_buyers(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    for grain, period_start, order_rows, estimated_buyers in estimates:
        exact_rows, exact_buyers = exact_counts[grain, period_start]
        assert order_rows == exact_rows
        assert estimated_buyers == pytest.approx(exact_buyers, rel=0.05, abs=2)


def test_order_value_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    values_by_month = defaultdict(list)
    for month, value in run_duckdb_query(data_dir, ORDER_VALUES_SQL):
        values_by_month[month].append(value)
    quantiles = rows_of(queries.approx_order_value_quantiles(spark, data_dir))
    assert len(quantiles) == 5 * len(values_by_month)
    for month, percentile, num_orders, estimate in quantiles:
        assert num_orders == len(values_by_month[month])
        assert estimate in values_by_month[month]
        assert (
            sum(value < estimate for value in values_by_month[month])
            <= (percentile / 100 + 0.005) * num_orders
        )
        assert (
            sum(value <= estimate for value in values_by_month[month])
            >= (percentile / 100 - 0.005) * num_orders
        )


def assert_heavy_hitters(estimates: list[tuple], exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    assert {
        product
        for product, line_count in exact_counts.items()
        if line_count >= 0.005 * total
    } <= {row[0] for row in estimates}
    for product, estimate, total_lines in estimates:
        assert total_lines == total
        assert exact_counts[product] >= 0.004 * total
        assert abs(estimate - exact_counts[product]) <= 0.001 * total


def test_frequent_products_include_all_heavy_hitters(spark, data_dir):
    exact_counts = run_duckdb_query(
        data_dir,
        "SELECT product_id, count(*) FROM raw_order_items WHERE product_id IS NOT NULL GROUP BY ALL",
    )
    assert_heavy_hitters(
        rows_of(queries.approx_frequent_products(spark, data_dir)), dict(exact_counts)
    )


def test_empty_input_returns_no_frequent_products(spark, empty_dir):
    assert rows_of(queries.approx_frequent_products(spark, empty_dir)) == []


def test_frequent_product_is_detected_among_many_rare_products(spark):
    product_id_expr = "CASE WHEN id < 1000 THEN 'just enough' WHEN id < 1790 THEN 'too few' ELSE CAST(id AS string) END"
    lines = spark.range(200_000, numPartitions=2).selectExpr(
        f"{product_id_expr} AS product_id"
    )
    exact_counts = {"just enough": 1000, "too few": 790} | {
        str(n): 1 for n in range(1790, 200_000)
    }
    assert_heavy_hitters(rows_of(estimate_frequent_products(lines)), exact_counts)
