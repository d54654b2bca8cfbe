"""Test the dimensions, the fact table and the two core marts on inputs small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal

from ordermart.marts.products import get_top_products
from ordermart.marts.revenue import daily_revenue, aggregate_day_sales
from ordermart.plans.dimensions import customer_dimension, product_dimension
from ordermart.plans.facts import (
    FACT_COLUMNS,
    day_sales,
    build_deduplicated_fact,
    line_sales,
    order_fact,
    order_sales,
)
from ordermart.plans.star import StarSchema
from tests.builders import day, create_dataframe, line, order
from tests.comparison import assert_rows_equal, rows_of


def build_order_fact(spark, orders, lines):
    return order_fact(
        create_dataframe(spark, "raw_orders", orders),
        create_dataframe(spark, "raw_order_items", lines),
    )


def test_customer_dimension_cleans_deduplicates_and_preserves_extra_columns(spark):
    # The customer records are synthetic test data.
    customers = create_dataframe(
        spark,
        "customer_id bigint, email string, signup_date string, `loyalty.tier` string",
        [
            (1, None, "2023-01-01", "gold"),
            (1, " ANN@EXAMPLE.COM", "2024-01-01", None),
            (None, "x", None, None),
        ]
        * 2,
    )
    assert rows_of(customer_dimension(customers)) == [
        (1, "ann@example.com", date(2024, 1, 1), None)
    ]


def test_invalid_duplicate_does_not_replace_valid_product(spark):
    rows = [
        ("p1", "A", "Toys", -1.0),
        ("p1", "B", "Toys", 9.99),
        ("p2", "C", "Toys", 0.004),
        (None, "D", None, 0.005),
    ]
    expected = [
        ("p1", "B", "Toys", Decimal("9.99")),
        (None, "D", None, Decimal("0.01")),
    ]
    assert_rows_equal(
        product_dimension(create_dataframe(spark, "raw_products", rows)), expected
    )


def test_cleaning_is_deterministic_and_idempotent(spark, awkward_dir):
    star = StarSchema(spark, awkward_dir)
    for clean, raw_df in (
        (customer_dimension, star.customers),
        (product_dimension, star.products),
    ):
        assert_rows_equal(
            clean(clean(raw_df.union(raw_df).repartition(5))), clean(raw_df)
        )


def test_fact_requires_exact_match_on_completed_status(spark):
    statuses = ["completed", "cancelled", "returned", "Completed", "completed ", None]
    orders = [order(f"o{n}", status=status) for n, status in enumerate(statuses)]
    lines = [line(f"i{n}", f"o{n}", quantity=2) for n in range(len(statuses) + 1)]
    fact = build_order_fact(
        spark, [*orders, order("no lines"), order(None)], [*lines, line("orphan", None)]
    )
    assert dict(fact.dtypes) == FACT_COLUMNS
    assert rows_of(fact) == [
        ("i0", "o0", "c1", "p1", datetime(2026, 1, 1, 10), 2, 10.0, 20.0)
    ]


def test_duplicate_order_doubles_revenue_but_not_order_count(spark):
    fact = build_order_fact(spark, [order("o1"), order("o1")], [line("i1", "o1")])
    assert rows_of(daily_revenue(fact)) == [(day(1), 1, 20.0, 10.0)]


def test_deduplicated_fact_uses_latest_record_per_key(spark):
    orders = [
        order("o1"),
        order("o1"),
        order("o2"),
        order("o2", delivered=5, status="returned"),
    ]
    lines = [
        line("i1", "o1"),
        line("i1", "o1", delivered=4, quantity=3),
        line("i2", "o2"),
    ]
    fact = build_deduplicated_fact(
        create_dataframe(spark, "raw_orders", orders),
        create_dataframe(spark, "raw_order_items", lines),
    )
    assert rows_of(fact.select("order_item_id", "line_total")) == [("i1", 30.0)]


def test_daily_mart_sorts_by_day_and_averages_non_null_line_totals(spark):
    orders = create_dataframe(
        spark,
        "raw_orders",
        [order("o1", 3), order("o2", 3), order("o3", 1), order("o4", None, 2)],
    )
    lines = create_dataframe(
        spark,
        "raw_order_items",
        [
            line("a", "o1", quantity=2),
            line("b", "o1", price=None),
            line("c", "o2"),
            line("d", "o3", quantity=None),
        ]
        + [line("e", "o4", quantity=-1)],
    )
    expected = [
        (None, 1, -10.0, -10.0),
        (day(1), 1, None, None),
        (day(3), 2, 30.0, 15.0),
    ]
    assert rows_of(aggregate_day_sales(day_sales(orders, lines))) == expected
    assert rows_of(daily_revenue(order_sales(orders, lines))) == expected
    assert rows_of(daily_revenue(line_sales(order_fact(orders, lines)))) == expected


def test_daily_mart_accepts_string_timestamps_and_bigint_columns(spark):
    schema = "order_id bigint, order_date string, quantity bigint, unit_price double"
    fact = create_dataframe(
        spark,
        schema,
        [(1, "2026-01-01 09:00:00", 2, 10.0), (2, "2026-01-01 15:00:00", 1, 10.0)],
    )
    assert rows_of(daily_revenue(fact)) == [(day(1), 2, 30.0, 15.0)]


def test_top_products_excludes_unknown_products_and_breaks_ties_by_id(spark):
    prices = {"unlisted": 99.0, "p3": 5.0, "p2": 5.0, "p1": None, "p4": 7.0}
    fact = build_order_fact(
        spark,
        [order("o1")],
        [
            line(product_id, "o1", product=product_id, price=price)
            for product_id, price in prices.items()
        ],
    )
    catalog = product_dimension(
        create_dataframe(
            spark, "raw_products", [(f"p{n}", "Lamp", "Home", 1.0) for n in range(1, 5)]
        )
    )
    attributes = ("Lamp", "Home", Decimal("1.00"))
    top_products = get_top_products(fact, catalog, top_n=2)
    assert rows_of(top_products) == [
        ("p4", 1, 7.0, *attributes),
        ("p2", 1, 5.0, *attributes),
    ]
