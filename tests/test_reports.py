"""Test the finance marts and monitoring reports on inputs with known results."""

from datetime import date, datetime, time

from ordermart.marts import queries
from ordermart.marts.customers import active_customers
from ordermart.marts.finance import (
    compute_monthly_revenue_by_country,
    build_price_volume_bridge,
    compute_return_rates_by_age,
)
from ordermart.marts.revenue import detect_revenue_anomalies, compute_revenue_trend
from ordermart.plans.facts import order_sales
from ordermart.quality.drift import detect_delivery_drift, get_monitored_features
from tests.builders import day, create_dataframe, line, order
from tests.comparison import assert_rows_equal, rows_of


def test_price_volume_bridge_accounts_for_total_revenue_change(spark):
    sales_rows = [
        ("kept", day(1), 10, 100),
        ("kept", day(40), 12, 132),
        ("lost", day(1), 1, 7),
        ("new", day(40), 1, 5),
    ]
    sales_rows += [
        ("kept", day(59), -1, -11),
        (None, day(2), 1, 3),
        ("unlisted", day(60), 1, 2),
    ]
    sales = create_dataframe(
        spark, "product_id string, order_day date, quantity int, amount int", sales_rows
    )
    catalog = create_dataframe(
        spark,
        "product_id string, category string",
        [("kept", None), ("lost", None), ("new", None)],
    )
    expected = [
        (date(2026, 1, 1), None, 0.0, 0.0, 0.0, 107.0, 0.0, 3.0, 110.0, False),
        (date(2026, 2, 1), None, 110.0, 20.0, 12.0, 5.0, -7.0, -14.0, 126.0, True),
        (date(2026, 3, 1), None, 126.0, 0.0, 0.0, 2.0, -137.0, 11.0, 2.0, False),
    ]
    assert_rows_equal(build_price_volume_bridge(sales, catalog), expected)


def test_revenue_bridge_reconciles_with_revenue_cube(spark, awkward_dir):
    cube = queries.revenue_cube(spark, awkward_dir).filter(
        "rollup_level = 1 AND order_month IS NOT NULL"
    )
    marts = cube, queries.revenue_bridge(spark, awkward_dir)
    assert_rows_equal(
        *(
            df.filter("revenue != 0").select("order_month", "category", "revenue")
            for df in marts
        )
    )


def test_daily_series_scale_to_multi_century_date_range(spark):
    order_dates = {"o1": "1900-01-01", "o2": "2199-12-31"}
    orders = create_dataframe(
        spark,
        "raw_orders",
        [
            (key, "c1", order_date, "completed", day(1))
            for key, order_date in order_dates.items()
        ],
    )
    sales = order_sales(
        orders,
        create_dataframe(
            spark, "raw_order_items", [line(key, key) for key in order_dates]
        ),
    )
    num_days = (date(2200, 1, 1) - date(1900, 1, 1)).days
    assert rows_of(
        active_customers(orders).selectExpr("count(*)", "sum(active_28d)")
    ) == [(num_days, 29)]
    assert rows_of(
        compute_revenue_trend(sales).selectExpr("count(*)", "sum(revenue_7d)")
    ) == [(num_days, 80.0)]
    assert rows_of(
        detect_revenue_anomalies(sales).selectExpr("count(*)", "count_if(is_anomaly)")
    ) == [(num_days, 1)]


def test_revenue_is_attributed_to_customer_country_at_order_time(spark):
    orders = create_dataframe(
        spark, "raw_orders", [order("before", 1), order("after", 9)]
    )
    lines = create_dataframe(
        spark, "raw_order_items", [line("a", "before"), line("b", "after", price=3.0)]
    )
    customers = create_dataframe(
        spark, "customer_id string, country string", [("c1", "Norland")]
    )
    country_update = (
        1,
        datetime(2026, 1, 5),
        "upsert",
        "c1",
        None,
        None,
        None,
        "Southmark",
        None,
    )
    mart = compute_monthly_revenue_by_country(
        order_sales(orders, lines),
        customers,
        create_dataframe(spark, "customer_updates", [country_update]),
    )
    assert_rows_equal(
        mart, [(day(1), "Norland", 1, 10.0), (day(1), "Southmark", 1, 3.0)]
    )


def test_recent_orders_are_excluded_from_late_return_rates(spark):
    orders = create_dataframe(
        spark,
        "raw_orders",
        [order("old", 1), order("old kept", 1), order("new", 9), order("new kept", 9)],
    )
    returns = [
        (
            change_id,
            datetime.combine(day(return_day), time()),
            "upsert",
            order_id,
            "c1",
            None,
            "returned",
        )
        for change_id, (order_id, return_day) in enumerate(
            [("new", 10), ("new", 11), ("old", 11)]
        )
    ]
    assert_rows_equal(
        compute_return_rates_by_age(
            orders, create_dataframe(spark, "order_updates", returns)
        ),
        [(1, 4, 1, 0.25), (10, 2, 1, 0.625)],
    )


def test_outage_shortly_after_revenue_spike_is_flagged(spark):
    revenue_by_day = {
        day_number: 100 + day_number % 5
        for day_number in range(1, 41)
        if day_number != 35
    } | {33: 900}
    sales = create_dataframe(
        spark,
        "order_day date, amount int",
        [(day(day_number), amount) for day_number, amount in revenue_by_day.items()],
    )
    assert_rows_equal(
        detect_revenue_anomalies(sales).filter("is_anomaly").select("order_day"),
        [(day(33),), (day(35),)],
    )


def test_prices_in_cents_are_flagged_as_drift(spark):
    price_factors = {1: 1, 2: 1, 3: 100}
    lines = [
        line(None, None, extract_day, price=factor * (5.0 + n))
        for extract_day, factor in price_factors.items()
        for n in range(200)
    ]
    report = detect_delivery_drift(
        create_dataframe(spark, "raw_order_items", lines),
        get_monitored_features("order_items"),
    )
    assert rows_of(report.filter("drifted").select("extract_date", "feature")) == [
        (day(3), "unit_price")
    ]
