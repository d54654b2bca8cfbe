"""Tests for date, money and text column expressions, with ANSI mode on and off."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from ordermart.functions.dates import (
    coerce_to_timestamp,
    month_start,
    parse_date,
    parse_timestamp,
    to_utc_date,
    week_start,
)
from ordermart.functions.money import (
    catalog_price,
    is_valid_catalog_price,
    line_amount,
    mean_rounded_to_cents,
    safe_divide,
    multiply_by_count,
)
from ordermart.functions.text import (
    normalize_email,
    normalize_name,
    parse_value,
    trigrams,
)
from tests.builders import create_dataframe, settings
from tests.comparison import rows_of

VALUE = "value"


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def check(spark, request):
    """Yield a helper asserting that an expression over column ``value`` maps each input to its expected output."""

    def assert_expression_results(expression, data_type: str, cases: dict) -> None:
        result_df = create_dataframe(
            spark, f"{VALUE} {data_type}", [(value,) for value in cases]
        ).select(expression)
        assert dict(zip(cases, (result for (result,) in rows_of(result_df)))) == cases

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_expression_results


def test_parse_timestamp_converts_iso_strings_to_utc(check):
    cases = {
        "2026-03-05 10:15:30": datetime(2026, 3, 5, 10, 15, 30),
        "  2026-03-05T10:15:30.25Z ": datetime(2026, 3, 5, 10, 15, 30, 250_000),
        "2026-03-05T01:00:00+02:00": datetime(2026, 3, 4, 23),
        "2026-03-05 23:00:00-0130": datetime(2026, 3, 6, 0, 30),
        "2026-3-5 7:05": datetime(2026, 3, 5, 7, 5),
        "2026-03": datetime(2026, 3, 1),
        # This time falls in the daylight saving gap of the session time zone.
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
    }
    check(parse_timestamp(col(VALUE)), "string", cases)


def test_invalid_date_strings_parse_to_null(check):
    invalid_inputs = [
        None,
        "",
        "unknown",
        "2026-02-30",
        "31/03/2026 10:15",
        "10:15:30",
        "2026-03-05 24:00:00",
        "today",
    ]
    invalid_inputs += [
        "2026-03-05 at noon",
        "2026-03-05 10:15:30 Europe/Paris",
        "\t2026-03-05",
        "2026-03-05\n",
    ]
    check(parse_timestamp(col(VALUE)), "string", dict.fromkeys(invalid_inputs))
    check(parse_date(col(VALUE)), "string", dict.fromkeys(invalid_inputs))


def test_parse_date_ignores_utc_offset(check):
    check(
        parse_date(col(VALUE)),
        "string",
        {"2026-03-05T23:30:00-08:00": date(2026, 3, 5)},
    )


def test_coerce_to_timestamp_treats_naive_values_as_utc(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2026-03-08 02:30:00' AS time, DATE '2026-03-08' AS day"
    )
    timestamps_df = df.select(
        coerce_to_timestamp(df, "time").alias("time"),
        coerce_to_timestamp(df, "day").alias("day"),
    )
    assert rows_of(timestamps_df) == [
        (datetime(2026, 3, 8, 2, 30), datetime(2026, 3, 8))
    ]


def test_to_utc_date_rolls_over_at_utc_midnight(check):
    cases = {
        datetime(2026, 3, 1, 23, 59, 59, 999_999): date(2026, 3, 1),
        datetime(2026, 3, 2): date(2026, 3, 2),
        datetime(1969, 12, 31, 23, 59, 59, 500_000): date(1969, 12, 31),
        None: None,
    }
    check(to_utc_date(VALUE), "timestamp", cases)


def test_weeks_start_on_monday_and_months_on_the_first(check):
    check(
        week_start(VALUE),
        "date",
        {date(2026, 3, 1): date(2026, 2, 23), date(2026, 3, 2): date(2026, 3, 2)},
    )
    check(month_start(VALUE), "date", {date(2026, 2, 28): date(2026, 2, 1)})


def test_catalog_price_uses_decimal_half_up_rounding(check):
    cases = {
        1.005: Decimal("1.01"),
        0.004: Decimal("0.00"),
        99999999.994: Decimal("99999999.99"),
        1e8: None,
    }
    check(catalog_price(col(VALUE)), "double", cases)


def test_valid_catalog_price_must_be_positive_and_in_range(check):
    invalid_prices = [None, 0.0, -1.0, 0.004, 99999999.995, float("inf"), float("nan")]
    check(
        is_valid_catalog_price(col(VALUE)),
        "double",
        {0.005: True} | dict.fromkeys(invalid_prices, False),
    )


def test_line_amounts_are_exact(spark):
    cases = {
        (3, 0.1): Decimal("0.3"),
        (-2, 19.9999): Decimal("-39.9998"),
        (2**31 - 1, 99999999.995): Decimal("99999999.995") * (2**31 - 1),
        (None, 1.0): None,
        (1, float("inf")): None,
    }
    amounts_df = create_dataframe(
        spark, "quantity int, unit_price double", cases
    ).select(line_amount())
    assert [amount for (amount,) in rows_of(amounts_df)] == list(cases.values())


def test_line_amount_raises_on_price_overflow(spark):
    with pytest.raises(Exception, match="too large to be summed"):
        create_dataframe(spark, "quantity int, unit_price double", [(1, 1e16)]).select(
            line_amount()
        ).collect()


def test_multiply_by_count_preserves_scale_without_overflow(check):
    cases = {
        Decimal("0.00000001"): Decimal("0.00000003"),
        Decimal(10**20): Decimal(3 * 10**20),
        None: None,
    }
    check(multiply_by_count(col(VALUE), lit(3).cast("bigint")), "decimal(38,8)", cases)


def test_mean_rounds_half_away_from_zero(check):
    cases = {
        Decimal("0.015"): 0.01,
        Decimal("-0.015"): -0.01,
        Decimal("0.01499999"): 0.0,
        Decimal(10): 3.33,
    }
    check(mean_rounded_to_cents(col(VALUE), lit(3)), "decimal(32,8)", cases)


def test_division_by_zero_returns_null(check):
    check(mean_rounded_to_cents(lit(1), col(VALUE)), "bigint", {0: None})
    check(safe_divide(lit(1), col(VALUE)), "bigint", {0: None, 4: 0.25})


def test_normalize_email_lowercases_and_trims_only_spaces(check):
    # These email addresses are synthetic.
    cases = {
        " ÉVA@Example.COM  ": "éva@example.com",
        "\tA@example.com\xa0": "\ta@example.com\xa0",
        None: None,
    }
    check(normalize_email(VALUE), "string", cases)


def test_trigrams_use_unicode_code_points(check):
    check(
        trigrams(normalize_name(VALUE)),
        "string",
        {" A\n\t😀b ": [" 😀b", "a 😀"], "aaaa": ["aaa"], "ab": []},
    )


def test_parse_value_returns_null_for_invalid_numbers(check):
    check(
        parse_value(col(VALUE), "int"),
        "string",
        {"-3": -3, "1.5": None, "two": None, "2147483648": None},
    )
    check(
        parse_value(col(VALUE), "double"),
        "string",
        {"-.5": -0.5, "$12.99": None, "NaN": None, "1d": None},
    )
