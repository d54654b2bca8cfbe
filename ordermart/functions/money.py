"""Exact decimal arithmetic for money, so that totals do not depend on summation order."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, expr, lit, try_divide, when

CATALOG_PRICE_TYPE = "decimal(10,2)"
EXACT_PRICE_TYPE = "decimal(24,8)"
EXACT_TOTAL_TYPE = "decimal(32,8)"


def catalog_price(price: Column) -> Column:
    """Round a price half-up to cents. Return null if it is unparseable or overflows the catalog price type."""
    return price.try_cast(CATALOG_PRICE_TYPE)


def is_valid_catalog_price(price: Column) -> Column:
    """Return whether a price rounds to a positive catalog price. The result is never null."""
    return coalesce(catalog_price(price) > 0, lit(False))


def line_amount(price_col: str = "unit_price") -> Column:
    """Return ``quantity`` times the price of an order line as an exact decimal.

    Spark casts a double to a decimal via a string. Typical prices convert twice as fast when scaled to an
    integer number of 1e-8 units, which a double represents exactly.

    Prices use eight decimal places. A price of 10^16 or more fails the job rather than being silently excluded
    from revenue. Infinity and NaN yield null.
    """
    double_price = f"try_cast({price_col} AS double)"
    fast_cast = f"CAST(CAST(rint({double_price} * 1e8) AS bigint) AS decimal(16,0)) * 0.00000001"
    overflow_error = f"raise_error(concat('The price ', {price_col}, ' is too large to be summed exactly'))"
    fallback_cast = f"coalesce(try_cast({price_col} AS {EXACT_PRICE_TYPE}), IF(abs({double_price}) < double('inf'), {overflow_error}, NULL))"
    exact_price = f"IF(abs({double_price}) < 1e7, CAST({fast_cast} AS {EXACT_PRICE_TYPE}), {fallback_cast})"
    return expr(f"quantity * {exact_price}")


def multiply_by_count(amount: Column, count: Column) -> Column:
    """Multiply a decimal amount by a row count.

    Both operands are cast to a lower precision if they fit; otherwise Spark would reduce the result's scale to six.
    """
    exact_product = amount.try_cast("decimal(25,8)") * count.try_cast("decimal(12,0)")
    return coalesce(exact_product, (amount * count).cast("decimal(38,8)"))


def mean_rounded_to_cents(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to cents (half away from zero), or null if the count is zero.

    Integer division avoids the double rounding that decimal division would cause.
    """
    total = total.cast(EXACT_TOTAL_TYPE)
    rounding_offset = when(total < 0, -count).otherwise(count)
    return when(
        count > 0, call_function("div", total * 200 + rounding_offset, count * 2) / 100
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
