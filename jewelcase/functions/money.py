"""Exact price arithmetic.

Prices are computed in integer cents and always truncated toward zero. A decimal cast or ``avg``
would round to the nearest cent instead, and floating point would lose precision.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from jewelcase.schema import PRICE_TYPE

CENT = Decimal("0.01")
MAX_CENTS = 999_999
MAX_PRICE = MAX_CENTS * CENT


def to_cents(price: Column | str) -> Column:
    """Convert a price to integer cents, truncating toward zero; null on bigint overflow."""
    price = F.col(price) if isinstance(price, str) else price
    return (price * 100).try_cast("bigint")


def to_price(cents: Column | str, data_type: str = PRICE_TYPE) -> Column:
    """Convert cents to a decimal price; null if it overflows ``data_type``."""
    cents = F.col(cents) if isinstance(cents, str) else cents
    return (cents * F.lit(CENT)).try_cast(data_type)


def truncate_to_cents(price: Column) -> Column:
    """Truncate a decimal of any precision toward zero to two decimal places."""
    return F.when(price < 0, F.ceil(price, 2)).otherwise(F.floor(price, 2))


def divide_toward_zero(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient truncated toward zero, or null if the divisor is zero."""
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))


def is_valid_price(cents: Column) -> Column:
    """Check whether a price is within the catalogue's allowed range. Null is invalid."""
    return F.coalesce(cents.between(0, MAX_CENTS), F.lit(False))


def narrowing_status(price: Column) -> Column:
    """Classify the result of narrowing a value to the catalogue's price type."""
    truncated = truncate_to_cents(price)
    return (
        F.when(price.isNull(), "missing")
        .when(F.abs(truncated) > MAX_PRICE, "out_of_range")
        .when(truncated != price, "truncated")
        .otherwise("exact")
    )


def rescale_used_price(
    requested_cents: Column, new_cents: Column, used_cents: Column
) -> Column:
    """Scale the used price proportionally when the new price changes to ``requested_cents``."""
    return divide_toward_zero(used_cents * requested_cents, new_cents)


def price_change_status(
    requested_cents: Column, new_cents: Column, used_cents: Column
) -> Column:
    """Return ``applied`` if a CD's new price can change to ``requested_cents``, else the reason."""
    return (
        F.when(new_cents.isNull(), "unknown_asin")
        .when(~is_valid_price(requested_cents), "bad_price")
        .when(requested_cents == new_cents, "unchanged")
        .when(new_cents == 0, "zero_divisor")
        .when(
            rescale_used_price(requested_cents, new_cents, used_cents) > MAX_CENTS,
            "used_overflow",
        )
        .otherwise("applied")
    )
