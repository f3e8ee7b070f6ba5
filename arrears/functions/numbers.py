"""Column expressions for monetary amounts, ratios and scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    format_number,
    isnan,
    lit,
    log2,
    try_divide,
    when,
)

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

# The smallest absolute value that overflows MONEY.
MONEY_LIMIT = 1e16


def to_money(amount: Column) -> Column:
    """Cast to ``MONEY``, rounding to cents with ties away from zero. Return null for NaN or on overflow."""
    return amount.try_cast(MONEY)


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def overflows_money(amount: Column) -> Column:
    """Check whether an amount overflows ``MONEY``. False for null and NaN, which count as missing values."""
    return coalesce(~isnan(amount) & (F.abs(amount) >= MONEY_LIMIT), lit(False))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or null if it has no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or zero if it has no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def magnitude_band(amount: Column) -> Column:
    """Bin an amount on a log2 scale: -1 if negative, 0 for zero, and 1 or higher if positive."""
    return (
        when(amount > 0, floor(log2(amount + 1)) + 1)
        .when(amount == 0, 0)
        .when(amount < 0, -1)
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero.

    Both operands are cast first, because dividing high-precision decimals keeps only six decimal places.
    """
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_percentage(numerator: Column, denominator: Column) -> Column:
    """Return a percentage (0 to 100), rounding its binary floating-point value half-even to two decimals.

    ``round`` and ``bround`` use the shortest decimal representation instead, so they misround 1/32 or 1/4000.
    """
    return format_number(ratio(numerator, denominator) * 100, 2).cast("double")


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact ceiling division of non-negative integers."""
    return int_div(dividend + divisor - 1, divisor)


def nan_to_null(value: Column) -> Column:
    return when(~isnan(value), value)


def finite_or_null(value: Column) -> Column:
    return when(F.abs(value) < float("inf"), value)
