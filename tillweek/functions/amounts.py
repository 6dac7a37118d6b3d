"""Parsing, aggregation and arithmetic for amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillweek.config import POUNDS_PER_KILOGRAM
from tillweek.functions.columns import (
    ColumnOrName,
    as_column,
    fail_if_unparseable,
    fill_null,
)

# Types for a single amount, a sum of amounts, and a rollup of the summary's totals.
AMOUNT_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(28, 2)
GRAND_TOTAL_TYPE = DecimalType(38, 2)

# The widest decimal type that Spark sums as a long, and the smallest value that overflows the type.
_NARROW_AMOUNT_TYPE = DecimalType(8, 2)
_MILLION = 1_000_000

# Spark's casts also accept 'NaN', '1d' and tabs, so validate strings against this pattern first.
_NUMBER_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def is_invalid_number(text: ColumnOrName) -> Column:
    """Return true for non-null, non-numeric text. Surrounding spaces and exponents are valid."""
    return F.isnotnull(text) & ~F.rlike(text, F.lit(_NUMBER_PATTERN))


def _extract_number_text(text: ColumnOrName) -> Column:
    return F.when(F.rlike(text, F.lit(_NUMBER_PATTERN)), F.trim(text))


def try_parse_number(text: ColumnOrName) -> Column:
    """Parse a string as a double, returning null for invalid input."""
    return _extract_number_text(text).cast("double")


def parse_number(text: ColumnOrName) -> Column:
    """Parse a string as a double, failing the query on invalid input."""
    return fail_if_unparseable(try_parse_number(text), text, "a number")


def amount_or_zero(text: ColumnOrName) -> Column:
    """Parse an amount, rounding half up to cents. Return 0 for null or invalid input."""
    return fill_null(_extract_number_text(text).try_cast(TOTAL_TYPE), 0)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return fill_null(F.sum(value), 0)


def sum_amounts(value: ColumnOrName) -> Column:
    """Sum amounts exactly as ``TOTAL_TYPE``, returning null if there are no non-null values.

    Spark sums wide decimals as BigDecimal, which takes three times as long as narrow decimals. To
    avoid this, whole millions (which are rare) and remainders are summed separately, then combined.
    The result is exact for groups of up to ten billion rows and totals below 10**16.
    """
    value = as_column(value)
    is_wide = (value >= _MILLION) | (value <= -_MILLION)
    millions = F.sum(F.when(is_wide, (value / _MILLION).cast("long")))
    remainder = F.sum(
        F.when(is_wide, value % _MILLION).otherwise(value).cast(_NARROW_AMOUNT_TYPE)
    )
    return F.coalesce(millions.cast(TOTAL_TYPE) * _MILLION + remainder, remainder).cast(
        TOTAL_TYPE
    )


def sum_amounts_or_zero(value: ColumnOrName) -> Column:
    """Aggregate with ``sum_amounts``, returning 0 if there are no non-null values."""
    return fill_null(sum_amounts(value), 0)


def grand_totals(*names: str) -> list[Column]:
    """Build a grand total aggregate for each summary amount column, preserving its name."""
    return [
        sum_amounts_or_zero(name).cast(GRAND_TOTAL_TYPE).alias(name) for name in names
    ]


def measure_sums(*names: str, where: Column | None = None) -> list[Column]:
    """Build a sum for each measure, preserving its name and optionally filtering by ``where``.

    Columns ending in ``_val`` are treated as amounts, and all others as counts.
    """
    sums = []
    for name in names:
        value = F.col(name) if where is None else F.when(where, F.col(name))
        sums.append(
            (sum_amounts(value) if name.endswith("_val") else F.sum(value)).alias(name)
        )
    return sums


def safe_divide(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide without rounding, returning null unless the divisor is positive."""
    divisor = as_column(divisor)
    return F.when(
        divisor > 0, as_column(numerator).cast("double") / divisor.cast("double")
    )


def kg_to_pounds(kilograms: ColumnOrName) -> Column:
    """Convert kilograms to pounds without rounding. Decimals stay exact; doubles stay doubles."""
    return as_column(kilograms) * F.lit(Decimal(POUNDS_PER_KILOGRAM))


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a decimal amount."""
    return (as_column(cents) * F.lit(Decimal("0.01"))).cast(AMOUNT_TYPE)


def unit_price_cents(value: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Return ``value / quantity`` in integer cents, rounded half up. Both must be positive.

    Integer arithmetic is exact here, and several times faster than decimal division.
    """
    cents = (as_column(value) * 100).cast("long")
    quantity = as_column(quantity)
    rem = cents % quantity
    return F.call_function("div", cents, quantity) + (rem >= quantity - rem).cast(
        "long"
    )


def prorate(amount: ColumnOrName, weight: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``amount * weight / total`` rounded to cents, with ties rounded away from zero.

    ``total`` must be positive. Wide decimal division keeps six decimal places, which would cause
    double rounding, and Spark's integer division overflows at 64 bits. Subtracting the remainder
    before dividing keeps the result exact.
    """
    amount = as_column(amount)
    weight = as_column(weight)
    total = as_column(total)
    numerator = F.abs(amount * weight) * 200 + total
    divisor = total * 2
    cents = (numerator - numerator % divisor) / divisor
    signed_cents = F.when((amount < 0) != (weight < 0), -cents).otherwise(cents)
    return (signed_cents * F.lit(Decimal("0.01"))).cast(TOTAL_TYPE)
