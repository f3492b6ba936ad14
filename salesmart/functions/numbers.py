"""Numeric parsing and arithmetic helpers shared by reports."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    struct,
    substr,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from salesmart.functions.binding import let
from salesmart.functions.text import padded_pattern
from salesmart.schemas import MONEY_TOTAL

# Covers all magnitudes below 1e18. Strings are never parsed via a double, because 1.005 must
# round up to 1.01.
EXACT_DECIMAL = DecimalType(38, 20)

_NUMBER = padded_pattern(r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?")

# Fast path: nearly all numbers match this pattern and can be cast directly.
_SIMPLE_DECIMAL = padded_pattern(r"-?\d{1,18}+(?!\d)\.?\d{0,20}+")

_INTEGER_DIGITS = r"[^\d.]*+(\d*+)"
_EXPONENT = r"[eE]([+-]?\d++)"


def to_number(
    col: Column, ignoring: str = "", kind: DataType = EXACT_DECIMAL
) -> Column:
    """Parse a string as a number after removing ``ignoring``, returning null if it is invalid.

    A valid number has ASCII digits with an optional sign, decimal point and exponent, and a
    magnitude below 1e18. ``inf``, ``nan`` and ``1d`` are rejected, though a cast to double
    accepts them.

    A double result is the nearest double to the full-precision input. For input of any length, an
    ``EXACT_DECIMAL`` result behaves like the full-precision value when rounded to fewer than 20
    decimal places or compared with non-zero numbers that have fewer than 20 decimal places.
    """
    text = replace(col, lit(ignoring)) if ignoring else col
    exact = when(text.rlike(_NUMBER), _truncate_to_exact_decimal(text))
    fallback = (
        exact if kind == EXACT_DECIMAL else when(exact.isNotNull(), text.try_cast(kind))
    )
    return when(text.rlike(_SIMPLE_DECIMAL), text.try_cast(kind)).otherwise(fallback)


def percent_to_ratio(percent: Column) -> Column:
    """Divide an ``EXACT_DECIMAL`` by 100 by shifting the decimal point; multiplying would round."""
    shifted = concat(percent.cast("string"), lit("e-2"))
    return when(shifted.endswith("00e-2"), shifted.try_cast(EXACT_DECIMAL)).otherwise(
        _truncate_to_exact_decimal(shifted)
    )


def total(amount: Column | str) -> Column:
    """Return the exact sum of a monetary column, or null if it has no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def mean_amount(amount: Column, count: Column) -> Column:
    """Divide a monetary total by a count, using whole cents to preserve exact ties."""
    return safe_divide(amount * 100, count * 100)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def to_wide_decimal(count: Column) -> Column:
    """Cast a count to decimal to avoid 64-bit integer overflow in multiplication."""
    return count.cast("decimal(18,0)")


def ratio_at_least(numerator: Column, denominator: Column, threshold: float) -> Column:
    """Check whether a ratio of integers is at least ``threshold``, without rounding error."""
    bound = Fraction(str(threshold))
    return numerator * Decimal(bound.denominator) >= denominator * Decimal(
        bound.numerator
    )


def _truncate_to_exact_decimal(text: Column) -> Column:
    """Convert a valid numeric string to ``EXACT_DECIMAL``, returning null on overflow.

    A plain cast rounds, which risks a double-rounding error when later rounding to cents. Instead,
    digits beyond the scale are truncated, and if any were non-zero, the last retained digit is
    forced to be non-zero (a sticky digit).
    """

    def build_decimal(parts: Column) -> Column:
        digits, num_kept = parts["digits"], parts["kept"]
        sticky_digit = (
            substr(digits, num_kept + 1).rlike("[1-9]").cast("int").cast("string")
        )
        unscaled = concat(lit("0"), rpad(digits, num_kept, "0"))
        adjusted = regexp_replace(
            unscaled, r"\A(0*+[1-9]\d*)0\z", concat(lit("$1\\"), sticky_digit)
        )
        sign = regexp_extract(text, r"\A\s*+(-?)", 1)
        return concat(sign, adjusted, lit(f"e-{EXACT_DECIMAL.scale}")).try_cast(
            EXACT_DECIMAL
        )

    digits = regexp_replace(text, r"[eE].*|\D", "")
    exponent = coalesce(regexp_extract(text, _EXPONENT, 1).try_cast("double"), lit(0))
    num_digits = (
        length(regexp_extract(text, _INTEGER_DIGITS, 1))
        + exponent
        + EXACT_DECIMAL.scale
    )
    # Cap the padding: any non-zero value already overflows at this length.
    num_kept = greatest(
        least(num_digits, length(text) + EXACT_DECIMAL.precision), lit(0)
    ).cast("int")
    return let(struct(digits.alias("digits"), num_kept.alias("kept")), build_decimal)
