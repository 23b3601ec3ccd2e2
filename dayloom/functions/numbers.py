"""Strict numeric parsing, and arithmetic that is independent of row order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from dayloom.functions.text import strip

# Only checks for allowed characters; the subsequent cast validates the syntax.
_DECIMAL_PATTERN = r"^[-+.\deE]++\z"
_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"

_EXACT_DECIMAL_TYPE = "decimal(30,18)"
_EXACT_DECIMAL_LIMIT = 1e12
_OUTPUT_DECIMAL_TYPE = "decimal(24,2)"
_MAX_OUTPUT_DECIMAL = Decimal(10**24 - 1).scaleb(-2)


def parse_double(text: Column | str) -> Column:
    """Parse a string as a double, returning null if invalid.

    Accepts only an optional sign, digits, a fraction and an exponent; a plain cast would also
    accept ``NaN``, ``Infinity`` and ``1d``.
    """
    # Try the raw value first: trimming dominates the cost, and few values are padded.
    raw = F.col(text) if isinstance(text, str) else text
    trimmed = strip(text)
    fast_path = F.when(raw.rlike(_DECIMAL_PATTERN), raw.try_cast("double"))
    return fast_path.when(trimmed.rlike(_DECIMAL_PATTERN), trimmed.try_cast("double"))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse a string as an integer, returning null if it is invalid or overflows ``data_type``."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def to_exact_total(number: Column) -> Column:
    """Convert a double to a *total*: a struct whose value is ``fine + wide``, one of them zero.

    ``fine`` holds the number's decimal representation, so sums and means are exact. A number too
    large for that has almost no fractional precision left and stays a double in ``wide``.
    """
    overflows = F.abs(number) >= _EXACT_DECIMAL_LIMIT
    decimal_part = F.when(overflows, 0).otherwise(number).cast(_EXACT_DECIMAL_TYPE)
    return F.struct(
        decimal_part.alias("fine"), F.when(overflows, number).otherwise(0).alias("wide")
    )


def exact_sum(number: Column) -> Column:
    """Sum a column of doubles into a total struct; see :func:`to_exact_total`."""
    parts = to_exact_total(number)
    return F.struct(F.sum(parts.fine).alias("fine"), F.sum(parts.wide).alias("wide"))


def total_to_double(total: Column) -> Column:
    return total.fine + total.wide


def total_to_decimal(total: Column, divisor: Column | int = 1) -> Column:
    """Divide a total by ``divisor``, rounding to two places and clamping to 22 integer digits."""
    decimal_part = total.fine.try_cast("decimal(37,18)")
    combined = F.when(total.wide == 0, decimal_part).otherwise(
        decimal_part + total.wide.try_cast(_EXACT_DECIMAL_TYPE)
    )
    exact = _divide(combined, divisor)
    approx = total_to_double(total) / divisor
    clamped = F.when(approx > 0, _MAX_OUTPUT_DECIMAL).when(
        approx < 0, -_MAX_OUTPUT_DECIMAL
    )
    return F.coalesce(
        round_two_places(exact), approx.try_cast(_OUTPUT_DECIMAL_TYPE), clamped
    )


def round_two_places(number: Column) -> Column:
    """Round an exact decimal to two places using half-even rounding."""
    return F.bround(number, 2).cast(_OUTPUT_DECIMAL_TYPE)


def seconds_to_units(seconds: Column, unit_seconds: int) -> Column:
    """Convert whole seconds to minutes or hours, rounded to two decimal places."""
    return round_two_places(seconds.cast("decimal(30,10)") / unit_seconds)


def parse_rounded_measure(text: Column, divisor: int = 1) -> Column:
    """Parse a number, divide by ``divisor`` and round to two places using decimal arithmetic."""
    rounded = round_two_places(_divide(text.try_cast("decimal(38,18)"), divisor)).cast(
        "double"
    )
    overflow_fallback = text.try_cast("double") / divisor
    return F.when(text.rlike(_DECIMAL_PATTERN), F.coalesce(rounded, overflow_fallback))


def _divide(number: Column, divisor: Column | int) -> Column:
    """Divide unless ``divisor`` is 1, where Spark would still perform a full decimal division."""
    return number if isinstance(divisor, int) and divisor == 1 else number / divisor
