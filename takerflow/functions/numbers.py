"""Numeric parsing, and arithmetic that safely handles nulls, NaN and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from takerflow.functions import ColumnOrName, as_column

# A cast alone is too lenient: it also accepts "Infinity", "1d" and hexadecimal floats.
DECIMAL_CHARACTERS = "0123456789.+-eE "


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string to a double; null for ``NaN`` and any other text."""
    has_valid_chars = F.ltrim(text, F.lit(DECIMAL_CHARACTERS)) == ""
    return F.when(has_valid_chars, as_column(text).try_cast("double"))


def is_malformed_number(text: ColumnOrName) -> Column:
    """Check whether text is non-null but neither a decimal number nor ``NaN``. Never null."""
    return F.isnotnull(text) & parse_number(text).isNull() & (F.trim(text) != "NaN")


def zero_if_missing(value: ColumnOrName) -> Column:
    """Replace null and NaN with 0. A single NaN would otherwise propagate through a sum."""
    return F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null, since JSON and SQL can't represent them."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def is_positive_finite(value: ColumnOrName) -> Column:
    """Check whether the value is positive and finite. NaN fails: Spark orders it above infinity."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, as_column(value))), F.lit(0.0))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check whether a group has multiple distinct values. Exact, unlike a zero-variance check."""
    return F.min(value) < F.max(value)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))
