"""Number parsing and unit conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Decimal text, with an optional sign, exponent and padding; not words such as NaN, nor type suffixes.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def as_number(c: Column | str) -> Column:
    """Read decimal text (or any number) as DOUBLE; other text and values that are not finite give NULL."""
    value = _col(c).try_cast("double")
    return F.when(_col(c).cast("string").rlike(DECIMAL_TEXT) & (F.abs(value) < float("inf")), value)


def as_whole_number(c: Column | str) -> Column:
    """Read text as BIGINT; text that is not a whole number gives NULL."""
    return _col(c).try_cast("bigint")


def celsius_to_fahrenheit(c: Column | str) -> Column:
    """Convert degrees Celsius to Fahrenheit, unrounded; NULL stays NULL."""
    return _col(c) * 1.8 + 32
