"""Date decoding.

Arrival records count days from 1960-01-01 (the SAS epoch), stored as a
number.  Temperature readings carry ISO ``yyyy-MM-dd`` text and admission
limits carry ``MMddyyyy`` text.  Malformed values decode to NULL instead of
failing the job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of the day counts in arrival records.
DAY_ZERO = "1960-01-01"
# Offsets from day zero to 0001-01-01 and to 9999-12-31, the range of Spark dates.
FIRST_DAY_OFFSET = -715509
LAST_DAY_OFFSET = 2936549


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sas_day(c: Column | str, zero_is_null: bool = True) -> Column:
    """Decode a day count since 1960-01-01 to a DATE.

    The value is read as a number (text is parsed, junk gives NULL) and
    rounded down, so -0.5 is 1959-12-31.  NULL, NaN and results outside
    years 1-9999 give NULL.  With ``zero_is_null`` a value of exactly 0 also
    gives NULL, which is how a missing day is coded in numeric columns.
    """
    v = _col(c).try_cast("double")
    offset = F.floor(v)
    bad = v.isNull() | F.isnan(v) | ~offset.between(FIRST_DAY_OFFSET, LAST_DAY_OFFSET)
    if zero_is_null:
        bad = bad | (v == 0)
    return F.when(~bad, F.date_add(F.lit(DAY_ZERO).cast("date"), offset.cast("int")))


def sas_date(c: Column | str, zero_is_null: bool = True) -> Column:
    """Decode a day count since 1960-01-01 to ``yyyy-MM-dd`` text (see :func:`sas_day`)."""
    return sas_day(c, zero_is_null).cast("string")


def iso_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text to a DATE; any other text gives NULL."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def mmddyyyy_date(c: Column | str) -> Column:
    """Parse ``MMddyyyy`` text (an admitted-until date) to a DATE.

    ``D/S``, ``99999999`` and impossible dates give NULL.
    """
    return F.try_to_date(_col(c), "MMddyyyy")
