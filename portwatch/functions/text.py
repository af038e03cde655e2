"""Text helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column | str) -> Column:
    """Trim leading and trailing spaces; empty text becomes NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.trim(c), F.lit(""))


def starts_with_any(c: Column | str, prefixes: Iterable[str]) -> Column:
    """True when the text starts with one of ``prefixes``, ignoring case."""
    c = F.lower(F.col(c) if isinstance(c, str) else c)
    out = F.lit(False)
    for p in prefixes:
        out = out | c.startswith(p.lower())
    return out
