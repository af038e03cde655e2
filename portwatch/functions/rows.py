"""Expressions over whole rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns: Iterable[str]) -> list[Column]:
    """Two 64-bit hashes of a row's ``columns``, equal for equal rows and never NULL.

    NULL equals NULL, NaN equals NaN and both zeros are one value.  One hash
    takes the columns forwards and the other backwards, so different rows
    share both only with a chance of about one in 2^128 per pair.
    """
    # A hash passes over NULL, so whether there is one is hashed too.
    values = [v for c in columns for v in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    return [F.xxhash64(*values).alias("digest_forwards"), F.xxhash64(*reversed(values)).alias("digest_backwards")]
