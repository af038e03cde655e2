"""Correlation and least-squares fits as Spark aggregates.

Each statistic is one aggregation over the rows; only a handful of sums
reach the driver, where a fit's small linear system is solved.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pearson_r(x: Column | str, y: Column | str) -> Column:
    """Sample correlation of ``x`` and ``y``; NULL with under two rows or zero spread."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def correlation(df: DataFrame, x: str, y: str, count_name: str) -> DataFrame:
    """One row: the number of rows (``count_name``) and ``pearson_r`` of ``x`` and ``y``."""
    return df.agg(F.count(F.lit(1)).alias(count_name), pearson_r(x, y).cast("double").alias("pearson_r"))


OLS_SCHEMA = T.StructType([
    T.StructField("cities", T.LongType()),
    T.StructField("b0", T.DoubleType()),
    T.StructField("b1", T.DoubleType()),
    T.StructField("b2", T.DoubleType()),
    T.StructField("r_squared", T.DoubleType()),
])


def least_squares_2(df: DataFrame, y: str, x1: Column, x2: Column, min_rows: int = 4) -> DataFrame:
    """Fit ``y = b0 + b1*x1 + b2*x2`` by ordinary least squares.

    The cross-product sums of the design are gathered by one aggregation;
    the 3-by-3 normal equations are solved on the driver.  Coefficients and
    R-squared are NULL with fewer than ``min_rows`` rows or a singular fit.
    """
    cols = {"y": F.col(y).cast("double"), "a": x1.cast("double"), "b": x2.cast("double")}
    rows = df.select(*[c.alias(k) for k, c in cols.items()])
    sums = rows.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(p) * F.col(q)).alias(p + q) for p, q in
          (("a", "a"), ("a", "b"), ("b", "b"), ("a", "y"), ("b", "y"), ("y", "y"))],
        *[F.sum(F.col(p)).alias(p) for p in ("a", "b", "y")],
    ).first()
    n = sums["n"]
    out = (n, None, None, None, None)
    if n >= min_rows:
        xtx = np.array([
            [n, sums["a"], sums["b"]],
            [sums["a"], sums["aa"], sums["ab"]],
            [sums["b"], sums["ab"], sums["bb"]],
        ], dtype=float)
        xty = np.array([sums["y"], sums["ay"], sums["by"]], dtype=float)
        if np.linalg.matrix_rank(xtx) == 3 and np.linalg.cond(xtx) < 1e12:
            beta = np.linalg.solve(xtx, xty)
            sst = sums["yy"] - sums["y"] ** 2 / n
            sse = sums["yy"] - float(beta @ xty)
            r2 = 1.0 - sse / sst if sst > 0 else None
            if r2 is not None and not math.isfinite(r2):
                r2 = None
            out = (n, float(beta[0]), float(beta[1]), float(beta[2]), r2)
    return df.sparkSession.createDataFrame([out], OLS_SCHEMA)
