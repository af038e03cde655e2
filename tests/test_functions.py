"""Column functions against plain Python."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from portwatch.functions import celsius_to_fahrenheit, iso_date, mmddyyyy_date, sas_date

DAY_ZERO = dt.date(1960, 1, 1)


def python_sas_date(v, zero_is_null=True):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if zero_is_null and v == 0:
        return None
    try:
        return (DAY_ZERO + dt.timedelta(days=math.floor(v))).isoformat()
    except OverflowError:
        return None


@settings(max_examples=40, deadline=None)
@given(st.lists(
    st.one_of(
        st.none(),
        st.just(0.0),
        st.just(float("nan")),
        st.floats(min_value=-800000, max_value=3000000, allow_nan=False),
        st.integers(min_value=-1000, max_value=60000).map(float),
    ),
    min_size=1, max_size=30,
))
def test_sas_date_agrees_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("d", T.DoubleType())]))
    got = [r[0] for r in df.select(sas_date("d")).collect()]
    assert got == [python_sas_date(v) for v in values]


def test_sas_date_edges(spark):
    rows = [(20545.0,), (20545.9,), (-0.5,), (0.0,), (None,), (20513.0,), (2936549.0,), (2936550.0,), (-715510.0,)]
    df = spark.createDataFrame(rows, "d double")
    got = [r[0] for r in df.select(sas_date("d")).collect()]
    assert got == ["2016-04-01", "2016-04-01", "1959-12-31", None, None, "2016-02-29", "9999-12-31", None, None]


def test_sas_date_from_text_keeps_zero(spark):
    df = spark.createDataFrame([("0",), ("20545",), ("junk",), ("",)], "d string")
    got = [r[0] for r in df.select(sas_date("d", zero_is_null=False)).collect()]
    assert got == ["1960-01-01", "2016-04-01", None, None]


def test_iso_and_admission_dates(spark):
    df = spark.createDataFrame(
        [("2013-01-01", "10172016"), ("01/01/2000", "D/S"), ("not-a-date", "99999999"), (None, "02302016")],
        "dt string, until string",
    )
    got = [(r[0], r[1]) for r in df.select(iso_date("dt"), mmddyyyy_date("until")).collect()]
    assert got == [(dt.date(2013, 1, 1), dt.date(2016, 10, 17)), (None, None), (None, None), (None, None)]


def test_celsius_to_fahrenheit(spark):
    values = [-40.0, 0.0, 10.0, 15.0, 25.0, 37.123, None]
    df = spark.createDataFrame([(v,) for v in values], "c double")
    got = [r[0] for r in df.select(celsius_to_fahrenheit("c")).collect()]
    assert got == [None if v is None else v * 1.8 + 32 for v in values]
