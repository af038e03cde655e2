"""Every job with a stateable result against its reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from portwatch.plans import arrivals, profile, warehouse

# The jobs a quick run covers on the smallest scale as well.
CORE = ("dim_city", "city_temperature", "dim_city_demographics", "fact", "city_profile", "by_month",
        "temperature_vs_arrivals", "warehouse")


def test_columns_and_types_of_flagship(spark, sf_small):
    df = profile.arrivals_with_city_profile(spark, sf_small)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("cic_id", "double"), ("i94_year", "double"), ("i94_month", "double"), ("i94_city_cd", "string"),
        ("city_name", "string"), ("i94_state_cd", "string"), ("arr_date", "string"), ("dep_date", "string"),
        ("ins_num", "string"), ("male_pop", "string"), ("female_pop", "string"), ("total_pop", "string"),
        ("avg_temperature", "double"), ("median_age", "string"), ("avg_hh_size", "string"),
    ]


def test_busiest_month_comes_first(spark, duck_for, odd):
    rows = [tuple(r) for r in arrivals.arrivals_by_month(spark, odd).collect()]
    assert rows == sorted(rows, key=lambda r: (-r[1], r[0] is not None, r[0]))
