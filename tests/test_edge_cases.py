"""Hand-written inputs that pin down the semantics of the warehouse and its flagship join.

All values are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from portwatch.operators import joins, tables
from portwatch.specs import DIM_CITY, FACT_COLUMNS

TEMPERATURES = [
    ("2013-01-01", "10", "Portland", "United States"),
    ("2013-01-01", "20", "Portland", "United States"),
    ("2012-12-01", "99", "Portland", "United States"),
    ("2013-01-01", "99", "Portland", "Australia"),
    ("2013-01-01", "20", "Miami", "United States"),
    ("2013-01-01", "20", "Miami", "United States"),
    ("2013-02-01", "35", "Miami", "United States"),
    ("2013-03-01", None, "Miami", "United States"),
    ("2013-04-01", "n/a", "Miami", "United States"),
    ("not-a-date", "99", "Miami", "United States"),
    ("2013-01-01", None, "Anchorage", "United States"),
]
DEMOGRAPHICS = [
    ("Portland", "OR", "600", "A"),
    ("Portland", "OR", "600", "B"),
    ("Portland", "ME", "60", "A"),
    ("Miami", "FL", "400", "A"),
    ("McAllen", "TX", "140", "A"),
    ("Anchorage", "AK", "290", "A"),
]
PORTS = [("POO", "Portland", " OR"), ("POM", "Portland", " ME"), ("MIA", "Miami", " FL"),
         ("MIA", "Miami", "FL"), ("MCA", "Mcallen", " TX")]
ARRIVALS = [
    (1.0, "POO", "OR", 20545.0, 20550.0, 1.0),
    (1.0, "POO", "OR", 20545.0, 20550.0, 2.0),
    (2.0, "POO", "ME", 20545.0, None, 1.0),
    (3.0, "MIA", "NY", 20513.0, 0.0, 1.0),
    (4.0, "MIA", None, 20545.0, 20546.0, 1.0),
    (5.0, "MCA", "TX", 20545.0, 20546.0, 1.0),
    (6.0, "ZZZ", "FL", 20545.0, 20546.0, 1.0),
    (7.0, "MIA", "FL", 20545.9, -0.5, 1.0),
]


@pytest.fixture(scope="module")
def inputs(spark):
    temps = spark.createDataFrame(TEMPERATURES, "dt string, AverageTemperature string, City string, Country string")
    demo = spark.createDataFrame(DEMOGRAPHICS, "City string, StateCode string, TotalPopulation string, Race string")
    filler = {c: F.lit("1") for c in ("MedianAge", "MalePopulation", "FemalePopulation", "ForeignBorn",
                                       "AverageHouseholdSize")}
    demo = demo.withColumns(filler)
    ports = spark.createDataFrame(PORTS, "city_cd string, city_name string, state_cd string")
    arr = spark.createDataFrame(
        ARRIVALS, "cicid double, i94port string, i94addr string, arrdate double, depdate double, i94mode double"
    )
    for _, src in FACT_COLUMNS:
        if src not in arr.columns:
            arr = arr.withColumn(src, F.lit(1.0) if src in ("i94yr", "i94mon", "i94cit", "i94res", "i94bir",
                                                             "i94visa", "admnum") else F.lit("x"))
    return temps, demo, ports, arr


def test_city_temperature(inputs):
    temps = inputs[0]
    got = {r["t_city"]: r["avg_temperature"] for r in tables.city_temperature(temps).collect()}
    assert got == {"Portland": pytest.approx(59.0), "Miami": pytest.approx(77.0), "Anchorage": None}


def test_table_sizes(inputs):
    temps, demo, ports, arr = inputs
    assert tables.build_dimension(DIM_CITY, ports).count() == 4
    assert tables.build_city_demographics(demo, temps).count() == 5
    assert tables.build_fact(arr).count() == 7


def test_flagship_rows(inputs):
    temps, demo, ports, arr = inputs
    out = joins.arrivals_with_city_profile(
        tables.build_fact(arr), tables.build_dimension(DIM_CITY, ports), tables.build_city_demographics(demo, temps)
    )
    got = sorted(
        (r["cic_id"], r["arr_date"], r["dep_date"], r["total_pop"],
         None if r["avg_temperature"] is None else round(r["avg_temperature"], 6))
        for r in out.collect()
    )
    assert got == [
        (1.0, "2016-04-01", "2016-04-06", "600", 59.0),
        (2.0, "2016-04-01", None, "60", 59.0),
        (3.0, "2016-02-29", None, None, None),
        (4.0, "2016-04-01", "2016-04-02", None, None),
        (5.0, "2016-04-01", "2016-04-02", None, None),
        (7.0, "2016-04-01", "1959-12-31", "400", 77.0),
    ]


def test_fact_keeps_unknown_port_and_collapses_mode_repeats(inputs):
    fact = tables.build_fact(inputs[3])
    ids = sorted(r["cic_id"] for r in fact.collect())
    assert ids == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]


def test_fact_from_text_columns(inputs):
    arr = inputs[3]
    as_text = arr.select(*[F.col(c).cast("string").alias(c) for c in arr.columns])
    fact = tables.build_fact(as_text)
    dates = {r["cic_id"]: (r["arr_date"], r["dep_date"]) for r in fact.collect()}
    # In text columns "0.0" is a real day count, 1960-01-01.
    assert dates["3.0"] == ("2016-02-29", "1960-01-01")
    assert dates["7.0"] == ("2016-04-01", "1959-12-31")


def test_temperature_anomaly_found_against_its_month_normal(spark):
    from portwatch.operators.climate import city_temperature_anomalies

    # Made-up January readings: a steady 1951-1980 normal, then one very cold January.
    rows = [(f"{y}-01-01", str(10.0 + (y % 3) * 0.5), "Townsville", "United States") for y in range(1951, 1981)]
    rows += [("1990-01-01", "2.0", "Townsville", "United States"), ("1991-01-01", "10.4", "Townsville", "United States")]
    rows += [("1990-01-01", "2.0", "Townsville", "Elsewhere")]
    temps = spark.createDataFrame(rows, "dt string, AverageTemperature string, City string, Country string")
    out = city_temperature_anomalies(temps).collect()
    assert [(str(r["dt"]), r["reading"]) for r in out] == [("1990-01-01", 2.0)]
    base = [10.0 + (y % 3) * 0.5 for y in range(1951, 1981)]
    mean = sum(base) / len(base)
    sd = (sum((b - mean) ** 2 for b in base) / (len(base) - 1)) ** 0.5
    assert out[0]["z"] == pytest.approx((2.0 - mean) / sd)
