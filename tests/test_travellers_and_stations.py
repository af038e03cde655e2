"""Parties, published groups, port summaries and station checks against plain versions on made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from portwatch.operators import stations, travellers
from portwatch.plans import daily
from portwatch.plans.common import fact_rows


def test_parties_cross_the_borders_of_number_cells(spark, monkeypatch):
    monkeypatch.setattr(travellers, "CELL", 25)
    rng = random.Random(3)
    numbers = {f: sorted({float(rng.randrange(3000)) for _ in range(400)}) for f in ("1", "2")}
    rows = [("AA", f, "2016-01-01", n) for f, ns in numbers.items() for n in ns * 2] + [("AA", None, "2016-01-01", 1.0)]
    fact = spark.createDataFrame(rows, "airline string, fl_num string, arr_date string, adm_num double")
    expected = []
    for flight, ns in numbers.items():
        for n in ns:
            if expected and expected[-1][0] == flight and n - expected[-1][2] <= 10:
                expected[-1][2:] = [n, expected[-1][3] + 1]
            else:
                expected.append([flight, n, n, 1])
    found = travellers.travel_parties(fact).select("fl_num", "first_adm_num", "last_adm_num", "travellers").collect()
    assert sorted(map(list, found)) == sorted(expected)


def test_port_summaries_answer_ranges(spark, odd):
    found = {(str(r["first_day"]), r["i94_city_cd"]): r for r in daily.port_date_range_summary(spark, odd).collect()}
    groups = defaultdict(list)
    for r in fact_rows(spark, odd).select("*", F.datediff(F.to_date("dep_date"), F.to_date("arr_date")).alias("stay")).collect():
        for first, last in daily.RANGES:
            if r["arr_date"] and first <= r["arr_date"] <= last:
                groups[first, r["i94_city_cd"]].append(r)
    assert found.keys() == groups.keys()
    for key, rows in groups.items():
        exact, got = len({r["adm_num"] for r in rows if r["adm_num"] is not None}), found[key]
        assert got["arrivals"] == len(rows)
        assert abs(got["approx_admissions"] - exact) <= (0 if exact <= 100 else exact * 0.05)
        stays = sorted(r["stay"] for r in rows if r["stay"] is not None and r["stay"] >= 0)
        if not stays:
            assert got["approx_median_stay"] is None
            continue
        n, reach = len(stays), max(1, 0.02 * len(stays))
        ranks = [i + 1 for i, s in enumerate(stays) if s == got["approx_median_stay"]]
        assert ranks and ranks[0] - reach <= n / 2 <= ranks[-1] + reach


def test_neighbours_across_the_date_line_and_at_the_poles(spark):
    places = [(0, 0.0, 179.9), (1, 0.0, -179.9), (2, 89.9, 10.0), (3, 89.9, -170.0), (4, 0.0, 170.0), (5, 0.0, 179.9)]
    found = stations.neighbours(spark.createDataFrame(places, "id int, lat double, lon double"), 100)
    assert {tuple(r) for r in found.collect()} == {(0, 1), (1, 0), (0, 5), (5, 0), (1, 5), (5, 1), (2, 3), (3, 2)}


def test_a_planted_jump_is_found_at_its_month(spark):
    rows = [(f"{1900 + m // 12}-{m % 12 + 1:02}-01", str((m % 12) + (1.0 if m >= 333 else 0.0) + 0.1 * (m * 7 % 5)), city, "10.00N", "20.00E")
            for city in ("moved",) for m in range(600)]
    rows += [(dt, str(float(t) - (1.0 if i >= 333 else 0.0)), "steady", lat, lon) for i, (dt, t, _, lat, lon) in enumerate(rows)]
    table = spark.createDataFrame(rows, "dt string, AverageTemperature string, City string, Latitude string, Longitude string")
    found = stations.series_breaks(table).collect()
    assert [(r["City"], str(r["break_month"]), round(r["shift"], 1)) for r in found] == [("moved", "1927-10-01", 1.0)]


def test_no_row_is_made_for_each_pair_of_stations_and_month(spark):
    rows = [("1900-01-01", str(t), city, "10.00N", lon) for t, city, lon in ((1.0, "a", "20.00E"), (4.0, "b", "20.10E"), (7.0, "c", "20.20E"), (9.0, "far", "90.00E"))]
    table = spark.createDataFrame(rows, "dt string, AverageTemperature string, City string, Latitude string, Longitude string")
    found = stations.neighbour_check(table)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["City"], r["neighbours"], r["months"], r["mean_difference"]) for r in found.collect()) == [
        ("a", 2, 1, -4.5), ("b", 2, 1, 0.0), ("c", 2, 1, 4.5)]
