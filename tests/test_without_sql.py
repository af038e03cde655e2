"""Jobs whose result SQL cannot state exactly, checked by brute force or by bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from portwatch.operators import analytics, models, stats
from portwatch.operators.graph import linked_records
from portwatch.plans import arrivals, cities, models as model_jobs
from portwatch.plans.common import fact_rows


def union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, a in pairs:
        nodes = [n for n in (("c", c) if c is not None else None, ("a", a) if a is not None else None) if n]
        for n in nodes:
            find(n)
        if len(nodes) == 2:
            parent[find(nodes[0])] = find(nodes[1])
    return find


def test_linked_records_match_union_find(spark):
    # Made-up record ids and admission numbers: two chains, a loner and NULLs.
    rows = [(1.0, 10.0), (2.0, 10.0), (2.0, 20.0), (3.0, 20.0), (3.0, 20.0), (5.0, 50.0), (6.0, None),
            (None, 50.0), (7.0, 70.0), (4.0, 30.0), (4.0, 40.0), (8.0, 40.0)]
    df = spark.createDataFrame(rows, "cic_id double, adm_num double")
    got = {(r["cic_id"], r["adm_num"]): (r["group_id"], r["group_rows"]) for r in linked_records(df).collect()}
    find = union_find_groups(rows)
    members = {}
    for c, a in rows:
        root = find(("c", c) if c is not None else ("a", a))
        members.setdefault(root, []).append((c, a))
    for root, ms in members.items():
        ids = [c for c, _ in ms if c is not None]
        for pair in set(ms):
            assert got[pair] == (min(ids) if ids else None, len(ms))
    assert len(got) == len(set(rows))


def test_long_chains_and_shared_values_link_in_few_rounds(spark):
    # Made-up links: a chain of 1,000 records, and one admission number shared by 2,000 others.
    chain = [(float(i + k), float(i)) for i in range(1000) for k in (0, 1)]
    hub = [(float(i), -1.0) for i in range(5000, 7000)]
    df = spark.createDataFrame(chain + hub, "cic_id double, adm_num double")
    got = {(r["group_id"], r["group_rows"]) for r in linked_records(df).collect()}
    assert got == {(0.0, 2000), (5000.0, 2000)}


def test_linked_records_on_odd_tables(spark, odd):
    fact = fact_rows(spark, odd)
    rows = [(r[0], r[1]) for r in fact.select("cic_id", "adm_num").collect()]
    got = {(r["cic_id"], r["adm_num"]): (r["group_id"], r["group_rows"])
           for r in linked_records(fact).collect()}
    find = union_find_groups(rows)
    members = {}
    for c, a in rows:
        members.setdefault(find(("c", c) if c is not None else ("a", a)), []).append((c, a))
    expected = {}
    for ms in members.values():
        ids = [c for c, _ in ms if c is not None]
        for pair in ms:
            expected[pair] = (min(ids) if ids else None, len(ms))
    assert got == expected


def test_approx_distinct_within_bounds(spark, odd):
    got = {r[0]: r[1] for r in arrivals.approx_distinct_admissions_by_port(spark, odd).collect()}
    exact = {
        r[0]: r[1]
        for r in spark.read.parquet(f"{odd}/arrivals.parquet").groupBy("i94port")
        .agg(F.count_distinct("admnum")).collect()
    }
    assert got.keys() == exact.keys()
    for port, n in exact.items():
        if n <= 100:
            assert got[port] == n
        else:
            assert abs(got[port] - n) <= 0.05 * n


def test_approx_quantiles_within_one_percent_of_rank(spark, odd):
    got = {r["i94_visa_cd"]: r for r in arrivals.approx_age_quantiles_by_visa(spark, odd).collect()}
    fact = fact_rows(spark, odd).where("i94_resp_age IS NOT NULL")
    for visa, row in got.items():
        ages = np.sort(np.array([r[0] for r in fact.where(F.col("i94_visa_cd") == visa).select("i94_resp_age").collect()]))
        n = len(ages)
        assert row["ages"] == n
        for q, value in ((0.5, row["median_age"]), (0.9, row["p90_age"])):
            lo, hi = np.searchsorted(ages, value, "left"), np.searchsorted(ages, value, "right")
            assert value in ages
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_frequent_airlines(spark, odd):
    got = {r[0]: r[1] for r in arrivals.approx_top_airlines(spark, odd).collect()}
    a = spark.read.parquet(f"{odd}/arrivals.parquet").where("airline IS NOT NULL")
    n = a.count()
    exact = {r[0]: r[1] for r in a.groupBy("airline").count().collect()}
    for airline, c in exact.items():
        if c >= 0.01 * n:
            assert abs(got[airline] - c) <= 0.005 * n
        if c < 0.005 * n:
            assert airline not in got


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x1, x2 = rng.normal(size=50), rng.normal(size=50)
    y = 1.5 + 2.0 * x1 - 0.7 * x2 + rng.normal(scale=0.1, size=50)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(y, x1, x2)], "y double, a double, b double")
    r = stats.least_squares_2(df, "y", F.col("a"), F.col("b")).first()
    X = np.column_stack([np.ones(50), x1, x2])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert [r["b0"], r["b1"], r["b2"]] == pytest.approx(list(beta), rel=1e-6)
    resid = y - X @ beta
    assert r["r_squared"] == pytest.approx(1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())), rel=1e-6)
    few = stats.least_squares_2(df.limit(3), "y", F.col("a"), F.col("b")).first()
    assert few["cities"] == 3 and few["b0"] is None


def test_regression_job_runs_on_tables(spark, odd):
    r = cities.arrival_temperature_regression(spark, odd).first()
    assert r["cities"] > 3 and 0 <= r["r_squared"] <= 1


def test_forecast_matches_numpy_trend(spark):
    # Made-up monthly history of two ports; port B skips months, which count as zero.
    rows = [("A", 2016.0, float(m)) for m in range(1, 7) for _ in range(m * 2)]
    rows += [("B", 2016.0, 1.0)] * 3 + [("B", 2016.0, 3.0)] * 5
    fact = spark.createDataFrame(rows, "i94_city_cd string, i94_year double, i94_month double")
    got = {r["i94_city_cd"]: r for r in models.monthly_arrivals_forecast(fact).collect()}
    slope, icpt = np.polyfit(np.arange(6), [2, 4, 6, 8, 10, 12], 1)
    assert got["A"]["forecast_arrivals"] == pytest.approx(icpt + slope * 6)
    assert (got["A"]["forecast_year"], got["A"]["forecast_month"]) == (2016, 7)
    slope, icpt = np.polyfit(np.arange(6), [3, 0, 5, 0, 0, 0], 1)
    assert got["B"]["forecast_arrivals"] == pytest.approx(max(icpt + slope * 6, 0))
    assert (got["B"]["forecast_month"], got["B"]["history_months"]) == (7, 6)


def test_forecast_of_a_held_out_month_is_near_the_last_month_guess(spark, sf_small):
    fact = fact_rows(spark, sf_small)
    last = fact.agg(F.max("i94_month")).first()[0]
    forecast = models.monthly_arrivals_forecast(fact.where(F.col("i94_month") < last)).collect()
    assert {r["forecast_month"] for r in forecast} == {int(last)}
    actual = {r[0]: r[1] for r in fact.where(F.col("i94_month") == last).groupBy("i94_city_cd").count().collect()}
    error = sum(abs(r["forecast_arrivals"] - actual.get(r["i94_city_cd"], 0)) for r in forecast)
    guess = sum(abs(r["last_arrivals"] - actual.get(r["i94_city_cd"], 0)) for r in forecast)
    assert error <= 1.25 * guess


def test_classifier_beats_guessing_on_held_out_rows(spark, odd):
    m = {r["metric"]: r["value"] for r in model_jobs.visa_category_classifier(spark, odd).collect()}
    assert m["test_rows"] > 0 and m["train_rows"] > m["test_rows"]
    assert m["accuracy"] > m["majority_accuracy"]


def test_clusters_cover_cities_once(spark, odd):
    out = model_jobs.city_profile_clusters(spark, odd, k=3)
    rows = out.collect()
    keys = [(r["city"], r["state_cd"], r["total_pop"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert {r["cluster"] for r in rows} == {0, 1, 2}
    again = {(r["city"], r["state_cd"], r["total_pop"]): r["cluster"]
             for r in model_jobs.city_profile_clusters(spark, odd, k=3).collect()}
    assert again == {k: r["cluster"] for k, r in zip(keys, rows)}


def test_sample_is_reproducible_and_stratified(spark, sf_small):
    fact = fact_rows(spark, sf_small)
    a = analytics.stratified_sample(fact, 0.1)
    b = analytics.stratified_sample(fact.repartition(3), 0.1)
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert rows_a == sorted(map(tuple, b.collect()), key=str)
    per_month = {r[0]: r[1] for r in fact.groupBy("i94_month").count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy("i94_month").count().collect()}
    for month, n in per_month.items():
        assert abs(kept.get(month, 0) - 0.1 * n) <= 4 * (0.1 * 0.9 * n) ** 0.5 + 1
