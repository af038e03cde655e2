"""Physical plans: no Python in the hot path, pruned and filtered scans, broadcast code lists."""

from __future__ import annotations

import pytest

from portwatch.operators.tables import build_fact, distinct_rows
from portwatch.plans import arrivals, cities, climate, common, daily, models, profile, reports
from portwatch.sources import sinks


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    profile.arrivals_with_city_profile, arrivals.arrivals_by_month, arrivals.daily_arrivals_rolling_week,
    arrivals.decode_arrival_labels, cities.arrivals_per_capita_by_city, climate.city_temperature_anomalies,
])
def test_no_python_evaluation(spark, sf_small, job):
    plan = physical(job(spark, sf_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_temperature_filters_reach_the_scan(spark, sf_small):
    plan = physical(profile.city_temperature(spark, sf_small))
    assert "EqualTo(Country,United States)" in plan
    assert "StringStartsWith(dt,2013-)" in plan


def test_fact_scan_reads_only_mapped_columns(spark, sf_small):
    plan = physical(arrivals.arrivals_by_month(spark, sf_small))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    for dropped in ("occup", "entdepa", "matflag", "biryear", "i94mode", "visatype"):
        assert dropped not in schema


def test_code_lists_are_broadcast(spark, sf_small):
    df = profile.arrivals_with_city_profile(spark, sf_small)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 2


def test_fact_dedup_folds_repeats_before_the_shuffle(spark, sf_small):
    from portwatch.plans.common import fact_rows

    plan = physical(fact_rows(spark, sf_small))
    lines = [ln.strip() for ln in plan.split("\n")]
    exchange = next(i for i, ln in enumerate(lines) if "Exchange hashpartitioning" in ln)
    assert any(ln.startswith("+- HashAggregate") or ln.startswith("HashAggregate") for ln in lines[exchange + 1:])


def test_partitioned_write_is_rebalanced(spark, sf_small):
    from portwatch.plans.common import fact_rows
    from portwatch.sources.sinks import laid_out

    df = laid_out(fact_rows(spark, sf_small), ["i94_state_cd"])
    assert "RebalancePartitions [i94_state_cd" in df._jdf.queryExecution().optimizedPlan().toString()
    plain = fact_rows(spark, sf_small)
    assert laid_out(plain, []) is plain


@pytest.mark.parametrize("job", [
    profile.arrivals_with_city_profile, arrivals.arrivals_by_citizenship_country,
    arrivals.port_month_over_month_change, cities.arrivals_per_capita_by_city,
])
def test_fact_jobs_read_arrivals_once(spark, sf_small, job):
    df = job(spark, sf_small)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    scans = [ln for ln in final.split("\n") if "FileScan parquet" in ln and "arrivals.parquet" in ln]
    assert len(scans) == 1


def test_foreign_key_report_reads_arrivals_once(spark, sf_small):
    from portwatch.plans import reports

    df = reports.check_foreign_keys(spark, sf_small)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    scans = [ln for ln in final.split("\n") if "FileScan parquet" in ln and "arrivals.parquet" in ln]
    assert len(scans) == 1


@pytest.mark.parametrize("job", [
    arrivals.travel_parties,
    arrivals.port_stay_by_visa_category,
    arrivals.stay_length_by_citizenship,
    arrivals.approx_age_quantiles_by_visa,
    daily.port_date_range_summary,
    models.visa_category_classifier,
    arrivals.arrivals_day_of_week,
    arrivals.daily_arrivals_rolling_week,
])
def test_jobs_build_only_the_fact_columns_they_read(spark, sf_small, monkeypatch, job):
    built = []
    monkeypatch.setattr(common, "build_fact", lambda rows, keep=None: built.append(build_fact(rows, keep)) or built[-1])
    job(spark, sf_small)
    assert built and all(len(fact.columns) < 10 for fact in built)


def test_digests_tell_rows_apart_as_values_do(spark):
    rows = [("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), ("ab", "c", None), ("a", "bc", None), (None, None, float("nan")), (None, None, float("nan"))]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    assert distinct_rows(df, ["x"]).count() == df.dropDuplicates().count() == 5
    assert sorted(r["x"] or "" for r in distinct_rows(df, ["x"]).collect()) == ["", "", "a", "a", "ab"]


@pytest.mark.parametrize("job", [
    reports.check_foreign_keys,
    reports.duplicate_rows_report,
    arrivals.arrivals_by_travel_mode,
    arrivals.arrivals_by_visa_class,
])
def test_whole_rows_are_not_shuffled_to_count_them(spark, sf_small, job):
    assert "xxhash64" in physical(job(spark, sf_small))


def test_preview_makes_only_the_first_records_distinct(spark, sf_small):
    assert "LeftSemi" in physical(arrivals.preview_fact_rows(spark, sf_small))


@pytest.mark.parametrize(("module", "job", "table"), [
    (daily, "daily_dashboard_refresh", "refresh=1"),
    (daily, "arrival_record_history", "versions.parquet"),
])
def test_stored_versions_are_shuffled_once(spark, sf_small, monkeypatch, module, job, table):
    shuffles = []

    def write(df, path, partition_by=None, overwrite="static", gathered=False):
        if path.endswith(table):
            columns = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
            shuffles.append(physical(df if gathered else sinks.laid_out(df, columns)).count("Exchange hashpartitioning"))
        sinks.write_table(df, path, partition_by, overwrite, gathered)

    monkeypatch.setattr(module, "write_table", write)
    getattr(module, job)(spark, sf_small)
    assert set(shuffles) == {1}
