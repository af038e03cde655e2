"""Jobs that write: round trips, reruns, restarts and refused layouts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from portwatch.plans import warehouse
from portwatch.plans.common import fact_rows
from portwatch.sources.catalog import register_views
from portwatch.sources.inputs import read_csv_text, read_demographics_csv, read_input
from portwatch.specs import DEMOGRAPHICS_CSV_HEADERS, INPUT_TABLES, WAREHOUSE_TABLES
from portwatch.streaming import arrivals as streams


def fresh() -> str:
    return tempfile.mkdtemp(prefix="portwatch-out-")


def test_warehouse_rerun_gives_same_tables(spark, sf_small):
    out = fresh()
    first = {r["table_name"]: r["row_count"] for r in warehouse.build_warehouse(spark, sf_small, out).collect()}
    second = {r["table_name"]: r["row_count"] for r in warehouse.build_warehouse(spark, sf_small, out).collect()}
    assert first == second and set(first) == {s.name for s in WAREHOUSE_TABLES}
    views = register_views(spark, out)
    fact = views["fact_immigration_i94"]
    assert fact.columns[8] == "i94_state_cd"
    assert dict(fact.dtypes)["i94_state_cd"] == "string"
    assert spark.table("dim_city_demographics").count() == first["dim_city_demographics"]


def test_partition_filter_reaches_the_scan(spark, sf_small):
    out = fresh()
    warehouse.build_fact_immigration(spark, sf_small, out)
    views = register_views(spark, out, [s for s in WAREHOUSE_TABLES if s.name == "fact_immigration_i94"])
    plan = views["fact_immigration_i94"].where(F.col("i94_state_cd") == "SB")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(i94_state_cd" in plan


def test_written_fact_equals_built_fact(spark, odd):
    out = fresh()
    written = warehouse.build_fact_immigration(spark, odd, out)
    built = fact_rows(spark, odd)
    assert written.exceptAll(built).count() == 0 and built.exceptAll(written).count() == 0


def delivered(spark, *rows):
    """Made-up arrival rows: record id, file month, day the row was added, port."""
    sample = "cast(null as double)"
    text = "cast(null as string)"
    base = spark.createDataFrame(rows, "cicid double, i94mon double, dtadfile string, i94port string")
    numbers = ("i94cit", "i94res", "arrdate", "depdate", "i94bir", "i94visa", "admnum")
    texts = ("i94addr", "visapost", "dtaddto", "gender", "insnum", "airline", "fltno")
    return base.selectExpr("*", "2016.0D as i94yr", *(f"{sample} as {c}" for c in numbers), *(f"{text} as {c}" for c in texts))


def ports(target):
    return {r["cic_id"]: r["i94_city_cd"] for r in target.collect()}


def test_warehouse_from_csv_equals_warehouse_from_parquet(spark, sf_small):
    folder = fresh()
    inputs = {"arrivals": read_input(spark, sf_small, "arrivals")}
    headers = {name: header for header, name in DEMOGRAPHICS_CSV_HEADERS.items()}
    for name in set(INPUT_TABLES) - {"arrivals"}:
        table = read_input(spark, sf_small, name)
        raw = name == "demographics"
        renamed = table.withColumnsRenamed(headers) if raw else table
        renamed.write.options(header=True, sep=";" if raw else ",", quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False,
                              ignoreTrailingWhiteSpace=False).csv(f"{folder}/{name}.csv")
        inputs[name] = (read_demographics_csv if raw else read_csv_text)(spark, f"{folder}/{name}.csv")
    from_csv = warehouse.build_warehouse_from(spark, inputs, f"{folder}/out")
    assert sorted(from_csv.collect()) == sorted(warehouse.build_warehouse(spark, sf_small, fresh()).collect())


def test_stream_restart_neither_loses_nor_repeats(spark, odd):
    out = fresh()
    first = streams.streaming_fact_load(spark, odd, out).count()
    second = streams.streaming_fact_load(spark, odd, out).count()
    assert first == second == fact_rows(spark, odd).count()
    out = fresh()
    a = {(r[0], r[1]): (r[2], r[3]) for r in streams.streaming_arrivals_by_month(spark, odd, out).collect()}
    b = {(r[0], r[1]): (r[2], r[3]) for r in streams.streaming_arrivals_by_month(spark, odd, out).collect()}
    assert a == b


def test_watermarked_windows_are_closed_windows(spark, odd):
    rows = streams.streaming_watermarked_port_counts(spark, odd, fresh()).collect()
    assert rows and all(r["window_end"] > r["window_start"] for r in rows)
    assert all(r["arrivals"] > 0 for r in rows)


def test_numeric_looking_partitions_stay_text_and_empty_tables_read(spark):
    from portwatch.plans.warehouse import write_warehouse_table
    from portwatch.specs import DIM_CITY_DEMOGRAPHICS

    out = fresh()
    # Made-up demographic rows whose state codes look like numbers.
    cols = [name for name, _ in DIM_CITY_DEMOGRAPHICS.columns]
    rows = [("Alpha", "07", "30", "1", "1", "2", "1", "2.1", 50.0), ("Beta", "10", "31", "1", "1", "2", None, "2.2", None)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'double' if c == 'avg_temperature' else 'string'}" for c in cols))
    back = write_warehouse_table(spark, df, "dim_city_demographics", out)
    assert back.columns == cols
    assert sorted(r["state_cd"] for r in back.collect()) == ["07", "10"]
    views = register_views(spark, out, [DIM_CITY_DEMOGRAPHICS])
    assert dict(views["dim_city_demographics"].dtypes)["state_cd"] == "string"
    assert sorted(r["state_cd"] for r in spark.table("dim_city_demographics").collect()) == ["07", "10"]

    empty_out = fresh()
    empty = write_warehouse_table(spark, df.limit(0), "dim_city_demographics", empty_out)
    assert empty.count() == 0 and empty.columns == cols


def test_jobs_run_on_the_written_fact(spark, sf_small):
    from portwatch.plans import arrivals

    written = warehouse.build_fact_immigration(spark, sf_small, fresh())
    a = arrivals.arrivals_by_month(spark, sf_small, fact=written).collect()
    b = arrivals.arrivals_by_month(spark, sf_small).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    plan = arrivals.arrivals_by_gender_age_band(spark, sf_small, fact=written)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "arrivals.parquet" not in plan
