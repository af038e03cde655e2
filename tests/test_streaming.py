"""Streaming jobs over inputs split into several files, one file per micro-batch."""

from __future__ import annotations

import tempfile
import time

import pytest
from pyspark.sql import functions as F

from portwatch.plans.common import fact_rows
from portwatch.plans.sql import load
from portwatch.streaming import arrivals as streams
from tests.compare import same_rows


def split_inputs(spark, src: str, parts: int) -> str:
    """A copy of ``src``'s arrivals as a folder of ``parts`` files in scrambled order."""
    root = tempfile.mkdtemp(prefix="stream-in-")
    spark.read.parquet(f"{src}/arrivals.parquet").repartition(parts, F.rand(11)).write.parquet(
        f"{root}/arrivals.parquet"
    )
    return root


def test_counts_do_not_depend_on_batch_split(spark, odd, duck_for):
    root = split_inputs(spark, odd, 4)
    got = streams.streaming_arrivals_by_month(spark, root, tempfile.mkdtemp(), max_files_per_trigger=1)
    ok, why = same_rows(got.collect(), duck_for(odd).execute(load("arrival_rows_by_file_month")).fetchall())
    assert ok, why
    days = streams.streaming_port_day_counts(spark, root, tempfile.mkdtemp(), max_files_per_trigger=1)
    ok, why = same_rows(days.collect(), duck_for(odd).execute(load("arrival_rows_by_port_day")).fetchall())
    assert ok, why


def test_fact_load_over_many_batches_writes_each_row_once(spark, odd):
    root = split_inputs(spark, odd, 4)
    out = tempfile.mkdtemp()
    written = streams.streaming_fact_load(spark, root, out, max_files_per_trigger=1)
    built = fact_rows(spark, odd)
    assert written.count() == built.count()
    assert written.exceptAll(built).count() == 0 and built.exceptAll(written).count() == 0


def add_file(spark, root: str, rows, schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/arrivals.parquet")
    time.sleep(1.1)  # files are taken in order of their modification time


def test_watermark_drops_late_rows_but_not_those_after_a_corrupt_date(spark):
    # Made-up arrivals, one file per micro-batch: a first week, a date centuries ahead in the
    # same month's file, more of the first week, a much later week that moves the watermark on
    # and closes the first, more rows of that later week, then a row that comes too late.
    root = tempfile.mkdtemp(prefix="stream-late-")
    schema = "i94port string, arrdate double, i94yr double, i94mon double"
    batches = (
        [("AAA", 20545.0, 2016.0, 4.0)] * 3,
        [("AAA", 200000.0, 2016.0, 4.0)],
        [("AAA", 20545.0, 2016.0, 4.0)],
        [("AAA", 20600.0, 2016.0, 5.0)] * 2 + [("BBB", 20601.0, 2016.0, 5.0)],
        [("BBB", 20602.0, 2016.0, 5.0)],
        [("AAA", 20546.0, 2016.0, 5.0)],
    )
    for rows in batches:
        add_file(spark, root, rows, schema)
    out = streams.streaming_watermarked_port_counts(
        spark, root, tempfile.mkdtemp(), max_files_per_trigger=1, window="7 days", lateness="14 days"
    )
    first_week = [r["arrivals"] for r in out.collect() if r["i94port"] == "AAA" and r["window_start"].month == 3]
    assert first_week == [4]


def test_streams_stopped_part_way_take_up_new_files_once(spark, odd, monkeypatch):
    arrivals = spark.read.parquet(f"{odd}/arrivals.parquet")
    parts = arrivals.randomSplit([1.0, 1.0, 1.0], seed=5)
    root, fact_out, month_out = (tempfile.mkdtemp() for _ in range(3))
    for part in parts[:2]:
        part.coalesce(1).write.mode("append").parquet(f"{root}/arrivals.parquet")
    real, calls = streams.write_table, []

    def failing(*args, **kwargs):
        real(*args, **kwargs)
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")

    for job, out in ((streams.streaming_fact_load, fact_out), (streams.streaming_arrivals_by_month, month_out)):
        calls.clear()
        monkeypatch.setattr(streams, "write_table", failing)
        with pytest.raises(Exception, match="stopped for the test"):
            job(spark, root, out, max_files_per_trigger=1)
        monkeypatch.undo()
    parts[2].coalesce(1).write.mode("append").parquet(f"{root}/arrivals.parquet")
    written = streams.streaming_fact_load(spark, root, fact_out, max_files_per_trigger=1)
    built = fact_rows(spark, odd)
    assert written.exceptAll(built).count() == 0 and built.exceptAll(written).count() == 0
    got = streams.streaming_arrivals_by_month(spark, root, month_out, max_files_per_trigger=1)
    expected = arrivals.groupBy("i94yr", "i94mon").agg(F.count("*").alias("rows"), F.count_distinct("cicid").alias("n"))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_corrections_equal_sql_month_by_month_and_after_a_stop(spark, odd, duck_for):
    arrivals = spark.read.parquet(f"{odd}/arrivals.parquet")
    months = sorted(tuple(r) for r in arrivals.select("i94yr", "i94mon").distinct().collect())
    root, out = tempfile.mkdtemp(prefix="stream-months-"), tempfile.mkdtemp()
    for k, (year, month) in enumerate(months):
        rows = arrivals.where((F.col("i94yr") == year) & (F.col("i94mon") == month))
        rows.repartition(2, F.rand(3)).write.mode("append").parquet(f"{root}/arrivals.parquet")
        time.sleep(1.1)  # files are taken in order of their modification time
        if k == len(months) // 2:
            streams.streaming_record_corrections(spark, root, out, max_files_per_trigger=1)
    expected = duck_for(odd).execute(load("streaming_record_corrections")).fetchall()
    ok, why = same_rows(streams.streaming_record_corrections(spark, root, out, max_files_per_trigger=1).collect(), expected)
    assert ok, why
    ok, why = same_rows(streams.streaming_record_corrections(spark, odd).collect(), expected)
    assert ok, why
    assert expected


def test_only_the_months_of_a_batch_are_read_again(spark, tmp_path):
    written = spark.createDataFrame([(2016.0, float(m), m) for m in range(1, 7)], "i94yr double, i94mon double, n int")
    written.write.partitionBy("i94yr", "i94mon").parquet(str(tmp_path / "rows"))
    batch = written.where("n = 3")
    again = streams._of_same_months(spark.read.parquet(str(tmp_path / "rows")), batch, ("i94yr", "i94mon"))
    assert len(again.select("_metadata.file_path").distinct().collect()) == 1
    plan = again._jdf.queryExecution().executedPlan().toString()
    assert "i94mon" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_corrections_keep_no_streaming_state(spark, odd, tmp_path):
    streams.streaming_record_corrections(spark, odd, str(tmp_path))
    assert (tmp_path / "checkpoint").exists() and not (tmp_path / "checkpoint" / "state").exists()


def test_rows_equal_to_written_ones_are_left_out_whatever_their_values(spark, tmp_path):
    # Made-up rows with missing months, values and numbers; the last batch is run twice, as after a restart.
    schema, nan = "i94yr double, i94mon double, port string, n double", float("nan")
    batches = (
        [(2016.0, 1.0, "A", 1.0), (2016.0, 1.0, "A", 1.0), (2016.0, 1.0, None, 1.0), (2016.0, None, "A", None), (None, None, None, None)],
        [],
        [(2016.0, 1.0, None, 1.0), (2016.0, 1.0, "", 1.0), (2016.0, 1.0, "A", nan), (2016.0, 1.0, "A", nan), (2016.0, 2.0, "A", 1.0)],
        [(2016.0, 1.0, "A", nan), (2016.0, None, "A", None), (None, None, None, None), (2016.0, None, "A", 2.0), (2016.0, 2.0, "B", 0.0), (2016.0, 2.0, "B", -0.0)],
    )
    for number, rows in (*enumerate(batches), (3, batches[3])):
        streams._write_new(spark.createDataFrame(rows, schema), number, str(tmp_path), ("i94yr", "i94mon"))
    written = spark.read.schema(f"{schema}, batch long").parquet(str(tmp_path)).select("i94yr", "i94mon", "port", "n", "batch")
    whole = spark.createDataFrame([row for rows in batches for row in rows], schema)
    assert written.count() == whole.distinct().count() == 9
    assert whole.distinct().exceptAll(written.drop("batch")).isEmpty()
    assert sorted(r["count"] for r in written.groupBy("batch").count().collect()) == [2, 3, 4]


def test_whole_rows_of_a_batch_are_shuffled_once_to_be_compared(spark, sf_small, tmp_path, monkeypatch):
    plans, write_table = [], streams.write_table

    def write(df, path, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write_table(df, path, *args, **kwargs)

    monkeypatch.setattr(streams, "write_table", write)
    streams.streaming_fact_load(spark, sf_small, str(tmp_path))
    (plan,) = plans
    sent = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert len(sent) == 2  # the batch's rows and the digests of written ones
    assert all("hashpartitioning(digest_forwards" in line for line in sent)
