"""The dashboard summary and the record history against plain rebuilds from the rows delivered so far."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from portwatch.plans import daily
from portwatch.sources.inputs import read_input
from tests.compare import same_rows


def fresh() -> str:
    return tempfile.mkdtemp(prefix="portwatch-out-")


def same(a, b) -> None:
    ok, why = same_rows(map(tuple, a.collect()), map(tuple, b.collect()))
    assert ok, why


@pytest.fixture(scope="module")
def pieces(spark, odd):
    """Three deliveries of days that overlap in records, and the rows of all."""
    arrivals = read_input(spark, odd, "arrivals").where("cicid % 4 < 1")
    day = F.coalesce(F.substring("dtadfile", 5, 2).try_cast("int"), F.lit(0))
    return [arrivals.where(day.between(a, b)) for a, b in ((7, 99), (0, 3), (4, 6))], arrivals


def test_history_of_returning_values_and_repeated_deliveries(spark, odd):
    rows = read_input(spark, odd, "arrivals").limit(1).withColumns({"cicid": F.lit(1.0), "i94yr": F.lit(2016.0), "i94mon": F.lit(5.0)})

    def delivered(day, port):
        return rows.withColumns({"dtadfile": F.lit(day).cast("string"), "i94port": F.lit(port)})

    arrivals = delivered(None, "AAA").union(delivered("20160501", "AAA")).union(delivered("20160502", "BBB")).union(delivered("20160503", "AAA"))
    found = daily.take_days(spark, arrivals, fresh()).select("i94_city_cd", "valid_from", "valid_to").collect()
    assert sorted(map(tuple, found), key=str) == sorted([("AAA", None, "20160502"), ("BBB", "20160502", "20160503"), ("AAA", "20160503", None)], key=str)


def test_refresh_reads_stored_records_once(spark, pieces, monkeypatch):
    parts, arrivals = pieces
    store, plans, write_table = fresh(), [], daily.write_table

    def write(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write_table(df, path)

    daily.refresh_dashboard(spark, parts[0], store)
    monkeypatch.setattr(daily, "write_table", write)
    daily.refresh_dashboard(spark, parts[1], store)
    assert sum(f"{store}/records]" in plan for plan in plans) == 1
    assert "arrivals.parquet" not in plans[-1]
