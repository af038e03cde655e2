"""Quality checks on small tables with a known outcome."""

from __future__ import annotations

import pytest

from portwatch.operators import quality
from portwatch.specs import TableSpec

SPEC = TableSpec("t", "t", (("k", "k"), ("v", "v")), key=("k",))

CASES = [
    # rows, non-empty, rows unique, key valid, all-NULL rows
    ([], False, True, True, 0),
    ([(1, "a"), (2, None)], True, True, True, 0),
    ([(1, None), (1, None)], True, False, False, 0),
    ([(1, "a"), (1, "b")], True, True, False, 0),
    ([(None, None)], True, True, False, 1),
]


@pytest.mark.parametrize("rows,not_empty,unique,key_valid,all_null", CASES)
def test_checks(spark, rows, not_empty, unique, key_valid, all_null):
    df = spark.createDataFrame(rows, "k int, v string")
    r = quality.table_counts(df, "t").first()
    assert (r["not_empty"], r["rows_unique"]) == (not_empty, unique)
    assert quality.key_check(df, SPEC).first()["key_valid"] is key_valid
    prof = quality.missing_value_profile({"t": df}).collect()
    assert {p["all_null_rows"] for p in prof} == {all_null}


def test_failure_names_first_bad_table(spark):
    good = spark.createDataFrame([(1, "a")], "k int, v string")
    empty = spark.createDataFrame([], "k int, v string")
    twice = spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string")
    report = quality.quality_report([("good", good), ("twice", twice), ("empty", empty)]).collect()
    with pytest.raises(ValueError, match="twice"):
        quality.raise_on_failure(report, ["good", "twice", "empty"])
    with pytest.raises(ValueError, match="empty"):
        quality.raise_on_failure(report, ["good", "empty", "twice"])
    quality.raise_on_failure(report, ["good"])


def test_foreign_keys_compare_numbers_and_text(spark):
    child = spark.createDataFrame([(101.0, "AB"), (101.0, "ab"), (999.0, None), (None, "AB")], "c double, s string")
    countries = spark.createDataFrame([("101",), ("102",)], "country_cd string")
    states = spark.createDataFrame([("AB",)], "state_cd string")
    num = quality.foreign_key_check(child, "f", "c", countries, "d", "country_cd", "number").first()
    assert (num["checked_rows"], num["orphan_rows"], num["orphan_codes"]) == (3, 1, 1)
    txt = quality.foreign_key_check(child, "f", "s", states, "d", "state_cd", "text").first()
    assert (txt["checked_rows"], txt["orphan_rows"], txt["orphan_codes"]) == (3, 1, 1)


def test_missing_input_column_stops_the_build(spark):
    from portwatch.sources.inputs import require_columns

    tables = {"visa_codes": spark.createDataFrame([("1",)], "visa_cd string")}
    with pytest.raises(ValueError, match="visa_codes"):
        require_columns(tables, {"visa_codes": ("visa_cd", "visa_desc")})
