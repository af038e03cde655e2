"""CSV readers on a small made-up export."""

from __future__ import annotations

import tempfile
from pathlib import Path

from portwatch.sources.inputs import read_csv_text, read_demographics_csv


def test_code_list_csv(spark):
    # Made-up code list: byte-order mark, CRLF line ends, a quoted comma, padding and an empty field.
    text = '﻿city_cd,city_name,state_cd\r\nAAA,"Town, North", AB \r\nBBB,Village,\r\nCP ,Port City, CD\r\n'
    path = Path(tempfile.mkdtemp(prefix="csv-")) / "ports.csv"
    path.write_text(text, encoding="utf-8")
    df = read_csv_text(spark, str(path))
    assert df.columns == ["city_cd", "city_name", "state_cd"]
    assert all(t == "string" for _, t in df.dtypes)
    assert sorted(tuple(r) for r in df.collect()) == [
        ("AAA", "Town, North", " AB "), ("BBB", "Village", None), ("CP ", "Port City", " CD"),
    ]


def test_demographics_csv_headers(spark):
    # Made-up demographics export in the semicolon format with spaced headers.
    text = (
        "City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;"
        "Foreign-born;Average Household Size;State Code;Race;Count\n"
        "Springfield;Somestate;33.1;100;110;210;5;;2.5;SS;White;150\n"
    )
    path = Path(tempfile.mkdtemp(prefix="csv-")) / "demo.csv"
    path.write_text(text, encoding="utf-8")
    df = read_demographics_csv(spark, str(path))
    row = df.first()
    assert row["StateCode"] == "SS" and row["ForeignBorn"] is None and row["RaceCount"] == "150"
    assert row["AverageHouseholdSize"] == "2.5"
