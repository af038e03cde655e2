"""Shared fixtures: one local Spark session, input folders and a DuckDB reader."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

INPUTS = ("arrivals", "temperatures", "demographics", "port_codes", "country_codes", "state_codes", "visa_codes")


def data_dir() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="portwatch-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("portwatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    """Small tables with NULLs, repeated rows and repeated keys."""
    path = data_dir() / "odd"
    if not path.exists():
        pytest.skip("no odd tables next to the scale folders")
    return str(path)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


@pytest.fixture(scope="session")
def duck_for():
    cache = {}

    def get(root: str) -> duckdb.DuckDBPyConnection:
        if root not in cache:
            cache[root] = duck(root)
        return cache[root]

    return get
