"""Readers for the warehouse inputs.

Inputs are bound by column name, never by position, so extra columns and a
different column order are harmless.  Tables are stored as
``<root>/<name>.parquet``; the CSV readers cover the raw exports.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portwatch.specs import DEMOGRAPHICS_CSV_HEADERS, INPUT_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_inputs(
    spark: SparkSession, root: str, names: Iterable[str] = INPUT_TABLES
) -> dict[str, DataFrame]:
    """Read several input tables, keyed by name (lazily: nothing is scanned yet)."""
    return {name: read_input(spark, root, name) for name in names}


def read_csv_text(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a CSV export with a header row, every column as text.

    Quotes (doubled inside a field) and line breaks within them are honoured,
    a byte-order mark is dropped, padding is kept and empty fields are NULL.  No schema is inferred, which would need an extra
    pass over the data.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_demographics_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the semicolon-separated demographics export under this library's column names."""
    df = read_csv_text(spark, path, sep=";")
    return df.withColumnsRenamed(
        {k: v for k, v in DEMOGRAPHICS_CSV_HEADERS.items() if k in df.columns}
    )


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    present = set(df.columns)
    return sorted(c for c in required if c not in present)


def require_columns(tables: Mapping[str, DataFrame], required: Mapping[str, Iterable[str]]) -> None:
    """Stop with ``ValueError`` naming the first table that lacks a required column."""
    for name, cols in required.items():
        if name not in tables:
            continue
        missing = missing_columns(tables[name], cols)
        if missing:
            raise ValueError(f"Input {name} lacks required columns: {', '.join(missing)}")


def as_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` by name, each as text."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])
