"""Data-quality reports over the inputs and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portwatch.operators import quality as Q
from portwatch.operators.tables import build_fact
from portwatch.plans.common import warehouse_tables
from portwatch.sources.inputs import read_inputs
from portwatch.specs import FACT_IMMIGRATION, INPUT_TABLES, REQUIRED_INPUT_COLUMNS, WAREHOUSE_TABLES


def check_declared_keys(spark: SparkSession, root: str) -> DataFrame:
    """NULL and repeated values of each warehouse table's declared key."""
    tables = warehouse_tables(read_inputs(spark, root))
    frames = [Q.key_check(tables[spec.name], spec) for spec in WAREHOUSE_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose non-NULL code has no row in its dimension, per declared link."""
    inputs = read_inputs(spark, root)
    tables = warehouse_tables(inputs)
    # Every fact row counts, but only its codes are looked up.
    tables[FACT_IMMIGRATION.name] = build_fact(inputs["arrivals"], [link[0] for link in FACT_IMMIGRATION.links])
    frames = []
    for spec in WAREHOUSE_TABLES:
        if not spec.links:
            continue
        links = [
            (child_col, tables[parent], parent, parent_col, compare)
            for child_col, parent, parent_col, compare in spec.links
        ]
        frames.append(Q.foreign_key_checks(tables[spec.name], spec.name, links))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL count and share per column, and all-NULL rows, of the three large inputs."""
    return Q.missing_value_profile(read_inputs(spark, root, ("arrivals", "temperatures", "demographics")))


def column_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL and distinct values of every column of the seven inputs."""
    return Q.column_value_profile(read_inputs(spark, root, INPUT_TABLES))


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and repeated rows of each of the seven inputs."""
    return Q.duplicate_rows_report(read_inputs(spark, root, INPUT_TABLES))


def validate_input_columns(spark: SparkSession, root: str) -> DataFrame:
    """Required column names each input carries or lacks (schemas only, no data read)."""
    return Q.input_column_report(spark, read_inputs(spark, root, INPUT_TABLES), REQUIRED_INPUT_COLUMNS)


def clean_code_lists(spark: SparkSession, root: str) -> DataFrame:
    """The four code lists cleaned: trimmed fields, blanks as NULL, no repeats, placeholders flagged."""
    from portwatch.sources.inputs import read_input
    from portwatch.specs import PLACEHOLDER_PREFIXES

    lists = (
        ("country", "country_codes", "country_cd", "country_name", None),
        ("port", "port_codes", "city_cd", "city_name", "state_cd"),
        ("state", "state_codes", "state_cd", "state_name", None),
        ("visa", "visa_codes", "visa_cd", "visa_desc", None),
    )
    frames = [
        Q.clean_code_list(read_input(spark, root, table), name, code, label, state, PLACEHOLDER_PREFIXES)
        for name, table, code, label, state in lists
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
