"""Building, writing, checking and registering the warehouse.

The build writes each table once, then checks the written files in one
scan per table, instead of recomputing each table from its sources for
every check.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from portwatch.operators.quality import quality_report, raise_on_failure
from portwatch.plans.common import warehouse_table, warehouse_tables
from portwatch.sources.catalog import read_warehouse_table, register_views, warehouse_path
from portwatch.sources.inputs import read_inputs, require_columns
from portwatch.sources.sinks import write_table
from portwatch.sources.storage import new_work_dir
from portwatch.specs import INPUT_TABLES, REQUIRED_INPUT_COLUMNS, WAREHOUSE, WAREHOUSE_TABLES


def _out(spark: SparkSession, out_root: str | None, label: str) -> str:
    return out_root or new_work_dir(spark, label)


def write_warehouse_table(
    spark: SparkSession, df: DataFrame, name: str, out_root: str
) -> DataFrame:
    """Write one built table under ``out_root`` and return it read back from the files."""
    spec = WAREHOUSE[name]
    write_table(df, warehouse_path(out_root, name), spec.partition_by)
    return read_warehouse_table(spark, out_root, spec, df.schema)


def _build_one(spark: SparkSession, root: str, name: str, out_root: str | None) -> DataFrame:
    sources = [WAREHOUSE[name].source, *(["temperatures"] if name == "dim_city_demographics" else [])]
    inputs = read_inputs(spark, root, sources)
    require_columns(inputs, {source: REQUIRED_INPUT_COLUMNS[source] for source in sources})
    table = warehouse_table(inputs, name)
    return write_warehouse_table(spark, table, name, _out(spark, out_root, name))


def build_dim_country(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write ``dim_country`` (distinct country codes and names) and return it as written."""
    return _build_one(spark, root, "dim_country", out_root)


def build_dim_city(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write ``dim_city`` (distinct port codes and names) and return it as written."""
    return _build_one(spark, root, "dim_city", out_root)


def build_dim_state(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write ``dim_state`` (distinct state codes and names) and return it as written."""
    return _build_one(spark, root, "dim_state", out_root)


def build_dim_visa(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write ``dim_visa`` (distinct visa categories) and return it as written."""
    return _build_one(spark, root, "dim_visa", out_root)


def build_dim_city_demographics(
    spark: SparkSession, root: str, out_root: str | None = None
) -> DataFrame:
    """Write ``dim_city_demographics``, partitioned by state, and return it as written."""
    return _build_one(spark, root, "dim_city_demographics", out_root)


def build_fact_immigration(
    spark: SparkSession, root: str, out_root: str | None = None
) -> DataFrame:
    """Write ``fact_immigration_i94``, partitioned by state of address, and return it as written."""
    return _build_one(spark, root, "fact_immigration_i94", out_root)


REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("distinct_row_count", T.LongType()),
    T.StructField("not_empty", T.BooleanType()),
    T.StructField("rows_unique", T.BooleanType()),
])


def write_warehouse(
    spark: SparkSession, inputs: Mapping[str, DataFrame], out_root: str
) -> dict[str, tuple[DataFrame, T.StructType]]:
    """Build and write the six tables; return each as read back, with its built schema."""
    require_columns(inputs, REQUIRED_INPUT_COLUMNS)
    tables = warehouse_tables(inputs)
    # The six writes are independent Spark jobs; submitting them together
    # lets the small dimension writes run alongside the large fact write.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {
            name: pool.submit(write_warehouse_table, spark, df, name, out_root)
            for name, df in tables.items()
        }
        return {name: (futures[name].result(), tables[name].schema) for name in tables}


def build_warehouse(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """:func:`build_warehouse_from` the input tables stored as Parquet under ``root``."""
    return build_warehouse_from(spark, read_inputs(spark, root, INPUT_TABLES), out_root)


def build_warehouse_from(spark: SparkSession, inputs: Mapping[str, DataFrame], out_root: str | None = None) -> DataFrame:
    """Build and write all six tables from the given input tables, check the written files and report.

    The inputs may come from any reader, such as the CSV readers in
    :mod:`portwatch.sources`.  Returns one row per table (``table_name, row_count, distinct_row_count,
    not_empty, rows_unique``), after raising ``ValueError`` naming the first
    table, in build order, that is empty or has repeated rows.  Every write
    replaces earlier output, so a rerun or a restart after a stop leaves the
    same six tables.
    """
    out_root = _out(spark, out_root, "warehouse")
    written = write_warehouse(spark, inputs, out_root)
    report = quality_report([(name, df) for name, (df, _) in written.items()]).collect()
    raise_on_failure(report, [spec.name for spec in WAREHOUSE_TABLES])
    return spark.createDataFrame(report, REPORT_SCHEMA)


def warehouse_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Check the six tables as built, without writing them.

    Reports row and distinct-row counts per table, then raises naming the
    first table that is empty or has repeated rows.
    """
    report = quality_report(list(warehouse_tables(read_inputs(spark, root, INPUT_TABLES)).items())).collect()
    raise_on_failure(report, [spec.name for spec in WAREHOUSE_TABLES])
    return spark.createDataFrame(report, REPORT_SCHEMA)


VIEW_REPORT_SCHEMA = T.StructType([
    T.StructField("view_name", T.StringType()),
    T.StructField("column_names", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def register_warehouse_views(
    spark: SparkSession, root: str, out_root: str | None = None
) -> DataFrame:
    """Build and write the warehouse, then register its six tables as views.

    Returns one row per view: its name, its columns in build order and its
    row count.  Partition columns read back as text.
    """
    out_root = _out(spark, out_root, "warehouse")
    written = write_warehouse(spark, read_inputs(spark, root, INPUT_TABLES), out_root)
    views = register_views(spark, out_root, WAREHOUSE_TABLES, {n: s for n, (_, s) in written.items()})
    counts = [
        spark.table(name).groupBy().count().withColumnRenamed("count", "row_count")
        .selectExpr(f"'{name}' AS view_name", f"'{','.join(df.columns)}' AS column_names", "row_count")
        for name, df in views.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return spark.createDataFrame(out.collect(), VIEW_REPORT_SCHEMA)
