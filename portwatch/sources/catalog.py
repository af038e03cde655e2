"""Reading written warehouse tables back and registering them as views.

A partitioned Parquet dataset changes on the way back: the partition column
moves last and, when every value looks numeric, comes back as a number
(``'07'`` becomes 7).  These readers declare the partition column as text
and restore the column order, and they read an empty dataset through the
schema it was written with.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from portwatch.specs import WAREHOUSE_TABLES, TableSpec


def warehouse_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_schema(spec: TableSpec, data_schema: T.StructType) -> T.StructType:
    """The schema to read ``spec`` with: the written types, partition column as text."""
    fields = {f.name: f for f in data_schema.fields}
    out = []
    for name in spec.column_names:
        if name == spec.partition_by or name not in fields:
            out.append(T.StructField(name, T.StringType(), True))
        else:
            out.append(fields[name])
    return T.StructType(out)


def read_warehouse_table(
    spark: SparkSession,
    root: str,
    spec: TableSpec,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read one written warehouse table with its columns in build order.

    ``schema`` is the schema the table was built with; without it the data
    files are consulted.
    """
    path = warehouse_path(root, spec.name)
    if schema is None:
        try:
            schema = spark.read.parquet(path).schema
        except AnalysisException:
            # An empty partitioned dataset has no data file to take a schema from.
            schema = T.StructType([T.StructField(c, T.StringType()) for c in spec.column_names])
    return spark.read.schema(read_schema(spec, schema)).parquet(path).select(*spec.column_names)


def register_views(
    spark: SparkSession,
    root: str,
    specs: Iterable[TableSpec] = WAREHOUSE_TABLES,
    schemas: Mapping[str, T.StructType] | None = None,
) -> dict[str, DataFrame]:
    """Register each written table as a temporary view named after it."""
    views = {}
    for spec in specs:
        df = read_warehouse_table(spark, root, spec, (schemas or {}).get(spec.name))
        df.createOrReplaceTempView(spec.name)
        views[spec.name] = df
    return views
