"""Writing warehouse tables as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Files that one task of write_in_place holds open at most.
OPEN_FILES = 100


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | list[str] | None = None,
    overwrite: str = "static",
    gathered: bool = False,
) -> None:
    """Write ``df`` as a Parquet dataset at ``path``, replacing earlier output.

    ``overwrite="static"`` replaces the whole dataset; ``"dynamic"`` replaces
    only the partitions present in ``df``.  A partitioned write is first
    rebalanced on the partition columns, so each partition value lands in
    few files while adaptive execution still splits a very large value into
    several tasks.  ``gathered`` says that ``df`` is laid out so already.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    writer_df = df if gathered else laid_out(df, cols)
    writer = (
        writer_df.write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite)
        .format("parquet")
    )
    if cols:
        writer = writer.partitionBy(*cols)
    writer.save(path)


def write_in_place(df: DataFrame, path: str, partition_by: list[str], overwrite: str = "static") -> None:
    """:func:`write_table` for many rows with few partition values: each task writes the rows that it has.

    Rows are neither sent nor sorted, as a task keeps a file open for each
    value that it meets.  Beyond ``OPEN_FILES`` values it sorts the others.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, OPEN_FILES)
    try:
        write_table(df, path, partition_by, overwrite, gathered=True)
    finally:
        conf.set(name, before)


def laid_out(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """``df`` arranged for a write partitioned by ``partition_by`` (unchanged when not partitioned).

    Rows are rebalanced on the partition columns: each value gathers in few
    tasks, hence few files, while adaptive execution splits a value that is
    too large for one task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_checked(marked: DataFrame, path: str) -> None:
    """Write validated rows in one pass, partitioned by ``valid`` (whether ``reason`` is NULL)."""
    write_table(marked.withColumn("valid", F.col("reason").isNull()), path, partition_by="valid")


def read_checked(spark: SparkSession, path: str, schema: T.StructType, valid: bool) -> DataFrame:
    """The clean rows as they came, or the others with their ``reason``."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("valid", T.BooleanType())])).parquet(path)
    rows = rows.where(F.col("valid") == valid).drop("valid")
    return rows.drop("reason") if valid else rows
