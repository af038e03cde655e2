"""Streaming loads and running counts of arrival rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from portwatch.functions import row_digest, sas_day
from portwatch.operators.tables import fact_projection
from portwatch.sources.inputs import read_input, table_path
from portwatch.sources.sinks import write_table
from portwatch.sources.storage import new_work_dir


def arrival_stream(
    spark: SparkSession, root: str, name: str = "arrivals", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read the arrivals under ``root`` as a stream of files, with the batch table's schema.

    A table stored as a folder of files is streamed file by file; a table
    stored as one file is streamed from its folder, filtered to that file.
    """
    static = read_input(spark, root, name)
    path = table_path(root, name)
    first = static.select("_metadata.file_path").limit(1).first()
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if first is not None and first[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def _snapshot_writer(path: str):
    """A ``foreachBatch`` function that replaces ``path`` with the batch's full result.

    Replaying a batch after a restart writes the same snapshot again.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(path)
    return write


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _earlier(spark: SparkSession, path: str, schema: T.StructType, batch_id: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """What earlier micro-batches wrote to ``path``; nothing before the first."""
    stored = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    try:
        rows = spark.read.schema(stored).parquet(path)
    except AnalysisException:
        rows = spark.createDataFrame([], stored)
    return rows.where(F.col("batch") < batch_id).select(*schema.names, *keep)


def _of_same_months(written: DataFrame, df: DataFrame, months: tuple[str, str]) -> DataFrame:
    """Written rows whose year and month both occur in ``df``, as a filter by value that leaves other partitions unread."""
    found = df.agg(*(F.collect_set(m).alias(m) for m in months)).first()
    for m in months:
        written = written.where(F.col(m).isin(found[m]) | F.col(m).isNull())
    return written


def _write_new(df: DataFrame, batch_id: int, path: str, months: tuple[str, str]) -> None:
    """Write the batch's rows that no earlier batch wrote, once each, partitioned by file month and batch.

    Only the partitions of the batch's years and months are read again.  A
    batch that is run again after a restart replaces its own partitions.

    New rows are sent once, dealt by digest, to be compared with each other and
    with written rows, of which only the digests are sent.
    """
    digest, names = row_digest(df.columns), ["digest_forwards", "digest_backwards"]
    written = _of_same_months(_earlier(df.sparkSession, path, df.schema, batch_id), df, months).select(*digest)
    dealt = df.select("*", *digest).repartition(*names)
    copy = F.row_number().over(Window.partitionBy(*names).orderBy(*names))
    new = dealt.join(written, names, "left_anti").withColumn("copy", copy).where("copy = 1").select(*df.columns)
    write_table(new.withColumn("batch", F.lit(batch_id)), path, partition_by=[*months, "batch"], overwrite="dynamic")


def _with_trigger(writer, trigger: dict | None):
    """Apply ``trigger`` (keyword arguments of ``DataStreamWriter.trigger``); default: catch up and stop."""
    return writer.trigger(**(trigger or {"availableNow": True}))


MONTHS = ("i94yr", "i94mon")


def start_arrivals_by_month(
    spark: SparkSession, root: str, out: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the running counts behind :func:`streaming_arrivals_by_month`.

    Each micro-batch writes its row counts and the record ids that are new to
    their month; nothing is kept in streaming state.
    :func:`read_arrivals_by_month` adds them up.  Pass
    ``trigger={"processingTime": "1 minute"}`` to keep the query running.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        _write_new(df.select(*MONTHS, "cicid").dropna(subset=["cicid"]), batch_id, f"{out}/records.parquet", MONTHS)
        rows = df.groupBy(*MONTHS).agg(F.count(F.lit(1)).alias("rows")).withColumn("batch", F.lit(batch_id))
        write_table(rows, f"{out}/rows.parquet", partition_by="batch", overwrite="dynamic")

    stream = arrival_stream(spark, root, max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(write)
    return _with_trigger(writer, trigger).start()


def read_arrivals_by_month(spark: SparkSession, out: str) -> DataFrame:
    """The latest running counts per file month: rows and distinct record ids."""
    months = "i94yr double, i94mon double"
    rows = spark.read.schema(f"{months}, rows long").parquet(f"{out}/rows.parquet")
    records = spark.read.schema(f"{months}, cicid double").parquet(f"{out}/records.parquet")
    counted = rows.select(*MONTHS, "rows", F.lit(0).alias("records")).union(
        records.groupBy(*MONTHS).agg(F.lit(0).alias("rows"), F.count("cicid").alias("records")))
    return counted.groupBy(*MONTHS).agg(F.sum("rows").alias("rows"), F.sum("records").alias("distinct_records"))


def streaming_arrivals_by_month(
    spark: SparkSession, root: str, out_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running counts of arrival rows and distinct record ids per file month, read as a stream.

    Processes every file present, then returns the final counts.
    """
    out = out_root or new_work_dir(spark, "stream_by_month")
    run_until_caught_up(start_arrivals_by_month(spark, root, out, max_files_per_trigger=max_files_per_trigger))
    return read_arrivals_by_month(spark, out)


def port_day_counts(stream: DataFrame) -> DataFrame:
    """Running count of arrival rows per port and decoded arrival day; late rows update old days."""
    day = sas_day("arrdate")
    return stream.where(day.isNotNull()).groupBy("i94port", day.alias("arr_day")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def streaming_port_day_counts(
    spark: SparkSession, root: str, out_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Arrivals per port and arrival day from a stream, late rows included; returns the final counts."""
    out = out_root or new_work_dir(spark, "stream_port_day")
    stream = arrival_stream(spark, root, max_files_per_trigger=max_files_per_trigger)
    q = (
        port_day_counts(stream).writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(_snapshot_writer(f"{out}/counts.parquet"))
        .trigger(availableNow=True).start()
    )
    run_until_caught_up(q)
    return spark.read.parquet(f"{out}/counts.parquet")


def streaming_fact_load(
    spark: SparkSession, root: str, out_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append fact rows to a table as arrival files land, each distinct row once.

    Each micro-batch is compared with the rows already written for its file
    months and adds the others, so no streaming state grows with the table,
    and a restart neither loses nor repeats rows.  Returns the written table.
    """
    out = out_root or new_work_dir(spark, "stream_fact")
    path = f"{out}/fact_immigration_i94.parquet"
    facts = fact_projection(arrival_stream(spark, root, max_files_per_trigger=max_files_per_trigger))
    q = (
        facts.writeStream.option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(lambda df, batch_id: _write_new(df, batch_id, path, ("i94_year", "i94_month")))
        .trigger(availableNow=True).start()
    )
    run_until_caught_up(q)
    return spark.read.schema(facts.schema).parquet(path).select(*facts.columns)


def watermarked_port_counts(stream: DataFrame, window: str = "7 days", lateness: str = "14 days") -> DataFrame:
    """Arrivals per port and event-time window of arrival day.

    A window is closed, and emitted once, when the watermark (latest arrival
    day seen minus ``lateness``) passes its end, and its state is freed.
    Rows for a window closed in an earlier micro-batch are dropped; a row
    within the lateness bound always counts.  Rows that claim to arrive after
    the month of their own file are left out first: one such date would move
    the watermark past all real data.
    """
    day = sas_day("arrdate")
    month_end = F.last_day(F.make_date(F.col("i94yr").cast("int"), F.col("i94mon").cast("int"), F.lit(1)))
    return (
        stream.where(day <= month_end).select("i94port", day.cast("timestamp").alias("arrival_ts"))
        .withWatermark("arrival_ts", lateness)
        .groupBy(F.window("arrival_ts", window).alias("w"), "i94port")
        .agg(F.count(F.lit(1)).alias("arrivals"))
        .select(
            "i94port",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "arrivals",
        )
    )


def streaming_watermarked_port_counts(
    spark: SparkSession, root: str, out_root: str | None = None, max_files_per_trigger: int | None = None,
    window: str = "7 days", lateness: str = "14 days",
) -> DataFrame:
    """Closed weekly windows of arrivals per port, written as they close; returns those written."""
    out = out_root or new_work_dir(spark, "stream_port_windows")
    counts = watermarked_port_counts(
        arrival_stream(spark, root, max_files_per_trigger=max_files_per_trigger), window, lateness
    )
    q = (
        counts.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", f"{out}/checkpoint")
        .option("path", f"{out}/port_windows.parquet")
        .trigger(availableNow=True).start()
    )
    run_until_caught_up(q)
    return spark.read.schema(counts.schema).parquet(f"{out}/port_windows.parquet")


VERSION = ("cicid", *MONTHS, "dtadfile", "depdate", "i94addr")


def _month(side: str = "") -> F.Column:
    return F.col(f"{side}i94yr") * 12 + F.col(f"{side}i94mon")


def record_corrections(versions: DataFrame, batch_id: int, max_months: int) -> DataFrame:
    """Each version with every later one that changes its departure or address, if one of both came in the batch.

    A later version belongs to the same file month or one of the
    ``max_months`` after it.
    """
    old, new = (versions.select(*(F.col(c).alias(f"{side}_{c}") for c in (*VERSION, "batch"))) for side in ("old", "new"))
    changed = ~F.col("old_depdate").eqNullSafe(F.col("new_depdate")) | ~F.col("old_i94addr").eqNullSafe(F.col("new_i94addr"))
    later = (F.col("new_dtadfile") > F.col("old_dtadfile")) & (_month("new_") - _month("old_")).between(0, max_months)
    came = F.greatest("old_batch", "new_batch") == batch_id
    pairs = old.join(new, (F.col("old_cicid") == F.col("new_cicid")) & changed & later & came)
    return pairs.select(F.col("old_cicid").alias("cicid"), *(f"{side}_{c}" for side in ("old", "new") for c in VERSION[1:]))


def streaming_record_corrections(
    spark: SparkSession, root: str, out_root: str | None = None, max_files_per_trigger: int | None = None, max_months: int = 3,
) -> DataFrame:
    """Arrival records matched with their later corrections while both flow in; returns the pairs written.

    Each micro-batch writes its new versions by file month and compares them
    with those of the months that they can match; earlier months are not read
    again.  Rows without ``dtadfile`` are left out, repeated rows change
    nothing.  A batch that is run again after a restart replaces what it wrote.
    """
    out = out_root or new_work_dir(spark, "stream_corrections")
    rows = arrival_stream(spark, root, max_files_per_trigger=max_files_per_trigger).select(*VERSION).dropna(subset=["cicid", *MONTHS, "dtadfile"])
    path = f"{out}/versions.parquet"

    def write(df: DataFrame, batch_id: int) -> None:
        _write_new(df, batch_id, path, MONTHS)
        first, last = df.agg(F.min(_month()), F.max(_month())).first()
        near = _earlier(df.sparkSession, path, df.schema, batch_id + 1, keep=("batch",))
        if first is not None:
            near = near.where(_month().between(first - max_months, last + max_months))
        pairs = record_corrections(near, batch_id, max_months)
        write_table(pairs.withColumn("batch", F.lit(batch_id)), f"{out}/corrections.parquet", partition_by="batch", overwrite="dynamic")

    q = rows.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(write).trigger(availableNow=True).start()
    run_until_caught_up(q)
    kinds = {f.name: f.dataType for f in rows.schema.fields}
    columns = [T.StructField("cicid", kinds["cicid"]), *(T.StructField(f"{side}_{c}", kinds[c]) for side in ("old", "new") for c in VERSION[1:])]
    return spark.read.schema(T.StructType(columns)).parquet(f"{out}/corrections.parquet").drop("batch")
