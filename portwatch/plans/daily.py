"""Jobs on arrivals day by day: the dashboard summary, the history of each record and summaries per port and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from portwatch.operators import records as R
from portwatch.operators.port_days import port_day_summaries, range_summary
from portwatch.plans.common import fact_rows
from portwatch.plans.records import VERSION_COLUMNS, version_order, versions
from portwatch.sources.inputs import read_input
from portwatch.sources.sinks import write_table
from portwatch.sources.storage import new_work_dir
from portwatch.specs import FACT_NAMES

VERSIONED = [*FACT_NAMES, "file_month", *VERSION_COLUMNS]
SUMMARY_KEYS = ["arr_date", "i94_city_cd", "i94_state_cd"]
SUMMARY_SCHEMA = "arr_date string, i94_city_cd string, i94_state_cd string, arrivals long, departed long"


# --- Dashboard summary ---
#
# Each refresh has a number and writes what it changes under it: the records
# whose version it replaced, and the summary after it.  The stored versions of
# the records delivered to it are kept there too, as they are needed twice.  It counts once the log
# has its number, so one that stopped before is done again under the same.


def _last_refresh(spark: SparkSession, store: str) -> int:
    try:
        return spark.read.schema("refresh int").parquet(f"{store}/log.parquet").agg(F.max("refresh")).first()[0] or 0
    except AnalysisException:
        return 0


def read_summary(spark: SparkSession, store: str) -> DataFrame:
    """Records and departed records per arrival day, port and state after the last refresh."""
    last = _last_refresh(spark, store)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{store}/summary/{last}") if last else spark.createDataFrame([], SUMMARY_SCHEMA)


def refresh_dashboard(spark: SparkSession, arrivals: DataFrame, store: str) -> DataFrame:
    """Bring the summary kept under ``store`` up to date with newly delivered rows, and return it.

    Each record counts once, in its best version.  A better one takes its
    record out of its old group and into its new one; any other changes
    nothing.  So days may come in any order and grouping, and again.
    """
    last = _last_refresh(spark, store)
    new = versions(arrivals).select(*VERSIONED)
    known = spark.createDataFrame([], new.schema)
    if last:
        schema = T.StructType([*new.schema.fields, T.StructField("refresh", T.IntegerType())])
        stored = spark.read.schema(schema).parquet(f"{store}/records").where(F.col("refresh") <= last)
        path = f"{store}/known/refresh={last + 1}"
        write_table(stored.join(new.select("cic_id"), "cic_id", "left_semi").select(*VERSIONED), path)
        known = spark.read.schema(new.schema).parquet(path)
    # Of equal versions the known one comes first.
    best = R.latest_version(known.withColumn("is_new", F.lit(0)).union(new.withColumn("is_new", F.lit(1))), ["cic_id"], version_order(), [*VERSIONED, "is_new"])
    write_table(best.where("is_new = 1").drop("is_new"), f"{store}/records/refresh={last + 1}")
    changed = spark.read.schema(new.schema).parquet(f"{store}/records/refresh={last + 1}")

    def counted(rows: DataFrame, sign: int) -> DataFrame:
        departed = F.col("dep_date").isNotNull().cast("long")
        return rows.select(*SUMMARY_KEYS, F.lit(sign).cast("long").alias("arrivals"), (departed * sign).alias("departed"))

    parts = read_summary(spark, store).union(counted(changed, 1))
    if last:
        again = known.join(changed.select("cic_id"), "cic_id", "left_semi")
        parts = parts.union(counted(R.latest_version(again, ["cic_id"], version_order(), VERSIONED), -1))
    summary = parts.groupBy(*SUMMARY_KEYS).agg(F.sum("arrivals").alias("arrivals"), F.sum("departed").alias("departed"))
    write_table(summary.where("arrivals > 0"), f"{store}/summary/{last + 1}")
    spark.createDataFrame([(last + 1,)], "refresh int").coalesce(1).write.mode("append").parquet(f"{store}/log.parquet")
    return read_summary(spark, store)


def daily_dashboard_refresh(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The dashboard summary after a first load and a refresh with the last delivered day."""
    store = out_root or new_work_dir(spark, "dashboard")
    arrivals = read_input(spark, root, "arrivals")
    last = F.coalesce(F.col("dtadfile") == F.lit(arrivals.agg(F.max("dtadfile")).first()[0]), F.lit(False))
    refresh_dashboard(spark, arrivals.where(~last), store)
    return refresh_dashboard(spark, arrivals.where(last), store)


# --- Record history ---

# Tasks, and so files, that one delivered day is dealt to at most.
DAY_SHARES = 8


def _delivered() -> F.Column:
    """The day of delivery as text that sorts rows without one first and is never empty."""
    return F.coalesce(F.concat(F.lit("1"), F.col("dtadfile")), F.lit("0"))


def take_days(spark: SparkSession, arrivals: DataFrame, store: str) -> DataFrame:
    """Take delivered days into the store of record versions, and write and return the history.

    The store has a partition per day with the best version of each record
    delivered then.  Taking a day again replaces its partition.  The history
    has every run of days on which a record stayed the same, from
    ``valid_from`` (NULL: before all dated deliveries) until before
    ``valid_to`` (NULL: it still holds).
    """
    rows = versions(arrivals).withColumns({"delivered": _delivered(), "share": F.pmod(F.hash("cic_id"), F.lit(DAY_SHARES))})
    # Dealt by day and share of the ids, rows meet their other versions and are laid out for the write at once.
    dealt = rows.repartition("delivered", "share")
    best = R.latest_version(dealt, ["delivered", "share", "cic_id"], version_order(), [*VERSIONED, "delivered"])
    write_table(best, f"{store}/versions.parquet", "delivered", overwrite="dynamic", gathered=True)
    stored = spark.read.schema(best.schema).parquet(f"{store}/versions.parquet")
    history = R.version_history(stored, "cic_id", "delivered", version_order(), FACT_NAMES)
    days = {c: F.when(F.col(c) > "0", F.substring(c, 2, 1_000)) for c in ("valid_from", "valid_to")}
    write_table(history.withColumns(days), f"{store}/history.parquet")
    return spark.read.parquet(f"{store}/history.parquet")


def records_as_of(history: DataFrame, day: str) -> DataFrame:
    """The fact rows as they stood once the deliveries of ``day`` (``yyyyMMdd``) were in."""
    begun = F.coalesce(F.col("valid_from") <= day, F.lit(True))
    return history.where(begun & F.coalesce(F.col("valid_to") > day, F.lit(True))).select(*FACT_NAMES)


def arrival_record_history(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every version of each arrival record with the days on which it held."""
    return take_days(spark, read_input(spark, root, "arrivals"), out_root or new_work_dir(spark, "record_history"))


# --- Summaries per port and day ---

# The year, a summer season and Christmas Day.
RANGES = (("2016-01-01", "2016-12-31"), ("2016-06-15", "2016-09-03"), ("2016-12-25", "2016-12-25"))


def write_port_days(fact: DataFrame, path: str) -> DataFrame:
    """Write the summaries sorted by day, so that a range of days reads few of their files; return them as written."""
    write_table(port_day_summaries(fact).repartitionByRange("day").sortWithinPartitions("day"), path)
    return fact.sparkSession.read.parquet(path)


def port_date_range_summary(spark: SparkSession, root: str, ranges: Sequence[tuple[str, str]] = RANGES, out_root: str | None = None) -> DataFrame:
    """Admissions and typical stay per port in any ranges of days, answered from stored daily summaries."""
    path = f"{out_root or new_work_dir(spark, 'port_days')}/port_days.parquet"
    return range_summary(write_port_days(fact_rows(spark, root, keep=["i94_city_cd", "arr_date", "dep_date", "adm_num"]), path), ranges)
