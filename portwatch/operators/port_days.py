"""Small summaries per port and arrival day that answer questions about any range of days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portwatch.operators.analytics import stay_days

# Sketch sizes: distinct numbers within 1 %, and ranks of stays within about half a percent.
DISTINCT_BITS = 14
RANK_SIZE = 800


def port_day_summaries(fact: DataFrame) -> DataFrame:
    """Fact rows per port and arrival day, with sketches of their admission numbers and lengths of stay.

    Sketches are merged on each input split before the shuffle, so a busy port
    is never gathered row by row.  Stays that end before they begin are left
    out of the sketch.
    """
    rows = fact.select("i94_city_cd", F.to_date("arr_date").alias("day"), F.col("adm_num").cast("string").alias("number"), stay_days(fact).alias("stay"))
    stay = F.when(F.col("stay") >= 0, F.col("stay").cast("long"))
    return rows.where("day is not null").groupBy("i94_city_cd", "day").agg(
        F.count(F.lit(1)).alias("arrivals"), F.hll_sketch_agg("number", DISTINCT_BITS).alias("numbers"),
        F.count(stay).alias("n_stays"), F.kll_sketch_agg_bigint(stay, RANK_SIZE).alias("stays"))


def range_summary(summaries: DataFrame, ranges: Sequence[tuple[str, str]]) -> DataFrame:
    """Arrivals, distinct admission numbers and the median stay per port and range of days, from stored summaries.

    Ranges include both days and may overlap.  Ports without arrivals in a
    range have no row for it.
    """
    days = F.array(*(F.struct(F.lit(a).cast("date").alias("first_day"), F.lit(b).cast("date").alias("last_day")) for a, b in ranges))
    within = F.filter(days, lambda r: F.col("day").between(r["first_day"], r["last_day"]))
    rows = summaries.withColumn("range", F.explode(within))
    merged = rows.groupBy("range", "i94_city_cd").agg(
        F.sum("arrivals").alias("arrivals"), F.hll_sketch_estimate(F.hll_union_agg("numbers")).alias("approx_admissions"),
        F.sum("n_stays").alias("n_stays"), F.kll_merge_agg_bigint(F.when(F.col("n_stays") > 0, F.col("stays"))).alias("stays"))
    median = F.when(F.col("n_stays") > 0, F.kll_sketch_get_quantile_bigint("stays", F.lit(0.5)).cast("double"))
    return merged.select("range.*", "i94_city_cd", "arrivals", "approx_admissions", median.alias("approx_median_stay"))
