"""Arrival analytics over the fact table.

Every function takes the fact (distinct rows, dates as ``yyyy-MM-dd`` text)
or raw arrivals and returns a DataFrame.  Counts are grouped aggregates,
which Spark computes partially on each input split before the shuffle, so
a port or country holding a large share of all rows costs one partial
count per split, not one task's worth of rows.  Windows only ever run over
already-aggregated groups.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portwatch.functions import mmddyyyy_date
from portwatch.operators.tables import distinct_rows
from portwatch.sources.storage import shared_dir

def arrivals_count() -> Column:
    """The row count of a group, named ``arrivals``."""
    return F.count(F.lit(1)).alias("arrivals")


def with_share(counts: DataFrame, of: str = "arrivals", name: str = "share") -> DataFrame:
    """Add ``name`` = ``of`` divided by its total over all rows of ``counts``.

    ``counts`` holds one row per group (a country, a visa category), so the
    total is a window over those few rows; the rows behind the counts are
    aggregated once.
    """
    total = F.sum(of).over(Window.partitionBy())
    return counts.withColumn(name, F.try_divide(F.col(of), total).cast("double"))


def rank_within(counts: DataFrame, partition: list[str], of: str = "arrivals") -> DataFrame:
    """Add ``rank`` = 1 + number of groups in the partition with strictly more ``of``."""
    w = Window.partitionBy(*partition).orderBy(F.col(of).desc())
    return counts.withColumn("rank", F.rank().over(w))


def arrivals_by_month(fact: DataFrame) -> DataFrame:
    """Fact rows per file month, busiest first, ties by month."""
    return (
        fact.groupBy("i94_month").agg(arrivals_count())
        .orderBy(F.col("arrivals").desc(), F.col("i94_month").asc_nulls_first())
    )


def _first_label(labels: DataFrame, code: Column, label: str, name: str) -> DataFrame:
    """One label per code: the smallest of the labels listed for it."""
    return labels.groupBy(code.alias("__code")).agg(F.min(label).alias(name))


def arrivals_by_port_month(fact: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Fact rows per port and month, with the port's (smallest) name."""
    counts = fact.groupBy("i94_city_cd", "i94_month").agg(arrivals_count())
    names = _first_label(dim_city, F.col("city_cd"), "city_name", "city_name")
    return counts.join(names, counts["i94_city_cd"] == names["__code"], "left").select(
        "i94_city_cd", "city_name", "i94_month", "arrivals"
    )


def arrivals_by_country(
    fact: DataFrame, country_codes: DataFrame, column: str = "i94_cit"
) -> DataFrame:
    """Fact rows per country code of ``column``, with the country's name and share."""
    counts = with_share(fact.groupBy(column).agg(arrivals_count()))
    names = _first_label(
        country_codes, F.col("country_cd").try_cast("double"), "country_name", "country_name"
    )
    return counts.join(names, counts[column].try_cast("double") == names["__code"], "left").select(
        column, "country_name", "arrivals", "share"
    )


def arrivals_by_visa_category(fact: DataFrame, visa_codes: DataFrame) -> DataFrame:
    """Fact rows per visa category, with its description and share."""
    counts = with_share(fact.groupBy("i94_visa_cd").agg(arrivals_count()))
    names = _first_label(visa_codes, F.col("visa_cd").try_cast("double"), "visa_desc", "visa_desc")
    return counts.join(names, counts["i94_visa_cd"].try_cast("double") == names["__code"], "left").select(
        "i94_visa_cd", "visa_desc", "arrivals", "share"
    )


def arrivals_by_destination_state(fact: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Fact rows per state of address (exact text), with the state's name."""
    counts = fact.groupBy("i94_state_cd").agg(arrivals_count())
    names = _first_label(state_codes, F.col("state_cd"), "state_name", "state_name")
    return counts.join(names, counts["i94_state_cd"] == names["__code"], "left").select(
        "i94_state_cd", "state_name", "arrivals"
    )


def arrivals_by_visa_class(arrivals: DataFrame) -> DataFrame:
    """Distinct raw rows per visa category and visa class."""
    return distinct_rows(arrivals, ["i94visa", "visatype"]).groupBy("i94visa", "visatype").agg(arrivals_count())


# Travel mode codes of arrival records and their names.
TRAVEL_MODES = {1.0: "air", 2.0: "sea", 3.0: "land", 9.0: "not reported"}


def arrivals_by_travel_mode(arrivals: DataFrame) -> DataFrame:
    """Distinct raw rows per mode of travel; unknown and NULL modes are ``unknown``."""
    mode = F.col("i94mode").try_cast("double")
    named = F.lit("unknown")
    for code, label in reversed(TRAVEL_MODES.items()):
        named = F.when(mode == code, label).otherwise(named)
    return distinct_rows(arrivals, ["i94mode"]).groupBy(named.alias("mode")).agg(arrivals_count())


def arrivals_by_gender_age_band(fact: DataFrame) -> DataFrame:
    """Fact rows per gender and ten-year age band (ages 0 to 99; others NULL)."""
    age = F.col("i94_resp_age")
    band = F.when((age >= 0) & (age < 100), (F.floor(age / 10) * 10).cast("int"))
    return fact.groupBy("gender", band.alias("age_band")).agg(arrivals_count())


def stay_days(fact: DataFrame) -> Column:
    return F.datediff(F.to_date("dep_date"), F.to_date("arr_date"))


# Stay-length buckets: (label, lowest day, highest day), in order.
STAY_BUCKETS = (
    ("0", 0, 0),
    ("1-3", 1, 3),
    ("4-7", 4, 7),
    ("8-14", 8, 14),
    ("15-30", 15, 30),
    ("31-90", 31, 90),
    ("91-180", 91, 180),
)


def stay_length_distribution(fact: DataFrame) -> DataFrame:
    """Fact rows with both dates per visa category and stay-length bucket."""
    days = F.col("stay_days")
    bucket = F.when(days < 0, "negative")
    for label, lo, hi in STAY_BUCKETS:
        bucket = bucket.when(days.between(lo, hi), label)
    bucket = bucket.otherwise(">180")
    with_days = fact.where(F.col("arr_date").isNotNull() & F.col("dep_date").isNotNull()).withColumn(
        "stay_days", stay_days(fact)
    )
    return with_days.groupBy("i94_visa_cd", bucket.alias("stay_bucket")).agg(arrivals_count())


def stay_length_by_citizenship(fact: DataFrame) -> DataFrame:
    """Mean, exact median and longest stay (days, at least 0) per citizenship.

    The exact median keeps a count per distinct stay length, which is
    bounded by the range of stays rather than by the number of rows, and
    merges partial counts across splits.
    """
    stays = (
        fact.where(F.col("arr_date").isNotNull() & F.col("dep_date").isNotNull())
        .select("i94_cit", stay_days(fact).alias("d"))
        .where(F.col("d") >= 0)
    )
    return stays.groupBy("i94_cit").agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg("d").alias("mean_stay"),
        F.percentile(F.col("d"), F.lit(0.5)).cast("double").alias("median_stay"),
        F.max("d").alias("max_stay"),
    )


def overstay_candidates(fact: DataFrame, as_of: str | date = "2017-01-01") -> DataFrame:
    """Arrivals who left after their admitted-until date, or had not left by ``as_of``."""
    as_of_day = F.lit(str(as_of)).cast("date")
    until = mmddyyyy_date("us_adm_date")
    dep = F.to_date("dep_date")
    rows = fact.select("cic_id", "adm_num", until.alias("admitted_until"), "dep_date", dep.alias("__dep"))
    over = rows.where(
        F.col("admitted_until").isNotNull()
        & (
            (F.col("__dep") > F.col("admitted_until"))
            | (F.col("__dep").isNull() & (F.col("admitted_until") < as_of_day))
        )
    )
    return over.select(
        "cic_id",
        "adm_num",
        "admitted_until",
        "dep_date",
        F.datediff(F.coalesce(F.col("__dep"), as_of_day), F.col("admitted_until")).alias("overstay_days"),
    )


def overstay_rate_by_citizenship(fact: DataFrame, country_codes: DataFrame, as_of: str | date = "2017-01-01") -> DataFrame:
    """Per citizenship, the arrivals with an admitted-until date and the share of them that overstayed it.

    Overstays are those of :func:`overstay_candidates`; arrivals without such
    a date cannot overstay it and don't count in the rate.
    """
    until, dep = mmddyyyy_date("us_adm_date"), F.to_date("dep_date")
    over = F.coalesce(dep > until, until < F.lit(str(as_of)).cast("date"))
    counts = fact.groupBy("i94_cit").agg(
        arrivals_count(), F.count(until).alias("dated_arrivals"), F.count_if(over).alias("overstays"))
    names = _first_label(country_codes, F.col("country_cd").try_cast("double"), "country_name", "country_name")
    return counts.join(names, counts["i94_cit"].try_cast("double") == names["__code"], "left").select(
        "i94_cit", "country_name", "arrivals", "dated_arrivals", "overstays",
        F.try_divide("overstays", "dated_arrivals").cast("double").alias("overstay_rate"),
    )


def visitors_present_by_day(records: DataFrame, as_of: str | date = "2017-01-01") -> DataFrame:
    """Visitors present per day and state of address, from one row per record.

    A visitor counts from the arrival day to the departure day, both
    included, or on until the day before ``as_of`` without a departure.
    Arrivals and departures are summed per day first; the running totals and
    the days between two changes are made from those few rows.
    """
    arrived, left, end = F.to_date("arr_date"), F.to_date("dep_date"), F.lit(str(as_of)).cast("date")
    stays = records.where(arrived.isNotNull() & F.coalesce(left >= arrived, F.lit(True)))
    open_stay = left.isNull().cast("int")
    changes = F.array(
        F.struct(arrived.alias("day"), F.lit(1).alias("present"), open_stay.alias("no_departure")),
        F.struct(F.date_add(left, 1).alias("day"), F.lit(-1).alias("present"), F.lit(0).alias("no_departure")),
    )
    daily = stays.select("i94_state_cd", F.inline(changes)).where(F.col("day") < end).groupBy("i94_state_cd", "day").agg(
        F.sum("present").alias("present"), F.sum("no_departure").alias("no_departure"))
    in_order = Window.partitionBy("i94_state_cd").orderBy("day")
    totals = daily.select(
        "i94_state_cd", "day", F.coalesce(F.lead("day").over(in_order), end).alias("next"),
        F.sum("present").over(in_order).alias("present"), F.sum("no_departure").over(in_order).alias("no_departure"),
    )
    days = F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day")
    return totals.where("present > 0").select(days, "i94_state_cd", "present", "no_departure")


def airline_monthly_ranking(fact: DataFrame) -> DataFrame:
    """Carriers ranked by fact rows within each month; ties share a rank."""
    counts = fact.where(F.col("airline").isNotNull()).groupBy("i94_month", "airline").agg(arrivals_count())
    return rank_within(counts, ["i94_month"])


def top_ports_per_month(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest ports of each month, ties included."""
    counts = fact.where(F.col("i94_city_cd").isNotNull()).groupBy("i94_month", "i94_city_cd").agg(arrivals_count())
    return rank_within(counts, ["i94_month"]).where(F.col("rank") <= k)


def top_origin_countries_per_port(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` leading citizenship countries at each port, ties included."""
    counts = (
        fact.where(F.col("i94_city_cd").isNotNull() & F.col("i94_cit").isNotNull())
        .groupBy("i94_city_cd", "i94_cit").agg(arrivals_count())
    )
    return rank_within(counts, ["i94_city_cd"]).where(F.col("rank") <= k)


def daily_arrivals_rolling_week(fact: DataFrame) -> DataFrame:
    """Arrivals per calendar day over the whole span of arrival dates, with a trailing week.

    Every day from the first to the last arrival date is present (0 when
    none).  The trailing total is a shifted aggregation: each day's count is
    copied to itself and the six following days and summed per target day,
    which also carries the day's own count, so no window has to hold the
    whole calendar in one partition.  That per-day table (one row per day)
    is checkpointed, so the fact is read and deduplicated once, and the day
    spine between its bounds is generated in chunks spread over tasks.
    """
    shared_dir(fact.sparkSession)
    day = F.to_date("arr_date")
    per_day = fact.where(F.col("arr_date").isNotNull()).groupBy(day.alias("d")).agg(arrivals_count())
    shifted = per_day.select(
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("k"), "d", "arrivals"
    ).groupBy(F.date_add("d", F.col("k")).alias("td")).agg(
        F.sum(F.when(F.col("k") == 0, F.col("arrivals"))).alias("today"),
        F.sum("arrivals").alias("rolling_7d"),
        F.max(F.when(F.col("k") == 0, F.lit(1)).otherwise(F.lit(0))).alias("is_day"),
    ).checkpoint()
    bounds = shifted.where(F.col("is_day") == 1).agg(
        F.unix_date(F.min("td")).alias("lo"), F.unix_date(F.max("td")).alias("hi")
    )
    spine = day_spine(bounds, "lo", "hi").withColumnRenamed("day", "arr_date")
    out = spine.join(shifted, spine["arr_date"] == shifted["td"], "left")
    rolling = F.coalesce(F.col("rolling_7d"), F.lit(0)).cast("bigint")
    return out.select(
        "arr_date",
        F.coalesce(F.col("today"), F.lit(0)).cast("bigint").alias("arrivals"),
        rolling.alias("rolling_7d"),
        (rolling / 7.0).alias("rolling_7d_avg"),
    )


def day_spine(bounds: DataFrame, lo: str, hi: str, chunk: int = 4096) -> DataFrame:
    """Every day from ``lo`` to ``hi`` (days since 1970-01-01) of each bounds row, as ``day``.

    The span is first cut into chunks of ``chunk`` days, which are spread
    over the cluster before each is expanded, so a long span is not
    generated by a single task.
    """
    starts = bounds.select(
        F.explode(F.sequence(F.col(lo), F.col(hi), F.lit(chunk))).alias("c"), F.col(hi).alias("h")
    )
    days = starts.repartition("c").select(
        F.explode(F.sequence(F.col("c"), F.least(F.col("c") + (chunk - 1), F.col("h")))).alias("n")
    )
    return days.select(F.date_from_unix_date("n").alias("day"))


def port_month_over_month_change(fact: DataFrame) -> DataFrame:
    """Each port's arrivals per month against the same port's previous month of that year.

    The previous month is read with ``lag`` over the port's (at most twelve)
    monthly counts of the year; a gap counts as 0 and January has none.
    """
    counts = (
        fact.where(F.col("i94_city_cd").isNotNull() & F.col("i94_month").isNotNull())
        .groupBy("i94_city_cd", "i94_year", "i94_month").agg(arrivals_count())
    )
    w = Window.partitionBy("i94_city_cd", "i94_year").orderBy("i94_month")
    prev_month, prev_count = F.lag("i94_month").over(w), F.lag("arrivals").over(w)
    prev_arrivals = (
        F.when(F.col("i94_month") == 1, F.lit(None).cast("bigint"))
        .when(prev_month == F.col("i94_month") - 1, prev_count)
        .otherwise(F.lit(0).cast("bigint"))
    )
    with_prev = counts.withColumn("prev_arrivals", prev_arrivals)
    change = F.col("arrivals") - F.col("prev_arrivals")
    return with_prev.select(
        "i94_city_cd", "i94_year", "i94_month", "arrivals", "prev_arrivals",
        change.alias("change"),
        F.when(F.col("prev_arrivals") != 0, change / F.col("prev_arrivals")).alias("pct_change"),
    )


def cumulative_arrivals_by_state(fact: DataFrame) -> DataFrame:
    """Arrivals per state and month with the running total through the year."""
    counts = fact.groupBy("i94_state_cd", "i94_year", "i94_month").agg(arrivals_count())
    w = (
        Window.partitionBy("i94_state_cd", "i94_year")
        .orderBy(F.col("i94_month").asc_nulls_first())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return counts.withColumn("cumulative", F.sum("arrivals").over(w))


def port_share_within_state(fact: DataFrame) -> DataFrame:
    """Each port's share of the arrivals bound for a state."""
    counts = (
        fact.where(F.col("i94_state_cd").isNotNull() & F.col("i94_city_cd").isNotNull())
        .groupBy("i94_state_cd", "i94_city_cd").agg(arrivals_count())
    )
    state_total = F.sum("arrivals").over(Window.partitionBy("i94_state_cd"))
    return counts.select("i94_state_cd", "i94_city_cd", "arrivals", (F.col("arrivals") / state_total).alias("share"))


def busiest_flights(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` flights (carrier, number, day) with the most fact rows."""
    flights = (
        fact.where(F.col("airline").isNotNull() & F.col("fl_num").isNotNull() & F.col("arr_date").isNotNull())
        .groupBy("airline", "fl_num", "arr_date").agg(arrivals_count())
    )
    return flights.orderBy(F.col("arrivals").desc(), "airline", "fl_num", "arr_date").limit(k)


def arrivals_day_of_week(fact: DataFrame) -> DataFrame:
    """Fact rows per day of the week of arrival, 1 for Monday to 7 for Sunday."""
    dow = (F.weekday(F.to_date("arr_date")) + 1).alias("day_of_week")
    return fact.where(F.col("arr_date").isNotNull()).groupBy(dow).agg(arrivals_count())


def arrivals_rollup_state_port(fact: DataFrame) -> DataFrame:
    """Arrivals per port within state, per state and in total (``level`` 0, 1, 2)."""
    rolled = fact.rollup("i94_state_cd", "i94_city_cd").agg(
        arrivals_count(), (F.grouping("i94_state_cd") + F.grouping("i94_city_cd")).alias("level")
    )
    return rolled.select(F.col("level").cast("int"), "i94_state_cd", "i94_city_cd", "arrivals")


def arrivals_cube_visa_gender(fact: DataFrame) -> DataFrame:
    """Arrivals for every subset of (visa category, gender), with rolled-up flags."""
    cubed = fact.cube("i94_visa_cd", "gender").agg(
        arrivals_count(),
        (F.grouping("i94_visa_cd") == 1).alias("visa_all"),
        (F.grouping("gender") == 1).alias("gender_all"),
    )
    return cubed.select("i94_visa_cd", "gender", "visa_all", "gender_all", "arrivals")


# Visa category codes and the column each one gets in the state pivot.
VISA_CATEGORY_COLUMNS = ((1.0, "business"), (2.0, "pleasure"), (3.0, "student"))


def visa_mix_by_state_pivot(fact: DataFrame) -> DataFrame:
    """Per state, fact rows of each visa category as its own column, plus other and total.

    The categories are fixed, so each column is a conditional count in one
    aggregation, with no extra pass to discover pivot values.
    """
    visa = F.col("i94_visa_cd")
    known = visa.isin([code for code, _ in VISA_CATEGORY_COLUMNS])
    return fact.groupBy("i94_state_cd").agg(
        *[F.count_if(visa == code).alias(name) for code, name in VISA_CATEGORY_COLUMNS],
        F.count_if(~F.coalesce(known, F.lit(False))).alias("other"),
        F.count(F.lit(1)).alias("total"),
    )


def gender_ratio_by_citizenship(fact: DataFrame) -> DataFrame:
    """Female and male arrivals per citizenship and the female share of the two."""
    g = fact.groupBy("i94_cit").agg(
        arrivals_count(),
        F.count_if(F.col("gender") == "F").alias("female"),
        F.count_if(F.col("gender") == "M").alias("male"),
    )
    return g.withColumn("female_share", F.try_divide(F.col("female"), F.col("female") + F.col("male")).cast("double"))


def conflicting_record_report(fact: DataFrame) -> DataFrame:
    """Record ids with more than one distinct version in the fact."""
    return (
        fact.where(F.col("cic_id").isNotNull())
        .groupBy("cic_id").agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
    )


def preview_rows(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows under a total order (all columns ascending, NULLs first, by default)."""
    cols = order_by or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def approx_distinct_by(df: DataFrame, key: str, value: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct non-NULL ``value`` per ``key`` with a mergeable HLL sketch.

    The sketch is exact while a group holds few values and keeps a relative
    error under one percent at lg_k 14; sketches merge across splits, so a
    key holding most rows still costs one sketch per split.
    """
    sketch = F.hll_sketch_agg(F.col(value).cast("string"), lg_k)
    return df.groupBy(key).agg(F.hll_sketch_estimate(sketch).alias("approx"))


def approx_age_quantiles_by_visa(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile age per visa category (rank error 1/accuracy)."""
    ages = fact.where(F.col("i94_resp_age").isNotNull())
    q = F.percentile_approx("i94_resp_age", [0.5, 0.9], accuracy)
    return ages.groupBy("i94_visa_cd").agg(F.count(F.lit(1)).alias("ages"), q.alias("q")).select(
        "i94_visa_cd",
        "ages",
        F.col("q")[0].cast("double").alias("median_age"),
        F.col("q")[1].cast("double").alias("p90_age"),
    )


def frequent_values(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Values of ``column`` held by at least ``min_share`` of its non-NULL rows, with counts.

    Counts are exact (partial aggregation keeps them cheap), which meets
    any tolerance an approximate answer would be allowed.
    """
    rows = df.where(F.col(column).isNotNull())
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    with_total = counts.withColumn("__total", F.sum("n").over(Window.partitionBy()))
    return with_total.where(F.col("n") >= F.col("__total") * min_share).drop("__total")


def stratified_sample(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the rows of every stratum.

    A row is kept when a seeded hash of all its columns falls under the
    fraction, so the choice depends only on the row, not on how the data is
    split into partitions or files, and each stratum keeps about the same
    fraction.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in df.columns]), F.lit(buckets))
    return df.where(h < int(round(fraction * buckets)))


def arrivals_by_visa_post(fact: DataFrame) -> DataFrame:
    """Fact rows per visa-issuing post (NULL its own group), with the share of all rows."""
    return with_share(fact.groupBy("visa_post").agg(arrivals_count()))


def port_weekday_profile(fact: DataFrame) -> DataFrame:
    """Per port, arrivals on each day of the week (1 Monday to 7 Sunday) and their share of the port's week."""
    dow = (F.weekday(F.to_date("arr_date")) + 1).alias("day_of_week")
    counts = (
        fact.where(F.col("i94_city_cd").isNotNull() & F.col("arr_date").isNotNull())
        .groupBy("i94_city_cd", dow).agg(arrivals_count())
    )
    port_total = F.sum("arrivals").over(Window.partitionBy("i94_city_cd"))
    return counts.withColumn("share", (F.col("arrivals") / port_total).cast("double"))


def port_stay_by_visa_category(fact: DataFrame) -> DataFrame:
    """Per port and visa category: stays (both dates, at least 0 days), mean and exact median stay."""
    stays = (
        fact.where(F.col("i94_city_cd").isNotNull() & F.col("arr_date").isNotNull() & F.col("dep_date").isNotNull())
        .select("i94_city_cd", "i94_visa_cd", stay_days(fact).alias("d"))
        .where(F.col("d") >= 0)
    )
    return stays.groupBy("i94_city_cd", "i94_visa_cd").agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg("d").alias("mean_stay"),
        F.percentile(F.col("d"), F.lit(0.5)).cast("double").alias("median_stay"),
    )


def carrier_route_share(fact: DataFrame) -> DataFrame:
    """Each carrier's share of the arrivals of a route (port and citizenship country).

    Rows with a NULL port, citizenship or carrier are skipped; the share is
    taken over a route's rows with a known carrier.
    """
    counts = (
        fact.where(F.col("i94_city_cd").isNotNull() & F.col("i94_cit").isNotNull() & F.col("airline").isNotNull())
        .groupBy("i94_city_cd", "i94_cit", "airline").agg(arrivals_count())
    )
    route_total = F.sum("arrivals").over(Window.partitionBy("i94_city_cd", "i94_cit"))
    return counts.withColumn("share", (F.col("arrivals") / route_total).cast("double"))
