"""Temperature analytics over the monthly city readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portwatch.functions import as_number, iso_date
from portwatch.specs import HOME_COUNTRY


def dated_readings(temperatures: DataFrame) -> DataFrame:
    """Rows whose ``dt`` is a ``yyyy-MM-dd`` date, with ``day`` and numeric ``reading``."""
    return (
        temperatures.withColumn("day", iso_date("dt"))
        .where(F.col("day").isNotNull())
        .withColumn("reading", as_number("AverageTemperature"))
    )


def home_numeric_readings(temperatures: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Dated home-country rows whose temperature is a number; repeats are kept."""
    return dated_readings(temperatures.where(F.col("Country") == country)).where(
        F.col("reading").isNotNull()
    )


def city_yearly_temperature(temperatures: DataFrame) -> DataFrame:
    """Yearly mean (Celsius) and number of numeric readings per city, country and year."""
    return dated_readings(temperatures).groupBy("City", "Country", F.year("day").alias("year")).agg(
        F.count("reading").alias("readings"), F.avg("reading").alias("mean_c")
    )


def country_yearly_temperature(city_yearly: DataFrame) -> DataFrame:
    """Unweighted mean of the city means per country and year."""
    return (
        city_yearly.where(F.col("mean_c").isNotNull())
        .groupBy("Country", "year")
        .agg(F.count(F.lit(1)).alias("cities"), F.avg("mean_c").alias("mean_c"))
    )


def temperature_coverage_by_decade(temperatures: DataFrame) -> DataFrame:
    """Rows, numeric readings, their ratio and distinct cities per country and decade."""
    decade = (F.floor(F.year("day") / 10) * 10).cast("int").alias("decade")
    g = dated_readings(temperatures).groupBy("Country", decade).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("reading").alias("readings"),
        F.count_distinct("City").alias("cities"),
    )
    return g.select(
        "Country", "decade", "rows", "readings", (F.col("readings") / F.col("rows")).alias("coverage"), "cities"
    )


def warmest_cities(city_temp: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` warmest city names, ranked 1 to ``k`` (ties broken by name)."""
    order = [F.col("avg_temperature").desc(), F.col("t_city").asc()]
    top = city_temp.where(F.col("avg_temperature").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "t_city", "avg_temperature"
    )


def city_warming_trend(
    temperatures: DataFrame, first_year: int = 1900, last_year: int = 2013, min_years: int = 10,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Least-squares slope of yearly mean temperature per home city, in degrees per century."""
    readings = home_numeric_readings(temperatures, country).withColumn("year", F.year("day"))
    yearly = (
        readings.where(F.col("year").between(first_year, last_year))
        .groupBy("City", "year").agg(F.avg("reading").alias("m"))
    )
    trend = yearly.groupBy("City").agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        (F.regr_slope(F.col("m"), F.col("year").cast("double")) * 100).alias("slope_c_per_century"),
    )
    return trend.where(F.col("years") >= min_years)


def city_temperature_anomalies(
    temperatures: DataFrame, base_from: int = 1951, base_to: int = 1980, min_base: int = 5,
    threshold: float = 3.0, country: str = HOME_COUNTRY,
) -> DataFrame:
    """Readings at least ``threshold`` sample deviations from the city's calendar-month normal."""
    readings = home_numeric_readings(temperatures, country).withColumn("month", F.month("day"))
    base = (
        readings.where(F.year("day").between(base_from, base_to))
        .groupBy(F.col("City").alias("b_city"), F.col("month").alias("b_month"))
        .agg(
            F.count(F.lit(1)).alias("b_n"),
            F.avg("reading").alias("baseline_mean"),
            F.stddev_samp("reading").alias("baseline_sd"),
        )
        .where((F.col("b_n") >= min_base) & (F.col("baseline_sd") > 0))
    )
    joined = readings.join(
        base, (readings["City"] == base["b_city"]) & (readings["month"] == base["b_month"])
    )
    z = (F.col("reading") - F.col("baseline_mean")) / F.col("baseline_sd")
    return joined.select(
        "City", F.col("day").alias("dt"), "reading", "baseline_mean", "baseline_sd", z.alias("z")
    ).where(F.abs(F.col("z")) >= threshold)


def temperature_reading_issues(temperatures: DataFrame) -> DataFrame:
    """Every temperature row with ``reason``: ``bad_date``, ``bad_temperature`` or NULL when valid.

    A NULL temperature is missing, not bad.
    """
    bad_date = iso_date("dt").isNull()
    bad_temp = F.col("AverageTemperature").isNotNull() & as_number("AverageTemperature").isNull()
    reason = F.when(bad_date, "bad_date").when(bad_temp, "bad_temperature")
    return temperatures.withColumn("reason", reason)
