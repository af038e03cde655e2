"""Temperature jobs over the monthly city readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portwatch.operators import climate as K
from portwatch.operators import stations, tables
from portwatch.sources.inputs import read_input
from portwatch.sources.sinks import read_checked, write_checked
from portwatch.sources.storage import new_work_dir


def _temps(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "temperatures")


def city_yearly_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean temperature of every city in every country."""
    return K.city_yearly_temperature(_temps(spark, root))


def country_yearly_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean of the city means per country."""
    return K.country_yearly_temperature(K.city_yearly_temperature(_temps(spark, root)))


def temperature_coverage_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """How complete the temperature record is per country and decade."""
    return K.temperature_coverage_by_decade(_temps(spark, root))


def warmest_cities_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten warmest home-country city names of the warehouse year."""
    return K.warmest_cities(tables.city_temperature(_temps(spark, root)), 10)


def city_warming_trend(spark: SparkSession, root: str) -> DataFrame:
    """Warming trend per home city over 1900-2013, degrees per century."""
    return K.city_warming_trend(_temps(spark, root))


def city_temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Monthly readings three or more deviations from the 1951-1980 normal."""
    return K.city_temperature_anomalies(_temps(spark, root))


def quarantine_bad_temperature_readings(
    spark: SparkSession, root: str, out_root: str | None = None
) -> DataFrame:
    """Set aside the temperature rows with an unreadable date or temperature, and return them.

    All rows are checked once and written to ``temperatures_checked``,
    partitioned by ``valid``: the rest, unchanged, and these with their reason.
    """
    out = out_root or new_work_dir(spark, "temperature_quarantine")
    marked = K.temperature_reading_issues(_temps(spark, root))
    path = f"{out}/temperatures_checked.parquet"
    write_checked(marked, path)
    return read_checked(spark, path, marked.schema, valid=False).select("dt", "City", "Country", "AverageTemperature", "reason")


def temperature_series_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Months at which a city's temperature record jumps, which could pass for warming or cooling."""
    return stations.series_breaks(_temps(spark, root))


def temperature_neighbour_check(spark: SparkSession, root: str) -> DataFrame:
    """How each city's temperatures differ from those of cities within 500 km, to find series that are wrong."""
    return stations.neighbour_check(_temps(spark, root))
