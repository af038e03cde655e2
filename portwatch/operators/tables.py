"""Builders of the six warehouse tables.

Each builder is a pure function from input DataFrames to a DataFrame.  Every
output is made distinct over all of its columns after projection, with NULL
equal to NULL; the distinct runs as a partial aggregation on each input
split before the shuffle, so repeated rows, however many, are folded
before they cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portwatch.functions import as_number, celsius_to_fahrenheit, iso_date, row_digest, sas_date
from portwatch.specs import (
    DEMOGRAPHIC_COLUMNS,
    FACT_COLUMNS,
    FACT_DATE_COLUMNS,
    HOME_COUNTRY,
    TEMPERATURE_YEAR,
    TableSpec,
)


def build_dimension(spec: TableSpec, codes: DataFrame) -> DataFrame:
    """A code-list dimension: its columns, exactly as given, without repeated rows."""
    return codes.select(
        *[F.col(src).cast("string").alias(out) for out, src in spec.columns]
    ).dropDuplicates()


def fact_projection(arrivals: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Arrival rows under fact column names, with both day counts decoded to text.

    A numeric day count of 0 means "no date"; in a text column ``'0'`` is a
    real day count, so the zero rule follows the column's type.  Columns
    named in ``extra`` are carried along after the fact columns.
    """
    out = []
    for name, src in FACT_COLUMNS:
        if name in FACT_DATE_COLUMNS:
            numeric = not isinstance(arrivals.schema[src].dataType, T.StringType)
            out.append(sas_date(src, zero_is_null=numeric).alias(name))
        else:
            out.append(F.col(src).alias(name))
    return arrivals.select(*out, *extra)


def distinct_rows(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns of every distinct row of ``rows``, which may repeat among themselves.

    Rows are told apart by a digest of all their columns, so a task holds and
    sends that and the kept columns only, not whole rows.
    """
    return rows.select(*keep, *row_digest(rows.columns)).dropDuplicates().select(*keep)


def build_fact(arrivals: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """The arrivals fact: 18 renamed columns, decoded dates, distinct rows.

    No row is filtered.  Rows that differ only in dropped columns collapse;
    different rows sharing a record id all stay.  With ``keep``, the same
    rows have these columns only, which takes less memory.
    """
    rows = fact_projection(arrivals)
    return distinct_rows(rows, keep) if keep else rows.dropDuplicates()


def home_readings(temperatures: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Temperature rows of ``country`` (exact text) with a parsed date ``day``."""
    return temperatures.where(F.col("Country") == country).withColumn("day", iso_date("dt"))


def city_temperature(
    temperatures: DataFrame, country: str = HOME_COUNTRY, year: int = TEMPERATURE_YEAR
) -> DataFrame:
    """Mean temperature in Fahrenheit of each city name of ``country`` in ``year``.

    Rows whose ``dt`` is not a ``yyyy-MM-dd`` date of that year are dropped;
    readings that are not numbers count as NULL; repeated rows count each
    time.  Cities sharing a name are averaged together.  A city whose
    readings are all NULL gets a NULL mean.
    """
    prefix = f"{year:04d}-"
    kept = (
        temperatures.where(F.col("Country") == country)
        # A cheap text test that Parquet can use to skip row groups; the
        # parsed year below is what decides.
        .where(F.col("dt").startswith(prefix))
        .where(F.year(iso_date("dt")) == year)
    )
    return kept.groupBy(F.col("City").alias("t_city")).agg(
        celsius_to_fahrenheit(F.avg(as_number("AverageTemperature"))).alias("avg_temperature")
    )


def latest_year_city_temperature(
    temperatures: DataFrame, country: str = HOME_COUNTRY
) -> DataFrame:
    """:func:`city_temperature` for the latest year present in ``country``'s dated rows.

    The latest year is one number, found by a global aggregate and joined to
    the readings as a one-row broadcast table, so the choice stays inside the
    plan and no value passes through the driver.
    """
    readings = home_readings(temperatures, country).where(F.col("day").isNotNull())
    latest = readings.agg(F.max(F.year("day")).alias("year"))
    kept = readings.join(F.broadcast(latest), F.year(readings["day"]) == latest["year"], "inner")
    return kept.groupBy(F.col("City").alias("t_city"), F.col("year")).agg(
        celsius_to_fahrenheit(F.avg(as_number("AverageTemperature"))).alias("avg_temperature")
    )


def build_city_demographics(
    demographics: DataFrame,
    temperatures: DataFrame,
    country: str = HOME_COUNTRY,
    year: int = TEMPERATURE_YEAR,
) -> DataFrame:
    """The city demographics dimension.

    Each demographics row gets the ``year`` temperature (:func:`city_temperature`)
    of the city with exactly its name, or NULL; nine columns are kept and
    repeated rows collapse, so race rows of one city become one row.  The
    temperature side has one row per name, so the join never multiplies rows.

    Only readings of the demographics' city names are averaged: a semi-join,
    for which repeated names need no distinct, comes ahead of the mean.
    """
    names = demographics.select(F.col("City").alias("name"))
    temps = temperatures.join(names, temperatures["City"] == names["name"], "left_semi")
    temp = city_temperature(temps, country, year)
    joined = demographics.join(temp, demographics["City"] == temp["t_city"], "left")
    return joined.select(
        *[F.col(src).cast("string").alias(out) for out, src in DEMOGRAPHIC_COLUMNS],
        F.col("avg_temperature"),
    ).dropDuplicates()
