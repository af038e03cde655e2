"""The flagship city-profile query and the city temperature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portwatch.operators import joins, tables
from portwatch.plans.common import city_demographics, dimension, fact_rows
from portwatch.sources.inputs import read_input


def city_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Mean 2013 temperature in Fahrenheit of each home-country city name."""
    return tables.city_temperature(read_input(spark, root, "temperatures"))


def latest_year_city_temperature(spark: SparkSession, root: str) -> DataFrame:
    """City temperatures in Fahrenheit for the latest year with home-country readings."""
    return tables.latest_year_city_temperature(read_input(spark, root, "temperatures"))


def city_profile_rows(spark: SparkSession, root: str, fact: DataFrame | None = None) -> DataFrame:
    """The flagship rows; ``fact`` defaults to the fact built from ``root``'s arrivals."""
    return joins.arrivals_with_city_profile(
        fact_rows(spark, root) if fact is None else fact,
        dimension(spark, root, "dim_city"),
        city_demographics(spark, root),
    )


def arrivals_with_city_profile(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Each arrival at a known port, with its city's demographics and 2013 temperature.

    The demographics match on the port's city name and the record's own
    state of address, both exact.
    """
    return city_profile_rows(spark, root, fact)
