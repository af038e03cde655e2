"""City jobs: arrivals against demographics and temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portwatch.operators import cities as C
from portwatch.operators import tables
from portwatch.operators.spellings import spelling_candidates
from portwatch.plans.common import city_demographics, dimension, fact_rows
from portwatch.plans.profile import city_profile_rows
from portwatch.sources.inputs import read_input
from portwatch.specs import HOME_COUNTRY


def _per_capita(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    return C.arrivals_per_capita_by_city(city_profile_rows(spark, root, fact), city_demographics(spark, root))


def arrivals_per_capita_by_city(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Flagship arrivals per thousand residents of each demographic city."""
    return _per_capita(spark, root, fact=fact)


def temperature_vs_arrivals(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Whether temperature goes with arrivals: correlation over city and state groups."""
    return C.temperature_vs_arrivals(city_profile_rows(spark, root, fact))


def foreign_born_share_vs_arrivals(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Correlation of each city's foreign-born share with its arrivals."""
    return C.foreign_born_share_vs_arrivals(_per_capita(spark, root, fact=fact), city_demographics(spark, root))


def arrival_temperature_regression(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Least-squares fit of arrivals per city on temperature and log population."""
    city_temp = tables.city_temperature(read_input(spark, root, "temperatures"))
    return C.arrival_temperature_regression(_per_capita(spark, root, fact=fact), city_temp)


def arrivals_by_temperature_band(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Flagship arrivals per 10-degree Fahrenheit band of the destination city."""
    return C.arrivals_by_temperature_band(city_profile_rows(spark, root, fact))


def state_population_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Total and foreign-born population per state."""
    return C.state_population_rollup(city_demographics(spark, root))


def demographics_race_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per city with each race group's count as a column."""
    return C.demographics_race_pivot(read_input(spark, root, "demographics"))


def unmatched_port_cities(spark: SparkSession, root: str) -> DataFrame:
    """Which port cities have demographics or temperatures under the same name."""
    return C.unmatched_port_cities(
        dimension(spark, root, "dim_city"),
        read_input(spark, root, "demographics"),
        read_input(spark, root, "temperatures"),
    )


def city_spelling_candidates(spark: SparkSession, root: str, letters_per_edit: int = 3) -> DataFrame:
    """City names that ports, demographics and home temperatures seem to spell differently, which joins by name lose."""
    home = read_input(spark, root, "temperatures").where(F.col("Country") == HOME_COUNTRY)
    return spelling_candidates({
        "ports": C.real_ports(dimension(spark, root, "dim_city")).select("city_name"),
        "demographics": read_input(spark, root, "demographics").select("City"),
        "temperatures": home.select("City"),
    }, letters_per_edit)


def port_state_mismatch_report(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Per port, arrivals whose address state differs from the port's state."""
    return C.port_state_mismatch_report(
        fact_rows(spark, root, fact, ["i94_city_cd", "i94_state_cd"]), read_input(spark, root, "port_codes")
    )
