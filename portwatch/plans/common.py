"""Loading inputs and the warehouse tables built from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from portwatch.operators.tables import build_city_demographics, build_dimension, build_fact
from portwatch.sources.inputs import read_input
from portwatch.specs import DIM_CITY, DIM_COUNTRY, DIM_STATE, DIM_VISA, WAREHOUSE


def fact_rows(spark: SparkSession, root: str, fact: DataFrame | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """The fact table: ``fact`` when given (such as the written warehouse table),
    else built from ``root``'s arrivals (distinct rows, decoded dates).

    A job that names the columns it reads in ``keep`` gets every row with these only."""
    return fact if fact is not None else build_fact(read_input(spark, root, "arrivals"), keep)


def dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A code-list dimension (``dim_country``, ``dim_city``, ``dim_state`` or ``dim_visa``)."""
    spec = WAREHOUSE[name]
    return build_dimension(spec, read_input(spark, root, spec.source))


def city_demographics(spark: SparkSession, root: str) -> DataFrame:
    return build_city_demographics(
        read_input(spark, root, "demographics"), read_input(spark, root, "temperatures")
    )


def warehouse_table(inputs: Mapping[str, DataFrame], name: str) -> DataFrame:
    """One warehouse table as a lazy plan over the given input tables."""
    if name == "dim_city_demographics":
        return build_city_demographics(inputs["demographics"], inputs["temperatures"])
    if name == "fact_immigration_i94":
        return build_fact(inputs["arrivals"])
    return build_dimension(WAREHOUSE[name], inputs[WAREHOUSE[name].source])


def warehouse_tables(inputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The six warehouse tables as lazy plans, in build order."""
    names = (DIM_COUNTRY.name, DIM_CITY.name, DIM_STATE.name, DIM_VISA.name,
             "dim_city_demographics", "fact_immigration_i94")
    return {name: warehouse_table(inputs, name) for name in names}
