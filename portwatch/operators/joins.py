"""Joins of the warehouse: the flagship city profile and label decoding.

No side is marked for broadcast: Spark broadcasts what its own size estimates
and the sizes measured while the job runs show to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def arrivals_with_city_profile(
    fact: DataFrame, dim_city: DataFrame, dim_city_demographics: DataFrame
) -> DataFrame:
    """Each fact row at a known port with its city's demographics and temperature.

    Inner join to ``dim_city`` on the port code (unknown and NULL ports are
    dropped; a code with several names gives a row per name), then left join
    to the demographics on the port's city name and the record's own state,
    both exact.  Fifteen columns, no filter, distinct or order.
    """
    at_port = fact.join(dim_city, fact["i94_city_cd"] == dim_city["city_cd"], "inner")
    profiled = at_port.join(
        dim_city_demographics,
        (at_port["city_name"] == dim_city_demographics["city"])
        & (at_port["i94_state_cd"] == dim_city_demographics["state_cd"]),
        "left",
    )
    return profiled.select(
        fact["cic_id"],
        fact["i94_year"],
        fact["i94_month"],
        fact["i94_city_cd"],
        dim_city["city_name"],
        fact["i94_state_cd"],
        fact["arr_date"],
        fact["dep_date"],
        fact["ins_num"],
        dim_city_demographics["male_pop"],
        dim_city_demographics["female_pop"],
        dim_city_demographics["total_pop"],
        dim_city_demographics["avg_temperature"],
        dim_city_demographics["median_age"],
        dim_city_demographics["avg_hh_size"],
    )


def decode_labels(
    fact: DataFrame,
    dim_country: DataFrame,
    dim_city: DataFrame,
    dim_state: DataFrame,
    dim_visa: DataFrame,
) -> DataFrame:
    """Every fact row with the labels of its five codes.

    Country and visa codes compare as numbers (the code list holds text such
    as ``'101'`` and the fact ``101.0``); port and state codes compare as
    exact text.  No match gives NULL; several matches give a row each.
    """
    cit = dim_country.select(
        F.col("country_cd").try_cast("double").alias("cit_cd"),
        F.col("country_name").alias("citizenship_country"),
    )
    res = dim_country.select(
        F.col("country_cd").try_cast("double").alias("res_cd"),
        F.col("country_name").alias("residence_country"),
    )
    port = dim_city.select(F.col("city_cd").alias("port_cd"), F.col("city_name").alias("port_name"))
    state = dim_state.select(F.col("state_cd").alias("st_cd"), F.col("state_name"))
    visa = dim_visa.select(F.col("visa_cd").try_cast("double").alias("v_cd"), F.col("visa_desc"))
    out = (
        fact.join(cit, fact["i94_cit"].try_cast("double") == cit["cit_cd"], "left")
        .join(res, fact["i94_res"].try_cast("double") == res["res_cd"], "left")
        .join(port, fact["i94_city_cd"] == port["port_cd"], "left")
        .join(state, fact["i94_state_cd"] == state["st_cd"], "left")
        .join(visa, fact["i94_visa_cd"].try_cast("double") == visa["v_cd"], "left")
    )
    return out.select(
        *[fact[c] for c in fact.columns],
        "citizenship_country",
        "residence_country",
        "port_name",
        "state_name",
        "visa_desc",
    )
