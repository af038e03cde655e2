"""City-level views joining arrivals, demographics and temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portwatch.functions import as_number, as_whole_number, starts_with_any
from portwatch.operators.stats import correlation, least_squares_2
from portwatch.specs import HOME_COUNTRY


def arrivals_per_capita_by_city(profile: DataFrame, dim_city_demographics: DataFrame) -> DataFrame:
    """Flagship arrivals per thousand residents of each demographic city.

    One row per distinct (city, state, total population) whose population
    is a whole number above 0; flagship rows are counted per the same
    triple, and a city with none counts 0.
    """
    pops = (
        dim_city_demographics.select("city", "state_cd", "total_pop").distinct()
        .withColumn("pop", as_whole_number("total_pop"))
        .where(F.col("pop") > 0)
    )
    counts = (
        profile.where(F.col("total_pop").isNotNull())
        .groupBy(
            F.col("city_name").alias("c_city"),
            F.col("i94_state_cd").alias("c_state"),
            F.col("total_pop").alias("c_pop"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = pops.join(
        counts,
        (pops["city"] == counts["c_city"]) & (pops["state_cd"] == counts["c_state"]) & (pops["total_pop"] == counts["c_pop"]),
        "left",
    )
    arrivals = F.coalesce(F.col("n"), F.lit(0))
    return joined.select(
        "city",
        "state_cd",
        F.col("pop").alias("total_pop"),
        arrivals.alias("arrivals"),
        (arrivals * 1000 / F.col("pop")).alias("per_1000"),
    )


def temperature_vs_arrivals(profile: DataFrame) -> DataFrame:
    """Correlation of flagship rows per (city, state) with the city's temperature."""
    groups = (
        profile.where(F.col("avg_temperature").isNotNull())
        .groupBy("city_name", "i94_state_cd")
        .agg(F.count(F.lit(1)).cast("double").alias("n"), F.max("avg_temperature").alias("t"))
    )
    return correlation(groups, "n", "t", "cities")


def foreign_born_share_vs_arrivals(per_capita: DataFrame, dim_city_demographics: DataFrame) -> DataFrame:
    """Correlation of each city's foreign-born share with its arrivals."""
    demo = dim_city_demographics.select(
        F.col("city").alias("d_city"),
        F.col("state_cd").alias("d_state"),
        F.col("total_pop").alias("d_pop"),
        as_number("foreign_born_pop").alias("fb"),
    ).where(F.col("fb").isNotNull())
    pc = per_capita
    joined = pc.join(
        demo,
        (pc["city"] == demo["d_city"]) & (pc["state_cd"] == demo["d_state"])
        & (pc["total_pop"] == as_whole_number(demo["d_pop"])),
    )
    pairs = joined.select(
        "city", "state_cd", "total_pop", (F.col("fb") / F.col("total_pop")).alias("share"),
        F.col("arrivals").cast("double").alias("arrivals"),
    ).dropDuplicates(["city", "state_cd", "total_pop", "share"])
    return correlation(pairs, "share", "arrivals", "cities")


def arrival_temperature_regression(per_capita: DataFrame, city_temp: DataFrame) -> DataFrame:
    """Least-squares fit of arrivals on temperature and log population, per city."""
    rows = per_capita.join(city_temp, per_capita["city"] == city_temp["t_city"]).where(
        F.col("avg_temperature").isNotNull()
    )
    return least_squares_2(rows, "arrivals", F.col("avg_temperature"), F.ln(F.col("total_pop")))


def arrivals_by_temperature_band(profile: DataFrame) -> DataFrame:
    """Flagship rows per 10-degree band of destination temperature, and cities per band."""
    rows = profile.where(F.col("avg_temperature").isNotNull())
    band = (F.floor(F.col("avg_temperature") / 10) * 10).cast("int").alias("band_f")
    return rows.groupBy(band).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_distinct(F.struct("city_name", "i94_state_cd")).alias("cities"),
    )


def state_population_rollup(dim_city_demographics: DataFrame) -> DataFrame:
    """Total and foreign-born population per state over its distinct cities."""
    triples = dim_city_demographics.select("state_cd", "city", "total_pop", "foreign_born_pop").distinct()
    g = triples.groupBy("state_cd").agg(
        F.count_distinct("city").alias("cities"),
        F.sum(as_whole_number("total_pop")).alias("total_pop"),
        F.sum(as_whole_number("foreign_born_pop")).alias("foreign_born"),
    )
    share = F.when(F.col("total_pop") != 0, F.col("foreign_born") / F.col("total_pop"))
    return g.withColumn("foreign_born_share", share.cast("double"))


# Race groups of the demographics and the column each gets in the pivot.
RACE_COLUMNS = (
    ("White", "white"),
    ("Hispanic or Latino", "hispanic_or_latino"),
    ("Black or African-American", "black"),
    ("Asian", "asian"),
    ("American Indian and Alaska Native", "native"),
)


def demographics_race_pivot(demographics: DataFrame) -> DataFrame:
    """One row per city and state with each race group's count as a column."""
    rows = demographics.dropDuplicates()
    return rows.groupBy(F.col("City").alias("city"), F.col("StateCode").alias("state_cd")).agg(
        *[F.sum(F.when(F.col("Race") == race, as_whole_number("RaceCount"))).alias(name)
          for race, name in RACE_COLUMNS]
    )


# Label prefixes of placeholder ports, which name no real city.
PORT_PLACEHOLDERS = ("No PORT Code", "Collapsed")


def real_ports(dim_city: DataFrame) -> DataFrame:
    """The port dimension without placeholder names."""
    return dim_city.where(~starts_with_any("city_name", PORT_PLACEHOLDERS))


def unmatched_port_cities(
    dim_city: DataFrame, demographics: DataFrame, temperatures: DataFrame, country: str = HOME_COUNTRY
) -> DataFrame:
    """Whether each real port city has demographics or home temperatures under its exact name.

    Both sides are first reduced to the port names by a semi-join, so only
    matching names are aggregated.
    """
    ports = real_ports(dim_city)
    names = ports.select(F.col("city_name").alias("name"))
    demo_hits = demographics.join(names, demographics["City"] == names["name"], "left_semi").select(
        F.col("City").alias("d_name")
    ).distinct()
    home = temperatures.where(F.col("Country") == country)
    temp_hits = home.join(names, home["City"] == names["name"], "left_semi").select(
        F.col("City").alias("t_name")
    ).distinct()
    out = ports.join(demo_hits, ports["city_name"] == demo_hits["d_name"], "left").join(
        temp_hits, ports["city_name"] == temp_hits["t_name"], "left"
    )
    return out.select(
        "city_cd",
        "city_name",
        F.col("d_name").isNotNull().alias("has_demographics"),
        F.col("t_name").isNotNull().alias("has_temperature"),
    )


def port_state_mismatch_report(fact: DataFrame, port_codes: DataFrame) -> DataFrame:
    """Per port with one known state: arrivals whose address state differs, or is missing."""
    trimmed = F.trim(F.col("state_cd"))
    port_state = (
        port_codes.groupBy("city_cd")
        .agg(F.count_distinct(trimmed).alias("k"), F.min(trimmed).alias("port_state"))
        .where(F.col("k") == 1)
        .select(F.col("city_cd").alias("p_cd"), "port_state")
    )
    counts = fact.groupBy("i94_city_cd", "i94_state_cd").agg(F.count(F.lit(1)).alias("n"))
    joined = counts.join(port_state, counts["i94_city_cd"] == port_state["p_cd"])
    state = F.col("i94_state_cd")
    return joined.groupBy("i94_city_cd", "port_state").agg(
        F.sum("n").alias("arrivals"),
        F.coalesce(F.sum(F.when(state.isNotNull() & (state != F.col("port_state")), F.col("n"))), F.lit(0))
        .cast("bigint").alias("mismatched"),
        F.coalesce(F.sum(F.when(state.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("no_state"),
    )
