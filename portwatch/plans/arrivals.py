"""Arrival analytics jobs: counts, shares, rankings, windows and cubes over the fact.

Each job builds the fact from the arrivals under ``root``, unless it is given
``fact=``: pass the written fact table (:func:`portwatch.sources.register_views`)
to skip the deduplication shuffle on a built warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portwatch.operators import analytics as A
from portwatch.operators import joins
from portwatch.operators.tables import fact_projection
from portwatch.operators.travellers import travel_parties as parties
from portwatch.plans.common import dimension, fact_rows
from portwatch.sources.inputs import read_input


def arrivals_by_month(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows per file month, busiest first: which month is most popular."""
    return A.arrivals_by_month(fact_rows(spark, root, fact, ["i94_month"]))


def arrivals_by_port_month(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows per port and month, with the port's name."""
    return A.arrivals_by_port_month(
        fact_rows(spark, root, fact, ["i94_city_cd", "i94_month"]), dimension(spark, root, "dim_city")
    )


def arrivals_by_citizenship_country(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows per country of citizenship, with its name and share."""
    return A.arrivals_by_country(
        fact_rows(spark, root, fact, ["i94_cit"]), read_input(spark, root, "country_codes"), "i94_cit"
    )


def arrivals_by_residence_country(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows per country of residence, with its name and share."""
    return A.arrivals_by_country(
        fact_rows(spark, root, fact, ["i94_res"]), read_input(spark, root, "country_codes"), "i94_res"
    )


def arrivals_by_visa_category(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows per visa category, with its description and share."""
    return A.arrivals_by_visa_category(
        fact_rows(spark, root, fact, ["i94_visa_cd"]), read_input(spark, root, "visa_codes")
    )


def arrivals_by_visa_class(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw arrival rows per visa category and visa class."""
    return A.arrivals_by_visa_class(read_input(spark, root, "arrivals"))


def arrivals_by_destination_state(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows per state of address, with the state's name."""
    return A.arrivals_by_destination_state(
        fact_rows(spark, root, fact, ["i94_state_cd"]), read_input(spark, root, "state_codes")
    )


def arrivals_by_travel_mode(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw arrival rows per mode of travel."""
    return A.arrivals_by_travel_mode(read_input(spark, root, "arrivals"))


def arrivals_by_gender_age_band(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows per gender and ten-year age band."""
    return A.arrivals_by_gender_age_band(fact_rows(spark, root, fact, ["gender", "i94_resp_age"]))


def stay_length_distribution(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows per visa category and length-of-stay bucket."""
    return A.stay_length_distribution(fact_rows(spark, root, fact, ["i94_visa_cd", "arr_date", "dep_date"]))


def stay_length_by_citizenship(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Mean, median and longest stay per country of citizenship."""
    return A.stay_length_by_citizenship(fact_rows(spark, root, fact, ["i94_cit", "arr_date", "dep_date"]))


def overstay_candidates(spark: SparkSession, root: str, as_of: str = "2017-01-01", *, fact: DataFrame | None = None) -> DataFrame:
    """Arrivals who left after their admitted-until date or had not left by ``as_of``."""
    return A.overstay_candidates(fact_rows(spark, root, fact, ["cic_id", "adm_num", "us_adm_date", "dep_date"]), as_of)


def overstay_rate_by_citizenship(
    spark: SparkSession, root: str, as_of: str = "2017-01-01", *, fact: DataFrame | None = None
) -> DataFrame:
    """Share of the arrivals of each citizenship that overstayed their admitted-until date."""
    return A.overstay_rate_by_citizenship(fact_rows(spark, root, fact, ["i94_cit", "us_adm_date", "dep_date"]), read_input(spark, root, "country_codes"), as_of)


def airline_monthly_ranking(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Carriers ranked by arrivals within each month."""
    return A.airline_monthly_ranking(fact_rows(spark, root, fact, ["i94_month", "airline"]))


def top_ports_per_month(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """The three busiest ports of each month, ties included."""
    return A.top_ports_per_month(fact_rows(spark, root, fact, ["i94_month", "i94_city_cd"]), 3)


def top_origin_countries_per_port(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """The five leading citizenship countries at each port, ties included."""
    return A.top_origin_countries_per_port(fact_rows(spark, root, fact, ["i94_city_cd", "i94_cit"]), 5)


def daily_arrivals_rolling_week(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Arrivals per calendar day with a trailing seven-day total and mean."""
    return A.daily_arrivals_rolling_week(fact_rows(spark, root, fact, ["arr_date"]))


def port_month_over_month_change(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Change of each port's arrivals from the previous month."""
    return A.port_month_over_month_change(fact_rows(spark, root, fact, ["i94_city_cd", "i94_year", "i94_month"]))


def cumulative_arrivals_by_state(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Running total of arrivals through the year per state of address."""
    return A.cumulative_arrivals_by_state(fact_rows(spark, root, fact, ["i94_state_cd", "i94_year", "i94_month"]))


def port_share_within_state(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Each port's share of the arrivals bound for a state."""
    return A.port_share_within_state(fact_rows(spark, root, fact, ["i94_state_cd", "i94_city_cd"]))


def busiest_flights(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """The twenty flights with the most recorded arrivals on one day."""
    return A.busiest_flights(fact_rows(spark, root, fact, ["airline", "fl_num", "arr_date"]), 20)


def arrivals_day_of_week(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Arrivals per day of the week."""
    return A.arrivals_day_of_week(fact_rows(spark, root, fact, ["arr_date"]))


def arrivals_rollup_state_port(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Arrivals per port within state, per state and in total."""
    return A.arrivals_rollup_state_port(fact_rows(spark, root, fact, ["i94_state_cd", "i94_city_cd"]))


def arrivals_cube_visa_gender(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Arrivals for every combination of visa category and gender, with subtotals."""
    return A.arrivals_cube_visa_gender(fact_rows(spark, root, fact, ["i94_visa_cd", "gender"]))


def visa_mix_by_state_pivot(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Visa category mix per state, one column per category."""
    return A.visa_mix_by_state_pivot(fact_rows(spark, root, fact, ["i94_state_cd", "i94_visa_cd"]))


def gender_ratio_by_citizenship(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Female and male arrivals and the female share per citizenship."""
    return A.gender_ratio_by_citizenship(fact_rows(spark, root, fact, ["i94_cit", "gender"]))


def conflicting_record_report(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Record ids carrying more than one distinct version in the fact."""
    return A.conflicting_record_report(fact_rows(spark, root, fact, ["cic_id"]))


def preview_fact_rows(spark: SparkSession, root: str, n: int = 5, *, fact: DataFrame | None = None) -> DataFrame:
    """The first ``n`` fact rows ordered by all columns, NULLs first.

    They have the ``n`` smallest record ids at most, so only the rows of these are made distinct.
    """
    rows = fact if fact is not None else fact_projection(read_input(spark, root, "arrivals"))
    first = A.preview_rows(rows.select("cic_id").distinct(), n)
    return A.preview_rows(rows.join(first, rows["cic_id"].eqNullSafe(first["cic_id"]), "left_semi").dropDuplicates(), n)


def decode_arrival_labels(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Every fact row with its country, port, state and visa labels."""
    return joins.decode_labels(
        fact_rows(spark, root, fact),
        dimension(spark, root, "dim_country"),
        dimension(spark, root, "dim_city"),
        dimension(spark, root, "dim_state"),
        dimension(spark, root, "dim_visa"),
    )


def approx_distinct_admissions_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct admission numbers per port, over all arrival rows."""
    return A.approx_distinct_by(read_input(spark, root, "arrivals"), "i94port", "admnum").withColumnRenamed(
        "approx", "approx_admissions"
    )


def approx_age_quantiles_by_visa(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Approximate median and 90th-percentile age per visa category."""
    return A.approx_age_quantiles_by_visa(fact_rows(spark, root, fact, ["i94_visa_cd", "i94_resp_age"]))


def approx_top_airlines(spark: SparkSession, root: str) -> DataFrame:
    """Carriers with at least one percent of arrival rows, with their row counts."""
    return A.frequent_values(read_input(spark, root, "arrivals"), "airline", 0.01).withColumnRenamed(
        "n", "approx_rows"
    )


def stratified_arrival_sample(spark: SparkSession, root: str, fraction: float = 0.01, *, fact: DataFrame | None = None) -> DataFrame:
    """A reproducible sample of about one percent of the fact rows of every month."""
    return A.stratified_sample(fact_rows(spark, root, fact), fraction)


def arrivals_by_visa_post(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows and share per visa-issuing post: where arriving travellers got their visas."""
    return A.arrivals_by_visa_post(fact_rows(spark, root, fact, ["visa_post"]))


def port_weekday_profile(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Arrivals per port and day of week with their share of the port's week, for staffing ports."""
    return A.port_weekday_profile(fact_rows(spark, root, fact, ["i94_city_cd", "arr_date"]))


def port_stay_by_visa_category(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """How long travellers entering through each port stay, per visa category."""
    return A.port_stay_by_visa_category(fact_rows(spark, root, fact, ["i94_city_cd", "i94_visa_cd", "arr_date", "dep_date"]))


def carrier_route_share(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Which carriers bring travellers of each citizenship to each port, as shares of the route."""
    return A.carrier_route_share(fact_rows(spark, root, fact, ["i94_city_cd", "i94_cit", "airline"]))


def travel_parties(spark: SparkSession, root: str, *, fact: DataFrame | None = None) -> DataFrame:
    """Arrivals on one flight with neighbouring admission numbers as parties, to count families and groups."""
    return parties(fact_rows(spark, root, fact, ["airline", "fl_num", "arr_date", "adm_num"]))
