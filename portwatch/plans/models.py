"""Model jobs: visa-category classifier, per-port forecast and city clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portwatch.operators import cities as C
from portwatch.operators import models as M
from portwatch.plans.common import city_demographics, fact_rows
from portwatch.plans.profile import city_profile_rows


def visa_category_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of a visa-category classifier trained on the fact."""
    return M.visa_category_classifier(fact_rows(spark, root, keep=["cic_id", "i94_visa_cd", "i94_resp_age", "gender", "i94_cit", "i94_city_cd", "i94_month", "arr_date", "dep_date"]))


def monthly_arrivals_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next month's arrivals per port from its monthly trend."""
    return M.monthly_arrivals_forecast(fact_rows(spark, root, keep=["i94_city_cd", "i94_year", "i94_month"]))


def city_profile_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Destination cities grouped by demographics, temperature and arrivals."""
    demo = city_demographics(spark, root)
    per_capita = C.arrivals_per_capita_by_city(city_profile_rows(spark, root), demo)
    return M.city_profile_clusters(M.city_features(per_capita, demo), k)
