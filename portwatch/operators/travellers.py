"""Groups of arrivals: parties that travel together, and groups large enough to publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FLIGHT = ["airline", "fl_num", "arr_date"]

# Admission numbers are taken in cells so wide, so that a flight with a great many is split.
CELL = 1_000_000


def travel_parties(fact: DataFrame, max_gap: float = 10) -> DataFrame:
    """Runs of neighbouring admission numbers on one flight, each number at most ``max_gap`` after the one before.

    Parties are found within cells of numbers first.  Only the first and last
    one of a cell can go on in another cell; these few are then joined.
    Records without a flight, a day or a number are left out.
    """
    numbers = fact.select(*FLIGHT, "adm_num").where(" and ".join(f"{c} is not null" for c in [*FLIGHT, "adm_num"])).distinct()
    cell = [*FLIGHT, "cell"]
    within = Window.partitionBy(*cell).orderBy("adm_num")
    begins = F.coalesce(F.col("adm_num") - F.lag("adm_num").over(within) > max_gap, F.lit(True)).cast("int")
    ends_cell = F.lead("adm_num").over(within).isNull()
    # One sort of a cell's numbers tells where parties begin and which one is its last.
    parts = numbers.withColumn("cell", F.floor(F.col("adm_num") / CELL)).withColumns({"begins": begins, "ends_cell": ends_cell}).withColumn(
        "party", F.sum("begins").over(within)).groupBy(*cell, "party").agg(
        F.min("adm_num").alias("first_adm_num"), F.max("adm_num").alias("last_adm_num"), F.count("adm_num").alias("travellers"),
        ((F.col("party") == 1) | F.max("ends_cell")).alias("edge"))
    columns = [*FLIGHT, "first_adm_num", "last_adm_num", "travellers"]

    across = Window.partitionBy(*FLIGHT).orderBy("first_adm_num")
    begins = F.coalesce(F.col("first_adm_num") - F.lag("last_adm_num").over(across) > max_gap, F.lit(True)).cast("int")
    joined = parts.where("edge").withColumn("begins", begins).withColumn("party", F.sum("begins").over(across)).groupBy(*FLIGHT, "party").agg(
        F.min("first_adm_num").alias("first_adm_num"), F.max("last_adm_num").alias("last_adm_num"), F.sum("travellers").alias("travellers"))
    return joined.select(columns).union(parts.where(~F.col("edge")).select(columns))


# Traits that are published, the ones hidden first coming last.
TRAITS = ["i94_year", "i94_month", "i94_visa_cd", "i94_cit", "i94_city_cd", "gender", "age_band"]
# How many of them each level shows.
SHOWN = {1: 7, 2: 5, 3: 4, 4: 3}


def deidentified(records: DataFrame, k: int = 10) -> DataFrame:
    """Counts of records by traits, none of which fewer than ``k`` records share.

    A record is published once, at the first level at which ``k`` records not
    published before agree in all shown traits; traits hidden there are NULL.
    Records that no level takes are withheld.  ``records`` has one row per
    record; they are counted by all traits first, so later steps see one row
    per combination.
    """
    age = F.col("i94_resp_age")
    band = F.when((age >= 0) & (age < 100), (F.floor(age / 10) * 10).cast("int"))
    groups = records.withColumn("age_band", band).groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n")).withColumn("level", F.lit(None).cast("int"))
    for level, shown in SHOWN.items():
        open_records = F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(Window.partitionBy(*TRAITS[:shown]))
        groups = groups.withColumn("level", F.coalesce("level", F.when(open_records >= k, level)))
    shows = F.create_map(*(F.lit(x) for item in SHOWN.items() for x in item))[F.col("level")]
    return groups.where("level is not null").select(
        "level", *(F.when(shows > i, F.col(c)).alias(c) for i, c in enumerate(TRAITS)), "n"
    ).groupBy("level", *TRAITS).agg(F.sum("n").alias("arrivals"))
