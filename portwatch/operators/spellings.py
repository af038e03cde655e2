"""Names that different sources seem to spell differently."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Lower case without accents, anything but letters and digits one space."""
    def plain(name: str) -> str:
        letters = (c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
        return re.sub(r"[\W_]+", " ", "".join(letters)).strip()

    return names.map(plain, na_action="ignore")


def similar_names(names: DataFrame, letters_per_edit: int = 3) -> DataFrame:
    """Pairs ``name_a``, ``name_b`` of the texts in ``name`` that are few edits apart, both ways round and with themselves.

    ``edits`` times ``letters_per_edit`` is at most the length of the longer
    one.  An edit changes at most two of a name's letter pairs, so names that
    close share one of their rarest letter pairs; only such names are compared.
    """
    if letters_per_edit < 2:
        raise ValueError("letters_per_edit must be at least 2")
    name = F.concat(F.lit("\u0002"), "name", F.lit("\u0003"))
    names = names.select("name").where("name != ''").distinct()
    pairs = names.select("name", F.posexplode(F.transform(F.sequence(F.lit(1), F.length("name") + 1), lambda i: F.substring(name, i, F.lit(2)))))
    # A letter pair that a name has twice counts as two different ones.
    again = F.row_number().over(Window.partitionBy("name", "col").orderBy("pos"))
    pairs = pairs.select("name", F.struct("col", again.alias("again")).alias("pair"))
    rarity = pairs.groupBy("pair").agg(F.count("name").alias("names"))
    place = F.row_number().over(Window.partitionBy("name").orderBy("names", "pair"))
    rarest = pairs.join(rarity, "pair").withColumn("place", place).where(
        F.col("place") <= 2 * F.floor(F.length("name") / letters_per_edit) + 2).select("name", "pair")

    size_a, size_b = F.length("name_a"), F.length("name_b")
    possible = rarest.withColumnRenamed("name", "name_a").join(rarest.withColumnRenamed("name", "name_b"), "pair").where(
        F.abs(size_a - size_b) * letters_per_edit <= F.greatest(size_a, size_b)).select("name_a", "name_b").distinct()
    return possible.withColumn("edits", F.levenshtein("name_a", "name_b")).where(
        F.col("edits") * letters_per_edit <= F.greatest(size_a, size_b))


def spelling_candidates(sources: dict[str, DataFrame], letters_per_edit: int = 3) -> DataFrame:
    """Pairs of different names from two sources that are alike once case, accents and punctuation are gone.

    Each source has one column of names.  ``source_a`` comes before
    ``source_b`` in the order given.
    """
    listed = None
    for place, (source, names) in enumerate(sources.items()):
        rows = names.toDF("text").dropna().distinct().select(F.lit(place).alias("place"), F.lit(source).alias("source"), "text")
        listed = rows if listed is None else listed.union(rows)
    listed = listed.withColumn("name", plain_name("text"))
    alike = similar_names(listed, letters_per_edit)
    a, b = (listed.select(*(F.col(c).alias(f"{c}_{side}") for c in listed.columns)) for side in "ab")
    return a.join(alike, "name_a").join(b, "name_b").where("place_a < place_b and text_a != text_b").select(
        "source_a", F.col("text_a").alias("name_a"), "source_b", F.col("text_b").alias("name_b"), "edits")
