"""Dropping lines whose template recurs across documents.

Lines are parsed like log messages, by a tree of fixed depth: the first level
is the number of tokens, the next ones are the leading tokens, with all
numbers alike.  The first line that reaches a leaf founds a template; later
lines of the leaf belong to it if enough of the tokens after the leading ones
agree place by place, so fields that vary don't matter.  The other lines of
the leaf are told apart by the tokens that several of their documents have at
the same place, so a leaf holds any number of templates, found in one pass.
Everything is built from SQL functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portwatch.sources.storage import new_work_dir


# Tokens after the leading ones that a template fixes at least; shorter lines must be equal apart from numbers.
_FIXED = 3


def _fits(line: str, other: str, leading: int, alike: float) -> Column:
    """Whether ``other`` has enough of the tokens of ``line`` after the ``leading`` ones at the same place."""
    tokens = F.split(line, " ")
    same = F.filter(F.zip_with(tokens, F.split(other, " "), lambda a, b: F.coalesce(a == b, F.lit(False))), lambda x: x)
    enough = F.greatest(F.lit(_FIXED), alike * (F.size(tokens) - leading))
    return (F.col(line) == F.col(other)) | (F.size(same) - leading >= enough)


def _by_common_tokens(lines: DataFrame, min_docs: int, leading: int, alike: float, path: str) -> DataFrame:
    """``id``, ``line`` and ``template`` of lines with enough tokens that ``min_docs`` documents of the leaf have at the same place."""
    tokens = F.split("masked", " ")
    enough = F.greatest(F.lit(_FIXED), alike * (F.size(tokens) - leading)).alias("enough")
    placed = lines.select("id", "line", "leaf", enough, F.posexplode(tokens).alias("place", "token")).where(F.col("place") >= leading)
    placed = placed.select("id", "line", "enough", F.xxhash64("leaf", "place", "token").alias("token"))
    common = placed.groupBy("token").agg(F.count_distinct("id").alias("documents")).where(F.col("documents") >= min_docs)
    # Written before the join, so that Spark can broadcast it or split a very common token.
    common.select("token").write.parquet(path)
    fixed = placed.join(lines.sparkSession.read.parquet(path), "token").groupBy("id", "line").agg(
        F.sort_array(F.collect_list("token")).alias("fixed"), F.first("enough").alias("enough"))
    return fixed.where(F.size("fixed") >= F.col("enough")).select("id", "line", F.xxhash64("fixed").alias("template"))


def recurring_lines(
    docs: DataFrame, min_docs: int = 3, leading: int = 3, alike: float = 0.5, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``key`` and ``lines`` (numbers from 0) of the lines that repeat another document's template.

    A template recurs if it stands in at least ``min_docs`` documents.  The
    document with the smallest key keeps its lines of the template, so each
    text survives once.  Blank lines belong to no template.  Documents without
    such lines have no row.
    """
    spark = docs.sparkSession
    split = docs.select(F.col(key).alias("id"), F.posexplode(F.split(text, "\n")).alias("line", "raw"))
    lines = split.select("id", "line", F.trim(F.regexp_replace("raw", "[0-9]+", "0")).alias("masked")).where("masked != ''")
    spaces = F.length("masked") - F.length(F.translate("masked", " ", ""))
    lines = lines.withColumn("leaf", F.xxhash64(spaces, F.substring_index("masked", " ", leading)))
    leaves = lines.groupBy("leaf").agg(F.min(F.struct("id", "line")).alias("founder"), F.max("id").alias("last"))
    folder = new_work_dir(spark, "lines")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    shared = written(lines.join(written(leaves.where("founder.id < last").drop("last"), "leaves"), "leaf"), "shared")
    founders = shared.where("id = founder.id and line = founder.line").select("leaf", F.col("masked").alias("first_form"))
    own = F.when(_fits("masked", "first_form", leading, alike), F.xxhash64("first_form"))
    placed = written(shared.join(founders, "leaf").select("id", "line", "leaf", "masked", own.alias("template")), "placed")

    # Lines too short to vary are equal to others or templates of their own.
    others = placed.where(F.col("template").isNull() & (F.size(F.split("masked", " ")) >= leading + _FIXED))
    varied = _by_common_tokens(others, min_docs, leading, alike, f"{folder}/tokens").withColumnRenamed("template", "varied")
    unplaced = placed.where("template is null").join(varied, ["id", "line"], "left")
    placed = placed.where("template is not null").select("id", "line", "template").union(
        unplaced.select("id", "line", F.coalesce("varied", F.xxhash64("masked"))))
    per_document = written(placed.groupBy("template", "id").agg(F.collect_list("line").alias("lines")), "templates")
    recurring = written(per_document.groupBy("template").agg(
        F.count("id").alias("documents"), F.min("id").alias("first")).where(F.col("documents") >= min_docs), "recurring")
    dropped = per_document.join(recurring, "template").where("id > first")
    return dropped.groupBy(F.col("id").alias(key)).agg(F.flatten(F.collect_list("lines")).alias("lines"))


def _without(text: str, dropped: str) -> Column:
    """The lines of ``text`` but for those numbered in ``dropped``, in time that grows with their number only."""
    numbers = F.sort_array(dropped)
    before = F.slice(F.concat(F.array(F.lit(-1)), numbers), F.lit(1), F.size(numbers))
    runs = F.zip_with(numbers, before, lambda n, m: F.concat(F.array_repeat(F.lit(False), n - m - 1), F.array(F.lit(True))))
    # Joining leaves out nulls.
    return F.array_join(F.zip_with(F.split(text, "\n"), F.flatten(runs), lambda line, gone: F.when(gone, None).otherwise(line)), "\n")


def drop_recurring_lines(docs: DataFrame, min_docs: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and how many were (``n_dropped``).

    All rows and other columns stay; a null text stays null, and one of
    recurring lines only becomes empty.  Keys are unique and not null.
    """
    dropped = recurring_lines(docs, min_docs, key=key, text=text).withColumnRenamed("lines", "__lines")
    found = docs.drop("n_dropped").join(dropped, key, "left")
    return found.select(
        *(F.when(F.col("__lines").isNull(), F.col(text)).otherwise(_without(text, "__lines")).alias(text) if c == text else F.col(c)
          for c in docs.columns if c != "n_dropped"),
        F.when(F.col("__lines").isNull(), 0).otherwise(F.size("__lines")).alias("n_dropped"),
    )
