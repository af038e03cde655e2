"""Cleaning and encoding a document corpus, stage by stage.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame,
which is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portwatch.llm import benchmarks, byte_pairs, languages, lines, near_copies
from portwatch.sources.storage import new_work_dir


def _with_own_columns(docs: DataFrame, added: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``docs`` after ``work``; those named like one that ``work`` adds keep their own values."""
    aside = {c: f"own_{c}_" for c in added if c in docs.columns}
    return work(docs.withColumnsRenamed(aside)).select(*(F.col(aside.get(c, c)).alias(c) for c in docs.columns))


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the labelled documents teach; all of them if there is none to learn.

    Texts without a letter, null texts and those far less like their language than its labelled documents go.
    """
    prototypes = languages.learn_prototypes(docs)
    if not prototypes:
        return docs
    path = f"{new_work_dir(spark, 'languages')}/identified"

    def known(rows: DataFrame) -> DataFrame:
        # Written once, for the usual scores are learnt from all rows before any goes.
        languages.identify(rows, prototypes).write.parquet(path)
        found = spark.read.parquet(path)
        return found.where((F.col("lang_pred") != languages.UNKNOWN) & languages.is_usual(languages.least_scores(found)))

    return _with_own_columns(docs, ["lang_pred", "lang_score", "lang_variety"], known)


def without_recurring_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that they share with others; those of such lines only go."""
    def shortened(rows: DataFrame) -> DataFrame:
        found = lines.drop_recurring_lines(rows).where("n_dropped = 0 or trim(text) != ''")
        return found.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))

    return _with_own_columns(docs, ["n_dropped"], shortened)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies.  Null and empty texts are copies of nothing and stay."""
    return near_copies.drop_near_copies(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item; null and empty texts hold none."""
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    return _with_own_columns(docs, ["matches", "doc_words"], lambda rows: benchmarks.remove_contaminated(rows, items))


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their token ids, packed as little-endian unsigned 32-bit integers, and the number of tokens.

    Null and empty texts have no tokens.  Earlier columns of these names are replaced.
    """
    tokens = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    checked = byte_pairs.round_trip(docs, tokens)
    exact = F.coalesce("text", F.lit("")).cast("binary") == F.col("decoded")
    failure = F.raise_error(F.lit("decoded text differs")).cast("binary")
    return checked.withColumn("tokens", F.when(exact, F.col("tokens")).otherwise(failure)).select(
        *(c for c in docs.columns if c not in ("tokens", "n_tokens")), "tokens", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"))


STAGES = [
    ("language", known_languages),
    ("lines", without_recurring_lines),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmark_passages),
    ("encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The documents in ``root`` after all stages."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
