"""Named jobs over the text, vector and page tables; each takes (spark, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portwatch.llm import benchmarks, byte_pairs, chunked_bpe, language_model, languages, licenses, lines, url_rules
from portwatch.llm.near_copies import near_copy_groups
from portwatch.llm.repeats import remove_repeats
from portwatch.llm.vectors import vector_groups


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its words and those found verbatim in test items."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = benchmarks.find_matches(docs, _table(spark, root, "benchmark")).drop("text")
    items = F.array_sort(F.array_distinct(F.filter("matches.item_id", lambda i: i.isNotNull())))
    n_hit = benchmarks.hit_words("matches")
    return found.select(
        "doc_id",
        F.col("doc_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        F.array_max(F.col("matches.n_words")).alias("longest_match"),
    )


def token_round_trip(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the bytes they decode to."""
    tokens = byte_pairs.read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_pairs.encode(_table(spark, root, "documents").select("doc_id", "text"), tokens).drop("text")
    return byte_pairs.decode(encoded, tokens).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chunked_token_round_trip(spark: SparkSession, root: str, file: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the text they decode to."""
    file = file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = _table(spark, root, "documents").select("doc_id", "text")
    encoded = chunked_bpe.encode(docs, file).select("doc_id", "ids")
    return chunked_bpe.decode(encoded, file).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


# Rules of the crawl: host and path, and whether what fits them is wanted.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

# Words in host names of advertising, gambling, adult and spam sites; their pages make up the block list.
UNWANTED_HOST_WORDS = ["ads", "adult", "bets", "casino", "pills", "spam"]


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host and path with the rule that decides on it, or the block list's verdict."""
    pages = _table(spark, root, "pages").select("page_id", "url")
    host = url_rules.url_host("url")
    unwanted = F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, UNWANTED_HOST_WORDS)))
    listed = pages.where(unwanted).select(url_rules.canonical_url(host, url_rules.url_path("url")).alias("canonical")).distinct()
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(pages, rules, listed)


def _share(column: str, parts: int) -> Column:
    """Which of ``parts`` equal shares of the rows a row belongs to, by its id."""
    return F.crc32(F.col(column).cast("string")) % parts


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learnt from four fifths of the documents."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    prototypes = languages.learn_prototypes(docs.where(_share("doc_id", 5) != 0))
    return languages.identify(docs, prototypes, keep=["doc_id"]).select(
        "doc_id", (_share("doc_id", 5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to, by three-word shingles."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return near_copy_groups(docs, size=3, percent=85).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_copy_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with the number of its near copies and the group that they make."""
    groups = vector_groups(_table(spark, root, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under a model of nine tenths of the documents."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model, counts = language_model.learn(docs.where(_share("doc_id", 10) != 0))
    return language_model.score_texts(docs, model, counts).select(
        "doc_id", (_share("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), F.col("word_score").alias("base_score"), "score",
    )


# Phrases that show a license or a reservation wherever their words stand together.
LICENSE_PHRASES = [
    licenses.Template("cc-by", "cc by", exact=True),
    licenses.Template("gpl", "general public license", exact=True),
    licenses.Template("reserved", "all rights reserved", exact=True),
]


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its license phrases and the notices of well-known licenses."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = licenses.license_spans(docs, LICENSE_PHRASES + licenses.NOTICES)
    phrases = F.filter("licenses", lambda x: x["exact"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(F.transform(phrases, lambda x: x["word"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda x: x["word"])).alias("last_word"),
        listed(phrases).alias("base_labels"), listed(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def documents_without_recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines whose template recurs in other documents."""
    return lines.drop_recurring_lines(_table(spark, root, "documents").select("doc_id", "text"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document's text repeats elsewhere, and a digest of the rest."""
    found = remove_repeats(_table(spark, root, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])
    return found.select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
