"""Allowing and blocking web addresses by rules and by lists of known addresses.

Rules and listed addresses share one table of keys.  A blocked Bloom filter of
the keys passes the few addresses that may have an entry on to an exact hash
join, which removes the false positives.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portwatch.llm.bloom import build_filter, segments_for

# Upper bound of the broadcast filter.  A longer list makes more false positives, not a larger filter.
FILTER_BYTES = 64 << 20


def url_host(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host, up to the next ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(host: Column, path: Column) -> Column:
    """One form for the addresses of one page: no ``www.``, ``m.`` or ``blog.``, no ``.html`` and no closing slash."""
    return F.concat(F.regexp_replace(host, r"^(www|m|blog)\.", ""), F.regexp_replace(path, r"(\.html|/)$", ""))


def _prefixes(host: str, path: str, labels: int, lengths: list[int]) -> Column:
    """Each domain that the host is in, of up to so many labels, followed by each beginning of the path of a length that rules have."""
    domains = F.array_distinct(F.array(*(F.substring_index(host, ".", -i) for i in range(1, labels + 1))))
    starts = F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths))
    starts = F.filter(starts, lambda s: s.isNotNull())
    return F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(F.lit("rule "), d, F.lit(" "), s))))


def judge_urls(
    pages: DataFrame, rules: DataFrame, listed: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow",
) -> DataFrame:
    """``key``, host, path, rule and verdict of every page.

    ``rules`` has host, path and verdict.  A rule fits its host and all
    subdomains if the address's path starts with the rule's; the longest rule
    wins (host and path together, then the longer host).  An address without a
    rule is blocked if its canonical form is in column ``canonical`` of
    ``listed``, else it gets the default verdict.  Null addresses and those
    without ``://`` have an empty host and path and get the default.
    """
    spark = pages.sparkSession
    sizes = rules.select(F.length("path").alias("path"), F.size(F.split("host", r"\.")).alias("labels")).distinct().collect()
    lengths = sorted({r.path for r in sizes if r.path is not None})
    labels = max((r.labels or 1 for r in sizes), default=1)
    entries = rules.select(
        F.concat(F.lit("rule "), "host", F.lit(" "), "path").alias("entry"),
        F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
                 F.concat("host", "path").alias("rule"), "verdict").alias("found"),
    ).unionByName(listed.where(F.length("canonical") > 0).select(
        F.concat(F.lit("page "), "canonical").alias("entry"),
        F.struct(F.lit(-1).alias("size"), F.lit(0).alias("host_size"), F.lit(None).cast("string").alias("rule"),
                 F.lit("block").alias("verdict")).alias("found"),
    )).groupBy("entry").agg(F.max("found").alias("found"))
    keys = entries.select(F.xxhash64("entry").alias("key"))
    shared = spark.sparkContext.broadcast(build_filter(keys, "key", segments_for(keys.count(), 12, FILTER_BYTES)))

    @F.pandas_udf("boolean")
    def may_be_listed(hashes):
        import pandas as pd

        return pd.Series(shared.value.has(hashes.to_numpy(np.int64).view(np.uint64)))

    judged = pages.select(key, url_host(url).alias("host"), url_path(url).alias("path"))
    address = judged.select("host", "path").distinct()
    asked = F.concat(_prefixes("host", "path", labels, lengths), F.array(F.concat(F.lit("page "), canonical_url(F.col("host"), F.col("path")))))
    possible = address.select("host", "path", F.explode(asked).alias("entry")).where(may_be_listed(F.xxhash64("entry")))
    best = possible.join(entries, "entry").groupBy("host", "path").agg(F.max("found").alias("found"))
    return judged.join(best, ["host", "path"], "left").select(
        key, "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
    )
