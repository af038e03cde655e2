"""Connected components, and arrival records linked by a shared record id or admission number.

Components are found by alternating two steps on the pairs of linked nodes:
every node first hands its larger neighbours, then its smaller ones, on to the
smallest node it knows.  Chains collapse in a number of rounds that grows with
the logarithm of their length.  Each round is written to the session's shared
checkpoint folder and read back, so Spark plans the next one from real sizes
and a lost executor costs one round; the round before it is then deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portwatch.sources.storage import new_work_dir


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """One round: ``pairs`` (high, low) of linked nodes, nearer to one pair (node, smallest) per node."""
    both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).union(pairs.select("low", "high"))
    smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("to"))
    larger = both.join(smallest, "node").where("other > node").select(F.col("other").alias("high"), F.col("to").alias("low")).distinct()
    smallest = larger.groupBy("high").agg(F.min("low").alias("to"))
    handed_on = larger.join(smallest, "high").where("low > to").select(F.col("low").alias("high"), F.col("to").alias("low"))
    return smallest.select("high", F.col("to").alias("low")).union(handed_on).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node with a link to another node.

    Links with a NULL end and links of a node to itself say nothing and are
    left out, so a node without other links has no row.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")
    pairs = links.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
    ).distinct()
    state, done = None, 0
    while True:
        pairs.write.parquet(f"{folder}/{done}")
        pairs = spark.read.parquet(f"{folder}/{done}")
        if done:
            _delete(spark, f"{folder}/{done - 1}")
        before, state = state, pairs.agg(F.count("high"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                pairs.select("low", "low").distinct()
            )
        pairs, done = _to_smallest(pairs), done + 1


def link_components(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Label each distinct (``left``, ``right``) pair with the smallest ``left`` of its component.

    Pairs are linked when they share a non-NULL ``left`` or a non-NULL
    ``right`` value, transitively.  Returns ``left, right, label, n`` where
    ``n`` counts the input rows of the pair.
    """
    p = pairs.groupBy(left, right).agg(F.count(F.lit(1)).alias("n"))
    hubs = p.where(F.col(right).isNotNull()).groupBy(right).agg(F.min(left).alias("__hub"))
    p = p.join(hubs, right, "left")
    components = connected_components(p, left, "__hub")
    start = F.coalesce(left, "__hub")
    return p.join(components, start == F.col("node"), "left").select(
        left, right, F.coalesce("component", start).alias("label"), "n"
    )


def linked_records(fact: DataFrame) -> DataFrame:
    """Each distinct (cic_id, adm_num) of the fact with its group and the group's fact rows.

    ``group_id`` is the smallest record id of the group.
    """
    p = link_components(fact.select("cic_id", "adm_num"), "cic_id", "adm_num")
    sizes = p.where(F.col("label").isNotNull()).groupBy(F.col("label").alias("__g")).agg(
        F.sum("n").alias("__rows")
    )
    out = p.join(sizes, p["label"] == sizes["__g"], "left")
    return out.select(
        "cic_id",
        "adm_num",
        F.col("label").alias("group_id"),
        F.coalesce(F.col("__rows"), F.col("n")).cast("bigint").alias("group_rows"),
    )
