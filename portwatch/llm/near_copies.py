"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets.

Each permutation of the shingles gives a signature two values, its smallest
and its largest, so a signature needs half as many hash evaluations as values.
The values are cut into bands; documents that agree in a band are candidates.

Hot groups never meet in one task.  Documents with equal sets are folded into
one before banding.  A band's documents are tied to their smallest id, not
paired up, and the groups that this gives are only where links are looked for:
every document of a group is compared there on its whole set, until each
document outside the group's largest cluster has met all others.  A group too
large for one task is cut into blocks, and each two blocks meet in a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portwatch.llm.texts import SPACED_WORDS, grams, lists, mix, per_text, words
from portwatch.operators.graph import connected_components
from portwatch.sources.storage import new_work_dir

# Values in a band, and bands.  Two texts that share 85 % of their shingles agree in no band
# once in a million times, with 80 % twice in ten thousand times.
ROWS, BANDS = 7, 36

# Bytes of text whose shingles are hashed at a time.
TEXT_BYTES = 900_000

# Shingles of a group that one task compares with those of another block.
BLOCK_SHINGLES = 1_000_000

_PERMUTATIONS = np.random.default_rng(11).integers(0, 2**63, ROWS * BANDS // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's different runs of ``size`` words, sorted, and how many each text has.

    A text of fewer words has all of them as its only shingle, one without words has none.
    """
    w = words(texts, SPACED_WORDS)
    n = np.where(w.counts >= size, w.counts - size + 1, w.counts > 0)
    values = np.empty(n.sum(), np.uint64)
    long = np.repeat(w.counts >= size, n)
    values[long] = grams(w, size)[0]
    ends = np.cumsum(n)
    for k in range(1, size):
        short = np.flatnonzero(w.counts == k)
        total = np.full(len(short), k, np.uint64)
        for j in range(k):
            total = mix(total) + w.hashes[w.first[short] + j]
        values[ends[short] - 1] = mix(total)
    new = np.ones(len(values), bool)
    for a, b in zip((ends - n).tolist(), ends.tolist()):
        values[a:b].sort()
    new[1:] = values[1:] != values[:-1]
    new[(ends - n)[n > 0]] = True
    kept = np.append(0, np.cumsum(new))
    return values[new], kept[ends] - kept[ends - n]


def _signatures(size: int):
    def sign(texts: pa.Array) -> list[pa.Array]:
        values, n = shingle_sets(texts, size)
        full = n > 0
        starts = (np.cumsum(n) - n)[full]
        signature = np.empty((ROWS * BANDS, len(starts)), np.uint64)
        bands = np.empty((len(starts), BANDS), np.uint64)
        marks = np.zeros((2, len(n)), np.uint64)
        if len(starts):
            shuffled = np.empty_like(values)
            for k, factor in enumerate(_PERMUTATIONS):
                np.multiply(values, factor, out=shuffled)
                signature[k] = np.minimum.reduceat(shuffled, starts)
                signature[k + len(_PERMUTATIONS)] = np.maximum.reduceat(shuffled, starts)
            for b in range(BANDS):
                total = np.full(len(starts), b, np.uint64)
                for row in signature[b * ROWS : (b + 1) * ROWS]:
                    total = mix(total) + row
                bands[:, b] = mix(total)
            for mark, seed in zip(marks, (1, 2)):
                mark[full] = np.add.reduceat(mix(values * np.uint64(2 * seed + 1)), starts)
        return [pa.array(n), *(pa.array(m.view(np.int64)) for m in marks), lists(bands.ravel().view(np.int64), full * BANDS)]

    return sign


def _packed_sets(size: int):
    def pack(texts: pa.Array) -> list[pa.Array]:
        values, n = shingle_sets(texts, size)
        ends = np.cumsum(n)
        return [pa.array([values[a:b].tobytes() for a, b in zip(ends - n, ends)], pa.binary())]

    return pack


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all that similar pairs connect, without listing every pair."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    flat = np.concatenate(sets)
    order = np.argsort(flat)
    flat[order] = np.cumsum(np.diff(flat[order], prepend=flat[order[0]]) != 0)
    flat = flat.astype(np.int64)
    marked = np.zeros(int(flat.max()) + 1, bool)
    label, met, found = np.arange(len(sets)), np.zeros(len(sets), bool), []
    while len(rest := np.flatnonzero(~met & (label != np.bincount(label).argmax()))):
        one = rest[0]
        own = flat[starts[one] : starts[one] + sizes[one]]
        marked[own] = True
        common = np.add.reduceat(marked[flat], starts, dtype=np.int64)
        marked[own] = False
        met[one] = True
        similar = np.flatnonzero(100 * common >= percent * (sizes + sizes[one] - common))
        joined, where = np.unique(label[similar], return_index=True)
        found += [(one, other) for other in similar[where] if label[other] != label[one]]
        label[np.isin(label, joined)] = joined[0]
    return found


def _solver(percent: int):
    def solve(table: pa.Table) -> pa.Table:
        place = np.array([table.column(c).to_numpy() for c in ("group", "block_a", "block_b")])
        order = np.lexsort(place)
        cuts = np.flatnonzero((np.diff(place[:, order], axis=1) != 0).any(axis=0)) + 1
        ids, packed, ends = table.column("id").combine_chunks(), table.column("shingles"), []
        for rows in np.split(order, cuts):
            sets = [np.frombuffer(packed[int(i)].as_py(), np.uint64) for i in rows]
            ends += [(rows[a], rows[b]) for a, b in links_within(sets, percent)]
        pairs = np.array(ends, np.int64).reshape(-1, 2)
        return pa.table({"a": ids.take(pa.array(pairs[:, 0])), "b": ids.take(pa.array(pairs[:, 1]))})

    return solve


def near_copy_groups(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Two texts are linked if their sets of ``size``-word shingles have at least
    ``percent`` % of their union in common.  Returns ``key``, ``n_shingles``
    and ``component_id``, the smallest key reachable over links, for every
    row.  Null and empty texts and those of white space only have no shingles
    and are linked with nothing.  Keys are unique and not null.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-copies")
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    long, longs = T.LongType(), T.ArrayType(T.LongType())
    fields = [T.StructField(n, t) for n, t in (("n", long), ("set_a", long), ("set_b", long), ("bands", longs))]
    per_text(docs, "text", lambda: _signatures(size), fields, ["id"], TEXT_BYTES).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")

    # One document stands for all with the same set.
    same = ["set_a", "set_b", "n"]
    signed.where("n > 0").groupBy(*same).agg(F.min("id").alias("first")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    banded = signed.select("id", F.explode("bands").alias("band")).join(sets.select(F.col("first").alias("id")), "id", "left_semi")
    hubs = banded.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    candidates = banded.join(hubs.select("band", "hub"), "band").where("id > hub").select("id", "hub").distinct()
    groups = connected_components(candidates, "id", "hub").select(F.col("node").alias("id"), F.col("component").alias("group"))

    sized = groups.join(sets.select(F.col("first").alias("id"), "n"), "id")
    blocks = sized.groupBy("group").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    all_blocks = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    met = sized.join(blocks, "group").withColumn("own", F.pmod(F.xxhash64("id"), "blocks")).select(
        "id", "group", F.explode(F.transform(all_blocks, lambda b: F.struct(
            F.least("own", b).alias("block_a"), F.greatest("own", b).alias("block_b")))).alias("met"), "n",
    ).select("id", F.xxhash64("group").alias("group"), "met.*", "n")
    tasks = (met.agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES + 1
    texts = docs.join(groups.select("id"), "id", "left_semi")
    packed = per_text(texts, "text", lambda: _packed_sets(size), [T.StructField("shingles", T.BinaryType())], ["id"], TEXT_BYTES)
    links = packed.join(met.drop("n"), "id").groupBy(
        F.pmod(F.xxhash64("group", "block_a", "block_b"), F.lit(tasks))
    ).applyInArrow(_solver(percent), f"a {id_type}, b {id_type}")
    linked = connected_components(links, "a", "b")

    firsts = sets.join(linked, F.col("first") == F.col("node"), "left").select(*same, F.coalesce("component", "first").alias("component"))
    return signed.join(firsts, same, "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"),
    )


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` without those that have a near copy with a smaller key in their group."""
    groups = near_copy_groups(docs, size, percent, key)
    return docs.join(groups.where(F.col("component_id") < F.col(key)).select(key), key, "left_anti").select(*docs.columns)
