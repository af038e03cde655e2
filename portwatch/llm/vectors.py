"""Near-duplicate vectors by exact, tiled comparison in principal-component order.

Equal vectors are folded into one first, however many there are.  The others
are dealt into tiles of bounded size, and each two tiles meet in one task.
There the vectors are turned to their principal components, so that the
leading coordinates hold most of every product.  The product of the rest is at
most the product of the rests' lengths; a pair is given up as soon as what it
has gathered plus that bound stays under the threshold.  Turning keeps all
products, so the components decide how soon a pair ends, never its outcome.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portwatch.operators.graph import connected_components
from portwatch.sources.storage import new_work_dir

# Every vector is sent to as many tasks as there are tiles, so tiles are as large as a task can hold.
# Fewer vectors make more, smaller ones, as long as these are worth a task, to keep all cores busy.
TILE_BYTES, LEAST_TILE_BYTES, LEAST_TILES = 32 << 20, 2 << 20, 12

MOST_TASKS = 100_000

# Rows of a tile compared at a time with rows of the other, and pairs finished at a time.
_STRIP, _BLOCK, _PAIRS = 256, 4096, 1 << 15

# Allowance for rounding in the bound.
_SLACK = 1e-9


def _principal(x: np.ndarray) -> np.ndarray:
    """Orthonormal directions, those with the largest products first, from up to 2048 of the vectors."""
    part = x[:: -(-len(x) // 2048)]
    return np.linalg.eigh(part.T @ part)[1][:, ::-1]


def similar_pairs(x: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: float):
    """Blocks of row pairs (one from ``a``, a later one in ``b``'s order from ``b``) whose unit vectors' product reaches the threshold."""
    turned = x @ _principal(x)
    steps = [*range(0, x.shape[1], max(8, x.shape[1] // 4)), x.shape[1]]
    rest = np.sqrt(np.maximum(0, [(turned[:, s:] ** 2).sum(axis=1) for s in steps]))
    lead = np.column_stack([turned[:, : steps[1]], rest[1]])
    for start, other in product(range(0, len(a), _STRIP), range(0, len(b), _BLOCK)):
        rows, block = a[start : start + _STRIP], b[other : other + _BLOCK]
        if rows[0] >= block[-1]:
            continue
        i, j = np.nonzero(lead[rows] @ lead[block].T >= threshold - _SLACK)
        i, j = rows[i], block[j]
        ahead = i < j
        i, j = i[ahead], j[ahead]
        for k in range(0, len(i), _PAIRS):
            p, q = i[k : k + _PAIRS], j[k : k + _PAIRS]
            gathered = np.einsum("ij,ij->i", turned[p, : steps[1]], turned[q, : steps[1]])
            for n in range(1, len(steps) - 1):
                possible = gathered + rest[n][p] * rest[n][q] >= threshold - _SLACK
                p, q = p[possible], q[possible]
                part = slice(steps[n], steps[n + 1])
                gathered = gathered[possible] + np.einsum("ij,ij->i", turned[p, part], turned[q, part])
            linked = np.einsum("ij,ij->i", x[p], x[q]) >= threshold
            yield p[linked], q[linked]


def tile_count(size: Column) -> Column:
    """Into how many tiles vectors of ``size`` bytes in all are dealt."""
    return F.greatest(F.ceil(size / TILE_BYTES), F.least(F.ceil(size / LEAST_TILE_BYTES), F.lit(LEAST_TILES)))


def _comparer(threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
        x = values.reshape(table.num_rows, -1)
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        own = table.column("own").to_numpy()
        order = np.argsort(own, kind="stable")
        x, own, ids = x[order], own[order], table.column("id").combine_chunks().take(pa.array(order))
        copies = table.column("copies").to_numpy()[order]
        every = np.arange(len(x))
        a, b = (every, every) if own[0] == own[-1] else (every[own == own[0]], every[own == own[-1]])
        if len(a) == len(x) and table.column("tile_a")[0] != table.column("tile_b")[0]:
            a = a[:0]  # the other tile is empty; this one meets itself elsewhere
        links, root = np.zeros(len(x), np.int64), every.copy()
        for p, q in similar_pairs(x, a, b, threshold):
            links += np.bincount(p, copies[q], len(x)).astype(np.int64) + np.bincount(q, copies[p], len(x)).astype(np.int64)
            while (apart := root[p] != root[q]).any():
                p, q = p[apart], q[apart]
                np.minimum.at(root, np.maximum(root[p], root[q]), np.minimum(root[p], root[q]))
                while (root[root] != root).any():
                    root = root[root]
        found = np.flatnonzero(links)
        return pa.table({"id": ids.take(pa.array(found)), "links": links[found], "root": ids.take(pa.array(root[found]))})

    return compare


def vector_groups(vectors: DataFrame, threshold: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """How many other vectors each vector is linked with, and the smallest key reachable over links.

    Vectors are linked if their cosine, in double precision, is at least
    ``threshold``.  Null and zero vectors, those with null or non-finite
    components and those of another length are not linked.  Returns ``key``,
    ``n_links`` and ``component_id`` for every row.  Keys are unique and not
    null.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "vectors")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = F.coalesce(finite & F.exists(vector, lambda c: c != 0), F.lit(False))
    rows = vectors.select(F.col(key).alias("id"), F.when(usable, F.col(vector)).alias("vector"))
    rows = rows.withColumns({"hash_a": F.xxhash64("vector"), "hash_b": F.xxhash64(F.lit(1), "vector"), "length": F.size("vector")})
    id_type = rows.schema["id"].dataType.simpleString()
    same = ["hash_a", "hash_b"]
    folded = rows.where("vector is not null").groupBy(*same).agg(F.min("id").alias("first"), F.count("id").alias("copies"))
    folded.write.parquet(f"{folder}/different")
    different = spark.read.parquet(f"{folder}/different")

    laid_out = rows.join(different.select(F.col("first").alias("id"), "copies"), "id").select("id", "vector", "length", "copies")
    sizes = laid_out.groupBy("length").agg(tile_count(F.count("id") * F.col("length") * 8).alias("tiles"))
    # Two tiles are few bytes but much work, so their number sets the number of tasks, not their size.
    meetings = sizes.agg(F.sum(F.col("tiles") * (F.col("tiles") + 1) / 2)).first()[0] or 1
    every = F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)
    tiled = laid_out.join(sizes, "length").withColumn("own", F.pmod(F.xxhash64("id"), "tiles")).select(
        "id", "vector", "length", "copies", "own", F.explode(F.transform(every, lambda t: F.struct(
            F.least("own", t).alias("tile_a"), F.greatest("own", t).alias("tile_b")))).alias("met"),
    ).select("id", "vector", "length", "copies", "own", "met.*")
    tiled.repartition(min(int(meetings), MOST_TASKS), "length", "tile_a", "tile_b").groupBy("length", "tile_a", "tile_b").applyInArrow(
        _comparer(threshold), f"id {id_type}, links long, root {id_type}"
    ).write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")

    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    linked = connected_components(found, "id", "root")
    firsts = different.join(counted, F.col("first") == F.col("id"), "left").drop("id")
    firsts = firsts.join(linked, F.col("first") == F.col("node"), "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"),
    )
    usable_rows = rows.select("id", *(F.when(F.col("vector").isNotNull(), F.col(c)).alias(c) for c in same))
    return usable_rows.join(firsts, same, "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
    )
