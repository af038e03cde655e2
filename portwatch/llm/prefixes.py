"""Which conversations share their opening turns: a trie of turn prefixes with counts and savings.

Each prefix of a conversation gets a digest that continues the one before it.
A count-min sketch of all prefixes, of bounded size, is broadcast.  It never
counts too low, so a prefix estimated at one belongs to one conversation, as
does all that follows it; such tails are finished where they are read.  Only
prefixes that may be shared are shuffled and grouped exactly.  A sketch that a
huge corpus fills up proves fewer singletons, which costs time, not results.

Sums over subtrees take a step per doubling of depth: a node first hands its
sums to its parent, then to its 2nd, 4th, 8th ancestor and so on.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portwatch.sources.storage import new_work_dir

# The sketch has so many rows of cells that count up to two, four in a byte.  A row has
# at least eight cells a turn, but at most MOST_CELLS.
SKETCH_ROWS = 2
MOST_CELLS = 1 << 25
CELLS_PER_BLOCK = 1 << 16

# Bytes of a prefix's digest.
_ID = 16

_PREFIX = "conv_id long, depth long, node binary, parent binary, ancestors binary, n_bytes long, last boolean, alone int"
_PREFIX_TYPES = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.bool_(), pa.int32()]


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """The prefixes of each conversation in a stream that is sorted by conversation and turn.

    ``ancestors`` holds the digests of the 1st, 2nd, 4th, 8th ... ancestor.
    A prefix's ``last`` says that the conversation ends with it.
    """
    conv, path = None, []
    out: dict[str, list] = {name: [] for name in ("conv_id", "depth", "node", "parent", "ancestors", "n_bytes", "last")}

    def add(size: int, digest: bytes) -> None:
        depth = len(path)
        path.append(blake2b(path[-1] + digest if path else b"", digest_size=_ID).digest())
        above = b"".join(path[depth - (1 << k)] for k in range(depth.bit_length()))
        for name, value in zip(out, (conv, depth, path[-1], path[-2] if depth else None, above, size, True)):
            out[name].append(value)

    for batch in batches:
        for c, digest, size in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "digest", "n_bytes"))):
            if c != conv or not path:
                conv, path = c, []
                add(0, b"")
            if digest is not None:
                out["last"][-1] = False
                add(size, digest)
        if len(out["conv_id"]) > 1:
            yield {name: values[:-1] for name, values in out.items()}
            for values in out.values():
                del values[:-1]
    if out["conv_id"]:
        yield out


def _cells(nodes: list[bytes], cells: int) -> np.ndarray:
    """The cell of each node in each row of the sketch."""
    halves = np.frombuffer(b"".join(nodes), np.uint64).reshape(-1, 2)
    return (halves % np.uint64(cells)).astype(np.int64).T + np.arange(SKETCH_ROWS)[:, None] * cells


def _counted(cells: int):
    """The cells that a task meets, those met more than once twice, as places in blocks of cells."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SKETCH_ROWS * cells, np.uint8)
        for part in _prefixes(batches):
            for row in _cells(part["node"], cells):
                met, n = np.unique(row, return_counts=True)
                seen[met] = np.minimum(seen[met] + n, 2)
        met = np.flatnonzero(seen)
        met = np.repeat(met, seen[met])
        blocks, starts = np.unique(met // CELLS_PER_BLOCK, return_index=True)
        for block, places in zip(blocks.tolist(), np.split((met % CELLS_PER_BLOCK).astype(np.uint16), starts[1:])):
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "places": [places.tobytes()]})

    return count


def _merged(table: pa.Table) -> pa.Table:
    """The counts of a block of cells, up to two, four in a byte."""
    total = np.zeros(CELLS_PER_BLOCK, np.uint8)
    for places in table.column("places"):
        total = np.minimum(total + np.bincount(np.frombuffer(places.as_py(), np.uint16), minlength=CELLS_PER_BLOCK), 2).astype(np.uint8)
    packed = np.bitwise_or.reduce(total.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8), axis=1)
    return pa.table({"block": table.column("block")[:1], "counts": pa.array([packed.tobytes()])})


def _sketch(ordered: DataFrame, cells: int) -> np.ndarray:
    """Counts of all prefixes in ``SKETCH_ROWS`` rows of so many cells, four in a byte."""
    counts = ordered.mapInArrow(_counted(cells), "block int, places binary").groupBy("block").applyInArrow(_merged, "block int, counts binary")
    sketch = np.zeros((-(-SKETCH_ROWS * cells // CELLS_PER_BLOCK), CELLS_PER_BLOCK // 4), np.uint8)
    for row in counts.toLocalIterator():
        sketch[row.block] = np.frombuffer(row.counts, np.uint8)
    return sketch.ravel()


def _screened(sketch: Broadcast, cells: int):
    """Mark with 1 the first prefix of a conversation that is proven to be its own, with 2 those after it, others with 0."""

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sketch.value
        mark = 0
        for part in _prefixes(batches):
            at = _cells(part["node"], cells)
            single = ((counts[at >> 2] >> (at & 3).astype(np.uint8) * np.uint8(2)) & 3).min(axis=0) < 2
            alone = []
            for depth, one in zip(part["depth"], single.tolist()):
                mark = 2 if depth and mark else int(one)
                alone.append(mark)
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip([*part.values(), alone], _PREFIX_TYPES)], names=[*part, "alone"])

    return screen


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node, conv_id) rows as comma-joined text in pieces, each with the first id in it."""
    for batch in batches:
        nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
        cuts = [i for i in range(1, len(ids)) if nodes[i] != nodes[i - 1]]
        for a, b in zip([0, *cuts], [*cuts, len(ids)]):
            if a < b:
                yield pa.RecordBatch.from_pydict({"node": nodes[a : a + 1], "first": ids[a : a + 1], "ids": [",".join(map(str, ids[a:b]))]})


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node from its sorted pieces, read as a stream."""
    node, digest = None, sha256()
    for batch in batches:
        done: dict[str, list] = {"node": [], "ends_sha256": []}
        for n, text in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if n == node:
                digest.update(b",")
            else:
                if node is not None:
                    done["node"].append(node)
                    done["ends_sha256"].append(digest.hexdigest())
                node, digest = n, sha256()
            digest.update(text.encode())
        yield pa.RecordBatch.from_pydict(done, schema=pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})


def _ending(prefixes: DataFrame) -> DataFrame:
    """Per node the digest of the sorted ids of the conversations that end there.

    The ids of a node are sorted and joined in many tasks; one task then only
    digests the pieces, in order.
    """
    ends = prefixes.where("last").select("node", "conv_id")
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        _joined_ids, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_ends, "node binary, ends_sha256 string")


def _subtree_sums(nodes: DataFrame, columns: list[str], folder: str) -> DataFrame:
    """Sum ``columns`` over each node and all nodes below it."""
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    for k in range(deepest.bit_length()):
        up = F.substring("ancestors", k * _ID + 1, _ID).alias("node")
        below = nodes.where(F.col("depth") >= 1 << k).groupBy(up).agg(*(F.sum(c).alias(f"{c}_below") for c in columns))
        nodes.join(below, "node", "left").select(
            "node", "depth", "ancestors", *((F.col(c) + F.coalesce(f"{c}_below", F.lit(0))).alias(c) for c in columns)
        ).write.parquet(f"{folder}/{k}")
        nodes = nodes.sparkSession.read.parquet(f"{folder}/{k}")
    return nodes.select("node", *columns)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different sequence of opening turns, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are equal
    if role and text are, and null ones count as empty.  They are taken in the
    order of ``turn``, null first, and in a fixed order where it ties; repeated
    rows are turns of their own.  ``conversations`` may name ids without turns.
    A conversation is read in order by one task, as a stream.

    A row is known by its depth and ``conv_id``, the smallest id that starts
    so.  ``n_convs`` of them do; ``ends_sha256`` digests the sorted ids of
    those that have no more turns.  ``n_leaves`` and ``saved_tokens`` sum over
    the subtree: nodes without children, and the bytes of each last text once
    for every conversation but the first, as these need not be read again.
    """
    spark, folder = turns.sparkSession, new_work_dir(turns.sparkSession, "prefixes")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        "conv_id", "turn", F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        F.octet_length(text).cast("long").alias("n_bytes"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    rows.write.parquet(f"{folder}/turns")
    rows = spark.read.parquet(f"{folder}/turns")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("digest").isNotNull(), "turn", "digest").select("conv_id", "digest", "n_bytes")
    cells = min(MOST_CELLS, 1 << (8 * rows.count()).bit_length())
    sketch = spark.sparkContext.broadcast(_sketch(ordered, cells))
    ordered.mapInArrow(_screened(sketch, cells), _PREFIX).write.parquet(f"{folder}/prefixes")
    prefixes = spark.read.parquet(f"{folder}/prefixes")
    common, heads, tails = (prefixes.where(F.col("alone") == k) for k in range(3))

    common.groupBy("node", "depth", "parent", "ancestors", "n_bytes").agg(
        F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_convs")).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    children = shared.select("parent", F.lit(0).alias("tail")).union(heads.select("parent", F.lit(1))).groupBy(
        F.col("parent").alias("node")).agg(F.count("tail").alias("n_children"), F.sum("tail").alias("tails"))
    shared.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)),
        "n_leaves": F.coalesce("tails", F.lit(1)), "saved_tokens": (F.col("n_convs") - 1) * F.col("n_bytes"),
    }).drop("tails", "n_bytes").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    sums = _subtree_sums(nodes.select("node", "depth", "ancestors", "n_leaves", "saved_tokens"), ["n_leaves", "saved_tokens"], f"{folder}/sums")
    whole = nodes.drop("n_leaves", "saved_tokens", "ancestors").join(sums, "node").join(_ending(common), "node", "left")

    names = ["conv_id", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    own = [F.lit(1).alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"),
           F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).alias("ends_sha256")]
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    attached = whole.select(names).union(heads.select("conv_id", "depth", "parent", *own)).join(parents, "parent", "left")
    names[2] = "parent_conv_id"
    every = attached.select(names).union(tails.select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), *own))
    return every.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
