"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs to it.

The rows of a group, in key order, are the leaves of a tree; each ``FAN``
neighbouring nodes make one parent.  The groups' tops, in group order, are the
leaves of one more tree, whose top stands for the dataset.

Every node carries the interval of leaf ranks that it covers.  Levels are dealt
with in buckets of ``LEVELS``: all nodes inside one interval of a bucket form a
block, which a task reads as a stream, so neither a huge group nor a great many
small ones gather anywhere.  Blocks are folded upwards until each tree has one
node.  Then ancestors come down again: a block joins the node whose interval
contains it, and a node's siblings are its parent's interval without its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portwatch.sources.storage import new_work_dir

FAN = 3
LEVELS = 8

# What stands left and right of a node among its parent's children, from the leaf's level up.
PATH = "array<struct<left: string, right: string>>"
_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values, each with its length in bytes before it, so that no two rows are written alike."""
    written = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in written)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The dataset's digest as it follows from one leaf and its siblings."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _grow(digests: list[str], nodes: int, levels: int) -> list[list[str]]:
    """Neighbouring nodes and up to ``levels`` above them, until their tree, now of ``nodes``, has only one left."""
    grown = [digests]
    while nodes > 1 and len(grown) <= levels:
        below, nodes = grown[-1], -(-nodes // FAN)
        grown.append([sha256("".join(below[i : i + FAN]).encode()).hexdigest() for i in range(0, len(below), FAN)])
    return grown


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The blocks of a stream that is sorted by tree and block, whatever its batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*held, batch]).combine_chunks()
        tree, block = (table.column(c).to_numpy(zero_copy_only=False) for c in ("tree", "block"))
        cuts = np.flatnonzero((tree[1:] != tree[:-1]) | (block[1:] != block[:-1])) + 1
        edges = [0, *cuts.tolist(), len(tree)]
        yield from (table.slice(a, b - a) for a, b in zip(edges, edges[1:-1]))
        held = table.slice(edges[-2]).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _nodes(block: pa.Table, span: int) -> int:
    """How many nodes the block's tree has in this bucket of levels."""
    return -(-block.column("size")[-1].as_py() // span)


def _tops(span: int, levels: int):
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _blocks(batches):
            top = _grow(b.column("digest").to_pylist(), _nodes(b, span), levels)[-1]
            yield pa.RecordBatch.from_pydict({
                "tree": b.column("tree")[:1].combine_chunks(), "first": b.column("first")[:1].combine_chunks(),
                "last": b.column("last")[-1:].combine_chunks(), "size": b.column("size")[:1].combine_chunks(), "digest": top,
            })

    return fold


def _attach(span: int, levels: int):
    """Give each node of a block its siblings, and what its ancestor above the block came with."""

    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _blocks(batches):
            above, own = b.slice(0, 1), b.slice(1)
            grown = _grow(own.column("digest").to_pylist(), _nodes(own, span), levels)[:-1]
            left = ["".join(level[i - i % FAN : i]) for level in grown for i in range(len(level))]
            right = ["".join(level[i + 1 : i - i % FAN + FAN]) for level in grown for i in range(len(level))]
            higher = above.column("path")[0].as_py()
            starts = np.cumsum([0, *map(len, grown)])
            node = np.arange(own.num_rows)
            steps = [starts[k] + node // FAN**k for k in range(len(grown))] + [np.full(len(node), starts[-1] + k) for k in range(len(higher))]
            at = pa.array(np.stack(steps, 1).ravel() if steps else np.zeros(0, np.int64))
            pools = [pa.array(own_side + [s[side] for s in higher], pa.string()) for side, own_side in (("left", left), ("right", right))]
            path = pa.ListArray.from_arrays(
                pa.array(np.arange(len(node) + 1, dtype=np.int32) * len(steps)),
                pa.StructArray.from_arrays([pool.take(at) for pool in pools], fields=list(_STEP)),
            )
            tops = above.column("tops").combine_chunks().take(pa.array(np.zeros(len(node), np.int64)))
            names = ["tree", "first", "item", "digest"]
            yield pa.RecordBatch.from_arrays([*(own.column(c).combine_chunks() for c in names), tops, path], names=[*names, "tops", "path"])

    return attach


def _ranked(rows: DataFrame, order: str, folder: str) -> DataFrame:
    """Rows (tree, item, digest) as leaves, each with its place in its tree's order and the tree's size.

    Sorted pieces are numbered where they lie, and a tree's pieces are put in
    a row by their counts, so no tree is numbered by one task.
    """
    rows.repartitionByRange("tree", order, "digest").sortWithinPartitions("tree", order, "digest").select(
        "tree", "item", "digest", F.monotonically_increasing_id().alias("at")).write.parquet(folder)
    rows = rows.sparkSession.read.parquet(folder).withColumn("piece", F.shiftright("at", 33))
    pieces = rows.groupBy("tree", "piece").agg(F.min("at").alias("start"), F.count("at").alias("n"))
    whole = Window.partitionBy("tree")
    pieces = pieces.select(
        "tree", "piece", (F.sum("n").over(whole.orderBy("piece")) - F.col("n") - F.col("start")).alias("shift"), F.sum("n").over(whole).alias("size"))
    first = F.col("at") + F.col("shift")
    return rows.join(pieces, ["tree", "piece"]).select("tree", first.alias("first"), (first + 1).alias("last"), "size", "item", "digest")


def _layers(leaves: DataFrame, levels: int, folder: str) -> list[DataFrame]:
    """The nodes at the foot of each bucket of levels, and last the one node that each tree ends in."""
    layers, span = [leaves], 1
    while True:
        block = F.floor(F.col("first") / (span * FAN**levels)).alias("block")
        stream = layers[-1].select("tree", "first", "last", "size", "digest", block)
        tops = stream.repartition("tree", "block").sortWithinPartitions("tree", "block", "first").mapInArrow(
            _tops(span, levels), "tree string, first long, last long, size long, digest string")
        tops.write.parquet(f"{folder}/{len(layers)}")
        layers.append(leaves.sparkSession.read.parquet(f"{folder}/{len(layers)}"))
        span *= FAN**levels
        if (layers[-1].agg(F.max("size")).first()[0] or 0) <= span:
            return layers


def _with_paths(layers: list[DataFrame], levels: int, above: DataFrame) -> DataFrame:
    """The leaves with their ``tops`` and ``path``; ``above`` has these for each tree's one top node."""
    item = layers[0].schema["item"].dataType.simpleString()
    for k in reversed(range(len(layers) - 1)):
        span = FAN ** (levels * k)
        block = F.floor(F.col("first") / (span * FAN**levels)).alias("block")
        nodes = layers[k].select(
            "tree", block, F.lit(1).alias("order"), "first", "size", F.col("item") if k == 0 else F.lit(None).cast(item).alias("item"), "digest",
            F.lit(None).cast("array<string>").alias("tops"), F.lit(None).cast(PATH).alias("path"))
        heads = above.select(
            "tree", block, F.lit(0).alias("order"), "first", F.lit(None).cast("long").alias("size"), F.lit(None).cast(item).alias("item"),
            F.lit(None).cast("string").alias("digest"), "tops", "path")
        above = nodes.union(heads).repartition("tree", "block").sortWithinPartitions("tree", "block", "order", "first").mapInArrow(
            _attach(span, levels), f"tree string, first long, item {item}, digest string, tops array<string>, path {PATH}")
    return above


def manifest(rows: DataFrame, key: str, group: str, digest: str, keep: Sequence[str] = (), levels: int = LEVELS) -> DataFrame:
    """Each row with its ``leaf``, its group's ``subroot``, the dataset's ``root`` and the ``path`` between them.

    ``digest`` names a column with the row's own digest (:func:`row_digest`).
    ``path`` has, level by level, the digests left and right of the node that
    covers the row; :func:`folded` turns a leaf and its path into the root.
    Groups are ordered with NULL first, then by their UTF-8 bytes, and so are
    the rows of a group by key; rows of one key by digest.  An empty table has
    no rows and no root.  Columns of ``keep`` are returned as they are.
    A task deals with ``levels`` levels of a tree at a time.
    """
    folder = new_work_dir(rows.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    leaves = rows.select(tree, F.struct(F.col(key).alias("key"), *(F.col(c).alias(f"kept{i}") for i, c in enumerate(keep))).alias("item"), F.col(digest).alias("digest"))
    groups = _layers(_ranked(leaves, "item.key", f"{folder}/rows"), levels, f"{folder}/groups")

    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("item"), "digest")
    dataset = _layers(_ranked(subroots, "item", f"{folder}/subroots"), levels, f"{folder}/dataset")
    root = dataset[-1].select("tree", "first", F.array("digest").alias("tops"), F.array().cast(PATH).alias("path"))
    above = _with_paths(dataset, levels, root).select(
        F.col("item").alias("tree"), F.lit(0).cast("long").alias("first"), F.concat(F.array("digest"), "tops").alias("tops"), "path")
    return _with_paths(groups, levels, above).select(
        F.col("item.key").alias(key), F.col("digest").alias("leaf"), F.col("tops")[0].alias("subroot"), F.col("tops")[1].alias("root"), "path",
        *(F.col(f"item.kept{i}").alias(c) for i, c in enumerate(keep)))


def checked_copy(docs: DataFrame, copy: str = "copy_text") -> DataFrame:
    """The manifest of ``docs``, and whether the copy of each text, in column ``copy``, still belongs to it.

    A document's row is made of its id, source, language, length and text.
    ``folded_root`` is the root that the copy leads to with the siblings of
    the manifest; it equals ``root`` only if nothing was changed.  Null and
    empty texts differ from each other.
    """
    head = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = docs.select("doc_id", "source", row_digest([*head, F.col("text")]).alias("own"), row_digest([*head, F.col(copy)]).alias("copied"))
    listed = manifest(rows, "doc_id", "source", "own", keep=["copied"])
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    checked = listed.withColumn("folded_root", folded(F.col("copied"), F.col("path")))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
