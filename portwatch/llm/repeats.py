"""Removing long byte strings that repeat anywhere in the documents.

Every string of the wanted length has an anchor: the half-length piece with
the smallest hash.  Equal strings have equal anchors, so only anchors that
occur again are followed.  If an anchor's whole surroundings occur again, all
of them repeat.  The others mark where a repeat begins or ends.  Their
surroundings are gathered by anchor and indexed: a run-length Burrows-Wheeler
transform with a sampled text position, its neighbour and their common length
at the start of each run.  Between samples the common length falls by one with
each byte, so one pass over the samples streams the longest match of every
position, and matches of the wanted length are marked.

An anchor with very many different surroundings, such as a common line, is not
gathered.  The strings around it are counted by their hashes instead, which
spreads them over all tasks.  Each task first puts equal ones together, so the
rows do not grow with the copies of a common string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portwatch.llm.texts import byte_sums, chunks, joined, mix
from portwatch.sources.storage import new_work_dir

# Text whose anchors are compared in one task, and surroundings indexed together.
_ANCHORED_BYTES, _INDEXED_BYTES = 16 << 20, 1 << 20

# Text whose anchors are found at a time; each byte takes some hundred bytes of memory meanwhile.
_CHUNK_BYTES = 1 << 19

# Different surroundings that one anchor may have before the strings around it are counted instead of gathered.
_CROWD = 2000

# Anchors that a task gathers before it hands them on.
_HELD = 200_000

_SEPARATOR = b"\xff"  # in no UTF-8 text
_PACKED = 21  # bits of a place or rank when three values share one 64-bit number


def _slide(values: np.ndarray, n: int, best) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``n`` neighbouring values."""
    span = 1
    while 2 * span <= n:
        values, span = best(values[:-span], values[span:]), 2 * span
    return best(values[: len(values) - (n - span)], values[n - span :]) if n > span else values


def _find_anchors(texts: pa.Array, length: int):
    """Text number, hash, hash of the surroundings, first byte and last byte of the surroundings for each anchor."""
    data, starts = joined(texts)
    gram, windows = length // 2, length - length // 2 + 1
    if len(data) <= 2 * length:
        data = np.concatenate([data, np.zeros(2 * length, np.uint8)])
    of = byte_sums(data)
    at = np.arange(len(data) - gram + 1)
    hashes = mix(of(at, at + gram))
    smallest = _slide(hashes, windows, np.minimum)
    ends = np.repeat(starts[1:] - 1, np.diff(starts))
    inside = np.zeros(len(smallest), bool)
    n = min(len(ends), len(smallest))
    inside[:n] = at[:n] + length <= ends[:n]
    reach = np.concatenate([np.zeros(windows - 1, np.uint64), np.where(inside, smallest, 0), np.zeros(windows - 1, np.uint64)])
    at = np.flatnonzero((_slide(reach, windows, np.maximum)[: len(hashes)] == hashes) & (hashes > 0))
    text = np.searchsorted(starts, at, side="right") - 1
    first = np.maximum(starts[text], at - (length - gram))
    last = np.minimum(starts[text + 1] - 1, at + length)
    around = mix(of(first, last) + (at - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    # The chosen hashes are the small ones; scrambled again they spread evenly over the tasks.
    return text, mix(hashes[at]), around, at - starts[text], last - starts[text]


_COLUMNS = {"anchor": np.uint64, "around": np.uint64, "id": np.int64, "at": np.int32, "last": np.int32, "again": np.bool_}


def _fold(rows: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Rows in order of anchor and surroundings, one of each; those left out repeat, and so does the one kept."""
    order = np.lexsort((rows["around"], rows["anchor"]))
    rows = {k: v[order] for k, v in rows.items()}
    new = np.append(True, (np.diff(rows["anchor"]) != 0) | (np.diff(rows["around"]) != 0))[: len(order)]
    first = np.flatnonzero(new)
    again = np.diff(np.append(first, len(order))) > 1
    rows["again"][first] |= again
    return rows, new


def _gather(length: int, parts: int):
    def pack(held: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        rows, new = _fold({k: np.concatenate([h[k] for h in held]) for k in _COLUMNS})
        part = ((rows["anchor"] >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        # Of rows left out only the place goes on, as one that repeats.
        rows["around"][~new] = 0
        cuts = [0, *np.flatnonzero(np.diff(part)) + 1, len(part)]
        packed = [[v[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for v in (*rows.values(), new)]
        return pa.RecordBatch.from_arrays(
            [pa.array(part[cuts[:-1]].astype(np.int64)), *(pa.array(p, pa.binary()) for p in packed)],
            names=["part", *_COLUMNS, "new"],
        )

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for piece in chunks(batch, "text", _CHUNK_BYTES):
                text, anchor, around, at, last = _find_anchors(piece.column("text"), length)
                ids = piece.column("id").to_numpy()
                columns = (anchor, around, ids[text], at, last, np.zeros(len(text), bool))
                held.append({name: c.astype(kind) for (name, kind), c in zip(_COLUMNS.items(), columns)})
                size += len(text)
                if size > _HELD:
                    yield pack(held)
                    held, size = [], 0
        if size:
            yield pack(held)

    return run


def _comparer(crowd: int):
    def compare(table: pa.Table) -> pa.Table:
        """Anchors whose surroundings are known to repeat (``anchor`` is null), and those to be looked at with others."""
        rows = {k: np.frombuffer(b"".join(table.column(k).to_pylist()), t).copy() for k, t in (*_COLUMNS.items(), ("new", np.bool_))}
        new = rows.pop("new")
        left_out = {k: v[~new] for k, v in rows.items()}
        rows, kept = _fold({k: v[new] for k, v in rows.items()})
        anchor = np.cumsum(np.diff(rows["anchor"], prepend=rows["anchor"][:1]) != 0)
        different = np.bincount(anchor, kept)[anchor]
        whole, asked = ~kept | rows["again"], kept & (different > 1)
        out = {c: np.concatenate([left_out[c], rows[c][whole], rows[c][asked]]) for c in ("anchor", "id", "at", "last")}
        known = np.arange(len(out["id"])) < len(left_out["id"]) + whole.sum()
        crowded = np.append(np.zeros(known.sum(), bool), different[asked] > crowd)
        anchors = pa.array(out["anchor"].view(np.int64), mask=known)
        return pa.table({"id": out["id"], "at": out["at"], "last": out["last"], "anchor": anchors, "crowded": crowded})

    return compare


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Where each suffix of the byte array begins, in the suffixes' order, by sorting ever longer beginnings."""
    n = len(text)
    present = np.flatnonzero(np.bincount(text, minlength=256))
    code = np.zeros(256, np.int64)
    code[present] = np.arange(len(present)) + 1
    bits = int(len(present)).bit_length()
    depth = 2 * _PACKED // bits
    padded = np.append(code[text], np.zeros(depth, np.int64))
    key = np.zeros(n, np.int64)
    for k in range(depth):
        key = key << bits | padded[k : k + n]
    while True:
        if n < 1 << _PACKED:
            key = np.sort(key << _PACKED | np.arange(n))
            order, key = key & (1 << _PACKED) - 1, key >> _PACKED
        else:
            order = np.argsort(key)
            key = key[order]
        rank = np.cumsum(np.append(1, key[1:] != key[:-1]))
        if rank[-1] == n:
            return order
        by_place = np.zeros(n + depth, np.int64)
        by_place[order] = rank
        key = by_place[:n] << (_PACKED if n < 1 << _PACKED else 32) | by_place[depth : depth + n]
        depth *= 2


def _common_length(text: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes the suffixes from ``a`` and ``b`` share, up to about ``limit``."""
    padded = np.append(text, np.zeros(limit + 16, np.uint8))
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    out, left = np.zeros(len(a), np.int64), np.arange(len(a))
    for k in range(0, limit, 8):
        apart = eight[a[left] + k] ^ eight[b[left] + k]
        ended = apart != 0
        lowest = apart[ended] & (~apart[ended] + np.uint64(1))
        out[left[ended]] = k + np.log2(lowest.astype(float)).astype(np.int64) // 8
        left = left[~ended]
    out[left] = limit
    return out


def repeated_starts(text: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each place occur at another place too; ``ends`` is where each place's piece of text ends."""
    order = suffix_array(text)
    before = text[order - 1].astype(np.int16)
    before[order == 0] = -1
    heads = np.flatnonzero(np.diff(before)) + 1
    sampled, neighbour = order[heads], order[heads - 1]
    shared = _common_length(text, sampled, neighbour, int((ends - np.arange(len(text))).max()))
    sampled, neighbour, shared = np.append(sampled, order[0]), np.append(neighbour, 0), np.append(shared, 0)
    by_place = np.argsort(sampled)
    sampled, neighbour, shared = sampled[by_place], neighbour[by_place], shared[by_place]
    run = np.diff(np.append(sampled, len(text)))
    away = np.arange(len(text)) - np.repeat(sampled, run)
    longest = np.minimum(np.repeat(shared, run) - away, ends - np.arange(len(text)))
    long = np.flatnonzero(longest >= length)
    marked = np.zeros(len(text), bool)
    marked[long] = marked[(np.repeat(neighbour, run) + away)[long]] = True
    return marked


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Document, first byte and text of the pieces, with those that overlap in a document put together."""
    ids, first, texts = [], [], []
    rows = table.select(["id", "first", "piece"]).sort_by([("id", "ascending"), ("first", "ascending")])
    for i, a, piece in zip(*(c.to_pylist() for c in rows.columns)):
        if ids and ids[-1] == i and a <= first[-1] + len(texts[-1]):
            texts[-1] += piece[first[-1] + len(texts[-1]) - a :]
        else:
            ids.append(i)
            first.append(a)
            texts.append(piece)
    return np.array(ids, np.int64), np.array(first, np.int64), texts


def _index(length: int):
    def run(table: pa.Table) -> pa.Table:
        # Pieces of one anchor stay together; a task indexes about _INDEXED_BYTES of them at a time.
        table = table.sort_by("anchor")
        anchor = table.column("anchor").to_numpy()
        size = np.cumsum([len(p) for p in table.column("piece").to_pylist()])
        part = (size // _INDEXED_BYTES)[np.searchsorted(anchor, anchor)]
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        return pa.concat_tables([search(table.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])])

    def search(table: pa.Table) -> pa.Table:
        ids, first, pieces = _merged(table)
        size = np.array([len(p) + 1 for p in pieces], np.int64)
        starts = np.cumsum(size) - size
        text = np.frombuffer(_SEPARATOR.join([*pieces, b""]), np.uint8)
        marked = repeated_starts(text, np.repeat(starts + size - 1, size), length)
        edges = np.flatnonzero(np.diff(marked.astype(np.int8), prepend=0, append=0))
        begin, end = edges[::2], edges[1::2] - 1 + length
        own = np.searchsorted(starts, begin, side="right") - 1
        shift = first[own] - starts[own]
        first, last = (begin + shift).astype(np.int32), (end + shift).astype(np.int32)
        return pa.table({"id": ids[own], "first": first, "last": last})

    return run


def _cut_out(batches, length: int):
    """The surroundings asked for, out of their documents."""
    for batch in batches:
        rows = []
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for i, text, asked in zip(batch.column("id").to_pylist(), texts, batch.column("asked").to_pylist()):
            for a in asked:
                first = max(0, a["at"] - (length - length // 2))
                rows.append((i, first, a["anchor"], text[first : a["last"]]))
        ids, first, anchor, piece = zip(*rows) if rows else ([], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(first, pa.int32()), pa.array(anchor, pa.int64()), pa.array(piece, pa.binary())],
            names=["id", "first", "anchor", "piece"],
        )


def _strings_around(batches, length: int):
    """The strings of ``length`` bytes around the anchors asked for, each told by its hash.

    Equal strings that a task meets are put together, so a common one gives
    one row however often it occurs.  ``again`` says whether it was met more
    than once; the places where it stands then follow as spans, in rows
    without a ``string``.
    """
    def pack(held: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids = np.repeat(np.array([i for i, *_ in held], np.int64), [len(first) for _, first, _ in held])
        first, hashes = (np.concatenate([h[k] for h in held]) for k in (1, 2))
        _, one, which, n = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        places = np.flatnonzero(n[which] > 1)
        # Strings that begin no more than their length apart leave no gap, so they make one span.
        gap = (np.diff(ids[places]) != 0) | (np.diff(first[places]) > length)
        begin, end = places[np.append(True, gap)[: len(places)]], places[np.append(gap, True)[: len(places)]]
        rows = np.concatenate([one, begin])
        known = np.arange(len(rows)) >= len(one)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[rows]), pa.array(first[rows].astype(np.int32)), pa.array((first[np.concatenate([one, end])] + length).astype(np.int32)),
             pa.array(hashes[rows].view(np.int64), mask=known), pa.array(np.append(n > 1, known[len(one) :]))],
            names=["id", "first", "last", "string", "again"])

    held, size = [], 0
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for i, text, asked in zip(batch.column("id").to_pylist(), texts, batch.column("asked").to_pylist()):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            first = np.unique(np.concatenate([
                np.arange(max(0, a["at"] - (length - length // 2)), a["last"] - length + 1) for a in asked]))
            for part in np.split(first, np.flatnonzero(np.diff(first // _CHUNK_BYTES)) + 1):
                at = part - part[0]
                held.append((i, part, mix(byte_sums(data[part[0] : part[-1] + length])(at, at + length))))
                size += len(part)
                if size > _HELD:
                    yield pack(held)
                    held, size = [], 0
    if size:
        yield pack(held)


_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def _remove(batches):
    for batch in batches:
        spans, kept = [], []
        marks = batch.column("marks")
        first, last = (marks.flatten().field(c).to_numpy() for c in (0, 1))
        n = np.append(0, np.cumsum(np.diff(marks.offsets.to_numpy())))
        for k, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
            text = text or b""
            order = np.argsort(first[n[k] : n[k + 1]], kind="stable")
            begin, end = first[n[k] : n[k + 1]][order], np.maximum.accumulate(last[n[k] : n[k + 1]][order])
            new = np.append(True, begin[1:] > end[:-1])[: len(begin)]
            begin, end = begin[new].tolist(), end[np.append(new[1:], True)[: len(end)]].tolist()
            spans.append([{"first": a, "last": b} for a, b in zip(begin, end)])
            kept.append(b"".join(text[a:b] for a, b in zip([0, *end], [*begin, len(text)])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(spans, _SPANS), pa.array(kept, pa.binary())],
            names=["id", "removed", "kept"],
        )


def remove_repeats(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``removed`` (spans of bytes) and ``kept`` (the other bytes) of every text.

    A byte is removed if a string of ``length`` bytes that covers it begins at
    another place too, in this or another text.  All texts are judged as
    given, so each copy loses it.  A null text is empty, and texts shorter
    than ``length`` keep all their bytes.  Keys are whole numbers, unique and
    not null.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    path = new_work_dir(spark, "repeats")
    columns = ", ".join(f"{c} binary" for c in (*_COLUMNS, "new"))
    packed = docs.mapInArrow(_gather(length, size // _ANCHORED_BYTES + 1), f"part long, {columns}")
    packed.groupBy("part").applyInArrow(_comparer(_CROWD), "id long, at int, last int, anchor long, crowded boolean").write.parquet(f"{path}/anchors")
    found = spark.read.parquet(f"{path}/anchors")

    def with_asked(anchors: DataFrame) -> DataFrame:
        return docs.join(anchors.groupBy("id").agg(F.collect_list(F.struct("anchor", "at", "last")).alias("asked")), "id")

    asked = found.where("anchor is not null")
    few, many = (asked.where(F.col("crowded") == crowded) for crowded in (False, True))
    blocks = few.count() * 3 * length // 2 // _INDEXED_BYTES + 1
    pieces = with_asked(few).mapInArrow(lambda batches: _cut_out(batches, length), "id long, first int, anchor long, piece binary")
    ends = pieces.groupBy(F.pmod("anchor", F.lit(blocks))).applyInArrow(_index(length), "id long, first int, last int")

    first = F.greatest(F.lit(0), F.col("at") - (length - length // 2)).alias("first")
    spans = found.where("anchor is null").select("id", first, "last").union(ends)
    if not many.isEmpty():
        columns = "id long, first int, last int, string long, again boolean"
        with_asked(many).mapInArrow(lambda batches: _strings_around(batches, length), columns).write.parquet(f"{path}/strings")
        strings = spark.read.parquet(f"{path}/strings")
        # A string has one row for each time that a task handed on what it held; those met again there have their spans.
        places = F.collect_list(F.when(~F.col("again"), F.struct("id", "first")))
        elsewhere = strings.where("string is not null").groupBy("string").agg(F.count("*").alias("n"), places.alias("places")).where("n > 1")
        spans = spans.union(strings.where("string is null").select("id", "first", "last")).union(
            elsewhere.select(F.inline("places")).groupBy("id", F.floor(F.col("first") / length)).agg(
                F.min("first").alias("first"), (F.max("first") + length).alias("last")).select("id", "first", "last"))
    marks = spans.groupBy("id").agg(F.collect_set(F.struct("first", "last")).alias("marks"))
    none = F.array().cast("array<struct<first:int,last:int>>")
    marked = docs.join(marks, "id", "left").select("id", "text", F.coalesce("marks", none).alias("marks"))
    return marked.mapInArrow(_remove, "id long, removed array<struct<first:long,last:long>>, kept binary").withColumnRenamed("id", key)
