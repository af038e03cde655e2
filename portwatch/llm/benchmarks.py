"""Benchmark decontamination: verbatim passages of test items in training documents.

The training texts are cut into shards inside Spark's tasks.  Each shard gets
a suffix array over its words, every different suffix of the test items is
looked up in it by binary search, and neighbouring hits grow into the longest
matches.  Words that no test item uses are one and the same separator: a match
cannot reach across one, so suffixes that meet one too soon are left out of
the array.  No row is shuffled.

A word of a text begins at most one different suffix of each length, so the
hits never outnumber the words much, however often texts and items repeat
themselves or each other.  Runs of hits are found once for all items that
share the same suffixes, and only then listed for each item.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portwatch.llm.texts import PLAIN_WORDS, lists, mix, per_text, words
from portwatch.sources.storage import new_work_dir

# Test text searched for in one pass over the documents; a larger test set takes more passes.
BLOCK_BYTES = 16 << 20

MATCH = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("word", T.LongType()),
    T.StructField("n_words", T.LongType()),
])


class TestSuffixes:
    """The different suffixes of the test items, cut to one window each, as sortable keys.

    Suffixes of one length that stand in the same items make a group; group
    ``g`` has the items ``members[first[g]:first[g + 1]]``.
    """

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int):
        w = words(pa.array(texts, pa.string()), PLAIN_WORDS)
        self.ids, self.depth = ids, window
        self.vocabulary = np.unique(w.hashes)
        size = np.minimum(w.counts, window)
        per_item = np.where(w.counts > 0, w.counts - size + 1, 0)
        item = np.repeat(np.arange(len(ids)), per_item)
        at = np.arange(per_item.sum()) - np.repeat(np.cumsum(per_item) - per_item, per_item) + w.first[item]
        size = size[item]
        self.shortest = int(size.min()) if len(size) else window
        tokens = np.searchsorted(self.vocabulary, w.hashes) + 1
        self.low, one, suffix = np.unique(_keys(tokens, at, size, window), return_index=True, return_inverse=True)
        self.high = _keys(tokens, at[one], size[one], window, pad=0xFFFFFFFF)
        self.size = size[one]

        owners = np.unique(suffix * len(ids) + item)
        suffix, item = owners // max(1, len(ids)), owners % max(1, len(ids))
        start = np.searchsorted(suffix, np.arange(len(self.low) + 1))
        owned_by = np.append(np.uint64(0), np.cumsum(mix(item.astype(np.uint64) + np.uint64(1))))
        same = mix(owned_by[start[1:]] - owned_by[start[:-1]]) + self.size.astype(np.uint64)
        _, one, self.group = np.unique(same, return_index=True, return_inverse=True)
        self.first = np.append(0, np.cumsum(np.diff(start)[one]))
        self.members = item[_ranges(start[one], np.diff(start)[one])]


def _ranges(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The ``n`` numbers from each ``first`` on, one range after the other."""
    return np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())


def _runs(owner: np.ndarray, text: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Join ranges of one owner and text that follow each other without a gap."""
    order = np.lexsort((first, owner))
    owner, text, first, last = owner[order], text[order], first[order], last[order]
    new = np.ones(len(first), bool)
    new[1:] = (np.diff(owner) != 0) | (np.diff(text) != 0) | (first[1:] != last[:-1] + 1)
    begin = np.flatnonzero(new)
    return owner[begin], text[begin], first[begin], last[np.append(begin[1:], len(first))[: len(begin)] - 1]


def _keys(tokens: np.ndarray, at: np.ndarray, size: np.ndarray, depth: int, pad: int = 0) -> np.ndarray:
    """``depth`` tokens from each position, those from ``size`` on replaced by ``pad``, as byte strings in token order."""
    out = np.full((len(at), depth), pad, ">u4")
    for k in range(depth):
        inside = size > k
        out[inside, k] = tokens[at[inside] + k]
    return out.view(f"S{4 * depth}").ravel()


def _search(texts: pa.Array, test: TestSuffixes) -> list[pa.Array]:
    w = words(texts, PLAIN_WORDS)
    near = np.searchsorted(test.vocabulary, w.hashes)
    near[near == len(test.vocabulary)] = 0
    tokens = np.where(test.vocabulary[near] == w.hashes, near + 1, 0) if len(test.vocabulary) else np.zeros(len(near), int)
    stop = np.repeat(w.first[1:], w.counts)
    barrier = np.where(tokens == 0, np.arange(len(tokens)), stop)
    reach = np.minimum.accumulate(barrier[::-1])[::-1] - np.arange(len(tokens))
    suffixes = np.flatnonzero(reach >= test.shortest)
    keys = _keys(tokens, suffixes, reach[suffixes], test.depth)
    order = np.argsort(keys)
    array, keys = suffixes[order], keys[order]
    lo, hi = np.searchsorted(keys, test.low), np.searchsorted(keys, test.high, side="right")
    hit = np.repeat(np.arange(len(lo)), hi - lo)
    at = array[_ranges(lo, hi - lo)]
    text = np.searchsorted(w.first, at, side="right") - 1
    group, text, begin, last = _runs(test.group[hit], text, at, at)
    shared = np.diff(test.first)[group]
    size = np.zeros(len(test.first) - 1, int)
    size[test.group] = test.size
    # All suffixes of an item have one length, so its matches end that many words after the last hit begins.
    of_item = np.zeros(len(test.ids), int)
    of_item[test.members] = np.repeat(size, np.diff(test.first))
    item, text, begin, last = _runs(
        test.members[_ranges(test.first[group], shared)], *(np.repeat(x, shared) for x in (text, begin, last)))
    end = last + of_item[item]
    order = np.lexsort((item, begin, text))
    text, item, begin, end = text[order], item[order], begin[order], end[order]
    found = pa.StructArray.from_arrays(
        [pa.array([test.ids[i] for i in item], pa.string()), pa.array(begin - w.first[text]), pa.array(end - begin)],
        names=MATCH.fieldNames(),
    )
    return [pa.array(w.counts), lists(found, np.bincount(text, minlength=len(texts)))]


def _searcher(test) -> Callable[[], Callable]:
    return lambda: lambda texts: _search(texts, test.value)


def find_matches(
    docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
    item_id: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``doc_words`` and ``matches`` (item_id, first word, length) to every row of ``docs``.

    A match is a longest run of words all of whose windows stand in the test
    item; a window has ``window`` words, or is the whole of a shorter item.
    Words are runs of
    letters, digits and non-ASCII characters, A-Z lower-cased.  Null and
    empty texts have no words and no matches, and so have all documents if
    there are no items.  Items are broadcast in blocks of ``block_bytes``;
    a larger test set is searched for in as many passes.  Each pass but the
    last writes its rows, so only one block is in memory at a time.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("t"))
    total = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    fields = [T.StructField("doc_words", T.LongType()), T.StructField("matches", T.ArrayType(MATCH))]
    found = docs
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "t"), F.lit(blocks)) == block).collect()
        test = spark.sparkContext.broadcast(TestSuffixes([r.id for r in rows], [r.t for r in rows], window))
        before = found.withColumnRenamed("matches", "__earlier") if block else found
        found = per_text(before, text, _searcher(test), fields, before.columns)
        if block:
            found = found.withColumn("matches", F.concat("__earlier", "matches")).drop("__earlier")
        if block < blocks - 1:
            path = new_work_dir(spark, "matches")
            found.write.parquet(path)
            found = spark.read.parquet(path)
            test.destroy()
    return found


def hit_words(matches: str) -> F.Column:
    """How many words of the document lie in at least one match."""
    ranges = F.array_sort(F.transform(matches, lambda m: F.struct(m["word"].alias("first"), (m["word"] + m["n_words"]).alias("end"))))
    none = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n"))

    def add(so_far: F.Column, r: F.Column) -> F.Column:
        end = F.greatest(so_far["end"], r["end"])
        return F.struct(end.alias("end"), (so_far["n"] + end - F.greatest(so_far["end"], r["first"])).alias("n"))

    return F.aggregate(ranges, none, add, lambda total: total["n"])


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` whose texts share no window with a test item."""
    return find_matches(docs, items, window).where(F.size("matches") == 0).select(*docs.columns)
