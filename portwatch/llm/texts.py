"""Texts inside Spark tasks: bounded chunks of Arrow batches, their words and 64-bit hashes.

Operators that need more than SQL functions work on chunks of whole texts.
A chunk holds about ``CHUNK_BYTES`` of text, whatever the sizes of the Arrow
batches, so a task's memory does not grow with its partition; only a single
text longer than that makes a larger chunk.  Words are runs of bytes of one
class.  Both classes used here keep every non-ASCII byte, so they can be cut
and hashed as bytes without decoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

CHUNK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_GRAM = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def _byte_class(letters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[128:] = True
    table[[ord(c) for c in letters]] = True
    return table


# Letters, digits and all non-ASCII characters of lower-cased text.
PLAIN_WORDS = _byte_class("abcdefghijklmnopqrstuvwxyz0123456789")
# Everything but ASCII white space.
SPACED_WORDS = np.ones(256, bool)
SPACED_WORDS[[9, 10, 11, 12, 13, 32]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling hash's odd base and of its inverse, for at least ``n`` positions."""
    return _powers(1 << max(20, int(n).bit_length()))


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes with a line feed after each, and where each text starts (one more entry at the end)."""
    parts = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    starts = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=starts[1:])
    return np.frombuffer(b"\n".join([*parts, b""]), np.uint8), starts


def byte_sums(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the bytes from each start to each end; equal bytes have equal hashes wherever they stand."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    return lambda starts, ends: (total[ends] - total[starts]) * down[starts]


@dataclass
class Words:
    """Words of a chunk: text ``d`` has those from ``first[d]`` to ``first[d + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The number of the text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def words(texts: pa.Array, kind: np.ndarray) -> Words:
    """Cut lower-cased (A-Z only) texts into runs of bytes of ``kind``; null texts have no words."""
    data, text_starts = joined(texts)
    data = LOWER[data]
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = kind[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    return Words(mix(byte_sums(data)(starts, ends)), np.searchsorted(starts, text_starts))


def grams(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` consecutive words within a text, and the number of the first word of each."""
    size = len(w.hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = w.hashes[:size].copy()
    for k in range(1, n):
        h = h * _GRAM + w.hashes[k : k + size]
    at = np.arange(size)
    ok = at + n <= np.repeat(w.first[1:], w.counts)[:size]
    return mix(h[ok]), at[ok]


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about ``limit`` bytes of text each."""
    if not batch.num_rows:
        return
    sizes = np.array([len(t or b"") for t in batch.column(column).cast(pa.binary()).to_pylist()], np.int64)
    part = (np.cumsum(sizes) - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def per_text(
    df: DataFrame,
    text: str,
    make: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    fields: list[T.StructField],
    keep: list[str],
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Add columns computed from the texts of one chunk of ``limit`` bytes at a time, without a shuffle.

    ``make`` runs once per task and returns the function from a chunk's texts
    to the arrays of ``fields``.  The result has the columns of ``keep``
    (those that ``fields`` names again are replaced) and then ``fields``.
    """
    new = {f.name for f in fields}
    keep = [c for c in keep if c not in new]
    schema = T.StructType([*(df.schema[c] for c in keep), *fields])
    names = [*keep, *(f.name for f in fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for part in chunks(batch, text, limit):
                out = function(part.column(text))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *out], names=names)

    return df.select(*dict.fromkeys([*keep, text])).mapInArrow(run, schema)


def lists(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.Array:
    """A list array whose rows take ``counts`` values each, in order."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values if isinstance(values, pa.Array) else pa.array(values))
