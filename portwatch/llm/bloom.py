"""Blocked Bloom filters over 64-bit keys, built by Spark and probed with numpy.

The filter is cut into segments, and a segment into blocks of 512 bits, one
cache line each; all bits of a key lie in one block.  Spark gathers the keys of
a segment and sets its bits in one task; only the finished bit arrays pass
through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portwatch.llm.texts import mix

SEGMENT_BYTES = 1 << 17
BLOCK_BYTES = 64
PROBES = 7


def _bits(keys: np.ndarray, first: np.ndarray | int, blocks: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """For each key the first word of its block, and a number whose 9-bit pieces are its places in the block."""
    h = mix(keys ^ np.uint64(0x5851F42D4C957F2D))
    return (first + (h % np.asarray(blocks, np.uint64)).astype(np.int64)) * 8, mix(h)


def has_keys(words: np.ndarray, keys: np.ndarray, first: np.ndarray | int, blocks: np.ndarray | int) -> np.ndarray:
    """Whether each key may be in the segment that has ``blocks`` blocks of ``words`` from block ``first`` on."""
    word, places = _bits(keys, first, blocks)
    found = np.ones(len(keys), bool)
    for _ in range(PROBES):
        place = (places & np.uint64(511)).astype(np.int64)
        found &= (words[word + (place >> 6)] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1
        places = places >> np.uint64(9)
    return found


def segment_bits(keys: np.ndarray, blocks: int = SEGMENT_BYTES // BLOCK_BYTES) -> bytes:
    """The bit array of one segment with these keys."""
    words = np.zeros(blocks * BLOCK_BYTES // 8, np.uint64)
    word, places = _bits(keys, 0, blocks)
    for _ in range(PROBES):
        place = (places & np.uint64(511)).astype(np.int64)
        np.bitwise_or.at(words, word + (place >> 6), np.uint64(1) << (place & 63).astype(np.uint64))
        places = places >> np.uint64(9)
    return words.tobytes()


@dataclass
class BloomFilter:
    """The bits of ``segments`` segments of one size; a key's remainder chooses its segment."""

    words: np.ndarray
    segments: int

    def __contains__(self, key: int) -> bool:
        return bool(self.has(np.array([key]).astype(np.uint64))[0])

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may have been added."""
        blocks = SEGMENT_BYTES // BLOCK_BYTES
        return has_keys(self.words, keys, keys.view(np.int64) % self.segments * blocks, blocks)


def segments_for(keys: int, bits_per_key: float, max_bytes: int | None = None) -> int:
    """How many segments give each key ``bits_per_key`` bits, within ``max_bytes`` altogether if given."""
    wanted = int(keys * bits_per_key / 8 / SEGMENT_BYTES) + 1
    return wanted if max_bytes is None else max(1, min(wanted, max_bytes // SEGMENT_BYTES))


def build_filter(rows: DataFrame, key: str, segments: int) -> BloomFilter:
    """A filter of the rows' keys."""
    def build(table: pa.Table) -> pa.Table:
        segment = int(table.column("segment")[0].as_py())
        return pa.table({"segment": [segment], "bits": pa.array([segment_bits(table.column(0).to_numpy().view(np.uint64))], pa.binary())})

    grouped = rows.where(F.col(key).isNotNull()).select(key, F.pmod(key, F.lit(segments)).alias("segment"))
    built = grouped.groupBy("segment").applyInArrow(build, "segment long, bits binary")
    words = np.zeros((segments, SEGMENT_BYTES // 8), np.uint64)
    for row in built.toLocalIterator():
        words[row.segment] = np.frombuffer(row.bits, np.uint64)
    return BloomFilter(words.ravel(), segments)
