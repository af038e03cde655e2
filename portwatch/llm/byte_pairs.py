"""Byte-level BPE with a rank vocabulary, run by a SentencePiece model made from it.

A rank file lists byte strings in the order in which they were merged.  It
becomes a SentencePiece BPE model without training: each byte string is
written with one character per byte and scored by its negative rank, so the
model always merges the pair of lowest rank, and normalisation is off.  Texts
are cut by the vocabulary's split pattern first; each piece that is a token
itself keeps that id, any other goes through the model.
"""

from __future__ import annotations

import base64
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from portwatch.llm.texts import per_text

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Different pieces remembered per task between chunks.
REMEMBERED = 300_000

# One character for each byte, none of them white space.
_AS_CHARACTERS = {b: 0x100 + b for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64, space, rank), by rank."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranked[i] for i in range(len(ranked))]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, whole number or 32-bit float."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    if isinstance(value, int):
        return _number(number << 3) + _number(value)
    return _number(number << 3 | 2) + _number(len(value)) + value


def _number(n: int) -> bytes:
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def _characters(token: bytes) -> str:
    return token.decode("latin-1").translate(_AS_CHARACTERS)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model that merges as the ranks say; the id after the last rank is unknown."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, _field(1, _characters(t).encode()) + _field(2, -float(r)) + _field(3, normal)) for r, t in enumerate(tokens)]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    none = 2**64 - 1
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens)) + _field(41, none) + _field(42, none) + _field(43, none)
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


class Encoder:
    """Texts to token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, tokens: list[bytes], pattern: str):
        import regex
        from sentencepiece import SentencePieceProcessor

        self.split = regex.compile(pattern).findall
        self.model = SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.whole = {t: struct.pack("<I", i) for i, t in enumerate(tokens)}
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        rest = []
        for p in pieces:
            if (token := self.whole.get(p.encode())) is not None:
                self.known[p] = token
            else:
                rest.append(p)
        for p, ids in zip(rest, self.model.encode([_characters(p.encode()) for p in rest], num_threads=1)):
            self.known[p] = struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        pieces = [self.split(t) if t else [] for t in texts.to_pylist()]
        different = set().union(*pieces)
        if len(self.known) > REMEMBERED:
            self.known = {}
        self._learn(different - self.known.keys())
        return [pa.array([b"".join(map(self.known.__getitem__, p)) for p in pieces], pa.binary())]


class Decoder:
    """Packed token ids back to the bytes that they stand for."""

    def __init__(self, tokens: list[bytes]):
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.size) - self.size

    def __call__(self, packed: pa.Array) -> list[pa.Array]:
        return [pa.array([self._decode(p) for p in packed.to_pylist()], pa.binary())]

    def _decode(self, packed: bytes | None) -> bytes:
        ids = np.frombuffer(packed or b"", "<u4")
        size = self.size[ids]
        ends = np.cumsum(size)
        if not len(ids):
            return b""
        at = np.repeat(self.start[ids] - (ends - size), size) + np.arange(ends[-1])
        return self.data[at].tobytes()


def encode(docs: DataFrame, tokens: list[bytes], pattern: str = SPLIT_PATTERN, text: str = "text", to: str = "tokens") -> DataFrame:
    """Add the token ids of each whole text as binary column ``to``, without special tokens.

    The ids are packed as little-endian unsigned 32-bit integers, ready for
    ``numpy.frombuffer(row.tokens, "<u4")``.  A null text has no tokens, like
    an empty one.  The vocabulary is broadcast; its size does not depend on
    the data.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokens)
    return per_text(docs, text, lambda: Encoder(shared.value, pattern), [T.StructField(to, T.BinaryType())], docs.columns)


def decode(docs: DataFrame, tokens: list[bytes], packed: str = "tokens", to: str = "decoded") -> DataFrame:
    """Add the bytes that the packed ids of column ``packed`` stand for; none for null."""
    shared = docs.sparkSession.sparkContext.broadcast(tokens)
    return per_text(docs, packed, lambda: Decoder(shared.value), [T.StructField(to, T.BinaryType())], docs.columns)


def round_trip(docs: DataFrame, tokens: list[bytes], pattern: str = SPLIT_PATTERN, text: str = "text", to: str = "tokens", back: str = "decoded") -> DataFrame:
    """What :func:`encode` and then :func:`decode` add, in one pass and one worker per task."""
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    def both():
        encoder, decoder = Encoder(shared.value, pattern), Decoder(shared.value)

        def run(texts: pa.Array) -> list[pa.Array]:
            packed = encoder(texts)
            return [*packed, *decoder(packed[0])]

        return run

    return per_text(docs, text, both, [T.StructField(to, T.BinaryType()), T.StructField(back, T.BinaryType())], docs.columns)
