"""Byte-level BPE of whole texts, with chunks that documents share encoded once.

A rolling hash of the last bytes decides where a text is cut, so a passage is
cut alike wherever it stands.  A first pass over the corpus finds the chunks
that repeat most; they are encoded once and broadcast, bounded in number and
length.  Each task encodes any other chunk when it meets it, and remembers it.

Chunks are then joined again.  The words around a cut may be wrong, as the
encoder could not see across it.  So the last words before the cut and the
first ones after it are encoded anew together, until a word begins where one
of the later chunk does; from there on that chunk's tokens are right.  Where no
word does, as in one longer than a chunk, the chunks are merged and encoded as
one.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, pre_tokenizers

from portwatch.llm.texts import chunks, joined, lists, per_text

# The words that byte-level tokenizers merge within, by the characters that are letters, numbers and white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{0}]+| ?[{1}]+| ?[^{2}{0}{1}]+|[{2}]+(?![^{2}])|[{2}]+"
_split_any = regex.compile(WORDS.format(r"\p{L}", r"\p{N}", r"\s")).findall
# The same for Latin text, in which these characters are few; it takes half the time.
_is_latin = re.compile("[\0-\u024f]*").fullmatch
_split_latin = re.compile(WORDS.format("A-Za-zªµºÀ-ÖØ-öø-\u024f", "0-9²³¹¼½¾", "\t-\r \x85\xa0")).findall

# Where a word ends depends on three characters after its start at most, or one after its end.
# So all words of a text but the last three stay as they are, whatever follows the text.
OPEN_WORDS = 3
# Words after a cut that are encoded anew.
WINDOW_WORDS = 8

# Bytes that decide on a cut, the mean length of a chunk as a power of two, and its least length.
HASHED_BYTES, MEAN_BITS, LEAST = 16, 9, 64
_GEAR = np.random.default_rng(13).integers(0, 2**32, 256, dtype=np.uint32)

# Chunks that are encoded before all others, and the longest of them in bytes.
SHARED_CHUNKS, LONGEST_SHARED = 10_000, 4096

# Texts decoded at a time.
DECODED_ROWS = 500

# Chunks and words remembered by a worker.
REMEMBERED_CHUNKS, REMEMBERED_WORDS = 10_000, 200_000

# Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_CHARACTERS = {b: b for b in _PRINTABLE} | {b: 256 + k for k, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}

# Stands between words that are written as bytes together; no text can hold a lone surrogate.
_BETWEEN = "\ud800"
_BETWEEN_BYTES = _BETWEEN.encode("utf-8", "surrogatepass").decode("latin-1").translate(_CHARACTERS)


def cut_places(data: np.ndarray, starts: np.ndarray) -> list[list[int]]:
    """Where to cut each text of ``data``, its start and end included; ``starts`` are as :func:`joined` returns them."""
    sums = _GEAR[data]
    for n in (1, 2, 4, 8):
        # Each place's sum now covers twice as many bytes, shifted by their distance.
        sums[n:] += sums[:-n] << np.uint32(n)
    places = np.flatnonzero(sums[:-1] >> np.uint32(32 - MEAN_BITS) == 0) + 1
    places = places[data[places] & 0xC0 != 0x80]
    out = []
    for a, b in zip(starts.tolist(), (starts[1:] - 1).tolist()):
        row = [a]
        for p in places[slice(*np.searchsorted(places, [a + HASHED_BYTES, b - LEAST + 1]))].tolist():
            if p - row[-1] >= LEAST:
                row.append(p)
        out.append([*row, b] if b > a else [a])
    return out


def _chunked(texts: pa.Array) -> list[list[bytes]]:
    data, starts = joined(texts)
    raw = data.tobytes()
    return [[raw[a:b] for a, b in zip(row, row[1:])] for row in cut_places(data, starts)]


def split_words(text: str) -> list[str]:
    return (_split_latin if _is_latin(text) else _split_any)(text)


@dataclass(slots=True)
class Chunk:
    """An encoded chunk: packed token ids, the number of words, and the lengths of the first and last ones in characters and ids."""

    text: bytes
    ids: bytes
    words: int
    head: tuple[int, ...]
    head_ids: tuple[int, ...]
    tail: int
    tail_ids: int


class Encoder:
    """Texts to lists of token ids, the same as the tokenizer gives for each text in one piece."""

    def __init__(self, tokenizer: str, shared: dict[bytes, Chunk] | None = None):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.normalizer is not None or not isinstance(self.tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel):
            raise ValueError("not a byte-level tokenizer")
        self.special = {t.content: _packed([i]) for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.parts = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")").split
        self.shared = shared or {}
        self.chunks: dict[bytes, Chunk] = {}
        self.words: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        if len(self.words) > REMEMBERED_WORDS:
            # Common words are met early, so the first half is worth keeping.
            self.words = dict(islice(self.words.items(), REMEMBERED_WORDS // 2))
        new = [w for w in words if w not in self.words]
        if not new:
            return
        merge = self.tokenizer.model.tokenize
        ids, ends = [], [0]
        for word in _BETWEEN.join(new).encode("utf-8", "surrogatepass").decode("latin-1").translate(_CHARACTERS).split(_BETWEEN_BYTES):
            ids += [t.id for t in merge(word)]
            ends.append(4 * len(ids))
        packed = _packed(ids)
        self.words.update(zip(new, [packed[a:b] for a, b in pairwise(ends)]))

    def encode_chunks(self, texts: list[bytes]) -> list[Chunk]:
        rows, out = [split_words(t.decode()) for t in texts], []
        self._learn(set().union(*rows))
        for text, words in zip(texts, rows):
            ids = [self.words[w] for w in words]
            tail, tail_ids = (sum(map(len, x[-OPEN_WORDS:])) for x in (words, ids))
            head, head_ids = (tuple(map(len, x[:WINDOW_WORDS])) for x in (words, ids))
            out.append(Chunk(text, b"".join(ids), len(words), head, head_ids, tail, tail_ids))
        return out

    def _border(self, left: Chunk, right: Chunk) -> tuple[bytes, int] | None:
        """The right ids from the left chunk's last words on, up to a word of the right chunk, and which word that is."""
        words = split_words(left.text.decode()[-left.tail :] + right.text.decode()[: sum(right.head)])
        borders = {at: k for k, at in enumerate(accumulate(right.head, initial=left.tail))}
        for k, at in enumerate(accumulate(map(len, words[:-OPEN_WORDS]), initial=0)):
            if at in borders:
                if any(w not in self.words for w in words[:k]):
                    self._learn(set(words[:k]))
                return b"".join(self.words[w] for w in words[:k]), borders[at]
        return None

    def _join(self, row: list[Chunk]) -> bytes:
        """The ids of a text from its chunks."""
        out, left, skip, at, more = [], row[0], 0, 1, 1
        while at < len(row):
            # Words of the left chunk before ``skip`` are done; its last ones are still open.
            border = self._border(left, row[at]) if skip <= left.words - OPEN_WORDS else None
            if border:
                out += left.ids[sum(left.head_ids[:skip]) : len(left.ids) - left.tail_ids], border[0]
                left, skip, at, more = row[at], border[1], at + 1, 1
            else:
                rest = left.text.decode()[sum(left.head[:skip]) :].encode()
                left = self.encode_chunks([rest + b"".join(c.text for c in row[at : at + more])])[0]
                skip, at, more = 0, at + more, 2 * more
        return b"".join([*out, left.ids[sum(left.head_ids[:skip]) :]])

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        rows = _chunked(pa.array(texts, pa.string()))
        if len(self.chunks) > REMEMBERED_CHUNKS:
            self.chunks = {}
        new = [c for c in set().union(*rows) if c not in self.chunks and c not in self.shared]
        met = dict(zip(new, self.encode_chunks(new)))
        self.chunks |= met
        return [self._join([self.shared.get(c) or self.chunks[c] for c in row]) if row else b"" for row in rows]

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        # Special tokens are cut out first, as the tokenizer does; what lies between them is encoded on its own.
        parts = [self.parts(t) if t and self.special else [t] for t in texts.to_pylist()]
        between = iter(self._encode([p for row in parts for p in row[::2]]))
        packed = [b"".join(self.special[p] if k % 2 else next(between) for k, p in enumerate(row)) for row in parts]
        return [lists(np.frombuffer(b"".join(packed), np.int32), np.array([len(p) // 4 for p in packed], np.int64))]


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks that a task meets more than once, each when it comes again, with how often it was met until then."""
    met: Counter[int] = Counter()
    for batch in batches:
        for part in chunks(batch, "text"):
            again = Counter()
            for c in (c for row in _chunked(part.column("text")) for c in row if len(c) <= LONGEST_SHARED):
                met[hash(c)] += 1
                if met[hash(c)] > 1:
                    again[c] += 1 + (met[hash(c)] == 2)
            yield pa.RecordBatch.from_pydict({"chunk": pa.array(list(again), pa.binary()), "n": pa.array(list(again.values()), pa.int64())})


def shared_chunks(docs: DataFrame, tokenizer: str, text: str = "text") -> dict[bytes, Chunk]:
    """The chunks whose repeats hold most text, encoded; at most ``SHARED_CHUNKS`` of them."""
    repeats = docs.select(F.col(text).alias("text")).mapInArrow(_repeated, "chunk binary, n long").groupBy("chunk").agg(F.sum("n").alias("n"))
    most = repeats.orderBy(F.desc(F.col("n") * F.octet_length("chunk")), "chunk").limit(SHARED_CHUNKS).collect()
    texts = [bytes(r["chunk"]) for r in most]
    return dict(zip(texts, Encoder(tokenizer).encode_chunks(texts)))


@dataclass
class Setup:
    """What tasks share; all tasks of a worker process use one encoder and find in it what earlier ones remembered."""

    tokenizer: str
    shared: dict[bytes, Chunk]

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.tokenizer, self.shared)


def encode(docs: DataFrame, file: str, text: str = "text", to: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as column ``to``, an array of whole numbers; null texts have none.

    ``file`` is a byte-level tokenizer's JSON file, read by the session that
    calls this.  Its special tokens count as such where a text holds them;
    none are added.
    """
    with open(file, encoding="utf-8") as source:
        tokenizer = source.read()
    shared = docs.sparkSession.sparkContext.broadcast(Setup(tokenizer, shared_chunks(docs, tokenizer, text)))
    return per_text(docs, text, lambda: shared.value.encoder, [T.StructField(to, T.ArrayType(T.IntegerType()))], docs.columns)


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """What each token id stands for."""
    byte_of = {c: b for b, c in _CHARACTERS.items()}
    special = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    names = {i: name for name, i in tokenizer.get_vocab(with_added_tokens=False).items() if i not in special}
    found = special | {i: bytes(byte_of[ord(c)] for c in name) for i, name in names.items()}
    return [found.get(i, b"") for i in range(max(found) + 1)]


def decode(docs: DataFrame, file: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the text that the token ids of column ``ids`` stand for, special tokens included; it is empty for null.

    Bytes that are not valid UTF-8, as in a part of a text, become replacement
    characters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(token_bytes(Tokenizer.from_file(file)))
    columns = [c for c in docs.columns if c != to]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            for at in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(at, DECODED_ROWS)
                rows = part.column(ids).fill_null([])
                ends = np.append(0, np.cumsum(rows.value_lengths().to_numpy()))
                # The bytes of all tokens in a row are those of the texts in a row.
                found = tokens.take(rows.flatten())
                byte = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1)[ends] if len(found) else ends
                data = found.buffers()[2].to_pybytes() if len(found) else b""
                texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(byte.tolist(), byte[1:].tolist())]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), pa.array(texts, pa.string())], names=[*columns, to])

    return docs.mapInArrow(run, T.StructType([*(docs.schema[c] for c in columns), T.StructField(to, T.StringType())]))
