"""Language identification with hyperdimensional vectors.

Every letter has a random vector of +1 and -1.  Three neighbouring letters are
bound into one vector: the product of the letters' vectors, shifted by their
places.  A text's vector is the sum of its letter triples, a language's
prototype the sum over its training texts, and the prototype with the largest
cosine names the language.  The cosine's product is taken triple by triple:
the sum over a text's triples of their products with a prototype is the
product of the whole vectors, so no text's vector has to be laid out.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portwatch.llm.texts import chunks, per_text

DIMENSIONS = 2048
UNKNOWN = "und"

# Labelled texts of a language and variety that are enough to tell which scores are usual.
ENOUGH = 50

# Triples whose vectors are laid out at a time.
_BLOCK = 8192


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)])


@lru_cache(maxsize=100_000)
def _letter_vector(code: int) -> np.ndarray:
    """The letter's random vector; 0 stands for any run of other characters."""
    return (np.random.default_rng(code).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1).astype(np.int8)


class Triples:
    """The letter triples of a chunk of texts: different triples per text, with counts."""

    def __init__(self, texts: pa.Array):
        parts = [(t or "").lower() for t in texts.to_pylist()]
        codes = np.frombuffer("\n".join([*parts, ""]).encode("utf-32-le", "replace"), "<u4")
        text = np.repeat(np.arange(len(parts)), [len(p) + 1 for p in parts])
        letter = _is_letter()[codes]
        self.letters = np.bincount(text[letter], minlength=len(parts))
        codes = np.where(letter, codes, 0)
        used = letter.copy()
        used[1:] |= letter[:-1]
        codes, text = codes[used], text[used]
        self.alphabet = np.flatnonzero(np.bincount(codes, minlength=1))
        place = np.zeros(int(self.alphabet[-1]) + 1 if len(self.alphabet) else 1, np.int64)
        place[self.alphabet] = np.arange(len(self.alphabet))
        n = np.int64(max(1, len(self.alphabet)))
        ids = place[codes]
        triple = (ids[:-2] * n + ids[1:-1]) * n + ids[2:]
        keys = np.sort((text[:-2] * n**3 + triple)[text[:-2] == text[2:]])
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        self.count = np.diff(np.append(first, len(keys)))
        self.text, triple = np.divmod(keys[first], n**3)
        order = np.argsort(triple, kind="stable")
        new = np.diff(triple[order], prepend=-1) != 0
        self.different = triple[order][new]
        self.triple = np.empty(len(triple), np.int64)
        self.triple[order] = np.cumsum(new) - 1

    def vectors(self):
        """Blocks of different triples: a slice of their numbers, and their vectors."""
        base = np.array([_letter_vector(int(c)) for c in self.alphabet], np.int8).reshape(-1, DIMENSIONS)
        second, third = np.roll(base, 1, axis=1), np.roll(base, 2, axis=1)
        n = max(1, len(self.alphabet))
        for a in range(0, len(self.different), _BLOCK):
            part = self.different[a : a + _BLOCK]
            yield slice(a, a + len(part)), (base[part // n**2] * second[part // n % n] * third[part % n]).astype(np.float32)


def learn_prototypes(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The prototype of every language in ``lang``, from all rows with a text and a language.

    Each task sums up its own rows and sends one vector per language; the
    result is as large as the number of languages.
    """

    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in chunks(batch, "text"):
                triples = Triples(part.column("text"))
                langs, of = np.unique(np.array(part.column("lang").to_pylist(), object).astype(str), return_inverse=True)
                counts = np.bincount(of[triples.text] * len(triples.different) + triples.triple, triples.count,
                                     len(langs) * len(triples.different)).reshape(len(langs), -1)
                for block, vectors in triples.vectors():
                    for name, total in zip(langs, counts[:, block].astype(np.float32) @ vectors):
                        sums[name] = sums.get(name, 0) + total.astype(float)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array(list(sums), pa.string()), "total": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))}
        )

    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    parts = rows.mapInArrow(run, "lang string, total array<double>").select("lang", F.posexplode("total"))
    totals = parts.groupBy("lang", "pos").agg(F.sum("col").alias("value")).groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("cells"))
    learnt = {r.lang: np.array(r["values"]) for r in totals.select("lang", F.col("cells.value").alias("values")).collect()}
    return {k: v for k, v in sorted(learnt.items()) if np.any(v)}


def _classifier(prototypes: dict[str, np.ndarray]):
    names = np.array([*prototypes, UNKNOWN], object)
    units = np.array([v / np.linalg.norm(v) for v in prototypes.values()], np.float32).reshape(-1, DIMENSIONS)

    def classify(texts: pa.Array) -> list[pa.Array]:
        triples = Triples(texts)
        products = np.zeros((len(triples.different), len(units)))
        for block, vectors in triples.vectors():
            products[block] = vectors @ units.T
        # Different triples' vectors are all but orthogonal, which gives the length of a text's vector.
        squares = np.bincount(triples.text, triples.count.astype(float) ** 2, len(texts))
        length = np.sqrt(DIMENSIONS * squares)
        variety = np.bincount(triples.text, triples.count, len(texts)) ** 2 / np.maximum(squares, 1)
        dots = [np.bincount(triples.text, triples.count * p[triples.triple], len(texts)) for p in products.T]
        cosine = np.array([*dots, np.zeros(len(texts))]) / np.maximum(length, 1)
        best = cosine[:-1].argmax(axis=0) if len(units) else np.full(len(texts), -1)
        best = np.where(triples.letters > 0, best, len(units))
        score = np.clip(cosine[best, np.arange(len(texts))], 0, 1)
        return [pa.array(names[best], pa.string()), pa.array(score), pa.array(variety)]

    return classify


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (cosine, 0 to 1) and ``lang_variety`` to the columns of ``docs``, or to those in ``keep``.

    The variety is the number of equally frequent letter triples that would
    make a vector as long as the text's; it is small for short texts and for
    those that repeat a few words.

    Texts that are null or have no letter are ``und`` with score 0, and so is
    every text if no language was learnt.
    """
    shared = docs.sparkSession.sparkContext.broadcast(prototypes)
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()),
              T.StructField("lang_variety", T.DoubleType())]
    return per_text(docs, text, lambda: _classifier(shared.value), fields, docs.columns if keep is None else keep)


def _variety_class() -> Column:
    return F.floor(2 * F.log2(F.greatest("lang_variety", F.lit(1.0)))).cast("int")


def least_scores(identified: DataFrame, lang: str = "lang") -> dict[str, list[float]]:
    """For each language the least usual score of texts by variety, in two steps for each power of two.

    It is learnt from all labelled texts that :func:`identify` gave their own
    label, and lies three times as far below their median as the lowest
    twentieth does.  Scores rise with the variety, so a step with too few texts
    takes the bound of the next lower one that has enough.  Texts below those
    steps, and languages with few texts, have no bound (0).
    """
    own = identified.where(F.col(lang) == F.col("lang_pred")).groupBy("lang_pred", _variety_class().alias("step")).agg(
        F.count("*").alias("n"), F.percentile_approx("lang_score", [0.05, 0.5], 1000).alias("usual"))
    least: dict[str, list[float]] = {}
    for row in own.where(F.col("n") >= ENOUGH).orderBy("step").collect():
        low, middle = row.usual
        bounds = least.setdefault(row.lang_pred, [0.0] * 64)
        bounds[row.step :] = [max(0.0, middle - 3 * (middle - low))] * (64 - row.step)
    return least


def is_usual(least: dict[str, list[float]]) -> Column:
    """Whether a text that :func:`identify` judged scores like the labelled texts of its language."""
    if not least:
        return F.lit(True)
    bounds = F.create_map(*(x for name, bounds in least.items() for x in (F.lit(name), F.array(*map(F.lit, bounds)))))
    return F.col("lang_score") >= F.coalesce(bounds[F.col("lang_pred")][_variety_class()], F.lit(0.0))
