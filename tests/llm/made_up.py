"""Small made-up tables for the training-data tests, odd rows included."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
PLAIN = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SPACED = re.compile("[^\x20\x09-\x0d]+")


def plain_words(text: str | None) -> list[str]:
    return PLAIN.findall((text or "").translate(LOWER))


def spaced_words(text: str | None) -> list[str]:
    return SPACED.findall((text or "").translate(LOWER))


def sentence(rng: random.Random, n: int) -> str:
    words = "ab cd ef gh ij kl mn op qr st uv wx yz the of and Ü é 中文 7".split()
    return " ".join(rng.choice(words) + rng.choice(["", "", ",", "."]) for _ in range(n))


def texts(seed: int = 1) -> list[str | None]:
    """Texts with exact and near copies, shared passages, ties, odd characters, and null, empty and very long ones."""
    rng = random.Random(seed)
    base = [sentence(rng, rng.randint(1, 120)) for _ in range(25)]
    near = [t + " one more ending" for t in base[:8]] + [t.replace("the", "The", 3) for t in base[8:12]]
    passage = sentence(rng, 60)
    shared = [f"{sentence(rng, 9)} {passage} {sentence(rng, 5)}" for _ in range(4)]
    odd = [None, "", " \n\t ", "a", "A b", "a b c", "\x00\x1f 😀  　x", "x" * 900, "aa " * 3000, sentence(rng, 9000)]
    return base + near + shared + odd + base[:5] + [base[0]] * 30


def documents(spark, rows: list[str | None] | None = None):
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(rows)], SCHEMA).repartition(3)


def root_of(spark, folder, **tables) -> str:
    """A folder of Parquet tables as the jobs read them."""
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def groups(pairs, nodes) -> dict:
    """The smallest node reachable from each node."""
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}
