from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from portwatch.llm import manifests
from tests.llm.made_up import SCHEMA, texts


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grown(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels: list[list[str]], i: int) -> list[tuple[str, str]]:
    out = []
    for nodes in levels[:-1]:
        start = i - i % 3
        out.append(("".join(nodes[start:i]), "".join(nodes[i + 1 : start + 3])))
        i //= 3
    return out


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_equals_trees_built_level_by_level(spark, levels):
    # Sources of very different sizes, with none, an empty one and one that sorts after all ASCII names.
    sources = [None, "", "b", "a", "é", *["big"] * 15]
    rows = [(i * 7 % 1000, t, None if i % 5 else "xa", sources[i % 20], len(t or "") if i % 3 else None) for i, t in enumerate(texts() * 3)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    own = manifests.row_digest([F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    found = manifests.manifest(docs.withColumns({"own": own, "item": F.lit(1)}), "doc_id", "source", "own", ["item"], levels)
    got = {r["doc_id"]: r for r in found.withColumn("folded", manifests.folded(F.col("leaf"), F.col("path"))).collect()}
    assert len(got) == len(rows)

    by_source: dict = {}
    for i, text, lang, source, n in sorted(rows, key=lambda r: r[0]):
        by_source.setdefault(source, []).append((i, row(i, source, lang, n, text)))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: grown([leaf for _, leaf in by_source[s]]) for s in order}
    top = grown([trees[s][-1][0] for s in order])
    for k, source in enumerate(order):
        for at, (i, leaf) in enumerate(by_source[source]):
            r = got[i]
            assert (r["leaf"], r["subroot"], r["root"], r["folded"], r["item"]) == (leaf, trees[source][-1][0], top[-1][0], top[-1][0], 1)
            assert [tuple(s) for s in r["path"]] == siblings(trees[source], at) + siblings(top, k)


def test_changed_copies_are_found(spark):
    rows = [(1, "a\nb", None, "x", 3), (2, "a\nb", None, "x", 3), (3, None, None, None, None), (4, "", None, None, 0)]
    copies = spark.createDataFrame([(1, "a\nb"), (2, "ab"), (3, None), (4, None)], "doc_id long, copy_text string")
    checked = manifests.checked_copy(spark.createDataFrame(rows, SCHEMA).join(copies, "doc_id"))
    assert {r["doc_id"]: r["verified"] for r in checked.collect()} == {1: True, 2: False, 3: True, 4: False}


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(9, "t", "l", "s", 1)], SCHEMA).withColumn("copy_text", F.col("text"))
    r = manifests.checked_copy(one).first()
    assert r["leaf"] == r["subroot"] == r["root"] == r["folded_root"] == row(9, "s", "l", 1, "t") and r["proof_sha256"] == digest("")
    assert manifests.checked_copy(one.limit(0)).count() == 0
