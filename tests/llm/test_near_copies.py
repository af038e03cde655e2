from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from portwatch.llm import near_copies, vectors
from tests.llm.made_up import documents, groups, sentence, spaced_words, texts


def brute_force(rows, size, percent):
    sets = {}
    for i, text in enumerate(rows):
        w = spaced_words(text)
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if len(w) >= size else ({tuple(w)} if w else set())
    linked = [(a, b) for a, b in combinations(sets, 2)
              if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    component = groups(linked, sets)
    return {i: (len(s), component[i]) for i, s in sets.items()}


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, size, percent):
    rows = texts()
    found = near_copies.near_copy_groups(documents(spark, rows), size, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_force(rows, size, percent)


def test_groups_cut_into_blocks_lose_no_link(spark, monkeypatch):
    # A chain of texts, each a little further from the first: neighbours are linked, the ends are not.
    rng = random.Random(3)
    words = sentence(rng, 150).split()
    rows = []
    for _ in range(40):
        words[rng.randrange(150)] = f"new{rng.random()}"
        rows.append(" ".join(words))
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 600)
    found = near_copies.near_copy_groups(documents(spark, rows), 3, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_force(rows, 3, 85)


def test_one_document_of_each_group_stays_with_all_its_columns(spark):
    docs = documents(spark).withColumns({"n": F.lit(1), "id": F.lit("x"), "bands": F.lit(2)})
    kept = near_copies.drop_near_copies(docs)
    expected = brute_force(texts(), 5, 80)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (_, c) in expected.items() if i == c}
    assert near_copies.drop_near_copies(docs.limit(0)).count() == 0


def test_vector_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE_BYTES", 2000)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    rows = [(centres[i % 12] + rng.normal(scale=0.13, size=16)).tolist() for i in range(90)]
    rows += [rows[0]] * 20 + [[2 * x for x in rows[1]]]
    rows += [[0.0] * 16, None, [1.0] * 15 + [float("nan")], [float("inf")] * 16, [None] * 16, [], [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = vectors.vector_groups(table, 0.95).collect()
    usable = {i: np.array(v) for i, v in enumerate(rows[:111])}
    linked = [(a, b) for a, b in combinations(usable, 2)
              if usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= 0.95]
    component = groups(linked, range(len(rows)))
    n = np.bincount(np.array(linked).ravel(), minlength=len(rows))
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {i: (n[i], component[i]) for i in range(len(rows))}


def test_vectors_are_dealt_into_few_tiles(spark):
    # Each vector is sent to every tile, so their number sets what is shuffled.
    sizes = spark.createDataFrame([(1 << 20,), (64 << 20,), (1 << 30,)], "size long")
    assert [r[0] for r in sizes.select(vectors.tile_count(sizes["size"])).collect()] == [1, 12, 32]
