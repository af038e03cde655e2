"""Names spelt differently: equal to comparing every pair."""

from __future__ import annotations

import random

import pytest

from portwatch.operators.spellings import similar_names, spelling_candidates


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("letters_per_edit", [2, 3, 5])
def test_similar_names_equal_brute_force(spark, letters_per_edit):
    rng = random.Random(letters_per_edit)
    names = {"".join(rng.choice("aab c") for _ in range(rng.randint(1, 12))) for _ in range(90)} | {"springfield", "sprngfeld", "x"}
    got = similar_names(spark.createDataFrame([(n,) for n in names], "name string"), letters_per_edit).collect()
    expected = {(a, b, edits(a, b)) for a in names for b in names if edits(a, b) * letters_per_edit <= max(len(a), len(b))}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_case_accents_and_punctuation_are_no_edits(spark):
    ports = spark.createDataFrame([("SAINT-LOUIS",), ("Zürich",), ("--",), (None,), ("Zürich",)], "a string")
    cities = spark.createDataFrame([("Saint  Louis",), ("Zurich",), ("Zürich",), ("Boston",), ("",)], "b string")
    assert {tuple(r) for r in spelling_candidates({"ports": ports, "cities": cities}).collect()} == {
        ("ports", "SAINT-LOUIS", "cities", "Saint  Louis", 0), ("ports", "Zürich", "cities", "Zurich", 0)}
