from __future__ import annotations

from portwatch.llm.benchmarks import find_matches, hit_words, remove_contaminated
from tests.llm.made_up import documents, plain_words, sentence, texts


def items(spark):
    import random

    rng = random.Random(8)
    passage = texts()[38]
    rows = [("i1", " ".join(passage.split()[12:40])), ("i2", sentence(rng, 30)), ("i3", "New3 words"), ("i4", None), ("i5", ""),
            ("i6", passage.upper()), ("i6", passage.upper()), (None, " ".join(passage.split()[20:33]))]
    return spark.createDataFrame(rows, "item_id string, text string"), rows


def test_matches_equal_brute_force_in_one_pass_and_in_many(spark):
    rows = [*texts(), "some New3! words here", "new3 word"]
    table, tests = items(spark)
    windows = {}
    for item, text in tests:
        w = plain_words(text)
        for k in range(max(0, len(w) - 10) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(item)
    expected = {}
    for i, text in enumerate(rows):
        w, hit, found = plain_words(text), set(), set()
        for window, names in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= names
        expected[i] = (len(w), len(hit), found)
    for block_bytes in (1 << 20, 100):
        got = find_matches(documents(spark, rows), table, block_bytes=block_bytes).withColumn("hit", hit_words("matches")).collect()
        assert {r["doc_id"]: (r["doc_words"], r["hit"], {m["item_id"] for m in r["matches"]}) for r in got} == expected
    assert any(hit for _, hit, _ in expected.values())
    kept = remove_contaminated(documents(spark, rows), table)
    assert kept.columns == documents(spark, rows).columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (_, hit, _) in expected.items() if not hit}


def test_longest_match_and_empty_tables(spark):
    table = spark.createDataFrame([("a", " ".join(f"w{i}" for i in range(25)))], "item_id string, text string")
    docs = documents(spark, ["x y " + " ".join(f"w{i}" for i in range(3, 21)) + " z"])
    assert [tuple(m) for m in find_matches(docs, table).first()["matches"]] == [("a", 2, 18)]
    assert find_matches(docs, table.limit(0)).first()["matches"] == []
    assert find_matches(docs.limit(0), table).count() == 0


def test_texts_and_items_of_one_word_repeated(spark):
    # Made-up worst case: every window of the text stands at every place of the items.
    table = spark.createDataFrame([("a", "so " * 2_000), ("b", "so " * 12), ("c", "so"), ("d", "so it")], "item_id string, text string")
    found = find_matches(documents(spark, ["so " * 100_000, "so " * 9, "and so it goes"]), table).withColumn("hit", hit_words("matches"))
    rows = {r["doc_id"]: (r["hit"], [tuple(m) for m in r["matches"]]) for r in found.collect()}
    assert rows == {
        0: (100_000, [("a", 0, 100_000), ("b", 0, 100_000), ("c", 0, 100_000)]),
        1: (9, [("c", 0, 9)]),
        2: (2, [("c", 1, 1), ("d", 1, 2)]),
    }
