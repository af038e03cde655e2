from __future__ import annotations

import hashlib
import random

import pytest

from portwatch.llm import prefixes

SCHEMA = "conv_id long, turn int, role string, text string"


def trie(turns: dict[int, list[tuple]]) -> set[tuple]:
    """Every prefix with all conversations that start with it, one by one."""
    members: dict = {}
    for c, t in sorted(turns.items()):
        for d in range(len(t) + 1):
            members.setdefault(tuple(t[:d]), []).append(c)
    out, leaves, saved = set(), {}, {}
    for p in sorted(members, key=len, reverse=True):
        children = [q for q in members if len(q) == len(p) + 1 and q[:-1] == p]
        leaves[p] = sum(leaves[q] for q in children) or 1
        saved[p] = (len(members[p]) - 1) * (len(p[-1][1].encode()) if p else 0) + sum(saved[q] for q in children)
        ends = ",".join(str(c) for c in members[p] if len(turns[c]) == len(p))
        out.add((members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children), leaves[p], saved[p],
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("most_cells", [1 << 25, 64])
def test_trie_equals_plain_grouping(spark, monkeypatch, most_cells):
    # Made-up chat turns: forks at all depths, one conversation copied often, a long one, turnless ones.
    monkeypatch.setattr(prefixes, "MOST_CELLS", most_cells)
    rng = random.Random(5)
    turns = {c: [(rng.choice(["user", "é"]), rng.choice(["", "a", "ß b"])) for _ in range(rng.randint(0, 6))] for c in range(120)}
    turns |= {c: [("user", "same"), ("", "copy"), ("user", "end")] for c in range(200, 260)}
    turns |= {300: [("user", str(k)) for k in range(90)], 301: [("user", str(k)) for k in range(70)], 302: [("user", f"own {k}") for k in range(40)]}
    rows = [(c, k, r or None, t or None) for c, ts in turns.items() for k, (r, t) in enumerate(ts)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in turns], "conv_id long")
    found = [tuple(r) for r in prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()]
    assert len(found) == len(set(found)) and set(found) == trie(turns)


def test_null_turns_come_first_and_repeated_rows_count(spark):
    rows = [(1, 5, "r", "b"), (1, None, "r", "a"), (2, 0, "r", "a"), (2, 1, "r", "b"), (2, 1, "r", "b")]
    found = {(r["conv_id"], r["depth"]): r["n_convs"] for r in prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(1, 0): 2, (1, 1): 2, (1, 2): 2, (2, 3): 1}


def test_one_conversation_and_none(spark):
    one = spark.createDataFrame([(7, 0, "user", "hi")], SCHEMA)
    assert {tuple(r) for r in prefixes.prefix_trie(one).collect()} == trie({7: [("user", "hi")]})
    assert prefixes.prefix_trie(one.limit(0)).count() == 0
