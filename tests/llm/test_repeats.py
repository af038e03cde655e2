from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from portwatch.llm import repeats
from portwatch.llm.repeats import remove_repeats, repeated_starts, suffix_array
from tests.llm.made_up import documents, texts


@settings(max_examples=150, deadline=None)
@given(st.text("ab\n", min_size=1, max_size=120), st.integers(1, 9))
def test_index_finds_every_repeated_string(text, length):
    data, n = np.frombuffer(text.encode(), np.uint8), len(text)
    assert suffix_array(data).tolist() == sorted(range(n), key=lambda i: text[i:])
    counts = Counter(text[i : i + length] for i in range(n - length + 1))
    expected = [i + length <= n and counts[text[i : i + length]] > 1 for i in range(n)]
    assert repeated_starts(data, np.full(n, n), length).tolist() == expected


@pytest.mark.parametrize("crowd", [2000, 2])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "_CROWD", crowd)
    line = "a line that very many of the documents have in common, but nothing else"
    rows = [*texts(), *(f"{'xyzuvw'[i] * (30 * i)} {line} {'qrstop'[i] * 50}" for i in range(6))]
    raw = [(t or "").encode() for t in rows]
    for length in (40, 200):
        counts = Counter(b[i : i + length] for b in raw for i in range(len(b) - length + 1))
        found = {r["doc_id"]: r for r in remove_repeats(documents(spark, rows), length).collect()}
        assert len(found) == len(rows)
        for i, b in enumerate(raw):
            gone = np.zeros(len(b) + 1, np.int8)
            for a in range(len(b) - length + 1):
                if counts[b[a : a + length]] > 1:
                    gone[a : a + length] = 1
            edges = np.flatnonzero(np.diff(gone, prepend=0))
            assert [(s["first"], s["last"]) for s in found[i]["removed"]] == list(zip(edges[::2], edges[1::2]))
            assert bytes(found[i]["kept"]) == bytes(x for x, g in zip(b, gone) if not g)


def test_strings_of_a_common_line_are_handed_on_once():
    def strings(copies: int) -> int:
        text = "a line that all documents have in common, word by word"
        asked = [{"anchor": 1, "at": 10, "last": 40}]
        batch = pa.RecordBatch.from_pydict({"id": list(range(copies)), "text": [text] * copies, "asked": [asked] * copies})
        rows = pa.Table.from_batches(repeats._strings_around([batch], 20)).to_pylist()
        assert sum(r["string"] is None for r in rows) == copies * (copies > 1)
        return sum(r["string"] is not None for r in rows)

    assert strings(500) == strings(2) == strings(1)


def test_no_documents_give_no_rows(spark):
    assert remove_repeats(documents(spark).limit(0)).count() == 0
