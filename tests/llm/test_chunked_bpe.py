from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from portwatch.llm import chunked_bpe, jobs
from tests.llm.made_up import documents, root_of, texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["'", "l", "'ll", "don't", " ", "  ", "\n", "a", "é", "中", "1", " 9", "<|endoftext|>", "<|end", "😀", "\t", "　", "x" * 300, ".", "…", " the"]
ANY = st.one_of(st.sampled_from(PARTS), st.text(max_size=3))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def encoder():
    with open(FILE, encoding="utf-8") as file:
        return chunked_bpe.Encoder(file.read())


@settings(max_examples=300, deadline=None)
@given(st.lists(ANY, max_size=500).map("".join))
def test_ids_equal_those_of_the_whole_text(encoder, tokenizer, text):
    assert encoder(pa.array([text]))[0][0].as_py() == tokenizer.encode(text, add_special_tokens=False).ids


def test_cuts_anywhere_are_repaired(encoder, tokenizer, monkeypatch):
    # Texts are cut every few bytes, also within words and runs of white space.
    rng = random.Random(8)
    rows = ["".join(rng.choices(PARTS, k=60)) for _ in range(200)]

    def cut(texts):
        out = []
        for t in texts.to_pylist():
            row = []
            while t:
                n = rng.randint(1, 30)
                row, t = [*row, t[:n].encode()], t[n:]
            out.append(row)
        return out

    monkeypatch.setattr(chunked_bpe, "_chunked", cut)
    assert encoder(pa.array(rows))[0].to_pylist() == [e.ids for e in tokenizer.encode_batch(rows, add_special_tokens=False)]


def test_job_equals_the_tokenizer_on_all_documents(spark, tmp_path, tokenizer):
    rows = [*texts(), "a <|endoftext|>b", "x" * 200_000]
    got = jobs.chunked_token_round_trip(spark, root_of(spark, tmp_path, documents=documents(spark, rows))).collect()
    assert len(got) == len(rows)
    for r in got:
        text = rows[r["doc_id"]] or ""
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), text)]
        assert [r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]] == [len(ids), *digests]


def test_shared_chunks_repeat_and_empty_tables_have_none(spark):
    with open(FILE, encoding="utf-8") as file:
        tokenizer = file.read()
    found = chunked_bpe.shared_chunks(documents(spark), tokenizer)
    whole = "\n".join(t for t in texts() if t).encode()
    assert found and all(whole.count(c) > 1 and c == e.text for c, e in found.items())
    assert chunked_bpe.shared_chunks(documents(spark).limit(0), tokenizer) == {}
    assert chunked_bpe.encode(documents(spark).limit(0), FILE).count() == 0


def test_parts_of_characters_decode_as_the_tokenizer_does(spark, tokenizer):
    rows = [tokenizer.encode("a中😀é", add_special_tokens=False).ids[:n] for n in range(6)] + [[50256, 64], None]
    got = chunked_bpe.decode(spark.createDataFrame(list(enumerate(rows)), "doc_id long, ids array<int>"), FILE).collect()
    assert {r["doc_id"]: r["decoded"] for r in got} == dict(enumerate(tokenizer.decode_batch([r or [] for r in rows], skip_special_tokens=False)))


def test_common_words_stay_remembered(tokenizer, monkeypatch):
    monkeypatch.setattr(chunked_bpe, "REMEMBERED_WORDS", 8)
    fresh = chunked_bpe.Encoder(tokenizer.to_str())
    fresh.encode_chunks([b" the of and to"])
    common = set(fresh.words)
    for n in range(20):
        text = f" the word{n} é{n} 中".encode()
        assert list(np.frombuffer(fresh.encode_chunks([text])[0].ids, np.int32)) == tokenizer.encode(text.decode()).ids
    assert common and common <= set(fresh.words) and len(fresh.words) < 20
