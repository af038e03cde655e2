from __future__ import annotations

import math
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from portwatch.llm import byte_pairs, jobs, languages
from tests.llm.made_up import documents, root_of, texts


@pytest.fixture(scope="module")
def tokens():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoder(tokens):
    return byte_pairs.Encoder(tokens, byte_pairs.SPLIT_PATTERN)


@pytest.fixture(scope="module")
def reference(tokens):
    import tiktoken

    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=80))
def test_token_ids_equal_the_rank_encoding(encoder, reference, text):
    packed = encoder(pa.array([text]))[0][0].as_py()
    assert np.frombuffer(packed, "<u4").tolist() == reference.encode_ordinary(text)


def test_encoding_round_trip(spark, tokens):
    rows = texts()
    both = byte_pairs.decode(byte_pairs.encode(documents(spark, rows), tokens), tokens).collect()
    assert {r["doc_id"]: bytes(r["decoded"]) for r in both} == {i: (t or "").encode() for i, t in enumerate(rows)}
    assert sorted(byte_pairs.round_trip(documents(spark, rows), tokens).collect(), key=lambda r: r["doc_id"]) == sorted(both, key=lambda r: r["doc_id"])
    assert byte_pairs.encode(documents(spark).limit(0), tokens).count() == 0


def test_languages_of_held_out_texts(spark, tmp_path):
    # Made-up languages, each with letters and endings of its own.
    rng = random.Random(4)
    syllables = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["ßen", "ich", "üt", "ka"], "xc": ["да", "нет", "ли", "по"]}
    rows = []
    for i in range(240):
        lang = ["xa", "xb", "xc"][i % 3]
        words = ["".join(rng.choices(syllables[lang], k=3)) for _ in range(30)]
        rows.append((i, " ".join(words), None if i % 20 == 0 else lang))
    rows += [(900, None, "xa"), (901, "", "xb"), (902, "123 !? 😀", "xc"), (903, "Ka", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in jobs.predicted_languages(spark, root_of(spark, tmp_path, documents=table)).collect()}
    assert len(got) == len(rows)
    tested = [i for i, _, lang in rows if i < 900 and got[i]["held_out"]]
    assert len(tested) > 20 and all(got[i]["lang_pred"] == ["xa", "xb", "xc"][i % 3] for i in tested)
    assert [got[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in got.values())
    nothing = languages.identify(table, languages.learn_prototypes(table.limit(0)))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_identified_rows_keep_columns_of_clashing_names(spark):
    docs = documents(spark).withColumn("lang_score", F.lit("mine"))
    found = languages.identify(docs, languages.learn_prototypes(docs.withColumn("lang", F.lit("xa"))))
    assert found.count() == docs.count() and dict(found.dtypes)["lang_score"] == "double"
