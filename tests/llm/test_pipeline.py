from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.made_up import documents, root_of, texts


def test_stages_keep_clean_documents_and_take_odd_rows(spark, tmp_path):
    leaked = " ".join(f"question{i}" for i in range(30))
    clean = [" ".join(c + w for w in "alpha beta gamma delta epsilon zeta eta theta iota".split()) for c in "vwxyz"]
    rows = [*texts(), f"before {leaked} after", *clean]
    benchmark = spark.createDataFrame([(1, leaked), (2, None)], "item_id long, text string")
    docs = documents(spark, rows).withColumn("lang", F.lit("xx"))
    root = root_of(spark, tmp_path, documents=docs, benchmark=benchmark)
    kept = {r["doc_id"]: r for r in corpus_pipeline.run(spark, root).collect()}
    assert {len(rows) - k for k in range(1, 6)} <= kept.keys()
    assert len(texts()) not in kept and 37 + 4 not in kept
    assert 0 in kept and len(texts()) - 1 not in kept
    for r in kept.values():
        assert len(np.frombuffer(r["tokens"], "<u4")) == r["n_tokens"] and r["n_chars"] == len(r["text"])


def test_texts_unlike_every_labelled_language_go(spark, tmp_path):
    # Made-up languages; the third has no label, and the noise is random letters.
    rng = random.Random(5)
    syllables = {"xa": "ka lo mi tu re sa no pi".split(), "xb": "en ch ur be st ag id om".split(), None: "gw dd ff ll nh ys wy rh".split()}

    def text(parts, n):
        return " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))

    rows = [(i, text(syllables[lang], 30), lang) for i, lang in enumerate(["xa", "xb"] * 150)]
    rows += [(1000 + i, text(syllables[None], 90), None) for i in range(20)]
    rows += [(2000 + i, text("abcdefghijklmnopqrstuvwxyz", 60), None) for i in range(20)]
    rows += [(3000 + i, text(syllables["xa"], 2), None) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in corpus_pipeline.known_languages(spark, docs, "").collect()}
    assert kept == {i for i, *_ in rows if i < 1000 or i >= 3000}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_languages(spark, unlabelled, "").count() == len(rows)


def test_stages_take_an_empty_table(spark, tmp_path):
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    root = root_of(spark, tmp_path, benchmark=benchmark)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark).limit(0), root).count() == 0


def test_columns_named_like_those_of_a_stage_keep_their_values(spark, tmp_path):
    names = ["lang_pred", "lang_score", "lang_variety", "n_dropped", "matches", "doc_words", "tokens", "n_tokens"]
    docs = documents(spark).withColumns({"lang": F.lit("xx")} | {c: F.lit(f"own {c}") for c in names})
    root = root_of(spark, tmp_path, documents=docs, benchmark=spark.createDataFrame([(1, "a b c")], "item_id long, text string"))
    rows = corpus_pipeline.run(spark, root)
    assert len(rows.columns) == len(set(rows.columns)) and set(rows.columns) == set(docs.columns)
    row = rows.first()
    assert all(row[c] == f"own {c}" for c in names[:-2]) and isinstance(row["n_tokens"], int)
