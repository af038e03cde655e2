"""Finding license notices by diagonal voting.

Runs of words of every text are hashed and joined with those of a set of
license templates.  A hit votes for its diagonal: the word of the text at
which the template would begin.  A notice with words added or left out spreads
over neighbouring diagonals, so these are merged.  What remains is checked
against the template: how much of it the span really holds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portwatch.llm.texts import PLAIN_WORDS, grams, lists, per_text, words
from portwatch.sources.storage import new_work_dir

# Longest run of words hashed at a time; a shorter template is one run.
RUN = 4


@dataclass(frozen=True)
class Template:
    """Words that show a license.  ``exact`` ones count only if all their words stand together."""

    label: str
    text: str
    exact: bool = False


# Opening or characteristic sentences of well-known licenses.
NOTICES = [
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    Template("mit", "under the MIT License"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             "documentation files"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
             "the following conditions are met"),
    Template("gpl", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("lgpl", "GNU Library General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("epl", "terms of the Eclipse Public License"),
    Template("bsl-1.0", "Boost Software License, Version 1.0"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    Template("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
    Template("cc0", "has waived all copyright and related or neighboring rights to this work"),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("cc-by-nc", "licensed under CC BY-NC"),
    Template("cc", "licensed under a Creative Commons Attribution"),
]


def _template_runs(templates: list[Template]) -> list[tuple[int, int, int]]:
    """(hash, template, word) of every run of words of the templates."""
    w = words(pa.array([t.text for t in templates]), PLAIN_WORDS)
    out = []
    for n in range(1, RUN + 1):
        values, at = grams(w, n)
        own = w.text[at]
        fits = np.minimum(w.counts, RUN)[own] == n
        out += zip(values[fits].view(np.int64).tolist(), own[fits].tolist(), (at - w.first[own])[fits].tolist())
    return out


def _runs(sizes: list[int], known: np.ndarray):
    # Most runs of a text are in no template; a small table of hash endings keeps them out of the join.
    possible = np.zeros(1 << 16, bool)
    possible[known & np.uint64(0xFFFF)] = True

    def run(texts: pa.Array) -> list[pa.Array]:
        w = words(texts, PLAIN_WORDS)
        found = [grams(w, n) for n in sizes]
        values, at = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
        keep = possible[values & np.uint64(0xFFFF)]
        order = np.argsort(at[keep], kind="stable")
        values, at = values[keep][order], at[keep][order]
        own = np.searchsorted(w.first, at, side="right") - 1
        hits = pa.StructArray.from_arrays([pa.array(values.view(np.int64)), pa.array(at - w.first[own])], names=["run", "word"])
        return [pa.array(w.counts), lists(hits, np.bincount(own, minlength=len(texts)))]

    return run


def license_spans(docs: DataFrame, templates: list[Template], share: float = 0.6, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words`` and ``licenses`` (label, exact, word, score) of every text.

    Each entry of ``licenses`` is a place where at least ``share`` of a
    template's word runs stand, all of them for an exact template; ``word`` is
    the text's word that begins it and ``score`` the share found.  Words are
    runs of letters, digits and non-ASCII characters, A-Z lower-cased.  Null
    and empty texts have no words and no licenses.  Keys are unique and not
    null.
    """
    spark = docs.sparkSession
    runs = _template_runs(templates)
    counts = np.bincount([t for _, t, _ in runs], minlength=len(templates)).tolist()
    places = spark.createDataFrame(
        [(h, t, at, templates[t].label, templates[t].exact, counts[t]) for h, t, at in runs],
        "run long, template int, place int, label string, exact boolean, runs int",
    )
    known = np.array([h for h, _, _ in runs], np.int64).view(np.uint64)
    sizes = sorted({min(RUN, n) for n in words(pa.array([t.text for t in templates]), PLAIN_WORDS).counts.tolist() if n})
    hit = T.ArrayType(T.StructType([T.StructField("run", T.LongType()), T.StructField("word", T.LongType())]))
    path = new_work_dir(spark, "license-runs")
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    fields = [T.StructField("n_words", T.LongType()), T.StructField("hits", hit)]
    per_text(docs, "text", lambda: _runs(sizes, known), fields, ["id"]).write.parquet(path)
    read = spark.read.parquet(path)

    votes = read.select("id", F.inline("hits")).join(F.broadcast(places), "run").withColumn("diagonal", F.col("word") - F.col("place"))
    diagonals = votes.groupBy("id", "template", "label", "exact", "runs", "diagonal").agg(
        F.collect_set("place").alias("places"), F.min("word").alias("word"))
    # Diagonals a few words apart are one notice, if the template is long enough to have lost or gained words.
    in_order = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > F.when(F.col("exact"), 0).otherwise(F.floor(F.col("runs") / 4))
    spans = diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("new").over(in_order))
    found = spans.groupBy("id", "template", "label", "exact", "runs", "span").agg(
        (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.first("runs")).alias("score"), F.min("word").alias("word"),
    ).where(F.col("score") >= F.when(F.col("exact"), 1.0).otherwise(share))
    licenses = found.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("word", "label", "exact", "score"))).alias("licenses"))
    none = F.array().cast(licenses.schema["licenses"].dataType)
    return read.drop("hits").join(licenses, "id", "left").select(
        F.col("id").alias(key), "n_words", F.coalesce("licenses", none).alias("licenses"))
