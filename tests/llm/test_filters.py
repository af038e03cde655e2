from __future__ import annotations

import random
import re
import subprocess
import sys

from pyspark.sql import functions as F

from portwatch.llm import jobs, licenses, lines, url_rules
from tests.llm.made_up import documents, plain_words, root_of, texts


def test_recurring_templates_go_but_stay_once(spark):
    menu = "Home page {} of 20, see all other pages"
    rows = [f"own text {c}{c}\n{menu.format(i)}\n\nrare line" for i, c in enumerate("ab")]
    rows += [f"{c} alone\n{menu.format(i)}" for i, c in enumerate("stuv", 2)]
    rows += [None, "", "\n\n", menu.format(9), "Home page 1 of something else entirely, not a menu line"]
    got = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in lines.drop_recurring_lines(documents(spark, rows)).collect()}
    expected = {
        i: t if i == 0 or t is None else "\n".join(x for x in t.split("\n") if not re.fullmatch(r"Home page \d of 20.*", x))
        for i, t in enumerate(rows)
    }
    assert {i: t for i, (t, _) in got.items()} == expected
    assert [got[i][1] for i in range(11)] == [0, 1, 1, 1, 1, 1, 0, 0, 0, 1, 0]


def test_short_lines_that_only_open_alike_stay(spark):
    rows = [f"{c} alone\nThe old man {w}.\nThe old man was {w}.\nThe old man was very {w}." for c, w in zip("abcd", ["sad", "ill", "late", "here"])]
    rows += [f"{c} alone\nClick here to read more about {w}" for c, w in zip("efgh", ["cats", "dogs", "cars", "trees"])]
    got = {r["doc_id"]: r["n_dropped"] for r in lines.drop_recurring_lines(documents(spark, rows)).collect()}
    assert [got[i] for i in range(8)] == [0, 0, 0, 0, 0, 1, 1, 1]


def test_a_leaf_holds_several_templates(spark):
    forms = ["Click here to read more about {} today", "Click here to sign up for {} now", "Click here to buy {} from our shop"]
    words = ["cats", "dogs", "cars", "trees", "ships"]
    rows = ["Click here to see something that nobody else"] + [f"{w}{n}\n{form.format(w + w)}" for n, form in zip("abc", forms) for w in words]
    rows += ["Click here to find one line of prose", "Click here to hear what other people say"]
    got = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in lines.drop_recurring_lines(documents(spark, rows)).collect()}
    again = {i for i in range(1, 16) if i % 5 != 1}
    assert got == {i: (t.split("\n")[0], 1) if i in again else (t, 0) for i, t in enumerate(rows)}


def test_dropped_lines_equal_a_plain_count_of_equal_lines(spark):
    draw = random.Random(4)
    # Lines of up to four tokens recur only if they are equal.
    rows = ["\n".join(draw.choice(["", "a", "b c", "d e f", "g h i j", f"own {n}{'x' * n}"]) for _ in range(draw.randrange(9))) for n in range(12)]
    holders = {}
    for i, text in enumerate(rows):
        for line in set(text.split("\n")) - {""}:
            holders.setdefault(re.sub("[0-9]+", "0", line), []).append(i)
    gone = {(line, i) for line, ids in holders.items() if len(ids) >= 3 for i in ids[1:]}
    got = {r["doc_id"]: r["text"] for r in lines.drop_recurring_lines(documents(spark, rows)).collect()}
    assert got == {i: "\n".join(x for x in t.split("\n") if (re.sub("[0-9]+", "0", x), i) not in gone) for i, t in enumerate(rows)}


def test_line_job_uses_no_python_and_takes_empty_tables(spark):
    docs = documents(spark).withColumns({"line": F.lit(1), "n_dropped": F.lit(5), "template": F.lit("x")})
    found = lines.drop_recurring_lines(docs)
    assert found.count() == docs.count() and set(found.columns) == set(docs.columns)
    assert not re.search("Python|Arrow|Pandas", found._jdf.queryExecution().executedPlan().toString())
    assert lines.drop_recurring_lines(docs.limit(0)).count() == 0


def test_longest_url_rule_wins_and_lists_decide_on_the_rest(spark, tmp_path):
    urls = ["https://WWW.Example.com/en/1?x=://", "http://example.com/en/", "http://a.example.com/en/x", "ftp://notexample.com/en/", "http://com",
            "http://com/", "x.net/es/1", "http://x.net/es/1#a", "http://x.net/fr", "http://www.spam-farm.org/a.html?q", "http://m.spam-farm.org/a/",
            "http://fine.org/a", None, "", "://", "http:///p", "http://x.net:80/es/", f"http://{'a.' * 60_000}net/es/", "http://.net/fr/", "http://net./fr/"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r["page_id"]: tuple(r)[1:] for r in jobs.judged_pages(spark, root_of(spark, tmp_path, pages=pages)).collect()}
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        fits = [(h + p, v) for h, p, v in jobs.URL_RULES if f".{host.lower()}".endswith("." + h) and path.startswith(p)]
        rule, verdict = max(fits, key=lambda x: len(x[0]), default=(None, "block" if "spam-farm" in rest else "allow"))
        assert got[i] == (host.lower(), path, rule, verdict), url


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    listed = spark.createDataFrame([], "canonical string")
    assert url_rules.judge_urls(pages, none, listed).first()["verdict"] == "allow"
    assert url_rules.judge_urls(pages.limit(0), none, listed).count() == 0


def test_license_phrases_equal_brute_force_and_notices_survive_edits(spark, tmp_path):
    mit = licenses.NOTICES[3].text
    edited = mit.replace("free of charge", "wholly free of any charge")
    rows = [*texts(), "CC-BY cc by; All Rights  Reserved", "the GNU General Public License and cc", mit, f"x {edited} y", "all rights", mit[:50]]
    got = jobs.license_notices(spark, root_of(spark, tmp_path, documents=documents(spark, rows))).collect()
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    for r in got:
        w = plain_words(rows[r["doc_id"]])
        found = [(k, label) for p, label in phrases.items() for k in range(len(w)) if tuple(w[k : k + len(p)]) == p]
        at = [k for k, _ in found]
        assert tuple(r)[1:6] == (len(w), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found})))
        assert 0 <= r["score"] <= 1 and set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
    labels = {r["doc_id"]: r["labels"] for r in got}
    assert [labels[len(texts()) + k] for k in range(2, 6)] == ["mit", "mit", "", ""]


def test_licenses_with_similar_wording_are_told_apart(spark):
    terms = "under the terms of the GNU {} as published by the Free Software Foundation"
    rows = [terms.format(f"{kind}General Public License") for kind in ("", "Lesser ", "Affero ")]
    rows += ["made available under the terms of the Eclipse Public License 2.0", "made available under the terms of the Apache License",
             "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
             "provided that the above copyright notice and this permission notice appear in all copies."]
    found = licenses.license_spans(documents(spark, rows), licenses.NOTICES).collect()
    labels = {r["doc_id"]: {x["label"] for x in r["licenses"]} - ({"gpl"} if r["doc_id"] in (1, 2) else set()) for r in found}
    assert labels == {0: {"gpl"}, 1: {"lgpl"}, 2: {"agpl"}, 3: {"epl"}, 4: set(), 5: {"isc"}}


def test_the_rest_of_the_library_does_not_need_this_package():
    code = "import sys, portwatch.plans.records, portwatch.plans.warehouse, portwatch.streaming.arrivals\n" \
        "print([m for m in sys.modules if 'llm' in m])"
    assert subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout.strip() == "[]"
