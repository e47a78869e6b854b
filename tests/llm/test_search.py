"""Ranked search against a plain scorer and against SQL over the whole tables."""

import math
import os
import re
from collections import Counter

from graphvec.llm import search as module
from graphvec.llm.search import BENCHMARK_SEARCH_SQL, benchmark_search_job, search
from tests.oracle import compare, duckdb_views

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))


def ranked(docs, items, top):
    known = [(i, c) for i, c in ((i, terms(t)) for i, t, _ in docs) if c]
    n, total = len(known), sum(sum(c.values()) for _, c in known)
    held = Counter(t for _, c in known for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for doc, c in known:
            m = 25 + 75 * sum(c.values()) * n // total
            s = sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                    for t, k in terms(text).items() if c[t])
            if s > 0:
                scores.append((-s, doc is None, doc or 0, doc))
        out += [(item, r + 1, x[3], -x[0]) for r, x in enumerate(sorted(scores)[:top])]
    return sorted(out, key=str)


DOCS = [(i, t, "web") for i, t in enumerate([
    "The cat sat on the mat", "the CAT sat on the mat", "a cat, a dog and a bird", None, "", "--- !!",
    "dog dog dog dog dog dog", "東京 cat 42", "x" * 3000 + " cat", "the end of the road " * 50, "bird", "bird", "bird",
])] + [(None, "bird", "web"), (4, "cat and dog", None)]
ITEMS = [("a", "cat on a mat"), ("a", "cat on a mat"), ("b", "bird bird dog"), ("c", None), ("d", "nothing_like 東京 it"), ("e", "zebra"), (None, "x42 the 42"), ("b", "mat")]


def test_equals_a_plain_scorer(spark, docs, monkeypatch):
    items = spark.createDataFrame([(*r, "mine") for r in ITEMS], "item_id string, text string, doc_id string")
    for top in (2, 10):
        want = ranked(DOCS, ITEMS, top)
        assert sorted(map(tuple, search(docs(DOCS), items, top).collect()), key=str) == want
    # Many passes, and scores added in small parts, change nothing.
    for name, value in {"BLOCK_BYTES": 60, "SCORES_AT_ONCE": 5, "ENTRIES_AT_ONCE": 2}.items():
        monkeypatch.setattr(module, name, value)
    assert sorted(map(tuple, search(docs(DOCS), items, top).collect()), key=str) == want


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id string, text string")
    some = spark.createDataFrame([("a", "cat")], "item_id string, text string")
    assert search(docs(DOCS), none).collect() == [] == search(docs([]), some).collect()


def test_equals_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    assert compare(benchmark_search_job(spark, folder), duckdb_views(folder), BENCHMARK_SEARCH_SQL) is None
