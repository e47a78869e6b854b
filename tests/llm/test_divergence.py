"""Source divergence against a plain recount and against SQL over the whole table."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from graphvec.llm import divergence
from graphvec.llm.divergence import SOURCE_DIVERGENCE_SQL, find_slots, perfect_hash, source_divergence, source_divergence_job
from tests.oracle import compare, duckdb_views

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def recount(rows, min_docs, top):
    rows = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))) for lang, source, text in rows]
    out = []
    for lang in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == lang]
        docs = Counter(t for r in own for t in set(r[2]))
        kept = [t for t, n in docs.items() if n >= min_docs]
        counts = {s: Counter(t for r in own if r[1] == s for t in r[2]) for s in {r[1] for r in own}}
        every = sum(counts.values(), Counter())

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        q = shares(every)
        for s, c in counts.items():
            p = shares(c)
            pairs = [(-sum(abs(p[t] - o[t]) for t in kept), other) for other, o in ((x, shares(y)) for x, y in counts.items() if x != s)]
            terms = sorted((q[t] - p[t], t.encode()) for t in kept if c[t] and p[t] > q[t])[:top]
            out += [(lang, s, "pair", i, -v, k + 1) for k, (v, i) in enumerate(sorted(pairs))]
            out += [(lang, s, "term", i.decode(), -v, k + 1) for k, (v, i) in enumerate(terms)]
    return sorted(out)


def frame(spark, rows):
    return spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "doc_id long, lang string, source string, text string, n int")


ROWS = [
    ("en", "web", "The cat and THE dog, the end"),
    ("en", "web", "the cat naïve 12 naïve"),
    ("en", "books", "a dog; the_cat the dog"),
    ("en", "books", None),
    ("en", None, "Dog"),
    ("en", "none", ""),
    (None, "web", "cat cat"),
    (None, None, "cat 東京 東京"),
    ("de", "web", "nur einmal"),
    ("de", "ads", "K" * 50 + " zwei"),
    ("de", "ads", "K" * 50 + " zwei"),
]


def test_equals_a_recount(spark, monkeypatch):
    want = recount(ROWS, 2, 3)
    assert sorted(map(tuple, source_divergence(frame(spark, ROWS), 2, 3).collect())) == want
    # Several shards, passes and blocks, and counts handed on early, change nothing.
    for name, value in {"SHARD_TERMS": 2, "TERMS_AT_ONCE": 3, "HELD_TERMS": 2, "HELD_SLOTS": 1, "BLOCK_TERMS": 1}.items():
        monkeypatch.setattr(divergence, name, value)
    assert sorted(map(tuple, source_divergence(frame(spark, ROWS), 2, 3).collect())) == want


def test_no_rows_and_no_frequent_terms(spark):
    assert source_divergence(frame(spark, [])).collect() == []
    assert sorted(map(tuple, source_divergence(frame(spark, ROWS[:4])).collect())) == recount(ROWS[:4], 30, 50)


def test_equals_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    assert compare(source_divergence_job(spark, folder), duckdb_views(folder), SOURCE_DIVERGENCE_SQL) is None


def test_perfect_hash_fills_every_slot(monkeypatch):
    keys = [f"key {i}".encode() for i in range(20_000)]
    table, slots = perfect_hash(keys)
    assert sorted(slots) == list(range(len(keys)))
    stored = pa.array([keys[i] for i in np.argsort(slots)], pa.binary())
    strangers = [f"stranger {i}".encode() for i in range(5000)]
    assert (find_slots(table, stored, keys + strangers) == np.concatenate([slots, np.full(5000, -1)])).all()
    # Keys of one hash are told apart by themselves.
    monkeypatch.setattr(divergence, "hashes_of", lambda keys: np.full(len(keys), 7, np.uint64))
    table, slots = perfect_hash(keys[:3])
    assert sorted(slots) == [0, 1, 2] and (find_slots(table, pa.array([keys[i] for i in np.argsort(slots)]), keys[:4])[:3] == slots).all()
