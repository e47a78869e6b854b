"""Similarity search against brute force, approximate queries against exact values."""

import math
import random

import numpy as np

from graphvec.operators import audit
from graphvec.operators.structure import degrees


def vectors(spark, n=600, dim=8, regions=(1, 2, None), seed=0):
    rnd = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        r = regions[i % len(regions)]
        rows.append((i, r, [float(x) for x in rnd.standard_normal(dim)]))
    return spark.createDataFrame(rows, "vertex bigint, region bigint, vector array<double>"), rows


def brute(rows, k):
    out = {}
    for v, r, x in rows:
        cand = [(w, y) for w, s, y in rows if s == r and w != v]
        a = np.array(x)
        scored = sorted(((-(a @ np.array(y)) / np.linalg.norm(a) / np.linalg.norm(y), w) for w, y in cand))
        out[v] = [w for _, w in scored[:k]]
    return out


def test_approx_distinct_and_quantiles(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randrange(20000), rnd.randrange(20000)) for _ in range(60000)]
    e = spark.createDataFrame(pairs, "src bigint, dst bigint")
    exact = len({x for p in pairs for x in p})
    est = audit.approx_distinct_vertices(e).collect()[0]["n_est"]
    assert abs(est - exact) / exact <= 0.05
    deg = sorted(r["degree"] for r in degrees(e).collect())
    n = len(deg)
    for r in audit.approx_degree_quantiles(e).collect():
        q, d = r["q"], r["degree"]
        if q == 1.0:
            assert d == deg[-1]
        else:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(deg) if x == d]
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n
