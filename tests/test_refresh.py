"""Refreshing stored vectors, and measuring vectors by the links that came later."""

import datetime as dt
import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from graphvec.operators.merge import LevelSpec
from graphvec.operators.structure import graph_from_edges
from graphvec.plans import jobs
from tests.oracle import compare, duckdb_views


def day(n):
    return dt.datetime(2026, 1, n, tzinfo=dt.timezone.utc)


def test_changed_regions_equal_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    out = jobs.refresh_region_vectors_job(spark, folder)
    assert compare(out.drop("vector"), duckdb_views(folder), jobs.RETRAINED_VERTICES_SQL) is None
    assert out.where(F.col("retrained") & (F.size("vector") != F.when(F.col("level") == 1, 12).when(F.col("level") == 2, 6).otherwise(3))).count() == 0


def brute_auc(vectors, held_out, linked):
    scores = {}
    for level in {v[0] for v in vectors}:
        own = {}
        for _, region, v, x in (r for r in vectors if r[0] == level and any(r[3])):
            own.setdefault(region, {})[v] = np.array(x) / np.linalg.norm(x)
        shares = []
        for known in own.values():
            pairs = {p: round(float(known[p[0]] @ known[p[1]]), 6) for p in combinations(sorted(known), 2)}
            never = np.array([c for p, c in pairs.items() if p not in linked])
            if len(never):
                shares += [((never < pairs[p]).sum() + (never == pairs[p]).sum() / 2) / len(never) for p in held_out if p in pairs]
        if shares:
            scores[level] = len(shares), float(np.mean(shares))
    return scores
