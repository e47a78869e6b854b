"""Reports on a run: balance of regions, coverage of walks, and groups inferred from vectors."""

import os

import pytest
from pyspark.sql import functions as F

from graphvec.operators import walks
from graphvec.plans import jobs
from tests.oracle import compare, duckdb_views


def test_inferred_groups_equal_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = jobs.infer_groups_job(spark, folder).withColumn("cosine", F.round("cosine", 9))
    assert compare(got, duckdb_views(folder), jobs.INFER_GROUPS_SQL) is None


def test_balance_of_a_fresh_partitioning(spark, data_dir):
    rows = jobs.region_balance_job(spark, os.path.join(data_dir, "sf0.001")).orderBy("level").collect()
    assert [r["level"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(r["n_regions"] <= 6 and 0 <= r["gini"] <= 1 - 1 / r["n_regions"] for r in rows)
