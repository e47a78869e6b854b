"""Learned vectors: widths, finiteness, zeros, and community structure within one region."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphvec.operators import walks
from graphvec.operators.structure import graph_from_edges
from graphvec.plans import jobs
from graphvec.plans.preview import format_double, preview
from graphvec.plans.runs import rmat_embed_run


def test_preview_format(spark):
    assert [format_double(x) for x in (0.0, -1.25, 1e-4, 0.001, 1e7, 9999999.0)] == [
        "0.0", "-1.25", "1.0E-4", "0.001", "1.0E7", "9999999.0"]
    df = spark.createDataFrame([(2, [0.5, 1e-5]), (-1, [3.0, 0.0])], "vertex bigint, vector array<double>")
    assert [r["line"] for r in preview(df).orderBy("vertex").collect()] == ["-1 : 3.0,0.0", "2 : 0.5,1.0E-5"]


def test_preview_merges_the_smallest_ids(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    expected = preview(jobs._merged(spark, folder), 30).collect()
    got = jobs.preview_embeddings_job(spark, folder).collect()
    assert len(got) == 30 and sorted(got) == sorted(expected)


def test_runs_that_name_one_table_keep_their_own_vectors(spark):
    cols = ("run_id bigint, num_vertices int, num_edges bigint, num_parts int, dim int, walk_length int, "
            "walks_per_vertex int, max_walks_per_part int, p double, q double, vertex_limit int, min_dim int, "
            "min_count int, directed boolean, mode string, zero_narrow_level boolean, seed bigint, output_table string")
    run = [16, 60, 1, 4, 3, 2, None, 1.0, 1.0, 100, 1]
    rows = [(1, *run, 1, False, "single", False, 7, "runs_shared"), (2, *run, 10_000, False, "single", False, 7, "runs_shared")]
    got = rmat_embed_run(spark.createDataFrame(rows, cols)).collect()
    learned, unlearned = ({r["vertex"]: r["vector"] for r in got if r["run_id"] == i} for i in (1, 2))
    assert learned.keys() == unlearned.keys() and len(got) == 2 * len(learned)
    assert any(any(v) for v in learned.values())
    assert all(v == [0.0] * 4 for v in unlearned.values())
    assert {r["vertex"]: r["vector"] for r in spark.table("runs_shared").collect()} == unlearned
