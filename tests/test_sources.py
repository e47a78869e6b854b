"""Edge-list parsing, run-parameter validation, R-MAT generation and the edge-log cleaners."""

import datetime as dt

from pyspark.sql import functions as F

from graphvec.plans.runs import validate_run_params
from graphvec.sources import edge_log, rmat


def test_validate_run_params(spark):
    cols = ("run_id bigint, num_vertices int, num_edges bigint, num_parts int, dim int, walk_length int, "
            "walks_per_vertex int, max_walks_per_part int, p double, q double, vertex_limit int, min_dim int, "
            "min_count int, directed boolean, mode string, zero_narrow_level boolean, seed bigint, output_table string")
    ok = [20, 50, 5, 128, 20, 20, None, 1.0, 1.0, 10, 10, 1, False, "single", False, 7, "emb_default"]
    rows = [
        (1, *ok),
        (2, *ok[:7], 0.0, *ok[8:]),
        (3, 16, 500, *ok[2:]),
        (4, 16, 256, *ok[2:]),
        (5, *ok[:13], " Branching ", ok[14], ok[15], " Emb Messy "),
        (6, *ok[:4], None, *ok[5:13], "greedy", *ok[14:]),
        (7, *ok[:16], None),
    ]
    got = {r["run_id"]: (r["valid"], r["problems"]) for r in validate_run_params(spark.createDataFrame(rows, cols)).collect()}
    assert got[1] == (True, [])
    assert got[2] == (False, ["p"])
    assert got[3] == (False, ["num_edges"])
    assert got[4] == (True, [])
    assert got[5] == (False, ["output_table"])
    assert got[6] == (False, ["mode", "walk_length"])
    assert got[7] == (True, [])


def test_rmat_exact_edge_count_and_range(spark):
    e = rmat.rmat_edges(spark, 20, 50, seed=7)
    rows = e.collect()
    assert len(rows) == 50 and len({(r["src"], r["dst"]) for r in rows}) == 50
    assert all(0 <= r["src"] < 32 and 0 <= r["dst"] < 32 for r in rows)
    again = rmat.rmat_edges(spark, 20, 50, seed=7).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    dense = rmat.rmat_edges(spark, 4, 16, seed=1).count()
    assert dense == 16


def test_current_edges_and_snapshot(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    h = dt.timedelta(hours=1)
    edges = spark.createDataFrame(
        [
            (1, 10, 11, 1, "follows", t0, t0 + h),
            (1, 10, 11, 1, "follows", t0, t0 + h),
            (2, 11, 12, None, None, t0, t0 + 100 * h),
            (3, None, 12, 2, "likes", t0, t0 + h),
            (4, 12, 13, 2, "likes", t0, t0 + h),
        ],
        "edge_id bigint, src bigint, dst bigint, attr bigint, kind string, created_at timestamp, loaded_at timestamp",
    )
    removals = spark.createDataFrame(
        [(1, 4, t0 + 2 * h, "spam"), (2, 4, t0 + 3 * h, None), (3, 99, t0, "unfollow"), (4, 3, t0 + 1000 * h, None)],
        "removal_id bigint, edge_id bigint, removed_at timestamp, reason string",
    )
    cur = sorted(r["edge_id"] for r in edge_log.current_edges(edges, removals).collect())
    assert cur == [1, 2]
    snap = sorted(r["edge_id"] for r in edge_log.snapshot_as_of(edges, removals, t0 + 10 * h).collect())
    assert snap == [1]
