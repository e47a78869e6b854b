"""Walk laws: lengths, internal hops, exact first-step and biased-step frequencies."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from graphvec.operators import walks
from graphvec.operators.partition import sample_seeds
from graphvec.session import Scratch


def internal(spark, pairs, directed=False, region=None):
    rows = []
    for a, b in pairs:
        rows.append((1, region, a, b))
        if not directed:
            rows.append((1, region, b, a))
    return spark.createDataFrame(rows, "level int, region bigint, src bigint, dst bigint")


BARBELL = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)]


def test_walks_complete_and_follow_edges(spark):
    w = walks.random_walks(internal(spark, BARBELL), walk_length=6, walks_per_vertex=3, p=2.0, q=0.5, seed=1)
    rows = w.collect()
    assert len(rows) == 6 * 3
    ok = {(a, b) for a, b in BARBELL} | {(b, a) for a, b in BARBELL}
    for r in rows:
        assert len(r["path"]) == 6 and r["path"][0] == r["start"]
        assert all((x, y) in ok for x, y in zip(r["path"], r["path"][1:]))


def test_walks_repeat_for_a_seed(spark):
    e = internal(spark, BARBELL)
    a = sorted((r["start"], r["walk_no"], tuple(r["path"])) for r in walks.random_walks(e, 5, 2, 2.0, 0.5, 9).collect())
    b = sorted((r["start"], r["walk_no"], tuple(r["path"])) for r in walks.random_walks(e.repartition(3), 5, 2, 2.0, 0.5, 9).collect())
    assert a == b


def test_directed_path_only_full_walk_survives(spark):
    w = walks.random_walks(internal(spark, [(1, 2), (2, 3)], directed=True), walk_length=3, walks_per_vertex=2, seed=0)
    assert {tuple(r["path"]) for r in w.collect()} == {(1, 2, 3)}


def test_walk_length_one(spark):
    w = walks.random_walks(internal(spark, BARBELL), walk_length=1, walks_per_vertex=2, seed=0)
    assert sorted(tuple(r["path"]) for r in w.collect()) == sorted([(v,) for v in range(1, 7)] * 2)


def test_walkers_are_written_every_few_hops(spark):
    scratch = Scratch(spark, "legs")
    w = walks.random_walks(internal(spark, BARBELL), walk_length=8, walks_per_vertex=2, seed=1, scratch=scratch)
    written = [f for f in os.listdir(scratch.root.removeprefix("file:")) if "leg" in f]
    assert sorted(f.split("leg-")[1] for f in written) == ["4", "7", "8"]
    assert {len(r["path"]) for r in w.collect()} == {8} and w.count() == 12


def test_written_rounds_leave_no_shuffle_files(spark):
    from graphvec.session import SHUFFLE_CLEANUP

    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        return {b.name() for b in (lambda all_: [all_.apply(i) for i in range(all_.size())])(manager.getAllBlocks()) if b.name().startswith("shuffle_")}

    before, setting = shuffles(), spark.conf.get(SHUFFLE_CLEANUP, None)
    written = Scratch(spark, "round").write(spark.range(1000).repartition(4, "id"), "ids")
    assert not shuffles() - before and written.count() == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting


def test_transition_probs_barbell(spark):
    t = walks.transition_probs(internal(spark, BARBELL), 2.0, 0.5).collect()
    got = {(r["prev"], r["cur"], r["next"]): (r["kind"], r["prob"]) for r in t}
    assert got[(1, 3, 1)] == ("return", 1 / 7)
    assert got[(1, 3, 2)][0] == "common" and math.isclose(got[(1, 3, 2)][1], 2 / 7)
    assert math.isclose(got[(1, 3, 4)][1], 4 / 7)
    assert math.isclose(got[(4, 3, 4)][1], 1 / 9) and math.isclose(got[(4, 3, 1)][1], 4 / 9)
    sums = Counter()
    for (p_, c, _), (_, pr) in got.items():
        sums[(p_, c)] += pr
    assert all(math.isclose(v, 1.0) for v in sums.values())


def test_transition_probs_deal_no_wedges_by_next(spark):
    plan = walks.transition_probs(internal(spark, BARBELL), 2.0, 0.5)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert dealt and not any("next#" in line for line in dealt)


@pytest.mark.parametrize("p, q", [(2.0, 0.5), (1.0, 1.0), (1000.0, 1.0), (1e17, 1e17), (1e-17, 1.0), (1.0, 1e-17)])
def test_step_frequencies_match_probabilities(spark, p, q):
    """Many walkers on every step of a graph with triangles and a tail: next-step counts within 5 standard errors."""
    e = internal(spark, BARBELL + [(6, 7), (7, 8), (1, 6)])
    adj, deg = walks.indexed_adjacency(e)
    n = 4000
    at = adj.select("level", F.lit(None).cast("long").alias("region"), F.col("src").alias("start"), F.col("src").alias("prev"),
                    F.col("dst").alias("cur"), F.col("deg_dst").alias("deg"))
    walkers = at.withColumn("walk_no", F.explode(F.sequence(F.col("cur") + 100, F.col("cur") + 100 * n, F.lit(100))))
    counts = {(r["prev"], r["cur"], r["next"]): r["count"] for r in walks.step_walkers(walkers, adj, p, q, seed=4, step=3)
              .groupBy(F.col("start").alias("prev"), F.col("prev").alias("cur"), F.col("cur").alias("next")).count().collect()}
    probs = {(r["prev"], r["cur"], r["next"]): r["prob"] for r in walks.transition_probs(e, p, q).collect()}
    assert counts.keys() <= probs.keys() and sum(counts.values()) == n * e.count()
    for step, prob in probs.items():
        assert abs(counts.get(step, 0) - n * prob) <= 5 * math.sqrt(n * prob * (1 - prob)) + 1e-6


def test_directed_steps_may_have_no_way_back(spark):
    arcs = [(1, 2), (2, 3), (1, 3), (3, 4), (3, 1), (4, 1)]
    e = spark.createDataFrame([(1, None, a, b) for a, b in arcs], "level int, region long, src long, dst long")
    w = walks.random_walks(e, 6, 30, 0.5, 2.0, 3).collect()
    assert len(w) == 120 and all(set(zip(r["path"], r["path"][1:])) <= set(arcs) for r in w)
    wanted = {(r["prev"], r["cur"], r["next"]) for r in walks.transition_probs(e, 0.5, 2.0).collect()}
    assert {s for r in w for s in zip(r["path"], r["path"][1:], r["path"][2:])} == wanted


def test_small_p_raises_return_rate(spark):
    e = internal(spark, BARBELL)

    def returns(p):
        rows = walks.random_walks(e, 8, 20, p, 1.0, 3).collect()
        steps = [(a, c) for r in rows for a, c in zip(r["path"], r["path"][2:])]
        return sum(a == c for a, c in steps) / len(steps)

    assert returns(0.1) > returns(10.0) + 0.2


def test_star_hub_is_numbered_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(walks, "CHUNK", 64)
    leaves = [(0, i) for i in range(1, 2001)]
    adj, deg = walks.indexed_adjacency(internal(spark, leaves))
    hub = adj.where("src = 0").select("idx").collect()
    assert sorted(r["idx"] for r in hub) == list(range(2000))
    w = walks.random_walks(internal(spark, leaves), walk_length=4, walks_per_vertex=1, seed=2)
    assert w.count() == 2001


def test_caps(spark):
    paths = spark.createDataFrame(
        [([1, 2],), ([3, 1, 2],), ([4, 1, 2],), ([5, 1, 2],), ([6, 1, 2],), ([7, 2],)], "path array<bigint>"
    )
    kept = [tuple(r["path"]) for r in walks.cap_walks_per_edge(paths, 3, 1).collect()]
    assert len([p for p in kept if p[-2:] == (1, 2)]) == 3 and all(len(p) == 3 for p in kept if p[-2:] == (1, 2))
    assert (7, 2) in kept
    w = spark.createDataFrame([(1, None, i, [i]) for i in range(50)], "level int, region bigint, start bigint, path array<bigint>")
    assert walks.cap_walks_per_partition(w, 7, 0).count() == 7


def test_extended_paths_are_capped_per_edge(spark):
    """Every edge keeps three of the paths that reach it, and each of them equally often."""
    levels = 400
    e = internal(spark, BARBELL + [(3, k) for k in range(10, 14)]).select("src", "dst")
    edges = {tuple(r) for r in e.collect()}
    # Each level draws on its own.
    e = e.withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(levels))))
    rows = walks.cap_walks_per_edge(e.select("level", F.array("src", "dst").alias("path")), 3, 5, edges=e).collect()
    kept = {(r["level"], tuple(r["path"])) for r in rows}
    assert len(kept) == len(rows)
    reached = {(level, k[-2:]): set() for level, k in kept}
    for level, k in kept:
        reached[level, k[-2:]].add(k)
    assert len(reached) == levels * len(edges)
    for (_, (b, c)), paths in reached.items():
        longer = {(a, b, c) for a, x in edges if x == b}
        assert len(paths & longer) == min(3, len(longer)) and len(paths) == min(3, len(longer) + 1)
        assert paths <= longer | {(b, c)}
    times = Counter(k for _, k in kept if k[1:] == (3, 10))
    # Three of the seven ways to reach vertex 3.
    assert len(times) == 7 and all(abs(n - levels * 3 / 7) < 5 * math.sqrt(levels * 12 / 49) for n in times.values())


def test_a_hub_does_not_multiply_paths(spark):
    """A hub of 20,000 neighbours has 400 million paths of three vertices through it."""
    n = 20_000
    star = spark.range(1, n + 1).select(F.lit(1).alias("level"), F.lit(None).cast("long").alias("region"), F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
    both = star.unionByName(star.select("level", "region", F.col("dst").alias("src"), F.col("src").alias("dst")))
    e = Scratch(spark, "star").write(both, "edges")
    kept = walks.cap_walks_per_edge(e.select(F.array("src", "dst").alias("path")), 3, 1, edges=e.select("src", "dst"))
    # Into a leaf: three of the longer paths.  Back to the hub: the only longer path and the edge itself.
    assert kept.count() == 3 * n + 2 * n
    w = walks.random_walks(e, walk_length=4, seed=1, mode="branching", edge_cap=20)
    assert 0.9 * n < w.where("start > 0").count() < 1.1 * n


@pytest.mark.parametrize("p, q", [(1.0, 1.0), (2.0, 0.5), (0.01, 1.0)])
def test_forks_match_probabilities(spark, p, q):
    """Over many seeds, each next vertex follows a step as often as its probability says."""
    e = internal(spark, BARBELL + [(6, 7), (7, 8), (1, 6)])
    seeds = 400
    adj, deg = walks.indexed_adjacency(e)
    at = adj.select("level", F.array("src", "dst").alias("path"), F.col("src").alias("prev"), F.col("dst").alias("cur"), F.col("deg_dst").alias("deg"))
    at = at.join(walks.shared_places(adj), ["level", "prev", "cur"])
    # Longer paths to the same step draw other coins.
    at = at.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(seeds)))).withColumn("path", F.concat(F.array(F.col("k").cast("long")), "path"))
    forks = walks._take(at.select("level", "prev", "cur", "k", F.explode(walks._forks(p, q, 3)).alias("idx")), adj)
    rows = forks.groupBy("prev", "cur", "next").agg(F.count("*").alias("n"), F.countDistinct("k").alias("paths")).collect()
    assert all(r["n"] == r["paths"] for r in rows)
    counts = {(r["prev"], r["cur"], r["next"]): r["n"] for r in rows}
    probs = {(r["prev"], r["cur"], r["next"]): r["prob"] for r in walks.transition_probs(e, p, q).collect()}
    assert counts.keys() <= probs.keys()
    for step, prob in probs.items():
        assert abs(counts.get(step, 0) - seeds * prob) <= 5 * math.sqrt(seeds * prob * (1 - prob)) + 1e-6


def test_branching_walks_have_full_length(spark):
    w = walks.random_walks(internal(spark, BARBELL), walk_length=4, walks_per_vertex=2, seed=1, mode="branching")
    ok = {(a, b) for a, b in BARBELL} | {(b, a) for a, b in BARBELL}
    rows = w.collect()
    assert rows
    for r in rows:
        assert len(r["path"]) == 4 and all((x, y) in ok for x, y in zip(r["path"], r["path"][1:]))


def test_large_cap_path_is_exact(spark, monkeypatch):
    monkeypatch.setattr(walks, "CELL_WALKS", 5)
    sizes = {None: (0, 400), 7: (1000, 400), 8: (2000, 20)}
    rows = [(1, r, i, 1, [i]) for r, (lo, n) in sizes.items() for i in range(lo, lo + n)]
    w = spark.createDataFrame(rows, "level int, region bigint, start bigint, walk_no int, path array<bigint>")
    capped = walks.cap_walks_per_partition(w, 50, 3)
    per = {}
    for r in capped.collect():
        per[r["region"]] = per.get(r["region"], 0) + 1
    assert per == {None: 50, 7: 50, 8: 20}
    key = lambda df: sorted((r["region"] or -1, r["start"]) for r in df.collect())
    nearly_all = walks.cap_walks_per_partition(w, 399, 3)
    assert nearly_all.count() == 399 + 399 + 20
    assert walks.cap_walks_per_partition(w, 400, 3).count() == 820
    assert set(key(capped)) <= set(key(nearly_all))
    monkeypatch.setattr(walks, "CELL_WALKS", 1000)
    plain = walks.cap_walks_per_partition(w, 50, 3)
    assert key(capped) == key(plain)


def test_first_steps_are_uniform(spark):
    adj, deg = walks.indexed_adjacency(internal(spark, BARBELL + [(3, k) for k in range(10, 17)]))
    starts = walks.walk_starts(deg.where("id = 3"), 20_000)
    counts = Counter(r["cur"] for r in walks.first_step(starts, adj, seed=4).select("cur").collect())
    assert set(counts) == {1, 2, 4, *range(10, 17)}
    # Chi-squared with 9 degrees of freedom exceeds 27.9 once in a thousand fair draws.
    assert sum((n - 2000) ** 2 / 2000 for n in counts.values()) < 27.9


def test_seeds_are_drawn_uniformly(spark):
    vertices = spark.range(20_000).unionByName(spark.range(20_000))
    a, b = ({r["id"] for r in sample_seeds(vertices, 5000, seed).collect()} for seed in (1, 2))
    assert len(a) == len(b) == 5000
    for drawn in (a, b):
        # 250 of each 1,000 ids, with a standard deviation of 13.3.
        slices = Counter(i // 1000 for i in drawn)
        assert all(abs(slices[k] - 250) < 5 * 13.3 for k in range(20))
        assert abs(sum(i % 2 for i in drawn) - 2500) < 5 * 30.7
    # Two seeds share a quarter of their draws by chance.
    assert abs(len(a & b) - 1250) < 5 * 26.6
    assert sample_seeds(spark.range(3), 5, 1).count() == 3


def test_walks_on_co_partitioned_adjacency(spark, monkeypatch):
    """Above the broadcast limit the adjacency is hash-partitioned once; results do not change."""
    e = internal(spark, BARBELL)
    small = sorted((r["start"], r["walk_no"], tuple(r["path"])) for r in walks.random_walks(e, 6, 3, 2.0, 0.5, 8).collect())
    monkeypatch.setattr(walks, "BROADCAST_ADJ_ROWS", 0)
    monkeypatch.setattr(walks, "TINY_ADJ_ROWS", 0)
    big = sorted((r["start"], r["walk_no"], tuple(r["path"])) for r in walks.random_walks(e, 6, 3, 2.0, 0.5, 8).collect())
    assert small == big


def test_written_degrees_count_the_written_edges(spark):
    e = internal(spark, BARBELL + [(1, 2)], region=7).unionByName(internal(spark, [(8, 9)], directed=True))
    adj, deg = walks.written_adjacency(e, Scratch(spark, "written"))
    found = {r["id"]: (r["region"], r["deg"]) for r in deg.collect()}
    assert found == {1: (7, 2), 2: (7, 2), 3: (7, 3), 4: (7, 3), 5: (7, 2), 6: (7, 2), 8: (None, 1)}
    assert adj.count() == 15 and {r["deg_dst"] for r in adj.where("dst = 9").collect()} == {0}


def test_hub_neighbours_are_dealt_by_chunk_before_numbering(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        adj, _ = walks.indexed_adjacency(internal(spark, BARBELL))
        plan = adj._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    window = plan[plan.index("Window [row_number()") :]
    above_join = window[: window.index("SortMergeJoin")]
    assert "Exchange hashpartitioning(level" in above_join and "chunk" in above_join.split("Exchange", 1)[1].split("\n")[0]
