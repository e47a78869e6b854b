"""Hand-checked graphs for the structure, partitioning and merge operators."""

import pytest
from pyspark.sql import functions as F

from graphvec.operators import merge, partition, structure
from graphvec.operators.structure import Graph, graph_from_edges

BARBELL = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)]


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def test_undirected_and_degrees_with_odd_rows(spark):
    e = edges_df(spark, [(1, 2), (2, 1), (1, 2), (3, 3), (None, 4), (-5, 1)])
    und = sorted(tuple(r) for r in structure.undirected_edges(e).collect())
    assert und == [(-5, 1), (1, -5), (1, 2), (2, 1), (3, 3)]
    deg = {r["id"]: r["degree"] for r in structure.degrees(e).collect()}
    assert deg == {1: 2, 2: 1, 3: 1, -5: 1}


def test_neighbor_overlap_example(spark):
    e = edges_df(spark, [(1, 2), (1, 3), (2, 3), (3, 4)])
    got = {(r["prev"], r["cur"]): (r["n_common"], r["n_outward"]) for r in structure.neighbor_overlap(e).collect()}
    assert got[(1, 3)] == (1, 1)
    assert got[(4, 3)] == (0, 2)
    assert got[(3, 4)] == (0, 0)
    assert len(got) == 8


def test_barbell_growth_undirected(spark):
    g = graph_from_edges(edges_df(spark, BARBELL))
    seeds = spark.createDataFrame([(1,), (6,)], "id bigint")
    lab = {r["id"]: (r["region"], r["hops"]) for r in partition.grow_partitions(g.vertices, g.edges, seeds).collect()}
    assert {k for k, v in lab.items() if v[0] == 1} == {1, 2, 3}
    assert {k for k, v in lab.items() if v[0] == 6} == {4, 5, 6}
    assert lab[3] == (1, 1) and lab[4] == (6, 1)


def test_barbell_growth_directed(spark):
    g = graph_from_edges(edges_df(spark, BARBELL))
    seeds = spark.createDataFrame([(1,), (6,)], "id bigint")
    lab = {r["id"]: r["region"] for r in partition.grow_partitions(g.vertices, g.edges, seeds, directed=True).collect()}
    assert {k for k, v in lab.items() if v == 1} == {1, 2, 3, 4, 5}
    assert lab[6] == 6


def test_unreached_component_has_null_region(spark):
    g = graph_from_edges(edges_df(spark, [(1, 2), (7, 8)]))
    seeds = spark.createDataFrame([(1,)], "id bigint")
    lab = {r["id"]: (r["region"], r["hops"]) for r in partition.grow_partitions(g.vertices, g.edges, seeds).collect()}
    assert lab[7] == (None, None) and lab[8] == (None, None) and lab[2] == (1, 1)


def test_split_dimensions():
    assert partition.split_dimensions(6, 2, 128) == (96, 32)
    assert partition.split_dimensions(6, 3, 128) == (86, 42)
    assert partition.split_dimensions(0, 0, 128) == (128, 0)


def test_hierarchy_widths_sum_and_cover_every_vertex(spark):
    import random

    rnd = random.Random(3)
    pairs = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(600)]
    g = graph_from_edges(edges_df(spark, pairs), vertices=spark.createDataFrame([(999,)], "id bigint"))
    h = partition.partition_hierarchy(g, num_parts=4, dim=64, seed=5)
    assert sum(x.dim for x in h.levels) == 64
    n = g.vertices.count()
    lvl1 = h.members.where("level = 1")
    assert lvl1.count() == n and lvl1.select("id").distinct().count() == n
    # Every label is a seed of its level: labelled vertices include their own label.
    bad = h.members.alias("m").join(
        h.members.alias("s"), (F.col("m.level") == F.col("s.level")) & (F.col("m.region") == F.col("s.id")), "left_anti"
    ).where(F.col("m.region").isNotNull())
    assert bad.count() == 0


def test_single_small_graph_is_one_terminal_level(spark):
    g = graph_from_edges(edges_df(spark, BARBELL))
    h = partition.partition_hierarchy(g, num_parts=2, dim=128, vertex_limit=10)
    assert [(x.level, x.dim, x.n_parts) for x in h.levels] == [(1, 128, 1)]
    assert {r["region"] for r in h.members.collect()} == {1}


def test_empty_graph_gives_no_levels(spark):
    g = Graph(spark.createDataFrame([], "id bigint"), spark.createDataFrame([], "src bigint, dst bigint"))
    h = partition.partition_hierarchy(g)
    assert h.levels == [] and h.members.count() == 0


def test_merge_fixture(spark):
    blocks = spark.createDataFrame(
        [(1, 1, [1.0, 2.0]), (1, 3, [3.0, 4.0]), (2, 3, [5.0])], "level int, vertex bigint, vector array<double>"
    )
    specs = [merge.LevelSpec(1, 2), merge.LevelSpec(2, 1)]
    got = {r["vertex"]: r["vector"] for r in merge.merge_levels(blocks, specs).collect()}
    assert got == {1: [1.0, 2.0, 0.0], 3: [3.0, 4.0, 5.0]}
    summed = {r["vertex"]: r["vector"] for r in merge.sum_vectors(merge.pad_vectors(blocks, specs)).collect()}
    assert summed == got


def test_sum_vectors_rejects_unequal_widths(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0])], "vertex bigint, vector array<double>")
    with pytest.raises(Exception):
        merge.sum_vectors(rows).collect()


def test_terminal_level_rule(spark):
    v = spark.createDataFrame([(i,) for i in range(-3, 12)], "id bigint")
    assert partition.terminal_level(v, 128, vertex_limit=10, min_dim=10) is None
    small = {(r["id"], r["region"], r["is_zero"]) for r in partition.terminal_level(v, 128, vertex_limit=20).collect()}
    assert small == {(i, -3, False) for i in range(-3, 12)}
    narrow = partition.terminal_level(v, 8, vertex_limit=10, min_dim=10, zero_narrow_level=True).collect()
    assert {r["is_zero"] for r in narrow} == {True} and {r["region"] for r in narrow} == {-3}


def test_partition_members_of_one_level(spark):
    m = spark.createDataFrame([(1, 5, 5), (1, 6, 5), (2, 6, None)], "level int, id bigint, region bigint")
    assert sorted(tuple(r) for r in partition.partition_members(m, 2).collect()) == [(2, None, 6)]
    assert partition.partition_members(m).count() == 3


def test_rmat_graph_vertices_are_edge_endpoints(spark):
    from graphvec.sources.rmat import rmat_graph

    g = rmat_graph(spark, 30, 60, seed=2)
    ends = {x for r in g.edges.collect() for x in (r["src"], r["dst"])}
    assert g.edges.count() == 60 and {r["id"] for r in g.vertices.collect()} == ends


def test_vertex_numbers_are_small_and_repeat(spark, monkeypatch):
    monkeypatch.setattr(structure, "NUMBERED_TOGETHER", 50)
    pairs = [(hash((i, 1)), hash((i // 2, 1))) for i in range(1000)]
    edges = spark.createDataFrame([(a, b, 7) for a, b in pairs], "src long, dst long, region long")
    numbers = structure.number_vertices(edges)
    of = {r["id"]: r["number"] for r in numbers.collect()}
    assert of.keys() == {v for p in pairs for v in p} and len(set(of.values())) == len(of)
    assert 0 <= min(of.values()) and max(of.values()) < 2 * len(of)
    assert of == {r["id"]: r["number"] for r in structure.number_vertices(edges.repartition(7)).collect()}
    numbered = {(r["src"], r["dst"], r["region"]) for r in structure.with_numbers(edges, numbers).collect()}
    assert numbered == {(of[a], of[b], 7) for a, b in pairs}


def test_region_labels_are_not_broadcast(spark):
    e = edges_df(spark, BARBELL)
    v = graph_from_edges(e).vertices
    grown = partition.grow_partitions(v, e, spark.createDataFrame([(1,), (6,)], "id long"))
    plan = grown._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert {r["id"]: r["region"] for r in grown.collect() if r["id"] in (1, 2, 5, 6)} == {1: 1, 2: 1, 5: 6, 6: 6}
