"""Recursive partitioning: seeds, breadth-first region growth and the level hierarchy.

Each level picks ``k`` random seeds, grows regions from them one hop per
round, and hands the edges that cross regions to the next level together with
a share of the vector width.  Only counts and the small list of level specs
ever reach the driver; every round is written to the shared checkpoint folder
so lineage stays short and lost executors cost one round at most.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphvec.functions.random import uniform
from graphvec.operators.structure import Graph, border_vertices, cut_edges, undirected_edges
from graphvec.session import Scratch


def sample_seeds(vertices: DataFrame, k: int, seed: int, level: int = 1) -> DataFrame:
    """``min(k, n)`` distinct ids, each vertex chosen with probability ``k / n``.

    The vertices are ordered by a seeded hash of their id, which is a
    uniform random permutation; the first ``k`` are planned as a top-k, so
    every partition keeps only its own best ``k``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    return (
        vertices.select("id")
        .distinct()
        .withColumn("_u", uniform(seed, "seed", F.lit(level), "id"))
        .orderBy("_u", "id")
        .limit(k)
        .select("id")
    )


def seed_labels(vertices: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(id, region)``: seeds label themselves, every other vertex is unassigned.

    The seed list has at most ``k`` rows, a parameter, so it is broadcast.
    """
    s = F.broadcast(seeds.select(F.col("id").alias("_s")).distinct())
    return (
        vertices.select("id")
        .distinct()
        .join(s, F.col("id") == F.col("_s"), "left")
        .select("id", F.col("_s").alias("region"))
    )


def grow_partitions(
    vertices: DataFrame,
    edges: DataFrame,
    seeds: DataFrame,
    directed: bool = False,
    seed: int = 0,
    level: int = 1,
    scratch: Scratch | None = None,
    max_rounds: int = 100_000,
) -> DataFrame:
    """Multi-source breadth-first growth to a fixed point: ``(id, region, hops)``.

    Round ``r`` labels every unlabelled vertex adjacent to a vertex labelled
    in round ``r - 1``; when neighbours from several regions arrive at once,
    a seeded draw per ``(vertex, region)`` decides.  A label is final once
    set.  Vertices no seed reaches get null ``region`` and ``hops``.
    Undirected growth follows edges both ways, directed growth ``src -> dst``.
    """
    spark = vertices.sparkSession
    scratch = scratch or Scratch(spark, "grow")
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    adj = undirected_edges(e) if not directed else e.select("src", "dst").distinct()
    adj = scratch.write(adj, "adjacency")
    root = scratch.path("labels")
    first = seeds.select("id").distinct().select("id", F.col("id").alias("region"), F.lit(0).alias("hops"))
    first.write.mode("overwrite").parquet(f"{root}/round=0")
    frontier = spark.read.parquet(f"{root}/round=0")
    r = 0
    while True:
        r += 1
        if r > max_rounds:
            raise RuntimeError(f"region growth did not converge in {max_rounds} rounds")
        # These ids grow to all vertices, and each round reads them: a broadcast would pass them through the driver each time.
        labelled = spark.read.parquet(root).select("id").hint("merge")
        cand = (
            frontier.select(F.col("id").alias("src"), "region")
            .join(adj, "src")
            .select(F.col("dst").alias("id"), "region")
        )
        # Labelled vertices go after the aggregate: below it, the anti-join would be moved onto all edges.
        new = cand.groupBy("id").agg(
            F.min_by("region", F.struct(uniform(seed, "tie", F.lit(level), "id", "region"), F.col("region"))).alias(
                "region"
            )
        ).join(labelled, "id", "left_anti").select("id", "region", F.lit(r).alias("hops"))
        new.write.mode("overwrite").parquet(f"{root}/round={r}")
        frontier = spark.read.parquet(f"{root}/round={r}")
        if frontier.limit(1).count() == 0:
            break
    labels = spark.read.parquet(root).select("id", "region", F.col("hops").cast("int").alias("hops"))
    return vertices.select("id").distinct().join(labels.hint("merge"), "id", "left").select("id", "region", "hops")


def split_dimensions(n: int, b: int, d: int) -> tuple[int, int]:
    """``(dim, next_dim)``: the next level gets ``floor(b / (n + b) * d)``, this level the rest."""
    if n + b == 0:
        return d, 0
    nxt = int(math.floor(b / (n + b) * d))
    return d - nxt, nxt


def split_dimensions_col(n, b, d) -> "tuple":
    """Column form of :func:`split_dimensions`, ratio taken in double precision first."""
    nxt = F.when((n + b) == 0, F.lit(0)).otherwise(F.floor(b.cast("double") / (n + b).cast("double") * d)).cast("int")
    return (d - nxt).cast("int"), nxt


def terminal_labels(vertices: DataFrame) -> DataFrame:
    """All vertices in one region labelled by the smallest id: ``(id, region)``."""
    v = vertices.select("id").distinct()
    m = v.agg(F.min("id").alias("region"))
    return v.crossJoin(F.broadcast(m)).select("id", "region")


def is_terminal(n: int, d: int, vertex_limit: int, min_dim: int) -> bool:
    return n <= vertex_limit or d < min_dim


def terminal_level(vertices: DataFrame, dim: int, vertex_limit: int = 10, min_dim: int = 10,
                   zero_narrow_level: bool = False) -> DataFrame | None:
    """The stop rule: ``(id, region, is_zero)`` when the level is terminal, else ``None``.

    A level of ``n <= vertex_limit`` vertices, or else of width below
    ``min_dim``, becomes one region labelled by its smallest id; only the
    narrow case is flagged for zeros, and only with ``zero_narrow_level``.
    """
    n = vertices.select("id").distinct().count()
    if not is_terminal(n, dim, vertex_limit, min_dim):
        return None
    zero = bool(zero_narrow_level and n > vertex_limit and dim < min_dim)
    return terminal_labels(vertices).withColumn("is_zero", F.lit(zero))


@dataclass
class Level:
    level: int
    n_vertices: int
    n_parts: int
    dim: int
    offset: int
    is_zero: bool


@dataclass
class Hierarchy:
    """The levels, shallowest first, with members ``(level, id, region)`` and edges ``(level, src, dst)``."""

    levels: list[Level]
    members: DataFrame
    edges: DataFrame
    rounds: list[int] = field(default_factory=list)

    def level_table(self, spark) -> DataFrame:
        rows = [(x.level, x.n_vertices, x.n_parts, x.dim, x.offset, x.is_zero) for x in self.levels]
        return spark.createDataFrame(
            rows, "level int, n_vertices bigint, n_parts int, dim int, offset int, is_zero boolean"
        )


def partition_hierarchy(
    graph: Graph,
    num_parts: int = 5,
    dim: int = 128,
    vertex_limit: int = 10,
    min_dim: int = 10,
    seed: int = 0,
    directed: bool = False,
    zero_narrow_level: bool = False,
    scratch: Scratch | None = None,
) -> Hierarchy:
    """Split the graph into seeded regions, recurse on the cut graph, and assign widths.

    A level with ``n <= vertex_limit`` vertices, or else width below
    ``min_dim``, is terminal: one region labelled by its smallest id, flagged
    for zeros only in the narrow case and only with ``zero_narrow_level``.
    Levels with no vertices or zero width are omitted, so widths sum to
    ``dim``.  The thresholds apply at every depth.
    """
    if num_parts < 1 or dim < 1 or vertex_limit < 0 or min_dim < 0:
        raise ValueError("num_parts and dim must be positive; thresholds non-negative")
    spark = graph.vertices.sparkSession
    scratch = scratch or Scratch(spark, "hierarchy")
    verts = scratch.write(graph.vertices.select("id").distinct(), "level1-vertices")
    edges = scratch.write(graph.edges.select("src", "dst").distinct(), "level1-edges")
    levels: list[Level] = []
    members_paths: list[str] = []
    edge_paths: list[str] = []
    d, lvl, offset = dim, 1, 0
    while d > 0:
        n = verts.count()
        if n == 0:
            break
        if is_terminal(n, d, vertex_limit, min_dim):
            labels = terminal_labels(verts)
            zero = bool(zero_narrow_level and n > vertex_limit and d < min_dim)
            p = scratch.path(f"members-{lvl}")
            labels.select(F.lit(lvl).alias("level"), "id", "region").write.parquet(p)
            members_paths.append(p)
            pe = scratch.path(f"edges-{lvl}")
            edges.select(F.lit(lvl).alias("level"), "src", "dst").write.parquet(pe)
            edge_paths.append(pe)
            levels.append(Level(lvl, n, 1, d, offset, zero))
            break
        k = min(num_parts, n)
        seeds = sample_seeds(verts, k, seed, lvl)
        labels = grow_partitions(verts, edges, seeds, directed=directed, seed=seed, level=lvl, scratch=scratch)
        p = scratch.path(f"members-{lvl}")
        labels.select(F.lit(lvl).alias("level"), "id", "region").write.parquet(p)
        members_paths.append(p)
        pe = scratch.path(f"edges-{lvl}")
        edges.select(F.lit(lvl).alias("level"), "src", "dst").write.parquet(pe)
        edge_paths.append(pe)
        lab = spark.read.parquet(p).select(F.col("id").alias("vertex"), "region")
        cut = scratch.write(cut_edges(edges, lab), f"cut-{lvl}")
        border = scratch.write(border_vertices(cut), f"border-{lvl}")
        b = border.count()
        this_d, next_d = split_dimensions(n, b, d)
        levels.append(Level(lvl, n, k, this_d, offset, False))
        offset += this_d
        if next_d == 0 or b == 0:
            break
        verts, edges, d, lvl = border, cut, next_d, lvl + 1
    if members_paths:
        members = spark.read.parquet(*members_paths)
        lvl_edges = spark.read.parquet(*edge_paths)
    else:
        members = spark.createDataFrame([], "level int, id bigint, region bigint")
        lvl_edges = spark.createDataFrame([], "level int, src bigint, dst bigint")
    return Hierarchy(levels=levels, members=members, edges=lvl_edges)


def partition_members(members: DataFrame, level: int | None = None) -> DataFrame:
    """``(level, region, id)``: each region's vertices, per level or for one level."""
    m = members if level is None else members.where(F.col("level") == level)
    return m.select("level", "region", "id")
