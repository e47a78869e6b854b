"""Graph structure: the undirected view, neighbourhoods, degrees and region joins.

A graph is a pair of DataFrames, ``vertices(id)`` and ``edges(src, dst)``,
both with 64-bit ids.  Region labels are ``(vertex, region)`` rows where a
null region means "reached by no seed"; labels are always compared
null-safely, so the unreached vertices form one region of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


@dataclass
class Graph:
    vertices: DataFrame
    edges: DataFrame


def graph_from_edges(edges: DataFrame, src: str = "src", dst: str = "dst", vertices: DataFrame | None = None) -> Graph:
    """Any two-column edge table as a :class:`Graph`, ids cast to 64 bits, repeats collapsed."""
    e = (
        edges.select(F.col(src).cast("long").alias("src"), F.col(dst).cast("long").alias("dst"))
        .dropna()
        .distinct()
    )
    v = e.select(F.explode(F.array("src", "dst")).alias("id"))
    if vertices is not None:
        v = v.union(vertices.select(F.col(vertices.columns[0]).cast("long").alias("id")))
    return Graph(vertices=v.where(F.col("id").isNotNull()).distinct(), edges=e)


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Every edge in both directions, each ordered pair once; a self-loop gives one row."""
    both = F.explode(
        F.array(
            F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
            F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
        )
    )
    return (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .select(both.alias("e"))
        .select("e.src", "e.dst")
        .distinct()
    )


#: Vertices that are numbered together, about.
NUMBERED_TOGETHER = 10_000


def number_vertices(edges: DataFrame) -> DataFrame:
    """``(id, number)``: a small number of its own for every end of ``edges``, the same in every run.

    Ids may be any 64-bit values, which hardly compress.  Numbers stay close to
    the count of vertices, so data that repeats a vertex often takes less than
    half the space with them.
    """
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).where(F.col("id").isNotNull()).distinct()
    groups = max(1, ids.count() // NUMBERED_TOGETHER)
    dealt = ids.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
    place = F.row_number().over(Window.partitionBy("group").orderBy("id")) - 1
    return dealt.select("id", (place * F.lit(groups).cast("long") + F.col("group")).alias("number"))


def with_numbers(edges: DataFrame, numbers: DataFrame) -> DataFrame:
    """``edges`` with both ends replaced by their numbers (see :func:`number_vertices`)."""
    src, dst = (numbers.select(F.col("id").alias(end), F.col("number").alias(f"{end}_number")) for end in ("src", "dst"))
    others = [c for c in edges.columns if c not in ("src", "dst")]
    return edges.join(src, "src").join(dst, "dst").select(*others, F.col("src_number").alias("src"), F.col("dst_number").alias("dst"))


def neighbor_sets(edges: DataFrame) -> DataFrame:
    """``(id, nbrs)``: distinct undirected neighbours, sorted as signed 64-bit ids."""
    return (
        undirected_edges(edges)
        .groupBy(F.col("src").alias("id"))
        .agg(F.array_sort(F.collect_list("dst")).alias("nbrs"))
    )


def degrees(edges: DataFrame) -> DataFrame:
    """``(id, degree)``: the number of distinct undirected neighbours.

    The distinct pairs are shuffled on the pair, then counted per vertex
    with a map-side partial count, so a hub's edges never meet in one task.
    """
    return undirected_edges(edges).groupBy(F.col("src").alias("id")).agg(F.count("*").alias("degree"))


def drop_isolated(vertices: DataFrame, edges: DataFrame, id_col: str = "vertex_id") -> DataFrame:
    """Table vertices that touch at least one edge with two non-null ends."""
    ends = (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .select(F.explode(F.array("src", "dst")).alias("_id"))
        .distinct()
    )
    return vertices.join(ends, vertices[id_col] == ends["_id"], "left_semi")


def edge_triangles(und: DataFrame) -> DataFrame:
    """``(prev, cur, n_common)``: triangles through each directed pair of a simple graph.

    ``und`` holds both directions of every edge, no self-loops.  Each edge is
    oriented from the lower to the higher (degree, id) rank, wedges are
    enumerated only at their lowest vertex, and a wedge is closed by a semi
    join.  A hub then has few out-edges, so the work is bounded by
    O(E^1.5) instead of the sum of squared degrees.
    """
    deg = und.groupBy(F.col("src").alias("v")).agg(F.count("*").alias("d"))
    ranked = (
        und.join(deg.select(F.col("v").alias("src"), F.col("d").alias("ds")), "src")
        .join(deg.select(F.col("v").alias("dst"), F.col("d").alias("dd")), "dst")
    )
    oriented = ranked.where(
        (F.col("ds") < F.col("dd")) | ((F.col("ds") == F.col("dd")) & (F.col("src") < F.col("dst")))
    ).select("src", "dst")
    a = oriented.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    b = oriented.select(F.col("src").alias("u"), F.col("dst").alias("w"))
    wedges = a.join(b, "u").where(F.col("v") < F.col("w"))
    closed = und.select(F.col("src").alias("v"), F.col("dst").alias("w"))
    tri = wedges.join(closed, ["v", "w"], "left_semi")
    sides = F.explode(
        F.array(
            F.struct(F.col("u").alias("prev"), F.col("v").alias("cur")),
            F.struct(F.col("v").alias("prev"), F.col("u").alias("cur")),
            F.struct(F.col("u").alias("prev"), F.col("w").alias("cur")),
            F.struct(F.col("w").alias("prev"), F.col("u").alias("cur")),
            F.struct(F.col("v").alias("prev"), F.col("w").alias("cur")),
            F.struct(F.col("w").alias("prev"), F.col("v").alias("cur")),
        )
    )
    return (
        tri.select(sides.alias("s"))
        .select("s.prev", "s.cur")
        .groupBy("prev", "cur")
        .agg(F.count("*").alias("n_common"))
    )


def neighbor_overlap(edges: DataFrame) -> DataFrame:
    """Per step ``prev -> cur``: cur's other neighbours shared with prev, and not shared.

    Self-loops are ignored.  ``n_common`` is the number of triangles through
    the pair (see :func:`edge_triangles`) and ``n_outward`` the rest of
    ``cur``'s degree, so no neighbour list is ever held in one row.
    """
    und = undirected_edges(edges).where(F.col("src") != F.col("dst"))
    deg = und.groupBy(F.col("src").alias("cur")).agg(F.count("*").alias("deg"))
    common = edge_triangles(und)
    steps = und.select(F.col("src").alias("prev"), F.col("dst").alias("cur"))
    nc = F.coalesce("n_common", F.lit(0)).cast("long")
    return (
        steps.join(deg, "cur")
        .join(common, ["prev", "cur"], "left")
        .select("prev", "cur", nc.alias("n_common"), (F.col("deg") - 1 - nc).cast("long").alias("n_outward"))
    )


def triplets(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """``(src, dst, src_region, dst_region)`` for edges whose ends both carry a label row."""
    ls = labels.select(F.col("vertex").alias("src"), F.col("region").alias("src_region"))
    ld = labels.select(F.col("vertex").alias("dst"), F.col("region").alias("dst_region"))
    return edges.join(ls, "src").join(ld, "dst").select("src", "dst", "src_region", "dst_region")


def internal_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """``(region, src, dst)``: undirected pairs inside one region, no self-loops."""
    t = triplets(undirected_edges(edges).where(F.col("src") != F.col("dst")), labels)
    return t.where(F.col("src_region").eqNullSafe(F.col("dst_region"))).select(
        F.col("src_region").alias("region"), "src", "dst"
    )


def directed_internal_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """``(region, src, dst)``: distinct directed pairs inside one region, no self-loops."""
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    t = triplets(e.select("src", "dst").distinct(), labels)
    return t.where(F.col("src_region").eqNullSafe(F.col("dst_region"))).select(
        F.col("src_region").alias("region"), "src", "dst"
    )


def cut_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Directed edges whose labelled ends lie in different regions (the next level's graph)."""
    t = triplets(edges, labels)
    return t.where(~F.col("src_region").eqNullSafe(F.col("dst_region"))).select("src", "dst")


def border_vertices(cut: DataFrame) -> DataFrame:
    """``(id)`` of every vertex on a cut edge."""
    return cut.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def degree_distribution(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(degree, n_vertices)``, counting table vertices without edges as degree 0."""
    deg = degrees(edges)
    v = vertices.select(F.col("id")).distinct()
    alld = v.join(deg, "id", "full_outer").select(F.coalesce("degree", F.lit(0)).cast("long").alias("degree"))
    return alld.groupBy("degree").agg(F.count("*").alias("n_vertices"))


def top_degree_vertices(edges: DataFrame, vertices: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest-degree vertices, ties by id, with the vertex table's handle.

    The ordering limit is planned as a distributed top-k: each partition
    keeps its own best ``k`` before one small final sort.
    """
    top = degrees(edges).orderBy(F.col("degree").desc(), F.col("id").asc()).limit(k)
    handles = vertices.select(F.col("vertex_id").alias("id"), "handle")
    top = top.join(handles, "id", "left").dropDuplicates(["id"])

    w = Window.orderBy(F.col("degree").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "id", "degree", "handle")
