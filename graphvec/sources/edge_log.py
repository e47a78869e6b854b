"""Cleaning the raw edge log into the graph's edge set, current and as of a time.

The edge log is append-only: redelivered copies share an ``edge_id``, the same
pair can arrive under several ids, endpoints may be null, and removals arrive
in a separate log.  These functions turn it into the tables the embedding
reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_COLUMNS = ["edge_id", "src", "dst", "attr", "kind", "created_at", "loaded_at"]


def edge_records(graph_edges: DataFrame) -> DataFrame:
    """One row per ``edge_id``; rows with equal ids are copies, so any one stands."""
    return graph_edges.dropDuplicates(["edge_id"])


def normalize_edges(graph_edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """The directed edge set: 64-bit endpoints, null endpoints dropped, repeats collapsed."""
    return (
        graph_edges.select(F.col(src).cast("long").alias("src"), F.col(dst).cast("long").alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
    )


def current_edges(graph_edges: DataFrame, edge_removals: DataFrame) -> DataFrame:
    """Live edge records: every record whose id no removal names, columns unchanged.

    A left anti join against the removed ids; repeated removals and removals
    of unknown ids fall out of the join on their own.
    """
    removed = edge_removals.select("edge_id").distinct()
    return edge_records(graph_edges).join(removed, "edge_id", "left_anti").select(*EDGE_COLUMNS)


def snapshot_as_of(graph_edges: DataFrame, edge_removals: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The edge records known at ``cutoff``: created and loaded before it, not yet removed.

    Rows that arrived after the cut-off are excluded however old their event
    time, so re-running an embedding on the snapshot reproduces what was
    visible then.
    """
    t = F.lit(cutoff).cast("timestamp")
    removed = edge_removals.where(F.col("removed_at") < t).select("edge_id").distinct()
    return (
        edge_records(graph_edges)
        .where((F.col("created_at") < t) & (F.col("loaded_at") < t))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .join(removed, "edge_id", "left_anti")
        .select("edge_id", "src", "dst")
    )


def graph_vertex_set(graph_edges: DataFrame, graph_vertices: DataFrame) -> DataFrame:
    """Every table vertex and edge endpoint, flagged by where it occurs.

    ``has_edge`` holds for endpoints of rows whose other end is non-null.
    """
    ends = graph_edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.col("dst").isNotNull().alias("has_edge")),
                F.struct(F.col("dst").alias("id"), F.col("src").isNotNull().alias("has_edge")),
            )
        ).alias("e")
    ).select("e.*").where(F.col("id").isNotNull())
    ends = ends.groupBy("id").agg(F.max("has_edge").alias("has_edge"))
    table = graph_vertices.select(F.col("vertex_id").alias("id")).distinct().withColumn("in_table", F.lit(True))
    return (
        table.join(ends, "id", "full_outer")
        .select(
            "id",
            F.coalesce("in_table", F.lit(False)).alias("in_table"),
            F.coalesce("has_edge", F.lit(False)).alias("has_edge"),
        )
    )


def all_vertices(graph_edges: DataFrame, graph_vertices: DataFrame) -> DataFrame:
    """``(id)`` of every table vertex and every non-null edge endpoint."""
    ends = graph_edges.select(F.explode(F.array("src", "dst")).alias("id")).where(F.col("id").isNotNull())
    return ends.union(graph_vertices.select(F.col("vertex_id").alias("id"))).distinct()


def graph_from_log(graph_edges: DataFrame, graph_vertices: DataFrame | None = None):
    """The embedding's graph: normalised edges plus every table vertex."""
    from graphvec.operators.structure import Graph

    edges = normalize_edges(graph_edges)
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    if graph_vertices is not None:
        ends = ends.union(graph_vertices.select(F.col("vertex_id").cast("long").alias("id")))
    return Graph(vertices=ends.where(F.col("id").isNotNull()).distinct(), edges=edges)


def pairs_before_and_after(graph_edges: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Undirected pairs ``(a, b)``, ``a < b``, that first linked before ``cutoff``, and those that did later."""
    ends = graph_edges.where("src is not null and dst is not null and src <> dst")
    pairs = ends.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(F.min("created_at").alias("first"))
    late = F.col("first") >= F.lit(cutoff).cast("timestamp")
    return pairs.where(~late).select("a", "b"), pairs.where(late).select("a", "b")
