"""R-MAT random graphs (Chakrabarti, Zhan and Faloutsos, SDM 2004) as a table source.

Each draw picks one quadrant of the adjacency matrix per id bit, with fixed
odds, so a few ids collect most edges.  Draws are numbered; a pair's first
draw decides its place, and the graph is the first ``num_edges`` distinct
pairs in draw order.  Everything is computed on the executors: the driver
only sees a histogram of draw numbers to find the cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphvec.functions.random import uniform

# Quadrant odds per id bit: top-left, top-right, bottom-left, bottom-right.
QUADRANT_ODDS = (0.45, 0.15, 0.15, 0.25)
_BUCKET = 1 << 20


def id_space(num_vertices: int) -> int:
    """The smallest power of two at least ``num_vertices``."""
    n = 1
    while n < num_vertices:
        n *= 2
    return n


def _pairs(spark: SparkSession, draws: int, bits: int, seed: int) -> DataFrame:
    a, b, c, _ = QUADRANT_ODDS
    d = spark.range(draws).withColumnRenamed("id", "draw")
    exprs_src, exprs_dst = F.lit(0).cast("long"), F.lit(0).cast("long")
    for bit in range(bits):
        u = uniform(seed, "rmat", "draw", F.lit(bit))
        quad = F.when(u < a, 0).when(u < a + b, 1).when(u < a + b + c, 2).otherwise(3)
        weight = F.lit(1 << (bits - 1 - bit)).cast("long")
        exprs_src = exprs_src + F.when(quad >= 2, weight).otherwise(0)
        exprs_dst = exprs_dst + F.when((quad == 1) | (quad == 3), weight).otherwise(0)
    return d.select("draw", exprs_src.alias("src"), exprs_dst.alias("dst")).groupBy("src", "dst").agg(
        F.min("draw").alias("draw")
    )


def rmat_edges(spark: SparkSession, num_vertices: int, num_edges: int, seed: int) -> DataFrame:
    """Exactly ``num_edges`` distinct directed pairs over ids ``0 .. N-1`` (self-loops allowed)."""
    n = id_space(num_vertices)
    if num_edges < 0 or num_edges > n * n:
        raise ValueError(f"num_edges must lie in [0, {n * n}]")
    if num_edges == 0:
        return spark.createDataFrame([], "src bigint, dst bigint")
    bits = max(n.bit_length() - 1, 0)
    draws = max(2 * num_edges, 1024)
    while True:
        pairs = _pairs(spark, draws, bits, seed).cache()
        hist = (
            pairs.groupBy(F.floor(F.col("draw") / _BUCKET).alias("b")).count().orderBy("b").collect()
        )
        total = sum(r["count"] for r in hist)
        if total >= num_edges:
            break
        pairs.unpersist()
        if draws > 64 * (n * n + 1024) * 16:
            raise RuntimeError("R-MAT did not reach the requested edge count")
        draws *= 4
    # Bucket of draw numbers where the running count crosses num_edges.
    run, cut_bucket, before = 0, None, 0
    for r in hist:
        if run + r["count"] >= num_edges:
            cut_bucket, before = r["b"], run
            break
        run += r["count"]
    lo = pairs.where(F.floor(F.col("draw") / _BUCKET) < cut_bucket)
    edge = pairs.where(F.floor(F.col("draw") / _BUCKET) == cut_bucket)
    need = num_edges - before
    edge = edge.withColumn("_r", F.row_number().over(Window.partitionBy(F.floor(F.col("draw") / _BUCKET)).orderBy("draw")))
    edge = edge.where(F.col("_r") <= need).drop("_r")
    return lo.unionByName(edge).select("src", "dst")


def rmat_graph(spark: SparkSession, num_vertices: int, num_edges: int, seed: int):
    """The R-MAT edges as a :class:`~graphvec.operators.structure.Graph` of the vertices on them."""
    from graphvec.operators.structure import graph_from_edges

    return graph_from_edges(rmat_edges(spark, num_vertices, num_edges, seed))
