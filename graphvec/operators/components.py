"""Connected components by alternating large-star and small-star rounds.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round re-links every vertex to the smallest id in its neighbourhood, so
the graph contracts into stars around each component's smallest id in
O(log^2 n) rounds, independent of the diameter.  Edges are kept as
``(a, b)`` with ``a > b``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from graphvec.session import Scratch


def _canonical(e: DataFrame) -> DataFrame:
    return (
        e.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    m = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    out = both.where(F.col("b") > F.col("a")).join(m, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _canonical(out)


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("a").agg(F.min("b").alias("m"))
    j = e.join(m, "a")
    out = j.select(F.col("b").alias("a"), F.col("m").alias("b")).union(j.select("a", F.col("m").alias("b")))
    return _canonical(out)


def connected_components(vertices: DataFrame, edges: DataFrame, scratch: Scratch | None = None,
                         max_rounds: int = 1000) -> DataFrame:
    """``(id, component)``: the smallest id of each vertex's undirected component."""
    spark = vertices.sparkSession
    scratch = scratch or Scratch(spark, "components")

    def written(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        """The round as a table, with a digest of its edge set taken while it was written."""
        seen = Observation()
        out = scratch.write(
            df.observe(
                seen,
                F.count(F.lit(1)).alias("n"),
                F.bit_xor(F.xxhash64("a", "b")).alias("x"),
                F.bit_xor(F.xxhash64("b", "a")).alias("y"),
            ),
            name,
        )
        got = seen.get
        return out, (got["n"], got["x"], got["y"])

    e, state = written(
        _canonical(
            edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select(
                F.col("src").alias("a"), F.col("dst").alias("b")
            )
        ),
        "cc-0",
    )
    for r in range(1, max_rounds + 1):
        if not state[0]:
            break
        before = state
        e, state = written(_small_star(_large_star(e)), f"cc-{r}")
        if state == before:
            break
    else:
        raise RuntimeError("connected components did not converge")
    centre = e.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
    return (
        vertices.select("id")
        .distinct()
        .join(centre, "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )
