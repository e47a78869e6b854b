"""Merging per-level blocks into one full-width vector per vertex.

Level ``i`` owns positions ``offset_i .. offset_i + dim_i - 1`` of the merged
vector, levels in ascending order.  The level specs are a handful of rows
(one per level), so they are read to the driver and turned into expressions;
the vectors themselves never leave the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphvec.functions.vectors import is_valid_vector, zeros


@dataclass(frozen=True)
class LevelSpec:
    level: int
    dim: int
    is_zero: bool = False


def read_specs(level_specs: DataFrame) -> list[LevelSpec]:
    rows = level_specs.select("level", "dim", "is_zero").orderBy("level").collect()
    return [LevelSpec(int(r["level"]), int(r["dim"]), bool(r["is_zero"])) for r in rows]


def offsets(specs: list[LevelSpec]) -> dict[int, tuple[int, int, int]]:
    """``level -> (left, dim, right)``."""
    total = sum(s.dim for s in specs)
    out, left = {}, 0
    for s in sorted(specs, key=lambda x: x.level):
        out[s.level] = (left, s.dim, total - left - s.dim)
        left += s.dim
    return out


def _spec_col(specs, pick) -> F.Column:
    expr = None
    for s in specs:
        v = F.lit(pick(s))
        expr = F.when(F.col("level") == s.level, v) if expr is None else expr.when(F.col("level") == s.level, v)
    return expr if expr is not None else F.lit(None)


def level_blocks(rows: DataFrame, specs: list[LevelSpec]) -> DataFrame:
    """``(level, vertex, vector)`` per distinct ``(level, vertex)`` of the stored rows.

    The block is the stored vector when it is valid (non-null, the level's
    width, no NaN) at a level that is trained, otherwise zeros.  Rows at
    unknown levels are left out.
    """
    known = [s.level for s in specs]
    r = rows.where(F.col("level").isin(known)).dropDuplicates(["level", "vertex"])
    dim = _spec_col(specs, lambda s: s.dim)
    zero = _spec_col(specs, lambda s: s.is_zero)
    ok = (~zero) & is_valid_vector(F.col("vector"), dim)
    return r.select("level", "vertex", F.when(ok, F.col("vector")).otherwise(zeros(dim)).alias("vector"))


def pad_vectors(blocks: DataFrame, specs: list[LevelSpec]) -> DataFrame:
    """Zeros on the left for lower levels and on the right for higher ones."""
    left = _spec_col(specs, lambda s: offsets(specs)[s.level][0])
    right = _spec_col(specs, lambda s: offsets(specs)[s.level][2])
    return blocks.select(
        "level", "vertex", F.concat(zeros(left), F.col("vector"), zeros(right)).alias("vector")
    )


def sum_vectors(padded: DataFrame) -> DataFrame:
    """Element-wise sum per vertex; summing vectors of unequal width fails the job."""
    g = padded.groupBy("vertex").agg(
        F.collect_list("vector").alias("vs"), F.min(F.size("vector")).alias("w0"), F.max(F.size("vector")).alias("w1")
    )
    checked = F.when(
        F.col("w0") != F.col("w1"), F.raise_error(F.lit("sum_vectors: vectors of unequal width"))
    ).otherwise(F.col("w0"))
    summed = F.aggregate(
        "vs", zeros(checked), lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b)
    )
    return g.select("vertex", summed.alias("vector"))


def merge_levels(blocks: DataFrame, specs: list[LevelSpec], vertices: DataFrame | None = None) -> DataFrame:
    """Concatenate level blocks per vertex, zeros for levels the vertex lacks.

    One aggregation over all levels: each vertex's rows meet once, and a
    ``first(when(level = i, ...))`` per level picks its block.  ``vertices``
    (column ``id``) adds rows of all zeros for vertices with no block.
    """
    specs = sorted(specs, key=lambda s: s.level)
    aggs = [F.first(F.when(F.col("level") == s.level, F.col("vector")), ignorenulls=True).alias(f"b{s.level}") for s in specs]
    if not specs:
        g = blocks.select("vertex").distinct()
    else:
        g = blocks.groupBy("vertex").agg(*aggs)
    if vertices is not None:
        g = vertices.select(F.col("id").alias("vertex")).distinct().join(g, "vertex", "full_outer")
    parts = [F.coalesce(F.col(f"b{s.level}"), zeros(s.dim)) for s in specs]
    vec = F.concat(*parts) if parts else F.array().cast("array<double>")
    return g.select("vertex", vec.cast("array<double>").alias("vector"))


def region_vector_rejects(rows: DataFrame, specs: list[LevelSpec]) -> DataFrame:
    """Stored rows that are replaced by zeros at trained levels, with the first reason."""
    r = rows.dropDuplicates(["level", "vertex"])
    known = [s.level for s in specs]
    dim = _spec_col(specs, lambda s: s.dim)
    zero = _spec_col(specs, lambda s: s.is_zero)
    has_nan = F.exists("vector", lambda x: F.isnan(x))
    reason = (
        F.when(~F.col("level").isin(known), F.lit("unknown_level"))
        .when(zero, F.lit(None))
        .when(F.col("vector").isNull(), F.lit("null_vector"))
        .when(F.size("vector") != dim, F.lit("wrong_width"))
        .when(has_nan, F.lit("nan"))
    )
    return (
        r.select("level", "vertex", reason.alias("reason"), F.size("vector").alias("width"), F.col("vector"))
        .where(F.col("reason").isNotNull())
        .select("level", "vertex", "reason", F.when(F.col("vector").isNotNull(), F.col("width")).cast("int").alias("width"))
    )
