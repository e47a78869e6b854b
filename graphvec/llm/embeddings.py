"""Near-duplicate embeddings from int8 tile products with exact error bounds.

Vectors are scaled to length 1 and rounded to int8.  Each keeps the length of
its own rounding error, which bounds how far any of its approximate cosines can
be off.  Two blocks of vectors are multiplied at a time, and only pairs whose
bound reaches the threshold are computed again in double precision.

Equal vectors are merged first and counted.  A tile returns link counts and a
spanning forest of its links, never the pairs, so that a large group of near
copies costs a few rows for each vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphvec.operators.components import connected_components
from graphvec.session import Scratch
from graphvec.sources.tables import read_table

STRIP = 512
EXACT_PAIRS = 65_536
#: Products of int8 values summed in float32 are whole numbers below 2 ** 24 up to this width.
EXACT_WIDTH = 1024


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 values (as float32), their scale, and the length of each row's rounding error."""
    scale = np.abs(units).max(axis=1, keepdims=True) / 127
    values = np.rint(units / scale)
    error = np.sqrt(((units - values * scale) ** 2).sum(axis=1))
    return values.astype(np.float32), scale[:, 0], error


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    parts = range(0, a.shape[1], EXACT_WIDTH)
    if len(parts) == 1:
        return a @ b.T
    return sum((a[:, i : i + EXACT_WIDTH] @ b[:, i : i + EXACT_WIDTH].T).astype(np.float64) for i in parts)


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked places a common label, the smallest place of their group."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (up := label[label]).tobytes() != label.tobytes():
            label[:] = up


def tile_links(left: np.ndarray, right: np.ndarray | None, weights: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Weighted link counts and group labels of the rows of ``left`` and then ``right``.

    With ``right`` none, ``left`` is compared with itself.
    """
    both = left if right is None else np.concatenate((left, right))
    units = both / np.sqrt((both * both).sum(axis=1, keepdims=True))
    values, scale, error = quantise(units)
    first = len(left)
    columns = slice(0, None) if right is None else slice(first, None)
    counts, label = np.zeros(len(both), np.int64), np.arange(len(both))
    reach = 1 + 2 * error
    for at in range(0, first, STRIP):
        rows = slice(at, min(first, at + STRIP))
        cosine = _products(values[rows], values[columns]) * scale[rows, None] * scale[None, columns]
        cosine += error[rows, None] * reach[None, columns] + error[None, columns] + 1e-6
        a, b = np.nonzero(cosine >= threshold)
        a, b = a + at, b + columns.start
        if right is None:
            a, b = a[a < b], b[a < b]
        for k in range(0, len(a), EXACT_PAIRS):
            i, j = a[k : k + EXACT_PAIRS], b[k : k + EXACT_PAIRS]
            linked = np.einsum("ij,ij->i", units[i], units[j]) >= threshold
            i, j = i[linked], j[linked]
            np.add.at(counts, i, weights[j])
            np.add.at(counts, j, weights[i])
            _merge(label, i, j)
    return counts, label


def _tile(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        width = len(table.column("embedding")[0])
        side = table.column("second").to_numpy()
        order = np.argsort(side, kind="stable")
        flat = table.column("embedding").chunk(0).flatten().to_numpy().astype(np.float64)
        vectors = flat.reshape(-1, width)[order]
        keys, weights = table.column("key").to_numpy()[order], table.column("copies").to_numpy()[order]
        first = int((~side.astype(bool)).sum())
        alone = bool(table.column("row_block")[0].as_py() == table.column("column_block")[0].as_py())
        counts, label = tile_links(vectors[:first], None if alone else vectors[first:], weights, threshold)
        hit = np.flatnonzero(counts > 0)
        return pa.table({"key": keys[hit], "links": counts[hit], "root": keys[label[hit]]})

    return run


def embedding_groups(vectors: DataFrame, threshold: float = 0.95, block_rows: int = 4096,
                     id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, n_links, component_id, kept)`` for each row of ``vectors``.

    Vectors are linked at a cosine of at least ``threshold``, in double
    precision.  ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the row that has it.  Vectors that are null, empty, zero or
    hold a null or non-finite component link with nothing, nor do vectors of
    different widths.  Repeated rows link with each other.

    Every block of about ``block_rows`` vectors is multiplied with every other,
    so work grows with the square of the distinct vectors; memory doesn't.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "embeddings")
    bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.coalesce(~bad & F.exists(vector_col, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("embedding"), sound.alias("sound"))
    rows = rows.withColumn("key", F.when(F.col("sound"), F.xxhash64("embedding")))
    distinct = scratch.write(
        rows.where("sound").groupBy("key").agg(F.any_value("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"), F.min("id").alias("first")),
        "distinct",
    )
    blocks = 1 + distinct.count() // block_rows
    own = distinct.select("key", "embedding", "copies", F.size("embedding").alias("width"), F.pmod("key", F.lit(blocks)).cast("int").alias("own"))
    placed = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "width", F.least("own", "other").alias("row_block"), F.greatest("own", "other").alias("column_block"),
        (F.col("own") > F.col("other")).alias("second"), "key", "embedding", "copies",
    )
    tiles = scratch.write(
        placed.groupBy("width", "row_block", "column_block").applyInArrow(_tile(threshold), "key long, links long, root long"), "tiles"
    )
    links = tiles.groupBy("key").agg(F.sum("links").alias("links"))
    edges = tiles.select(F.col("key").alias("src"), F.col("root").alias("dst")).where("src != dst")
    parts = connected_components(distinct.select(F.col("key").alias("id")), edges, scratch.child("components"))
    named = scratch.write(distinct.select("key", "copies", "first").join(parts.withColumnRenamed("id", "key"), "key").join(links, "key", "left"), "named")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    known = named.join(smallest, "component").select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.select("id", "key").join(known, "key", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    ).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def embedding_near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``embeddings`` at a cosine of 0.95 or more."""
    return embedding_groups(read_table(spark, folder, "embeddings"), 0.95).withColumnRenamed("id", "vec_id")
