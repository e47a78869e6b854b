"""A human-readable preview of an embedding: ``'id : v1,v2,...'`` lines.

Values are written in the shortest decimal that reads back to the same
double, laid out plainly for magnitudes from 0.001 up to 10,000,000 and in
``E`` notation outside, the customary notation of the JVM.  Only the preview
rows (at most ``n``) are formatted, by an Arrow-batched pandas function.
"""

from __future__ import annotations

import sys

import math
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Python workers may not have this package installed: ship this module's code with its UDFs.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def format_double(x: float) -> str:
    """``0.0``, ``-1.25``, ``1.0E-4``, ``1.2345678E7``: shortest round-trip digits."""
    if x is None:
        return "null"
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "0.0"
    sign, digits, exp = Decimal(repr(float(x))).as_tuple()
    ds = "".join(map(str, digits))
    stripped = ds.rstrip("0")
    exp += len(ds) - len(stripped)
    ds = stripped.lstrip("0") or "0"
    e10 = len(ds) - 1 + exp
    neg = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        if e10 >= 0:
            whole = ds[: e10 + 1].ljust(e10 + 1, "0")
            frac = ds[e10 + 1 :] or "0"
            return f"{neg}{whole}.{frac}"
        return f"{neg}0.{'0' * (-e10 - 1)}{ds}"
    return f"{neg}{ds[0]}.{ds[1:] or '0'}E{e10}"


@pandas_udf(StringType())
def _join_values(v: pd.Series) -> pd.Series:
    return v.map(lambda arr: ",".join(format_double(float(a)) for a in arr) if arr is not None else None)


def first_vertices(blocks: DataFrame, vertices: DataFrame, n: int = 30) -> tuple[DataFrame, DataFrame]:
    """The rows of ``blocks`` and ``vertices`` that belong to the ``n`` smallest ids of both.

    A preview then merges the vectors that it shows and no others.
    """
    ids = vertices.select("id").unionByName(blocks.select(F.col("vertex").alias("id"))).distinct()
    first = ids.orderBy("id").limit(n)
    shown = F.broadcast(first.withColumnRenamed("id", "shown"))
    return blocks.join(shown, F.col("vertex").eqNullSafe(F.col("shown")), "left_semi"), first


def preview(embeddings: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` smallest vertex ids (signed order) as ``'id : v1,v2,...'`` lines."""
    top = embeddings.select("vertex", "vector").orderBy("vertex").limit(n)
    return top.select(
        "vertex", F.concat(F.col("vertex").cast("string"), F.lit(" : "), _join_values("vector")).alias("line")
    )
