"""Array-of-double helpers that stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zeros(dim) -> Column:
    """An array of ``dim`` zeros (``dim`` may be a column or an int)."""
    d = dim if isinstance(dim, Column) else F.lit(int(dim))
    return F.array_repeat(F.lit(0.0), d)


def is_valid_vector(vec: Column, dim) -> Column:
    """True when ``vec`` is non-null, has exactly ``dim`` elements and no NaN or null."""
    d = dim if isinstance(dim, Column) else F.lit(int(dim))
    return (
        vec.isNotNull()
        & (F.size(vec) == d)
        & ~F.exists(vec, lambda x: F.isnan(x) | x.isNull())
    )


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))


def cosine(a: Column, b: Column) -> Column:
    return dot(a, b) / (norm(a) * norm(b))


def is_all_zero(vec: Column) -> Column:
    return F.forall(vec, lambda x: x == F.lit(0.0))
