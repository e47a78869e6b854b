"""Seeded, placement-independent uniform draws.

``rand(seed)`` depends on how rows are laid out in partitions, so a job that
is retried after losing an executor, or run on another cluster size, would
draw different numbers.  Every draw here is a hash of the seed, a tag naming
the decision and the keys that identify it, so the same decision always gets
the same number wherever and whenever it is computed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def _as_col(k) -> Column:
    return F.col(k) if isinstance(k, str) else k


def uniform(seed: int, tag: str, *keys) -> Column:
    """A uniform double in [0, 1) determined by ``(seed, tag, keys...)``.

    Uses the 64-bit xxHash of the typed values, keeps its top 53 bits and
    scales them, so the result is exact in a double.  Each key is followed by
    its null flag, so a null key still separates draws.
    """
    cols = [F.lit(int(seed)).cast("long"), F.lit(tag)]
    for k in keys:
        c = _as_col(k)
        cols.extend([c, c.isNull()])
    h = F.xxhash64(*cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)
