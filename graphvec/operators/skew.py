"""Joins that stay spread over the tasks when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is common if it has more than one in this many of all rows, so there are fewer common keys than this.
COMMON_KEYS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], n_rows: int) -> DataFrame:
    """``rows`` joined with the one row that ``groups`` has for each of their ``keys``.

    ``groups`` gives the number ``n`` of a key's rows, and ``n_rows`` is at least
    the sum of all ``n``.  Common keys are broadcast, so their rows stay where
    they are; only the rows of the others are shuffled by key.  Rows with a null
    key, or a key that ``groups`` lacks, are left out.  ``n`` isn't returned.
    """
    common = F.col("n") * COMMON_KEYS > n_rows
    spread = F.broadcast(groups.where(common).drop("n"))
    others = rows.join(spread.select(*keys), keys, "left_anti").join(groups.where(~common).drop("n"), keys)
    return rows.join(spread, keys).unionByName(others)
