"""A table that micro-batches keep current key by key, stored as Parquet files by key bucket.

Every key belongs to one bucket, so a batch reads and writes only the buckets of its own keys.
A version of the table is a list of buckets and the folder that holds each one.  The list is
written last and no listed folder is ever written again, so a stop at any moment leaves the
last complete version in place.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphvec.session import remove_folder

VERSION_SCHEMA = "version bigint, buckets int, bucket int, folder string"


class KeyedTable:
    """Rows with unique ``keys``, replaced and removed by numbered batches.

    ``buckets`` counts the parts of a new table; an existing one keeps its number.  More buckets
    mean less to rewrite for a small batch and more files.  Replaced buckets stay for one more
    version, for readers that have just begun, and are then removed if this object wrote them.
    What a stopped run left behind stays: its owner may remove folders that no version lists.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str, buckets: int = 64):
        self.spark, self.path, self.keys, self.schema = spark, path.rstrip("/"), keys, schema
        self.version, self.buckets, self.folders = self._latest(buckets)
        self._written: set[str] = set()
        self._replaced: list[str] = []

    def _latest(self, buckets: int) -> tuple[int | None, int, dict[int, str]]:
        """Number, bucket count and bucket folders of the last complete version."""
        try:
            listed = self.spark.read.schema(VERSION_SCHEMA).parquet(f"{self.path}/versions")
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return None, buckets, {}
            raise
        last = listed.agg(F.max("version")).first()[0]
        if last is None:
            return None, buckets, {}
        rows = listed.where(F.col("version") == last).collect()
        return last, rows[0]["buckets"], {r["bucket"]: r["folder"] for r in rows if r["bucket"] is not None}

    def _publish(self, version: int, folders: dict[int, str]) -> None:
        """List the folders of a version; one row without a bucket stands for the version itself."""
        rows = [(self.buckets, None, None), *((self.buckets, b, f) for b, f in sorted(folders.items()))]
        listed = self.spark.createDataFrame(rows, "buckets int, bucket int, folder string")
        listed.coalesce(1).write.mode("append").parquet(f"{self.path}/versions/version={version}")

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        """All rows of the last complete version."""
        self.version, self.buckets, self.folders = self._latest(self.buckets)
        return self._rows(list(self.folders.values()))

    def apply(self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None) -> None:
        """Replace the keys of ``upserts``, drop those of ``deletes`` and publish version ``batch_id``.

        A batch that was published before is left out, so that one repeated after a restart
        changes nothing.  A key must not be in both tables.
        """
        if self.version is not None and self.version >= batch_id:
            return
        changes = upserts.withColumn("removed", F.lit(False))
        if deletes is not None:
            changes = changes.unionByName(
                deletes.select(*self.keys).withColumn("removed", F.lit(True)), allowMissingColumns=True
            )
        name = f"{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        # A table of the changes keeps the stream's state from being worked out again for each use.
        change_folder = f"{self.path}/changes/{name}"
        changes.withColumn("bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")).write.parquet(change_folder)
        changes = self.spark.read.schema(f"{self.schema}, removed boolean, bucket int").parquet(change_folder)

        touched = {r["bucket"] for r in changes.select("bucket").distinct().collect()}
        folders = {b: f for b, f in self.folders.items() if b not in touched}
        replaced = [f for b, f in self.folders.items() if b in touched]
        if touched:
            written = self._rewrite(changes, replaced, f"{self.path}/rows/{name}")
            self._written.update(written.values())
            folders |= written
        self._publish(batch_id, folders)
        self.version, self.folders = batch_id, folders
        for folder in (change_folder, *self._replaced):
            remove_folder(self.spark, folder)
        self._replaced = [f for f in replaced if f in self._written]

    def _rewrite(self, changes: DataFrame, old: list[str], folder: str) -> dict[int, str]:
        """Write the changed buckets to ``folder``; return the place of each one that still has rows."""
        rows = self._rows(old)
        same_key = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(changes[k]) for k in self.keys])
        kept = rows.join(changes, same_key, "left_anti")
        kept = kept.withColumn("bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))
        new = kept.unionByName(changes.where(~F.col("removed")).drop("removed"))
        new.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(folder)
        left = self.spark.read.schema("bucket int").parquet(folder).distinct().collect()
        return {r["bucket"]: f"{folder}/bucket={r['bucket']}" for r in left}
