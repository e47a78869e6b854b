"""Streaming maintenance of the current edge table, vertex degrees and hourly counts.

Each job reads the edge log (and removals) as a file stream, keeps its exact
state in Spark's state store keyed by ``edge_id`` or vertex pair, and writes
every micro-batch's changed keys into a keyed table through ``foreachBatch``.

A batch re-run after a failure is applied once, so restarts from the checkpoint
neither lose nor double-apply changes.  No watermark is set: rows count however
late they are, so the state keeps one entry per key (a RocksDB state store
keeps that on disk).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphvec.session import checkpoint_root
from graphvec.streaming.keyed_table import KeyedTable

EDGE_SCHEMA = (
    "edge_id bigint, src bigint, dst bigint, attr bigint, kind string, created_at timestamp, loaded_at timestamp"
)
REMOVAL_SCHEMA = "removal_id bigint, edge_id bigint, removed_at timestamp, reason string"
HOUR_MICROS = 3_600_000_000
#: Bytes of files in a micro-batch, about; a larger file is one batch.
BATCH_BYTES = 256 * 2**20


def file_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet file stream over a folder, or over one file via its folder and a name filter.

    A micro-batch takes waiting files in the order in which they landed, up to
    about :data:`BATCH_BYTES`.  A backlog of many small files so costs as many
    rounds as its size asks for, not one round for each file.
    """
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    if fs.isFile(hp):
        return reader.option("pathGlobFilter", hp.getName()).parquet(hp.getParent().toString())
    return reader.parquet(path)


def _stream_root(spark: SparkSession, name: str, root: str | None, *sources: str) -> str:
    """A folder per job and input: a checkpoint must never be resumed against other sources."""
    tag = hashlib.sha1("|".join(sources).encode()).hexdigest()[:12]
    return (root or f"{checkpoint_root(spark)}/graphvec-streams").rstrip("/") + f"/{name}-{tag}"


def _run(query_writer, once: bool):
    q = query_writer.trigger(availableNow=True).start() if once else query_writer.start()
    if once:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def stream_current_edges(
    spark: SparkSession, edges_path: str, removals_path: str, root: str | None = None, once: bool = True
) -> DataFrame:
    """The current edge table, maintained from the edge log and removals as streams.

    Both streams are unioned into one keyed by ``edge_id``; the streaming
    aggregate remembers, per id, the record and whether any removal named
    it, so a removal that arrives before its edge still deletes it.  Each
    batch upserts live records and deletes removed ones.
    """
    base = _stream_root(spark, "current_edges", root, edges_path, removals_path)
    edges = file_stream(spark, edges_path, EDGE_SCHEMA)
    removals = file_stream(spark, removals_path, REMOVAL_SCHEMA)
    rec_cols = ["src", "dst", "attr", "kind", "created_at", "loaded_at"]
    e = edges.select("edge_id", F.struct(*rec_cols).alias("rec"), F.lit(False).alias("removed"))
    r = removals.select("edge_id", F.lit(None).cast(e.schema["rec"].dataType).alias("rec"), F.lit(True).alias("removed"))
    state = e.unionByName(r).groupBy("edge_id").agg(F.max("rec").alias("rec"), F.max("removed").alias("removed"))
    table = KeyedTable(spark, f"{base}/table", ["edge_id"], EDGE_SCHEMA)

    def sink(batch: DataFrame, batch_id: int):
        rows = batch.select("edge_id", "rec.*", "removed")
        ups = batch.where(~F.col("removed") & F.col("rec").isNotNull()).select("edge_id", "rec.*")
        dels = rows.where(F.col("removed")).select("edge_id")
        table.apply(batch_id, ups, dels)

    w = state.writeStream.outputMode("update").option("checkpointLocation", f"{base}/checkpoint").foreachBatch(sink)
    _run(w, once)
    return table.read()


def stream_vertex_degrees(spark: SparkSession, edges_path: str, root: str | None = None, once: bool = True) -> DataFrame:
    """``(id, degree)`` kept current from the edge log stream.

    Each edge becomes its two directed pairs; a stateful de-duplication
    passes every distinct pair once, and a streaming count per vertex adds
    it.  Copies, repeats and reversals therefore never count twice.
    """
    base = _stream_root(spark, "vertex_degrees", root, edges_path)
    edges = file_stream(spark, edges_path, EDGE_SCHEMA)
    pairs = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select(
        F.explode(F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
                          F.struct(F.col("dst").alias("a"), F.col("src").alias("b")))).alias("p")
    ).select("p.a", "p.b").dropDuplicates(["a", "b"])
    counts = pairs.groupBy(F.col("a").alias("id")).agg(F.count("*").alias("degree"))
    table = KeyedTable(spark, f"{base}/table", ["id"], "id bigint, degree bigint")

    def sink(batch: DataFrame, batch_id: int):
        table.apply(batch_id, batch.select("id", "degree"))

    w = counts.writeStream.outputMode("update").option("checkpointLocation", f"{base}/checkpoint").foreachBatch(sink)
    _run(w, once)
    return table.read()


def normalized_kind(c: F.Column) -> F.Column:
    k = F.lower(F.trim(c))
    return F.when(k.isNull() | (k == ""), F.lit("unknown")).otherwise(k)


def stream_hourly_edge_counts(spark: SparkSession, edges_path: str, root: str | None = None, once: bool = True) -> DataFrame:
    """``(hour, kind, n_edges)``: distinct edge records per UTC event hour and relation kind.

    Copies are removed by a stateful de-duplication on ``edge_id``; late
    rows land in their event hour because no watermark closes any hour.
    """
    base = _stream_root(spark, "hourly_edge_counts", root, edges_path)
    edges = file_stream(spark, edges_path, EDGE_SCHEMA)
    hour = F.timestamp_micros(F.floor(F.unix_micros("created_at") / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS))
    rec = edges.dropDuplicates(["edge_id"]).select(hour.alias("hour"), normalized_kind(F.col("kind")).alias("kind"))
    counts = rec.groupBy("hour", "kind").agg(F.count("*").alias("n_edges"))
    table = KeyedTable(spark, f"{base}/table", ["hour", "kind"], "hour timestamp, kind string, n_edges bigint")

    def sink(batch: DataFrame, batch_id: int):
        table.apply(batch_id, batch.select("hour", "kind", "n_edges"))

    w = counts.writeStream.outputMode("update").option("checkpointLocation", f"{base}/checkpoint").foreachBatch(sink)
    _run(w, once)
    return table.read()


def stream_current_edges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current edge table maintained from the two logs read as streams."""
    f = folder.rstrip("/")
    return stream_current_edges(spark, f"{f}/graph_edges.parquet", f"{f}/edge_removals.parquet")


def stream_vertex_degrees_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex degrees maintained from the edge log read as a stream."""
    return stream_vertex_degrees(spark, f"{folder.rstrip('/')}/graph_edges.parquet")


def stream_hourly_edge_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly edge counts per kind maintained from the edge log read as a stream."""
    return stream_hourly_edge_counts(spark, f"{folder.rstrip('/')}/graph_edges.parquet")
