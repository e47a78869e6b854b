"""Streams end equal to their batch results, apply files as they land, and survive restarts."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from graphvec.operators.structure import degrees
from graphvec.sources.edge_log import current_edges
from graphvec.streaming import edges as streams
from graphvec.streaming.keyed_table import KeyedTable

SCHEMA = "edge_id bigint, src bigint, dst bigint, attr bigint, kind string, created_at timestamp, loaded_at timestamp"
RSCHEMA = "removal_id bigint, edge_id bigint, removed_at timestamp, reason string"
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def edge(i, s, d, kind="follows", hours=0):
    return (i, s, d, 1, kind, T0 + dt.timedelta(hours=hours), T0 + dt.timedelta(hours=hours + 1))


ARROW = {
    SCHEMA: pa.schema([("edge_id", pa.int64()), ("src", pa.int64()), ("dst", pa.int64()), ("attr", pa.int64()),
                       ("kind", pa.string()), ("created_at", pa.timestamp("us", "UTC")),
                       ("loaded_at", pa.timestamp("us", "UTC"))]),
    RSCHEMA: pa.schema([("removal_id", pa.int64()), ("edge_id", pa.int64()), ("removed_at", pa.timestamp("us", "UTC")),
                        ("reason", pa.string())]),
}


def land(spark, folder, name, rows, schema):
    """One Parquet file landing in a watched folder."""
    os.makedirs(folder, exist_ok=True)
    sch = ARROW[schema]
    table = pa.Table.from_pylist([dict(zip(sch.names, r)) for r in rows], schema=sch)
    pq.write_table(table, os.path.join(folder, name))


def test_current_edges_stream_incremental_and_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-edges-")
    e_dir, r_dir, root = (os.path.join(base, x) for x in ("edges", "removals", "state"))
    # The removal of edge 3 lands before the edge itself.
    land(spark, e_dir, "part-000.parquet", [edge(1, 1, 2), edge(2, 2, 3)], SCHEMA)
    land(spark, r_dir, "part-000.parquet", [(1, 3, T0, "spam")], RSCHEMA)
    out = streams.stream_current_edges(spark, e_dir, r_dir, root=root)
    assert sorted(r["edge_id"] for r in out.collect()) == [1, 2]
    land(spark, e_dir, "part-001.parquet", [edge(3, 3, 4), edge(2, 2, 3), edge(4, 4, 5)], SCHEMA)
    land(spark, r_dir, "part-001.parquet", [(2, 1, T0, None), (3, 77, T0, None)], RSCHEMA)
    out = streams.stream_current_edges(spark, e_dir, r_dir, root=root)
    assert sorted(r["edge_id"] for r in out.collect()) == [2, 4]
    # Restart with nothing new: same table, nothing applied twice.
    again = streams.stream_current_edges(spark, e_dir, r_dir, root=root)
    assert sorted(r["edge_id"] for r in again.collect()) == [2, 4]
    batch = current_edges(spark.read.parquet(e_dir), spark.read.parquet(r_dir))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, batch.collect()))


def test_stop_before_publishing_loses_nothing(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="stream-stop-")
    e_dir, root = os.path.join(base, "edges"), os.path.join(base, "state")
    land(spark, e_dir, "part-000.parquet", [edge(1, 1, 2), edge(2, 2, 3)], SCHEMA)
    streams.stream_vertex_degrees(spark, e_dir, root=root)
    land(spark, e_dir, "part-001.parquet", [edge(3, 3, 4)], SCHEMA)

    def stop(table, version, folders):
        raise RuntimeError("stopped between writing and publishing")

    with monkeypatch.context() as m:
        m.setattr(streams.KeyedTable, "_publish", stop)
        with pytest.raises(StreamingQueryException):
            streams.stream_vertex_degrees(spark, e_dir, root=root)
    out = streams.stream_vertex_degrees(spark, e_dir, root=root)
    assert {r["id"]: r["degree"] for r in out.collect()} == {1: 1, 2: 2, 3: 2, 4: 1}


def test_vertex_degrees_stream_counts_once(spark):
    base = tempfile.mkdtemp(prefix="stream-deg-")
    e_dir, root = os.path.join(base, "edges"), os.path.join(base, "state")
    land(spark, e_dir, "part-000.parquet", [edge(1, 1, 2), edge(2, 2, 1), edge(3, 3, 3)], SCHEMA)
    streams.stream_vertex_degrees(spark, e_dir, root=root)
    land(spark, e_dir, "part-001.parquet", [edge(1, 1, 2), edge(4, 1, 3), edge(5, None, 4)], SCHEMA)
    out = streams.stream_vertex_degrees(spark, e_dir, root=root)
    got = {r["id"]: r["degree"] for r in out.collect()}
    assert got == {1: 2, 2: 1, 3: 2}
    want = {r["id"]: r["degree"] for r in degrees(spark.read.parquet(e_dir)).collect()}
    assert got == want
    assert {r["id"]: r["degree"] for r in streams.stream_vertex_degrees(spark, e_dir, root=root).collect()} == got


def test_backlog_of_small_files_is_one_batch(spark):
    base = tempfile.mkdtemp(prefix="stream-backlog-")
    e_dir, root = os.path.join(base, "edges"), os.path.join(base, "state")
    for i in range(5):
        land(spark, e_dir, f"part-{i:03d}.parquet", [edge(i, i, i + 1)], SCHEMA)
    out = streams.stream_vertex_degrees(spark, e_dir, root=root)
    assert {r["id"]: r["degree"] for r in out.collect()} == {0: 1, 1: 2, 2: 2, 3: 2, 4: 2, 5: 1}
    (job,) = os.listdir(root)
    assert [f for f in os.listdir(os.path.join(root, job, "table", "versions")) if "=" in f] == ["version=0"]


def versions(root):
    (job,) = os.listdir(root)
    return [f for f in os.listdir(os.path.join(root, job, "table", "versions")) if "=" in f]


def test_backlog_of_edges_and_removals_is_one_batch(spark):
    base = tempfile.mkdtemp(prefix="stream-backlog-")
    e_dir, r_dir, root = (os.path.join(base, x) for x in ("edges", "removals", "state"))
    for i in range(4):
        land(spark, e_dir, f"part-{i:03d}.parquet", [edge(i, i, i + 1)], SCHEMA)
        land(spark, r_dir, f"part-{i:03d}.parquet", [(i, 2 * i, T0, "test")], RSCHEMA)
    out = streams.stream_current_edges(spark, e_dir, r_dir, root=root)
    assert {r["edge_id"] for r in out.collect()} == {1, 3} and versions(root) == ["version=0"]


def test_backlog_of_hourly_counts_is_one_batch(spark):
    base = tempfile.mkdtemp(prefix="stream-backlog-")
    e_dir, root = os.path.join(base, "edges"), os.path.join(base, "state")
    for i in range(5):
        land(spark, e_dir, f"part-{i:03d}.parquet", [edge(i, i, i + 1, hours=i % 2)], SCHEMA)
    out = streams.stream_hourly_edge_counts(spark, e_dir, root=root)
    assert {r["hour"].hour: r["n_edges"] for r in out.collect()} == {0: 3, 1: 2} and versions(root) == ["version=0"]


def test_hourly_counts_stream_late_rows_and_copies(spark):
    base = tempfile.mkdtemp(prefix="stream-hour-")
    e_dir, root = os.path.join(base, "edges"), os.path.join(base, "state")
    land(spark, e_dir, "part-000.parquet", [edge(1, 1, 2, " Follows "), edge(2, 1, 3, "", 0), edge(3, 1, 4, None, 5)], SCHEMA)
    streams.stream_hourly_edge_counts(spark, e_dir, root=root)
    # A late row for hour 0 and a copy of record 1 arrive later.
    land(spark, e_dir, "part-001.parquet", [edge(4, 2, 3, "FOLLOWS", 0), edge(1, 1, 2, " Follows ")], SCHEMA)
    out = streams.stream_hourly_edge_counts(spark, e_dir, root=root)
    got = {(r["hour"].hour, r["kind"]): r["n_edges"] for r in out.collect()}
    assert got == {(0, "follows"): 2, (0, "unknown"): 1, (5, "unknown"): 1}


def test_small_batch_rewrites_only_its_buckets(spark):
    base = tempfile.mkdtemp(prefix="keyed-table-")
    table = KeyedTable(spark, base, ["id"], "id bigint, n bigint", buckets=16)
    table.apply(0, spark.range(1000).select("id", F.lit(0).cast("long").alias("n")))
    before = dict(table.folders)
    assert len(before) == 16
    table.apply(1, spark.createDataFrame([(7, 1)], "id bigint, n bigint"), spark.createDataFrame([(8,)], "id bigint"))
    changed = {b for b in before if table.folders[b] != before[b]}
    assert 1 <= len(changed) <= 2
    want = {i: 0 for i in range(1000) if i != 8} | {7: 1}
    assert {r["id"]: r["n"] for r in table.read().collect()} == want
    # The replaced buckets serve readers for one more version and then go.
    assert all(os.path.isdir(f) for f in before.values())
    table.apply(2, spark.createDataFrame([(1001, 2)], "id bigint, n bigint"))
    assert {b for b, f in before.items() if not os.path.isdir(f)} == changed
    assert not os.listdir(os.path.join(base, "changes"))
    assert {r["id"]: r["n"] for r in table.read().collect()} == want | {1001: 2}


def test_keyed_table_reopened(spark):
    base = tempfile.mkdtemp(prefix="keyed-table-")
    rows = spark.createDataFrame([(None, 1), (1, 1)], "id bigint, n bigint")
    KeyedTable(spark, base, ["id"], "id bigint, n bigint", buckets=4).apply(0, rows)
    # An existing table keeps its buckets, a repeated batch changes nothing, and null is a key.
    table = KeyedTable(spark, base, ["id"], "id bigint, n bigint", buckets=9)
    assert table.buckets == 4
    table.apply(0, spark.createDataFrame([(5, 5)], "id bigint, n bigint"))
    table.apply(1, spark.createDataFrame([(None, 2)], "id bigint, n bigint"))
    assert {r["id"]: r["n"] for r in table.read().collect()} == {None: 2, 1: 1}
    # Emptied by removals, the table has no rows and takes new ones.
    table.apply(2, rows.limit(0), spark.createDataFrame([(None,), (1,)], "id bigint"))
    assert table.read().count() == 0
    table.apply(3, rows.limit(0))
    table.apply(4, spark.createDataFrame([(3, 3)], "id bigint, n bigint"))
    assert [tuple(r) for r in KeyedTable(spark, base, ["id"], "id bigint, n bigint").read().collect()] == [(3, 3)]
