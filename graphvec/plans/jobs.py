"""Jobs over a dataset folder: one function ``(spark, folder) -> DataFrame`` per report.

Each job reads the tables it needs from ``folder`` (``{folder}/{name}.parquet``)
and composes operators.  Where a job's result can be stated exactly in SQL,
the statement sits beside it as ``*_SQL`` (DuckDB dialect, tables registered
as views under their names) and the test suite compares the two.
"""

from __future__ import annotations

import datetime as dt
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphvec.operators import audit, components, embed, evaluation, merge, partition, similarity, structure, walks
from graphvec.plans.embedding import EmbedParams, embed_graph, embed_level, one_region_embedding, predict_links, walk_vectors
from graphvec.plans.preview import first_vertices, preview
from graphvec.plans.recommend import recommend_items
from graphvec.plans.refresh import refresh_region_vectors
from graphvec.plans.runs import rmat_embed_run, validate_run_params
from graphvec.session import Scratch
from graphvec.sources import commerce, edge_list, edge_log
from graphvec.sources.sinks import overwrite_table, save_embeddings
from graphvec.sources.tables import level_one_labels, read_table

SEED = 42
SNAPSHOT_CUTOFF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
# Pairs that first linked from here on are held out to test the vectors of the earlier graph.
HOLD_OUT_FROM = dt.datetime(2026, 3, 23, tzinfo=dt.timezone.utc)
# Default table names written by the jobs that must leave a table behind.
EMBEDDINGS_TABLE = "graph_embeddings"
MERGED_TABLE = "merged_embeddings"
MERGED_REJECTS_TABLE = "merged_embedding_rejects"
RUN_PREVIEWS_TABLE = "embed_run_previews"
REFRESHED_TABLE = "refreshed_region_vectors"
CURRENT_EDGES_TABLE = "current_edges"
EDGE_LIST_TABLE = "edge_list_edges"
EDGE_LIST_REJECTS_TABLE = "edge_list_rejects"


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def _edges(spark, folder) -> DataFrame:
    return edge_log.normalize_edges(_t(spark, folder, "graph_edges"))


def _pairs(spark, folder) -> DataFrame:
    """Typed non-null endpoint pairs, not yet de-duplicated: for operators that de-duplicate anyway."""
    e = _t(spark, folder, "graph_edges")
    return e.select(F.col("src").cast("long"), F.col("dst").cast("long")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )


def _labels(spark, folder) -> DataFrame:
    return level_one_labels(_t(spark, folder, "region_vectors"))


def _specs(spark, folder) -> list[merge.LevelSpec]:
    return merge.read_specs(_t(spark, folder, "level_specs"))


def _level_dim(spark, folder, level=1) -> int:
    return {s.level: s.dim for s in _specs(spark, folder)}[level]


def _internal(spark, folder) -> DataFrame:
    return structure.internal_edges(_pairs(spark, folder), _labels(spark, folder)).withColumn("level", F.lit(1))


def _directed_internal(spark, folder) -> DataFrame:
    return structure.directed_internal_edges(_edges(spark, folder), _labels(spark, folder)).withColumn(
        "level", F.lit(1)
    )


# ---------------------------------------------------------------- graph inputs

NORMALIZE_EDGES_SQL = """
SELECT DISTINCT CAST(src AS BIGINT) AS src, CAST(dst AS BIGINT) AS dst
FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL
"""


def normalize_edges_job(spark: SparkSession, folder: str) -> DataFrame:
    """The graph's directed edge set from the raw edge log."""
    return _edges(spark, folder)


COPURCHASE_GRAPH_SQL = """
WITH l AS (SELECT DISTINCT l_orderkey o, l_partkey p FROM lineitem
           WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL)
SELECT DISTINCT a.p AS src, b.p AS dst FROM l a JOIN l b ON a.o = b.o AND a.p < b.p
"""


def copurchase_graph_job(spark: SparkSession, folder: str) -> DataFrame:
    """Part co-purchase graph: parts bought together in one order."""
    return commerce.copurchase_graph(_t(spark, folder, "lineitem"))


TRADE_GRAPH_SQL = """
SELECT DISTINCT 2 * CAST(o.o_custkey AS BIGINT) AS src, 2 * CAST(l.l_suppkey AS BIGINT) + 1 AS dst
FROM orders o JOIN lineitem l ON o.o_orderkey = l.l_orderkey
WHERE o.o_custkey IS NOT NULL AND l.l_suppkey IS NOT NULL
"""


def trade_graph_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bipartite customer (even id) to supplier (odd id) trade graph."""
    return commerce.trade_graph(_t(spark, folder, "orders"), _t(spark, folder, "lineitem"))


GRAPH_SNAPSHOT_AS_OF_SQL = """
WITH r AS (SELECT DISTINCT ON (edge_id) * FROM graph_edges)
SELECT edge_id, src, dst FROM r
WHERE created_at < TIMESTAMPTZ '2026-03-01 00:00:00+00' AND loaded_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'
  AND src IS NOT NULL AND dst IS NOT NULL
  AND edge_id NOT IN (SELECT edge_id FROM edge_removals WHERE removed_at < TIMESTAMPTZ '2026-03-01 00:00:00+00')
"""


def graph_snapshot_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    """Edge records known on 2026-03-01 00:00 UTC."""
    return edge_log.snapshot_as_of(_t(spark, folder, "graph_edges"), _t(spark, folder, "edge_removals"), SNAPSHOT_CUTOFF)


CURRENT_EDGES_SQL = """
SELECT DISTINCT ON (edge_id) edge_id, src, dst, attr, kind, created_at, loaded_at FROM graph_edges
WHERE edge_id NOT IN (SELECT edge_id FROM edge_removals)
"""


def current_edges_job(spark: SparkSession, folder: str, table: str = CURRENT_EDGES_TABLE) -> DataFrame:
    """Live edge records; replaces the current edge table and returns it."""
    cur = edge_log.current_edges(_t(spark, folder, "graph_edges"), _t(spark, folder, "edge_removals"))
    overwrite_table(cur, table)
    return spark.table(table)


GRAPH_VERTEX_SET_SQL = """
WITH e AS (
  SELECT src AS id, dst IS NOT NULL AS h FROM graph_edges WHERE src IS NOT NULL
  UNION ALL SELECT dst, src IS NOT NULL FROM graph_edges WHERE dst IS NOT NULL),
ee AS (SELECT id, bool_or(h) AS has_edge FROM e GROUP BY id),
t AS (SELECT DISTINCT vertex_id AS id FROM graph_vertices)
SELECT COALESCE(t.id, ee.id) AS id, t.id IS NOT NULL AS in_table, COALESCE(ee.has_edge, false) AS has_edge
FROM t FULL OUTER JOIN ee ON t.id = ee.id
"""


def graph_vertex_set_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every table vertex and edge endpoint, flagged by presence."""
    return edge_log.graph_vertex_set(_t(spark, folder, "graph_edges"), _t(spark, folder, "graph_vertices"))


UNDIRECTED_EDGES_SQL = """
WITH e AS (SELECT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT src, dst FROM e UNION SELECT dst, src FROM e
"""


def undirected_edges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every edge in both directions."""
    return structure.undirected_edges(_pairs(spark, folder))


NEIGHBOR_SETS_SQL = """
WITH e AS (SELECT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
u AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e)
SELECT src AS id, list_sort(list(dst)) AS nbrs FROM u GROUP BY src
"""


def neighbor_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct undirected neighbours per vertex."""
    return structure.neighbor_sets(_pairs(spark, folder))


VERTEX_DEGREES_SQL = """
WITH e AS (SELECT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
u AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e)
SELECT src AS id, COUNT(*) AS degree FROM u GROUP BY src
"""


def vertex_degrees_job(spark: SparkSession, folder: str) -> DataFrame:
    """Undirected degree per vertex."""
    return structure.degrees(_pairs(spark, folder))


DROP_ISOLATED_VERTICES_SQL = """
SELECT * FROM graph_vertices WHERE vertex_id IN (
  SELECT src FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL
  UNION SELECT dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL)
"""


def drop_isolated_vertices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Table vertices with at least one incident edge."""
    return structure.drop_isolated(_t(spark, folder, "graph_vertices"), _t(spark, folder, "graph_edges"))


NEIGHBOR_OVERLAP_SQL = """
WITH e AS (SELECT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
u AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
d AS (SELECT src, COUNT(*) AS deg FROM u GROUP BY src),
c AS (SELECT a.src AS prev, a.dst AS cur, COUNT(x.dst) AS n_common
      FROM u a JOIN u b ON b.src = a.dst JOIN u x ON x.src = a.src AND x.dst = b.dst
      WHERE b.dst <> a.src GROUP BY 1, 2)
SELECT u.src AS prev, u.dst AS cur, COALESCE(c.n_common, 0) AS n_common,
       d.deg - 1 - COALESCE(c.n_common, 0) AS n_outward
FROM u JOIN d ON d.src = u.dst LEFT JOIN c ON c.prev = u.src AND c.cur = u.dst
"""


def neighbor_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shared and unshared neighbour counts per step."""
    return structure.neighbor_overlap(_pairs(spark, folder))


EDGE_TRIANGLES_SQL = """
WITH e AS (SELECT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
u AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e)
SELECT a.src AS prev, a.dst AS cur, COUNT(*) AS n_common
FROM u a JOIN u b ON b.src = a.dst JOIN u x ON x.src = a.src AND x.dst = b.dst
WHERE b.dst <> a.src GROUP BY 1, 2
"""


def edge_triangles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles through each directed pair of the simple undirected graph (pairs with none omitted)."""
    und = structure.undirected_edges(_pairs(spark, folder)).where(F.col("src") != F.col("dst"))
    return structure.edge_triangles(und)


DEGREE_DISTRIBUTION_SQL = """
WITH e AS (SELECT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
u AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
d AS (SELECT src AS id, COUNT(*) AS degree FROM u GROUP BY src),
v AS (SELECT vertex_id AS id FROM graph_vertices UNION SELECT id FROM d)
SELECT COALESCE(d.degree, 0) AS degree, COUNT(*) AS n_vertices FROM v LEFT JOIN d ON v.id = d.id GROUP BY 1
"""


def degree_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices per undirected degree, zero included."""
    g = edge_log.graph_from_log(_t(spark, folder, "graph_edges"), _t(spark, folder, "graph_vertices"))
    return structure.degree_distribution(g.edges, g.vertices)


TOP_DEGREE_VERTICES_SQL = """
WITH e AS (SELECT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
u AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
d AS (SELECT src AS id, COUNT(*) AS degree FROM u GROUP BY src),
r AS (SELECT id, degree, ROW_NUMBER() OVER (ORDER BY degree DESC, id ASC) AS rank FROM d)
SELECT CAST(r.rank AS INTEGER) AS rank, r.id, r.degree, v.handle
FROM r LEFT JOIN (SELECT DISTINCT ON (vertex_id) vertex_id, handle FROM graph_vertices) v ON v.vertex_id = r.id
WHERE r.rank <= 100
"""


def top_degree_vertices_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 highest-degree vertices with their handles."""
    return structure.top_degree_vertices(_pairs(spark, folder), _t(spark, folder, "graph_vertices"), 100)


CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT src AS a, dst AS b FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL
  UNION SELECT dst, src FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
v AS (SELECT vertex_id AS id FROM graph_vertices UNION SELECT a FROM e),
walk(id, c) AS (
  SELECT id, id FROM v
  UNION SELECT walk.id, e.b FROM walk JOIN e ON e.a = walk.c)
SELECT id, MIN(c) AS component FROM walk GROUP BY id
"""


def connected_components_job(spark: SparkSession, folder: str) -> DataFrame:
    """Undirected connected components labelled by their smallest id."""
    g = edge_log.graph_from_log(_t(spark, folder, "graph_edges"), _t(spark, folder, "graph_vertices"))
    return components.connected_components(g.vertices, g.edges)


# ---------------------------------------------------------------- audits

EDGE_QUALITY_REPORT_SQL = """
WITH r AS (SELECT DISTINCT ON (edge_id) * FROM graph_edges),
k AS (SELECT DISTINCT vertex_id FROM graph_vertices)
SELECT (SELECT COUNT(*) FROM graph_edges) AS rows,
       COUNT(*) AS records,
       (SELECT COUNT(*) FROM graph_edges) - COUNT(*) AS copy_rows,
       COUNT(*) FILTER (WHERE src IS NULL) AS null_src,
       COUNT(*) FILTER (WHERE dst IS NULL) AS null_dst,
       COUNT(*) FILTER (WHERE src = dst) AS self_loops,
       COUNT(*) FILTER (WHERE (src IS NOT NULL AND src NOT IN (SELECT vertex_id FROM k))
                           OR (dst IS NOT NULL AND dst NOT IN (SELECT vertex_id FROM k))) AS dangling,
       COUNT(*) FILTER (WHERE src IS NOT NULL AND dst IS NOT NULL)
         - (SELECT COUNT(*) FROM (SELECT DISTINCT least(src, dst), greatest(src, dst) FROM r
                                  WHERE src IS NOT NULL AND dst IS NOT NULL)) AS repeated_pairs,
       COUNT(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(created_at) > 86400000000) AS late,
       COUNT(*) FILTER (WHERE loaded_at < created_at) AS early
FROM r
"""


def edge_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """One-row audit of the edge log's defects."""
    return audit.edge_quality_report(_t(spark, folder, "graph_edges"), _t(spark, folder, "graph_vertices"))


DANGLING_EDGES_SQL = """
WITH r AS (SELECT DISTINCT ON (edge_id) edge_id, src, dst FROM graph_edges),
k AS (SELECT DISTINCT vertex_id FROM graph_vertices),
f AS (SELECT edge_id, src, dst,
             src IS NOT NULL AND src NOT IN (SELECT vertex_id FROM k) AS bs,
             dst IS NOT NULL AND dst NOT IN (SELECT vertex_id FROM k) AS bd FROM r)
SELECT edge_id, src, dst, CASE WHEN bs AND bd THEN 'both' WHEN bs THEN 'src' ELSE 'dst' END AS missing
FROM f WHERE bs OR bd
"""


def dangling_edges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Edge records pointing at unknown vertices."""
    return audit.dangling_edges(_t(spark, folder, "graph_edges"), _t(spark, folder, "graph_vertices"))


LATE_EDGE_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT ON (edge_id) * FROM graph_edges)
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(created_at) > 86400000000) AS late,
       MAX(epoch_us(loaded_at) - epoch_us(created_at)) / 1e6 AS max_delay_s
FROM r GROUP BY 1
"""


def late_edge_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Late arrivals per event day."""
    return audit.late_edge_audit(_t(spark, folder, "graph_edges"))


STREAM_HOURLY_EDGE_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT ON (edge_id) * FROM graph_edges)
SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AS hour,
       CASE WHEN kind IS NULL OR trim(lower(kind)) = '' THEN 'unknown' ELSE trim(lower(kind)) END AS kind,
       COUNT(*) AS n_edges
FROM r GROUP BY 1, 2
"""


def approx_distinct_vertices_job(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the distinct endpoints."""
    return audit.approx_distinct_vertices(_t(spark, folder, "graph_edges"))


def approx_degree_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate degree quantiles."""
    return audit.approx_degree_quantiles(_pairs(spark, folder))


# ---------------------------------------------------------------- region joins

EDGE_TRIPLETS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
l AS (SELECT DISTINCT ON (vertex) vertex, region FROM region_vectors WHERE level = 1)
SELECT e.src, e.dst, a.region AS src_region, b.region AS dst_region
FROM e JOIN l a ON a.vertex = e.src JOIN l b ON b.vertex = e.dst
"""


def edge_triplets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Edges with both endpoints' level-1 region."""
    return structure.triplets(_edges(spark, folder), _labels(spark, folder))


INTERNAL_EDGES_SQL = """
WITH e AS (SELECT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
u AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
l AS (SELECT DISTINCT ON (vertex) vertex, region FROM region_vectors WHERE level = 1)
SELECT a.region, u.src, u.dst FROM u JOIN l a ON a.vertex = u.src JOIN l b ON b.vertex = u.dst
WHERE u.src <> u.dst AND a.region IS NOT DISTINCT FROM b.region
"""


def internal_edges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Edges a level-1 walk may use."""
    return structure.internal_edges(_pairs(spark, folder), _labels(spark, folder))


CUT_EDGES_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
l AS (SELECT DISTINCT ON (vertex) vertex, region FROM region_vectors WHERE level = 1)
SELECT e.src, e.dst FROM e JOIN l a ON a.vertex = e.src JOIN l b ON b.vertex = e.dst
WHERE a.region IS DISTINCT FROM b.region
"""


def cut_edges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Edges between different level-1 regions."""
    return structure.cut_edges(_edges(spark, folder), _labels(spark, folder))


BORDER_VERTICES_SQL = f"""
WITH c AS ({CUT_EDGES_SQL})
SELECT src AS id FROM c UNION SELECT dst FROM c
"""


def border_vertices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices on a level-1 cut edge."""
    return structure.border_vertices(cut_edges_job(spark, folder))


SPLIT_DIMENSIONS_SQL = f"""
WITH b AS ({BORDER_VERTICES_SQL}),
s AS (SELECT (SELECT COUNT(DISTINCT vertex) FROM region_vectors WHERE level = 1) AS n,
             (SELECT COUNT(*) FROM b) AS b)
SELECT n, b, CAST(128 - nd AS INTEGER) AS dim, CAST(nd AS INTEGER) AS next_dim
FROM (SELECT n, b, CASE WHEN n + b = 0 THEN 0 ELSE floor(CAST(b AS DOUBLE) / (n + b) * 128) END AS nd FROM s)
"""


def split_dimensions_job(spark: SparkSession, folder: str, d: int = 128) -> DataFrame:
    """Width split between level 1 and the border graph below it."""
    n = _labels(spark, folder).select(F.countDistinct("vertex").alias("n"))
    b = border_vertices_job(spark, folder).agg(F.count("*").alias("b"))
    s = n.crossJoin(b)
    dim, nxt = partition.split_dimensions_col(F.col("n"), F.col("b"), F.lit(d))
    return s.select("n", "b", dim.alias("dim"), nxt.alias("next_dim"))


# ---------------------------------------------------------------- stored hierarchy

PARTITION_MEMBERS_SQL = """
SELECT DISTINCT ON (level, vertex) level, region, vertex AS id FROM region_vectors
"""


def partition_members_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored region's vertices per level."""
    rv = _t(spark, folder, "region_vectors")
    return rv.dropDuplicates(["level", "vertex"]).select("level", "region", F.col("vertex").alias("id"))


HIERARCHY_LEVELS_SQL = """
WITH m AS (SELECT DISTINCT ON (level, vertex) level, vertex, region FROM region_vectors),
c AS (SELECT level, COUNT(*) AS n_vertices,
             COUNT(DISTINCT region) + MAX(CASE WHEN region IS NULL THEN 1 ELSE 0 END) AS n_regions
      FROM m GROUP BY level)
SELECT s.level, COALESCE(c.n_vertices, 0) AS n_vertices, COALESCE(c.n_regions, 0) AS n_regions, s.dim,
       CAST(COALESCE(SUM(s.dim) OVER (ORDER BY s.level ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS "offset",
       s.is_zero
FROM level_specs s LEFT JOIN c ON c.level = s.level
"""


def hierarchy_levels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-level summary of the stored hierarchy."""
    rv = _t(spark, folder, "region_vectors").dropDuplicates(["level", "vertex"])
    c = rv.groupBy("level").agg(
        F.count("*").alias("n_vertices"),
        (F.countDistinct("region") + F.max(F.when(F.col("region").isNull(), 1).otherwise(0))).alias("n_regions"),
    )
    specs = _specs(spark, folder)
    off = merge.offsets(specs)
    rows = [(s.level, s.dim, s.is_zero, off[s.level][0]) for s in specs]
    s = spark.createDataFrame(rows, "level int, dim int, is_zero boolean, offset int")
    return s.join(c, "level", "left").select(
        "level",
        F.coalesce("n_vertices", F.lit(0)).cast("long").alias("n_vertices"),
        F.coalesce("n_regions", F.lit(0)).cast("long").alias("n_regions"),
        "dim",
        "offset",
        "is_zero",
    )


REGION_SIZES_SQL = """
WITH m AS (SELECT DISTINCT ON (level, vertex) level, vertex, region FROM region_vectors)
SELECT level, region, COUNT(*) AS n_vertices,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY level) AS share
FROM m GROUP BY level, region
"""


def region_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex count and share of every stored region."""
    rv = _t(spark, folder, "region_vectors").dropDuplicates(["level", "vertex"])
    per = rv.groupBy("level", "region").agg(F.count("*").alias("n_vertices"))
    tot = rv.groupBy("level").agg(F.count("*").alias("_t"))
    return per.join(tot, "level").select(
        "level", "region", "n_vertices", (F.col("n_vertices") / F.col("_t")).alias("share")
    )


TERMINAL_LEVEL_SQL = """
WITH m AS (SELECT DISTINCT level, vertex FROM region_vectors),
c AS (SELECT level, COUNT(*) AS n, MIN(vertex) AS r FROM m GROUP BY level),
t AS (SELECT s.level, c.r, CASE WHEN c.n <= 10 THEN false ELSE true END AS is_zero
      FROM level_specs s JOIN c ON c.level = s.level WHERE c.n <= 10 OR s.dim < 10)
SELECT m.level, m.vertex AS id, t.r AS region, t.is_zero FROM m JOIN t ON t.level = m.level
"""


def terminal_level_job(spark: SparkSession, folder: str, vertex_limit: int = 10, min_dim: int = 10,
                       zero_narrow_level: bool = True) -> DataFrame:
    """The stop rule applied to each stored level."""
    m = _t(spark, folder, "region_vectors").select("level", F.col("vertex").alias("id")).distinct()
    c = m.groupBy("level").agg(F.count("*").alias("n"), F.min("id").alias("region"))
    s = _t(spark, folder, "level_specs").select("level", "dim")
    t = c.join(s, "level").where((F.col("n") <= vertex_limit) | (F.col("dim") < min_dim))
    t = t.withColumn("is_zero", (F.col("n") > vertex_limit) & F.lit(bool(zero_narrow_level)))
    return m.join(F.broadcast(t.select("level", "region", "is_zero")), "level").select("level", "id", "region", "is_zero")


LEVEL_CUT_SHARE_SQL = """
WITH RECURSIVE g1 AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM graph_edges
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
l AS (SELECT DISTINCT ON (level, vertex) level, vertex, region FROM region_vectors),
g(level, a, b) AS (
  SELECT 1, a, b FROM g1
  UNION ALL
  SELECT g.level + 1, g.a, g.b FROM g
  JOIN l la ON la.level = g.level AND la.vertex = g.a
  JOIN l lb ON lb.level = g.level AND lb.vertex = g.b
  WHERE la.region IS DISTINCT FROM lb.region),
counted AS (
  SELECT g.level, la.region IS DISTINCT FROM lb.region AS cut FROM g
  JOIN l la ON la.level = g.level AND la.vertex = g.a
  JOIN l lb ON lb.level = g.level AND lb.vertex = g.b)
SELECT level, COUNT(*) AS n_edges, COUNT(*) FILTER (WHERE cut) AS n_cut,
       COUNT(*) FILTER (WHERE cut) / COUNT(*) AS share
FROM counted GROUP BY level
"""


def level_cut_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored level: edges counted there and the share cut to the next level."""
    scratch = Scratch(spark, "cut-share")
    e = _edges(spark, folder).where(F.col("src") != F.col("dst"))
    g = scratch.write(e.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(), "g1")
    rv = _t(spark, folder, "region_vectors").dropDuplicates(["level", "vertex"]).select("level", "vertex", "region")
    levels = {r["level"] for r in rv.select("level").distinct().collect()}
    out = []
    for lvl in takewhile(levels.__contains__, count(1)):
        lab = rv.where(F.col("level") == lvl).select("vertex", "region")
        t = structure.triplets(g, lab).withColumn("cut", ~F.col("src_region").eqNullSafe(F.col("dst_region")))
        t = scratch.write(t.select("src", "dst", "cut"), f"level-{lvl}")
        stats = t.agg(F.count("*").alias("n_edges"), F.count_if("cut").alias("n_cut")).collect()[0]
        if stats["n_edges"] == 0:
            break
        out.append((lvl, stats["n_edges"], stats["n_cut"], stats["n_cut"] / stats["n_edges"]))
        g = t.where("cut").select("src", "dst")
    return spark.createDataFrame(out, "level int, n_edges bigint, n_cut bigint, share double")


# ---------------------------------------------------------------- stored vectors

LOOKUP_VECTORS_SQL = """
WITH r AS (SELECT DISTINCT ON (level, vertex) level, vertex, vector FROM region_vectors)
SELECT r.level, r.vertex,
       CASE WHEN r.vector IS NOT NULL AND len(r.vector) = s.dim AND NOT list_bool_or([isnan(x) OR x IS NULL for x in r.vector])
            THEN r.vector ELSE list_transform(range(s.dim), lambda x: 0.0::DOUBLE) END AS vector
FROM r JOIN level_specs s ON s.level = r.level WHERE NOT s.is_zero
"""


def lookup_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored vectors of trained levels, zeros where invalid."""
    specs = _specs(spark, folder)
    trained = [s for s in specs if not s.is_zero]
    rows = _t(spark, folder, "region_vectors").where(F.col("level").isin([s.level for s in trained]))
    return merge.level_blocks(rows, specs)


ZERO_VECTORS_SQL = """
SELECT DISTINCT r.level, r.vertex, list_transform(range(s.dim), lambda x: 0.0::DOUBLE) AS vector
FROM region_vectors r JOIN level_specs s ON s.level = r.level WHERE s.is_zero
"""


def zero_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Zero vectors for members of zero levels."""
    specs = _specs(spark, folder)
    dims = {s.level: s.dim for s in specs}
    zl = [s.level for s in specs if s.is_zero]
    m = _t(spark, folder, "region_vectors").where(F.col("level").isin(zl)).select(
        "level", F.col("vertex").alias("id")
    ).distinct()
    return embed.zero_vectors(m, dims)


PAD_VECTORS_SQL = """
WITH r AS (SELECT DISTINCT ON (level, vertex) level, vertex, vector FROM region_vectors),
s AS (SELECT level, dim, is_zero,
             CAST(COALESCE(SUM(dim) OVER (ORDER BY level ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS lft,
             CAST(COALESCE(SUM(dim) OVER (ORDER BY level ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS BIGINT) AS rgt
      FROM level_specs),
b AS (SELECT r.level, r.vertex, s.lft, s.rgt,
             CASE WHEN NOT s.is_zero AND r.vector IS NOT NULL AND len(r.vector) = s.dim
                       AND NOT list_bool_or([isnan(x) OR x IS NULL for x in r.vector])
                  THEN r.vector ELSE list_transform(range(s.dim), lambda x: 0.0::DOUBLE) END AS v
      FROM r JOIN s ON s.level = r.level)
SELECT level, vertex,
       list_concat(list_transform(range(lft), lambda x: 0.0::DOUBLE), v, list_transform(range(rgt), lambda x: 0.0::DOUBLE)) AS vector
FROM b
"""


def _blocks(spark, folder) -> DataFrame:
    return merge.level_blocks(_t(spark, folder, "region_vectors"), _specs(spark, folder))


def pad_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Level blocks padded to the full width."""
    return merge.pad_vectors(_blocks(spark, folder), _specs(spark, folder))


def sum_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Element-wise sum of the padded blocks per vertex."""
    specs = _specs(spark, folder)
    return merge.sum_vectors(merge.pad_vectors(_blocks(spark, folder), specs))


REGION_VECTOR_REJECTS_SQL = """
WITH r AS (SELECT DISTINCT ON (level, vertex) level, vertex, vector FROM region_vectors),
j AS (SELECT r.*, s.dim, s.is_zero, s.level IS NULL AS unknown FROM r LEFT JOIN level_specs s ON s.level = r.level),
c AS (SELECT level, vertex, vector,
             CASE WHEN unknown THEN 'unknown_level'
                  WHEN is_zero THEN NULL
                  WHEN vector IS NULL THEN 'null_vector'
                  WHEN len(vector) <> dim THEN 'wrong_width'
                  WHEN list_bool_or([isnan(x) for x in vector]) THEN 'nan' END AS reason FROM j)
SELECT level, vertex, reason, CAST(len(vector) AS INTEGER) AS width FROM c WHERE reason IS NOT NULL
"""


def region_vector_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows replaced by zeros, with the reason."""
    return merge.region_vector_rejects(_t(spark, folder, "region_vectors"), _specs(spark, folder))


MERGE_LEVELS_SQL = """
WITH r AS (SELECT DISTINCT ON (level, vertex) level, vertex, vector FROM region_vectors),
s AS (SELECT * FROM level_specs),
b AS (SELECT r.level, r.vertex,
             CASE WHEN NOT s.is_zero AND r.vector IS NOT NULL AND len(r.vector) = s.dim
                       AND NOT list_bool_or([isnan(x) OR x IS NULL for x in r.vector])
                  THEN r.vector END AS v
      FROM r JOIN s ON s.level = r.level),
v AS (SELECT vertex_id AS vertex FROM graph_vertices UNION SELECT vertex FROM r),
grid AS (SELECT v.vertex, s.level, s.dim FROM v CROSS JOIN s)
SELECT grid.vertex,
       flatten(list(COALESCE(b.v, list_transform(range(grid.dim), lambda x: 0.0::DOUBLE)) ORDER BY grid.level)) AS vector
FROM grid LEFT JOIN b ON b.vertex = grid.vertex AND b.level = grid.level
GROUP BY grid.vertex
"""


def _merged(spark, folder) -> DataFrame:
    specs = _specs(spark, folder)
    verts = _t(spark, folder, "graph_vertices").select(F.col("vertex_id").alias("id"))
    return merge.merge_levels(_blocks(spark, folder), specs, verts)


def merge_levels_job(spark: SparkSession, folder: str, table: str = MERGED_TABLE,
                     rejects_table: str = MERGED_REJECTS_TABLE) -> DataFrame:
    """Merged vectors of the stored hierarchy; overwrites ``table`` and returns it.

    The stored rows whose vector was replaced by zeros are written to
    ``rejects_table`` with their reason.
    """
    overwrite_table(region_vector_rejects_job(spark, folder), rejects_table)
    return save_embeddings(_merged(spark, folder), table)


def preview_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first 30 merged vectors as text lines."""
    verts = _t(spark, folder, "graph_vertices").select(F.col("vertex_id").alias("id"))
    blocks, shown = first_vertices(_blocks(spark, folder), verts, 30)
    return preview(merge.merge_levels(blocks, _specs(spark, folder), shown), 30)


def save_embeddings_job(spark: SparkSession, folder: str, table: str | None = MERGED_TABLE) -> DataFrame:
    """Merged vectors written to ``table`` and read back."""
    return save_embeddings(_merged(spark, folder), table)


def _stored_vectors(spark, folder) -> DataFrame:
    return similarity.usable_vectors(_t(spark, folder, "region_vectors"), _level_dim(spark, folder, 1), 1)


def nearest_neighbors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 10 nearest neighbours by cosine within each level-1 region."""
    return similarity.nearest_neighbors(_stored_vectors(spark, folder), 10)


def approx_nearest_neighbors_job(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash-bucketed approximate 10 nearest neighbours within each level-1 region."""
    return similarity.approx_nearest_neighbors(_stored_vectors(spark, folder), 10, seed=SEED)


def group_cohesion_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cosine of each declared group's members to the group mean."""
    return similarity.group_cohesion(_stored_vectors(spark, folder), _t(spark, folder, "graph_vertices"))


#: The same assignment by comparing every pair of a vertex and a profile.
INFER_GROUPS_SQL = """
WITH s AS (SELECT dim FROM level_specs WHERE level = 1),
u AS (SELECT DISTINCT vertex, region, vector FROM region_vectors, s
      WHERE level = 1 AND len(vector) = dim AND len(list_filter(vector, lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND len(list_filter(vector, lambda x: x <> 0)) > 0),
e AS (SELECT u.region, v.group_id, unnest(u.vector) AS x, generate_subscripts(u.vector, 1) AS i
      FROM u JOIN graph_vertices v ON v.vertex_id = u.vertex WHERE v.group_id IS NOT NULL),
m AS (SELECT region, group_id, i, avg(x) AS x FROM e GROUP BY ALL),
p AS (SELECT region, group_id, list(x ORDER BY i) AS mean FROM m GROUP BY ALL HAVING sum(abs(x)) > 0),
c AS (SELECT v.vertex_id, p.group_id, round(list_cosine_similarity(u.vector, p.mean), 9) AS cosine
      FROM graph_vertices v JOIN u ON u.vertex = v.vertex_id JOIN p ON p.region IS NOT DISTINCT FROM u.region WHERE v.group_id IS NULL),
b AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY vertex_id ORDER BY cosine DESC, group_id) = 1)
SELECT v.vertex_id, b.group_id, b.cosine FROM graph_vertices v LEFT JOIN b USING (vertex_id) WHERE v.group_id IS NULL
"""


def infer_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """The closest declared group of every vertex without one, by level-1 vectors."""
    return similarity.infer_groups(_stored_vectors(spark, folder), _t(spark, folder, "graph_vertices"))


# ---------------------------------------------------------------- partitioning

def region_balance_job(spark: SparkSession, folder: str, num_parts: int = 5) -> DataFrame:
    """How unequal the regions of each level of a fresh partitioning are."""
    g = edge_log.graph_from_log(_t(spark, folder, "graph_edges"), _t(spark, folder, "graph_vertices"))
    h = partition.partition_hierarchy(g, num_parts=num_parts, dim=128, vertex_limit=10, min_dim=10, seed=SEED)
    return evaluation.region_balance(h.members)


def sample_seeds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five random region seeds from the graph's vertices."""
    v = edge_log.all_vertices(_t(spark, folder, "graph_edges"), _t(spark, folder, "graph_vertices"))
    return partition.sample_seeds(v, 5, SEED)


def partition_hierarchy_job(spark: SparkSession, folder: str) -> DataFrame:
    """The recursive region hierarchy of the edge log's graph: ``(level, id, region, dim, is_zero)``."""
    g = edge_log.graph_from_log(_t(spark, folder, "graph_edges"), _t(spark, folder, "graph_vertices"))
    h = partition.partition_hierarchy(g, num_parts=5, dim=128, vertex_limit=10, min_dim=10, seed=SEED)
    lv = h.level_table(spark).select("level", "dim", "is_zero")
    return h.members.join(F.broadcast(lv), "level").select("level", "id", "region", "dim", "is_zero")


# ---------------------------------------------------------------- walks

WALK_STARTS_SQL = f"""
WITH i AS ({INTERNAL_EDGES_SQL}),
v AS (SELECT DISTINCT region, src AS start FROM i)
SELECT region, start, CAST(w AS INTEGER) AS walk_no, [start] AS path FROM v, range(1, 21) t(w)
"""


def walk_starts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty one-vertex walkers per vertex with an internal edge."""
    adj, deg = walks.indexed_adjacency(_internal(spark, folder))
    return walks.walk_starts(deg, 20).select("region", "start", "walk_no", F.array("start").alias("path"))


def first_step_job(spark: SparkSession, folder: str) -> DataFrame:
    """First uniform hop of every walker."""
    scratch = Scratch(spark, "first-step")
    adj, deg = walks.written_adjacency(_internal(spark, folder), scratch)
    w = walks.walk_starts(deg, 20)
    moved = walks.step_walkers(w, adj, 1.0, 1.0, SEED, 2)
    return moved.select("region", "start", "walk_no", F.array("prev", "cur").alias("path"))


TRANSITION_PROBS_SQL = f"""
WITH i AS ({INTERNAL_EDGES_SQL}),
t AS (SELECT a.src AS prev, a.dst AS cur, b.dst AS next,
             CASE WHEN b.dst = a.src THEN 'return' WHEN c.src IS NOT NULL THEN 'common' ELSE 'outward' END AS kind
      FROM i a JOIN i b ON b.src = a.dst LEFT JOIN i c ON c.src = a.src AND c.dst = b.dst),
w AS (SELECT *, CASE kind WHEN 'return' THEN 0.5 WHEN 'common' THEN 1.0 ELSE 2.0 END AS w FROM t)
SELECT prev, cur, next, kind, w / SUM(w) OVER (PARTITION BY prev, cur) AS prob FROM w
"""


def transition_probs_job(spark: SparkSession, folder: str) -> DataFrame:
    """node2vec transition probabilities inside level-1 regions, p = 2, q = 0.5."""
    return walks.transition_probs(_internal(spark, folder), 2.0, 0.5).drop("level")


def _default_walks(spark, folder, scratch=None) -> DataFrame:
    """The default walks, put together anew for each use."""
    return walks.random_walks(_internal(spark, folder), 20, 20, 1.0, 1.0, SEED, scratch=scratch)


def random_walks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Default node2vec walks over level-1 regions."""
    return _default_walks(spark, folder).select("region", "start", "walk_no", "path")


def walk_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """What 1 to 20 default walks per vertex visit of each level-1 region."""
    w = Scratch(spark, "coverage").write(_default_walks(spark, folder), "walks")
    return evaluation.walk_coverage(w, _internal(spark, folder), _labels(spark, folder), 20)


def directed_random_walks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Directed region-confined walks; dead ends are dropped."""
    w = walks.random_walks(_directed_internal(spark, folder), 20, 20, 1.0, 1.0, SEED)
    return w.select("region", "start", "walk_no", "path")


def branching_random_walks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forking walks with per-edge caps, the original walk mode."""
    w = walks.random_walks(_internal(spark, folder), 20, 20, 1.0, 1.0, SEED, mode="branching", edge_cap=20)
    return w.select("region", "start", "walk_no", "path")


TRAINABLE_PARTITIONS_SQL = f"""
SELECT DISTINCT region FROM ({INTERNAL_EDGES_SQL})
"""


def trainable_partitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Regions with at least one complete default walk: undirected walks never end where an edge is."""
    return _internal(spark, folder).select("region").distinct()


def walk_sentences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Default walks as token sentences."""
    return embed.walk_sentences(_default_walks(spark, folder)).select("region", "start", "walk_no", "sentence")


def walk_vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex occurrence counts per region's walks."""
    return embed.walk_vocabulary(_default_walks(spark, folder), 1).select("region", "id", "n")


def train_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """One skip-gram model per level-1 region, width of level 1."""
    scratch = Scratch(spark, "train")
    v = walk_vectors(_internal(spark, folder), {1: _level_dim(spark, folder, 1)}, EmbedParams(seed=SEED), scratch)
    return v.select("region", "id", "vector")


def embed_level_job(spark: SparkSession, folder: str) -> DataFrame:
    """node2vec for stored level 1: walks, per-region models, lookup with zeros."""
    members = _labels(spark, folder).select(F.col("vertex").alias("id"), "region")
    return embed_level(_edges(spark, folder), members, _level_dim(spark, folder, 1), EmbedParams(seed=SEED))


def embed_graph_job(spark: SparkSession, folder: str, table: str = EMBEDDINGS_TABLE) -> DataFrame:
    """End-to-end hierarchical node2vec of the edge log, written to ``table``."""
    params = EmbedParams(seed=SEED)
    params.validate()
    g = edge_log.graph_from_log(_t(spark, folder, "graph_edges"), _t(spark, folder, "graph_vertices"))
    return save_embeddings(embed_graph(g, params), table)


def embedding_link_prediction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per level, how well vectors of the earlier edges foresee the links of the last days."""
    before, after = edge_log.pairs_before_and_after(_t(spark, folder, "graph_edges"), HOLD_OUT_FROM)
    g = structure.graph_from_edges(before, "a", "b", _t(spark, folder, "graph_vertices").select("vertex_id"))
    return predict_links(g, after, EmbedParams(seed=SEED))


#: Which stored regions changed since their training, and so which vertices get new vectors.
RETRAINED_VERTICES_SQL = """
WITH m AS (SELECT DISTINCT level, vertex, region, trained_at FROM region_vectors),
t AS (SELECT level, region, min(trained_at) AS trained_at FROM m GROUP BY ALL),
d AS (SELECT edge_id, min(removed_at) AS removed_at FROM edge_removals GROUP BY edge_id),
e AS (SELECT DISTINCT edge_id, least(src, dst) AS a, greatest(src, dst) AS b, loaded_at FROM graph_edges
      WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
p AS (SELECT DISTINCT a, b FROM e),
h AS (SELECT p.a, p.b, x.level, x.region FROM p JOIN m x ON x.vertex = p.a
      JOIN m y ON y.vertex = p.b AND y.level = x.level AND y.region IS NOT DISTINCT FROM x.region
      QUALIFY row_number() OVER (PARTITION BY p.a, p.b ORDER BY x.level) = 1),
s AS (SELECT h.level, h.region, h.a, h.b,
             bool_or(e.loaded_at <= t.trained_at AND (d.removed_at IS NULL OR d.removed_at > t.trained_at)) AS before,
             bool_or(d.removed_at IS NULL) AS now
      FROM e JOIN h USING (a, b) LEFT JOIN d USING (edge_id)
      JOIN t ON t.level = h.level AND t.region IS NOT DISTINCT FROM h.region GROUP BY ALL),
c AS (SELECT DISTINCT s.level, s.region FROM s JOIN level_specs l USING (level) WHERE before <> now AND NOT l.is_zero)
SELECT m.level, m.vertex, m.region, c.level IS NOT NULL AS retrained
FROM m LEFT JOIN c ON c.level = m.level AND c.region IS NOT DISTINCT FROM m.region
"""


def refresh_region_vectors_job(spark: SparkSession, folder: str, table: str = REFRESHED_TABLE) -> DataFrame:
    """The stored vectors with those of changed regions trained anew, written to ``table``."""
    fresh = refresh_region_vectors(_t(spark, folder, "graph_edges"), _t(spark, folder, "edge_removals"),
                                   _t(spark, folder, "region_vectors"), _specs(spark, folder), EmbedParams(seed=SEED))
    return overwrite_table(fresh, table)


def embed_parts_by_basket_job(spark: SparkSession, folder: str) -> DataFrame:
    """A vector per part from the co-purchase graph, one region."""
    e = commerce.copurchase_graph(_t(spark, folder, "lineitem"))
    g = structure.graph_from_edges(e)
    return one_region_embedding(g, 128, 20, 20, 1, SEED)


def recommend_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten parts for every customer who bought any, closest in an embedding of all purchases and not bought yet."""
    bought = commerce.purchases(_t(spark, folder, "orders"), _t(spark, folder, "lineitem"))
    return recommend_items(bought, seed=SEED).select(F.col("buyer").alias("custkey"), "rank", F.col("item").alias("partkey"), "cosine")


def rmat_embed_run_job(spark: SparkSession, folder: str, previews_table: str = RUN_PREVIEWS_TABLE) -> DataFrame:
    """Every valid submitted run: generate, embed, save; the previews go to ``previews_table``."""
    previews: dict = {}
    out = rmat_embed_run(_t(spark, folder, "embed_runs"), previews=previews)
    lines = [p.select(F.lit(rid).cast("long").alias("run_id"), "vertex", "line") for rid, p in sorted(previews.items())]
    if lines:
        allp = lines[0]
        for p in lines[1:]:
            allp = allp.unionByName(p)
        overwrite_table(allp, previews_table)
    return out


def validate_run_params_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parameter problems of each submitted run."""
    return validate_run_params(_t(spark, folder, "embed_runs"))


# ---------------------------------------------------------------- text edge list

LOAD_EDGE_LIST_SQL = """
WITH t AS (SELECT DISTINCT ON (path, line_no) path, line_no, line,
                  regexp_replace(line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS body FROM edgelist_lines),
k AS (SELECT *, regexp_split_to_array(body, '[ \\t]+') AS tok FROM t WHERE body <> '' AND NOT starts_with(body, '#')),
c AS (SELECT *, CASE
   WHEN len(tok) NOT IN (2, 3) THEN 'token_count'
   WHEN NOT (regexp_full_match(tok[1], '-?[0-9]+') AND TRY_CAST(tok[1] AS BIGINT) IS NOT NULL
         AND regexp_full_match(tok[2], '-?[0-9]+') AND TRY_CAST(tok[2] AS BIGINT) IS NOT NULL) THEN 'bad_id'
   WHEN len(tok) = 3 AND NOT (regexp_full_match(tok[3], '[0-9]+(\\.[0-9]+)?') AND TRY_CAST(tok[3] AS DOUBLE) > 0) THEN 'bad_weight'
   END AS reason FROM k)
SELECT path, line_no, CAST(tok[1] AS BIGINT) AS src, CAST(tok[2] AS BIGINT) AS dst,
       CASE WHEN len(tok) = 3 THEN CAST(tok[3] AS DOUBLE) ELSE 1.0 END AS weight
FROM c WHERE reason IS NULL
"""

EDGE_LIST_REJECTS_SQL = LOAD_EDGE_LIST_SQL.split("SELECT path, line_no, CAST")[0] + """
SELECT path, line_no, line, reason FROM c WHERE reason IS NOT NULL
"""


def load_edge_list_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed edges of the text export; rejects go to the quarantine table."""
    return edge_list.load_edge_list(_t(spark, folder, "edgelist_lines"), EDGE_LIST_TABLE, EDGE_LIST_REJECTS_TABLE)


def edge_list_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed lines of the text export with the first rule they break."""
    _, rejects = edge_list.parse_edge_list(_t(spark, folder, "edgelist_lines").dropDuplicates(["path", "line_no"]))
    return rejects
