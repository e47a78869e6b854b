"""Audits of the edge log and its degree profile, run before embedding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphvec.operators.structure import degrees
from graphvec.sources.edge_log import edge_records

DAY_MICROS = 86_400_000_000


def dangling_edges(graph_edges: DataFrame, graph_vertices: DataFrame) -> DataFrame:
    """Edge records with a non-null endpoint that is not a known vertex."""
    known = graph_vertices.select(F.col("vertex_id").alias("_k")).distinct()
    r = edge_records(graph_edges).select("edge_id", "src", "dst")
    r = r.join(known.select(F.col("_k").alias("src"), F.lit(True).alias("_ks")), "src", "left")
    r = r.join(known.select(F.col("_k").alias("dst"), F.lit(True).alias("_kd")), "dst", "left")
    bad_s = F.col("src").isNotNull() & F.col("_ks").isNull()
    bad_d = F.col("dst").isNotNull() & F.col("_kd").isNull()
    missing = F.when(bad_s & bad_d, "both").when(bad_s, "src").when(bad_d, "dst")
    return r.select("edge_id", "src", "dst", missing.alias("missing")).where(F.col("missing").isNotNull())


def edge_quality_report(graph_edges: DataFrame, graph_vertices: DataFrame) -> DataFrame:
    """One row counting the edge log's defects: copies, nulls, loops, dangling ends, repeats, delays."""
    spark = graph_edges.sparkSession
    rows = graph_edges.agg(F.count("*").alias("rows"))
    rec = edge_records(graph_edges)
    known = graph_vertices.select(F.col("vertex_id").alias("_k")).distinct()
    flagged = (
        rec.join(known.select(F.col("_k").alias("src"), F.lit(True).alias("_ks")), "src", "left")
        .join(known.select(F.col("_k").alias("dst"), F.lit(True).alias("_kd")), "dst", "left")
    )
    dangling = (F.col("src").isNotNull() & F.col("_ks").isNull()) | (F.col("dst").isNotNull() & F.col("_kd").isNull())
    delay = F.unix_micros("loaded_at") - F.unix_micros("created_at")
    both = F.col("src").isNotNull() & F.col("dst").isNotNull()
    stats = flagged.agg(
        F.count("*").alias("records"),
        F.count_if(F.col("src").isNull()).alias("null_src"),
        F.count_if(F.col("dst").isNull()).alias("null_dst"),
        F.count_if(F.col("src") == F.col("dst")).alias("self_loops"),
        F.count_if(dangling).alias("dangling"),
        F.count_if(both).alias("_pairs"),
        F.count_if(delay > DAY_MICROS).alias("late"),
        F.count_if(delay < 0).alias("early"),
    )
    distinct_pairs = (
        rec.where(both)
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct()
        .agg(F.count("*").alias("_dp"))
    )
    out = rows.crossJoin(stats).crossJoin(distinct_pairs)
    return out.select(
        F.col("rows").cast("long"),
        F.col("records").cast("long"),
        (F.col("rows") - F.col("records")).cast("long").alias("copy_rows"),
        F.col("null_src").cast("long"),
        F.col("null_dst").cast("long"),
        F.col("self_loops").cast("long"),
        F.col("dangling").cast("long"),
        (F.col("_pairs") - F.col("_dp")).cast("long").alias("repeated_pairs"),
        F.col("late").cast("long"),
        F.col("early").cast("long"),
    )


def late_edge_audit(graph_edges: DataFrame) -> DataFrame:
    """Per UTC event day: records, records loaded over 24 hours late, and the worst delay in seconds."""
    rec = edge_records(graph_edges)
    day = F.date_from_unix_date(F.floor(F.unix_micros("created_at") / F.lit(DAY_MICROS)).cast("int"))
    delay = F.unix_micros("loaded_at") - F.unix_micros("created_at")
    return (
        rec.select(day.alias("day"), delay.alias("d"))
        .groupBy("day")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("d") > DAY_MICROS).alias("late"),
            (F.max("d") / F.lit(1e6)).alias("max_delay_s"),
        )
    )


def approx_distinct_vertices(graph_edges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null endpoints, merged map-side."""
    ids = graph_edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ids.agg(F.approx_count_distinct("id", rsd).cast("double").alias("n_est"))


QUANTILES = (0.5, 0.9, 0.99, 0.999, 1.0)


def approx_degree_quantiles(edges: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate degree quantiles (rank error about ``1 / accuracy``); the maximum is exact."""
    deg = degrees(edges)
    qs = [float(q) for q in quantiles]
    agg = deg.agg(
        F.percentile_approx("degree", F.array(*[F.lit(q) for q in qs]), accuracy).alias("v"),
        F.max("degree").alias("mx"),
    )
    rows = agg.select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("degree"))
        ).alias("z"),
        "mx",
    )
    return rows.select(
        F.col("z.q").alias("q"),
        F.when(F.col("z.q") >= 1.0, F.col("mx")).otherwise(F.col("z.degree")).cast("long").alias("degree"),
    )
