"""Submitted embedding runs: parameter validation and the R-MAT run driver."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphvec.operators.structure import graph_from_edges
from graphvec.plans.embedding import EmbedParams, embed_graph
from graphvec.plans.preview import preview
from graphvec.session import Scratch
from graphvec.sources.rmat import rmat_edges
from graphvec.sources.sinks import save_embeddings

# Output table names: letters, digits and underscores, not starting with a digit.
TABLE_NAME_PATTERN = r"^[A-Za-z_][A-Za-z0-9_]*$"
REQUIRED = [
    "num_vertices", "num_edges", "num_parts", "dim", "walk_length", "walks_per_vertex", "p", "q",
    "vertex_limit", "min_dim", "min_count", "directed", "mode", "zero_narrow_level", "seed",
]


def _pow2_at_least(v: F.Column) -> F.Column:
    est = F.pow(F.lit(2.0), F.ceil(F.log2(v.cast("double")))).cast("long")
    est = F.when(F.floor(est / 2) >= v, F.floor(est / 2)).otherwise(est)
    return F.when(est < v, est * 2).otherwise(est).cast("long")


def validate_run_params(runs: DataFrame) -> DataFrame:
    """``(run_id, valid, problems)``: every parameter that makes a run invalid, sorted."""
    c = F.col
    checks = [(c(n).isNull(), n) for n in REQUIRED]
    n_space = _pow2_at_least(c("num_vertices"))
    checks += [
        (c("num_vertices") < 1, "num_vertices"),
        (c("num_parts") < 1, "num_parts"),
        (c("dim") < 1, "dim"),
        (c("walk_length") < 1, "walk_length"),
        (c("walks_per_vertex") < 1, "walks_per_vertex"),
        (c("min_count") < 1, "min_count"),
        (c("num_edges") < 0, "num_edges"),
        ((c("num_vertices") >= 1) & (c("num_edges") > n_space * n_space), "num_edges"),
        (c("vertex_limit") < 0, "vertex_limit"),
        (c("min_dim") < 0, "min_dim"),
        (~(c("p") > 0) | F.isnan("p"), "p"),
        (~(c("q") > 0) | F.isnan("q"), "q"),
        (c("max_walks_per_part").isNotNull() & (c("max_walks_per_part") < 1), "max_walks_per_part"),
        (~F.lower(F.trim(c("mode"))).isin("single", "branching"), "mode"),
        (
            c("output_table").isNotNull() & ~F.trim(c("output_table")).rlike(TABLE_NAME_PATTERN),
            "output_table",
        ),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for cond, name in checks])
    problems = F.array_sort(F.array_distinct(F.array_compact(flags)))
    return runs.select("run_id", (F.size(problems) == 0).alias("valid"), problems.alias("problems"))


def run_params(row) -> EmbedParams:
    return EmbedParams(
        num_parts=row["num_parts"], dim=row["dim"], walk_length=row["walk_length"],
        walks_per_vertex=row["walks_per_vertex"], max_walks_per_part=row["max_walks_per_part"],
        p=row["p"], q=row["q"], vertex_limit=row["vertex_limit"], min_dim=row["min_dim"],
        min_count=row["min_count"], directed=bool(row["directed"]), mode=row["mode"].strip().lower(),
        zero_narrow_level=bool(row["zero_narrow_level"]), seed=row["seed"],
    )


def rmat_embed_run(runs: DataFrame, scratch: Scratch | None = None, previews: dict | None = None,
                   parallel_runs: int = 4) -> DataFrame:
    """Per valid run: an R-MAT graph, its hierarchical embedding, a preview, and the table if named.

    The run table holds submitted parameter sets (a handful of rows), so it
    is read to the driver; each run is then a distributed job of its own.
    Tables are saved in the order of ``run_id``, so where runs name the same
    table, it holds the last one's vectors.

    Returns ``(run_id, vertex, vector)`` over all valid runs.
    """
    spark = runs.sparkSession
    scratch = scratch or Scratch(spark, "rmat-runs")
    checked = validate_run_params(runs).where("valid").select("run_id")
    rows = runs.join(checked, "run_id", "left_semi").orderBy("run_id").collect()

    def one(row):
        params = run_params(row)
        sc = scratch.child(f"run-{row['run_id']}")
        edges = sc.write(rmat_edges(spark, row["num_vertices"], row["num_edges"], row["seed"]), "rmat")
        emb = sc.write(embed_graph(graph_from_edges(edges), params, sc), "embedding")
        if previews is not None:
            previews[row["run_id"]] = preview(emb)
        return emb

    # Runs are independent jobs; a few at a time keep the cluster busy between small stages.
    outs = []
    with ThreadPoolExecutor(max_workers=max(1, parallel_runs)) as pool:
        for row, emb in zip(rows, pool.map(one, rows)):
            if row["output_table"] is not None:
                save_embeddings(emb, row["output_table"].strip())
            outs.append(emb.select(F.lit(row["run_id"]).cast("long").alias("run_id"), "vertex", "vector"))
    if not outs:
        return spark.createDataFrame([], "run_id bigint, vertex bigint, vector array<double>")
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out
