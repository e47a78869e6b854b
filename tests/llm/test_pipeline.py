"""The whole pipeline, its language stage, and workers that do not have this package."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

import corpus_pipeline
from graphvec.llm.language import drop_unknown_languages

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def test_pipeline_encodes_what_its_stages_keep(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        assert stage(spark, docs, folder).columns == docs.columns
    places = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert len(places) > 500 and {r["doc_id"] for r in places} <= ids
    ends = [r["start"] + r["n_tokens"] for r in places]
    assert [r["start"] for r in places] == [0, *ends[:-1]]


def test_languages_leave_other_columns_alone(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).withColumn("score", F.lit("mine")).withColumn("accepted", F.lit(3))
    kept = drop_unknown_languages(docs)
    assert kept.columns == docs.columns and kept.where("score = 'mine' and accepted = 3").count() == kept.count() > 900
    # Without any label no language is foreign.
    assert drop_unknown_languages(docs.withColumn("lang", F.lit(None).cast("string"))).count() == docs.count()


SCRIPT = """
import sys
sys.path.append(sys.argv[1])
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()

def absent(_):
    import importlib.util
    return [importlib.util.find_spec("graphvec") is None]

assert spark.sparkContext.parallelize([0], 1).mapPartitions(absent).collect() == [True]
from graphvec.llm import divergence, language, search, token_counts
docs = spark.read.parquet(sys.argv[2] + "/documents.parquet").limit(100)
assert language.drop_unknown_languages(docs).count() > 50
assert divergence.source_divergence(docs, 5).count() > 0
assert search.search(docs, spark.read.parquet(sys.argv[2] + "/benchmark.parquet")).count() > 0
assert token_counts.count_tokens(docs, sys.argv[3]).count() == 100
"""


def test_workers_need_not_have_the_package(data_dir, tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    command = [sys.executable, "-c", SCRIPT, ROOT, os.path.join(data_dir, "sf0.001"), tokenizer]
    done = subprocess.run(command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
