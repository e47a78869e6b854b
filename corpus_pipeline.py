"""The corpus pipeline: from raw documents to token archives.

Each stage takes all that the stage before it kept.  ``run`` writes every
stage as Parquet in the shared checkpoint folder and reads it again, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from graphvec.llm.decontaminate import drop_contaminated
from graphvec.llm.language import drop_unknown_languages
from graphvec.llm.mixing import mix_documents
from graphvec.llm.simhash import drop_near_copies
from graphvec.llm.tokens import encode_documents
from graphvec.session import Scratch
from graphvec.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in none of the known languages."""
    return drop_unknown_languages(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs, shingle_words=4, max_bits=4)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that benchmark passages contaminate."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights."""
    return mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token archives and return each document's place in them."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", identify_language),
    ("near copies", remove_near_copies),
    ("benchmark passages", remove_benchmark_passages),
    ("source mix", mix_sources),
    ("token archives", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    scratch = Scratch(spark, "pipeline")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
