"""Formatting logged conversations, each only in its longest version.

A chat service that logs the whole conversation after every turn leaves many
snapshots that begin longer ones.  A running hash over the turns identifies
each beginning, and an anti-join drops the conversations that are one.  Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphvec.session import Scratch
from graphvec.sources.tables import read_table

PART_TURNS = 1000


def _running(value, window):
    return value.over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def format_chats(turns: DataFrame) -> DataFrame:
    """``(conv_id, part, n_turns, text)``: the maximal conversations, rendered.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are
    ordered by number, then role and text, and numbered anew; exact repeats
    count once.  Of equal conversations the smallest ``conv_id`` stays.  A null
    role reads ``unknown`` and a null text is empty; turns with a null
    ``conv_id`` belong to no conversation and are left out.  A conversation
    gives one row for each ``PART_TURNS`` turn numbers, so that a very long one
    is never gathered into one row.
    """
    scratch = Scratch(turns.sparkSession, "chats")
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(2**40)).alias("part")
    rows = turns.where("conv_id is not null").select("conv_id", part, "turn", "role", "text").distinct()
    inside = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    sizes = rows.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("n"))
    parts = Window.partitionBy("conv_id").orderBy("part")
    before = sizes.select("conv_id", "part", (_running(F.sum("n"), parts) - F.col("n")).alias("before"))
    placed = rows.withColumn("k", F.row_number().over(inside)).join(before, ["conv_id", "part"]).withColumn("at", F.col("k") + F.col("before"))
    a, b = F.xxhash64("at", "role", F.col("role").isNull(), "text"), F.xxhash64("text", F.col("text").isNull(), "role", "at")
    hashed = scratch.write(placed.select("conv_id", "part", "at", "role", "text", a.alias("a"), b.alias("b")), "turns")

    sums = hashed.groupBy("conv_id", "part").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    ahead = sums.select(
        "conv_id", "part", _running(F.bit_xor("a"), parts).bitwiseXOR(F.col("a")).alias("a0"), _running(F.bit_xor("b"), parts).bitwiseXOR(F.col("b")).alias("b0")
    )
    by_turn = Window.partitionBy("conv_id", "part").orderBy("at")
    prefixes = (
        hashed.select("conv_id", "part", "at", _running(F.bit_xor("a"), by_turn).alias("a"), _running(F.bit_xor("b"), by_turn).alias("b"))
        .join(ahead, ["conv_id", "part"])
        .select("conv_id", "at", F.col("a").bitwiseXOR(F.col("a0")).alias("a"), F.col("b").bitwiseXOR(F.col("b0")).alias("b"))
    )
    lengths = hashed.groupBy("conv_id").agg(F.max("at").alias("n_turns"))
    marked = scratch.write(prefixes.join(lengths, "conv_id"), "prefixes")
    whole = marked.where("at = n_turns").groupBy("at", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    begun = marked.where("at < n_turns").select("at", "a", "b").distinct()
    maximal = whole.join(begun, ["at", "a", "b"], "left_anti").select("conv_id", F.col("at").alias("n_turns"))

    clean = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    line = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), clean, F.lit("<|end|>\n"))
    return (
        hashed.join(maximal, "conv_id")
        .groupBy("conv_id", "part", "n_turns")
        .agg(F.sort_array(F.collect_list(F.struct("at", line.alias("line")))).alias("lines"))
        .select("conv_id", "part", "n_turns", F.array_join("lines.line", "").alias("text"))
    )


def formatted_chats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal conversations of ``conversations`` as chat transcripts."""
    return format_chats(read_table(spark, folder, "conversations"))
