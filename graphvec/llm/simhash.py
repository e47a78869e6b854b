"""SimHash near-duplicates: fingerprints linked by multi-index hashing.

Charikar, "Similarity estimation techniques from rounding algorithms" (STOC
2002), and Norouzi, Punjani and Fleet, "Fast search in Hamming space with
multi-index hashing" (CVPR 2012).

A 64-bit fingerprint is cut into ``m`` segments.  Two fingerprints within
``r`` bits agree up to ``r // m`` bits in at least one segment, so each
fingerprint looks up the small Hamming ball around each of its segments in a
table of all segments and checks the whole distance of what it finds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphvec.operators.components import connected_components
from graphvec.session import Scratch
from graphvec.sources.tables import read_table

HASH_SEED = 42
CHUNK = 65_536


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of one text; zero for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    digest, set_bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        to = min(n, at + CHUNK)
        spans = zip(starts[at:to].tolist(), ends[at + width - 1 : to + width - 1].tolist())
        h = np.fromiter((digest(joined[s:e], HASH_SEED) for s, e in spans), ">u8", to - at)
        set_bits += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * set_bits > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, text_key, fp)`` for every row; ``fp`` holds the 64 bits as a signed long.

    ``text_key`` is a hash of the text, to tell rows that repeat an id apart.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text of fewer words than a shingle is one shingle; a null or blank text has
    fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = [text_fingerprint(t.as_py(), shingle_words) for t in b.column(1)]
            signed = np.array(fps, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(2), pa.array(signed)], names=["id", "text_key", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    return rows.mapInArrow(run, "id long, text_key long, fp long")


def segment_widths(segments: int) -> list[int]:
    """Widths of ``segments`` near-equal parts of 64 bits."""
    return [64 // segments + (i < 64 % segments) for i in range(segments)]


def _segments(fps: DataFrame, widths: list[int]) -> DataFrame:
    """One row for each fingerprint and segment, with the segment's value as ``key``."""
    parts, low = [], 0
    for i, w in enumerate(widths):
        value = F.shiftrightunsigned(F.col("fp"), low).bitwiseAND(F.lit((1 << w) - 1))
        parts.append(F.struct(F.lit(i).alias("seg"), value.alias("key")))
        low += w
    return fps.select("*", F.explode(F.array(*parts)).alias("s")).select(*fps.columns, "s.seg", "s.key")


def _balls(segments: DataFrame, widths: list[int], radius: int) -> DataFrame:
    """Each row's lookups: its own key, and the keys within ``radius`` bits of it.

    Of two different keys, only the one with a 0 in the highest differing bit
    looks up the other, so that each pair of keys meets once.
    """
    masks = [
        F.struct(F.lit(sum(1 << b for b in bits)).cast("long").alias("m"), F.lit(1 << bits[-1]).cast("long").alias("top"))
        for r in range(1, radius + 1)
        for bits in combinations(range(max(widths)), r)
    ]
    own = segments.withColumn("flipped", F.lit(False))
    if not masks:
        return own
    widest = F.element_at(F.array(*[F.lit(1 << w).cast("long") for w in widths]), F.col("seg") + 1)
    near = (
        segments.withColumn("mask", F.explode(F.array(*masks)))
        .where((F.col("mask.top") < widest) & (F.col("key").bitwiseAND(F.col("mask.top")) == 0))
        .withColumn("key", F.col("key").bitwiseXOR(F.col("mask.m")))
        .drop("mask")
        .withColumn("flipped", F.lit(True))
    )
    return own.unionByName(near)


def _distance(a: str, b: str):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def hamming_components(fps: DataFrame, max_bits: int = 4, segments: int | None = None,
                       scratch: Scratch | None = None) -> DataFrame:
    """``(fp, component)`` over the distinct values of ``fp``, linked within ``max_bits`` bits.

    Large groups of near copies would give as many links as the square of
    their size.  So each bucket's most frequent fingerprint first gathers those
    within reach, and the search then reports only links that join two groups.
    Components are the same as with every link.
    """
    scratch = scratch or Scratch(fps.sparkSession, "simhash")
    nodes = scratch.write(fps.groupBy("fp").agg(F.count(F.lit(1)).alias("n")), "fingerprints")
    if segments is None:
        segments = min(4, max(2, round(64 / math.log2(max(2, nodes.count())))))
    widths = segment_widths(segments)

    table = _segments(nodes, widths)
    hubs = table.groupBy("seg", "key").agg(F.max_by("fp", F.struct("n", "fp")).alias("hub"), F.count(F.lit(1)).alias("size"))
    stars = (
        table.join(hubs.where("size > 1").drop("size"), ["seg", "key"])
        .where((F.col("fp") != F.col("hub")) & (_distance("fp", "hub") <= max_bits))
        .select(F.col("fp").alias("src"), F.col("hub").alias("dst"))
    )
    ids = nodes.select(F.col("fp").alias("id"))
    groups = scratch.write(connected_components(ids, stars, scratch.child("stars")), "groups")

    grouped = _segments(groups.select(F.col("id").alias("fp"), F.col("component").alias("g")), widths)
    asked = _balls(grouped, widths, max_bits // segments).select("seg", "key", "flipped", F.col("fp").alias("a"), F.col("g").alias("ga"))
    held = grouped.select("seg", "key", F.col("fp").alias("b"), F.col("g").alias("gb"))
    same_place = (asked.seg == held.seg) & (asked.key == held.key)
    links = (
        asked.join(held, same_place & (F.col("ga") != F.col("gb")) & (F.col("flipped") | (F.col("a") < F.col("b"))) & (_distance("a", "b") <= max_bits))
        .select(F.col("ga").alias("src"), F.col("gb").alias("dst"))
        .distinct()
    )
    merged = connected_components(groups.select(F.col("component").alias("id")), links, scratch.child("links"))
    return groups.join(merged.withColumnRenamed("component", "top"), groups.component == merged.id).select(
        groups.id.alias("fp"), F.col("top").alias("component")
    )


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, segments: int | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text_key, fp, component_id)`` for each row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of at
    most ``max_bits`` differing bits.  Blank and null texts share fingerprint
    zero.  Null ids are kept and never name a component unless it has no other
    id.  Repeated rows are returned as often as they occur.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    fps = scratch.write(fingerprints(docs, shingle_words, id_col, text_col), "rows")
    parts = hamming_components(fps, max_bits, segments, scratch)
    firsts = fps.groupBy("fp").agg(F.min("id").alias("first")).join(parts, "fp")
    named = scratch.write(firsts, "firsts")
    best = named.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = named.join(best, "component").select("fp", "component_id")
    return fps.join(labels, "fp").select("id", "text_key", "fp", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` without near copies: the smallest ``doc_id`` of each group stays.

    Exactly one row of each group stays, also where rows repeat an id.  A row
    with a null id stays only if its whole group has none.  All columns are kept.
    """
    groups = simhash_groups(docs, shingle_words, max_bits).withColumn("group", F.coalesce("component_id", "fp"))
    rank = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")
    best = groups.groupBy("group", F.col("component_id").isNull().alias("unnamed")).agg(F.min(rank).alias("best"))
    kept = best.select(
        F.coalesce("best.id", F.lit(0)).alias("__copy_id"),
        F.col("best.text_key").alias("__copy_text"),
        F.col("best.no_id").alias("__copy_null"),
    )
    keys = {
        "__copy_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
        "__copy_text": F.xxhash64("text"),
        "__copy_null": F.col("doc_id").isNull(),
    }
    rows = docs.withColumns(keys).join(kept, list(keys), "left_semi").dropDuplicates(list(keys))
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns])


def simhash_near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: 4-word shingles, at most 4 differing bits."""
    groups = simhash_groups(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
