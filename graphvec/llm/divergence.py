"""Source divergence audit: how differently the sources of a language use its words.

A first pass over the texts counts in how many documents of its language each
term occurs, and keeps the frequent ones.  Their table is cut into shards, and a
minimal perfect hash gives each term of a shard a slot of its own, with the term
kept beside it to tell strangers apart.  A second pass broadcasts the shards and
counts the kept terms of every source in dense arrays of slots, so that only
numbers are shuffled.

Broadcasts are bounded: a pass takes at most :data:`TERMS_AT_ONCE` terms, each
of at most :data:`KEY_BYTES` bytes, and a larger table takes more passes.
"""

from __future__ import annotations

import hashlib
import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphvec.llm.terms import HELD_TERMS, LETTERS, document_counts, term_table, terms_of
from graphvec.session import Scratch
from graphvec.sources.tables import read_table

TERMS = term_table(LETTERS)
#: Terms of a shard, and of all shards that one pass over the texts broadcasts.
SHARD_TERMS = 250_000
TERMS_AT_ONCE = 4_000_000
#: A longer term is known by its SHA-256 in the broadcast table.
KEY_BYTES = 32
#: Slots that a task holds before it hands on its counts.
HELD_SLOTS = 8_000_000
#: Terms whose shares are compared between all sources of a language at once.
BLOCK_TERMS = 4096
PARTS_PER_BILLION = 1_000_000_000
#: Parts into which the rows of one language or source are dealt for a join with its totals.
PARTS = 16
#: Occurrences added to every term, so that an absent one has a share too.
ADDED = 5


def places(hashes: np.ndarray, level: int, words: int) -> np.ndarray:
    """The bit of each hash at a level of ``words`` 64-bit words."""
    x = hashes + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))) % np.uint64(words * 64)


def rank(level: tuple[np.ndarray, np.ndarray], place: np.ndarray) -> np.ndarray:
    """How many bits are set before each place, those of earlier levels included."""
    bits, before = level
    word = (place >> np.uint64(6)).astype(np.int64)
    lower = (np.uint64(1) << (place & np.uint64(63))) - np.uint64(1)
    return before[word] + np.bitwise_count(bits[word] & lower)


def perfect_hash(keys: list[bytes]) -> tuple[tuple[list, dict], np.ndarray]:
    """A minimal perfect hash of distinct ``keys``, and the slot of each, from 0 to one less than their number.

    Every level has two bits for each key left.  A key that is alone at its bit
    stays there, and the others go to the next level.  A key's slot is the
    number of bits set before its own.  Keys that never part, such as two of
    one 64-bit hash, are listed by themselves.
    """
    hashes, slots = hashes_of(keys), np.full(len(keys), -1, np.int64)
    levels, left, used = [], np.arange(len(keys)), 0
    while len(left) and len(levels) < 32:
        words = -(-2 * len(left) // 64)
        place = places(hashes[left], len(levels), words)
        alone = np.bincount(place.astype(np.int64), minlength=64 * words) == 1
        bits = np.packbits(alone, bitorder="little").view("<u8")
        before = used + np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
        levels.append((bits, before[:-1]))
        stays = alone[place.astype(np.int64)]
        slots[left[stays]] = rank(levels[-1], place[stays])
        left, used = left[~stays], int(before[-1])
    slots[left] = np.arange(used, len(keys))
    return (levels, {keys[i]: int(slots[i]) for i in left}), slots


def find_slots(table: tuple[list, dict], stored: pa.BinaryArray, keys: list[bytes]) -> np.ndarray:
    """The slot of each key, -1 for one that is not ``stored`` there."""
    levels, listed = table
    hashes, slots, left = hashes_of(keys), np.full(len(keys), -1, np.int64), np.arange(len(keys))
    for i, level in enumerate(levels):
        place = places(hashes[left], i, len(level[0]))
        word = (place >> np.uint64(6)).astype(np.int64)
        here = (level[0][word] >> (place & np.uint64(63))) & np.uint64(1) == 1
        slots[left[here]] = rank(level, place[here])
        left = left[~here]
    for i in left if listed else ():
        slots[i] = listed.get(keys[i], -1)
    same = pc.equal(stored.take(pa.array(np.maximum(slots, 0))), pa.array(keys, pa.binary())).to_numpy(zero_copy_only=False)
    return np.where(same, slots, -1)


def key_of(term: bytes) -> bytes:
    """The term itself, or a zero byte, which no term holds, and its SHA-256 if it is long."""
    return term if len(term) <= KEY_BYTES else b"\0" + hashlib.sha256(term).digest()


def hashes_of(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))


def frequent_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """``(lang, term)`` of the terms in at least ``min_docs`` documents of their language."""
    counts = document_counts(docs.select("lang", "text"), TERMS)
    return counts.where(F.col("n") >= min_docs).select(F.col("kind").alias("lang"), "term")


def term_shards(kept: DataFrame) -> DataFrame:
    """``(lang, shard, shards, terms, hash)``: each language's terms in shards, in the order of their slots."""

    def build(table: pa.Table) -> pa.Table:
        terms = table.column("term").to_pylist()
        packed, slots = perfect_hash([key_of(t) for t in terms])
        columns = [pa.array([[terms[i] for i in np.argsort(slots)]], pa.list_(pa.binary())), pa.array([pickle.dumps(packed)], pa.binary())]
        own = table.slice(0, 1).select(["lang", "shard", "shards"])
        return own.append_column("terms", columns[0]).append_column("hash", columns[1])

    n = kept.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_TERMS).cast("int").alias("shards"))
    keyed = kept.withColumn("hash", F.xxhash64(stored_key(F.col("term")))).select("*", part_of("hash"))
    # Joined in parts, so that a large language's shards are not built in one task.
    dealt = keyed.join(n.select("*", every_part()), ["lang", "part"])
    dealt = dealt.select("lang", F.pmod("hash", "shards").cast("int").alias("shard"), "shards", "term")
    return dealt.groupBy("lang", "shard").applyInArrow(build, "lang string, shard int, shards int, terms array<binary>, hash binary")


def stored_key(term):
    """:func:`key_of` as a column."""
    return F.when(F.octet_length(term) <= KEY_BYTES, term).otherwise(F.concat(F.lit(b"\0"), F.unhex(F.sha2(term, 256))))


def count_slots(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """``(lang, source, shard, slot, n)``: occurrences of the terms of ``shards``, which are broadcast."""
    rows = shards.select("lang", "shard", "shards", "hash", F.transform("terms", stored_key).alias("keys")).toArrow()
    tables = defaultdict(dict)
    for lang, shard, n, packed, keys in zip(*(rows.column(c) for c in ("lang", "shard", "shards", "hash", "keys"))):
        # The values are copied, or each would carry the whole table along.
        own = pa.array(keys.values.to_pylist(), pa.binary())
        tables[lang.as_py()][shard.as_py()] = n.as_py(), pickle.loads(packed.as_py()), own
    shared = docs.sparkSession.sparkContext.broadcast(dict(tables))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, dense = defaultdict(Counter), {}

        def enter() -> None:
            for (lang, source), counts in words.items():
                known = shared.value[lang]
                keys, n = [key_of(t) for t in counts], np.fromiter(counts.values(), np.int64, len(counts))
                of = next(iter(known.values()))[0]
                # Spark's xxhash64 has seed 42 and signed results.
                home = np.fromiter((xxhash.xxh64_intdigest(k, 42) for k in keys), np.uint64, len(keys)).view(np.int64) % of
                for shard, (_, table, stored) in known.items():
                    here = np.flatnonzero(home == shard)
                    slots = find_slots(table, stored, [keys[i] for i in here])
                    found = slots >= 0
                    own = dense.setdefault((lang, source, shard), np.zeros(len(stored), np.int64))
                    own[slots[found]] += n[here[found]]
            words.clear()

        def counts() -> Iterator[pa.RecordBatch]:
            for (lang, source, shard), own in dense.items():
                slots = np.flatnonzero(own)
                k = len(slots)
                columns = [pa.array([lang] * k, pa.string()), pa.array([source] * k, pa.string()), pa.array([shard] * k, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(slots), pa.array(own[slots])], names=["lang", "source", "shard", "slot", "n"])
            dense.clear()

        n = 0
        for b in batches:
            for lang, source, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2)):
                if lang not in shared.value:
                    continue
                own = words[lang, source]
                n -= len(own)
                for part in terms_of(text.as_py(), TERMS):
                    own.update(part)
                n += len(own)
                if n > HELD_TERMS:
                    enter()
                    n = 0
                    if sum(map(len, dense.values())) > HELD_SLOTS:
                        yield from counts()
        enter()
        yield from counts()

    found = docs.mapInArrow(run, "lang string, source string, shard int, slot long, n long")
    return found.groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n"))


def share(n, total, terms):
    """The share of a term in parts per billion plus 1, exact for any count."""
    return F.expr(f"1 + (cast({n} + {ADDED} as decimal(20,0)) * {PARTS_PER_BILLION}) div cast({total} + {ADDED} * {terms} as decimal(20,0))")


def part_of(number: str):
    return F.pmod(F.col(number), F.lit(PARTS)).cast("int").alias("part")


def every_part():
    return F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")


def with_totals(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``counts`` with the columns of their source in ``groups``; a large source's rows go to many tasks."""
    return counts.select("*", part_of("slot")).join(groups.select("*", every_part()), ["lang", "source", "part"]).drop("part")


def source_differences(groups: DataFrame, counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(lang, source, item, value)`` for every two sources of a language: the sum of their shares' differences.

    ``groups`` has ``(lang, source, total, terms)``, and ``counts`` the terms
    that occur.  Terms are compared in blocks, a block with all sources at once.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in range(b.num_rows):
                lang, sources, absent, width, cells = (b.column(c)[row] for c in ("lang", "sources", "absent", "width", "cells"))
                absent = absent.values.to_numpy(zero_copy_only=False)
                shares = np.repeat(absent[:, None], width.as_py() or 0, axis=1)
                if cells.is_valid:
                    source, slot, own = (x.to_numpy() for x in cells.values.flatten())
                    shares[source, slot % BLOCK_TERMS] = own
                names = sources.values
                for i in range(len(names)):
                    value = np.abs(shares - shares[i]).sum(axis=1)
                    others = np.flatnonzero(np.arange(len(names)) != i)
                    k = len(others)
                    columns = [pa.array([lang.as_py()] * k, pa.string()), pa.array([names[i].as_py()] * k, pa.string()), names.take(pa.array(others))]
                    yield pa.RecordBatch.from_arrays(columns + [pa.array(value[others], pa.int64())], names=["lang", "source", "item", "value"])

    block = F.floor(F.col("slot") / BLOCK_TERMS).alias("block")
    numbered = groups.withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    cells = (
        with_totals(counts, numbered)
        .select("lang", "shard", block, F.struct("number", "slot", share("n", "total", "terms").alias("share")).alias("cell"))
        .groupBy("lang", "shard", "block")
        .agg(F.collect_list("cell").alias("cells"))
        .join(sizes, ["lang", "shard"])
        .select("lang", "cells", F.least(F.lit(BLOCK_TERMS), F.col("size") - F.col("block") * BLOCK_TERMS).alias("width"), part_of("block"))
    )
    own = F.struct("number", "source", F.when(F.col("terms") > 0, share("0", "total", "greatest(terms, 1)")).otherwise(0).alias("absent"))
    sources = numbered.groupBy("lang").agg(F.array_sort(F.collect_list(own)).alias("own"))
    every = sources.select("lang", F.col("own.source").alias("sources"), F.col("own.absent").alias("absent"), every_part())
    compared = every.join(cells, ["lang", "part"], "left").select("lang", "sources", "absent", "width", "cells")
    return compared.mapInArrow(compare, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source's words differ from those around it.

    A term counts if at least ``min_docs`` documents of its language hold it.
    Its share in a source is its part of all occurrences of such terms there,
    in parts per billion, smoothed by a few added occurrences.  Part ``pair``
    ranks the language's other sources by the sum of all differences in share.
    Part ``term`` ranks the ``top_terms`` terms whose share exceeds that in the
    whole language the most.  Equal values rank by item.

    Null texts, languages and sources are empty strings.  A source without
    such terms is compared as well.  Rows that repeat count each time.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "divergence")
    lang, source, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text"))
    texts = docs.select(lang, source, text.cast("binary").alias("text"))

    kept = scratch.write(frequent_terms(texts, min_docs), "terms")
    shards = scratch.write(term_shards(kept).withColumn("id", F.monotonically_increasing_id()), "shards")
    sizes = shards.select("id", "lang", "shard", F.size("terms").alias("size"))
    passes, room = [], 0
    for row in sizes.collect():
        if row["size"] > room:
            passes.append([])
            room = TERMS_AT_ONCE
        passes[-1].append(row["id"])
        room -= row["size"]
    counts = spark.createDataFrame([], "lang string, source string, shard int, slot long, n long")
    for ids in passes:
        counts = counts.unionByName(scratch.write(count_slots(texts, shards.where(F.col("id").isin(ids))), "counts"))

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = sizes.groupBy("lang").agg(F.sum("size").alias("terms"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
    groups = scratch.write(groups.fillna(0, ["total", "terms"]), "groups")

    in_lang = counts.groupBy("lang", "shard", "slot").agg(F.sum("n").alias("lang_n"))
    names = shards.select("lang", "shard", F.posexplode("terms").alias("slot", "item"))
    lang_totals = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    excess = share("n", "total", "terms") - share("lang_n", "lang_total", "terms")
    own_terms = (
        with_totals(counts, groups.join(lang_totals, "lang"))
        .join(in_lang.join(names, ["lang", "shard", "slot"]), ["lang", "shard", "slot"])
        .select("lang", "source", F.lit("term").alias("part"), F.col("item").cast("string"), excess.alias("value"))
        .where("value > 0")
    )
    pairs = source_differences(groups, counts, sizes).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return own_terms.select("*", rank).where(F.col("rank") <= top_terms).unionByName(pairs.select("*", rank))


def source_divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of all sources of ``documents`` within their language."""
    return source_divergence(read_table(spark, folder, "documents"))


#: The same report: terms in at least 30 documents of their language, and the 50 most typical terms of each source.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
w AS (SELECT doc_id, lang, source, unnest(terms) AS term FROM d),
k AS (SELECT lang, term FROM w GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30),
v AS (SELECT lang, count(*) AS v FROM k GROUP BY lang),
c AS (SELECT lang, source, term, count(*) AS n FROM w SEMI JOIN k USING (lang, term) GROUP BY ALL),
g AS (SELECT DISTINCT lang, source FROM d),
a AS (SELECT g.lang, g.source, k.term, coalesce(c.n, 0)::HUGEINT AS n
      FROM g JOIN k USING (lang) LEFT JOIN c ON (c.lang, c.source, c.term) = (g.lang, g.source, k.term)),
p AS (SELECT lang, source, term, n,
             1 + (1000000000 * (n + 5)) // (sum(n) OVER (PARTITION BY lang, source)::HUGEINT + 5 * v) AS p,
             1 + (1000000000 * (sum(n) OVER (PARTITION BY lang, term)::HUGEINT + 5))
                 // (sum(n) OVER (PARTITION BY lang)::HUGEINT + 5 * v) AS q
      FROM a JOIN v USING (lang)),
r AS (
  SELECT lang, source, 'term' AS part, term AS item, p - q AS value FROM p WHERE n > 0 AND p > q
  UNION ALL
  SELECT x.lang, x.source, 'pair', y.source, coalesce(sum(abs(s.p - t.p)), 0)
  FROM g x JOIN g y ON x.lang = y.lang AND x.source <> y.source
  LEFT JOIN p s ON s.lang = x.lang AND s.source = x.source
  LEFT JOIN p t ON t.lang = y.lang AND t.source = y.source AND t.term = s.term
  GROUP BY ALL)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM r QUALIFY part = 'pair' OR rank <= 50
"""
