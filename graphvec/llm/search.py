"""Ranked lexical search with the roles reversed: documents run through an index of the queries.

The queries are few and the documents many.  So the inverted index is built over
the terms of the queries and broadcast, and no index of the documents is ever
written.  A first pass counts what the weights need: documents, their terms, and
in how many documents each query term occurs.  In the second pass every document
adds up its scores for all queries it shares a term with, and each task keeps a
heap of the best documents of each query.  The heaps are merged at the end.

Queries are taken in blocks of at most :data:`BLOCK_BYTES` of index, so that a
larger set of queries takes more passes instead of more memory.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphvec.llm.terms import DIGITS, LETTERS, term_table, terms_of
from graphvec.session import Scratch
from graphvec.sources.tables import read_table

TERMS = term_table(LETTERS + DIGITS)
#: Bytes of the index that one pass broadcasts: its terms, and 16 for each entry.  A longer query is a block by itself.
BLOCK_BYTES = 64_000_000
#: Scores that a task holds at once, and the entries of the index that it adds to them at once.
SCORES_AT_ONCE = 500_000
ENTRIES_AT_ONCE = 1_000_000
#: Weight of a document's length in percent, and the scale of a term's gain.
LENGTH_PERCENT = 75
GAIN = 1_000_000_000


def query_terms(items: DataFrame) -> DataFrame:
    """``(number, term, n)``: how often each term occurs in the query's text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for number, text in zip(b.column(0).to_pylist(), b.column(1)):
                n = Counter()
                for part in terms_of(text.as_py() or b"", TERMS):
                    n.update(part)
                columns = [pa.array([number] * len(n), pa.int64()), pa.array(list(n), pa.binary()), pa.array(list(n.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["number", "term", "n"])

    return items.select("number", F.col("text").cast("binary")).mapInArrow(run, "number long, term binary, n long")


def count_documents(docs: DataFrame, terms: list[bytes]) -> tuple[int, int, np.ndarray]:
    """The number of documents with a term, of all their terms, and of the documents that hold each of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        held = np.zeros(len(known) + 2, np.int64)
        for b in batches:
            for text in b.column(1):
                n, own = 0, set()
                for part in terms_of(text.as_py() or b"", TERMS):
                    n += len(part)
                    own.update(filter(known.__contains__, part))
                held[[known[t] for t in own]] += 1
                held[-2:] += n > 0, n
        places = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(held[places])], names=["place", "n"])

    rows = docs.mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(terms) + 2, np.int64)
    out[rows.column("place").to_numpy()] = rows.column("n").to_numpy()
    return int(out[-2]), int(out[-1]), out[:-2]


def best_documents(docs: DataFrame, index: pa.Table, top: int) -> DataFrame:
    """``(number, doc_id, score)``: each task's ``top`` documents for the queries of ``index``, which is broadcast."""
    encoded = index.column("term").combine_chunks().dictionary_encode()
    terms, term = encoded.dictionary.to_pylist(), encoded.indices.to_numpy()
    numbers, item = np.unique(index.column("number").to_numpy(), return_inverse=True)
    n_docs, n_terms, held = count_documents(docs, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    order = np.argsort(term, kind="stable")
    starts = np.searchsorted(term[order], np.arange(len(terms) + 1))
    # Terms in nearly all documents weigh nothing and are left out.
    known = {t: i for i, t in enumerate(terms) if weights[i]}
    shared = docs.sparkSession.sparkContext.broadcast((known, weights, starts, item[order], index.column("n").to_numpy()[order], numbers))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights, starts, items, repeats, numbers = shared.value
        heaps: list[list] = [[] for _ in numbers]
        least = np.ones(len(numbers), np.int64)  # the lowest score that may still enter each heap
        ids, lengths, own, tf, sizes = [], [], [], [], []

        def score() -> None:
            """Enter the documents read since the last call into the heaps."""
            place, t = np.array(own, np.int64), np.array(tf, np.int64)
            doc = np.repeat(np.arange(len(ids)), sizes)
            gain = weights[place] * (GAIN * t // (1000 * t + 8 * np.array(lengths, np.int64)[doc]))
            ends = np.cumsum(starts[place + 1] - starts[place])
            scores = np.zeros(len(ids) * len(numbers), np.int64)
            cuts = np.searchsorted(ends, np.arange(0, ends[-1], ENTRIES_AT_ONCE), side="right").tolist()
            for low, high in zip(cuts, cuts[1:] + [len(place)]):
                own_place = place[low:high]
                n = starts[own_place + 1] - starts[own_place]
                entry = np.arange(n.sum()) + np.repeat(starts[own_place] - np.cumsum(n) + n, n)
                np.add.at(scores, np.repeat(doc[low:high] * len(numbers), n) + items[entry], np.repeat(gain[low:high], n) * repeats[entry])
            scores = scores.reshape(len(ids), len(numbers))
            if len(ids) > top:
                np.maximum(least, np.partition(scores, -top, axis=0)[-top], out=least)
            for d, i in zip(*map(np.ndarray.tolist, np.nonzero(scores >= least))):
                # Of equal scores the smallest id stays, and a missing id stays last.
                found, heap = (int(scores[d, i]), ids[d] is not None, -(ids[d] or 0)), heaps[i]
                if len(heap) < top:
                    heappush(heap, found)
                else:
                    heappushpop(heap, found)
                if len(heap) == top:
                    least[i] = heap[0][0]
            for x in (ids, lengths, own, tf, sizes):
                x.clear()

        for b in batches:
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                n, found = 0, Counter()
                for part in terms_of(text.as_py() or b"", TERMS):
                    n += len(part)
                    found.update(filter(known.__contains__, part))
                if found:
                    ids.append(doc_id)
                    lengths.append(100 - LENGTH_PERCENT + LENGTH_PERCENT * n * n_docs // n_terms)
                    own.extend(map(known.__getitem__, found))
                    tf.extend(found.values())
                    sizes.append(len(found))
                    if len(ids) * len(numbers) >= SCORES_AT_ONCE:
                        score()
        if ids:
            score()
        rows = [(int(number), -d if known_id else None, s) for number, heap in zip(numbers, heaps) for s, known_id, d in heap]
        columns = list(zip(*rows)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["number", "doc_id", "score"])

    return docs.mapInArrow(run, "number long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` highest-scoring documents for each item's text.

    A document gains from every term it shares with the item: more for a rare
    term, less for each repetition, and less in a long document.  All scores
    are integers and repeat exactly.  Equal scores rank by ``doc_id``, a null
    one last.  Items that share no telling term with any document have no row.

    Null and empty texts match nothing.  Rows of ``items`` that are equal in
    id and text are one item; one id with two texts is two items.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "search")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    asked = items.select("item_id", "text").distinct().withColumn("number", F.monotonically_increasing_id())
    asked = scratch.write(asked, "items")
    index = scratch.write(query_terms(asked), "index")
    found = spark.createDataFrame([], "number long, doc_id long, score long")
    for low, high in blocks(index):
        block = index.where(F.col("number").between(low, high)).toArrow()
        found = found.unionByName(scratch.write(best_documents(texts, block, top), "best"))
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(asked, "number").select("item_id", "rank", "doc_id", "score")


def blocks(index: DataFrame) -> Iterator[tuple[int, int]]:
    """First and last numbers of the queries that fit into one broadcast index."""
    sizes = index.groupBy("number").agg(F.sum(F.octet_length("term") + 16).alias("size")).orderBy("number")
    low = high = None
    held = 0
    for number, size in sizes.toLocalIterator():
        if low is not None and held + size > BLOCK_BYTES:
            yield low, high
            low, held = None, 0
        low, high, held = number if low is None else low, number, held + size
    if low is not None:
        yield low, high


def benchmark_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best-matching ``documents`` of every ``benchmark`` item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


#: The same ranking in plain SQL.
BENCHMARK_SEARCH_SQL = r"""
WITH d AS (
  SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
i AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM (SELECT DISTINCT item_id, text FROM benchmark)),
q AS (SELECT item_id, term, count(*) AS repeats FROM i GROUP BY ALL),
t AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(terms) AS term FROM d) GROUP BY ALL),
s AS (SELECT count(*) AS n, sum(len(terms))::BIGINT AS l FROM d WHERE len(terms) > 0),
w AS (SELECT term, floor(1000 * ln((2 * n + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w FROM t, s GROUP BY term, n),
m AS (SELECT doc_id, 25 + (75 * len(terms) * n) // l AS m FROM d, s WHERE len(terms) > 0),
r AS (SELECT item_id, doc_id, sum(repeats * w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
      FROM q JOIN t USING (term) JOIN w USING (term) JOIN m USING (doc_id) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM r WHERE score > 0 QUALIFY rank <= 10
"""
