"""Finding benchmark passages in training documents with suffix arrays.

Each task builds suffix arrays over shards of its documents and binary-searches
every suffix of the benchmark in them, word by word.  That gives the longest
verbatim match of each suffix and all places of each window.  Documents are
read where they lie: nothing but the results is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphvec.sources.tables import read_table

SHARD_WORDS = 2_000_000
BLOCK_BYTES = 16 << 20
#: Bytes of a text after A-Z are lower-cased and all other ASCII but digits and a-z are blanked.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
SPANS = "array<struct<low:int,high:int>>"


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words of letters, digits and non-ASCII characters; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class BenchmarkIndex:
    """Benchmark items as one sequence of word numbers, with a 0 after each item."""

    def __init__(self, items: list[tuple[str | None, str | None]], window_words: int):
        self.ids, self.vocabulary, words, owner, need = [], {}, [], [], []
        for item_id, text in items:
            own = plain_words(text)
            if not own:
                continue
            width = min(window_words, len(own))
            words += [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in own] + [0]
            owner += [len(self.ids)] * (len(own) + 1)
            need += [width] * (len(own) - width + 1) + [0] * width
            self.ids.append(item_id)
        self.words, self.owner = np.array(words, np.int64), np.array(owner, np.int64)
        self.need = np.array(need, np.int64)  # words of the window that starts here; 0: none does
        self.shortest = int(self.need[self.need > 0].min()) if len(self.need) else 0
        self.longest = int(np.diff(np.flatnonzero(np.r_[0, self.words] == 0)).max()) if len(self.words) else 0


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` in order of their first ``depth`` values, by prefix doubling."""
    rank, size = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while size < depth:
        after = np.zeros_like(rank)
        after[:-size] = rank[size:] + 1
        key = rank * (len(text) + 1) + after
        order = np.argsort(key, kind="stable")
        step = np.r_[0, np.cumsum(np.diff(key[order]) != 0)]
        rank[order] = step
        if step[-1] == len(text) - 1 or len(text) <= 2 * size:
            break
        size *= 2
    return order


def _bound(text, order, low, high, depth, word, past: bool) -> np.ndarray:
    """For each range of suffixes, where ``word`` begins (or ends) at ``depth``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        mid = (low + high) >> 1
        at = np.minimum(order[np.minimum(mid, len(order) - 1)] + depth, len(text) - 1)
        down = (text[at] <= word) if past else (text[at] < word)
        low = np.where(open_ & down, mid + 1, low)
        high = np.where(open_ & ~down, mid, high)
    return low


def window_places(text: np.ndarray, index: BenchmarkIndex) -> tuple[np.ndarray, np.ndarray]:
    """``(place in text, place in benchmark)`` of every window of the benchmark in ``text``."""
    order = suffix_array(text, index.longest)
    at = np.flatnonzero(index.need > 0)
    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(order))
    found_text, found_item, depth = [], [], 0
    while len(at):
        word = index.words[at + depth]
        high, low = _bound(text, order, low, high, depth, word, True), _bound(text, order, low, high, depth, word, False)
        depth += 1
        alive = low < high
        at, low, high = at[alive], low[alive], high[alive]
        full = index.need[at] == depth
        if full.any():
            count = (high - low)[full]
            ahead = np.repeat(low[full] - np.r_[0, np.cumsum(count)[:-1]], count)
            found_text.append(order[ahead + np.arange(count.sum())])
            found_item.append(np.repeat(at[full], count))
            at, low, high = at[~full], low[~full], high[~full]
    if not found_text:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(found_text), np.concatenate(found_item)


def _known_runs(words: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """Runs of benchmark words that are long enough to hold a window."""
    edge = np.flatnonzero(np.diff(np.r_[0, words > 0, 0]))
    low, high = edge[::2], edge[1::2]
    long = high - low >= shortest
    return list(zip(low[long].tolist(), high[long].tolist()))


def _document_hits(place: np.ndarray, item_place: np.ndarray, index: BenchmarkIndex) -> tuple:
    """Merged spans, item ids and the longest match of one document's windows."""
    width = index.need[item_place]
    order = np.lexsort((place, item_place - place))
    p, line, w = place[order], (item_place - place)[order], width[order]
    new = np.r_[True, (np.diff(line) != 0) | (np.diff(p) != 1)]
    first = np.flatnonzero(new)
    length = np.diff(np.r_[first, len(p)]) + w[first] - 1
    spans = []
    for low, high in sorted(zip(p[first].tolist(), (p[first] + length).tolist())):
        if spans and low <= spans[-1]["high"]:
            spans[-1]["high"] = max(high, spans[-1]["high"])
        else:
            spans.append({"low": low, "high": high})
    return spans, [index.ids[i] for i in np.unique(index.owner[item_place])], int(length.max())


def _search(index: BenchmarkIndex):
    def shard(ids, keys, counts, runs) -> pa.RecordBatch:
        hits = {}
        if runs:
            text = np.concatenate([np.r_[words, 0] for _, _, words in runs])
            begin = np.cumsum([0] + [len(words) + 1 for _, _, words in runs])
            place, item_place = window_places(text, index)
            run = np.searchsorted(begin, place, "right") - 1
            doc = np.array([d for d, _, _ in runs])[run]
            place = place - begin[run] + np.array([low for _, low, _ in runs])[run]
            order = np.argsort(doc, kind="stable")
            cut = np.flatnonzero(np.diff(doc[order])) + 1
            for part in np.split(order, cut) if len(order) else []:
                hits[int(doc[part[0]])] = _document_hits(place[part], item_place[part], index)
        spans, items, longest = zip(*(hits.get(d, ([], [], 0)) for d in range(len(ids))))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), pa.array(counts, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))),
             pa.array(items, pa.list_(pa.string())), pa.array(longest, pa.int32())],
            names=["doc_id", "text_key", "n_words", "spans", "items", "longest"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, keys, counts, runs, held = [], [], [], [], 0
        for b in batches:
            for doc, text, key in zip(b.column(0), b.column(1), b.column(2)):
                own = plain_words(text.as_py())
                known = np.fromiter(map(index.vocabulary.get, own, repeat(0)), np.int64, len(own))
                if index.shortest:
                    runs += [(len(ids), low, known[low:high]) for low, high in _known_runs(known, index.shortest)]
                ids.append(doc.as_py())
                keys.append(key.as_py())
                counts.append(len(own))
                held += len(own)
                if held >= SHARD_WORDS:
                    yield shard(ids, keys, counts, runs)
                    ids, keys, counts, runs, held = [], [], [], [], 0
        if ids:
            yield shard(ids, keys, counts, runs)

    return run


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window_words: int = 13) -> DataFrame:
    """``(doc_id, text_key, n_words, n_hit, items, longest)`` for each row of ``docs``.

    ``n_hit`` counts the document's words inside any occurrence of a window:
    ``window_words`` consecutive words of a benchmark item, or a whole shorter
    item.  ``items`` holds the distinct ids, as sorted strings, of items with
    occurring windows, and ``longest`` the words of the longest verbatim match.
    Null and blank texts have no words and match nothing.  An item with a null
    id counts its hits but is not named.

    The benchmark goes to all tasks in blocks of about ``BLOCK_BYTES``, with a
    pass over the documents for each block, so its size is not limited.
    """
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    parts = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k) if blocks > 1 else items
        index = BenchmarkIndex([tuple(r) for r in block.collect()], window_words)
        parts.append(
            rows.mapInArrow(_search(index), f"doc_id long, text_key long, n_words long, spans {SPANS}, items array<string>, longest int")
        )
    found = parts[0]
    for more in parts[1:]:
        more = more.where("longest > 0").dropDuplicates(["doc_id", "text_key"]).select(
            F.col("doc_id").alias("id"), F.col("text_key").alias("key"), F.col("spans").alias("s"), F.col("items").alias("i"), F.col("longest").alias("l")
        )
        found = found.join(more, found.doc_id.eqNullSafe(more.id) & (found.text_key == more.key), "left").select(
            "doc_id", "text_key", "n_words",
            F.concat("spans", F.coalesce("s", F.expr(f"cast(array() as {SPANS})"))).alias("spans"),
            F.concat("items", F.coalesce("i", F.expr("cast(array() as array<string>)"))).alias("items"),
            F.greatest("longest", "l").alias("longest"),
        )
    places = F.flatten(F.transform("spans", lambda s: F.sequence(s["low"], s["high"] - 1)))
    return found.select(
        "doc_id", "text_key", "n_words",
        F.size(F.array_distinct(places)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.array_compact("items"))).alias("items"),
        "longest",
    )


def is_contaminated(share: float = 0.05):
    """True where benchmark passages make up at least ``share`` of a document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * round(1 / share) >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = 13, share: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that benchmark passages don't contaminate, with all columns."""
    bad = benchmark_overlap(docs, benchmark, window_words).where(is_contaminated(share))
    bad = bad.select(F.col("doc_id").alias("__bad_id"), F.col("text_key").alias("__bad_key")).distinct()
    same = docs["doc_id"].cast("long").eqNullSafe(F.col("__bad_id")) & (F.xxhash64(docs["text"]) == F.col("__bad_key"))
    return docs.join(bad, same, "left_anti")


def benchmark_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each of ``documents`` that stand in 13-word passages of ``benchmark``."""
    found = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), 13)
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "longest",
    )
