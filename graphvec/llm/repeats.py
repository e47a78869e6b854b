"""Removing long passages that an earlier document already has, by recompression.

After Jez, "Recompression: a simple and powerful technique for word equations"
(JACM 2016).  Texts are rewritten in rounds that replace token runs and token
pairs by new symbols.  A symbol's name is a hash of what it stands for, so
every task gives equal content the same name without asking the others.  The
choice which pairs merge depends on the pair alone.  Two occurrences of one
passage therefore get the same symbols, except for a few words at either end.

* Each window of ``window_words`` words is filed under one symbol of its
  interior, a function of the window's words alone.
* A symbol that occurs in one text only rules out all windows filed under it.
* Windows under shared symbols are compared whole, by symbol and window hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphvec.operators.skew import join_groups
from graphvec.session import Scratch
from graphvec.sources.tables import read_table

VOCABULARY_CACHE = 400_000
_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


class WordHashes(dict):
    """64-bit hash of each word, remembered for up to ``VOCABULARY_CACHE`` words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= VOCABULARY_CACHE:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def split_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, as UTF-8 bytes; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _K1
    return x ^ (x >> np.uint64(29))


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Name of the concatenation of ``a`` and ``b``; the order counts."""
    return _mix(_mix(a) * _K2 + b)


def rounds_for(window_words: int) -> int:
    """Rounds after which every window still holds a symbol that its own words fix."""
    return max(0, ((window_words + 1) // 4).bit_length() - 1)


def recompress(tokens: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names, first words and lengths of the symbols that ``rounds`` rounds leave.

    Tokens of a run are renamed one by one, so that it does not matter where a
    window cuts the run.  After round ``r`` a symbol stands for at most
    ``2 ** r`` words.
    """
    names = tokens.copy()
    same = tokens[1:] == tokens[:-1]
    in_run = np.zeros(len(tokens), bool)
    in_run[1:] |= same
    in_run[:-1] |= same
    names[in_run] = _mix(names[in_run] + _K2)
    starts, sizes = np.arange(len(tokens)), np.ones(len(tokens), np.int64)
    for r in range(1, rounds + 1):
        right = (_mix(names + np.uint64(r)) >> np.uint64(63)).astype(bool)
        first = np.flatnonzero(~right[:-1] & right[1:] & (sizes[:-1] + sizes[1:] <= 2**r))
        names[first] = _joined(names[first], names[first + 1])
        sizes[first] += sizes[first + 1]
        left = np.ones(len(names), bool)
        left[first + 1] = False
        names, starts, sizes = names[left], starts[left], sizes[left]
    return names, starts, sizes


def _window_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[: len(x) - (width - size)], x[width - size :]) if width > size else x


def window_symbols(tokens: np.ndarray, window_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(name, first window, last window)``: the symbol under which windows are filed.

    Long symbols come first, as they are rarer; the hash settles the rest.
    """
    n, rounds = len(tokens) - window_words + 1, rounds_for(window_words)
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    edge = 2**rounds
    names, starts, sizes = recompress(tokens, rounds)
    rank = np.full(len(tokens), _LAST)
    rank[starts] = (names >> np.uint64(8)) | ((edge - sizes).astype(np.uint64) << np.uint64(56))
    inner = rank[edge : len(tokens) - 2 * edge + 1] if rounds else rank
    best = _window_min(inner, window_words - 3 * edge + 1 if rounds else window_words)[:n]
    change = np.flatnonzero(best[1:] != best[:-1]) + 1
    low = np.concatenate(([0], change))
    return best[low], low, np.concatenate((change, [n])) - 1


def window_hashes(tokens: np.ndarray, window_words: int) -> np.ndarray:
    """A 64-bit hash of every ``window_words`` consecutive tokens."""
    n, out, at, size, power = len(tokens) - window_words + 1, None, 0, 1, tokens
    while size <= window_words:
        if window_words & size:
            part = power[at : at + n]
            out = _mix(part) if out is None else _joined(out, part)
            at += size
        if 2 * size <= window_words:
            power = _joined(power[:-size], power[size:])
        size *= 2
    return out


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.astype(np.uint64, copy=False).view(np.int64))


def _symbol_rows(window_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for b in batches:
            names, keys, lows, highs = [], [], [], []
            for text, key in zip(b.column(0), b.column(1).to_numpy()):
                name, low, high = window_symbols(hashes.of(split_words(text.as_py())), window_words)
                names.append(name)
                keys.append(np.full(len(name), key))
                lows.append(low)
                highs.append(high)
            if names:
                cols = [_signed(np.concatenate(names)), pa.array(np.concatenate(keys))]
                cols += [pa.array(np.concatenate(x).astype(np.int32)) for x in (lows, highs)]
                yield pa.RecordBatch.from_arrays(cols, names=["name", "text_key", "low", "high"])

    return run


def _window_rows(window_words: int):
    """Windows filed under shared symbols, from the first row of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for b in batches:
            for i, first in enumerate(b.column(0).to_pylist()):
                h = window_hashes(hashes.of(split_words(b.column(1)[i].as_py())), window_words)
                spans = b.column(3)[i].values
                low, high = (spans.field(k).to_numpy() for k in (1, 2))
                count = high - low + 1
                at = np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
                n, key = len(at), b.column(2)[i].as_py()
                cols = [pa.array(np.repeat(spans.field(0).to_numpy(), count)), _signed(h[at])]
                cols += [pa.array(np.full(n, first)), pa.array(np.full(n, key)), pa.array(at.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(cols, names=["name", "hash", "id", "text_key", "at"])

    return run


def _kept_rows(window_words: int, with_text: bool):
    """Counts and kept words of each row, from the places of its repeated windows.

    A row without ``first`` has the text of an earlier document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for i, (doc, first) in enumerate(zip(b.column(0).to_pylist(), b.column(3).to_pylist())):
                words = split_words(b.column(1)[i].as_py())
                n, places = len(words), b.column(4)[i]
                if doc is not None and first is None:
                    kept = [] if n >= window_words else words
                elif doc is not None and places.is_valid:
                    at = places.values.to_numpy()
                    edge = np.zeros(n + 1, np.int64)
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + window_words, -1)
                    kept = [words[j] for j in np.flatnonzero(np.cumsum(edge[:n]) == 0)]
                else:
                    kept = words
                line = b" ".join(kept)
                out.append((n, n - len(kept), line.decode("utf-8", "replace") if with_text else hashlib.sha256(line).hexdigest()))
            n_words, n_removed, value = zip(*out) if out else ((), (), ())
            cols = [b.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(value, pa.string())]
            yield pa.RecordBatch.from_arrays(cols, names=["doc_id", "n_words", "n_removed", "kept"])

    return run


def remove_repeats(docs: DataFrame, window_words: int = 50, digest: bool = False) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for each row of ``docs``.

    A word goes if it lies in a window of ``window_words`` words whose words
    also stand, in that order, in a document with a smaller ``doc_id``.
    ``kept`` joins the other words by one space; with ``digest`` it is their
    SHA-256 in lower-case hex.  A null text has no words.  A row with a null
    ``doc_id`` is kept whole and removes nothing.  Repeated rows stay as they
    are, as neither has the smaller id.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "repeats")
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text", F.xxhash64("text").alias("text_key"))
    firsts = scratch.write(rows.groupBy("text_key").agg(F.min("id").alias("first")), "texts")
    symbols = scratch.write(
        rows.where("id is not null").select("text", "text_key").mapInArrow(_symbol_rows(window_words), "name long, text_key long, low int, high int"),
        "symbols",
    )
    names = symbols.groupBy("name").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b"), F.count(F.lit(1)).alias("n"))
    shared = names.where("a != b").select("name", "n")
    places = (
        join_groups(symbols, shared, ["name"], symbols.count())
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("name", "low", "high")).alias("spans"))
        .join(firsts, "text_key")
    )
    # The id is part of the key: a text's copies are left out before they can meet in one task.
    own = places.select("text_key", F.col("first").alias("id"), "spans")
    windows = scratch.write(
        rows.join(own, ["text_key", "id"]).select("id", "text", "text_key", "spans").mapInArrow(
            _window_rows(window_words), "name long, hash long, id long, text_key long, at int"
        ),
        "windows",
    )
    found = windows.groupBy("name", "hash").agg(F.min("id").alias("earliest"), F.max("id").alias("latest"), F.count(F.lit(1)).alias("n"))
    repeated = (
        join_groups(windows, found.where("earliest != latest").drop("latest"), ["name", "hash"], windows.count())
        .where("id > earliest")
        .groupBy("text_key")
        .agg(F.collect_list("at").alias("places"))
    )
    info = firsts.join(repeated, "text_key", "left").select("text_key", F.col("first").alias("id"), "first", "places")
    return rows.join(info, ["text_key", "id"], "left").select("id", "text", "text_key", "first", "places").mapInArrow(
        _kept_rows(window_words, not digest), "doc_id long, n_words long, n_removed long, kept string"
    )


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words of ``documents`` left after removing 50-word passages of earlier documents."""
    return remove_repeats(read_table(spark, folder, "documents"), 50, digest=True).withColumnRenamed("kept", "kept_sha256")
