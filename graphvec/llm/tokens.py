"""Token ids in seekable archives of independent Zstandard frames.

Each file is one archive in the Zstandard seekable format: data frames, then a
seek table with the compressed size, the full size and a checksum of every
frame.  The first frame lists the documents, and each further frame holds the
ids of one document.  A reader decompresses the first frame and the frames of
the documents it wants, and checks each against the table.

Spark's text writer makes the files, so that they can go to any store Spark
knows, appear only when their task has succeeded, and survive a lost executor.
It writes one archive for each file, and the archive's closing magic number as
its line separator.
"""

from __future__ import annotations

import json
import os
import re
import struct
import sys
import types
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphvec.session import Scratch
from graphvec.sources.tables import read_table

SEEK_TABLE_MAGIC = 0x184D2A5E
CLOSING_MAGIC = struct.pack("<I", 0x8F92EAB1)
HAS_CHECKSUMS = 0x80
ARCHIVE_TOKENS = 4_000_000
BATCH_CHARS = 500_000
#: A word with the white space before it.  Python counts the separators 1C to 1F as white space, tokenizers don't.
PIECE = re.compile(r"\s*[\S\x1c-\x1f]+|\s+")
#: Characters of the words whose ids a Python worker remembers (about 200 MB with the ids).
KNOWN_CHARS = 8_000_000
#: Words given to the tokenizer at once.  Its results take much more room than the ids kept of them.
WORDS_AT_ONCE = 64


def pack_archive(frames: list[bytes]) -> bytes:
    """A seekable archive of ``frames`` without its closing magic number."""
    compress = zstandard.ZstdCompressor(level=3).compress
    packed = [compress(f) for f in frames]
    table = b"".join(struct.pack("<III", len(p), len(f), xxhash.xxh64_intdigest(f) & 0xFFFFFFFF) for p, f in zip(packed, frames))
    footer = struct.pack("<IB", len(frames), HAS_CHECKSUMS)
    return b"".join(packed) + struct.pack("<II", SEEK_TABLE_MAGIC, len(table) + len(footer) + len(CLOSING_MAGIC)) + table + footer


class Archive:
    """Reads single frames of a seekable archive."""

    def __init__(self, content: bytes):
        if content[-4:] != CLOSING_MAGIC:
            raise ValueError("not a seekable archive: the closing magic number is missing")
        self.content = content
        self.count = struct.unpack_from("<I", content, len(content) - 9)[0]
        table = np.frombuffer(content, "<u4", 3 * self.count, len(content) - 9 - 12 * self.count).reshape(-1, 3)
        self.sizes, self.checks = table[:, 1].tolist(), table[:, 2].tolist()
        self.ends = np.cumsum(table[:, 0].astype(np.int64)).tolist()
        self.decompress = zstandard.ZstdDecompressor().decompress

    def frame(self, i: int) -> bytes:
        packed = self.content[self.ends[i - 1] if i else 0 : self.ends[i]]
        data = self.decompress(packed, max_output_size=self.sizes[i])
        if len(data) != self.sizes[i] or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.checks[i]:
            raise ValueError(f"frame {i} is damaged")
        return data


def _pack_documents(part: int, number: int, ids: list[int | None], tokens: list[np.ndarray], width: int) -> bytes:
    head = np.array([part, number, width, len(ids)] + [i or 0 for i in ids] + [i is None for i in ids], "<i8")
    return pack_archive([head.tobytes()] + [t.astype(f"<u{width}").tobytes() for t in tokens])


def splits_before_spaces(tokenizer_json: str) -> bool:
    """Whether no token of this tokenizer can reach from a word into the white space after it.

    True for byte-level vocabularies with the usual word pattern, which puts
    white space only at the start of a token.
    """
    spec = json.loads(tokenizer_json)
    before = spec.get("pre_tokenizer") or {}
    plain = not (spec.get("normalizer") or spec.get("truncation") or spec.get("padding") or spec["model"].get("dropout"))
    by_word = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space", True)
    apart = all(
        not (t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])) for t in spec.get("added_tokens", [])
    )
    return plain and by_word and apart


def text_encoder(tokenizer_json: str, end_id: int) -> Callable[[list[str]], list[np.ndarray]]:
    """A function from texts to their ids, each closed by ``end_id``.

    Where the tokenizer allows it, every word is encoded once and its ids are
    remembered, as most words of a text were seen before.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    end = array("I", [end_id]).tobytes()

    def encode(texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    if not splits_before_spaces(tokenizer_json):
        return lambda texts: [np.frombuffer(ids + end, np.uint32) for ids in encode(texts)]
    known, older, chars = {}, {}, 0

    def by_piece(texts: list[str]) -> list[np.ndarray]:
        nonlocal known, older, chars
        if chars > KNOWN_CHARS // 2:  # words not seen since the last change are forgotten
            known, older, chars = {}, known, 0
        pieces = [PIECE.findall(t) for t in texts]
        missing = set().union(*pieces).difference(known)
        seen = missing & older.keys()
        new = list(missing - seen)
        for i in range(0, len(new), WORDS_AT_ONCE):
            words = new[i : i + WORDS_AT_ONCE]
            known.update(zip(words, encode(words)))
        known.update((word, older[word]) for word in seen)
        chars += sum(map(len, missing))
        return [np.frombuffer(b"".join(map(known.__getitem__, own)) + end, np.uint32) for own in pieces]

    return by_piece


def worker_encoder(tokenizer_json: str, end_id: int) -> tuple[Callable[[list[str]], list[np.ndarray]], int]:
    """The text encoder of this Python worker, and the bytes that an id needs.

    A worker runs many tasks, so it loads the vocabulary once and remembers the
    words of earlier tasks.  Spark ships this module's functions anew with each
    task.  What is to outlast a task is therefore held in a module of its own.
    It holds one encoder, the last one asked for.
    """
    from tokenizers import Tokenizer

    state = sys.modules.setdefault("graphvec_worker_encoder", types.ModuleType("graphvec_worker_encoder"))
    if getattr(state, "key", None) != (tokenizer_json, end_id):
        width = 2 if max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id) <= 0xFFFF else 4
        state.encoder = text_encoder(tokenizer_json, end_id), width
        state.key = tokenizer_json, end_id
    return state.encoder


def _encoder(tokenizer_json: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, width = worker_encoder(tokenizer_json, end_id)
        part, number, ids, tokens, held = TaskContext.get().partitionId(), 0, [], [], 0

        def archive() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([_pack_documents(part, number, ids, tokens, width)], pa.binary())], names=["archive"])

        def texts() -> Iterator[tuple[list, list]]:
            docs, own, chars = [], [], 0
            for b in batches:
                for doc, text in zip(b.column(0), b.column(1)):
                    docs.append(doc.as_py())
                    own.append(text.as_py() or "")
                    chars += len(own[-1])
                    if chars >= BATCH_CHARS:
                        yield docs, own
                        docs, own, chars = [], [], 0
            if docs:
                yield docs, own

        for docs, own in texts():
            for doc, encoded in zip(docs, encode(own)):
                ids.append(doc)
                tokens.append(encoded)
                held += len(encoded)
                if held >= ARCHIVE_TOKENS:
                    yield archive()
                    number, ids, tokens, held = number + 1, [], [], 0
        if ids:
            yield archive()

    return run


def write_token_archives(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode every text and write the ids to a new folder ``path`` in ascending ``doc_id`` order.

    ``end_id`` closes each document.  A null text is an empty one.  Rows with a
    null id come first, and rows that repeat an id stay next to each other.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    archives = ordered.mapInArrow(_encoder(tokenizer_json, end_id), "archive binary")
    archives.select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1).option(
        "encoding", "ISO-8859-1"
    ).option("lineSep", CLOSING_MAGIC.decode("latin-1")).text(path)


def _documents(content: bytes, wanted: set[int] | None) -> Iterator[tuple]:
    archive = Archive(content)
    head = np.frombuffer(archive.frame(0), "<i8")
    part, number, width, n = head[:4].tolist()
    ids, no_id = head[4 : 4 + n].tolist(), head[4 + n :].tolist()
    for k in range(n):
        doc = None if no_id[k] else ids[k]
        if wanted is None or doc in wanted:
            yield part, number, k, doc, np.frombuffer(archive.frame(k + 1), f"<u{width}").astype("<u4")


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``(doc_id, tokens)`` of the archives in ``path``; only those of ``doc_ids`` where given."""
    wanted = None if doc_ids is None else set(doc_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for content in b.column(0):
                for _, _, _, doc, tokens in _documents(content.as_py(), wanted):
                    yield pa.RecordBatch.from_arrays([pa.array([doc], pa.int64()), pa.array([tokens.astype(np.int32)])], names=["doc_id", "tokens"])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, "doc_id long, tokens array<int>")


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each document, read from the archives in ``path``.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is
    the CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for content in b.column(0):
                rows = [(p, n, k, doc, len(t), zlib.crc32(t.tobytes())) for p, n, k, doc, t in _documents(content.as_py(), None)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["part", "number", "k", "doc_id", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").load(path).select("content")
    read = Scratch(spark, "tokens").write(
        files.mapInArrow(run, "part long, number long, k long, doc_id long, n_tokens long, ids_crc32 long"), "documents"
    )
    sizes = read.groupBy("part", "number").agg(F.sum("n_tokens").alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))

    def before(size: str, window):
        return F.coalesce(F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    part_start = parts.select("part", before("size", Window.orderBy("part")).alias("part_start"))
    own = Window.partitionBy("part").orderBy("number")
    archives = sizes.select("part", "number", before("size", own).alias("file_start")).join(part_start, "part")
    return (
        read.withColumn("ahead", before("n_tokens", Window.partitionBy("part", "number").orderBy("k")))
        .join(archives, ["part", "number"])
        .select("doc_id", (F.col("part_start") + F.col("file_start") + F.col("ahead")).alias("start"), "n_tokens", "ids_crc32")
    )


def encode_documents(docs: DataFrame, tokenizer_file: str, path: str | None = None) -> DataFrame:
    """Write ``docs`` as token archives and return each document's place in them.

    Without ``path`` the archives go to a new folder under the session's
    checkpoint folder.
    """
    spark = docs.sparkSession
    path = path or Scratch(spark, "tokens").path("archives")
    write_token_archives(docs, path, tokenizer_file)
    return token_positions(spark, path)


def token_archives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all ``documents`` in token archives of the 50k byte-level vocabulary.

    The vocabulary file is looked up in the folder that the environment variable
    ``TOKENIZER_DIR`` names.
    """
    return encode_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
