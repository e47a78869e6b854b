"""Cutting UTF-8 text into lower-case terms, fast and without holding all of them.

Only A to Z are lower-cased, and every byte above 7F belongs to a term, so the
terms of a text are the same whether its characters or its bytes are read.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a text that are cut into terms at once.
CUT_BYTES = 1_000_000
#: Distinct terms that a task holds before it hands on its counts.
HELD_TERMS = 1_000_000
LETTERS = bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
DIGITS = b"0123456789"


def term_table(term_bytes: bytes) -> bytes:
    """A translation table that lower-cases ``term_bytes`` and turns all other bytes into spaces."""
    return bytes(c if c in term_bytes else 0x20 for c in range(256)).translate(bytes(range(256)).lower())


def terms_of(text: bytes, table: bytes) -> Iterator[list[bytes]]:
    """The terms of ``text`` in order, in lists of bounded length."""
    text, start = text.translate(table), 0
    while start < len(text):
        end = text.find(b" ", start + CUT_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def document_counts(texts: DataFrame, table: bytes) -> DataFrame:
    """``(kind, term, n)``: in how many rows of ``(kind, text)`` each term occurs, for each kind by itself.

    ``text`` is binary and not null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = defaultdict(Counter), 0

        def counts() -> Iterator[pa.RecordBatch]:
            for kind, own in held.items():
                columns = [pa.array([kind] * len(own), pa.string()), pa.array(list(own), pa.binary()), pa.array(list(own.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["kind", "term", "n"])

        for b in batches:
            for kind, text in zip(b.column(0).to_pylist(), b.column(1)):
                own = held[kind]
                n -= len(own)
                own.update(set().union(*terms_of(text.as_py(), table)))
                n += len(own)
                if n > HELD_TERMS:
                    yield from counts()
                    held, n = defaultdict(Counter), 0
        yield from counts()

    return texts.mapInArrow(run, "kind string, term binary, n long").groupBy("kind", "term").agg(F.sum("n").alias("n"))
