"""Token counts of whole texts, without merging the words that are one token.

Most words of a text are single tokens.  Before any text is read, every string
of the vocabulary is encoded alone, which shows the strings that come out as
one token.  A text is then cut at its white space, where no token can reach
across.  A piece that is such a string counts one at once.  Any other piece is
cut into the tokenizer's own pre-tokens, and only those that are no such string
either go through the merges.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from graphvec.llm.tokens import PIECE, splits_before_spaces
from graphvec.sources.tables import read_table

#: Characters of a text that are cut into pieces at once, and of the merged pieces that a task remembers.
CUT_CHARS = 1_000_000
KNOWN_CHARS = 8_000_000
#: White space after a word.  Python counts the separators 1C to 1F as white space, tokenizers don't.
GAP = re.compile(r"(?<=\S)[^\S\x1c-\x1f]")


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary's strings that encode alone as exactly their own token."""
    ids = list(range(tokenizer.get_vocab_size()))
    strings = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    alone = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return [s for i, s, e in zip(ids, strings, alone) if e.ids == [i]]


class PieceCounts(dict):
    """Tokens of each piece of text; a piece that is not known yet is merged and remembered."""

    def __init__(self, tokenizer: Tokenizer, whole: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.tokenizer, self.whole, self.chars = tokenizer, frozenset(whole), 0
        self.added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, piece: str) -> int:
        if any(t in piece for t in self.added):
            n = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        else:
            n = 0
            for symbols, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(piece):
                n += 1 if piece[start:end] in self.whole else len(self.tokenizer.model.tokenize(symbols))
        self.chars += len(piece)
        if self.chars > KNOWN_CHARS:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
            self.chars = len(piece)
        self[piece] = n
        return n

    def of(self, text: str) -> int:
        n = start = 0
        while start < len(text):
            gap = GAP.search(text, start + CUT_CHARS)
            end = gap.start() if gap else len(text)
            n += sum(map(self.__getitem__, PIECE.findall(text, start, end)))
            start = end
        return n


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` of each row: its text's UTF-8 bytes and tokens.

    ``tokenizer_file`` is a vocabulary of the tokenizers library whose words
    can be cut at white space, as the usual byte-level ones can; another kind
    is a ``ValueError``.  No begin or end tokens are added.  The string of a
    special token within a text is that token.  A null text is an empty one
    and has no tokens.  Rows that repeat, or have no id, each keep their own row.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    if not splits_before_spaces(tokenizer.to_str()):
        raise ValueError(f"tokens of {tokenizer_file} can reach across white space")
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, whole_tokens(tokenizer)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counts = PieceCounts(*shared.value)
        for b in batches:
            n = [counts.of(text.as_py() or "") for text in b.column(2)]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(n, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = docs.select(F.col("doc_id").cast("long"), n_bytes, "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all ``documents`` under the 50k byte-level vocabulary, for a context of 1,024 tokens.

    The vocabulary file is looked up in the folder that the environment variable
    ``TOKENIZER_DIR`` names.
    """
    return count_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
