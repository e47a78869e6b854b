"""Secret scan: find key-like strings and drop false positives with a forest.

Every long run of key characters is a candidate.  An equals sign ends it, so the
name in ``name=value`` is no part of the value, but closing ``=`` padding is.  A
random forest trained on labelled findings then judges it by its length, how
often the kind of character changes, how much of it the dictionary covers, and
by the path and the words around it.  The dictionary holds the most frequent
words of the texts themselves.
"""

from __future__ import annotations

import re
import warnings
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphvec.llm.terms import LETTERS, document_counts, term_table
from graphvec.session import Scratch

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
ASSIGNS = re.compile(r"[\"']?\s*[=:]")
CONTEXT_CHARS = 40
CONTEXT_BUCKETS = 16
WORD = re.compile(r"[^\W\d_]{2,}")
#: Lengths of the words that the dictionary keeps.
WORD_CHARS = range(4, 17)
SCHEMA = "doc_id long, at int, secret string, features array<double>"
#: Place in the features that tells whether the candidate is a name with a value after it.
IS_NAME = 5
#: Characters of a cell in which findings and candidates are compared.
CELL_CHARS = 4096


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def _bucket(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % CONTEXT_BUCKETS


def dictionary_share(candidate: str, words: frozenset[str]) -> float:
    """How much of the candidate is made of ``words``, the longest one at each place."""
    low, at, covered = candidate.lower(), 0, 0
    while at < len(low):
        n = next((n for n in reversed(WORD_CHARS) if low[at : at + n] in words), 0)
        n = min(n, len(low) - at)
        covered, at = covered + n, at + (n or 1)
    return covered / len(low)


def frequent_words(docs: DataFrame, size: int) -> frozenset[str]:
    """The ``size`` words that occur in the most texts."""
    texts = docs.where("text is not null").select(F.lit("").alias("kind"), F.col("text").cast("binary").alias("text"))
    words = document_counts(texts, term_table(LETTERS)).select(F.col("term").cast("string").alias("word"), "n")
    kept = words.where(F.length("word").between(WORD_CHARS[0], WORD_CHARS[-1]))
    return frozenset(r["word"] for r in kept.orderBy(F.desc("n"), "word").limit(size).collect())


@dataclass
class FindingFilter:
    """A forest that tells secrets from other strings, and the dictionary that it learned with.

    Without a forest, as when no secret was taught, nothing is a secret.
    """

    forest: RandomForestClassificationModel | None = None
    words: frozenset[str] = frozenset()


def candidate_features(candidate: str, before: str, after: str, path: str | None, words: frozenset[str]) -> list[float]:
    """Length, changes of character kind, shares of digits and of dictionary words, then context."""
    n = len(candidate)
    kinds = [_kind(c) for c in candidate]
    own = [float(n), sum(a != b for a, b in zip(kinds, kinds[1:])) / n, kinds.count(0) / n, dictionary_share(candidate, words)]
    around = [0.0] * (2 * CONTEXT_BUCKETS)
    for word in WORD.findall(before.lower())[-2:]:
        around[_bucket(word)] = 1.0
    for word in WORD.findall(after.lower())[:1]:
        around[CONTEXT_BUCKETS + _bucket(word)] = 1.0
    assignment = [float(bool(ASSIGNED.search(before))), float(bool(ASSIGNS.match(after)))]
    return own + assignment + [float(_bucket(path or ""))] + around


def secret_candidates(docs: DataFrame, words: frozenset[str] = frozenset(), path_col: str = "source") -> DataFrame:
    """``(doc_id, at, secret, features)`` for every candidate in ``text``; ``at`` counts characters from 0."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc, text, path in zip(b.column(0).to_pylist(), b.column(1), b.column(2).to_pylist()):
                text = text.as_py() or ""
                for m in CANDIDATE.finditer(text):
                    before, after = text[max(0, m.start() - CONTEXT_CHARS) : m.start()], text[m.end() : m.end() + CONTEXT_CHARS]
                    rows.append((doc, m.start(), m[0], candidate_features(m[0], before, after, path, shared.value)))
            columns = list(zip(*rows)) or [[]] * 4
            types = [pa.int64(), pa.int32(), pa.string(), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "at", "secret", "features"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.col(path_col).cast("string")).mapInArrow(run, SCHEMA)


def _cells(at, end):
    return F.explode(F.sequence(F.floor(at / CELL_CHARS), F.floor((end - 1) / CELL_CHARS)))


def label_candidates(candidates: DataFrame, findings: DataFrame) -> DataFrame:
    """``candidates`` that a finding ``(doc_id, low, high, label)`` overlaps, with ``low`` and the highest ``label``.

    A finding may start before the secret, such as at its name or a quotation
    mark.  A name whose value is in the same finding gets no label from it.
    """
    end = F.col("at") + F.length("secret")
    own = candidates.withColumn("end", end).withColumn("cell", _cells(F.col("at"), F.col("end")))
    told = findings.withColumn("cell", _cells(F.col("low"), F.col("high")))
    is_name = (F.col("features")[IS_NAME] == 1) & (F.col("high") > F.col("end") + 1)
    pairs = own.join(told, ["doc_id", "cell"]).where((F.col("at") < F.col("high")) & (F.col("low") < F.col("end")) & ~is_name)
    return pairs.groupBy("doc_id", "at", "features").agg(F.collect_set("low").alias("low"), F.max("label").alias("label"))


def fit_finding_filter(docs: DataFrame, findings: DataFrame, max_findings: int = 20_000, trees: int = 20, seed: int = 5,
                       dictionary_words: int = 20_000) -> FindingFilter:
    """Train on the labelled ``findings``: ``(doc_id, at, is_secret)``, of which about ``max_findings`` are used.

    ``n_chars``, if there, is the length of a finding; else it is the character
    at ``at``.  A warning tells how many findings overlap no candidate.  If no
    finding is left to learn from, the filter lets nothing pass.
    """
    scratch = Scratch(docs.sparkSession, "secrets")
    n_chars = F.greatest(F.coalesce("n_chars", F.lit(1)), F.lit(1)) if "n_chars" in findings.columns else F.lit(1)
    known = findings.where("is_secret is not null").select(
        "doc_id", F.col("at").alias("low"), (F.col("at") + n_chars).alias("high"), F.col("is_secret").cast("double").alias("label")
    )
    known = scratch.write(known.distinct(), "findings")
    n = known.count()
    if not n:
        return FindingFilter()
    words = frequent_words(docs, dictionary_words)
    share = F.pmod(F.xxhash64("doc_id", "low"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, max_findings / n))
    used = known.where(share)
    rows = scratch.write(label_candidates(secret_candidates(docs, words), used), "training")
    met = rows.select("doc_id", F.explode("low").alias("low")).distinct().count()
    lost = used.select("doc_id", "low").distinct().count() - met
    if lost:
        warnings.warn(f"{lost} of {lost + met} labelled findings overlap no candidate and teach nothing", stacklevel=2)
    if not rows.where("label = 1").limit(1).count():
        return FindingFilter(None, words)
    rows = rows.select(array_to_vector("features").alias("features"), "label")
    path = scratch.path("forest")
    RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed).fit(rows).write().save(path)
    # The stored forest comes without its training summary, which holds the session and can't be sent to workers.
    return FindingFilter(RandomForestClassificationModel.load(path), words)


def scan_secrets(docs: DataFrame, finding_filter: FindingFilter, threshold: float = 0.5) -> DataFrame:
    """``(doc_id, at, n_chars, secret_sha256, probability)`` of each finding that the filter holds for a secret.

    The secret itself is not returned.  Null and empty texts have no findings.
    """
    found = secret_candidates(docs, finding_filter.words)
    if finding_filter.forest is None:
        judged = found.limit(0).withColumn("probability", F.lit(0.0))
    else:
        judged = finding_filter.forest.transform(found.withColumn("features", array_to_vector("features")))
        # Class 1 is that of the secrets.
        judged = judged.withColumn("probability", vector_to_array("probability")[1])
    return judged.where(F.col("probability") >= threshold).select(
        "doc_id", "at", F.length("secret").alias("n_chars"), F.sha2("secret", 256).alias("secret_sha256"), "probability"
    )
