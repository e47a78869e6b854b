"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of character sequences (Kneser and Ney, ICASSP 1995;
Chen and Goodman, 1998).  All models share one sorted array of sequence hashes
for each length, with a column of log-probabilities for each language, so one
binary search serves them all.  A text gets the language with the lowest
cross-entropy per character.  It is rejected if even that is far above what
texts of its length showed in calibration.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphvec.functions.random import uniform
from graphvec.sources.tables import read_table

ORDER = 4
SPACE = 32
CHUNK_CHARS = 1_000_000
UNKNOWN = "und"
#: Odd multipliers of the hash of a sequence, from its last character backwards.
_WEIGHTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
#: Characters beyond which a longer text does not narrow the calibrated limit further.
STEADY_CHARS = 1000
#: Length of the passages that may each be in another language of an accepted text.
PASSAGE_CHARS = 64
#: Least spread of the excess of texts in one language: a character's cost varies by about this much.
LEAST_SPREAD = 2.0


def letter_table() -> np.ndarray:
    """For every code point: its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, SPACE, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def letters(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts as one array of letters and single spaces.

    Also returns the number of the text that each place belongs to, and whether
    the place is text.  The others are the ``ORDER - 1`` spaces before each text.
    """
    pad = " " * (ORDER - 1)
    raw = (pad + pad.join(texts)).encode("utf-32-le", "surrogatepass")
    codes = table[np.frombuffer(raw, np.uint32)]
    begin = np.cumsum([0] + [len(t) + len(pad) for t in texts[:-1]])
    is_text = np.ones(len(codes), bool)
    for k in range(len(pad)):
        is_text[begin + k] = False
    owner = np.zeros(len(codes), np.int64)
    owner[begin[1:]] = 1
    owner = np.cumsum(owner)
    keep = ~is_text | (codes != SPACE)
    keep[1:] |= codes[:-1] != SPACE
    return codes[keep], owner[keep], is_text[keep]


def _hash(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` characters that end at each place, from place ``ORDER - 1`` on."""
    n, codes = len(codes), codes.astype(np.uint64)
    return sum(codes[ORDER - 1 - k : n - k] * _WEIGHTS[k] for k in range(length))


class LanguageModels:
    """Kneser-Ney models of several languages over shared hash arrays."""

    def __init__(self, languages: list[str], counts: list[Counter]):
        self.languages = languages
        grams = np.unique(np.array([g for c in counts for g in c], f"U{ORDER}"))
        chars = {ORDER: grams.view(np.uint32).reshape(-1, ORDER)}
        for n in range(ORDER - 1, 0, -1):
            longer = chars[n + 1]
            chars[n] = np.unique(np.concatenate((longer[:, 1:], longer[:, :-1])), axis=0)
        self.keys, sort = {}, {}
        for n, c in chars.items():
            h = (c[:, ::-1].astype(np.uint64) * _WEIGHTS[:n]).sum(axis=1, dtype=np.uint64)
            sort[n] = np.argsort(h)
            self.keys[n], chars[n] = h[sort[n]], c[sort[n]]

        def places(c: np.ndarray) -> np.ndarray:
            n = c.shape[1]
            return np.searchsorted(self.keys[n], (c[:, ::-1].astype(np.uint64) * _WEIGHTS[:n]).sum(axis=1, dtype=np.uint64))

        ends = {n: places(chars[n][:, 1:]) for n in range(2, ORDER + 1)}
        heads = {n: places(chars[n][:, :-1]) for n in range(2, ORDER + 1)}
        self.log_p = {n: np.zeros((len(k), len(languages)), np.float32) for n, k in self.keys.items()}
        self.log_back = {n: np.zeros((len(self.keys[n]), len(languages)), np.float32) for n in range(1, ORDER)}
        self.log_new = np.zeros(len(languages), np.float32)
        top = grams[sort[ORDER]]
        for k, own in enumerate(counts):
            seen = {ORDER: np.array([own.get(str(g), 0) for g in top], np.float64)}
            for n in range(ORDER - 1, 0, -1):
                seen[n] = np.bincount(ends[n + 1][seen[n + 1] > 0], minlength=len(self.keys[n])).astype(np.float64)
            p = None
            for n in range(1, ORDER + 1):
                c = seen[n]
                once, twice = (c == 1).sum(), (c == 2).sum()
                discount = once / (once + 2 * twice) if once and twice else 0.5
                if n == 1:
                    total, new = max(c.sum(), 1), discount * max((c > 0).sum(), 1) / max(c.sum(), 1)
                    floor = new / (len(c) + 1)
                    p, self.log_new[k] = np.maximum(c - discount, 0) / total + floor, np.log(floor)
                else:
                    size = len(self.keys[n - 1])
                    total = np.bincount(heads[n], c, size)
                    kinds = np.bincount(heads[n][c > 0], minlength=size)
                    back = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
                    p = np.maximum(c - discount, 0) / np.maximum(total, 1)[heads[n]] + back[heads[n]] * p[ends[n]]
                    self.log_back[n - 1][:, k] = np.log(back)
                self.log_p[n][:, k] = np.log(p)

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """For each place from ``ORDER - 1`` on and each language, the character's log-probability."""
        hashes = {n: _hash(codes, n) for n in range(1, ORDER + 1)}
        before = {n: _hash(np.concatenate(([0], codes[:-1])), n) for n in range(1, ORDER)}
        out = np.zeros((len(codes) - ORDER + 1, len(self.languages)), np.float32)
        left = np.arange(len(out))
        for n in range(ORDER, 0, -1):
            at, found = self._find(n, hashes[n][left])
            out[left[found]] += self.log_p[n][at[found]]
            left = left[~found]
            if n > 1 and len(left):
                at, found = self._find(n - 1, before[n - 1][left])
                out[left[found]] += self.log_back[n - 1][at[found]]
        out[left] += self.log_new
        return out

    def _find(self, n: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = self.keys[n]
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return at, keys[at] == wanted

    def cross_entropies(self, texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mean cost of a character in each language and in the best language of each passage.

        Also returns the number of characters; 0 without letters.  A text that
        mixes languages is dear in each of them, but its passages are not.
        """
        codes, owner, is_text = letters(texts, table)
        is_text, owner = is_text[ORDER - 1 :], owner[ORDER - 1 :]
        cost = self.log_probabilities(codes)
        length = np.bincount(owner[is_text], minlength=len(texts))
        has_letter = np.bincount(owner[is_text & (codes[ORDER - 1 :] != SPACE)], minlength=len(texts)) > 0
        place = np.arange(len(owner))
        begins = (place % PASSAGE_CHARS == 0) | np.r_[True, owner[1:] != owner[:-1]]
        first = np.flatnonzero(begins)
        passages = np.add.reduceat(np.where(is_text[:, None], cost, 0), first, axis=0, dtype=np.float64)
        total = np.stack([np.bincount(owner[first], c, len(texts)) for c in passages.T], axis=1)
        mixed = np.bincount(owner[first], passages.max(axis=1), len(texts))
        n = np.maximum(length, 1)
        return -total / n[:, None], -mixed / n, np.where(has_letter, length, 0)


def _chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    low = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= CHUNK_CHARS:
            yield low, i + 1
            low, size = i + 1, 0
    if low < len(texts):
        yield low, len(texts)


def _excess(cost: np.ndarray, length: np.ndarray, usual: float | np.ndarray) -> np.ndarray:
    """How far a cost lies above the usual one, in units that suit the text's length."""
    return (cost - usual) / np.sqrt(1 / np.maximum(length, 1) + 1 / STEADY_CHARS)


def _middle(cost: np.ndarray, length: np.ndarray) -> float:
    """The cost that half of all characters do not exceed."""
    order = np.argsort(cost)
    share = np.cumsum(length[order])
    return float(cost[order][np.searchsorted(share, share[-1] / 2)])


def calibrate(cost: np.ndarray, length: np.ndarray, own: np.ndarray, n_languages: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Usual cost and largest accepted excess of each language, from texts of the languages ``own``.

    Both come from medians, so a minority of texts with a wrong label, in
    another language or of garbage, does not move them.
    """
    usual = np.full(n_languages, _middle(cost, length))
    limit = np.full(n_languages, slack * LEAST_SPREAD)
    for k in np.unique(own):
        c, n = cost[own == k], length[own == k]
        usual[k] = max(usual[k], _middle(c, n))
        away = np.abs(_excess(c, n, _middle(c, n)))
        limit[k] = slack * max(LEAST_SPREAD, 1.4826 * float(np.quantile(away, 0.5, method="lower")))
    return usual, limit


class LanguageIdentifier:
    """Models with the usual cost and the limit of each language; ``predict`` works on lists of texts."""

    def __init__(self, models: LanguageModels | None, usual: np.ndarray | None = None, limit: np.ndarray | None = None):
        self.models, self.usual, self.limit = models, usual, limit

    def predict(self, texts: list[str | None], table: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score from 0 to 1, and whether the text is accepted."""
        texts = [t or "" for t in texts]
        names, scores, accepted = [], [np.empty(0)], [np.empty(0, bool)]
        for low, high in _chunks(texts):
            if self.models is None:
                names += [UNKNOWN] * (high - low)
                scores.append(np.zeros(high - low))
                accepted.append(np.zeros(high - low, bool))
                continue
            cost, mixed, length = self.models.cross_entropies(texts[low:high], table)
            best = cost.argmin(axis=1)
            least = cost[np.arange(len(cost)), best]
            odds = np.exp((least[:, None] - cost) * np.minimum(length, 50)[:, None]).sum(axis=1)
            excess, limit = _excess(mixed, length, self.usual[best]), self.limit[best]
            fits = np.clip(limit / np.maximum(excess, 1e-9), 0, 1)
            names += [self.models.languages[b] if n else UNKNOWN for b, n in zip(best, length)]
            scores.append(np.where(length > 0, fits / odds, 0.0))
            accepted.append((length > 0) & (excess <= limit))
        return names, np.concatenate(scores), np.concatenate(accepted)


def fit_languages(labelled: DataFrame, docs_per_language: int = 500, slack: float = 10.0, seed: int = 7) -> LanguageIdentifier:
    """Fit on about ``docs_per_language`` whole texts of each ``lang`` in ``(doc_id, text, lang)``.

    A hash of the row picks them, and a fifth of them calibrate the limits: an
    excess of ``slack`` times its usual spread is still accepted.  Each line
    counts once, and lines that stand under several languages, such as licence
    notices, teach nothing.  Nor do rows with a null language or no letter.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageIdentifier(None)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n))])
    sample = rows.where(uniform(seed, "language", "doc_id", "text") < share[F.col("lang")]).withColumn(
        "check", uniform(seed, "calibrate", "doc_id", "text") < 0.2
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = letter_table()
        for b in batches:
            found: dict[str, Counter] = {}
            for text, lang in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                codes, _, _ = letters([text], table)
                t = codes.tobytes().decode("utf-32-le", "surrogatepass")
                found.setdefault(lang, Counter()).update(t[i : i + ORDER] for i in range(len(t) - ORDER + 1))
            flat = [(lang, g, n) for lang, c in found.items() for g, n in c.items()]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*flat)] if flat else [pa.array([], t) for t in (pa.string(), pa.string(), pa.int64())], names=["lang", "gram", "n"])

    def learn(part: DataFrame) -> dict[str, Counter]:
        lines = part.select("lang", F.explode(F.split("text", "\n")).alias("text")).groupBy("text")
        own = lines.agg(F.min("lang").alias("lang"), F.max("lang").alias("other")).where("lang = other")
        grams = own.select("text", "lang").mapInArrow(count, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        counts = {lang: Counter() for lang in sorted(sizes)}
        for r in grams.toLocalIterator():
            counts[r["lang"]][r["gram"]] = r["n"]
        return counts

    counts = learn(sample.where("not check"))
    if not all(counts.values()):
        counts = learn(sample)
    counts = {lang: c for lang, c in counts.items() if c}
    models = LanguageModels(list(counts), list(counts.values()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = letter_table()
        for b in batches:
            texts = b.column(0).to_pylist()
            for low, high in _chunks(texts):
                _, mixed, length = models.cross_entropies(texts[low:high], table)
                yield pa.RecordBatch.from_arrays([pa.array(mixed), pa.array(length), b.column(1).slice(low, high - low)], names=["cost", "length", "lang"])

    known = sample.where(F.col("lang").isin(models.languages)).select("text", "lang", "check")
    seen = known.where("check").select("text", "lang").mapInArrow(measure, "cost double, length long, lang string").where("length > 0").collect()
    if not seen:
        seen = known.select("text", "lang").mapInArrow(measure, "cost double, length long, lang string").where("length > 0").collect()
    if not seen:
        return LanguageIdentifier(None)
    cost, length = np.array([r["cost"] for r in seen]), np.array([r["length"] for r in seen])
    own = np.array([models.languages.index(r["lang"]) for r in seen])
    return LanguageIdentifier(models, *calibrate(cost, length, own, len(models.languages), slack))


def predict_languages(docs: DataFrame, identifier: LanguageIdentifier, names: tuple[str, str, str] = ("lang_pred", "score", "accepted")) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``, from ``text`` alone.

    A null text or one without letters gets ``und``, score 0, and is not
    accepted.  Columns of ``docs`` with these names are replaced; ``names`` gives
    the new ones other names.
    """
    columns = [c for c in docs.columns if c not in names]
    # As bytes that hold the classes too, so that workers need not have this package.
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(identifier))
    at = columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, identifier = letter_table(), cloudpickle.loads(shared.value)
        for b in batches:
            found, scores, accepted = identifier.predict(b.column(at).to_pylist(), table)
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                names=[*columns, *names],
            )

    rows = docs.select(*[F.col(f"`{c}`") for c in columns])
    types = (T.StringType(), T.DoubleType(), T.BooleanType())
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, *map(T.StructField, names, types)]))


def drop_unknown_languages(docs: DataFrame, docs_per_language: int = 500) -> DataFrame:
    """The rows of ``docs`` whose text is in a language that their ``lang`` column teaches.

    If it teaches none, no language is known to be foreign, and all rows stay.
    """
    identifier = fit_languages(docs, docs_per_language)
    if identifier.models is None:
        return docs
    own = "_" * max(map(len, docs.columns))  # longer than any name, so no column of docs is replaced
    found = predict_languages(docs, identifier, (f"{own}lang", f"{own}score", f"{own}accepted"))
    return found.where(f"{own}accepted").select(*[F.col(f"`{c}`") for c in docs.columns])


def held_out():
    """True for the fifth of all documents, by id, that the models never see."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each of ``documents``; a fifth of them is held out from learning."""
    docs = read_table(spark, folder, "documents")
    found = predict_languages(docs.select("doc_id", "text"), fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
