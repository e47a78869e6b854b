"""Repeated passages, benchmark passages and licence notices, against brute force."""

import random

import numpy as np

from graphvec.llm.decontaminate import benchmark_overlap, drop_contaminated, plain_words
from graphvec.llm.licenses import PHRASES, TEMPLATES, license_notices
from graphvec.llm.repeats import remove_repeats, window_symbols


def kept_words(rows, width):
    seen = {}
    for i, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = (text or "").split()
        for p in range(len(words) - width + 1):
            seen.setdefault(tuple(words[p : p + width]), i)
    out = []
    for i, text in rows:
        words, gone = (text or "").split(), set()
        for p in range(len(words) - width + 1):
            if i is not None and seen[tuple(words[p : p + width])] < i:
                gone |= set(range(p, p + width))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def test_equal_windows_share_their_symbol():
    rng = np.random.default_rng(5)
    for alphabet in (2, 50):
        passage = rng.integers(0, alphabet, 50).astype(np.uint64)
        found = set()
        for ahead in range(12):
            text = np.concatenate((rng.integers(0, alphabet, ahead).astype(np.uint64), passage, rng.integers(0, alphabet, 9).astype(np.uint64)))
            name, low, high = window_symbols(text, 50)
            found.add(int(name[(low <= ahead) & (ahead <= high)][0]))
        assert len(found) == 1


def test_repeated_passages_match_brute_force(docs):
    rng = random.Random(2)
    passage = [f"p{i}" for i in range(70)]
    fresh = lambda n: [f"x{rng.randrange(10**9)}" for _ in range(n)]
    texts = [fresh(30) + passage + fresh(5), fresh(3) + passage[5:60] + fresh(40), passage[:49] + fresh(9), ["same"] * 130, fresh(4) + ["same"] * 75 + fresh(2)]
    rows = [(i * 3 % 11, " ".join(t)) for i, t in enumerate(texts + texts[:2])] + [(90, None), (91, ""), (None, " ".join(texts[0])), (3, " ".join(texts[1]))]
    got = remove_repeats(docs([(i, t, None) for i, t in rows]), 50).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted(map(tuple, got), key=key) == sorted(kept_words(rows, 50), key=key)


def test_benchmark_passages_match_brute_force(spark, docs, monkeypatch):
    words = [f"b{i}" for i in range(40)]
    items = [(1, " ".join(words[:30])), (2, "Short Item"), (10, " ".join(words[20:])), (None, None), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(1, "x " * 9 + " ".join(words[3:25]) + " y"), (2, "a short, item! " + "z " * 60), (3, " ".join(words[:12])), (4, None), (5, " ".join(words) + " q"), (5, "clean text")]
    expected = []
    for i, text in rows:
        own, hit, found = plain_words(text), set(), set()
        for item, passage in items:
            p = plain_words(passage)
            n = min(13, len(p))
            for a in range(len(p) - n + 1 if p else 0):
                for b in range(len(own) - n + 1):
                    if own[b : b + n] == p[a : a + n]:
                        hit |= set(range(b, b + n))
                        found.add(str(item))
        expected.append((i, len(own), len(hit), sorted(found)))
    table = docs([(i, t, None) for i, t in rows])
    for block_bytes in (16 << 20, 100):
        monkeypatch.setattr("graphvec.llm.decontaminate.BLOCK_BYTES", block_bytes)
        got = benchmark_overlap(table, benchmark).select("doc_id", "n_words", "n_hit", "items").collect()
        assert sorted(map(tuple, got)) == sorted(expected)
    kept = drop_contaminated(table, benchmark)
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect() if r["text"]) == [(2, rows[1][1]), (3, rows[2][1]), (5, "clean text")]


def test_licence_phrases_and_notices(docs):
    notice = " ".join(TEMPLATES["mit"].split()[2:])
    rows = docs([(1, "The MIT  license; mit-license and summit license", None), (2, f"code\n\n{notice}\n\nmore", None), (3, None, None), (4, "Under the GNU General\nPublic License.", None)])
    got = {r["doc_id"]: r for r in license_notices(rows).collect()}
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"], got[1]["labels"]) == (2, 1, 3, "mit")
    assert (got[2]["n_base"], got[2]["base_labels"], got[2]["labels"]) == (0, "", "mit") and 0.8 <= got[2]["score"] < 1
    assert (got[3]["n_words"], got[3]["first_word"], got[3]["labels"], got[3]["score"]) == (0, None, "", 0.0)
    assert (got[4]["first_word"], got[4]["labels"]) == (2, "gpl")


def test_notices_match_across_blank_lines_but_not_by_scattered_words(docs):
    notice = TEMPLATES["bsd"].split()
    spaced = "\n\n".join(" ".join(notice[i : i + 5]) for i in range(0, len(notice), 5))
    scattered = " ".join(w + " filler" * 30 for w in TEMPLATES["mpl"].split())
    rows = [(1, "intro " * 33 + spaced + " end" * 50, None), (2, scattered, None), (3, TEMPLATES["mpl"], None), (4, None, None)]
    got = {r["doc_id"]: r["labels"] for r in license_notices(docs(rows)).collect()}
    assert got == {1: "bsd", 2: "", 3: "mpl", 4: ""}


def plain_notices(text, templates):
    """Phrases, labels and score of a text, by trying every place and window."""
    words, found, best = [w.decode() for w in plain_words(text)], set(), 0.0
    places = [(k, label) for p, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
    for label, template in templates.items():
        own = [w.decode() for w in plain_words(template)]
        step = -(-len(own) // 4)
        for k in range(0, len(words), step):
            share = len(set(own) & set(words[k : k + 6 * step])) / len(set(own))
            if share >= 0.8:
                found.add(label)
                best = max(best, share)
    base = {label for _, label in places}
    at = [k for k, _ in places]
    labels = (",".join(sorted(base)), ",".join(sorted(base | found)))
    return len(words), len(at), min(at, default=None), max(at, default=None), *labels, 1.0 if at else best


def test_licences_match_brute_force(docs):
    rng = random.Random(8)
    own = {"house": "Do not copy, sell or lend this text outside the house of its maker.", "short": "all rights reserved"}
    templates = TEMPLATES | own
    pool = sorted({w for t in templates.values() for w in t.split()}) + ["MIT license", "cc-by", "\n\n"]
    texts = [None, "", "?!", "Apache License" * 2, "x " * 5000 + own["house"]]
    for _ in range(150):
        words = rng.choice(list(templates.values())).split()
        kept = [w for w in words if rng.random() < rng.choice([0.75, 0.9, 1.0])]
        texts.append(" ".join(rng.choices(pool, k=rng.randrange(60)) + kept + rng.choices(pool, k=rng.randrange(60))))
    rows = [(i, t, None) for i, t in enumerate(texts + texts[5:9] * 10)]
    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    got = {r[0]: tuple(r)[1:] for r in license_notices(docs(rows), templates=templates).select("doc_id", *columns).collect()}
    expected = {i: plain_notices(t or "", templates) for i, t, _ in rows}
    assert got == expected
    assert license_notices(docs(rows[:3]), templates={}).where("labels <> ''").count() == 0
