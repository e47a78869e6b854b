"""Near copies by SimHash and by embedding, against brute force."""

import math
import random

import numpy as np
import xxhash

from graphvec.llm.embeddings import embedding_groups
from graphvec.llm.simhash import drop_near_copies, hamming_components, simhash_groups, text_fingerprint


def groups_of(ids, linked):
    top = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    top[a] = top[b] = min(top[a], top[b])
    return top


def test_fingerprint_counts_bits_of_all_shingles():
    words = "One two  three\tfour FIVE six".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(3)]
    expected = sum((2 * sum(h >> b & 1 for h in hashes) > 3) << b for b in range(64))
    assert text_fingerprint("One two  three\tfour FIVE six", 4) == expected
    assert text_fingerprint(None, 4) == text_fingerprint(" \n", 4) == 0
    assert text_fingerprint("A b", 4) == xxhash.xxh64_intdigest(b"a b", 42)


def test_hamming_components_match_brute_force(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(63) for _ in range(12)]
    for v in values[:6]:
        values += [v ^ sum(1 << b for b in rng.sample(range(63), k)) for k in (1, 3, 4, 5, 8)]
    values = sorted(set(values))
    expected = groups_of(values, lambda a, b: (a ^ b).bit_count() <= 4)
    fps = spark.createDataFrame([(v,) for v in values * 2], "fp long")
    for segments in (2, 3, 4):
        got = {r["fp"]: r["component"] for r in hamming_components(fps, 4, segments).collect()}
        pairs = {(expected[v], got[v]) for v in values}
        assert len(pairs) == len(set(expected.values())) == len(set(got.values()))


def test_one_document_of_each_group_stays(docs):
    text = " ".join(f"w{i}" for i in range(300))
    rows = docs([(5, text, "a"), (2, text, "b"), (2, text, "b"), (7, "quite another text than that", "a"), (9, None, "a"), (4, "", None), (None, text, "a")])
    assert sorted(r["doc_id"] for r in drop_near_copies(rows).collect()) == [2, 4, 7]
    assert drop_near_copies(rows).columns == rows.columns
    assert simhash_groups(rows).count() == 7
    assert drop_near_copies(rows.limit(0)).count() == 0


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(20, 8))
    vectors = [list(map(float, v)) for v in np.concatenate((base, base[:10] + rng.normal(scale=0.12, size=(10, 8)), base[:4]))]
    vectors += [None, [0.0] * 8, [math.nan] + [1.0] * 7, [None] + [1.0] * 7, [], [1.0, 2.0]]
    rows = list(enumerate(vectors))
    sound = {i: np.array(v) for i, v in rows[:34]}
    cosine = lambda a, b: sound[a] @ sound[b] / np.linalg.norm(sound[a]) / np.linalg.norm(sound[b])
    linked = lambda a, b: a != b and a in sound and b in sound and cosine(a, b) >= 0.95
    top = groups_of(range(len(rows)), linked)
    expected = {(i, sum(linked(i, j) for j, _ in rows), top[i], top[i] == i) for i, _ in rows}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for block_rows in (7, 4096):
        assert {tuple(r) for r in embedding_groups(table, 0.95, block_rows).collect()} == expected
