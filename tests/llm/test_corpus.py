"""Mixing, token archives, languages, chats and secrets."""

import os
import random
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from graphvec.llm.chats import format_chats
from graphvec.llm.language import document_languages_job, fit_languages, predict_languages
from graphvec.llm.mixing import mix_documents, source_targets, words_taken
from graphvec.llm.secrets import fit_finding_filter, scan_secrets, secret_candidates
from graphvec.llm import tokens
from graphvec.llm.tokens import Archive, CLOSING_MAGIC, pack_archive, read_tokens, splits_before_spaces, text_encoder, write_token_archives


def test_mix_meets_targets(docs):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randrange(400)), rng.choice(["a", "a", "b", "c", None])) for i in range(120)] + [(3, None, "a"), (3, "", "b")]
    table = docs(rows)
    got = words_taken(table, block_words=16).collect()
    assert len(got) == len(rows) and all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    total = {}
    for r in got:
        own = total.setdefault(r["source"], [r["source_size"], r["target"], 0])
        own[2] += r["taken"]
    assert abs(sum(t for _, t, _ in total.values()) - 1.5 * sum(s for s, _, _ in total.values())) < 1e-6
    assert all(t <= 2 * s + 1e-6 and abs(x - t) <= 32 for s, t, x in total.values())
    assert sorted(map(str, got)) == sorted(map(str, words_taken(table, block_words=16).collect()))
    mixed = mix_documents(table, block_words=16)
    assert mixed.columns == table.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == sum(r["taken"] for r in got)
    assert words_taken(table.limit(0)).count() == 0


def plain_targets(sizes, weights=(3, 1, 2)):
    """Share out 150% of all words by weight, again and again, until no source gets above twice its own."""
    weight = {s: weights[k % len(weights)] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full = set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        open_weight = sum(w for s, w in weight.items() if s not in full)
        targets = {s: 2.0 * n if s in full else rest * weight[s] / open_weight for s, n in sizes.items()}
        above = {s for s in sizes if s not in full and targets[s] > 2 * sizes[s] + 1e-9}
        if not above:
            return targets
        full |= above


def test_targets_equal_repeated_sharing(spark):
    rng = random.Random(5)
    for names in (["a"], ["b", None], ["é", "Z", "a", "", None], [f"s{k}" for k in range(40)]):
        for top in (10, 100_000):
            sizes = {n: rng.choice([0, rng.randrange(1, 10), rng.randrange(1, top)]) for n in names}
            sizes[names[0]] += 1
            got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
            assert {r["source"]: r["target"] for r in got} == pytest.approx(plain_targets(sizes))


def test_one_document_under_two_sources_is_mixed_from_both(docs):
    table = docs([(1, "w " * 300, "a"), (1, "w " * 300, "b"), (1, "w " * 300, None)])
    taken, mixed = {}, {}
    for r in words_taken(table, block_words=16).collect():
        taken[r["source"]] = r["taken"]
    for r in mix_documents(table, block_words=16).collect():
        mixed[r["source"]] = mixed.get(r["source"], 0) + len(r["text"].split())
    assert mixed == {s: n for s, n in taken.items() if n} and len(mixed) > 1


def test_words_encode_as_in_their_text(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()
    assert splits_before_spaces(spec)
    assert not splits_before_spaces(spec.replace('"add_prefix_space":false', '"add_prefix_space":true').replace('"add_prefix_space": false', '"add_prefix_space": true'))
    rng = random.Random(8)
    parts = [" ", " ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u2009", "\u200b", "a", "b", "'s", "1", "!", "é", "中", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)]
    expected = [e.ids + [0] for e in Tokenizer.from_str(spec).encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in text_encoder(spec, 0)(texts)] == expected
    monkeypatch.setattr(tokens, "KNOWN_CHARS", 900)  # words are forgotten and met again
    encode = text_encoder(spec, 0)
    assert [ids.tolist() for i in range(0, len(texts), 50) for ids in encode(texts[i : i + 50])] == expected


def test_worker_keeps_its_encoder_until_another_is_asked_for():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()
    first = tokens.worker_encoder(spec, 0)
    assert tokens.worker_encoder(spec, 0) is first
    encode, width = tokens.worker_encoder(spec, 70_000)
    assert width == 4 and encode([""])[0].tolist() == [70_000]


def test_archives_round_trip(spark, docs, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = [(7, "Größe and more"), (2, None), (-4, "x " * 500), (None, "no id"), (7, "again")]
    path = str(tmp_path / "archives")
    write_token_archives(docs([(i, t, None) for i, t in rows]), path, file)
    expected = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in rows]
    got = [(r["doc_id"], r["tokens"]) for r in read_tokens(spark, path).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert [r["tokens"] for r in read_tokens(spark, path, [-4]).collect()] == [expected[2][1]]


def test_places_equal_one_long_run_of_tokens(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    rng = random.Random(6)
    texts = [None, "", " ", "héllo wörld\n\n", "a" * 3000, "<|endoftext|>"] + [" ".join(rng.choices(["one", "Two,", "三", "4 4", "\t"], k=rng.randrange(300))) for _ in range(60)]
    rows = [(k * 7 - 100, t) for k, t in enumerate(texts)]
    rng.shuffle(rows)
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected.append((doc_id, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    got = tokens.encode_documents(docs([(i, t, None) for i, t in rows]).repartition(5), file)
    assert sorted(map(tuple, got.select("doc_id", "start", "n_tokens", "ids_crc32").collect())) == expected


def test_damaged_frame_is_found():
    content = bytearray(pack_archive([b"first" * 9, b"second" * 9]) + CLOSING_MAGIC)
    assert Archive(bytes(content)).frame(1) == b"second" * 9
    content[-13] ^= 1  # deliberately corrupted: a checksum byte of the last frame
    with pytest.raises(ValueError):
        Archive(bytes(content)).frame(1)


def test_languages_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages_job(spark, folder).where("held_out").join(truth, "doc_id")
    right, score = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score")).first()
    assert right > 0.98 and score >= 0


def test_texts_without_letters_and_foreign_scripts_are_rejected(spark, data_dir):
    models = fit_languages(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"))
    rows = spark.createDataFrame([(1, None), (2, "12 -- 3"), (3, "日本語のテキスト" * 9)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in predict_languages(rows, models).collect()}
    assert got[1]["lang_pred"] == got[2]["lang_pred"] == "und" and not any(r["accepted"] for r in got.values())
    untaught = fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r["lang_pred"] for r in predict_languages(rows, untaught).collect()} == {"und"}


def test_mislabelled_texts_do_not_widen_the_limit(spark, data_dir):
    known = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    rng = random.Random(6)
    # Texts made up for the test: words of invented languages and of random letters, labelled as English.
    parts = [a + b + c for a in "hjklmnprstvzw" for b in ("aa", "ii", "uo", "yö", "ää", "u", "ő") for c in ("", "k", "sz", "lt", "j", "v")]

    def foreign():
        own = rng.sample(parts, 60)
        return " ".join("".join(rng.choices(own, k=rng.randrange(2, 5))) for _ in range(80))

    def garbage():
        return " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=rng.randrange(3, 9))) for _ in range(80))

    wrong = spark.createDataFrame([(-i, (foreign if i % 2 else garbage)(), "en") for i in range(1, 9)], "doc_id long, text string, lang string")
    models = fit_languages(known.unionByName(wrong))
    fresh = spark.createDataFrame([(i, (foreign if i % 2 else garbage)()) for i in range(20)], "doc_id long, text string")
    assert predict_languages(fresh, models).where("accepted").count() == 0
    assert predict_languages(known, models).where("not accepted and text rlike '[a-z]'").count() == 0


def test_only_longest_conversations_are_formatted(spark):
    # Chat turns made up for the test.
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    rows = [(1, k, r, t) for k, (r, t) in enumerate(turns[:2])] + [(2, k + 4, r, t) for k, (r, t) in enumerate(turns)]
    rows += [(3, k, r, t) for k, (r, t) in enumerate(turns)] + [(4, 0, "user", "ho"), (4, 0, "user", "ho"), (5, 0, None, None), (None, 1, "user", "x")]
    got = {r["conv_id"]: r["text"] for r in format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {2, 4, 5}
    assert got[2] == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\nbye<|end|>\n"
    assert got[5] == "<|unknown|>\n<|end|>\n"


def test_kept_conversations_match_brute_force(spark, monkeypatch):
    # Chat turns made up for the test: few different ones, so that many conversations begin others.
    monkeypatch.setattr("graphvec.llm.chats.PART_TURNS", 3)
    rng = random.Random(7)
    turns = [("user", "a"), ("assistant", "a"), ("user", None), (None, "b <|end|>")]
    logged = {c: rng.choices(turns, weights=[6, 2, 1, 1], k=rng.randrange(1, 9)) for c in range(300)}
    logged |= {c + 300: logged[c][: rng.randrange(1, 9)] for c in range(100)}
    begun = {tuple(t[:k]) for t in logged.values() for k in range(1, len(t))}
    kept = {}
    for c, t in sorted(logged.items()):
        if tuple(t) not in begun:
            kept.setdefault(tuple(t), c)
    expected = {c: "".join(f"<|{r or 'unknown'}|>\n{(x or '').replace('<|', '< |')}<|end|>\n" for r, x in t) for t, c in kept.items()}
    rows = [(c, k, r, x) for c, t in logged.items() for k, (r, x) in enumerate(t)]
    rng.shuffle(rows)
    got = {}
    for r in format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("conv_id", "part").collect():
        got[r["conv_id"]] = got.get(r["conv_id"], "") + r["text"]
    assert got == expected


def test_secrets_are_told_from_other_long_strings(docs):
    rng = random.Random(8)
    # Credentials made up for the test.
    secret = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    rows = [(i, f'the token = "{secret()}" here' if i % 2 else f"see chapter-{i:04d}-of-the-handbook for more", "a") for i in range(80)]
    table = docs(rows + [(100, None, None), (101, "", "a")])
    findings = secret_candidates(table.where("doc_id < 60")).select("doc_id", "at", (F.col("doc_id") % 2 == 1).alias("is_secret"))
    found = scan_secrets(table, fit_finding_filter(table, findings)).collect()
    assert {r["doc_id"] for r in found} == {i for i in range(80) if i % 2}


def test_values_of_unquoted_assignments_are_candidates(docs):
    # Credentials made up for the test.
    key, letters = "0123456789abcdef" * 2 + "01234567", "qWzXvKpLmRtYbNcGhJdF"
    texts = [f"token={key}", f"AWS_SECRET_ACCESS_KEY={key}", f"export PASSPHRASE={letters}==", f"?a=1&key={letters}&b"]
    got = {(r["doc_id"], r["secret"]) for r in secret_candidates(docs([(i, t, None) for i, t in enumerate(texts)])).collect()}
    assert got == {(0, key), (1, "AWS_SECRET_ACCESS_KEY"), (1, key), (2, letters + "=="), (3, letters)}


def test_findings_that_start_at_the_name_teach_the_value(docs):
    rng = random.Random(9)
    # Credentials made up for the test: letters only, in unquoted assignments.
    secret = lambda: "".join(rng.choice("qwxzvkjpQWXZVKJP") for _ in range(32))
    rows = [(i, f"x DEPLOYMENT_ACCESS_TOKEN={secret()} y" if i % 2 else "the internationalization/standardization guide", "a") for i in range(80)]
    table = docs(rows)
    told = table.where("doc_id < 60").select(
        "doc_id", F.when(F.col("doc_id") % 2 == 1, 2).otherwise(4).alias("at"), F.when(F.col("doc_id") % 2 == 1, 56).otherwise(40).alias("n_chars"),
        (F.col("doc_id") % 2 == 1).alias("is_secret"),
    )
    found = scan_secrets(table, fit_finding_filter(table, told)).where("at = 26 and n_chars = 32").collect()
    assert {r["doc_id"] for r in found} == {i for i in range(80) if i % 2}
