"""Token counts against the tokenizer itself."""

import os

import pytest
from tokenizers import Tokenizer

from graphvec.llm.token_counts import CUT_CHARS, PieceCounts, count_tokens, whole_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

TEXTS = [
    None,
    "",
    " ",
    "The cat sat on the mat, didn't it?",
    "  two  spaces \t\n\n and lines \n",
    "ends in spaces   ",
    "a<|endoftext|>b <|endoftext|><|endoftext|> c",
    "   <|endoftext|>   ",
    "unit\x1cseparators \x1d \x1e\x1f x\x85y z",
    "naïve Übergröße 東京都 مرحبا 👩‍👩‍👧 é Ġthe",
    "\U0002ebf0\U000323af aࡰ 1ᱛ",
    "x" * 5000,
    "12345678901234567890 3.14159 --- ###!!!",
]


def test_counts_equal_the_tokenizer(spark, docs):
    rows = [(i, t, "web") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "web"), (None, TEXTS[4], None)]
    tokenizer = Tokenizer.from_file(VOCABULARY)
    want = [(i, len((t or "").encode()), n := len(tokenizer.encode(t or "", add_special_tokens=False).ids), n > 10) for i, t, _ in rows]
    got = [tuple(r) for r in count_tokens(docs(rows), VOCABULARY, limit=10).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert count_tokens(docs([]), VOCABULARY).collect() == []


def test_long_texts_are_cut_between_words():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    text = "some words, and\x1cmore  of them\n" * (CUT_CHARS // 20)
    counts = PieceCounts(tokenizer, whole_tokens(tokenizer))
    assert counts.of(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_whole_tokens_are_one_token():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    whole = whole_tokens(tokenizer)
    assert " the" in whole and len(whole) > 40_000
    assert all(len(e.ids) == 1 for e in tokenizer.encode_batch(whole, add_special_tokens=False))


def test_other_vocabularies_are_refused(docs):
    with pytest.raises(ValueError, match="white space"):
        count_tokens(docs([]), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
