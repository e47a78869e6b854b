"""Licence notices in texts, by phrases and by an exact set-similarity join.

Short statements are found as phrases.  Longer notices are found as templates:
a text matches if a window of it, not much longer than the template, contains a
given share of the template's words.  One join finds these windows.  It runs over
whole texts first, so that only texts that hold enough words are cut into windows.
The join follows Chaudhuri, Ganti and Kaushik (ICDE 2006) and Xiao et al.,
"Efficient similarity joins for near duplicate detection" (WWW 2008).  Words
are ordered by how many texts hold them, rarest first; two sets that overlap
enough must share one of their first words, at places that leave enough words
behind it.  Only DataFrame functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphvec.session import Scratch
from graphvec.sources.tables import read_table

GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

ID_PARTS = 32

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening passages of common licence notices, by label.
TEMPLATES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
              "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}


def _words(text: str):
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD + "+"), F.lit(0))


def _containing(blocks: DataFrame, templates: DataFrame, *keys: str) -> DataFrame:
    """``blocks`` with each template of equal ``keys`` that they hold at least ``need`` words of.

    ``b`` and ``t`` are the word sets of blocks and templates, both in the order
    of ``template_matches``.  A pair may come more than once.  ``held`` counts
    the words that it shares.
    """
    rare_t = F.slice("t", F.lit(1), F.size("t") - F.col("need") + 1)
    rare_b = F.slice("b", F.lit(1), F.size("b") - F.col("least") + 1)
    firsts = blocks.where(F.size("b") >= F.col("least")).select("*", F.posexplode(rare_b).alias("k", "word"))
    pairs = firsts.join(templates.select("*", F.posexplode(rare_t).alias("i", "word")), ["word", *keys])
    room = F.least(F.size("t") - F.col("i"), F.size("b") - F.col("k"))
    pairs = pairs.where((F.size("b") >= F.col("need")) & (room >= F.col("need")))
    return pairs.withColumn("held", F.size(F.array_intersect("b", "t"))).where("held >= need")


def template_matches(docs: DataFrame, templates: dict[str, str] = TEMPLATES, containment: float = 0.8) -> DataFrame:
    """``(text_key, found, containment)`` of the texts with a window that matches a template.

    Windows are half as long again as the template and start every quarter of
    its length, so each notice lies whole in one.  A window matches if it holds
    at least ``containment`` of the template's distinct words.  A template
    without words matches nothing.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "licenses")
    own = spark.createDataFrame(list(templates.items()), "label string, text string").withColumn("all", _words("text"))
    own = own.where(F.size("all") > 0).select("label", F.array_distinct("all").alias("words"), F.ceil(F.size("all") / 4).cast("int").alias("step"))
    known = own.collect()
    vocabulary = sorted({w for r in known for w in r["words"]})
    least = min((math.ceil(len(r["words"]) * containment - 1e-9) for r in known), default=1)
    texts = docs.where(F.col("text").isNotNull()).select(F.xxhash64("text").alias("text_key"), "text")
    words = F.split(F.translate("text", UPPER, LOWER), GAP + "+")
    listed = F.array(*[F.lit(w) for w in vocabulary]).cast("array<string>")
    held = scratch.write(texts.select("text_key", F.array_intersect(words, listed).alias("words")), "held")
    counts = {r["word"]: r["n"] for r in held.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    order = F.array(*[F.lit(w) for w in sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))]).cast("array<string>")
    need = F.ceil(F.size("words") * containment - 1e-9).cast("int")
    ranked = own.select("label", "step", F.array_intersect(order, "words").alias("t"), need.alias("need"))

    sets = held.where(F.size("words") >= least).select("text_key", F.array_intersect(order, "words").alias("b"), F.lit(least).alias("least"))
    asked = scratch.write(_containing(sets, ranked).select("text_key", "step").distinct(), "asked")
    near = texts.join(asked, "text_key", "left_semi").groupBy("text_key").agg(F.min("text").alias("text"))
    near = near.select("text_key", _words("text").alias("words")).join(asked, "text_key")
    starts = F.sequence(F.lit(1), F.size("words"), F.col("step"))
    windows = F.transform(starts, lambda i: F.array_intersect(order, F.slice("words", i, F.col("step") * 6)))
    windows = near.select("text_key", "step", F.explode(windows).alias("b"), F.lit(least).alias("least"))
    return (
        _containing(windows, ranked, "step")
        .groupBy("text_key")
        .agg(F.collect_set("label").alias("found"), F.max(F.col("held") / F.size("t")).alias("containment"))
    )


def _phrase_places(phrase: str, label: str):
    """Where the words of ``phrase`` stand in a row in ``words``, with its label."""
    own = phrase.split()
    whole = F.array(*[F.lit(w) for w in own])

    def stands(i):
        return (F.element_at("words", i) == own[0]) & (F.slice("words", i, len(own)) == whole)

    starts = F.filter(F.sequence(F.lit(1), F.size("words")), stands)
    return F.transform(starts, lambda i: F.struct((i - 1).cast("long").alias("at"), F.lit(label).alias("label")))


def license_notices(docs: DataFrame, containment: float = 0.8, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Licence phrases and notices of each row of ``docs``.

    * ``n_words``: words of letters, digits and non-ASCII characters
    * ``n_base``: places where a phrase of ``PHRASES`` stands, in any case
    * ``first_word``, ``last_word``: smallest and largest place, from 0, or null
    * ``base_labels``, ``labels``: labels of the phrases, and those with the
      matching templates; sorted and joined by commas
    * ``score``: 1 with a phrase, else the best containment, else 0

    ``templates`` gives the text of each notice to look for by its label.  A
    null text is an empty one.
    """
    phrase = {p: rf"(?i)(?<!{WORD}){(GAP + '+').join(p.split())}(?!{WORD})" for p in PHRASES}
    any_phrase = "|".join(f"(?:{x})" for x in phrase.values())
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD + "+")), F.lit(0)).cast("long")
    rows = docs.select(
        F.col("doc_id"), F.xxhash64("text").alias("text_key"), n_words.alias("n_words"),
        F.when(F.col("text").rlike(any_phrase), _words("text")).alias("words"),
    )
    places = F.concat(*[_phrase_places(p, label) for p, label in PHRASES.items()])
    rows = rows.withColumn("places", F.when(F.col("words").isNotNull(), places)).drop("words")
    none = F.expr("cast(array() as array<string>)")
    base = F.coalesce(F.array_distinct(F.transform("places", lambda x: x["label"])), none)
    # Copies of a text would meet in one task, so each match is there once for each part of the ids.
    matches = Scratch(docs.sparkSession, "licenses").write(template_matches(docs, templates, containment), "matches")
    matches = matches.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(ID_PARTS - 1))))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(ID_PARTS)).cast("int"))
    return rows.join(matches, ["text_key", "part"], "left").select(
        "doc_id", "n_words",
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda x: x["at"])).alias("first_word"),
        F.array_max(F.transform("places", lambda x: x["at"])).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("found", none))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def license_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of all ``documents``."""
    return license_notices(read_table(spark, folder, "documents"))
