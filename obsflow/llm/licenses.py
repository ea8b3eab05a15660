"""Find licence notices through a positional index of their rarest words.

Each notice in ``NOTICES`` is a template with a mandatory key phrase.  The
corpus tells how rare each licence word is, and a template is posted under
its rarest words (``ANCHORS`` of them) with their positions.  A text is looked
up by all anchors it holds, and each gives a start of the notice; a start counts
where two anchors, if the template has as many, agree on it and the key phrase is
in place.  All of it runs inside each row, so no text is moved.

Words are runs of letters, digits and non-ASCII characters; only A-Z are
lower-cased.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.shared import text_words


ANCHORS = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"

# Phrases that name a licence, whole phrase mandatory: (label, phrase).
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
# Notices by SPDX identifier: (label, words of the notice, key phrase in it).
NOTICES = (
    ("GPL-3.0", "licensed under the gnu general public license version 3",
     "general public license version 3"),
    ("GPL-2.0", "licensed under the gnu general public license version 2",
     "general public license version 2"),
    ("Apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("CC-BY-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("CC-BY-SA-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("CC-BY-NC-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("MIT", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files", "free of charge to any person obtaining"),
    ("BSD", "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met",
     "redistribution and use in source and binary forms"),
    ("ISC", "permission to use copy modify and or distribute this software for any purpose with or "
            "without fee is hereby granted", "distribute this software for any purpose"),
    ("MPL-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
     "mozilla public license"),
)


@dataclass(frozen=True)
class Template:
    """A notice: its words, where its key phrase starts, and its anchors."""

    label: str
    words: tuple[str, ...]
    key: tuple[str, ...]
    base: bool
    anchors: tuple[int, ...] = ()

    @property
    def key_at(self) -> int:
        n = len(self.key)
        return next(i for i in range(len(self.words)) if self.words[i:i + n] == self.key)


def templates() -> list[Template]:
    split = lambda *texts: [tuple(t.split()) for t in texts]
    return ([Template(label, *split(p, p), True) for label, p in PHRASES]
            + [Template(label, *split(notice, key), False) for label, notice, key in NOTICES])


def licence_words(text: Column) -> Column:
    return text_words(F.translate(text, UPPER, LOWER), BETWEEN_WORDS)


def word_rarity(words: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every licence word over all documents.

    ``words`` has one array of words per document.  The result holds a number
    for each word of the templates, which is all that reaches the driver.
    """
    vocabulary = sorted({w for t in templates() for w in t.words})
    known = F.array_intersect("words", F.array(*map(F.lit, vocabulary)))
    counts = {r["word"]: r["n"] for r in words.select(F.explode(
        F.concat(known, F.array(F.lit("")))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    return {w: math.log((1 + counts.get("", 0)) / (1 + counts.get(w, 0))) for w in vocabulary}


def build_index(rarity: dict[str, float]) -> list[Template]:
    """Post each template under its rarest words, ties by position."""
    ranked = lambda t: sorted(range(len(t.words)), key=lambda i: (-rarity[t.words[i]], i))
    return [Template(t.label, t.words, t.key, t.base, tuple(ranked(t)[:ANCHORS]))
            for t in templates()]


def _places(words: Column, hits: Column, t: Template) -> Column:
    """Starts of ``t``: two anchors agree on it and the key phrase is in place.

    A start may lie before the text if the notice's first words are missing.
    """
    in_place = lambda start, i: F.coalesce(F.get(words, start + i) == t.words[i], F.lit(False))
    starts_by = lambda i: F.transform(F.filter(hits, lambda h: h["word"] == t.words[i]), lambda h: h["at"] - i)
    starts = F.array_distinct(F.concat(*map(starts_by, t.anchors)))

    def holds(start: Column) -> Column:
        agree = sum(in_place(start, i).cast("int") for i in t.anchors) >= min(2, len(t.anchors))
        for i in range(t.key_at, t.key_at + len(t.key)):
            agree &= in_place(start, i)
        return agree

    return F.filter(starts, holds)


def find_licenses(docs: DataFrame, index: list[Template], rarity: dict[str, float]) -> DataFrame:
    """Add what licence notices the texts hold to ``docs``, which have ``words``.

    ``base`` has the places of naming phrases, ``notices`` those of whole
    notices: label, start in words from 0, and the share of the template's
    rarity-weighted words found in place.  Both are empty where none are.
    """
    words = F.col("words")
    lookup = F.array(*[F.lit(w) for w in sorted({t.words[i] for t in index for i in t.anchors})])
    hits = F.when(F.arrays_overlap(words, lookup), F.filter(
        F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
        lambda h: F.array_contains(lookup, h["word"]))).otherwise(
        F.array().cast("array<struct<word:string,at:int>>"))

    def found(t: Template) -> Column:
        total = sum(rarity[w] + 1 for w in t.words)
        in_place = lambda start: sum(
            F.when(F.get(words, start + i) == w, (rarity[w] + 1) / total).otherwise(0.0)
            for i, w in enumerate(t.words))
        return F.transform(_places(words, F.col("_hits"), t), lambda start: F.struct(
            F.lit(t.label).alias("label"), start.alias("at"),
            (F.lit(1.0) if t.base else in_place(start)).alias("share")))

    none = F.array().cast("array<struct<label:string,at:int,share:double>>")
    all_of = lambda base: F.when(F.size("_hits") > 0, F.concat(
        *[found(t) for t in index if t.base == base])).otherwise(none)
    return (docs.withColumn("_hits", hits)
            .withColumns({"base": all_of(True), "notices": all_of(False)})
            .drop("_hits"))


def license_scan(spark: SparkSession, location: str) -> DataFrame:
    """Licence labels and where their phrases stand, one row per document.

    ``score``: the best notice's share in place; a naming phrase alone gives
    one half, no finding zero.
    """
    docs = spark.read.parquet(f"{location}/documents.parquet").select(
        "doc_id", licence_words(F.col("text")).alias("words"))
    rarity = word_rarity(docs)
    found = find_licenses(docs, build_index(rarity), rarity)
    labels = lambda c: F.array_join(F.array_sort(F.array_distinct(c)), ",")
    return found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.at").cast("long").alias("first_word"),
        F.array_max("base.at").cast("long").alias("last_word"),
        labels(F.col("base.label")).alias("base_labels"),
        labels(F.concat("base.label", "notices.label")).alias("labels"),
        F.least(F.lit(1.0), F.greatest(
            F.coalesce(F.array_max("notices.share"), F.lit(0.0)),
            F.when(F.size("base") > 0, 0.5).otherwise(0.0))).alias("score"))
