"""License scans with a positional index of the rarest words of license phrases."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.words import word_array

# Phrases whose every occurrence is reported by position, with their labels.
BASE_PHRASES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]

# Key phrases that a license text or notice must hold, with their labels.
KEY_PHRASES = [
    ("apache license version 2 0", "apache-2.0"),
    ("cc by nc", "cc-by-nc"),
    ("cc by sa", "cc-by-sa"),
    ("cc0 1 0 universal", "cc0"),
    ("creative commons attribution", "cc-by"),
    ("gnu affero general public license", "agpl"),
    ("gnu general public license version 3", "gpl-3.0"),
    ("gnu lesser general public license", "lgpl"),
    ("mozilla public license", "mpl"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("permission to use copy modify and or distribute this software", "isc"),
    ("redistribution and use in source and binary forms", "bsd"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
]

ANCHORS = 2


def _rarity(phrases: list[list[str]]) -> dict[str, float]:
    """Inverse document frequency of every word over the phrases."""
    seen = Counter(word for words in phrases for word in set(words))
    return {word: math.log((1 + len(phrases)) / n) for word, n in seen.items()}


def _places(words: Column, known: Column, phrase: list[str], rarity: dict[str, float]) -> Column:
    """Word positions where a phrase starts.

    Its rarest words are looked up among the document's license words; the
    starts that they agree on are checked against the whole phrase.
    """
    anchors = sorted(range(len(phrase)), key=lambda i: (-rarity[phrase[i]], i))[:ANCHORS]

    def starts(i: int) -> Column:
        return F.transform(F.filter(known, lambda k: k["word"] == phrase[i]), lambda k: k["at"] - i)

    agreed = F.array_intersect(*map(starts, anchors))
    whole = F.array(*map(F.lit, phrase))
    return F.filter(agreed, lambda s: (s >= 0) & (F.slice(words, F.greatest(s, F.lit(0)) + 1, len(phrase)) == whole))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License phrases in every text of ``docs`` (doc_id, text; other columns are ignored).

    One row per input row: doc_id, n_words, base_places (start and label of
    every base phrase, by position), base_labels and labels (sorted; with the
    key phrases' labels), and score: the summed rarity of the weightiest phrase
    found as a share of the weightiest of all, 0 without any. A null or empty
    text has no words and no labels. Every step stays within a row.
    """
    phrases = [(p.split(), label, base) for group, base in ((BASE_PHRASES, True), (KEY_PHRASES, False)) for p, label in group]
    rarity = _rarity([words for words, _, _ in phrases])
    weight = [sum(rarity[w] for w in words) for words, _, _ in phrases]
    index = sorted({w for words, _, _ in phrases for w in sorted(words, key=lambda w: (-rarity[w], words.index(w)))[:ANCHORS]})

    read = docs.select("doc_id", word_array(F.col("text")).alias("words"))
    known = F.filter(
        F.transform("words", lambda w, i: F.when(w.isin(index), F.struct(w.alias("word"), i.alias("at")))),
        lambda k: k.isNotNull(),
    )
    read = read.select("doc_id", "words", known.alias("known"))
    none = F.array().cast("array<int>")
    found = read.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        *(
            F.when(F.size("known") > 0, _places(F.col("words"), F.col("known"), words, rarity)).otherwise(none).alias(f"p{i}")
            for i, (words, _, _) in enumerate(phrases)
        ),
    )
    hit = [F.size(f"p{i}") > 0 for i in range(len(phrases))]
    named = lambda keep: F.array_sort(
        F.array_distinct(F.array_compact(F.array(*(F.when(hit[i], F.lit(label)) for i, (_, label, base) in enumerate(phrases) if base or keep))))
    )

    def labelled(i: int, label: str) -> Column:
        return F.transform(f"p{i}", lambda s: F.struct(s.cast("long").alias("start"), F.lit(label).alias("label")))

    places = F.concat(*(labelled(i, label) for i, (_, label, base) in enumerate(phrases) if base))
    return found.select(
        "doc_id",
        "n_words",
        F.array_sort(places).alias("base_places"),
        named(False).alias("base_labels"),
        named(True).alias("labels"),
        F.greatest(*(F.when(h, F.lit(w / max(weight))).otherwise(0.0) for h, w in zip(hit, weight, strict=True))).alias("score"),
    )
