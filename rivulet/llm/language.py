"""Language identification with high-dimensional random letter vectors."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIMENSIONS = 1024
UNKNOWN = "und"
_letters: list[np.ndarray] = []
_BITS = np.uint64(21)


def _letter_table() -> np.ndarray:
    """The lower-case letter of every code point; 0 where it is no letter."""
    if not _letters:
        table = np.zeros(sys.maxunicode + 1, np.uint32)
        for code in range(sys.maxunicode + 1):
            char = chr(code)
            if char.isalpha():
                table[code] = ord(char.lower()[0])
        _letters.append(table)
    return _letters[0]


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text index, trigram code) of every three characters that hold a letter.

    Runs of other characters count as one blank, and a blank stands before and
    after each text.
    """
    joined = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([0, *(len(t) + 1 for t in texts)])
    letters = _letter_table()[joined].astype(np.uint64)
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] > 0) | (letters[:-1] > 0)
    place = np.flatnonzero(keep)
    kept = letters[place]
    if len(kept) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    code = (kept[:-2] << (_BITS + _BITS)) | (kept[1:-1] << _BITS) | kept[2:]
    full = kept[1:-1] > 0
    return np.searchsorted(ends, place[1:-1][full], "left") - 1, code[full]


class LetterVectors:
    """Random +1/-1 vectors of letters, the same on every machine, and the trigram vectors bound from them."""

    def __init__(self, dimensions: int = DIMENSIONS) -> None:
        self.dimensions = dimensions
        self._known: dict[int, np.ndarray] = {}

    def _letter(self, code: int) -> np.ndarray:
        if code not in self._known:
            bits = np.random.Generator(np.random.Philox(key=code)).integers(0, 2, self.dimensions, np.int8)
            self._known[code] = (2 * bits - 1).astype(np.float32)
        return self._known[code]

    def bound(self, codes: np.ndarray) -> np.ndarray:
        """A row per trigram: its letters' vectors, rotated by their place and multiplied."""
        mask = (np.uint64(1) << _BITS) - np.uint64(1)
        out = np.ones((len(codes), self.dimensions), np.float32)
        for place in range(3):
            letters, at = np.unique((codes >> (_BITS * np.uint64(2 - place))) & mask, return_inverse=True)
            out *= np.roll(np.stack([self._letter(int(x)) for x in letters]), 2 - place, axis=1)[at]
        return out


def bundles(texts: list[str], vectors: LetterVectors, block: int = 4096) -> np.ndarray:
    """The sum of the trigram vectors of each text, a row per text."""
    out = np.zeros((len(texts), vectors.dimensions), np.float32)
    of, code = _trigrams(texts)
    if not len(code):
        return out
    order = np.argsort(code)
    of, code = of[order], code[order]
    edges = np.append(np.flatnonzero(np.append(True, code[1:] != code[:-1])), len(code))  # where each kind of trigram starts
    for first in range(0, len(edges) - 1, block):
        part = edges[first : first + block + 1]
        kinds = len(part) - 1
        kind = np.repeat(np.arange(kinds), np.diff(part))
        counts = np.bincount(of[part[0] : part[-1]] * kinds + kind, minlength=len(texts) * kinds)
        out += counts.reshape(len(texts), kinds).astype(np.float32) @ vectors.bound(code[part[:-1]])
    return out


def slices(batch: pa.RecordBatch, at: int, most_bytes: int = 1_000_000, most_texts: int = 512) -> Iterator[pa.RecordBatch]:
    """Rows that are worked on together, cut by the sizes of the texts in column ``at``."""
    first, total = 0, 0
    for i, size in enumerate(pc.binary_length(batch.column(at)).fill_null(0).to_pylist()):
        if i > first and (total + size > most_bytes or i - first >= most_texts):
            yield batch.slice(first, i - first)
            first, total = i, 0
        total += size
    if first < len(batch):
        yield batch.slice(first)


def learn_languages(labelled: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """A prototype per language: the direction of the sum of all its texts' trigram vectors.

    ``labelled`` has text and lang; rows where either is null are left out.
    Each task sums its own texts per language, so what reaches the driver is
    one vector per language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, sums = LetterVectors(dimensions), {}
        for batch in batches:
            for part in slices(batch, 0):
                by_lang: dict[str, list[str]] = {}
                for text, lang in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    by_lang.setdefault(lang, []).append(text)
                names = list(by_lang)
                for name, row in zip(names, bundles(["\n".join(by_lang[n]) for n in names], vectors), strict=True):
                    sums[name] = sums.get(name, 0) + row.astype(np.float64)
        for name, total in sums.items():
            places = pa.array(np.arange(dimensions, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([pa.array([name] * dimensions), places, pa.array(total)], ["lang", "place", "value"])

    sums = (
        labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
        .select("text", "lang")
        .mapInArrow(run, "lang string, place int, value double")
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
    )
    learned: dict[str, np.ndarray] = {}
    for row in sums.collect():  # languages x dimensions
        learned.setdefault(row["lang"], np.zeros(dimensions))[row["place"]] = row["value"]
    return {lang: v / max(np.linalg.norm(v), 1e-12) for lang, v in sorted(learned.items())}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with lang_pred, the language whose prototype is nearest by cosine, and score, that cosine.

    Only ``text`` decides. A text that is null or has no letter gets "und" and
    score 0; so does every text if there are no prototypes. Equal cosines go to
    the first language by name. Columns named lang_pred or score are replaced.
    """
    names = list(prototypes)
    dimensions = len(prototypes[names[0]]) if names else DIMENSIONS
    known = np.stack([prototypes[n] for n in names], axis=1).astype(np.float32) if names else np.zeros((dimensions, 0), np.float32)
    docs = docs.drop("lang_pred", "score")
    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = LetterVectors(dimensions)
        for batch in batches:
            for part in slices(batch, at):
                langs, scores = [], []
                found = bundles([t or "" for t in part.column(at).to_pylist()], vectors)
                length = np.linalg.norm(found, axis=1)
                cosine = found @ known / np.maximum(length, 1e-12)[:, None]
                for row, norm in zip(cosine, length, strict=True):
                    sure = norm > 0 and len(row) > 0
                    best = int(row.argmax()) if sure else 0
                    langs.append(names[best] if sure else UNKNOWN)
                    scores.append(float(min(1.0, max(0.0, row[best]))) if sure else 0.0)
                columns = [*part.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, schema)


def least_score(found: DataFrame, below: float = 0.001) -> float:
    """The score that a share of ``below`` of the labelled texts with letters does not reach.

    ``found`` comes from ``identify_languages`` and has lang; every labelled
    text counts. Texts in languages or scripts without a prototype lie below
    the score. Its rank is right to a millionth of the texts.
    """
    labelled = found.where(F.col("lang").isNotNull() & (F.col("lang_pred") != UNKNOWN))
    return labelled.agg(F.percentile_approx("score", below, 1_000_000)).first()[0] or 0.0
