"""Words of a text: as Spark columns, and as hashed five-word shingles in numpy.

A word is a run of digits, letters a to z after lower-casing A to Z, and
characters beyond ASCII.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """A to Z in lower case; every other character as it is."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_array(text: Column) -> Column:
    """The words of a text in order, in lower case; none for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), GAPS), "")


def word_count(text: Column) -> Column:
    """How many words a text has; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), GAPS), "")).cast("long")


_CHARS = np.zeros(256, np.uint8)
for _c in (string.digits + string.ascii_lowercase).encode():
    _CHARS[_c] = _c
for _c in string.ascii_uppercase.encode():
    _CHARS[_c] = _c + 32
_CHARS[128:] = np.arange(128, 256)

# For texts whose words are parted by ASCII white space alone; a NUL is a character like others, so it takes a byte that UTF-8 never has.
SPACED_CHARS = np.arange(256, dtype=np.uint8)
SPACED_CHARS[ord("A") : ord("Z") + 1] += 32
SPACED_CHARS[0] = 255
for _c in b" \t\n\v\f\r":
    SPACED_CHARS[_c] = 0

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers; equal inputs give equal outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(name: str, base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 20), base, np.uint64)
        table[0] = 1
        table = _powers[name] = np.multiply.accumulate(table)
    return table[:n]


def chunks(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of about ``most_bytes``.

    Yields (index of the first text, UTF-8 bytes, start of every text and end
    of the last). A longer text is a run by itself. Nulls are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(at, at[first] + most_bytes, "right")) - 1
        last = min(max(last, first + 1), first + 60_000, len(texts))
        yield first, data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def _word_bounds(chars: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where every run of non-zero ``chars`` starts and where its last byte is; runs end with their text."""
    inside = chars > 0
    edge = np.zeros(len(chars) + 1, bool)
    edge[at] = True
    before, after = np.ones(len(chars), bool), np.ones(len(chars), bool)
    before[1:] = edge[1:-1] | ~inside[:-1]
    after[:-1] = edge[1:-1] | ~inside[1:]
    return np.flatnonzero(inside & before), np.flatnonzero(inside & after)


def lower_words(data: np.ndarray, at: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of the texts that lie in ``data`` from ``at``, as UTF-8 bytes in lower case, and how many each text has."""
    chars = _CHARS[data]
    start, end = _word_bounds(chars, at)
    offsets = np.append(0, np.cumsum(end - start + 1)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(chars[chars > 0])])
    return words, np.diff(np.searchsorted(start, at))


def shingles(data: np.ndarray, at: np.ndarray, size: int = 5, known_chars: np.ndarray = _CHARS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed word shingles of the texts that lie in ``data`` from ``at``.

    Returns (text index of every shingle, 64-bit hash of every shingle, words
    of every text). A text of fewer words than ``size`` is one shingle.
    ``known_chars`` maps every byte to what it counts as, 0 for the gaps.
    """
    n = len(at) - 1
    chars = known_chars[data]
    start, end = _word_bounds(chars, at)
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(n, np.int64)
    total = np.cumsum(chars * _power_table("up", _BASE, len(data)), dtype=np.uint64)
    lead = chars[start] * _power_table("up", _BASE, len(data))[start]
    word = mix((total[end] - total[start] + lead) * _power_table("down", _BASE_INVERSE, len(data))[start])
    first = np.searchsorted(start, at)
    counts = np.diff(first)
    text = np.repeat(np.arange(n), counts)
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    whole = np.zeros(0, np.uint64)
    if len(word) >= size:
        whole = sum(word[k : len(word) - size + 1 + k] * weights[k] for k in range(size))
        same = text[: len(whole)] == text[size - 1 :]
        whole, of = whole[same], text[: len(same)][same]
    else:
        of = np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        sums = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            sums[has] += word[first[short[has]] + k] * weights[k]
        of, whole = np.concatenate([of, short]), np.concatenate([whole, sums + np.uint64(1)])
    return of, mix(whole), counts
