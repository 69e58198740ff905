"""Alignment of the tokens that two tokenizers make of the same text.

One tokenizer is a byte-level BPE (a ``tokenizers`` JSON file), which is given
a space and the text; the other a SentencePiece model with byte fallback, which
adds that space itself. Their tokens then cover the same bytes, and are cut into
groups wherever tokens of both end at one byte. The last tokens of a group end
together; that pair is a link.
"""

from __future__ import annotations

import gc
import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched, chain, compress, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rivulet.llm.storage import stored

BLOCK_CHARS = 1 << 19
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")  # both tokenizers start a new token at such a space

# A token id and the mark that follows it in the text of a group.
ID_TEXT = {mark: np.array([f"{i}{mark}" for i in range(1 << 16)], "S6") for mark in ",|;\n"}


def _byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenPair:
    """Both tokenizers, and the bytes of each of their tokens.

    Texts are taken word by word; a word is what stands between two single
    spaces. Words are remembered until they are more than ``most_words``; then
    only those met again since the last time are.
    """

    def __init__(self, byte_level: str, pieces: bytes, most_words: int = 200_000) -> None:
        self.byte_level = Tokenizer.from_str(byte_level)
        self.byte_level.encode_special_tokens = True  # their names in a text are ordinary text
        self.pieces = SentencePieceProcessor(model_proto=pieces)
        alphabet = _byte_level_alphabet()
        names = {i: t for t, i in self.byte_level.get_vocab().items()}
        special = self.byte_level.get_added_tokens_decoder()
        self.first_bytes = [
            names.get(i, "").encode() if i in special else bytes(map(alphabet.__getitem__, names.get(i, ""))) for i in range(max(names) + 1)
        ]
        model = self.pieces
        self.second_bytes = [
            bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())
        ]
        self.first_sizes, self.second_sizes = (np.fromiter(map(len, spelled), np.int64) for spelled in (self.first_bytes, self.second_bytes))
        self.most_words = most_words
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, tuple | None] = {}
        self.again: dict[str, tuple | None] = {}

    def align(self, words: list[str]) -> dict[str, tuple | None]:
        """The groups of every word: their text, the tokens of each tokenizer, and the linked pairs.

        The text is ``a1,a2|b1;a3|b2,b3`` with the ids of both tokenizers in
        order; ids are below 65,536. A pair is the first id times 2^32 and the
        second id. None stands for a word that the tokens of one tokenizer do not spell.

        Words go to the tokenizers a thousand at a time with spaces between
        them, but for those with white space at an end. If the tokens do not
        spell such a run, its words follow one by one.
        """
        found: dict[str, tuple | None] = {}
        plain = [word for word in words if not (word[0].isspace() or word[-1].isspace())]
        runs = list(batched(plain, 1000)) + [(word,) for word in words if word[0].isspace() or word[-1].isspace()]
        while runs:
            some, runs = runs[:20], runs[20:]
            texts = [" ".join(run) for run in some]
            firsts = [x.ids for x in self.byte_level.encode_batch_fast([" " + text for text in texts], add_special_tokens=False)]
            seconds = self.pieces.encode(texts, num_threads=1)
            spells = [
                b"".join([self.first_bytes[i] for i in first]) == (" " + text).encode() == b"".join([self.second_bytes[i] for i in second])
                for text, first, second in zip(texts, firsts, seconds, strict=True)
            ]
            good = list(chain.from_iterable(compress(some, spells)))
            first, second = (np.fromiter(chain.from_iterable(compress(ids, spells)), np.int64) for ids in (firsts, seconds))
            found.update(zip(good, self._cut(good, first, second), strict=True))
            for run, spelled in zip(some, spells, strict=True):
                if not spelled:
                    found.update(dict.fromkeys(run) if len(run) == 1 else {})
                    runs += [(word,) for word in run if len(run) > 1]
        return found

    def _cut(self, words: list[str], first: np.ndarray, second: np.ndarray) -> Iterator[tuple]:
        """What ``align`` tells of words that both lists of ids spell, each with a space before it."""
        if not words:
            return
        first_at = dict(zip(np.cumsum(self.first_sizes[first]).tolist(), count(1)))
        second_at = dict(zip(np.cumsum(self.second_sizes[second]).tolist(), count(1)))
        ends = sorted(first_at.keys() & second_at.keys())
        first_ends, second_ends = (np.fromiter(map(at.__getitem__, ends), np.int64, len(ends)) for at in (first_at, second_at))
        word_ends = np.searchsorted(ends, np.cumsum([len(word.encode()) + 1 for word in words])) + 1

        # Both lists of ids in one, group after group.
        first_place = np.arange(len(first)) + np.repeat(np.append(0, second_ends[:-1]), np.diff(first_ends, prepend=0))
        second_place = np.arange(len(second)) + np.repeat(first_ends, np.diff(second_ends, prepend=0))
        text = np.empty(len(first) + len(second), "S6")
        text[first_place], text[second_place] = ID_TEXT[","][first], ID_TEXT[","][second]
        text[first_place[first_ends - 1]] = ID_TEXT["|"][first[first_ends - 1]]
        text[second_place[second_ends - 1]] = ID_TEXT[";"][second[second_ends - 1]]
        last = second_ends[word_ends - 1] - 1
        text[second_place[last]] = ID_TEXT["\n"][second[last]]
        told = text.tobytes().translate(None, b"\0").decode().split("\n")
        pairs = (first[first_ends - 1] << 32 | second[second_ends - 1]).tolist()
        start = 0
        counts = (np.diff(at[word_ends - 1], prepend=0).tolist() for at in (first_ends, second_ends))
        for line, end, n_first, n_second in zip(told, word_ends.tolist(), *counts, strict=False):
            yield line, n_first, n_second, *pairs[start:end]
            start = end

    def by_word(self, texts: list[str | None]) -> tuple[list[list[int]], list[tuple | None]]:
        """Every text as places in a list of words, and what ``align`` tells of these words."""
        number: dict[str, int] = {}
        places = [[number.setdefault(word, len(number)) for word in BETWEEN_WORDS.split(text)] if text else [] for text in texts]
        met = {word: self.known[word] for word in number if word in self.known}
        new = [word for word in number if word not in met]
        fresh = self.align(new)
        found = [met[word] if word in met else fresh[word] for word in number]
        self.again.update(met)
        if len(self.known) + len(fresh) > self.most_words:
            self.known, self.again = self.again, {}
        self.known.update(fresh)
        return places, found


@lru_cache(maxsize=2)
def _token_pair(byte_level: str, pieces: bytes) -> TokenPair:
    return TokenPair(byte_level, pieces)


def _on_tasks(docs: DataFrame, byte_level_file: str, piece_file: str) -> Callable[[], TokenPair]:
    """A function that gives the tokenizers inside a task; the files are read on the driver and sent along."""
    with open(byte_level_file, encoding="utf-8") as first, open(piece_file, "rb") as second:
        sent = docs.sparkSession.sparkContext.broadcast((first.read(), second.read()))
    return lambda: _token_pair(*sent.value)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """The documents of batches (doc_id, text) in blocks of about BLOCK_CHARS or one long text."""
    for batch in batches:
        before = np.cumsum(np.asarray(pc.utf8_length(batch.column(1)).fill_null(0)))
        cuts = [0, *(np.flatnonzero(np.diff(before // BLOCK_CHARS)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if end > start:
                yield batch.column(0).slice(start, end - start), batch.column(1).slice(start, end - start).to_pylist()


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """The groups of both tokenizers' tokens for every document (doc_id, text).

    Returns doc_id and groups, an array of (first, second) with the ids of each
    tokenizer. It is empty for a null or empty text, and for one that either
    tokenizer alters.
    """
    tokenizers = _on_tasks(docs, byte_level_file, piece_file)
    kind = pa.list_(pa.struct([("first", pa.list_(pa.int32())), ("second", pa.list_(pa.int32()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _blocks(batches):
            for i, text in enumerate(texts):
                words = BETWEEN_WORDS.split(text) if text else []
                known = tokenizers().align(list(dict.fromkeys(words)))
                parts = [known[word] for word in words]
                told = [group.split("|") for part in parts for group in part[0].split(";")] if None not in parts else []
                groups = [{name: [int(i) for i in ids.split(",")] for name, ids in zip(("first", "second"), group, strict=True)} for group in told]
                yield pa.RecordBatch.from_arrays([ids.slice(i, 1), pa.array([groups], kind)], ["doc_id", "groups"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, groups array<struct<first:array<int>,second:array<int>>>")


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sums of consecutive runs of ``values`` that end before ``ends``."""
    return np.diff(np.append(0, np.cumsum(values))[np.append(0, ends)])


BLOCK_COLUMNS = {
    "n_a": "long",
    "n_b": "long",
    "groups_sha256": "string",
    "words": "int",  # places of the words of all documents, one after another
    "document_ends": "int",  # where each document's words end
    "links": "int",  # places in pairs of the links of all distinct words
    "word_ends": "int",  # where each distinct word's links end
    "pairs": "long",  # distinct linked pairs: the first id times 2^32 and the second id
    "times": "long",  # how many links of the block's documents have each pair
}


def _linked_blocks(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Blocks of documents with what BLOCK_COLUMNS says of each, as arrays."""
    tokenizers = _on_tasks(docs, byte_level_file, piece_file)
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}

    def block(ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
        places, words = tokenizers().by_word(texts)
        wrong = {i for i, word in enumerate(words) if word is None}
        if wrong:
            places = [[] if wrong.intersection(place) else place for place in places]
            words = [word or ("", 0, 0) for word in words]
        names = [word[0] for word in words]
        digests = [hashlib.sha256(";".join(map(names.__getitem__, place)).encode()).hexdigest() if place else "" for place in places]
        flat = np.fromiter(chain.from_iterable(places), np.int64)
        document_ends = np.cumsum([len(place) for place in places])
        tokens = (np.array([word[side] for word in words], np.int64) for side in (1, 2))
        coded = pa.array([pair for word in words for pair in word[3:]], pa.int64()).dictionary_encode()
        word_ends = np.cumsum([len(word) - 3 for word in words])
        uses = np.repeat(np.bincount(flat, minlength=len(words)), np.diff(word_ends, prepend=0))
        times = np.zeros(len(coded.dictionary), np.int64)
        np.add.at(times, coded.indices.to_numpy(), uses)
        columns = [*(_sums(n[flat], document_ends) for n in tokens), digests, flat, document_ends, coded.indices, word_ends, coded.dictionary, times]
        arrays = [ids, *(pa.array(c).cast(kinds[kind]) for c, kind in zip(columns, BLOCK_COLUMNS.values(), strict=True))]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a) for a in arrays]
        return pa.RecordBatch.from_arrays(lists, ["doc_id", *BLOCK_COLUMNS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # millions of small objects, none in a cycle
        try:
            for ids, texts in _blocks(batches):
                yield block(ids, texts)
        finally:
            gc.enable()
            tokenizers().forget()  # the worker may wait long for its next task

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join(f"{name} array<{kind}>" for name, kind in {"doc_id": key, **BLOCK_COLUMNS}.items())
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def link_counts(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How well each document's tokens fit those of the other tokenizer, by links of all documents.

    A pair's count is how often it is linked in all of ``docs`` (doc_id, text).
    Returns a row per row: doc_id, n_a and n_b (tokens), n_groups, n_links,
    n_best (links whose count is the highest that their second id has with any
    first id), count_sum (over its links) and groups_sha256 (of the groups as
    ``TokenPair.align`` writes them). Texts that are null, empty or altered by a tokenizer
    have zeros and an empty groups_sha256.

    Counts are summed per block of documents before they meet, and come back to
    a block once for each of its distinct pairs.
    """
    numbered = _linked_blocks(docs, byte_level_file, piece_file).withColumn("block", F.monotonically_increasing_id())
    blocks = stored(numbered, "token-blocks", large_rows=True)
    seen = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "seen")).select("block", "place", "seen.pairs", "seen.times")
    totals = stored(seen.groupBy("pairs").agg(F.sum("times").alias("total")), "pair-counts")
    second = F.col("pairs").bitwiseAND((1 << 32) - 1)
    highest = totals.groupBy(second.alias("second")).agg(F.max("total").alias("highest"))
    totals = totals.withColumn("second", second).join(highest, "second").select("pairs", "total", (F.col("total") == F.col("highest")).alias("best"))
    known = seen.join(totals, "pairs").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("place", "total", "best"))).alias("known"))
    rows = blocks.select("block", "doc_id", "n_a", "n_b", "groups_sha256", "words", "document_ends", "links", "word_ends").join(known, "block", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, n_a, n_b, digests, words, document_ends, links, word_ends, known = (c[row].values for c in batch.columns[1:])
                columns = [np.zeros(len(ids), np.int64)] * 3
                if known is not None:
                    _, total, best = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in known.flatten())
                    links = links.to_numpy()
                    by_word = (_sums(x[links], word_ends) for x in (np.ones_like(total), best, total))
                    columns = [_sums(x[words], document_ends) for x in by_word]
                n_links, n_best, count_sum = map(pa.array, columns)
                yield pa.RecordBatch.from_arrays([ids, n_a, n_b, n_links, n_links, n_best, count_sum, digests], names)

    key = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    schema = ", ".join(f"{name} {kind}" for name, kind in zip(names, [key, *["long"] * 6, "string"], strict=True))
    return rows.mapInArrow(run, schema)
