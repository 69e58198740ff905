"""Sum-of-squares packing of tokenized documents into fixed-length sequences."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm.language import slices
from rivulet.llm.storage import stored

CAPACITY = 4096
END_ID = 1
MARK_AFTER_WORD = r"([A-Za-z0-9])([.,;:!?])(\s|$)"
PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long"


class WordTokens:
    """Token ids by white-space separated word, each distinct word encoded once.

    For vocabularies that ignore the case of letters and never join text across
    white space or a letter and the mark after it. Words are remembered until
    they are more than ``most_words``; then only those met again since the last
    time are.
    """

    def __init__(self, vocabulary: str, most_words: int = 400_000) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.most_words = most_words
        self._known = pa.array([], pa.large_string())  # an Arrow array takes a tenth of the memory of a dict of Python strings
        self._again = np.zeros(0, bool)  # which words were met again
        self._ids, self._ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)  # ids of all words in a row, and where each word's end

    def _keep(self, numbers: np.ndarray) -> None:
        """Remember no others than the known words with these numbers."""
        kept = self._tokens_of(numbers)
        self._known, self._again = self._known.take(pa.array(numbers)), np.zeros(len(numbers), bool)
        self._ids, self._ends = kept.values.to_numpy(), kept.offsets.to_numpy()

    def _tokens_of(self, numbers: np.ndarray) -> pa.LargeListArray:
        return pa.LargeListArray.from_arrays(self._ends, self._ids).take(pa.array(numbers, pa.int64()))

    def _learn(self, words: pa.Array, barred: int) -> None:
        """Encode new words, a thousand at once with a bar between them; the last ``barred`` ones, which hold a bar, one by one."""
        names = words.to_pylist()
        plain = len(names) - barred
        runs = [" | ".join([*names[i : min(i + 1000, plain)], ""]) for i in range(0, plain, 1000)]
        texts = runs + names[plain:]
        few = (texts[i : i + 10] for i in range(0, len(texts), 10))  # the tokenizer's own results are many times as large as the ids
        found = [x.ids for part in few for x in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found[: len(runs)]), np.uint32)
        bars = np.flatnonzero(ids == self.tokenizer.encode("|", add_special_tokens=False).ids[0])
        sizes = np.concatenate([np.diff(bars, prepend=-1) - 1, np.array([len(x) for x in found[len(runs) :]], np.int64)])
        rest = np.fromiter(chain.from_iterable(found[len(runs) :]), np.uint32)
        self._known = pa.concat_arrays([self._known, words])
        self._again = np.append(self._again, np.zeros(len(words), bool))
        self._ids = np.concatenate([self._ids, np.delete(ids, bars), rest])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """The number of every word; -1 for those not known."""
        return pc.index_in(words, value_set=self._known).fill_null(-1).to_numpy().astype(np.int64)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text."""
        apart = pc.replace_substring_regex(texts.cast(pa.large_string()), MARK_AFTER_WORD, r"\1 \2\3")
        words = pc.ascii_split_whitespace(apart)
        ends = np.asarray(words.offsets) - words.offsets[0].as_py()
        words = words.flatten()
        # Names of special tokens hold a bar and are written in lower case.
        kinds = pc.if_else(pc.match_substring(words, "|"), words, pc.ascii_lower(words)).dictionary_encode()
        names = kinds.dictionary
        number = self._numbers(names)
        self._again[number[number >= 0]] = True
        if len(self._known) + len(names) > self.most_words:
            self._keep(np.flatnonzero(self._again))
            number = self._numbers(names)
        new = np.flatnonzero(number < 0)
        barred = pc.match_substring(names.take(pa.array(new)), "|").to_numpy(zero_copy_only=False)
        new = np.concatenate([new[~barred], new[barred]])
        number[new] = len(self._known) + np.arange(len(new))
        self._learn(names.take(pa.array(new)), int(barred.sum()))
        found = self._tokens_of(number[np.asarray(kinds.indices)])
        ids, at = found.values.to_numpy(), found.offsets.to_numpy()[ends]
        for a, b in zip(at[:-1], at[1:], strict=True):
            yield ids[a:b]


@lru_cache(maxsize=2)
def _tokens_of(vocabulary: str) -> WordTokens:
    return WordTokens(vocabulary)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize documents and cut those longer than ``capacity``.

    A document is the ids of its text and END_ID; a null text is empty. One row
    per piece: doc_id, piece (from 0), start, length and ids_crc32 (of the ids
    as little-endian unsigned 32-bit integers). The vocabulary file is read on
    the driver and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens_of(vocabulary.value)
        for batch in batches:
            for part in slices(batch, 1, 2_000_000, 1000):
                rows = []
                for i, ids in enumerate(tokens.encode(part.column(1).fill_null(""))):
                    ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        cut = ids[start : start + capacity]
                        rows.append((i, piece, start, len(cut), zlib.crc32(cut.tobytes())))
                of, *columns = (np.array(c, np.int64) for c in zip(*rows, strict=True))
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(of)), *(pa.array(c).cast(k) for c, k in zip(columns, kinds, strict=True))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )
        pa.default_memory_pool().release_unused()  # the process lives on for other tasks

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, {PIECE_SCHEMA}")


def sum_of_squares_bins(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place items, largest first, into bins: (bin number, offset in the bin) of every item.

    With N(g) open bins that have a gap of g, each item goes where the sum of
    N(g) squared over all gaps becomes smallest, a new bin included; of equal
    choices the tightest wins. Full bins have no gap and do not count.
    """
    open_bins = np.zeros(capacity + 1, np.int64)
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    place, offset, made = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), 0
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        # Change of the sum, less 2 and halved, for bins with gap size, size + 1, ..., and for a new one.
        change = open_bins[: capacity - size + 1] - open_bins[size:]
        change[0] -= 1 - open_bins[0]
        change[open_bins[size:] == 0] = np.iinfo(np.int64).max
        change[-1] = open_bins[capacity - size] if size < capacity else -1
        gap = size + int(change.argmin())
        if gap == capacity:
            bin_, made = made, made + 1
        else:
            bin_ = by_gap[gap].pop()
            open_bins[gap] -= 1
        place[i], offset[i] = bin_, capacity - gap
        if gap > size:
            by_gap[gap - size].append(bin_)
            open_bins[gap - size] += 1
    return place, offset


def _pack(items: DataFrame, capacity: int, per_group: int) -> DataFrame:
    """Add bin_group, bin and bin_offset to ``items`` (length and a unique item id)."""
    groups = max(1, -(-items.count() // per_group))

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "item"], ascending=[False, True], ignore_index=True)
        frame["bin"], frame["bin_offset"] = sum_of_squares_bins(frame["length"].to_numpy(), capacity)
        return frame

    items = items.withColumn("bin_group", F.pmod(F.xxhash64("item"), F.lit(groups)))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in items.schema)
    return items.groupBy("bin_group").applyInPandas(run, f"{schema}, bin long, bin_offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, per_group: int = 50_000) -> DataFrame:
    """Pack tokenized documents into as few sequences of ``capacity`` tokens as the method finds.

    Pieces are dealt by hash into groups of about ``per_group``, each packed by
    itself. The sequences that a group leaves unfilled are items of a second
    packing, so that groups share their rests. One row per piece: the columns
    of ``token_pieces``, sequence_id and offset. No documents give no rows.
    """
    pieces = token_pieces(docs, tokenizer_file, capacity).withColumn("item", F.xxhash64("doc_id", "piece", "ids_crc32"))
    packed = _pack(stored(pieces, "pieces"), capacity, per_group)
    packed = packed.withColumn("bin", F.col("bin") * (1 << 32) + F.col("bin_group")).drop("bin_group", "item")
    packed = stored(packed, "packed")

    level = packed.groupBy("bin").agg(F.sum("length").alias("length")).where(F.col("length") < capacity)
    second = _pack(level.withColumnRenamed("bin", "item"), capacity, per_group).select(
        F.col("item").alias("bin"),
        (-1 - F.col("bin") * (1 << 32) - F.col("bin_group")).alias("joint"),
        F.col("bin_offset").alias("shift"),
    )
    return packed.join(second, "bin", "left").select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        F.coalesce("joint", "bin").alias("sequence_id"),
        (F.col("bin_offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
