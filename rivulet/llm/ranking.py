"""Ranked word search over all documents, by range maxima of posting lists.

A segment is a few thousand documents with their posting lists: per word, the
documents that hold it and the word's impact on each. For an item, the sum over
its words of the greatest impact within a range of documents bounds every score
there. Ranges are taken best first; each is split at the document of its
greatest impact, which is scored, until no range can reach the best list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import stored
from rivulet.llm.words import chunks, lower_words, word_array

SEGMENT = 4096
RANGES = 256  # ranges split at a time
PASS_BYTES = 32 << 20


def _term_counts(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """doc_id, how many words each document has, and how often each of ``terms`` it holds occurs (places in ``terms``)."""
    sent = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, at in chunks(batch.column(1)):
                words, counts = lower_words(data, at)
                found = pc.index_in(words, value_set=sent.value).fill_null(-1).to_numpy()
                text = np.repeat(np.arange(len(counts)), counts)[found >= 0]
                key, times = np.unique(text * len(sent.value) + found[found >= 0], return_counts=True)
                ends = np.searchsorted(key, np.arange(len(counts) + 1) * len(sent.value)).astype(np.int32)
                lists = (pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (key % max(1, len(sent.value)), times))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)), pa.array(counts.astype(np.int64)), *lists], ["doc_id", "n", "terms", "times"]
                )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, n long, terms array<int>, times array<int>")


class Segment:
    """Posting lists of some documents, with the greatest impact of every range of postings.

    ``document``, ``term`` and ``impact`` describe one posting each. Level j of
    the table holds the posting of the greatest impact among 2^j postings in a
    row; two overlapping runs cover any range of one list.
    """

    def __init__(self, documents: int, terms: int, document: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        order = np.lexsort((document, term))
        self.documents, self.document, self.impact = documents, document[order], impact[order]
        self.start = np.searchsorted(term[order], np.arange(terms + 1))
        # Impact and place in one number, so that the greater one is the posting wanted.
        self.bits = max(1, int(len(order)).bit_length())
        level = self.impact << self.bits | np.arange(len(order))
        self.levels = [level]
        while 1 << len(self.levels) <= np.diff(self.start).max(initial=0):
            half = 1 << (len(self.levels) - 1)
            level = level.copy()
            np.maximum(level[:-half], self.levels[-1][half:], out=level[:-half])
            self.levels.append(level)
        self.table = np.stack(self.levels)

    def greatest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For ranges of postings [low, high) of one list each: impact and place of the greatest, 0 for an empty range."""
        size = high - low
        level = np.frexp(np.maximum(size, 1))[1] - 1
        last = np.maximum(high - (1 << level), 0)
        low = np.minimum(low, self.table.shape[1] - 1)
        return np.where(size > 0, np.maximum(self.table[level, low], self.table[level, last]), 0)

    def search(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores above 0 of at least ``least``, the ``k`` best among them, for an item of ``terms``."""
        terms = terms[self.start[terms + 1] > self.start[terms]]
        none = np.zeros(0, np.int64)
        if not len(terms):
            return none, none
        # For each term, how many of its postings lie before each document.
        before = np.zeros((len(terms), self.documents + 1), np.int64)
        for row, t in zip(before, terms, strict=True):
            row[self.document[self.start[t] : self.start[t + 1]] + 1] = 1
        before = np.cumsum(before, axis=1) + self.start[terms][:, None]
        rows = np.arange(len(terms))[:, None]
        place = (1 << self.bits) - 1

        def bounded(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
            """Ranges of documents [left, right) with their bound and the document of the greatest impact."""
            best = self.greatest(before[rows, left], before[rows, right])
            return left, right, (best >> self.bits).sum(axis=0), self.document[best.max(axis=0) & place]

        open_ = bounded(np.zeros(1, np.int64), np.full(1, self.documents))
        found, scores = none, none
        least = max(least, 1)
        while len(open_[0]):
            going = np.flatnonzero(open_[2] >= least)
            if len(going) > RANGES:
                going = going[np.argpartition(-open_[2][going], RANGES)]
            now, later = going[:RANGES], going[RANGES:]
            left, right, _, split = (x[now] for x in open_)
            # A single document's bound is its score.
            _, _, score, _ = bounded(split, split + 1)
            found, scores = np.append(found, split), np.append(scores, score)
            if len(scores) >= k:
                kept = scores >= np.partition(scores, -k)[-k]
                found, scores = found[kept], scores[kept]
                least = max(least, int(scores.min()))
            halves = np.append(left, split + 1), np.append(split, right)
            some = halves[0] < halves[1]
            fresh = bounded(halves[0][some], halves[1][some])
            open_ = tuple(np.append(old[later], new) for old, new in zip(open_, fresh, strict=True))
        return found[scores >= least], scores[scores >= least]


def _search_segments(counted: DataFrame, asked: list[np.ndarray], weight: np.ndarray, documents: int, words: int, k: int) -> DataFrame:
    """item (its place in ``asked``), doc_id and score: each task's ``k`` best documents of every item."""
    sent = counted.sparkSession.sparkContext.broadcast((asked, weight))
    key = counted.schema["doc_id"].dataType.simpleString()
    best_first = [("score", "descending"), ("doc_id", "ascending")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight = sent.value
        best: dict[int, pa.Table] = {}
        least = np.zeros(len(asked), np.int64)
        for batch in batches:
            for at in range(0, len(batch), SEGMENT):
                part = batch.slice(at, SEGMENT)
                n, terms, times = part.column(1).to_numpy(), part.column(2), part.column(3).flatten().to_numpy().astype(np.int64)
                document = np.repeat(np.arange(len(part)), np.diff(terms.offsets))
                length = 50 + 50 * n * documents // words
                term = terms.flatten().to_numpy()
                impact = weight[term] * (1_000_000_000 * times // (1000 * times + 20 * length[document]))
                segment = Segment(len(part), len(weight), document, term, impact)
                for i, wanted in enumerate(asked):
                    place, score = segment.search(wanted, k, int(least[i]))
                    if len(place):
                        found = pa.table({"doc_id": part.column(0).take(pa.array(place)), "score": pa.array(score)})
                        found = pa.concat_tables([best[i], found]) if i in best else found
                        best[i] = found.take(pc.sort_indices(found, sort_keys=best_first)[:k]).combine_chunks()
                        if len(best[i]) == k:
                            least[i] = best[i]["score"][-1].as_py()
        for i, found in best.items():
            yield from found.add_column(0, "item", pa.array(np.full(len(found), i))).to_batches()

    return counted.select("doc_id", "n", "terms", "times").mapInArrow(run, f"item long, doc_id {key}, score long")


def _rank_pass(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``rank_documents`` for items whose words fit on the driver."""
    spark = docs.sparkSession
    words = items.select("item_id", F.explode(word_array(F.col("text"))).alias("word")).distinct()
    rows = words.groupBy("item_id").agg(F.sort_array(F.collect_list("word")).alias("words")).collect()
    names = sorted({w for row in rows for w in row["words"]})
    number = {w: i for i, w in enumerate(names)}
    asked = [np.array([number[w] for w in row["words"]], np.int64) for row in rows]

    counted = stored(_term_counts(docs, pa.array(names, pa.string()).cast(pa.binary())).where("n > 0"), "term-counts")
    size = counted.agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("words")).first()
    holding = {r["term"]: r["count"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    documents = size["documents"]
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(names))], np.int64)

    found = _search_segments(counted, asked, weight, documents, size["words"] or 1, k)
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    ids = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The ``k`` documents (doc_id, text) that score highest for the words of every item (item_id, text).

    With N documents that have words, L words in all of them, n in a document,
    df documents that hold a word and tf times that it occurs in one, a word
    weighs w = floor(1000 ln((2N + 2) / (2 df + 1))) and adds
    w * (10^9 tf div (1000 tf + 20 m)) to a document's score, where
    m = 50 + 50 n N div L. Every distinct word of an item counts once.

    Returns item_id, rank (from 1), doc_id and score; equal scores rank by
    smaller doc_id, null last. Scores of 0 are left out, so an item without
    words or hits has no rows. Rows that share an item_id are one item; every
    row of ``docs`` is a document of its own. Items are taken in passes over the
    documents of about ``pass_bytes`` of text, which bounds what each task is sent.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // pass_bytes) or 1
    dealt = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    ranked = _rank_pass(docs, items.where(dealt == 0), k)
    for turn in range(1, passes):
        ranked = ranked.union(_rank_pass(docs, items.where(dealt == turn), k))
    return ranked
