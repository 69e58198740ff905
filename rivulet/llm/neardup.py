"""Near-duplicate documents by BagMinHash signatures of five-word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.bitmaps import bitmaps, pairs_across_classes, possible_pairs
from rivulet.llm.storage import stored
from rivulet.llm.words import chunks, mix, shingles

SIMILARITY = 0.8
WORDS = 5
BANDS, ROWS = 24, 5
SIGNATURE = BANDS * ROWS


def _bags(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles: (text index, 48-bit shingle hash, times it occurs), and words of every text."""
    of, hashed, words = shingles(data, at, WORDS)
    key = np.sort((of.astype(np.uint64) << np.uint64(48)) | (hashed >> np.uint64(16)))
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(key)), bool), key[1:] != key[:-1]]))
    times = np.diff(np.append(first, len(key)))
    key = key[first]
    return (key >> np.uint64(48)).astype(np.int64), key & np.uint64((1 << 48) - 1), times, words


def bag_minhash(of: np.ndarray, shingle: np.ndarray, times: np.ndarray, texts: int, size: int = SIGNATURE) -> np.ndarray:
    """Signatures whose components agree with the chance of the bags' weighted Jaccard similarity.

    The weight axis of every shingle is cut at 1, 2, 4, 8, ...; each band between
    two cuts has its own Poisson process with a rate equal to the band's width.
    Its points have a component of the signature and a whole weight within the
    band, and count for bags in which the shingle has at least that weight. A
    component keeps its earliest point. Points come in order, and a process ends
    as soon as its next point is later than all components of its text, so most
    shingles need a single point.
    """
    out = np.full(texts * size, np.inf)
    parts = []
    low, width = 0, 1
    while len(reach := np.flatnonzero(times > low)):
        parts.append((reach, np.full(len(reach), low), np.full(len(reach), width)))
        low, width = low + width, low + width
    if not parts:
        return out.reshape(texts, size).astype(np.float32)
    which, low_, width_ = (np.concatenate(p) for p in zip(*parts, strict=True))
    text, weight = of[which], times[which]
    state = mix(shingle[which] + mix(low_.astype(np.uint64) + np.uint64(1)))
    time = np.zeros(len(which))
    step = np.uint64(0x9E3779B97F4A7C15)
    while len(text):
        state = state + step
        drawn = mix(state)
        time = time - np.log(((drawn >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / width_
        drawn = mix(drawn ^ step)
        slot = text * size + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        level = low_ + 1 + ((drawn >> np.uint64(32)) * width_.astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        counts = level <= weight
        np.minimum.at(out, slot[counts], time[counts])
        going = time < out.reshape(texts, size).max(axis=1)[text]
        text, weight, state, time, low_, width_ = (x[going] for x in (text, weight, state, time, low_, width_))
    return out.reshape(texts, size).astype(np.float32)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of ROWS components; equal bands give equal keys."""
    bits = signatures.view(np.uint32).reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    weights = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).reshape(BANDS, ROWS) | np.uint64(1)
    return mix((mix(bits + np.uint64(1)) * weights).sum(axis=2, dtype=np.uint64)).view(np.int64)


def sign_texts(texts: DataFrame) -> DataFrame:
    """node, shingles, their bitmap and band keys of every text (node, text) that has words.

    A shingle that occurs n times counts as n different ones.
    """
    names = ["node", "size", "bitmap", "bands"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, at in chunks(batch.column(1)):
                of, shingle, times, words = _bags(data, at)
                full = np.flatnonzero(words)
                if not len(full):
                    continue
                signed = bag_minhash(of, shingle, times, len(at) - 1)[full]
                before = np.repeat(np.cumsum(times) - times, times)
                single = mix(np.repeat(shingle, times) + mix((np.arange(times.sum()) - before).astype(np.uint64)))
                size = np.bincount(of, times, minlength=len(at) - 1).astype(np.int64)
                maps = pa.array(bitmaps(single, size), pa.binary()).take(pa.array(full))
                keys = band_keys(signed)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1) * BANDS, pa.int32()), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(full + first)), pa.array(size[full]), maps, lists], names)

    return texts.select("node", "text").mapInArrow(run, "node long, size long, bitmap binary, bands array<long>")


def _overlap(a: np.ndarray, na: np.ndarray, b: np.ndarray, nb: np.ndarray) -> float:
    """Weighted Jaccard similarity of two bags with sorted distinct keys."""
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    both = np.minimum(na[i], nb[j]).sum()
    return both / max(1, na.sum() + nb.sum() - both)


def verify_pairs(pairs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs (a, b, text_a, text_b) whose five-word shingle bags overlap by ``similarity`` or more."""

    def bags(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, data, at in chunks(column):
            of, shingle, times, _ = _bags(data, at)
            cut = np.searchsorted(of, np.arange(len(at)))
            yield from ((shingle[i:j], times[i:j]) for i, j in zip(cut[:-1], cut[1:], strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                alike = [_overlap(*x, *y) >= similarity for x, y in zip(bags(part.column(2)), bags(part.column(3)), strict=True)]
                yield part.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _linked(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts are alike."""
    with_text = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return verify_pairs(with_text, similarity)


def components(edges: DataFrame) -> DataFrame:
    """(node, label) of every node on an edge (a, b): the least node that it is linked to.

    In each pass a node takes the least label around it, and then the label of
    that label; every pass is written to the shared checkpoint folder. Each pass
    reads ``edges`` again, so they should be a stored table.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label"))
    while True:
        labels = stored(labels, "labels")
        around = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(around.withColumnRenamed("a", "node"), "node").select("node", "label", F.least("label", "near").alias("next"))
        lower = stored(lower, "lower")
        if lower.where("next < label").isEmpty():
            return labels
        # The label that changed belongs with the lower one as well, which joins whole groups at once.
        hook = lower.where("next < label").groupBy(F.col("label").alias("root")).agg(F.min("next").alias("hooked"))
        labels = lower.join(hook, F.col("next") == F.col("root"), "left").select("node", F.least("next", "hooked").alias("label"))


def linked_classes(tiles: DataFrame, sets: DataFrame, links: DataFrame, similarity: float, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, label) of every node that has links: ``links`` (a, b) and those that ``compare`` finds among sets of a tile.

    Sets of a tile that are in different classes are compared if their bitmaps
    allow it, all at once where such pairs are few. Where they are many, a set
    first meets its likeliest partner of every class; this repeats, as classes
    grow, until few pairs are left or it finds no new link. Then all others are
    compared, as a likeliest partner that proves too different may hide a true one.
    """
    labels = components(links)
    nearest = True
    while True:
        pairs = stored(pairs_across_classes(tiles, sets, labels, similarity, nearest), "pairs")
        found = stored(compare(pairs), "links")
        joined = not found.isEmpty()
        if joined:
            links = links.union(found)
            labels = components(links)
        if not nearest or pairs.where("more").isEmpty():
            return labels
        nearest = joined


def _labelled_rows(docs: DataFrame, similarity: float) -> DataFrame:
    """doc_id, row, node and label of every row of ``docs`` with a text; rows of a class share a label.

    ``row`` is a hash of doc_id and text, also where doc_id is null.

    Equal texts are one node, named by a 64-bit hash. Nodes that agree in a band
    share a bucket. Each member is compared with the bucket's least one, and the
    links found give a first set of classes. Members of a bucket that are still in
    different classes are then compared as far as their bitmaps allow.
    """
    texts = docs.where(F.col("text").isNotNull()).select(F.xxhash64("text").alias("node"), "text", "doc_id", F.xxhash64("doc_id", "text").alias("row"))
    signed = stored(sign_texts(texts).groupBy("node").agg(*[F.first(c).alias(c) for c in ("size", "bitmap", "bands")]), "signed")
    buckets = signed.select("node", F.explode("bands").alias("tile"))
    shared = buckets.groupBy("tile").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("least")).where("n > 1").drop("n")
    buckets = stored(buckets.join(shared, "tile"), "buckets")
    wanted = texts.join(buckets.select("node").distinct(), "node", "left_semi")
    wanted = stored(wanted.dropDuplicates(["node"]).select("node", "text"), "texts")

    # First every member of a bucket meets the least one, which joins most groups.
    pairs = buckets.where("least < node").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(_linked(stored(possible_pairs(pairs, signed, similarity), "pairs"), wanted, similarity), "links")
    labels = linked_classes(buckets, signed, links, similarity, lambda pairs: _linked(pairs, wanted, similarity))

    return texts.select("doc_id", "row", "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of every document of ``docs`` (doc_id, text; other columns are ignored).

    Documents are linked if their bags of five-word shingles have a weighted
    Jaccard similarity of ``similarity`` or more; a class is everything that
    links connect, and its class_id is its least doc_id. Texts of fewer than five
    words are one shingle. Equal texts share a class, empty ones too; a null text
    is a class by itself. Returns doc_id and class_id, a row per row.
    """
    classes = _labelled_rows(docs, similarity)
    least = classes.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    alone = docs.where(F.col("text").isNull()).select("doc_id", F.col("doc_id").alias("class_id"))
    return classes.join(least, "label").select("doc_id", "class_id").union(alone)


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` of each near-duplicate class, the one with the least doc_id, and all rows without a text.

    A row without a doc_id stands for its class only if no other has one.
    """
    rows = _labelled_rows(docs, SIMILARITY)
    least = rows.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "node")).alias("kept"))
    kept = least.select(F.col("kept.row").alias("_row"), F.col("kept.node").alias("_node"))
    keyed = docs.where(F.col("text").isNotNull()).withColumns({"_row": F.xxhash64("doc_id", "text"), "_node": F.xxhash64("text")})
    found = keyed.join(kept, ["_row", "_node"]).dropDuplicates(["_row", "_node"])
    return found.select(docs.columns).union(docs.where(F.col("text").isNull()))
