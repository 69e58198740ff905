"""Documents linked by the Jaccard similarity of their three-word shingle sets.

The join is exact. Two sets of s and t shingles are linked if they differ in at
most (s + t) / 19 shingles, which is a similarity of 0.9 or more. Sets are
taken by bands of size. In a band every set is dealt into one part more than
linked sets can differ in, so linked sets agree in a whole part: the sets that
do form a tile, and only they are compared. Each set has a bitmap in which every
shingle flips one bit; bitmaps cannot differ in more bits than the sets do in
shingles, so most pairs are ruled out by counting bits, and the rest is
compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.bitmaps import bitmaps, possible_pairs
from rivulet.llm.neardup import linked_classes
from rivulet.llm.storage import stored
from rivulet.llm.words import SPACED_CHARS, chunks, mix, shingles

WORDS = 3
SIMILARITY = 0.9
EMPTY_DEPTH = 3
BITS = 1  # per shingle; linked sets differ in so few that hardly any flips undo each other


def band_starts(largest: int) -> np.ndarray:
    """The least size of each band, up to the first beyond ``largest``; a band ends a quarter above its start."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, starts[-1] * 5 // 4))
    return np.array(starts)


def _sets(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles, sorted: (text index, shingle hash), and how many each text has."""
    of, hashed, _ = shingles(data, at, WORDS, SPACED_CHARS)
    order = np.lexsort((hashed, of))
    of, hashed = of[order], hashed[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (hashed[1:] != hashed[:-1])
    return of[new], hashed[new], np.bincount(of[new], minlength=len(at) - 1)


def _part_keys(hashed: np.ndarray, start: np.ndarray, size: np.ndarray, parts: np.ndarray, seed: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(set, key) for every part of every set; equal parts of sets with equal ``seed`` have equal keys.

    Set i has ``size[i]`` shingles from ``start[i]`` on and ``parts[i]`` parts.
    Sets that agree in an empty part say little, so the whole set is dealt anew
    in its place, and once more if a part is empty again.
    """
    of = np.repeat(np.arange(len(size)), size)
    mine = hashed[np.arange(len(of)) + np.repeat(start - np.append(0, np.cumsum(size)[:-1]), size)]
    mixed = mix(mine ^ seed[of])
    first = np.append(0, np.cumsum(parts))
    slot = first[of] + ((mixed >> np.uint64(32)) * parts[of].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    content = np.zeros(first[-1], np.uint64)
    np.add.at(content, slot, mix(mixed))
    owner = np.repeat(np.arange(len(size)), parts)
    place = (np.arange(first[-1]) - first[owner]).astype(np.uint64)
    key = mix(content ^ mix(seed[owner] + place + np.uint64(1)))
    empty = np.flatnonzero(np.bincount(slot, minlength=first[-1]) == 0) if depth else []
    if len(empty):
        again, more = _part_keys(hashed, *(x[owner[empty]] for x in (start, size, parts)), key[empty], depth - 1)
        full = np.delete(np.arange(first[-1]), empty)
        owner, key = np.concatenate([owner[full], owner[empty][again]]), np.concatenate([key[full], more])
    return owner, key


def tile_keys(hashed: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(set, tile key) in rising order of sets; any two linked sets share a tile.

    ``hashed`` holds the sets one after another, ``size`` their sizes. A set is
    in the band of its size, and also in the one below if it can be linked with
    the greatest sets there.
    """
    starts = band_starts(int(size.max(initial=0)))
    start = np.append(0, np.cumsum(size)[:-1])
    home = np.searchsorted(starts, size, "right") - 1
    below = np.flatnonzero((home > 0) & (-(-9 * size // 10) < starts[np.maximum(home, 0)]) & (size > 0))
    own = np.flatnonzero(size > 0)
    of, band = np.concatenate([own, below]), np.concatenate([home[own], home[below] - 1])
    parts = (starts[band + 1] - 1) // 9 + 1
    found, keys = _part_keys(hashed, start[of], size[of], parts, mix(band.astype(np.uint64)), EMPTY_DEPTH)
    order = np.argsort(of[found], kind="stable")
    return of[found][order], keys[order]


def _sign(docs: DataFrame) -> DataFrame:
    """node, size, bitmap and tile keys of every row of ``docs`` (doc_id, node, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, at in chunks(batch.column(2)):
                _, hashed, size = _sets(data, at)
                of, keys = tile_keys(hashed, size)
                ends = pa.array(np.searchsorted(of, np.arange(len(size) + 1)).astype(np.int32))
                lists = pa.ListArray.from_arrays(ends, pa.array(keys.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, len(size)) for c in (0, 1)), pa.array(size), pa.array(bitmaps(hashed, size, BITS), pa.binary()), lists],
                    ["doc_id", "node", "size", "bitmap", "tiles"],
                )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "node", "text").mapInArrow(run, f"doc_id {key}, node long, size long, bitmap binary, tiles array<long>")


def shared_tiles(tiles: DataFrame) -> DataFrame:
    """The rows of ``tiles`` (node, tile) whose tile has several nodes, with the tile's least node.

    Copies agree in many parts, so tiles with the same members become one, named
    by a hash of them. Rows are shuffled by tile once.
    """
    tile = Window.partitionBy("tile")
    members = [F.count(F.lit(1)).over(tile), F.bit_xor("node").over(tile), F.bit_xor(F.xxhash64("node")).over(tile)]
    named = tiles.select("node", F.min("node").over(tile).alias("least"), members[0].alias("n"), F.xxhash64(*members).alias("tile"))
    return named.where("n > 1").select("tile", "node", "least").distinct()


def linked_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of ``texts`` (node, text) whose shingle sets have a Jaccard similarity of 0.9 or more."""
    with_text = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def sets(column: pa.Array) -> Iterator[np.ndarray]:
        for _, data, at in chunks(column):
            _, hashed, size = _sets(data, at)
            yield from np.split(hashed, np.cumsum(size)[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                linked = []
                for x, y in zip(sets(part.column(2)), sets(part.column(3)), strict=True):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * both >= 90 * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return with_text.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def jaccard_components(docs: DataFrame) -> DataFrame:
    """For every document (doc_id, text) its number of shingles and the least doc_id that links lead to.

    Words are parted by white space and compared without the case of A to Z. A
    set holds the distinct runs of three words; a shorter text is one run. Two
    documents are linked if their sets have a Jaccard similarity of 0.9 or more.
    Returns doc_id, n_shingles and component_id, a row per row. Documents
    without words, null ones too, have no shingles and are linked with nothing.
    A row without a doc_id takes the component_id of those it is linked with.

    Equal texts are one node. Each set of a tile first meets the tile's least
    one, which joins most groups; sets of a tile that are still in different
    components then meet their likeliest partners, until that finds no new
    link, and last all others that their bitmaps allow.
    """
    signed = stored(_sign(docs.withColumn("node", F.xxhash64("text")).select("doc_id", "node", "text")), "signed-sets")
    distinct = signed.where("size > 0").groupBy("node").agg(F.first("tiles").alias("tiles"))
    tiles = stored(shared_tiles(distinct.select("node", F.explode("tiles").alias("tile"))), "tiles")
    nodes = stored(tiles.select("node").distinct(), "set-nodes")
    sets = stored(signed.select("node", "size", "bitmap").join(nodes, "node", "left_semi").dropDuplicates(["node"]), "sets")
    texts = docs.select(F.xxhash64("text").alias("node"), "text").join(nodes, "node", "left_semi")
    texts = stored(texts.dropDuplicates(["node"]), "set-texts")
    pairs = tiles.where("least < node").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(linked_pairs(possible_pairs(pairs, sets, SIMILARITY), texts), "set-links")
    labels = linked_classes(tiles, sets, links, SIMILARITY, lambda pairs: linked_pairs(pairs, texts))

    rows = signed.select("doc_id", "node", F.col("size").alias("n_shingles")).join(labels, "node", "left")
    alone = F.col("n_shingles") == 0
    rows = rows.withColumn("label", F.coalesce("label", "node"))
    least = rows.where(~alone).groupBy("label").agg(F.min("doc_id").alias("least"))
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("least"))
    return rows.join(least, "label", "left").select("doc_id", "n_shingles", component.alias("component_id"))
