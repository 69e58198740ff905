"""Bitmaps of shingle sets, which rule out most pairs without a look at the shingles.

Each shingle flips one bit of its set's bitmap, so two bitmaps cannot differ in
more bits than the sets do in shingles. Sets of s and t shingles have a Jaccard
similarity of j or more only if they differ in at most
(s + t) (1 - j) / (1 + j) shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import stored

BLOCK = 512
FEW_PAIRS = 64  # beside one for each set: so many pairs of two blocks are all compared at once
BITS = 4  # bits of a bitmap per shingle, at least


def _bitmap_bytes(size: np.ndarray, bits: int) -> np.ndarray:
    """Bytes of the bitmap of a set: a power of two of at least 8, with ``bits`` bits or more per shingle."""
    return np.maximum(8, 1 << np.ceil(np.log2(np.maximum(size, 1) * bits / 8)).astype(np.int64))


def bitmaps(hashed: np.ndarray, size: np.ndarray, bits: int = BITS) -> list[bytes]:
    """A bitmap of every set, in which each shingle flips the bit that its hash names.

    The fewer ``bits`` there are per shingle, the more flips undo each other, and
    the more pairs that are slightly too different are let through.
    """
    width = _bitmap_bytes(size, bits)
    first = np.append(0, np.cumsum(width))
    of = np.repeat(np.arange(len(size)), size)
    bit = (hashed & (width[of].astype(np.uint64) * np.uint64(8) - np.uint64(1))).astype(np.int64)
    out = np.zeros(first[-1], np.uint8)
    np.bitwise_xor.at(out, first[of] + (bit >> 3), np.uint8(1) << (bit & 7).astype(np.uint8))
    whole = out.tobytes()
    return [whole[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]


def _narrowed(maps: list[bytes], width: int) -> np.ndarray:
    """Bitmaps as rows of ``width`` bytes; the halves of wider ones are laid over each other, which keeps every flip."""
    rows = np.zeros((len(maps), width // 8), np.uint64)
    sizes = np.fromiter(map(len, maps), np.int64, len(maps))
    for wide in np.unique(sizes):
        mine = np.flatnonzero(sizes == wide)
        whole = np.frombuffer(b"".join(maps[i] for i in mine), np.uint64).reshape(len(mine), wide // width, width // 8)
        rows[mine] = np.bitwise_xor.reduce(whole, axis=1)
    return rows


def _spare(size_a: np.ndarray, map_a: np.ndarray, size_b: np.ndarray, map_b: np.ndarray, similarity: float) -> np.ndarray:
    """How many more shingles two sets may differ in than their bitmaps show; below 0 they are not as similar."""
    allowed = np.floor((size_a + size_b) * ((1 - similarity) / (1 + similarity)) + 1e-6).astype(np.int64)
    return allowed - np.bitwise_count(map_a ^ map_b).sum(axis=-1, dtype=np.int64)


def possible_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of ``sets`` (node, size, bitmap) whose bitmaps allow the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_a, size_b = (np.asarray(batch.column(c)) for c in (2, 4))
            map_a, map_b = (batch.column(c).to_pylist() for c in (3, 5))
            width = np.minimum(*(np.fromiter(map(len, m), np.int64, len(m)) for m in (map_a, map_b)))
            kept = np.zeros(len(batch), bool)
            for w in np.unique(width):
                mine = np.flatnonzero(width == w)
                rows = (_narrowed([m[i] for i in mine], int(w)) for m in (map_a, map_b))
                kept[mine] = _spare(size_a[mine], next(rows), size_b[mine], next(rows), similarity) >= 0
            yield batch.select(["a", "b"]).filter(pa.array(kept))

    side = lambda name: sets.select(F.col("node").alias(name), F.col("size").alias(f"size_{name}"), F.col("bitmap").alias(f"map_{name}"))
    pairs = pairs.join(side("a"), "a").join(side("b"), "b")
    return pairs.select("a", "b", "size_a", "map_a", "size_b", "map_b").mapInArrow(run, "a long, b long")


def pairs_across_classes(tiles: DataFrame, sets: DataFrame, labels: DataFrame, similarity: float, nearest: bool) -> DataFrame:
    """Pairs (a, b) of a tile (tile, node) with different labels whose bitmaps allow the similarity.

    With ``nearest``, where two blocks of BLOCK sets allow many pairs, a set meets
    only the likeliest one of each label in the other; their pairs have true in
    the further column ``more``. Sets outside the main label of a tile meet all its
    sets, those inside none of their own. A tile of up to BLOCK sets is compared
    where it is gathered; only blocks of larger ones are sent to each other.
    """
    members = tiles.select("tile", "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    kinds = members.groupBy("tile").agg(F.mode("label", True).alias("main"), F.count(F.lit(1)).alias("n"), (F.min("label") < F.max("label")).alias("mixed"))
    members = members.join(kinds.where("mixed"), "tile").join(sets.select("node", "size", "bitmap"), "node")
    large = F.col("n") > BLOCK
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / BLOCK))
    blocks = members.groupBy("tile", "main", large.alias("large"), (large & (F.col("label") == F.col("main"))).alias("is_main"), block.alias("block"))
    blocks = stored(blocks.agg(F.collect_list(F.struct("node", "label", "size", "bitmap")).alias("members")), "set-blocks")
    whole = blocks.where("not large").select(F.filter("members", lambda m: m["label"] != F.col("main")).alias("others"), "members")
    blocks = blocks.where("large").select("tile", "is_main", "block", "members")
    others = blocks.where("not is_main").select("tile", F.col("block").alias("other_block"), F.col("members").alias("others"))
    met = whole.union(others.join(blocks, "tile").where("is_main or block >= other_block").select("others", "members"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                (a, label_a, size_a, map_a), (b, label_b, size_b, map_b) = (batch.column(c)[i].values.flatten() for c in (0, 1))
                a, label_a, size_a, b, label_b, size_b = map(np.asarray, (a, label_a, size_a, b, label_b, size_b))
                map_a, map_b = map_a.to_pylist(), map_b.to_pylist()
                width = min(map(len, map_a + map_b))
                map_a, map_b = _narrowed(map_a, width), _narrowed(map_b, width)
                found, likeliest = [np.zeros((0, 2), np.int64)], [np.zeros((0, 2), np.int64)]
                for k in range(len(a)):
                    spare = np.where(label_b == label_a[k], -1, _spare(size_a[k], map_a[k], size_b, map_b, similarity))
                    near = np.flatnonzero(spare >= 0)
                    found.append(np.stack([np.minimum(a[k], b[near]), np.maximum(a[k], b[near])], axis=1))
                    if nearest and len(near):
                        first = np.argsort(-spare[near], kind="stable")
                        likeliest.append(found[-1][first[np.unique(label_b[near][first], return_index=True)[1]]])
                more = nearest and sum(map(len, found)) > FEW_PAIRS + len(b)
                pairs = np.unique(np.concatenate(likeliest if more else found), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(np.full(len(pairs), more))], ["a", "b", "more"])

    pairs = met.mapInArrow(run, "a long, b long, more boolean")
    return pairs.groupBy("a", "b").agg(F.max("more").alias("more")) if nearest else pairs.select("a", "b").distinct()
