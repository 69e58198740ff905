"""Sharding by sampled splitters: ranges of a key with near-equal bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import stored


def _range_of(key: Column, splitters: list[int], first: int = 0) -> Column:
    """Number of the range that holds a key, found by halving the splitters."""
    if not splitters:
        return F.lit(first)
    mid = len(splitters) // 2
    return F.when(key < splitters[mid], _range_of(key, splitters[:mid], first)).otherwise(
        _range_of(key, splitters[mid + 1 :], first + mid + 1)
    )


def shard_by_bytes(docs: DataFrame, shards: int = 8, ranges: int = 512, sample: int = 20_000, whole_share: float = 0.01) -> DataFrame:
    """Deal documents to ``shards`` shards of near-equal bytes.

    The sort key is a hash of the text, so equal texts lie side by side. A
    sample of about ``sample`` keys, drawn with odds that grow with a record's
    size, gives the splitters of ``ranges`` key ranges. Exact sums of the ranges
    then place each one on the line from 0 to the total bytes, and a record's
    place on that line gives its shard. Equal texts stay in one shard unless
    they hold over ``whole_share`` of a shard's bytes; such a group, and a range
    with more than its share, is subdivided by further hashes, so that no step
    handles one whole group.

    ``docs`` needs doc_id and text. One row per row: doc_id, size (UTF-8 bytes
    plus 1; a null text has none), text_crc32, shard and slot (0, 1, ... in
    each shard). No rows give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
        F.xxhash64("doc_id", text).alias("row_key"),
    )
    rows = stored(rows, "shard-rows")
    total = rows.agg(F.sum("size").alias("bytes")).first()["bytes"] or 1

    odds = F.col("size") * F.lit(sample / total)
    drawn = rows.where((F.abs(F.xxhash64("row_key", F.lit(7))) % 1_000_003) / 1_000_003 < odds)
    cuts = drawn.select(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 10_000)).first()[0]
    rows = rows.withColumn("range", _range_of(F.col("key"), sorted(set(cuts or []))))

    # A group this large is at most one of shards / whole_share.
    large = rows.groupBy("key").agg(F.sum("size").alias("group_bytes")).where(F.col("group_bytes") > total / shards * whole_share)
    large = F.broadcast(large.select("key", F.lit(True).alias("split")))
    rows = rows.join(large, "key", "left").withColumn("split", F.coalesce("split", F.lit(False)))

    piece = max(1, total // (shards * 64))
    full = rows.groupBy("range").agg(F.ceil(F.sum("size") / piece).alias("parts"))
    rows = rows.join(F.broadcast(full), "range")
    part = F.when(F.col("split"), F.pmod("row_key", "parts")).otherwise(F.pmod(F.xxhash64("key"), "parts"))
    rows = rows.withColumn("part", part)

    # One row per part: a summary of at most ranges + 64 * shards rows and the same again.
    ahead = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("range", "part").agg(F.sum("size").alias("b")).withColumn("before", F.coalesce(F.sum("b").over(ahead), F.lit(0)))
    rows = rows.join(F.broadcast(starts.select("range", "part", "before")), ["range", "part"])
    in_order = Window.partitionBy("range", "part").orderBy("key", "row_key", "doc_id")
    same = Window.partitionBy("range", "part", "key")
    until = F.col("before") + F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("middle", until - F.col("size") / 2)
    rows = rows.withColumn("middle", F.when(F.col("split"), F.col("middle")).otherwise(F.avg("middle").over(same)))
    rows = rows.withColumn("shard", F.least(F.floor(F.col("middle") * shards / total), F.lit(shards - 1)).cast("int"))

    counts = rows.groupBy("shard", "range", "part").agg(F.count(F.lit(1)).alias("n"))
    ahead = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("first", F.coalesce(F.sum("n").over(ahead), F.lit(0))).select("shard", "range", "part", "first")
    nth = F.row_number().over(Window.partitionBy("range", "part", "shard").orderBy("key", "row_key", "doc_id"))
    return rows.join(F.broadcast(counts), ["shard", "range", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + nth - 1).cast("long").alias("slot")
    )
