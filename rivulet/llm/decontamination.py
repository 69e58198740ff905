"""Benchmark decontamination: test items whose word windows occur in training texts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.words import word_array, word_count


def _windows(words: Column, length: int) -> Column:
    """Every run of ``length`` words as (start, length, text)."""
    starts = F.sequence(F.lit(1), F.size(words) - length + 1)
    made = F.transform(
        starts,
        lambda i: F.struct(
            (i - 1).alias("start"),
            F.lit(length).alias("length"),
            F.array_join(F.slice(words, i, length), " ").alias("gram"),
        ),
    )
    return F.when(F.size(words) >= length, made).otherwise(F.array().cast("array<struct<start:int,length:int,gram:string>>"))


def _row_hits(docs: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int) -> DataFrame:
    """starts, item_ids and n_hit of the rows with hits, by row_key, a hash of doc_id and text, and digest, one of the text."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), word_array(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window)))
    grams = (
        items.select(
            "item_id",
            "length",
            F.explode(
                F.transform(
                    F.sequence(F.lit(1), F.size("words") - F.col("length") + 1),
                    lambda i: F.array_join(F.slice("words", i, F.col("length")), " "),
                )
            ).alias("gram"),
        )
        .groupBy("gram", "length")
        .agg(F.collect_set("item_id").alias("items"))
    )
    found = grams.agg(
        F.collect_set("length").alias("lengths"),
        F.sum(F.octet_length("gram") + 40 * F.size("items") + 60).alias("bytes"),
    ).first()
    lengths = sorted(found["lengths"]) or [window]
    if (found["bytes"] or 0) <= broadcast_bytes:
        grams = F.broadcast(grams)

    texts = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.md5("text").alias("digest"), word_array(F.col("text")).alias("words"))
    every = reduce(lambda a, b: F.concat(a, b), [_windows(F.col("words"), n) for n in lengths])
    hits = (
        texts.select("row_key", "digest", F.explode(every).alias("w"))
        .select("row_key", "digest", "w.start", "w.length", "w.gram")
        .join(grams, ["gram", "length"])
        .groupBy("row_key", "digest")
        .agg(
            F.collect_set(F.struct("start", "length")).alias("starts"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
        )
    )
    covered = F.flatten(F.transform("starts", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    return hits.withColumn("n_hit", F.size(F.array_distinct(covered)).cast("long"))


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, broadcast_bytes: int = 256 << 20
) -> DataFrame:
    """Per document, the words that belong to windows of benchmark items.

    A window is ``window`` consecutive words of an item; an item of fewer
    words is one window, and an item without words has none. The windows are
    compared as whole word sequences, so a hit is never a hash collision. The
    set of test windows is sent to every task while its measured size is at
    most ``broadcast_bytes``; a larger set is joined by shuffling.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. One row per row of ``docs``: doc_id, n_words, n_hit
    (words inside any hit), item_ids (sorted as strings) and starts (word
    position and length of every hit window). A null text has no words.
    """
    hits = _row_hits(docs, benchmark, window, broadcast_bytes)
    return (
        docs.select(
            "doc_id", word_count(F.col("text")).alias("n_words"), F.xxhash64("doc_id", "text").alias("row_key"), F.md5("text").alias("digest")
        )
        .join(hits, ["row_key", "digest"], "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            F.coalesce("starts", F.array().cast("array<struct<start:int,length:int>>")).alias("starts"),
        )
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, broadcast_bytes: int = 256 << 20) -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns.

    Each row is judged by its own text, whether its doc_id is null or shared.
    """
    bad = _row_hits(docs, benchmark, window, broadcast_bytes).select(F.col("row_key").alias("_row"), F.col("digest").alias("_digest"))
    keyed = docs.withColumns({"_row": F.xxhash64("doc_id", "text"), "_digest": F.md5("text")})
    return keyed.join(bad, ["_row", "_digest"], "left_anti").select(docs.columns)
