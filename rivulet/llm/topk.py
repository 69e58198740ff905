"""Exact inner-product search that skips blocks of vectors by their component maxima."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import stored

BLOCK = 128


def integer_vectors(vectors: DataFrame, id_column: str, vector_column: str, factor: int = 256) -> DataFrame:
    """(vec_id, components): floor(factor x component) of every usable vector.

    Vectors that are null or hold a null or non-finite component are left out,
    and so are those without an id. Of several with one id, the greatest counts,
    component by component.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    values = F.transform(vector_column, lambda x: F.floor(x.cast("double") * factor).cast("double"))
    usable = F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & ~F.exists(vector_column, bad)
    whole = vectors.where(usable).select(F.col(id_column).alias("vec_id"), values.alias("components"))
    return whole.groupBy("vec_id").agg(F.max("components").alias("components"))


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Up to ``rows`` vectors of a partition per output row, as binary ids and a binary matrix.

    Vectors with the same leading component lie together, which keeps the
    maxima of their blocks tight.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def out(table: pa.Table) -> pa.RecordBatch:
            lists = table.column("components").combine_chunks()
            sizes = np.diff(np.asarray(lists.offsets))
            width = int(sizes.max(initial=0))
            matrix = np.zeros((len(sizes), width))
            matrix[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten()
            ids = table.column("vec_id").to_numpy()
            order = np.lexsort((ids, matrix.argmax(1) if width else ids))
            values = [[ids[order].astype("<i8").tobytes()], [matrix[order].tobytes()], [width]]
            return pa.RecordBatch.from_arrays([pa.array(values[0], pa.binary()), pa.array(values[1], pa.binary()), pa.array(values[2], pa.int32())], ["ids", "matrix", "width"])

        count = 0
        for batch in batches:
            for at in range(0, len(batch), rows):
                held.append(batch.slice(at, rows))
                count += len(held[-1])
                if count >= rows:
                    yield out(pa.Table.from_batches(held))
                    held, count = [], 0
        if count:
            yield out(pa.Table.from_batches(held))

    return vectors.mapInArrow(run, "ids binary, matrix binary, width int")


def block_search(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, best: np.ndarray, best_ids: np.ndarray, block: int = BLOCK
) -> None:
    """Put into ``best`` and ``best_ids`` what ``vectors`` add to every query's best scores so far; equal scores by smaller id.

    A query's bound for a block is the sum of its components times the block's
    greatest (for negative ones, least) components. Every query takes its most
    promising block first, then each other block whose bound reaches its kth score.
    """
    starts = np.arange(0, len(ids), block)
    most, least = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    first = bounds.argmax(1)
    for b, others in [(b, False) for b in np.unique(first)] + [(b, True) for b in range(len(starts))]:
        q = np.flatnonzero(((first != b) == others) & (bounds[:, b] >= best[:, -1]))
        members = ids[starts[b] : starts[b] + block]
        scores = queries[q] @ vectors[starts[b] : starts[b] + block].T
        scores[query_ids[q][:, None] == members] = -np.inf
        better = scores.max(1) >= best[q, -1]
        q, scores = q[better], np.hstack([best[q[better]], scores[better]])
        names = np.hstack([best_ids[q], np.broadcast_to(members, (len(q), len(members)))])
        rank = np.lexsort((names, -scores), axis=1)[:, : best.shape[1]]
        best[q], best_ids[q] = np.take_along_axis(scores, rank, 1), np.take_along_axis(names, rank, 1)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, per_part: int = 8192, per_query_part: int = 1024) -> DataFrame:
    """The ``k`` vectors with the greatest inner product to every query vector, itself excluded.

    ``vectors`` comes from ``integer_vectors``; ``is_query`` is a condition on
    vec_id. Vectors are packed into parts of ``per_part``, queries into parts of
    ``per_query_part``, and each pair of parts is searched in one step. The pairs
    meet by a shuffle, never through the driver; a task keeps the best scores of
    every query so far, so later parts are searched only for better ones. Scores are exact while sums of products
    stay below 2^53. Missing components of shorter vectors count as 0. Returns
    query_id, rank (from 1), vec_id and score; equal scores rank by smaller
    vec_id. A query without other vectors has no rows.
    """
    lanes = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lane = F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int")
    parts = stored(_packed(vectors, per_part).withColumn("lane", lane), "vector-parts", large_rows=True)
    queries = stored(_packed(vectors.where(is_query).coalesce(8), per_query_part), "query-parts", large_rows=True)
    every_lane = F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane")
    queries = queries.select(
        F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"), F.col("width").alias("query_width"), every_lane
    )
    pairs = parts.join(queries.hint("merge"), "lane").drop("lane")  # small files, but a copy for every lane: too much to broadcast

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in range(len(batch)):
                part = batch.slice(row, 1).to_pylist()[0]
                ids, asked = np.frombuffer(part["ids"], "<i8"), np.frombuffer(part["query_ids"], "<i8")
                x = np.frombuffer(part["matrix"]).reshape(len(ids), part["width"])
                q = np.frombuffer(part["query_matrix"]).reshape(len(asked), part["query_width"])
                width = min(x.shape[1], q.shape[1])
                if part["query_ids"] not in found:
                    found[part["query_ids"]] = np.full((len(asked), k), -np.inf), np.full((len(asked), k), np.iinfo(np.int64).max)
                block_search(q[:, :width], asked, x[:, :width], ids, *found[part["query_ids"]])
        for asked, (best, best_ids) in found.items():
            query, place = np.nonzero(best > -np.inf)
            columns = [np.frombuffer(asked, "<i8")[query], best_ids[query, place], best[query, place].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.mapInArrow(run, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
