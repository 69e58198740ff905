"""Running sums over a stream whose hot keys are split over tasks.

Inside a micro-batch the sums are prefix sums over chunks of each key's rows
(``operators.scans``), so no task has to hold all rows of a key. What came
before is read from a table of totals that gets one version per micro-batch.

Version v holds the sums of the last 2^k batches before v, where 2^k is the
greatest power of two that divides v. A batch therefore reads few versions to
know all earlier totals, and a row is written again only as often as batches
double. A version depends on earlier ones alone, so a batch that is repeated
after a failure writes the same again and counts nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.scans import running_sums
from rivulet.streaming.sinks import batch_folder


def _versions(last: int, first: int = 0) -> list[int]:
    """The versions whose sums together cover the batches from ``first`` up to ``last``, which is left out."""
    found = []
    while last > first:
        found.append(last)
        last &= last - 1
    return found


def _read(spark: SparkSession, path: str, versions: list[int]) -> list[DataFrame]:
    return [spark.read.parquet(f"{path}/version={v}") for v in versions]


def totals_before(spark: SparkSession, path: str, batch_id: int, keys: list[str]) -> DataFrame | None:
    """The sums per key over all micro-batches before ``batch_id``; None before the first."""
    parts = _read(spark, path, _versions(batch_id))
    return _added(parts, keys) if parts else None


def _added(parts: list[DataFrame], keys: list[str]) -> DataFrame:
    values = [c for c in parts[0].columns if c not in keys]
    return reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def add_totals(sums: DataFrame, path: str, batch_id: int, keys: list[str]) -> None:
    """Write the version after ``batch_id`` from the ``sums`` of its rows (keys and values)."""
    version = batch_id + 1
    parts = [sums, *_read(sums.sparkSession, path, _versions(batch_id, version & batch_id))]
    _added(parts, keys).write.mode("overwrite").parquet(f"{path}/version={version}")


def running_sums_writer(
    sink: str,
    totals: str,
    keys: list[str],
    order: list[str],
    chunk: Column,
    values: dict[str, Column],
    finish: Callable[[DataFrame], DataFrame],
    fmt: str = "parquet",
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each row with its key's sums over all rows so far.

    Rows count in ``order``, which must be unique within a key, and after all
    rows of earlier micro-batches. ``chunk`` never decreases along the order.
    ``finish`` shapes the rows for the sink; ``totals`` is the folder of the table of totals.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        sums = batch.groupBy(*keys).agg(*[F.sum(v).alias(n) for n, v in values.items()]).persist()
        before = totals_before(batch.sparkSession, totals, batch_id, keys)
        if before is not None:
            before = before.join(sums.select(*keys), keys, "left_semi")
        rows = running_sums(batch, keys, order, chunk, values, before)
        finish(rows).write.mode("overwrite").format(fmt).save(batch_folder(sink, batch_id))
        add_totals(sums, totals, batch_id, keys)
        sums.unpersist()
        batch.unpersist()

    return write
