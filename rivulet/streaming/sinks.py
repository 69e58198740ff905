"""Idempotent sinks for micro-batches, and reading them back.

A micro-batch that is replayed after a failure carries the same batch id, so
writing each batch to its own ``batch_id=<n>`` folder with overwrite makes
every sink here exactly-once together with the query's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing (optionally transformed) batch rows to their own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").format(fmt).save(batch_folder(path, batch_id))

    return write


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows the batch writer stored, with their ``batch_id``."""
    return spark.read.parquet(path)


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row per key of an update-mode changelog written by ``batch_writer``."""
    d = read_batches(spark, path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return d.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")


def run_available(writer, checkpoint: str, timeout_s: float | None = None) -> None:
    """Run a streaming write over everything available now, then stop; state stays in ``checkpoint``."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination(timeout_s)
    if q.isActive:
        q.stop()
    if q.exception():
        raise q.exception()
