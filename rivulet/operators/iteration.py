"""Repeat a step on the rows of a table until each row is done."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import scratch_path


def iterate_rows(rows: DataFrame, step: Callable[[DataFrame], DataFrame], done: Column, steps: str = "steps", most_steps: int = 100) -> DataFrame:
    """Apply ``step`` to ``rows`` again and again; a row leaves once ``done`` holds for it after a step.

    ``step`` takes and returns the columns of ``rows`` and may join, group or
    drop rows. The result adds the column ``steps``, the number of steps that a
    row took; rows that are not done after ``most_steps`` have NULL there, and a
    ``done`` of NULL means no. Each round is written to the session's shared
    checkpoint folder and holds only the rows still going, so plans stay short
    and a lost executor repeats one round at most.
    """
    spark = rows.sparkSession
    done = F.coalesce(done, F.lit(False))
    going, finished = rows, []
    for number in range(1, most_steps + 1):
        path = scratch_path(spark, "iteration")
        step(going).select(rows.columns).withColumn("_done", done).write.parquet(path)
        after = spark.read.parquet(path)
        finished.append(after.where("_done").drop("_done").withColumn(steps, F.lit(number)))
        going = after.where("not _done").drop("_done")
        if going.isEmpty():
            break
    return reduce(DataFrame.unionByName, finished, going.withColumn(steps, F.lit(None).cast("int")))
