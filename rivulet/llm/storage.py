"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rivulet.session import scratch_path


def stored(frame: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back, so that lost executors cost no recomputation.

    Set ``large_rows`` for rows of hundreds of kilobytes: pages then end at a
    megabyte and row groups after 16 rows, as writers and readers hold both whole.
    """
    path = scratch_path(frame.sparkSession, name)
    sizes = {"parquet.page.size.row.check.min": 1, "parquet.block.row.count.limit": 16} if large_rows else {}
    frame.write.options(**sizes).parquet(path)
    return frame.sparkSession.read.parquet(path)
