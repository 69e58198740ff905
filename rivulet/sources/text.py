"""Line-oriented text datasets: read, write and copy between storage locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``); only line feeds end a line."""
    return spark.read.option("lineSep", "\n").text(path)


def stream_text(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path)


def sink_text(df: DataFrame, path: str, fields: list[str | Column] | None = None, sep: str = " ", mode: str = "overwrite") -> None:
    """Write one line per row: ``fields`` joined by ``sep`` (or the single string column)."""
    line = F.concat_ws(sep, *[F.col(c).cast("string") if isinstance(c, str) else c for c in fields]) if fields else F.col(df.columns[0])
    df.select(line.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def sink_csv(df: DataFrame, path: str, sep: str = " ", line_sep: str = "\n", mode: str = "overwrite") -> None:
    """Delimited output with a chosen field and row separator and no quoting of spaces."""
    (
        df.write.mode(mode)
        .option("sep", sep)
        .option("lineSep", line_sep)
        .option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def copy_text_dataset(spark: SparkSession, src: str, dst: str) -> None:
    """Copy a text dataset between any two Hadoop URIs, replacing what ``dst`` held.

    Each line is copied byte for byte by parallel tasks; nothing passes
    through Spark's driver.
    """
    scan_text(spark, src).write.mode("overwrite").option("lineSep", "\n").text(dst)
