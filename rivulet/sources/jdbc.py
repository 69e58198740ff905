"""Relational databases through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(
    spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int, partitions: int, properties: dict[str, str] | None = None
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel id ranges of ``column``.

    The bounds only shape the ranges: rows outside them are still read, by
    the first and last range.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=properties or {})


def scan_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Run ``query`` (projection, filter, limit) inside the database and return its rows."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query).option("pushDownLimit", "true")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict[str, str] | None = None) -> None:
    df.write.jdbc(url, table, mode=mode, properties=properties or {})
