"""Jobs over the start-pair table: extremes and an iterated step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table


def global_min_max(df: DataFrame, col: str) -> DataFrame:
    """One row with the least and greatest non-NULL value of ``col``."""
    return df.agg(F.min(col).alias(f"min_{col}"), F.max(col).alias(f"max_{col}"))


def global_min_by_max_by(df: DataFrame, cols: list[str]) -> DataFrame:
    """The whole least and greatest row, comparing ``cols`` left to right.

    ``min_by``/``max_by`` over a struct key aggregate partially in every task,
    so only one candidate per task is shuffled.
    """
    key = F.struct(*cols)
    agg = df.agg(F.min_by(key, key).alias("mn"), F.max_by(key, key).alias("mx"))
    rows = F.explode(F.array(F.struct(F.lit("min").alias("which"), F.col("mn").alias("r")), F.struct(F.lit("max").alias("which"), F.col("mx").alias("r"))))
    return agg.select(rows.alias("e")).select("e.which", *[F.col(f"e.r.{c}").alias(c) for c in cols])


def iterate_until(df: DataFrame, x: str, y: str, limit: int = 100, max_steps: int = 100) -> DataFrame:
    """Steps of ``(x, y) -> (y, x + y)`` until a value reaches ``limit``; NULL when not done.

    The loop runs inside one SQL ``aggregate`` over ``sequence(1, max_steps)``
    per row: no recursion, no shuffle, no Python. Arithmetic is in
    DECIMAL(38,0), wide enough for ``max_steps`` Fibonacci-like growth of any
    32-bit start, so nothing overflows.
    """
    expr = f"""
    aggregate(
      sequence(1, {max_steps}),
      named_struct('x', CAST({x} AS DECIMAL(38,0)), 'y', CAST({y} AS DECIMAL(38,0)), 'steps', 0, 'done', false),
      (acc, i) -> IF(acc.done, acc,
        named_struct('x', acc.y, 'y', CAST(acc.x + acc.y AS DECIMAL(38,0)), 'steps', acc.steps + 1,
                     'done', NOT (acc.y < {limit} AND acc.x + acc.y < {limit}))),
      acc -> IF(acc.done, acc.steps, CAST(NULL AS INT)))
    """
    return df.withColumn("steps", F.when(F.col(x).isNotNull(), F.expr(expr)).cast("int"))


def global_min_max_job(spark: SparkSession, tables: str) -> DataFrame:
    return global_min_max(read_table(spark, tables, "iter_pairs"), "a")


def global_min_by_max_by_job(spark: SparkSession, tables: str) -> DataFrame:
    pairs = read_table(spark, tables, "iter_pairs").where(F.col("a").isNotNull())
    return global_min_by_max_by(pairs, ["a", "b"])


def iterate_until_job(spark: SparkSession, tables: str) -> DataFrame:
    pairs = read_table(spark, tables, "iter_pairs").select("pair_id", "a", "b")
    return iterate_until(pairs, "a", "b")


GLOBAL_MIN_MAX_SQL = "SELECT min(a) AS min_a, max(a) AS max_a FROM iter_pairs"

GLOBAL_MIN_BY_MAX_BY_SQL = """
(SELECT 'min' AS which, a, b FROM iter_pairs WHERE a IS NOT NULL ORDER BY a, b LIMIT 1)
UNION ALL
(SELECT 'max' AS which, a, b FROM iter_pairs WHERE a IS NOT NULL ORDER BY a DESC, b DESC LIMIT 1)
"""

ITERATE_UNTIL_SQL = """
WITH RECURSIVE r(pair_id, x, y, steps) AS (
  SELECT pair_id, CAST(b AS HUGEINT), CAST(a AS HUGEINT) + b, 1 FROM iter_pairs WHERE a IS NOT NULL
  UNION ALL
  SELECT pair_id, y, x + y, steps + 1 FROM r WHERE x < 100 AND y < 100 AND steps < 100
),
done AS (SELECT pair_id, min(steps) AS steps FROM r WHERE NOT (x < 100 AND y < 100) GROUP BY pair_id)
SELECT p.pair_id, p.a, p.b, CAST(d.steps AS INTEGER) AS steps FROM iter_pairs p LEFT JOIN done d USING (pair_id)
"""
