"""Jobs over the trade feed and the grade and salary feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.scans import gap_sessions
from rivulet.operators.windows import floor_div, top_n_per_group
from rivulet.sources.tables import read_table

# Bursts are found per customer within one-hour chunks of event time.
HOUR_MS = 3_600_000


def session_window_sums(trades: DataFrame, gap_ms: int = 3, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Trades per customer burst; consecutive trades at most ``gap_ms`` apart share a burst."""
    s = gap_sessions(trades.select("customer_id", "ts"), ["customer_id"], "ts", gap_ms, chunk_ms)
    return s.select("customer_id", "session_start", F.col("rows").alias("trades"))


def tumbling_top_n(trades: DataFrame, size_ms: int = 5000, n: int = 3) -> DataFrame:
    """The ``n`` customers with most trades per tumbling window, ties to the smaller id."""
    counts = trades.groupBy("customer_id", (floor_div(F.col("ts"), size_ms) * size_ms + size_ms).alias("window_end")).agg(
        F.count(F.lit(1)).alias("trades")
    )
    top = top_n_per_group(counts, ["window_end"], "trades", ["customer_id"], n)
    return top.select("window_end", "rank", "customer_id", "trades")


def window_join(left: DataFrame, right: DataFrame, key: str, ts: str, size_ms: int, left_cols: list[str], right_cols: list[str]) -> DataFrame:
    """Pairs of rows with equal ``key`` whose times fall in the same tumbling window.

    The window start is part of the join key, so a hot name is spread over
    its windows instead of meeting every row of the other side.
    """
    l = left.select(key, (floor_div(F.col(ts), size_ms) * size_ms).alias("window_start"), *left_cols)
    r = right.select(key, (floor_div(F.col(ts), size_ms) * size_ms).alias("window_start"), *right_cols)
    return l.join(r, [key, "window_start"], "inner").select(key, "window_start", *left_cols, *right_cols)


def session_window_sums_job(spark: SparkSession, tables: str) -> DataFrame:
    return session_window_sums(read_table(spark, tables, "trade_feed"))


def tumbling_top_n_job(spark: SparkSession, tables: str) -> DataFrame:
    return tumbling_top_n(read_table(spark, tables, "trade_feed"))


def grade_salary_window_join_job(spark: SparkSession, tables: str) -> DataFrame:
    grades = read_table(spark, tables, "grade_ticks")
    salaries = read_table(spark, tables, "salary_ticks")
    return window_join(grades, salaries, "name", "ts", 2000, ["grade"], ["salary"])


SESSION_WINDOW_SUMS_SQL = """
WITH d AS (SELECT customer_id, ts, lag(ts) OVER (PARTITION BY customer_id ORDER BY ts) AS prev FROM trade_feed),
f AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 3 THEN 1 ELSE 0 END)
        OVER (PARTITION BY customer_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM d)
SELECT customer_id, min(ts) AS session_start, count(*) AS trades FROM f GROUP BY customer_id, sid
"""

TUMBLING_TOP_N_SQL = """
WITH c AS (SELECT floor(ts / 5000)::BIGINT * 5000 + 5000 AS window_end, customer_id, count(*) AS trades
           FROM trade_feed GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY trades DESC, customer_id) AS rk FROM c)
SELECT window_end, CAST(rk AS INTEGER) AS rank, customer_id, trades FROM r WHERE rk <= 3
"""

GRADE_SALARY_WINDOW_JOIN_SQL = """
SELECT g.name, floor(g.ts / 2000)::BIGINT * 2000 AS window_start, g.grade, s.salary
FROM grade_ticks g JOIN salary_ticks s
  ON g.name = s.name AND floor(g.ts / 2000)::BIGINT = floor(s.ts / 2000)::BIGINT
"""
