"""Jobs over the user-behaviour log: hot items, item window counts, per-user summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.windows import floor_div, sliding_counts, top_n_per_group
from rivulet.sources.delimited import read_behavior_csv
from rivulet.sources.tables import read_table

HOUR_S = 3600
FIVE_MIN_S = 300


def views(behavior: DataFrame) -> DataFrame:
    """Page views: rows whose behaviour text is exactly 'pv' and whose time is known."""
    return behavior.where((F.col("behavior") == "pv") & F.col("ts").isNotNull()).select("item_id", "ts")


def item_window_counts(behavior: DataFrame, size_s: int = HOUR_S, slide_s: int = FIVE_MIN_S) -> DataFrame:
    """Views per item and sliding window (default one hour every five minutes)."""
    counts = sliding_counts(views(behavior), ["item_id"], "ts", size_s, slide_s, out="views")
    return counts.select("item_id", F.timestamp_seconds("window_end").alias("window_end"), "views")


def hot_items(behavior: DataFrame, size_s: int = HOUR_S, slide_s: int = FIVE_MIN_S, n: int = 3) -> DataFrame:
    """The ``n`` most viewed items of every sliding window, ties to the smaller item id."""
    counts = sliding_counts(views(behavior), ["item_id"], "ts", size_s, slide_s, out="views")
    top = top_n_per_group(counts, ["window_end"], "views", ["item_id"], n)
    return top.select(F.timestamp_seconds("window_end").alias("window_end"), "rank", "item_id", "views")


def hot_items_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Hot items over behaviour CSV files."""
    return hot_items(read_behavior_csv(spark, csv_path))


def item_window_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return item_window_counts(read_table(spark, tables, "behavior_log"))


# Expected results stated in SQL: views fan out to the 12 windows ending at the next
# 12 five-minute marks.
HOT_ITEMS_SQL = """
WITH v AS (SELECT item_id, ts FROM behavior_log WHERE behavior = 'pv' AND ts IS NOT NULL),
w AS (SELECT item_id, (floor(ts / 300)::BIGINT + k) * 300 AS end_s FROM v, range(1, 13) t(k)),
c AS (SELECT end_s, item_id, count(*) AS views FROM w GROUP BY end_s, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY views DESC, item_id) AS rk FROM c)
SELECT make_timestamp(end_s * 1000000) AS window_end, CAST(rk AS INTEGER) AS rank, item_id, views
FROM r WHERE rk <= 3
"""

ITEM_WINDOW_COUNTS_SQL = """
WITH v AS (SELECT item_id, ts FROM behavior_log WHERE behavior = 'pv' AND ts IS NOT NULL),
w AS (SELECT item_id, (floor(ts / 300)::BIGINT + k) * 300 AS end_s FROM v, range(1, 13) t(k))
SELECT item_id, make_timestamp(end_s * 1000000) AS window_end, count(*) AS views FROM w GROUP BY item_id, end_s
"""


def group_count_prefixed(behavior: DataFrame, prefix: str = "Hello") -> DataFrame:
    """Rows per behaviour text exactly as stored, named ``prefix + text``; NULL text is left out."""
    present = behavior.where(F.col("behavior").isNotNull())
    return present.groupBy("behavior").agg(F.count(F.lit(1)).alias("count")).select(
        F.concat(F.lit(prefix), F.col("behavior")).alias("name"), "count"
    )


def group_collapse_repeats(behavior: DataFrame) -> DataFrame:
    """Each user's categories with repeats collapsed: the distinct ``(user_id, category_id)``.

    Sorting a user's rows by category and dropping a value equal to the one
    before leaves exactly the distinct values, so this is a distinct with
    map-side partial aggregation instead of a per-user sort in one task.
    """
    return behavior.where(F.col("category_id").isNotNull()).select("user_id", "category_id").distinct()


# Event time is split into one-hour chunks for the per-user scans, so even a
# user holding a large share of all rows is scanned by many tasks.
CHUNK_S = 3600


def idle_timeout_count(behavior: DataFrame, idle_s: int = 60, chunk_s: int = CHUNK_S) -> DataFrame:
    """Per user, the running row count at each time followed by more than ``idle_s`` of silence."""
    from rivulet.operators.scans import idle_fires

    timed = behavior.where(F.col("ts").isNotNull()).select("user_id", "ts")
    return idle_fires(timed, ["user_id"], "ts", idle_s, chunk_s)


def group_count_prefixed_job(spark: SparkSession, tables: str) -> DataFrame:
    return group_count_prefixed(read_table(spark, tables, "behavior_log"))


def group_collapse_repeats_job(spark: SparkSession, tables: str) -> DataFrame:
    return group_collapse_repeats(read_table(spark, tables, "behavior_log"))


def idle_timeout_count_job(spark: SparkSession, tables: str) -> DataFrame:
    return idle_timeout_count(read_table(spark, tables, "behavior_log"))


GROUP_COUNT_PREFIXED_SQL = """
SELECT 'Hello' || behavior AS name, count(*) AS count FROM behavior_log WHERE behavior IS NOT NULL GROUP BY behavior
"""

GROUP_COLLAPSE_REPEATS_SQL = """
SELECT DISTINCT user_id, category_id FROM behavior_log WHERE category_id IS NOT NULL
"""

IDLE_TIMEOUT_COUNT_SQL = """
WITH d AS (SELECT user_id, ts, count(*) AS n FROM behavior_log WHERE ts IS NOT NULL GROUP BY user_id, ts),
s AS (SELECT user_id, ts, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS nxt,
             sum(n) OVER (PARTITION BY user_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM d)
SELECT user_id, ts + 60 AS fire_ts, CAST(c AS BIGINT) AS count FROM s WHERE nxt IS NULL OR nxt - ts > 60
"""


def related_items(behavior: DataFrame, within_s: int = HOUR_S, n: int = 10) -> DataFrame:
    """For every item, the ``n`` others that most users viewed within ``within_s`` of it.

    Ties go to the smaller related item. Views are cut into time slots of
    ``within_s``: two items of one slot are always close enough, and for
    neighbouring slots the last view of one and the first of the other decide.
    So a user's views of an item shrink to one row per slot before any pairing,
    and pairs are made per user and slot, not per user.
    """
    v = behavior.where((F.col("behavior") == "pv") & F.col("ts").isNotNull())
    slot = floor_div(F.col("ts"), within_s).alias("slot")
    seen = v.groupBy("user_id", slot, "item_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    here = seen.select("user_id", "slot", F.col("item_id").alias("a"), "last_ts")
    there = seen.select("user_id", F.explode(F.array(F.col("slot"), F.col("slot") - 1)).alias("slot"), F.col("slot").alias("own_slot"), F.col("item_id").alias("b"), "first_ts")
    met = here.join(there, ["user_id", "slot"]).where(
        F.when(F.col("slot") == F.col("own_slot"), F.col("a") < F.col("b")).otherwise((F.col("a") != F.col("b")) & (F.col("first_ts") - F.col("last_ts") <= within_s))
    )
    pairs = met.select("user_id", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    users = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("users"))
    both = F.explode(F.array(F.struct(F.col("a").alias("item_id"), F.col("b").alias("related_item_id")), F.struct(F.col("b").alias("item_id"), F.col("a").alias("related_item_id"))))
    top = top_n_per_group(users.select(both.alias("p"), "users").select("p.*", "users"), ["item_id"], "users", ["related_item_id"], n)
    return top.select("item_id", "rank", "related_item_id", "users")


def related_items_job(spark: SparkSession, tables: str) -> DataFrame:
    return related_items(read_table(spark, tables, "behavior_log"))


RELATED_ITEMS_SQL = """
WITH v AS (SELECT DISTINCT user_id, item_id, ts FROM behavior_log WHERE behavior = 'pv' AND ts IS NOT NULL),
p AS (SELECT a.item_id, b.item_id AS related_item_id, count(DISTINCT a.user_id) AS users
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.item_id <> b.item_id AND b.ts BETWEEN a.ts - 3600 AND a.ts + 3600 GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY users DESC, related_item_id) AS rk FROM p)
SELECT item_id, CAST(rk AS INTEGER) AS rank, related_item_id, users FROM r WHERE rk <= 10
"""
