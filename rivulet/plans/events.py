"""Jobs over the ad training-event topic: decode, running totals, windows, joins, scoring."""

from __future__ import annotations

import math
import queue
import threading
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.regression import least_squares, linear_score
from rivulet.operators.scans import latest_at_or_before, running_sums
from rivulet.operators.windows import floor_div
from rivulet.session import scratch_path
from rivulet.sources import topic
from rivulet.sources.tables import read_table

# Field layout of a training message: aid,uid,label,ts (event time, epoch ms).
TRAIN_FIELDS = [("aid", "long"), ("uid", "long"), ("label", "int"), ("ts", "long")]
# Publish order of a topic: publish time, then partition, then offset.
PUBLISH_ORDER = ["publish_time", "partition", "offset"]
HOUR_US = 3_600_000_000
DAY_MS = 86_400_000


def decode_train_events(messages: DataFrame, distinct: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(events, quarantine)`` from topic rows; one event per distinct (partition, offset), unless copies are gone already."""
    m = messages.select("partition", "offset", F.col("timestamp").alias("publish_time"), "value")
    return topic.decode_delimited(topic.distinct_messages(m) if distinct else m, TRAIN_FIELDS)


def train_events(spark: SparkSession, tables: str) -> DataFrame:
    return decode_train_events(read_table(spark, tables, "train_topic"))[0]


def decode_train_events_job(spark: SparkSession, tables: str) -> DataFrame:
    """Decode the topic dump, write the quarantine and the events tables, return the events."""
    events, quarantine = decode_train_events(read_table(spark, tables, "train_topic"))
    quarantine.write.mode("overwrite").parquet(scratch_path(spark, "train-quarantine"))
    out = scratch_path(spark, "train-events")
    events.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _publish_chunk(chunk_us: int = HOUR_US) -> Column:
    return floor_div(F.unix_micros("publish_time"), chunk_us)


def label_running_sum(events: DataFrame, chunk_us: int = HOUR_US) -> DataFrame:
    """Each event with its label replaced by the user's label total so far, in publish order."""
    summed = running_sums(events, ["uid"], PUBLISH_ORDER, _publish_chunk(chunk_us), {"label_total": F.col("label").cast("long")})
    return summed.select("partition", "offset", "aid", "uid", "label_total", "ts")


def train_label_running_sum_job(spark: SparkSession, tables: str) -> DataFrame:
    """Running totals, published as ``aid,uid,total,ts`` messages keyed by nothing."""
    totals = label_running_sum(train_events(spark, tables))
    target = scratch_path(spark, "label-totals-topic")
    topic.publish(totals.select(topic.encode_delimited(["aid", "uid", "label_total", "ts"]).alias("value")), target)
    return totals


def count_window_clicks(events: DataFrame, size: int = 5, slide: int = 2, chunk_us: int = HOUR_US) -> DataFrame:
    """Per ad, at every ``slide``-th event n, the clicks among its last ``size`` events.

    With ``n`` and the running click total ``S(n)`` from one chunked scan,
    the window sum is ``S(n) - S(n - size)``, found by an equi-join on
    ``(aid, n)``, which has no hot keys.
    """
    scanned = running_sums(events, ["aid"], PUBLISH_ORDER, _publish_chunk(chunk_us), {"n": F.lit(1).cast("long"), "s": F.col("label").cast("long")})
    at = scanned.where(F.pmod("n", F.lit(slide)) == 0).select("aid", "n", "s")
    before = scanned.select("aid", (F.col("n") + size).alias("n"), F.col("s").alias("s_before"))
    j = at.join(before, ["aid", "n"], "left")
    return j.select("aid", F.col("n").cast("int").alias("n"), (F.col("s") - F.coalesce("s_before", F.lit(0))).alias("clicks"))


def count_window_clicks_job(spark: SparkSession, tables: str) -> DataFrame:
    return count_window_clicks(train_events(spark, tables))


def event_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("aid").agg(F.count(F.lit(1)).alias("events"))


def stream_distinct(events: DataFrame) -> DataFrame:
    """Each distinct ``(aid, uid, label, ts)`` once; on a stream, state keeps all history."""
    return events.select("aid", "uid", "label", "ts").dropDuplicates(["aid", "uid", "label", "ts"])


def train_event_stream_distinct_job(spark: SparkSession, tables: str) -> DataFrame:
    return stream_distinct(train_events(spark, tables))


def distinct_with_ttl(events: DataFrame, ttl_seconds: int = 60) -> DataFrame:
    """Events not seen within ``ttl_seconds`` before (by publish time); every sighting resets the clock."""
    w = Window.partitionBy("aid", "uid", "label", "ts").orderBy(*PUBLISH_ORDER)
    prev = F.lag(F.unix_micros("publish_time")).over(w)
    d = events.withColumn("_prev", prev)
    keep = F.col("_prev").isNull() | (F.unix_micros("publish_time") - F.col("_prev") >= ttl_seconds * 1_000_000)
    return d.where(keep).select("partition", "offset", "aid", "uid", "label", "ts")


def train_event_distinct_ttl_job(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_with_ttl(train_events(spark, tables))


def window_all_counts(events: DataFrame, size_ms: int = 5000) -> DataFrame:
    """One row per tumbling event-time window: its events and clicks."""
    start = floor_div(F.col("ts"), size_ms) * size_ms
    g = events.groupBy(start.alias("_s")).agg(F.count(F.lit(1)).alias("events"), F.sum("label").cast("long").alias("clicks"))
    return g.select(F.timestamp_millis("_s").alias("window_start"), F.timestamp_millis(F.col("_s") + size_ms).alias("window_end"), "events", "clicks")


def window_all_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return window_all_counts(train_events(spark, tables))


def window_models(events: DataFrame, size_ms: int = 5000) -> DataFrame:
    """A click-rate model per tumbling window holding events: ``(model_end_ms, score)``."""
    start = floor_div(F.col("ts"), size_ms) * size_ms
    g = events.groupBy((start + size_ms).alias("model_end_ms")).agg((F.sum("label") / F.count(F.lit(1))).cast("double").alias("score"))
    return g


def score_with_latest_model(events: DataFrame, models: DataFrame, size_ms: int = 5000, model: str = "score", predict: Column | None = None) -> DataFrame:
    """Score each event with the newest model whose window ended at or before its time.

    ``models`` holds model_end_ms and the column ``model``; ``predict`` turns
    that column and those of the event into a score, by default the model as it is.

    Model ends are multiples of the window size, so an event at ts needs the
    latest model ending at or before ``floor(ts / size) * size``; that as-of
    match runs over the distinct keys, then joins back by equality.
    """
    keyed = events.withColumn("_k", floor_div(F.col("ts"), size_ms) * size_ms)
    filled = latest_at_or_before(keyed, "_k", models, "model_end_ms", [model], DAY_MS)
    j = keyed.join(filled, "_k", "left")
    score = F.col(model) if predict is None else predict
    return j.select("partition", "offset", "ts", F.timestamp_millis("model_end_ms").alias("model_end"), score.alias("score"))


def linear_models(events: DataFrame, features: list[Column], target: Column, size_ms: int) -> DataFrame:
    """A linear model per tumbling window holding events: ``(model_end_ms, rows, weights)``."""
    end = (floor_div(F.col("ts"), size_ms) + 1) * size_ms
    return least_squares(events, [end.alias("model_end_ms")], features, target)


def score_with_latest_trend(events: DataFrame, size_ms: int = DAY_MS) -> DataFrame:
    """Expected click rate of every event by its time of day, as the trend of the last complete day has it.

    The trend is fitted on the share of the day that has passed, and its square.
    """
    share = F.pmod(F.col("ts"), F.lit(DAY_MS)) / DAY_MS
    features = [share, share * share]
    models = linear_models(events, features, F.col("label"), size_ms)
    return score_with_latest_model(events, models, size_ms, "weights", linear_score(F.col("weights"), features))


def score_with_latest_trend_job(spark: SparkSession, tables: str) -> DataFrame:
    return score_with_latest_trend(train_events(spark, tables))


def score_with_latest_model_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write each window's model to a model table, then score every event from it."""
    events = train_events(spark, tables)
    model_table = scratch_path(spark, "click-rate-models")
    window_models(events).write.mode("overwrite").parquet(model_table)
    return score_with_latest_model(events, spark.read.parquet(model_table))


def sliding_sum_processing_time(events: DataFrame, clock: Column | None = None, size: str = "2500 milliseconds", slide: str = "500 milliseconds") -> DataFrame:
    """Per-ad label sums over sliding windows of processing time (the wall clock by default)."""
    c = clock if clock is not None else F.current_timestamp()
    g = events.withColumn("_clock", c).groupBy("aid", F.window("_clock", size, slide).alias("_w")).agg(F.sum("label").cast("long").alias("label_sum"))
    return g.select("aid", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "label_sum")


def sliding_sum_processing_time_job(spark: SparkSession, tables: str) -> DataFrame:
    return sliding_sum_processing_time(train_events(spark, tables))


def remainder_key(uid: int) -> str:
    """The demo lookup: 'key-' and the remainder of uid by 10, signed like uid."""
    r = abs(int(uid)) % 10
    return f"key-{-r if uid < 0 else r}"


def async_enrich(
    df: DataFrame, col: str, lookup: Callable[[object], str], out: str = "enrich_key", capacity: int = 20, timeout_s: float = 10.0, ordered: bool = True
) -> DataFrame:
    """Add ``out`` = ``lookup(col)`` through concurrent calls, at most ``capacity`` in flight per task.

    A call taking longer than ``timeout_s`` (timed from its own start) fails
    the task, and so the job once task retries are spent. Ordered mode keeps
    each task's input order; unordered mode emits rows as calls finish.
    """
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.StringType())])

    def finished(values: list) -> list[tuple[int, str]]:
        """(position, result) of every call in the order they finish, at most ``capacity`` of them running."""
        calls, ended, results = queue.SimpleQueue(), queue.SimpleQueue(), []
        for call in enumerate(values):
            calls.put(call)
        began = [math.inf] * min(capacity, len(values))  # when the running call of each thread began

        def next_call() -> tuple[int, object] | None:
            try:
                return calls.get_nowait()
            except queue.Empty:
                return None

        def work(thread: int) -> None:
            try:
                while (call := next_call()) is not None:
                    i, value = call
                    began[thread] = time.monotonic()
                    result = lookup(value)
                    if time.monotonic() - began[thread] > timeout_s:
                        raise TimeoutError(f"lookup of {value!r} took longer than {timeout_s} s")
                    began[thread] = math.inf
                    results.append((i, result))
                ended.put(None)
            except BaseException as error:
                ended.put(error)

        # Threads that hang do not keep the worker alive.
        for thread in range(len(began)):
            threading.Thread(target=work, args=(thread,), daemon=True).start()
        running = len(began)
        try:
            while running:
                left = min(began) + timeout_s - time.monotonic()
                if left < 0:
                    raise TimeoutError(f"a lookup took longer than {timeout_s} s")
                try:
                    error = ended.get(timeout=min(left, timeout_s))
                except queue.Empty:
                    continue
                if error is not None:
                    raise error
                running -= 1
        finally:
            while next_call() is not None:  # after a failure no further call begins
                pass
        return results

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = finished(pdf[col].tolist())
            if ordered:
                results.sort(key=lambda found: found[0])
            yield pdf.iloc[[i for i, _ in results]].assign(**{out: [result for _, result in results]})

    return df.mapInPandas(run, schema)


def async_enrich_job(spark: SparkSession, tables: str) -> DataFrame:
    enriched = async_enrich(train_events(spark, tables).select("uid"), "uid", remainder_key)
    return enriched.groupBy("enrich_key").agg(F.count(F.lit(1)).alias("events"))


AD_COLUMNS = ["advertiser_id", "campaign_id", "creative_id", "creative_size", "ad_category_id", "product_id", "product_type"]


def enrich_with_ads(events: DataFrame, ads: DataFrame) -> DataFrame:
    """Each event paired with every ad row of its aid (inner equi-join)."""
    e = events.select("partition", "offset", "aid", "uid", "label", "ts")
    return e.join(ads.select("aid", *AD_COLUMNS), "aid", "inner").select("partition", "offset", "aid", "uid", "label", "ts", *AD_COLUMNS)


def ad_event_join_job(spark: SparkSession, tables: str) -> DataFrame:
    return enrich_with_ads(train_events(spark, tables), read_table(spark, tables, "ad_features"))


def buffered_join(events: DataFrame, ads: DataFrame) -> DataFrame:
    """Pair events with the ad rows that arrived by their time, else with the ad's first rows.

    Ad rows arrive at ``created_ms``, events at ``ts``; an ad row arriving at
    the event's time counts as earlier. An event with earlier ad rows pairs
    with each ('right' triggered); otherwise it waits for its ad's first
    arrival and pairs with those rows ('left' triggered).
    """
    a = ads.select("aid", "created_ms", "creative_id")
    first = a.groupBy("aid").agg(F.min("created_ms").alias("_first"))
    e = events.select("partition", "offset", "aid", "ts").join(first, "aid", "inner")
    early = e.where(F.col("ts") >= F.col("_first")).join(a, "aid").where(F.col("created_ms") <= F.col("ts"))
    early = early.select("partition", "offset", "aid", "created_ms", "creative_id", F.lit("right").alias("triggered_by"))
    waiting = e.where(F.col("ts") < F.col("_first")).join(a, "aid").where(F.col("created_ms") == F.col("_first"))
    waiting = waiting.select("partition", "offset", "aid", "created_ms", "creative_id", F.lit("left").alias("triggered_by"))
    return early.unionByName(waiting)


def ad_buffered_join_job(spark: SparkSession, tables: str) -> DataFrame:
    return buffered_join(train_events(spark, tables), read_table(spark, tables, "ad_features"))


def first_records(records: DataFrame, key: str, order: str, limit: int = 10) -> DataFrame:
    """At most ``limit`` records per key, those first in ``order`` (a window group limit)."""
    w = Window.partitionBy(key).orderBy(order)
    return records.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= limit).drop("_rn")


def lookup_join(events: DataFrame, records: DataFrame, limit: int = 10) -> DataFrame:
    """Each event with up to ``limit`` records of its aid (smallest rec_id first).

    The per-aid lookup table is cut to ``limit`` rows per aid and cached, as a
    lookup cache would hold it, then joined on aid.
    """
    cut = first_records(records.select("rec_id", "aid", "uid", "label"), "aid", "rec_id", limit).persist()
    j = events.select("partition", "offset", "aid").join(cut, "aid", "inner")
    return j.select("partition", "offset", "aid", "rec_id", "uid", "label")


def train_lookup_join_job(spark: SparkSession, tables: str) -> DataFrame:
    return lookup_join(train_events(spark, tables), read_table(spark, tables, "ad_train"))


# Expected results stated in SQL. The events are the distinct (partition, offset)
# messages whose value has four well-formed integer fields.
EVENTS_CTE = """ev AS (
  SELECT partition, "offset", "timestamp" AS publish_time,
         CAST(string_split(value, ',')[1] AS BIGINT) AS aid, CAST(string_split(value, ',')[2] AS BIGINT) AS uid,
         CAST(string_split(value, ',')[3] AS INTEGER) AS label, CAST(string_split(value, ',')[4] AS BIGINT) AS ts
  FROM (SELECT DISTINCT partition, "offset", "timestamp", value FROM train_topic)
  WHERE regexp_full_match(value, '-?[0-9]+,-?[0-9]+,-?[0-9]+,-?[0-9]+')
    AND TRY_CAST(string_split(value, ',')[1] AS BIGINT) IS NOT NULL AND TRY_CAST(string_split(value, ',')[2] AS BIGINT) IS NOT NULL
    AND TRY_CAST(string_split(value, ',')[3] AS INTEGER) IS NOT NULL AND TRY_CAST(string_split(value, ',')[4] AS BIGINT) IS NOT NULL)"""

DECODE_TRAIN_EVENTS_SQL = f"WITH {EVENTS_CTE} SELECT * FROM ev"

TRAIN_LABEL_RUNNING_SUM_SQL = f"""WITH {EVENTS_CTE}
SELECT partition, "offset", aid, uid,
  CAST(sum(label) OVER (PARTITION BY uid ORDER BY publish_time, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS label_total, ts
FROM ev"""

COUNT_WINDOW_CLICKS_SQL = f"""WITH {EVENTS_CTE},
n AS (SELECT aid, label, row_number() OVER (PARTITION BY aid ORDER BY publish_time, partition, "offset") AS n FROM ev),
s AS (SELECT aid, n, sum(label) OVER (PARTITION BY aid ORDER BY n ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS clicks FROM n)
SELECT aid, CAST(n AS INTEGER) AS n, CAST(clicks AS BIGINT) AS clicks FROM s WHERE n % 2 = 0"""

RESUMABLE_COUNTS_SQL = f"WITH {EVENTS_CTE} SELECT aid, count(*) AS events FROM ev GROUP BY aid"

TRAIN_EVENT_STREAM_DISTINCT_SQL = f"WITH {EVENTS_CTE} SELECT DISTINCT aid, uid, label, ts FROM ev"

TRAIN_EVENT_DISTINCT_TTL_SQL = f"""WITH {EVENTS_CTE},
p AS (SELECT *, lag(publish_time) OVER (PARTITION BY aid, uid, label, ts ORDER BY publish_time, partition, "offset") AS prev FROM ev)
SELECT partition, "offset", aid, uid, label, ts FROM p WHERE prev IS NULL OR epoch_us(publish_time) - epoch_us(prev) >= 60000000"""

WINDOW_ALL_COUNTS_SQL = f"""WITH {EVENTS_CTE}
SELECT make_timestamp(floor(ts / 5000)::BIGINT * 5000 * 1000) AS window_start,
       make_timestamp((floor(ts / 5000)::BIGINT * 5000 + 5000) * 1000) AS window_end,
       count(*) AS events, CAST(sum(label) AS BIGINT) AS clicks
FROM ev GROUP BY floor(ts / 5000)::BIGINT"""

SCORE_WITH_LATEST_MODEL_SQL = f"""WITH {EVENTS_CTE},
m AS (SELECT floor(ts / 5000)::BIGINT * 5000 + 5000 AS model_end, sum(label) / count(*) AS score FROM ev GROUP BY 1)
SELECT e.partition, e."offset", e.ts, make_timestamp(m.model_end * 1000) AS model_end, CAST(m.score AS DOUBLE) AS score
FROM ev e ASOF LEFT JOIN m ON e.ts >= m.model_end"""

ASYNC_ENRICH_SQL = f"""WITH {EVENTS_CTE}
SELECT 'key-' || CAST(CASE WHEN uid < 0 THEN -((-uid) % 10) ELSE uid % 10 END AS VARCHAR) AS enrich_key, count(*) AS events FROM ev GROUP BY 1"""

AD_EVENT_JOIN_SQL = f"""WITH {EVENTS_CTE}
SELECT e.partition, e."offset", e.aid, e.uid, e.label, e.ts, a.advertiser_id, a.campaign_id, a.creative_id,
       a.creative_size, a.ad_category_id, a.product_id, a.product_type
FROM ev e JOIN ad_features a ON e.aid = a.aid"""

AD_BUFFERED_JOIN_SQL = f"""WITH {EVENTS_CTE},
f AS (SELECT aid, min(created_ms) AS first_ms FROM ad_features GROUP BY aid)
SELECT e.partition, e."offset", e.aid, a.created_ms, a.creative_id, 'right' AS triggered_by
FROM ev e JOIN f ON e.aid = f.aid JOIN ad_features a ON a.aid = e.aid WHERE e.ts >= f.first_ms AND a.created_ms <= e.ts
UNION ALL
SELECT e.partition, e."offset", e.aid, a.created_ms, a.creative_id, 'left' AS triggered_by
FROM ev e JOIN f ON e.aid = f.aid JOIN ad_features a ON a.aid = e.aid AND a.created_ms = f.first_ms WHERE e.ts < f.first_ms"""

TRAIN_LOOKUP_JOIN_SQL = f"""WITH {EVENTS_CTE},
t AS (SELECT *, row_number() OVER (PARTITION BY aid ORDER BY rec_id) AS rn FROM ad_train)
SELECT e.partition, e."offset", e.aid, t.rec_id, t.uid, t.label FROM ev e JOIN t ON e.aid = t.aid WHERE t.rn <= 10"""


def resumable_counts_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Per-ad event counts computed in one batch pass; the streaming job must equal it."""
    return event_counts(train_events(spark, tables))
