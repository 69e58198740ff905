"""Car readings: parse text records and report top speeds at distance triggers."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.windows import floor_div
from rivulet.sources.tables import read_table

# A reading line: '(' car ',' speed ',' distance ',' ts ')', speed may be empty.
LINE_PATTERN = r"^\((-?[0-9]+),(-?[0-9]*),([^,()]+),(-?[0-9]+)\)$"


def parse_line_records(lines: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """``(readings, quarantine)`` from lines shaped ``(car,speed,distance,ts)``; works on streams too."""
    def g(i: int):
        return F.regexp_extract(F.col(value), LINE_PATTERN, i)

    d = lines.select(
        F.col(value).alias("_raw"),
        F.col(value).rlike(LINE_PATTERN).alias("_shape"),
        g(1).try_cast("long").alias("car_id"),
        F.when(g(2) == "", None).otherwise(g(2).try_cast("int")).alias("speed"),
        g(3).try_cast("double").alias("distance"),
        g(4).try_cast("long").alias("ts"),
        ((g(2) == "") | g(2).try_cast("int").isNotNull()).alias("_speed_ok"),
    )
    ok = F.coalesce(F.col("_shape") & F.col("car_id").isNotNull() & F.col("_speed_ok") & F.col("distance").isNotNull() & F.col("ts").isNotNull(), F.lit(False))
    d = d.withColumn("_ok", ok)
    return d.where("_ok").select("car_id", "speed", "distance", "ts"), d.where(~F.col("_ok")).select(F.col("_raw").alias("raw"))


def parse_line_records_from_text(spark: SparkSession, path: str) -> DataFrame:
    from rivulet.sources.text import scan_text

    return parse_line_records(scan_text(spark, path))[0]


# Readings are scanned in one-kilometre chunks of distance.
KM = 1000.0


def records(readings: DataFrame, chunk_ms: int) -> DataFrame:
    """The readings (car_id, ts, distance) whose distance is above that of all earlier ones of the car.

    The greatest distance so far is found inside each (car, chunk of time),
    and before it from one row per chunk.
    """
    r = readings.select("car_id", "ts", "distance", floor_div(F.col("ts"), chunk_ms).alias("_chunk"))
    earlier = Window.partitionBy("car_id", "_chunk").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("car_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = r.groupBy("car_id", "_chunk").agg(F.max("distance").alias("_max")).select("car_id", "_chunk", F.max("_max").over(before).alias("_carry"))
    r = r.withColumn("_so_far", F.max("distance").over(earlier)).join(chunks, ["car_id", "_chunk"])
    return r.where(F.greatest("_so_far", "_carry").isNull() | (F.col("distance") > F.greatest("_so_far", "_carry"))).select("car_id", "ts", "distance")


def next_trigger(readings: DataFrame, delta: float) -> DataFrame:
    """Per reading, the time of the car's first reading with distance above ``distance + delta``.

    ``readings`` are records, so distance rises along a car's time and this is
    an as-of match on distance: queries and readings are merged per (car, kilometre) chunk,
    and a query left unmatched in its chunk takes the first reading of the
    car's next non-empty chunk.
    """
    r = readings.select("car_id", "ts", "distance")
    facts = r.select("car_id", F.col("distance").alias("_v"), F.lit(0).alias("_kind"), F.col("ts").alias("_fact_ts"), F.lit(None).cast("long").alias("ts"))
    queries = r.select("car_id", (F.col("distance") + delta).alias("_v"), F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_fact_ts"), "ts")
    u = facts.unionByName(queries).withColumn("_chunk", F.floor(F.col("_v") / KM).cast("long"))
    after = Window.partitionBy("car_id", "_chunk").orderBy("_v", "_kind", "_fact_ts").rowsBetween(1, Window.unboundedFollowing)
    u = u.withColumn("_next_local", F.first("_fact_ts", ignorenulls=True).over(after))
    firsts = facts.withColumn("_chunk", F.floor(F.col("_v") / KM).cast("long")).groupBy("car_id", "_chunk").agg(F.min_by("_fact_ts", F.struct("_v", "_fact_ts")).alias("_first"))
    chunks = u.select("car_id", "_chunk").distinct().join(firsts, ["car_id", "_chunk"], "left")
    later = Window.partitionBy("car_id").orderBy("_chunk").rowsBetween(1, Window.unboundedFollowing)
    carry = chunks.select("car_id", "_chunk", F.first("_first", ignorenulls=True).over(later).alias("_carry"))
    q = u.where(F.col("_kind") == 1).join(carry, ["car_id", "_chunk"], "inner")
    return q.select("car_id", "ts", F.coalesce("_next_local", "_carry").alias("next_ts"))


# Readings are walked in one-hour chunks of event time per car.
CHAIN_CHUNK_MS = 3_600_000

_LANDING = T.StructType([T.StructField("car_id", T.LongType()), T.StructField("_chunk", T.LongType()), T.StructField("ts", T.LongType()), T.StructField("landing", T.LongType())])
_ENTRY = T.StructType([T.StructField("car_id", T.LongType()), T.StructField("_chunk", T.LongType()), T.StructField("entry", T.LongType())])
_FIRE = T.StructType([T.StructField("car_id", T.LongType()), T.StructField("ts", T.LongType())])


def _as_int(v) -> int | None:
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else int(v)


def _chunk_landings(pdf: pd.DataFrame) -> pd.DataFrame:
    """For each entry candidate of one (car, chunk): where its chain leaves the chunk."""
    pdf = pdf.sort_values("ts", kind="stable")
    ts = [int(t) for t in pdf["ts"]]
    nxt = [_as_int(v) for v in pdf["next_ts"]]
    at = {t: i for i, t in enumerate(ts)}
    land: list[int | None] = [None] * len(ts)
    for i in range(len(ts) - 1, -1, -1):
        j = at.get(nxt[i]) if nxt[i] is not None else None
        land[i] = land[j] if j is not None else nxt[i]
    cand = pdf["_cand"].to_numpy(dtype=bool)
    rows = [(int(pdf["car_id"].iloc[0]), int(pdf["_chunk"].iloc[0]), ts[i], land[i]) for i in range(len(ts)) if cand[i]]
    return pd.DataFrame(rows, columns=["car_id", "_chunk", "ts", "landing"]).astype({"landing": "Int64"})


def _chunk_entries(pdf: pd.DataFrame, chunk_ms: int) -> pd.DataFrame:
    """Walk one car's chunk summaries from its first reading: the chain's entry into each chunk."""
    landing = {int(t): _as_int(v) for t, v in zip(pdf["ts"], pdf["landing"])}
    car = int(pdf["car_id"].iloc[0])
    e: int | None = min(landing)
    rows = []
    while e is not None:
        rows.append((car, e // chunk_ms, e))
        e = landing.get(e)
    return pd.DataFrame(rows, columns=["car_id", "_chunk", "entry"])


def _chunk_fires(pdf: pd.DataFrame) -> pd.DataFrame:
    """Follow the chain inside one (car, chunk) from its entry; every node reached is a trigger."""
    entry = _as_int(pdf["entry"].iloc[0])
    nxt = {int(t): _as_int(v) for t, v in zip(pdf["ts"], pdf["next_ts"])}
    car = int(pdf["car_id"].iloc[0])
    rows, e = [], entry
    while e is not None and e in nxt:
        rows.append((car, e))
        e = nxt[e]
    return pd.DataFrame(rows, columns=["car_id", "ts"])


def trigger_chain(readings: DataFrame, delta: float, chunk_ms: int = CHAIN_CHUNK_MS) -> DataFrame:
    """``(car_id, ts)`` of the readings that fire: first -> next -> next ..., without the first.

    A reading that fires lies above all earlier ones: those before the last
    firing were no higher than that one, and those after it within ``delta`` of
    it. So only records are searched, also where distance falls in between.
    Every reading's next trigger comes from ``next_trigger``. A chain can only
    enter a chunk at a reading some earlier chunk points to (or at the car's
    first reading), so each (car, chunk) group records, for those entry
    candidates only, where the chain leaves the chunk. Walking these few rows
    per car picks the real entry of every chunk, and a last pass per
    (car, chunk) follows the chain from it. Work stays split by chunk, so no
    car's whole history meets in one task.
    """
    def chunk(c: str):
        return floor_div(F.col(c), chunk_ms)

    readings = records(readings, chunk_ms)
    nxt = next_trigger(readings, delta).withColumn("_chunk", chunk("ts"))
    heads = readings.groupBy("car_id").agg(F.min("ts").alias("ts"))
    crossing = nxt.where(F.col("next_ts").isNotNull() & (chunk("next_ts") != F.col("_chunk"))).select("car_id", F.col("next_ts").alias("ts"))
    cands = crossing.unionByName(heads).distinct().withColumn("_cand", F.lit(True))
    marked = nxt.join(cands, ["car_id", "ts"], "left").fillna(False, ["_cand"])
    summary = marked.groupBy("car_id", "_chunk").applyInPandas(_chunk_landings, _LANDING)
    entries = summary.groupBy("car_id").applyInPandas(lambda pdf: _chunk_entries(pdf, chunk_ms), _ENTRY)
    walked = nxt.join(entries, ["car_id", "_chunk"], "inner").groupBy("car_id", "_chunk").applyInPandas(_chunk_fires, _FIRE)
    return walked.join(heads, ["car_id", "ts"], "left_anti")


def top_speed(readings: DataFrame, delta: float = 50.0, keep_ms: int = 10000) -> DataFrame:
    """At every trigger, the car's fastest reading of the last ``keep_ms`` (earliest wins ties).

    Copies (same car and time) count once; readings whose distance is no finite number are left out.
    A car's first reading sets the baseline; a reading more than ``delta``
    metres past the baseline fires and becomes the new baseline. The window
    ``(t - keep_ms, t]`` is matched by a band join on time buckets of
    ``keep_ms``, so each firing meets only two buckets of its car.
    """
    r = readings.where(~F.isnan("distance") & (F.abs("distance") < float("inf"))).dropDuplicates(["car_id", "ts"])
    fires = trigger_chain(r, delta).withColumnRenamed("ts", "fire_ts")
    fb = fires.select("car_id", "fire_ts", F.explode(F.array(floor_div(F.col("fire_ts"), keep_ms), floor_div(F.col("fire_ts"), keep_ms) - 1)).alias("_b"))
    rb = r.where(F.col("speed").isNotNull()).withColumn("_b", floor_div(F.col("ts"), keep_ms))
    band = fb.join(rb, ["car_id", "_b"]).where((F.col("ts") > F.col("fire_ts") - keep_ms) & (F.col("ts") <= F.col("fire_ts")))
    best = band.groupBy("car_id", "fire_ts").agg(F.max_by(F.struct("ts", "speed", "distance"), F.struct(F.col("speed"), -F.col("ts"))).alias("_best"))
    out = fires.join(best, ["car_id", "fire_ts"], "left")
    return out.select("car_id", "fire_ts", F.col("_best.ts").alias("ts"), F.col("_best.speed").alias("speed"), F.col("_best.distance").alias("distance"))


def top_speed_job(spark: SparkSession, tables: str) -> DataFrame:
    return top_speed(read_table(spark, tables, "car_readings"))


# Expected result stated in SQL: the trigger chain followed by recursion.
TOP_SPEED_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT car_id, ts, speed, distance FROM car_readings),
chain(car_id, ts, distance, n) AS (
  SELECT car_id, min(ts), arg_min(distance, ts), 0 FROM r GROUP BY car_id
  UNION ALL
  SELECT c.car_id, nx.ts, nx.distance, c.n + 1 FROM chain c,
    LATERAL (SELECT ts, distance FROM r WHERE r.car_id = c.car_id AND r.ts > c.ts AND r.distance > c.distance + 50 ORDER BY ts LIMIT 1) nx
),
best AS (
  SELECT c.car_id, c.ts AS fire_ts, arg_max(r.ts, (r.speed, -r.ts)) AS bts
  FROM chain c JOIN r ON r.car_id = c.car_id AND r.ts > c.ts - 10000 AND r.ts <= c.ts AND r.speed IS NOT NULL
  WHERE c.n > 0 GROUP BY c.car_id, c.ts
)
SELECT b.car_id, b.fire_ts, r.ts, r.speed, r.distance FROM best b JOIN r ON r.car_id = b.car_id AND r.ts = b.bts
"""
