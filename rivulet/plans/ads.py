"""Batch jobs over the ad catalogue and the training records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators import relational as rel
from rivulet.operators.windows import floor_div
from rivulet.plans.events import EVENTS_CTE, train_events
from rivulet.session import scratch_path
from rivulet.sources import topic
from rivulet.sources.delimited import AD_FEATURE_CSV_SCHEMA, TRAIN_RECORD_CSV_SCHEMA, read_header_csv
from rivulet.sources.tables import read_table
from rivulet.sources.text import sink_csv


def _sides(spark: SparkSession, tables: str):
    return read_table(spark, tables, "ad_features"), read_table(spark, tables, "ad_train")


def labels_export(spark: SparkSession, tables: str) -> DataFrame:
    """Every known (aid, uid, label), from the records table and the event topic, written once as comma-separated text.

    This is the input of tools outside Spark; the rows are read back from the
    text. Labels that are missing stay empty.
    """
    records = read_table(spark, tables, "ad_train").select("aid", "uid", "label")
    labels = rel.union_distinct(records, train_events(spark, tables).select("aid", "uid", "label"))
    out = scratch_path(spark, "labels-csv")
    sink_csv(labels, out, sep=",")
    return spark.read.schema("aid long, uid long, label int").csv(out)


def join_inner(spark: SparkSession, tables: str) -> DataFrame:
    ads, train = _sides(spark, tables)
    return rel.join_payload(ads, train, "aid", "creative_id", "uid", "inner")


def join_left(spark: SparkSession, tables: str) -> DataFrame:
    ads, train = _sides(spark, tables)
    return rel.join_payload(ads, train, "aid", "creative_id", "uid", "left")


def join_right(spark: SparkSession, tables: str) -> DataFrame:
    ads, train = _sides(spark, tables)
    return rel.join_payload(ads, train, "aid", "creative_id", "uid", "right")


def join_full(spark: SparkSession, tables: str) -> DataFrame:
    ads, train = _sides(spark, tables)
    return rel.join_payload(ads, train, "aid", "creative_id", "uid", "full")


def join_left_not_null(spark: SparkSession, tables: str) -> DataFrame:
    ads, train = _sides(spark, tables)
    return rel.join_left_not_null(ads, train.select("aid", "uid"), "aid", ["aid", "creative_id", "uid"], "uid")


def join_left_default(spark: SparkSession, tables: str) -> DataFrame:
    ads, train = _sides(spark, tables)
    return rel.join_left_default(ads, train, "aid", ["creative_id"], "uid", "uid_text", "000")


def sort_table(spark: SparkSession, tables: str) -> DataFrame:
    train = read_table(spark, tables, "ad_train").select("rec_id", "aid", "uid", "label")
    return rel.sort_table(train, ["aid", "rec_id"])


def group_max(records: DataFrame) -> DataFrame:
    """Greatest uid per ad; on a stream, emitted in update mode as the maximum changes."""
    return records.groupBy("aid").agg(F.max("uid").alias("max_uid"))


def stream_group_max_batch(spark: SparkSession, tables: str) -> DataFrame:
    return group_max(read_table(spark, tables, "ad_train"))


# Records are scanned in rec_id ranges of this many ids.
REC_CHUNK = 65536


def retract_changelog(records: DataFrame, chunk: int = REC_CHUNK) -> DataFrame:
    """The per-ad maximum uid as a changelog in rec_id order: retract the old row, add the new.

    A record raises its ad's maximum when its uid exceeds every earlier uid
    of that ad. The earlier maximum is the larger of the maximum earlier in
    the record's rec_id chunk and the carried maximum of the ad's earlier
    chunks, so a hot ad is scanned by many tasks.
    """
    d = records.select("rec_id", "aid", "uid").withColumn("_chunk", floor_div(F.col("rec_id"), chunk))
    local = Window.partitionBy("aid", "_chunk").orderBy("rec_id").rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local_prev", F.max("uid").over(local))
    per_chunk = d.groupBy("aid", "_chunk").agg(F.max("uid").alias("_cmax"))
    earlier = Window.partitionBy("aid").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select("aid", "_chunk", F.max("_cmax").over(earlier).alias("_carry"))
    d = d.join(carry, ["aid", "_chunk"]).withColumn("_prev", F.greatest("_local_prev", "_carry"))
    raised = d.where(F.col("_prev").isNull() | (F.col("uid") > F.col("_prev")))
    changes = F.filter(
        F.array(
            F.when(F.col("_prev").isNotNull(), F.struct(F.lit(False).alias("is_add"), F.col("_prev").alias("max_uid"))),
            F.struct(F.lit(True).alias("is_add"), F.col("uid").alias("max_uid")),
        ),
        lambda x: x.isNotNull(),
    )
    out = raised.select("rec_id", "aid", F.explode(changes).alias("_c"))
    return out.select("rec_id", "aid", "_c.is_add", "_c.max_uid")


def retract_changelog_job(spark: SparkSession, tables: str) -> DataFrame:
    return retract_changelog(read_table(spark, tables, "ad_train"))


def delimited_messages(records: DataFrame, send_ms=None) -> DataFrame:
    """``(key, value)``: key rec_id, value 'aid,uid,label,send_ms' (NULL label left empty)."""
    send = send_ms if send_ms is not None else F.unix_millis(F.current_timestamp())
    return records.select(F.col("rec_id").alias("key"), topic.encode_delimited(["aid", "uid", "label", send]).alias("value"))


def publish_training_records(spark: SparkSession, records: DataFrame, target: str) -> DataFrame:
    """Publish keyed comma-joined messages; returns what the topic holds."""
    topic.publish(delimited_messages(records), target)
    back = spark.read.parquet(target)
    return back.select(F.col("key").cast("long").alias("key"), "value")


def ad_features_json(spark: SparkSession, csv_path: str) -> DataFrame:
    """One JSON message per ad-feature CSV row, with the eight integer fields."""
    ads = read_header_csv(spark, csv_path, AD_FEATURE_CSV_SCHEMA)
    names = ["aid", "advertiserId", "campaignId", "creativeId", "creativeSize", "adCategoryId", "productId", "productType"]
    return ads.select(topic.encode_json({n: n for n in names}).alias("value"))


def ad_train_json(spark: SparkSession, csv_path: str) -> DataFrame:
    """One JSON message per training-record CSV row: aid, uid and label."""
    recs = read_header_csv(spark, csv_path, TRAIN_RECORD_CSV_SCHEMA)
    return recs.select(topic.encode_json({n: n for n in ["aid", "uid", "label"]}).alias("value"))


def publish_json(spark: SparkSession, messages: DataFrame, target: str) -> DataFrame:
    """Publish unkeyed messages; returns what the topic holds."""
    topic.publish(messages, target)
    return spark.read.parquet(target).select("value")


# Field layout of an ad-feature message; any field may be empty (NULL).
AD_FEATURE_FIELDS = [
    ("aid", "long?"), ("advertiser_id", "long?"), ("campaign_id", "long?"), ("creative_id", "long?"),
    ("creative_size", "int?"), ("ad_category_id", "long?"), ("product_id", "long?"), ("product_type", "int?"),
]


def decode_ad_features(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed ad-feature rows from comma-joined messages with exactly eight integer fields."""
    decoded, quarantine = topic.decode_delimited(messages.select("value"), AD_FEATURE_FIELDS)
    return decoded, quarantine


def decode_ad_features_job(messages: DataFrame, quarantine_path: str) -> DataFrame:
    """The typed rows of ad-feature messages; malformed messages are written to ``quarantine_path``."""
    decoded, quarantine = decode_ad_features(messages)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return decoded


# Expected results stated in SQL for the ad joins.
JOIN_INNER_SQL = """
SELECT a.aid, CAST(a.creative_id AS VARCHAR) || ' ' || CAST(t.uid AS VARCHAR) AS payload
FROM ad_features a JOIN ad_train t ON a.aid = t.aid
"""

JOIN_LEFT_SQL = """
SELECT a.aid, CASE WHEN t.aid IS NULL THEN CAST(a.creative_id AS VARCHAR)
                   ELSE CAST(a.creative_id AS VARCHAR) || ' ' || CAST(t.uid AS VARCHAR) END AS payload
FROM ad_features a LEFT JOIN ad_train t ON a.aid = t.aid
"""

JOIN_RIGHT_SQL = """
SELECT t.aid, CASE WHEN a.aid IS NULL THEN CAST(t.uid AS VARCHAR)
                   ELSE CAST(a.creative_id AS VARCHAR) || ' ' || CAST(t.uid AS VARCHAR) END AS payload
FROM ad_features a RIGHT JOIN ad_train t ON a.aid = t.aid
"""

JOIN_FULL_SQL = """
SELECT coalesce(a.aid, t.aid) AS aid,
       CASE WHEN t.aid IS NULL THEN CAST(a.creative_id AS VARCHAR)
            WHEN a.aid IS NULL THEN CAST(t.uid AS VARCHAR)
            ELSE CAST(a.creative_id AS VARCHAR) || ' ' || CAST(t.uid AS VARCHAR) END AS payload
FROM ad_features a FULL JOIN ad_train t ON a.aid = t.aid
"""

JOIN_LEFT_NOT_NULL_SQL = """
SELECT a.aid, a.creative_id, t.uid FROM ad_features a LEFT JOIN ad_train t ON a.aid = t.aid WHERE t.uid IS NOT NULL
"""

JOIN_LEFT_DEFAULT_SQL = """
SELECT a.aid, a.creative_id, CASE WHEN t.aid IS NULL THEN '000' ELSE CAST(t.uid AS VARCHAR) END AS uid_text
FROM ad_features a LEFT JOIN ad_train t ON a.aid = t.aid
"""

SORT_TABLE_SQL = "SELECT rec_id, aid, uid, label FROM ad_train ORDER BY aid, rec_id"

STREAM_GROUP_MAX_SQL = "SELECT aid, max(uid) AS max_uid FROM ad_train GROUP BY aid"

RETRACT_CHANGELOG_SQL = """
WITH p AS (SELECT rec_id, aid, uid, max(uid) OVER (PARTITION BY aid ORDER BY rec_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM ad_train),
r AS (SELECT * FROM p WHERE prev IS NULL OR uid > prev)
SELECT rec_id, aid, false AS is_add, prev AS max_uid FROM r WHERE prev IS NOT NULL
UNION ALL SELECT rec_id, aid, true AS is_add, uid AS max_uid FROM r
"""

LABELS_EXPORT_SQL = f"WITH {EVENTS_CTE} SELECT aid, uid, label FROM ad_train UNION SELECT aid, uid, label FROM ev"
