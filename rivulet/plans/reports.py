"""Reports that join the training-event topic with the ad catalogue and the user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.scans import as_of
from rivulet.operators.windows import floor_div
from rivulet.plans.events import DAY_MS, EVENTS_CTE, decode_train_events_job, stream_distinct
from rivulet.plans.profiles import PROFILES_CTE, decode_profiles_job
from rivulet.session import scratch_path
from rivulet.sources.tables import read_table

AD_VALUES = ["campaign_id", "ad_category_id", "product_type"]
PROFILE_VALUES = ["gender", "age", "education", "city"]
HOUR_MS = 3_600_000


def with_ad(events: DataFrame, ads: DataFrame, values: list[str]) -> DataFrame:
    """Events with ``values`` of their ad as it stood at ``ts``; NULL before its first catalogue row."""
    return as_of(events, ads, ["aid"], "ts", "created_ms", AD_VALUES, values, DAY_MS)


def ad_click_features(events: DataFrame, ads: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every distinct event with the ad's attributes and the user's profile in force when it happened.

    Nothing dated after an event shows in its row. A NULL of the row in force
    stays NULL, whatever older rows hold.
    """
    known = profiles.where(F.col("create_time").isNotNull()).withColumnRenamed("id", "uid")
    order = ["publish_time", "partition", "offset"]
    return as_of(with_ad(stream_distinct(events), ads, AD_VALUES), known, ["uid"], "ts", "create_time", order, PROFILE_VALUES, DAY_MS)


def ad_click_features_job(spark: SparkSession, tables: str) -> DataFrame:
    """Decode both topics, each with its quarantine, and write the feature table."""
    events, profiles = decode_train_events_job(spark, tables), decode_profiles_job(spark, tables)
    out = scratch_path(spark, "ad-click-features")
    features = ad_click_features(events, read_table(spark, tables, "ad_features"), profiles)
    features.select("aid", "uid", "label", "ts", *AD_VALUES, *PROFILE_VALUES).write.parquet(out)
    return spark.read.parquet(out)


def campaign_hourly_clicks(events: DataFrame, ads: DataFrame) -> DataFrame:
    """Impressions, clicks and click rate per campaign and UTC hour of event time.

    Redelivered events count once. Events whose ad had no catalogue row yet
    form a group without a campaign.
    """
    placed = with_ad(stream_distinct(events), ads, ["campaign_id"])
    hour = F.timestamp_millis(floor_div(F.col("ts"), HOUR_MS) * HOUR_MS).alias("hour_start")
    counts = placed.groupBy("campaign_id", hour).agg(F.count(F.lit(1)).alias("events"), F.sum("label").cast("long").alias("clicks"))
    return counts.withColumn("click_rate", F.col("clicks") / F.col("events"))


def campaign_hourly_clicks_job(spark: SparkSession, tables: str) -> DataFrame:
    return campaign_hourly_clicks(decode_train_events_job(spark, tables), read_table(spark, tables, "ad_features"))


# Expected results stated in SQL: one catalogue row per ad and creation time, one
# profile per user and creation time, each matched to the latest at or before the event.
_PLACED_CTE = f"""{EVENTS_CTE},
e AS (SELECT DISTINCT aid, uid, label, ts FROM ev),
a AS (SELECT aid, created_ms, campaign_id, ad_category_id, product_type FROM ad_features
  QUALIFY row_number() OVER (PARTITION BY aid, created_ms ORDER BY campaign_id DESC, ad_category_id DESC, product_type DESC) = 1),
placed AS (SELECT e.*, a.campaign_id, a.ad_category_id, a.product_type FROM e ASOF LEFT JOIN a ON e.aid = a.aid AND e.ts >= a.created_ms)"""

AD_CLICK_FEATURES_SQL = f"""WITH {_PLACED_CTE}, {PROFILES_CTE},
u AS (SELECT * FROM pr WHERE create_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, create_time ORDER BY publish_time DESC, partition DESC, "offset" DESC) = 1)
SELECT p.*, u.gender, u.age, u.education, u.city FROM placed p ASOF LEFT JOIN u ON p.uid = u.id AND p.ts >= u.create_time"""

CAMPAIGN_HOURLY_CLICKS_SQL = f"""WITH {_PLACED_CTE}
SELECT campaign_id, make_timestamp(floor(ts / 3600000)::BIGINT * 3600000000) AS hour_start, count(*) AS events,
       CAST(sum(label) AS BIGINT) AS clicks, sum(label) / count(*) AS click_rate
FROM placed GROUP BY campaign_id, floor(ts / 3600000)::BIGINT"""
