"""Jobs over the user-profile topic: decode, row-time filter, tags and pattern matches."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.profile_rules import RULES, matches
from rivulet.operators.patterns import pattern_match
from rivulet.operators.scans import neighbour, row_number_by
from rivulet.operators.windows import floor_div
from rivulet.session import scratch_path
from rivulet.sources import topic
from rivulet.sources.tables import read_table

# The profile message fields, in schema order, with their JSON types.
PROFILE_FIELDS = [
    ("id", T.LongType()), ("name", T.StringType()), ("email", T.StringType()), ("phoneNum", T.StringType()),
    ("gender", T.StringType()), ("age", T.IntegerType()), ("education", T.StringType()), ("birthday", T.StringType()),
    ("cardId", T.StringType()), ("monthlySalary", T.IntegerType()), ("yearSalary", T.IntegerType()),
    ("language", T.StringType()), ("state", T.StringType()), ("province", T.StringType()), ("city", T.StringType()),
    ("company", T.StringType()), ("position", T.StringType()), ("companyAddress", T.StringType()),
    ("companyDistrict", T.StringType()), ("resideAddress", T.StringType()), ("resideDistrict", T.StringType()),
    ("registerDate", T.LongType()), ("registerChannel", T.StringType()), ("updateTime", T.LongType()),
    ("createTime", T.LongType()), ("platformId", T.IntegerType()), ("platformName", T.StringType()),
]
PROFILE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in PROFILE_FIELDS])
# Default cutoff of the row-time filter: epoch second 1483200000 (2016-12-31 16:00:00 UTC).
ROWTIME_CUTOFF_S = 1483200000


def snake(name: str) -> str:
    return re.sub(r"(?<!^)([A-Z])", r"_\1", name).lower()


def decode_profiles(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(profiles, quarantine)``: one row per distinct (partition, offset) with a valid JSON object."""
    m = topic.distinct_messages(messages.select("partition", "offset", F.col("timestamp").alias("publish_time"), "value"))
    decoded, quarantine = topic.decode_json(m, PROFILE_SCHEMA, required=["id"])
    cols = [F.col(n).alias(snake(n)) for n, _ in PROFILE_FIELDS]
    return decoded.select("partition", "offset", "publish_time", *cols), quarantine


def profiles(spark: SparkSession, tables: str) -> DataFrame:
    return decode_profiles(read_table(spark, tables, "profile_topic"))[0]


def decode_profiles_job(spark: SparkSession, tables: str) -> DataFrame:
    decoded, quarantine = decode_profiles(read_table(spark, tables, "profile_topic"))
    quarantine.write.mode("overwrite").parquet(scratch_path(spark, "profile-quarantine"))
    return decoded


def rowtime_filter(p: DataFrame, cutoff_s: int = ROWTIME_CUTOFF_S) -> DataFrame:
    """Messages created strictly after ``cutoff_s`` (whole epoch seconds of create_time).

    On a stream, create_time becomes the event-time attribute (watermark).
    """
    d = p.withColumn("_ct", F.timestamp_millis("create_time"))
    if p.isStreaming:
        d = d.withWatermark("_ct", "0 seconds")
    kept = d.where(floor_div(F.col("create_time"), 1000) > cutoff_s)
    return kept.select("partition", "offset", "id", "name", F.timestamp_millis("update_time").alias("update_time"), F.col("_ct").alias("create_time"))


def rowtime_filter_job(spark: SparkSession, tables: str) -> DataFrame:
    return rowtime_filter(profiles(spark, tables))


def profile_tags(p: DataFrame) -> DataFrame:
    """``(partition, offset, id, tag)`` for each rule a message meets."""
    tags = F.filter(F.array(*[F.when(matches(r), F.lit(r)) for r in RULES]), lambda x: x.isNotNull())
    return p.select("partition", "offset", "id", F.explode(tags).alias("tag"))


def profile_tags_job(spark: SparkSession, tables: str) -> DataFrame:
    return profile_tags(profiles(spark, tables))


def profile_pattern_match(p: DataFrame) -> DataFrame:
    """Matches of start, gender, language, birthday, city over each user's messages in publish order."""
    stages = {"start": F.lit(True), **{r: matches(r) for r in RULES}}
    day = F.to_date("publish_time")
    return pattern_match(p, "id", ["publish_time", "partition", "offset"], stages, ["partition", "offset"], day)


def profile_pattern_match_job(spark: SparkSession, tables: str) -> DataFrame:
    return profile_pattern_match(profiles(spark, tables))


# What a profile version holds: every message field but the user and the two time stamps.
VERSION_FIELDS = [snake(n) for n, _ in PROFILE_FIELDS if n not in ("id", "updateTime", "createTime")]
MONTH_MS = 30 * 86_400_000


def profile_history(p: DataFrame, chunk_ms: int = MONTH_MS) -> DataFrame:
    """Each user's successive profile versions and when each was valid.

    Messages count in order of create_time; of several with the same one, the
    last published counts, and those without one are left out. A version opens
    when a field of VERSION_FIELDS differs from the message before (NULL equals
    NULL) and lasts until the next one; the last version has no valid_to.
    """
    last = F.max_by(F.struct(*VERSION_FIELDS), F.struct("publish_time", "partition", "offset")).alias("_now")
    sent = p.where(F.col("create_time").isNotNull()).groupBy("id", F.col("create_time").alias("valid_from")).agg(last)
    chunk = floor_div(F.col("valid_from"), chunk_ms)
    sent = neighbour(sent, ["id"], ["valid_from"], chunk, F.col("_now"), "_before")
    opened = sent.where(~F.col("_before.value").eqNullSafe(F.col("_now"))).drop("_before")
    opened = row_number_by(opened, ["id"], ["valid_from"], chunk, "version")
    opened = neighbour(opened, ["id"], ["valid_from"], chunk, F.col("valid_from"), "_next", ahead=True)
    return opened.select("id", F.col("version").cast("int").alias("version"), "valid_from", F.col("_next.value").alias("valid_to"), "_now.*")


def profile_history_job(spark: SparkSession, tables: str) -> DataFrame:
    """Decode the profile topic, write the quarantine and the history table, return the history."""
    decoded = decode_profiles_job(spark, tables)
    out = scratch_path(spark, "profile-history")
    profile_history(decoded).write.parquet(out)
    return spark.read.parquet(out)


# Expected results stated in SQL over the profile topic.
def _field_sql(n: str, t) -> str:
    path = f"'$.{n}'"
    if isinstance(t, T.StringType):
        return f"(value ->> {path}) AS {snake(n)}"
    kind = "INTEGER" if isinstance(t, T.IntegerType) else "BIGINT"
    return f"CAST(value ->> {path} AS {kind}) AS {snake(n)}"


def _valid_sql() -> str:
    checks = ["json_valid(value)", "json_type(value) = 'OBJECT'", "json_type(value, '$.id') IN ('BIGINT', 'UBIGINT')", "TRY_CAST(value ->> '$.id' AS BIGINT) IS NOT NULL"]
    for n, t in PROFILE_FIELDS[1:]:
        jt = f"json_type(value, '$.{n}')"
        if isinstance(t, T.StringType):
            checks.append(f"({jt} IS NULL OR {jt} IN ('NULL', 'VARCHAR'))")
        else:
            kind = "INTEGER" if isinstance(t, T.IntegerType) else "BIGINT"
            checks.append(f"({jt} IS NULL OR {jt} = 'NULL' OR ({jt} IN ('BIGINT', 'UBIGINT') AND TRY_CAST(value ->> '$.{n}' AS {kind}) IS NOT NULL))")
    return " AND ".join(checks)


PROFILES_CTE = f"""pr AS (
  SELECT partition, "offset", "timestamp" AS publish_time, {", ".join(_field_sql(n, t) for n, t in PROFILE_FIELDS)}
  FROM (SELECT DISTINCT partition, "offset", "timestamp", value FROM profile_topic)
  WHERE {_valid_sql()})"""

DECODE_PROFILES_SQL = f"WITH {PROFILES_CTE} SELECT * FROM pr"

ROWTIME_FILTER_SQL = f"""WITH {PROFILES_CTE}
SELECT partition, "offset", id, name, make_timestamp(update_time * 1000) AS update_time, make_timestamp(create_time * 1000) AS create_time
FROM pr WHERE floor(create_time / 1000) > {ROWTIME_CUTOFF_S}"""

_BDAY = "CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(birthday AS DATE) END"

PROFILE_TAGS_SQL = f"""WITH {PROFILES_CTE}
SELECT partition, "offset", id, 'gender' AS tag FROM pr WHERE gender = '女'
UNION ALL SELECT partition, "offset", id, 'language' FROM pr WHERE lower(language) = 'en_us'
UNION ALL SELECT partition, "offset", id, 'birthday' FROM pr WHERE {_BDAY} > DATE '1980-01-01' AND {_BDAY} < DATE '1989-12-31'
UNION ALL SELECT partition, "offset", id, 'city' FROM pr WHERE lower(city) = 'memphis'"""

_VERSION = ", ".join(VERSION_FIELDS)
PROFILE_HISTORY_SQL = f"""WITH {PROFILES_CTE},
sent AS (SELECT * FROM pr WHERE create_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, create_time ORDER BY publish_time DESC, partition DESC, "offset" DESC) = 1),
seen AS (SELECT *, row({_VERSION}) AS now, lag(row({_VERSION})) OVER w AS before, row_number() OVER w AS nth
  FROM sent WINDOW w AS (PARTITION BY id ORDER BY create_time)),
opened AS (SELECT * FROM seen WHERE nth = 1 OR now IS DISTINCT FROM before)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, create_time AS valid_from, lead(create_time) OVER w AS valid_to, {_VERSION}
FROM opened WINDOW w AS (PARTITION BY id ORDER BY create_time)"""
