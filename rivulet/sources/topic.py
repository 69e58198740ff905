"""Message topics: read a topic (or a dump with the same columns), decode and publish messages.

A topic arrives as ``(topic, partition, offset, timestamp, key, value)`` rows,
which is what Spark's Kafka source yields; the same functions decode a stored
dump of a topic. Publishing writes ``(key, value)`` rows to a Kafka sink when
``kafka_options`` are given, otherwise to a folder holding the messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_TEXT = "-?[0-9]+"


def read_topic(spark: SparkSession, kafka_options: dict[str, str], stream: bool = False) -> DataFrame:
    """A Kafka topic from its earliest offset, with the value as text."""
    reader = (spark.readStream if stream else spark.read).format("kafka").option("startingOffsets", "earliest")
    for k, v in kafka_options.items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select("topic", "partition", "offset", "timestamp", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per ``(partition, offset)``: exact copies of a message collapse to one."""
    return df.dropDuplicates(["partition", "offset"])


def decode_delimited(df: DataFrame, fields: list[tuple[str, str]], value: str = "value", sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Split ``value`` into typed fields; returns ``(decoded, quarantine)``.

    ``fields`` is ``[(name, "long" | "int" | "long?" | "int?")]``; a trailing
    ``?`` lets the field be empty (NULL). A message is valid when it has
    exactly that many fields and each is an optional minus sign followed by
    digits that fit the type. Quarantine keeps every other column plus the
    raw value.
    """
    parts = F.split(F.col(value), sep, -1)
    ok = F.col(value).isNotNull() & (F.size(parts) == len(fields))
    typed = []
    for i, (name, kind) in enumerate(fields):
        optional = kind.endswith("?")
        base = kind.rstrip("?")
        part = parts[i]
        good = part.rlike(rf"^{INT_TEXT}\z") & part.try_cast(base).isNotNull()
        ok = ok & ((part == "") | good if optional else good)
        typed.append(F.when(part == "", None).otherwise(part.try_cast(base)).cast(base).alias(name))
    d = df.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    keep = [c for c in df.columns if c != value]
    decoded = d.where("_ok").select(*keep, *typed)
    quarantine = d.where(~F.col("_ok")).select(*keep, F.col(value).alias("raw_value"))
    return decoded, quarantine


def decode_json(df: DataFrame, schema: T.StructType, value: str = "value", required: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse JSON objects with a fixed schema; returns ``(decoded, quarantine)``.

    A value that is not an object, has a field of the wrong JSON type, or
    lacks one of the ``required`` fields is quarantined, as is an empty or
    ``null`` value, and text after the object.
    """
    # In brackets, text after the object makes the value invalid or a second element. Text that closes the
    # brackets early is invalid within braces.
    whole = F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), F.col(value), F.lit("}")))
    kind = lambda path: F.schema_of_variant(F.try_variant_get(whole, path, "variant"))
    with_bad = T.StructType(schema.fields + [T.StructField("_corrupt", T.StringType())])
    parsed = F.from_json(F.col(value), with_bad, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    d = df.withColumn("_p", parsed)
    ok = F.col("_p").isNotNull() & F.col("_p._corrupt").isNull() & kind("$[0]").startswith("OBJECT") & kind("$[1]").isNull() & member.isNotNull()
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):  # the reader turns any value into text
            ok = ok & F.coalesce(kind(f"$[0].{f.name}"), F.lit("VOID")).isin("STRING", "VOID")
    for r in required or []:
        ok = ok & F.col(f"_p.{r}").isNotNull()
    d = d.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    keep = [c for c in df.columns if c != value]
    decoded = d.where("_ok").select(*keep, *[F.col(f"_p.{f.name}").alias(f.name) for f in schema.fields])
    quarantine = d.where(~F.col("_ok")).select(*keep, F.col(value).alias("raw_value"))
    return decoded, quarantine


def encode_delimited(cols: list[str | Column], sep: str = ",") -> Column:
    """Fields joined by ``sep``; a NULL field is written as an empty field."""
    return F.concat_ws(sep, *[F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols])


def encode_json(fields: dict[str, Column | str]) -> Column:
    """A JSON object of ``fields`` (name to column); NULL is written as JSON null."""
    s = F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()])
    return F.to_json(s, {"ignoreNullFields": "false"})


def publish(df: DataFrame, target: str | None = None, kafka_options: dict[str, str] | None = None) -> None:
    """Write ``(key, value)`` messages: to Kafka with ``kafka_options``, else to folder ``target``.

    On Kafka the producer is idempotent and waits for all in-sync replicas.
    """
    cols = [c for c in ("key", "value") if c in df.columns]
    out = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    if kafka_options:
        w = out.write.format("kafka").option("kafka.enable.idempotence", "true").option("kafka.acks", "all")
        for k, v in kafka_options.items():
            w = w.option(k, v)
        w.save()
    else:
        out.write.mode("overwrite").parquet(target)
