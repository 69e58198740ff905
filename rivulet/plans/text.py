"""Word counts, token numbering and text windows over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.text import whitespace_tokens, word_tokens
from rivulet.operators.scans import row_number_by
from rivulet.operators.windows import floor_div
from rivulet.sources import text as textio
from rivulet.sources.tables import read_table

# Lines per chunk when numbering tokens in line order. A word occurring in
# every line is numbered by many tasks, one per chunk of lines, and a global
# numbering of 10^12 lines keeps about 4 million chunk totals.
LINE_CHUNK = 262_144


def token_occurrences(lines: DataFrame, tokens) -> DataFrame:
    """``(line_id, position, word)`` for each token; position is 1-based within the line."""
    return lines.select("line_id", F.posexplode(tokens).alias("_pos", "word")).select(
        "line_id", (F.col("_pos") + 1).cast("int").alias("position"), "word"
    )


def word_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """``(word, count)`` over all lines: lower-cased, split at non-word characters."""
    return lines.select(F.explode(word_tokens(F.col(text))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_files(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Count the words of text files at ``src``, write 'word count' lines to ``dst``, return them."""
    counts = word_counts(textio.scan_text(spark, src))
    textio.sink_text(counts, dst, ["word", "count"], sep=" ")
    back = textio.scan_text(spark, dst)
    parts = F.split("value", " ")
    return back.select(parts[0].alias("word"), parts[1].cast("long").alias("count"))


def number_tokens(lines: DataFrame, chunk_lines: int = LINE_CHUNK) -> DataFrame:
    """Number every word occurrence 1, 2, ... in (line, position) order without gaps."""
    occ = token_occurrences(lines, word_tokens(F.col("text")))
    numbered = row_number_by(occ, [], ["line_id", "position"], floor_div(F.col("line_id"), chunk_lines), "seq")
    return numbered.select("seq", "line_id", "position", "word")


def token_sequence(spark: SparkSession, tables: str) -> DataFrame:
    return number_tokens(read_table(spark, tables, "text_lines"))


def running_word_count(lines: DataFrame, whitespace: bool = False, chunk_lines: int = LINE_CHUNK) -> DataFrame:
    """Each token occurrence with its word's count so far, in (line, position) order."""
    tokens = whitespace_tokens(F.col("text")) if whitespace else word_tokens(F.col("text"))
    occ = token_occurrences(lines, tokens)
    counted = row_number_by(occ, ["word"], ["line_id", "position"], floor_div(F.col("line_id"), chunk_lines), "count")
    return counted.select("line_id", "position", "word", "count")


def running_word_count_job(spark: SparkSession, tables: str) -> DataFrame:
    return running_word_count(read_table(spark, tables, "text_lines"))


def running_word_count_whitespace_job(spark: SparkSession, tables: str) -> DataFrame:
    return running_word_count(read_table(spark, tables, "text_lines"), whitespace=True)


def partition_counts(df: DataFrame) -> DataFrame:
    """Rows per input partition; partitions with no rows do not appear."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))


def partition_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return partition_counts(read_table(spark, tables, "text_lines"))


def timed_word_window_count(lines: DataFrame, size_ms: int = 20000, delay: str = "10 seconds") -> DataFrame:
    """Words (case kept) per tumbling event-time window, with each window's first time.

    On a stream the watermark trails the greatest event time by ``delay`` and
    state for closed windows is dropped.
    """
    tokens = lines.select(F.explode(word_tokens(F.col("text"), lower=False)).alias("word"), "event_ms")
    if lines.isStreaming:
        tokens = tokens.withColumn("_et", F.timestamp_millis("event_ms")).withWatermark("_et", delay)
        grouped = tokens.groupBy("word", F.window("_et", f"{size_ms} milliseconds").alias("_w"))
        return grouped.agg(F.count(F.lit(1)).alias("count"), F.min("event_ms").alias("first_ms")).select(
            "word", F.col("_w.start").alias("window_start"), "count", "first_ms"
        )
    start = floor_div(F.col("event_ms"), size_ms) * size_ms
    grouped = tokens.groupBy("word", start.alias("_start"))
    return grouped.agg(F.count(F.lit(1)).alias("count"), F.min("event_ms").alias("first_ms")).select(
        "word", F.timestamp_millis("_start").alias("window_start"), "count", "first_ms"
    )


def timed_word_window_count_job(spark: SparkSession, tables: str) -> DataFrame:
    return timed_word_window_count(read_table(spark, tables, "text_lines"))


def route_tokens(lines: DataFrame, max_len: int = 5) -> DataFrame:
    """Lower-cased tokens with ``arrived_at`` and a ``rejected`` flag for tokens over ``max_len``."""
    tok = lines.select(F.explode(word_tokens(F.col("text"))).alias("word"), "arrived_at")
    return tok.withColumn("rejected", F.length("word") > max_len)


def side_output_word_count(spark: SparkSession, lines: DataFrame, side_path: str, size: str = "5 seconds", max_len: int = 5) -> DataFrame:
    """Count short tokens per ingestion-time window; write 'rejected: <token>' lines for long ones.

    The side output is written here; the counts come back as a DataFrame.
    """
    routed = route_tokens(lines, max_len)
    rejected = routed.where("rejected").select(F.concat(F.lit("rejected: "), F.col("word")).alias("value"))
    rejected.write.mode("overwrite").option("lineSep", "\n").text(side_path)
    kept = routed.where(~F.col("rejected"))
    counts = kept.groupBy("word", F.window("arrived_at", size).alias("_w")).agg(F.count(F.lit(1)).alias("count"))
    return counts.select("word", F.col("_w.start").alias("window_start"), "count")


def read_lines_typed(spark: SparkSession, path: str) -> DataFrame:
    """Lines stored as JSON records ``(line_id, event_ms, arrived_at, text)``."""
    schema = T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("event_ms", T.LongType()),
            T.StructField("arrived_at", T.TimestampType()),
            T.StructField("text", T.StringType()),
        ]
    )
    return spark.read.schema(schema).json(path)


# Expected results stated in SQL for the text jobs.
_TOKENS = "list_filter(string_split_regex(lower(text), '[^A-Za-z0-9_]+'), lambda x: x <> '')"
_TOKENS_CASED = "list_filter(string_split_regex(text, '[^A-Za-z0-9_]+'), lambda x: x <> '')"

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_TOKENS}) AS word FROM text_lines) GROUP BY word
"""

TOKEN_SEQUENCE_SQL = f"""
WITH o AS (SELECT line_id, unnest({_TOKENS}) AS word, unnest(generate_series(1, len({_TOKENS}))) AS position FROM text_lines)
SELECT row_number() OVER (ORDER BY line_id, position) AS seq, line_id, CAST(position AS INTEGER) AS position, word FROM o
"""

RUNNING_WORD_COUNT_SQL = f"""
WITH o AS (SELECT line_id, unnest({_TOKENS}) AS word, unnest(generate_series(1, len({_TOKENS}))) AS position FROM text_lines)
SELECT line_id, CAST(position AS INTEGER) AS position, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, position) AS count FROM o
"""

_WS_PARTS = "string_split_regex(text, '[ \\t\\n\\r\\f\\x0B]')"
_WS_FROM_END = f"list_position(list_reverse(list_transform({_WS_PARTS}, lambda x: x <> '')), true)"
_WS_TOKENS = (
    f"CASE WHEN text = '' THEN [''] WHEN {_WS_FROM_END} IS NULL OR {_WS_FROM_END} = 0 THEN []::VARCHAR[] "
    f"ELSE list_slice({_WS_PARTS}, 1, len({_WS_PARTS}) - {_WS_FROM_END} + 1) END"
)

RUNNING_WORD_COUNT_WHITESPACE_SQL = f"""
WITH t AS (SELECT line_id, {_WS_TOKENS} AS toks FROM text_lines),
o AS (SELECT line_id, unnest(toks) AS word, unnest(generate_series(1, len(toks))) AS position FROM t)
SELECT line_id, CAST(position AS INTEGER) AS position, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, position) AS count FROM o
"""

TIMED_WORD_WINDOW_COUNT_SQL = f"""
WITH o AS (SELECT unnest({_TOKENS_CASED}) AS word, event_ms FROM text_lines)
SELECT word, make_timestamp((floor(event_ms / 20000)::BIGINT * 20000) * 1000) AS window_start,
       count(*) AS count, min(event_ms) AS first_ms
FROM o GROUP BY word, floor(event_ms / 20000)::BIGINT
"""

SIDE_OUTPUT_WORD_COUNT_SQL = f"""
WITH o AS (SELECT unnest({_TOKENS}) AS word, epoch_us(arrived_at) AS us FROM text_lines)
SELECT word, make_timestamp(floor(us / 5000000)::BIGINT * 5000000) AS window_start, count(*) AS count
FROM o WHERE length(word) <= 5 GROUP BY word, floor(us / 5000000)::BIGINT
"""


def side_output_word_count_job(spark: SparkSession, tables: str) -> DataFrame:
    """Side output goes to a fresh folder below the session's shared checkpoint folder."""
    from rivulet.session import scratch_path

    return side_output_word_count(spark, read_table(spark, tables, "text_lines"), scratch_path(spark, "rejected-tokens"))

COPY_TEXT_DATASET_SQL = "SELECT text AS value FROM text_lines"
