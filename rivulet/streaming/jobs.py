"""Continuous jobs on Structured Streaming.

Each job reads a stream, keeps its state in the checkpoint folder and writes
an exactly-once sink, so it can be stopped and started again from the
checkpoint without losing or repeating results. ``run_available`` runs a job
over the input present now; a long-running deployment starts the same
writer with a processing-time trigger instead. ``files_per_trigger`` is how
many new files a micro-batch takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.text import word_tokens
from rivulet.operators.windows import floor_div, top_n_per_group
from rivulet.plans import events as ev
from rivulet.sources.delimited import stream_behavior_csv
from rivulet.streaming.sinks import batch_writer, run_available
from rivulet.streaming.stateful import land_once
from rivulet.streaming.totals import running_sums_writer

# Columns of a topic as Spark's Kafka source or a stored dump presents it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def stream_topic_files(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Topic messages stored as parquet files, read as a stream in file order."""
    return spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(path)


def stream_train_events(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Decoded training events of a topic stream; copies of a message (same partition and offset) collapse.

    The de-duplication state keeps every (partition, offset) seen, which any
    later operator and output mode allows. Jobs over long histories can read a
    table that ``topic_once_stream`` keeps instead.
    """
    return ev.decode_train_events(stream_topic_files(spark, path, files_per_trigger))[0]


def quarantine_train_events(spark: SparkSession, src: str, sink: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Append the malformed messages of a training-event topic, with their raw value, to a table."""
    malformed = ev.decode_train_events(stream_topic_files(spark, src, files_per_trigger))[1]
    run_available(malformed.writeStream.format("parquet").option("path", sink), checkpoint)


def hot_items_stream(spark: SparkSession, src: str, sink: str, checkpoint: str, n: int = 3, files_per_trigger: int = 1) -> None:
    """Top ``n`` items per sliding hour (every five minutes), appended once each window closes.

    The watermark trails the greatest time seen, whatever the behaviour, by
    1 ms. A late view still counts in those of its windows that are open. All
    counts of a closed window arrive in one micro-batch, where they are ranked.
    """
    from rivulet.streaming.stateful import top_items_per_window

    rows = stream_behavior_csv(spark, src, max_files_per_trigger=files_per_trigger)
    views = rows.select(F.when(F.col("behavior") == "pv", F.col("item_id")).alias("item_id"), "ts")
    counts = top_items_per_window(views, n).withColumn("window_end", F.timestamp_seconds("window_end"))

    def rank(batch: DataFrame) -> DataFrame:
        return top_n_per_group(batch, ["window_end"], "views", ["item_id"], n).select("window_end", "rank", "item_id", "views")

    run_available(counts.writeStream.outputMode("append").foreachBatch(batch_writer(sink, rank)), checkpoint)


def ingest_behavior(spark: SparkSession, src: str, sink: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Append behaviour CSV files to a parquet table; the file sink is exactly-once."""
    rows = stream_behavior_csv(spark, src, max_files_per_trigger=files_per_trigger)
    run_available(rows.writeStream.format("parquet").option("path", sink), checkpoint)


def resumable_counts(spark: SparkSession, src: str, sink: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Per-ad event counts in update mode, each micro-batch's changes stored under its batch id."""
    counts = stream_train_events(spark, src, files_per_trigger).groupBy("aid").agg(F.count(F.lit(1)).alias("events"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), checkpoint)


def stream_group_max(spark: SparkSession, src: str, sink: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Greatest uid per ad over training records read as a stream, emitted as it changes."""
    schema = "rec_id long, aid long, uid long, label int"
    recs = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_trigger)).parquet(src)
    agg = recs.groupBy("aid").agg(F.max("uid").alias("max_uid"))
    run_available(agg.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), checkpoint)


def stream_distinct(spark: SparkSession, src: str, sink: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Each distinct training event once; the state holds every event seen."""
    out = ev.stream_distinct(stream_train_events(spark, src, files_per_trigger))
    run_available(out.writeStream.format("parquet").option("path", sink), checkpoint)


def ad_event_stream_join(spark: SparkSession, events_src: str, ads_src: str, sink: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Stream-stream inner join of events and ad rows on aid over all history (state never expires)."""
    ads_schema = "aid long, advertiser_id long, campaign_id long, creative_id long, creative_size int, ad_category_id long, product_id long, product_type int, created_ms long"
    ads = spark.readStream.schema(ads_schema).option("maxFilesPerTrigger", str(files_per_trigger)).parquet(ads_src)
    joined = ev.enrich_with_ads(stream_train_events(spark, events_src, files_per_trigger), ads)
    run_available(joined.writeStream.format("parquet").option("path", sink), checkpoint)


def ad_event_static_join(spark: SparkSession, events_src: str, ads: DataFrame, sink: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Stream-static join: each arriving event with every ad row of its aid from a finite table."""
    joined = ev.enrich_with_ads(stream_train_events(spark, events_src, files_per_trigger), ads)
    run_available(joined.writeStream.format("parquet").option("path", sink), checkpoint)


def running_word_count_stream(spark: SparkSession, src: str, sink: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Every word occurrence with its count so far, also across restarts; a hot word is counted by many tasks.

    Lines arrive as JSON records ``(line_id, event_ms, arrived_at, text)`` in
    line order; the output is written as 'line_id position word count' text.
    """
    from rivulet.plans.text import LINE_CHUNK, token_occurrences

    schema = "line_id long, event_ms long, arrived_at timestamp, text string"
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_trigger)).json(src)
    write = running_sums_writer(
        sink,
        f"{checkpoint}/totals",
        ["word"],
        ["line_id", "position"],
        floor_div(F.col("line_id"), LINE_CHUNK),
        {"count": F.lit(1).cast("long")},
        lambda rows: rows.select(F.concat_ws(" ", "line_id", "position", "word", "count").alias("value")),
        "text",
    )
    run_available(token_occurrences(lines, word_tokens(F.col("text"))).writeStream.foreachBatch(write), checkpoint)


def read_running_counts(spark: SparkSession, sink: str) -> DataFrame:
    parts = F.split(F.col("value"), " ")
    return spark.read.text(sink).select(
        parts[0].cast("long").alias("line_id"), parts[1].cast("int").alias("position"), parts[2].alias("word"), parts[3].cast("long").alias("count")
    )


def label_running_sum_stream(spark: SparkSession, src: str, sink: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Replace each event's label by its user's running total and publish ``aid,uid,total,ts``.

    Earlier totals are kept with the checkpoint, and a hot user's events are
    summed by many tasks. The sink holds the message value next to its source
    partition and offset.
    """
    from rivulet.sources.topic import encode_delimited

    events = ev.decode_train_events(land_once(stream_topic_files(spark, src, files_per_trigger)), distinct=False)[0]
    fields = ["aid", "uid", "label_total", "ts"]
    write = running_sums_writer(
        sink,
        f"{checkpoint}/totals",
        ["uid"],
        ev.PUBLISH_ORDER,
        floor_div(F.unix_micros("publish_time"), ev.HOUR_US),
        {"label_total": F.col("label").cast("long")},
        lambda rows: rows.select("partition", "offset", *fields, encode_delimited(fields).alias("value")),
    )
    run_available(events.writeStream.foreachBatch(write), checkpoint)


def topic_once_stream(spark: SparkSession, src: str, sink: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Append every message of a topic to a table once, however late its copies arrive."""
    messages = land_once(stream_topic_files(spark, src, files_per_trigger))
    run_available(messages.writeStream.format("parquet").option("path", sink), checkpoint)


def timed_word_window_count_stream(spark: SparkSession, src: str, sink: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Words per 20 s event-time window with a 10 s watermark, as an update-mode changelog."""
    from rivulet.plans.text import timed_word_window_count

    schema = "line_id long, event_ms long, arrived_at timestamp, text string"
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_trigger)).json(src)
    counts = timed_word_window_count(lines)
    run_available(counts.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), checkpoint)


def grade_salary_stream_join(spark: SparkSession, grades_src: str, salaries_src: str, sink: str, checkpoint: str, size_ms: int = 2000, files_per_trigger: int = 1) -> None:
    """Stream-stream join on name within the same tumbling window; watermarks bound the state.

    Both sides carry a 10 s watermark on their event time, and the window
    start is a join key, so state of windows behind the watermark is dropped.
    """
    def side(path: str, schema: str, value: str) -> DataFrame:
        s = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_trigger)).parquet(path)
        s = s.withColumn("_et", F.timestamp_millis("ts")).withWatermark("_et", "10 seconds")
        return s.select("name", (floor_div(F.col("ts"), size_ms) * size_ms).alias("window_start"), value, F.col("_et").alias(f"_et_{value}"))

    g = side(grades_src, "name string, grade int, ts long", "grade")
    s = side(salaries_src, "name string, salary int, ts long", "salary")
    cond = (
        (g["name"] == s["name"])
        & (g["window_start"] == s["window_start"])
        & (F.col("_et_salary") >= F.col("_et_grade") - F.expr(f"INTERVAL {size_ms} MILLISECONDS"))
        & (F.col("_et_salary") <= F.col("_et_grade") + F.expr(f"INTERVAL {size_ms} MILLISECONDS"))
    )
    joined = g.join(s, cond, "inner").select(g["name"], g["window_start"], "grade", "salary")
    run_available(joined.writeStream.format("parquet").option("path", sink), checkpoint)


def async_enrich_stream(spark: SparkSession, src: str, sink: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Enrich each event through concurrent lookups, then count events per returned key (update mode)."""
    enriched = ev.async_enrich(stream_train_events(spark, src, files_per_trigger).select("uid"), "uid", ev.remainder_key)
    counts = enriched.groupBy("enrich_key").agg(F.count(F.lit(1)).alias("events"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), checkpoint)


def parse_lines_stream(spark: SparkSession, src: str, sink: str, quarantine: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Parse reading lines from a text stream; good rows and quarantined lines go to two folders."""
    from rivulet.plans.cars import parse_line_records
    from rivulet.sources.text import stream_text

    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = parse_line_records(batch)
        good.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch_id={batch_id}")

    run_available(stream_text(spark, src, max_files_per_trigger=files_per_trigger).writeStream.foreachBatch(write), checkpoint)


def distinct_ttl_stream(spark: SparkSession, src: str, sink: str, checkpoint: str, ttl_seconds: int = 60, files_per_trigger: int = 1) -> None:
    from rivulet.streaming.stateful import distinct_with_ttl

    out = distinct_with_ttl(stream_train_events(spark, src, files_per_trigger), ttl_seconds)
    run_available(out.writeStream.format("parquet").option("path", sink), checkpoint)


def idle_timeout_stream(spark: SparkSession, src: str, sink: str, checkpoint: str, idle_s: int = 60, files_per_trigger: int = 1) -> None:
    from rivulet.streaming.stateful import idle_timeout_count

    out = idle_timeout_count(stream_behavior_csv(spark, src, max_files_per_trigger=files_per_trigger), idle_s)
    run_available(out.writeStream.format("parquet").option("path", sink), checkpoint)


def retract_changelog_stream(spark: SparkSession, src: str, sink: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    from rivulet.streaming.stateful import retract_changelog

    recs = spark.readStream.schema("rec_id long, aid long, uid long, label int").option("maxFilesPerTrigger", str(files_per_trigger)).parquet(src)
    run_available(retract_changelog(recs).writeStream.format("parquet").option("path", sink), checkpoint)


def side_output_stream(spark: SparkSession, src: str, counts_sink: str, side_sink: str, checkpoint: str, max_len: int = 5, files_per_trigger: int = 1) -> None:
    """Ingestion-time word counts with long tokens routed to a side output, both from one micro-batch.

    Lines are text files; their ingestion time is the file's modification
    time. Each micro-batch writes the 'rejected: <token>' lines and how often
    its own words fall in each window; ``read_side_output_counts`` adds these up.
    """
    from rivulet.plans.text import route_tokens

    lines = spark.readStream.option("maxFilesPerTrigger", str(files_per_trigger)).text(src).select(
        F.col("value").alias("text"), F.col("_metadata.file_modification_time").alias("arrived_at")
    )
    routed = route_tokens(lines, max_len)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        side = batch.where("rejected").select(F.concat(F.lit("rejected: "), F.col("word")).alias("value"))
        side.write.mode("overwrite").text(f"{side_sink.rstrip('/')}/batch_id={batch_id}")
        kept = batch.where(~F.col("rejected")).groupBy("word", F.window("arrived_at", "5 seconds").alias("_w")).agg(F.count(F.lit(1)).alias("count"))
        kept.select("word", F.col("_w.start").alias("window_start"), "count").write.mode("overwrite").parquet(f"{counts_sink.rstrip('/')}/batch_id={batch_id}")
        batch.unpersist()

    run_available(routed.writeStream.foreachBatch(write), checkpoint)


def read_side_output_counts(spark: SparkSession, counts_sink: str) -> DataFrame:
    """``(word, window_start, count)`` over all micro-batches that ``side_output_stream`` has written."""
    return spark.read.parquet(counts_sink).groupBy("word", "window_start").agg(F.sum("count").alias("count"))


def lookup_join_stream(spark: SparkSession, events_src: str, records: DataFrame, sink: str, checkpoint: str, limit: int = 10, files_per_trigger: int = 1) -> None:
    """Each arriving event with up to ``limit`` records of its aid from a cached lookup table."""
    cut = ev.first_records(records.select("rec_id", "aid", "uid", "label"), "aid", "rec_id", limit).persist()
    joined = stream_train_events(spark, events_src, files_per_trigger).select("partition", "offset", "aid").join(cut, "aid", "inner")
    out = joined.select("partition", "offset", "aid", "rec_id", "uid", "label")
    run_available(out.writeStream.format("parquet").option("path", sink), checkpoint)


def model_stream(spark: SparkSession, src: str, models: str, checkpoint: str, size: str = "5 seconds", delay: str = "30 minutes", files_per_trigger: int = 1) -> None:
    """Fit one click-rate model per closed event-time window and append it to the model table."""
    e = stream_train_events(spark, src, files_per_trigger).withColumn("_et", F.timestamp_millis("ts")).withWatermark("_et", delay)
    m = e.groupBy(F.window("_et", size).alias("_w")).agg((F.sum("label") / F.count(F.lit(1))).cast("double").alias("score"))
    out = m.select((F.unix_millis(F.col("_w.end"))).alias("model_end_ms"), "score")
    run_available(out.writeStream.outputMode("append").format("parquet").option("path", models), checkpoint)


def score_stream(spark: SparkSession, src: str, models: str, sink: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Score each micro-batch of events with the newest model in the model table at that moment."""

    def write(batch: DataFrame, batch_id: int) -> None:
        scored = ev.score_with_latest_model(batch, spark.read.parquet(models))
        scored.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")

    run_available(stream_train_events(spark, src, files_per_trigger).writeStream.foreachBatch(write), checkpoint)


TAGGED_SCHEMA = "side int, aid long, arrival long, created_ms long, creative_id long, partition int, offset long"


def ad_buffered_join_stream(spark: SparkSession, src: str, sink: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """The buffered ad/event join over a tagged stream of both inputs in arrival order."""
    from rivulet.streaming.stateful import buffered_join, with_list_state

    tagged = spark.readStream.schema(TAGGED_SCHEMA).option("maxFilesPerTrigger", str(files_per_trigger)).parquet(src)
    with with_list_state(spark):
        run_available(buffered_join(tagged).writeStream.format("parquet").option("path", sink), checkpoint)


TRADE_SCHEMA = "ts long, customer_id long, trade_info string"


def session_sums_stream(spark: SparkSession, src: str, sink: str, checkpoint: str, gap_ms: int = 3, delay: str = "2 minutes", files_per_trigger: int = 1) -> None:
    """Trades per customer burst with Spark's session windows; each burst is appended once closed.

    A session window of gap g merges rows whose spans ``[ts, ts + g)``
    overlap or touch, so rows exactly ``gap_ms`` apart share a burst and rows
    further apart do not. The watermark tolerates ``delay`` of disorder;
    later rows are dropped.
    """
    trades = spark.readStream.schema(TRADE_SCHEMA).option("maxFilesPerTrigger", str(files_per_trigger)).parquet(src)
    t = trades.withColumn("_et", F.timestamp_millis("ts")).withWatermark("_et", delay)
    s = t.groupBy("customer_id", F.session_window("_et", f"{gap_ms} milliseconds").alias("_s")).agg(
        F.min("ts").alias("session_start"), F.count(F.lit(1)).alias("trades")
    )
    out = s.select("customer_id", "session_start", "trades")
    run_available(out.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint)


def tumbling_top_n_stream(spark: SparkSession, src: str, sink: str, checkpoint: str, size_ms: int = 5000, n: int = 3, delay: str = "2 minutes", files_per_trigger: int = 1) -> None:
    """Busiest customers per tumbling window, ranked when the window closes (append mode)."""
    trades = spark.readStream.schema(TRADE_SCHEMA).option("maxFilesPerTrigger", str(files_per_trigger)).parquet(src)
    t = trades.withColumn("_et", F.timestamp_millis("ts")).withWatermark("_et", delay)
    counts = t.groupBy("customer_id", F.window("_et", f"{size_ms} milliseconds").alias("_w")).agg(F.count(F.lit(1)).alias("trades"))
    counts = counts.select(F.unix_millis(F.col("_w.end")).alias("window_end"), "customer_id", "trades")

    def rank(batch: DataFrame) -> DataFrame:
        return top_n_per_group(batch, ["window_end"], "trades", ["customer_id"], n).select("window_end", "rank", "customer_id", "trades")

    run_available(counts.writeStream.outputMode("append").foreachBatch(batch_writer(sink, rank)), checkpoint)


def sliding_sum_stream(
    spark: SparkSession, src: str, sink: str, checkpoint: str, size: str = "2500 milliseconds", slide: str = "500 milliseconds", clock: str | None = None, files_per_trigger: int = 1
) -> None:
    """Per-ad label sums over sliding windows of processing time, as an update-mode changelog.

    Each micro-batch stamps its rows with the batch's current time, or with
    the column ``clock`` (such as publish_time), so that windows can be
    reproduced. The watermark on that clock lets state of past windows be dropped.
    """
    events = stream_train_events(spark, src, files_per_trigger)
    stamped = events.withColumn("_clock", F.col(clock) if clock else F.current_timestamp()).withWatermark("_clock", size)
    sums = ev.sliding_sum_processing_time(stamped, F.col("_clock"), size, slide)
    run_available(sums.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), checkpoint)


def count_window_clicks_stream(spark: SparkSession, src: str, sink: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Clicks among each ad's last five events, appended on every second event of the ad."""
    from rivulet.streaming.stateful import count_window_clicks

    out = count_window_clicks(stream_train_events(spark, src, files_per_trigger))
    run_available(out.writeStream.format("parquet").option("path", sink), checkpoint)


def top_speed_stream(spark: SparkSession, src: str, sink: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Each car's fastest recent reading, appended whenever it has covered the trigger distance."""
    from rivulet.streaming.stateful import top_speed

    readings = spark.readStream.schema("car_id long, speed int, distance double, ts long").option("maxFilesPerTrigger", str(files_per_trigger)).parquet(src)
    run_available(top_speed(readings).writeStream.format("parquet").option("path", sink), checkpoint)


def profile_pattern_stream(spark: SparkSession, src: str, sink: str, checkpoint: str, within_us: int | None = 12 * 3_600_000_000, files_per_trigger: int = 1) -> None:
    """Pattern matches of start, gender, language, birthday, city over a profile-topic stream.

    A match must end less than ``within_us`` after its first message.
    """
    from rivulet.functions.profile_rules import RULES, matches
    from rivulet.plans.profiles import decode_profiles
    from rivulet.streaming.stateful import pattern_match

    msgs = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", str(files_per_trigger)).parquet(src)
    profiles = decode_profiles(msgs)[0]
    stages = {"start": F.lit(True), **{r: matches(r) for r in RULES}}
    run_available(pattern_match(profiles, stages, within_us).writeStream.format("parquet").option("path", sink), checkpoint)


def rowtime_filter_stream(spark: SparkSession, src: str, sink: str, checkpoint: str, cutoff_s: int | None = None, files_per_trigger: int = 1) -> None:
    """Profile messages as a stream table with create time as its event time, kept after a cutoff."""
    from rivulet.plans.profiles import ROWTIME_CUTOFF_S, decode_profiles, rowtime_filter

    msgs = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", str(files_per_trigger)).parquet(src)
    kept = rowtime_filter(decode_profiles(msgs)[0], ROWTIME_CUTOFF_S if cutoff_s is None else cutoff_s)
    run_available(kept.writeStream.format("parquet").option("path", sink), checkpoint)
