"""Streaming jobs stopped and restarted from their checkpoints must equal one batch pass."""

import datetime as dt
import json
import os
import time

import numpy as np
from pyspark.sql import functions as F

from rivulet.plans import events as ev
from rivulet.plans import text
from rivulet.streaming import jobs
from rivulet.streaming.sinks import read_batches, read_latest


def _write_json_lines(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        for r in rows:
            f.write(json.dumps(r) + "\n")


def test_running_word_count_restart(spark, tmp_path):
    src, sink, ckpt = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    first = [{"line_id": 1, "event_ms": 0, "arrived_at": None, "text": "the cat, the HAT"}, {"line_id": 2, "event_ms": 5, "arrived_at": None, "text": ""}]
    second = [{"line_id": 3, "event_ms": 9, "arrived_at": None, "text": "The end of the CAT"}]
    _write_json_lines(src, "part-1.json", first)
    jobs.running_word_count_stream(spark, src, sink, ckpt)
    _write_json_lines(src, "part-2.json", second)
    jobs.running_word_count_stream(spark, src, sink, ckpt)
    got = sorted(tuple(r) for r in jobs.read_running_counts(spark, sink).collect())
    lines = spark.createDataFrame([(r["line_id"], r["text"]) for r in first + second], "line_id long, text string")
    expected = sorted(tuple(r) for r in text.running_word_count(lines).collect())
    assert got == expected
    assert ("the", 4) in {(w, c) for _, _, w, c in got}


def _topic_file(spark, folder, rows):
    t0 = dt.datetime(2025, 3, 3)
    df = spark.createDataFrame(
        [("train", 0, off, t0 + dt.timedelta(seconds=off), None, v) for off, v in rows],
        "topic string, partition int, offset long, timestamp timestamp, key string, value string",
    )
    df.coalesce(1).write.mode("append").parquet(folder)


def test_counts_and_totals_restart(spark, tmp_path):
    src = str(tmp_path / "topic")
    counts_sink, counts_ckpt = str(tmp_path / "counts"), str(tmp_path / "counts-ckpt")
    totals_sink, totals_ckpt = str(tmp_path / "totals"), str(tmp_path / "totals-ckpt")
    # Made-up topic messages, with one malformed value and one exact copy.
    batch1 = [(0, "1,10,1,100"), (1, "2,10,0,200"), (2, "1,11,1,300"), (2, "1,11,1,300"), (3, "bad")]
    batch2 = [(4, "1,10,1,400"), (5, "1,10,1,100"), (6, "2,11,0,500")]
    _topic_file(spark, src, batch1)
    jobs.resumable_counts(spark, src, counts_sink, counts_ckpt)
    jobs.label_running_sum_stream(spark, src, totals_sink, totals_ckpt)
    _topic_file(spark, src, batch2)
    jobs.resumable_counts(spark, src, counts_sink, counts_ckpt)
    jobs.label_running_sum_stream(spark, src, totals_sink, totals_ckpt)
    counts = {r.aid: r.events for r in read_latest(spark, counts_sink, ["aid"]).collect()}
    assert counts == {1: 4, 2: 2}
    totals = {r.offset: r.label_total for r in spark.read.parquet(totals_sink).collect()}
    assert totals == {0: 1, 1: 1, 2: 1, 4: 2, 5: 3, 6: 1}
    values = {r.value for r in spark.read.parquet(totals_sink).collect()}
    assert "1,10,3,100" in values
    jobs.quarantine_train_events(spark, src, str(tmp_path / "bad"), str(tmp_path / "bad-ckpt"))
    assert [(r.offset, r.raw_value) for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == [(3, "bad")]


def test_copies_of_messages_are_dropped_at_any_distance(spark, tmp_path):
    from rivulet.streaming.stateful import merged_intervals

    src, sink, ckpt = (str(tmp_path / name) for name in ("topic", "sink", "ckpt"))
    for rows in ([0, 1, 2, 2, 5], [6, 3, 0, 2], [5, 4, 9, 2_000_000], [2_000_000, 9, 7]):
        _topic_file(spark, src, [(off, f"message {off}") for off in rows])
        jobs.topic_once_stream(spark, src, sink, ckpt)
    got = spark.read.parquet(sink)
    assert sorted(r.offset for r in got.collect()) == [0, 1, 2, 3, 4, 5, 6, 7, 9, 2_000_000]
    assert got.columns == spark.read.parquet(src).columns
    first, last = merged_intervals(np.array([5, 1, 2, 9]), np.array([6, 1, 4, 9]))
    assert (first.tolist(), last.tolist()) == ([1, 9], [6, 9])


def test_running_sums_go_on_from_a_table_of_totals(spark, tmp_path):
    from rivulet.streaming.totals import _versions, running_sums_writer

    assert [_versions(n) for n in (0, 1, 6, 8)] == [[], [1], [6, 4], [8]]
    sink, totals = str(tmp_path / "sink"), str(tmp_path / "totals")
    write = running_sums_writer(sink, totals, ["k"], ["t"], F.floor(F.col("t") / 3), {"s": F.col("v")}, lambda rows: rows.select("k", "t", "s"))
    rows, expected, total = [], [], {}
    for t in range(50):
        rows.append(("hot" if t % 3 else f"k{t % 5}", t, t % 7))
        total[rows[-1][0]] = total.get(rows[-1][0], 0) + rows[-1][2]
        expected.append((rows[-1][0], t, total[rows[-1][0]]))
    for batch_id in range(10):
        batch = spark.createDataFrame(rows[batch_id * 5 : batch_id * 5 + 5], "k string, t long, v long")
        for _ in range(1 + batch_id % 2):  # every second batch is repeated, as after a failure
            write(batch, batch_id)
    assert sorted((r.k, r.t, r.s) for r in spark.read.parquet(sink).collect()) == sorted(expected)


def test_counts_of_a_window_add_up_over_files(spark, tmp_path):
    lines, counts, side, ckpt = (str(tmp_path / name) for name in ("lines", "counts", "side", "ckpt"))
    os.makedirs(lines)
    for name, text in (("a.txt", "one two\n"), ("b.txt", "one extraordinary\n")):
        path = os.path.join(lines, name)
        with open(path, "w") as f:
            f.write(text)
        os.utime(path, (1_740_960_000, 1_740_960_000))
        jobs.side_output_stream(spark, lines, counts, side, ckpt)
    assert sorted((r.word, r["count"]) for r in jobs.read_side_output_counts(spark, counts).collect()) == [("one", 2), ("two", 1)]


def test_changelog_sink_keeps_latest(spark, tmp_path):
    path = str(tmp_path / "log")
    from rivulet.streaming.sinks import batch_writer

    write = batch_writer(path)
    write(spark.createDataFrame([(1, 5), (2, 7)], "aid long, n long"), 0)
    write(spark.createDataFrame([(1, 6)], "aid long, n long"), 1)
    write(spark.createDataFrame([(1, 6)], "aid long, n long"), 1)
    assert sorted(tuple(r) for r in read_latest(spark, path, ["aid"]).collect()) == [(1, 6), (2, 7)]
    assert read_batches(spark, path).where(F.col("batch_id") == 1).count() == 1
    assert ev.remainder_key(7) == "key-7"


def test_idle_timeout_stream_with_closing_row(spark, tmp_path):
    from rivulet.plans import behavior
    from rivulet.streaming.stateful import idle_timeout_count

    src, sink, ckpt = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    # Times in seconds from the start of a week in 2025; Spark treats rows at or
    # before the initial watermark (the epoch) as late.
    base = 1_740_960_000
    first = [(1, base), (1, base + 30), (2, base + 10), (1, base + 200)]
    second = [(2, base + 75), (1, base + 230), (2, base + 1000)]
    # A far-future row of another user moves the watermark past every timer.
    closing = [(99, base + 10**7)]
    schema = "user_id long, item_id long, category_id int, behavior string, ts long"
    for i, rows in enumerate([first, second, closing]):
        df = spark.createDataFrame([(u, 1, 1, "pv", t) for u, t in rows], schema).toDF("userId", "itemId", "categoryId", "behavior", "timestamp")
        df.coalesce(1).write.mode("append").option("header", "true").csv(src)
        from rivulet.sources.delimited import stream_behavior_csv
        from rivulet.streaming.sinks import run_available

        out = idle_timeout_count(stream_behavior_csv(spark, src, 1))
        run_available(out.writeStream.format("parquet").option("path", sink), ckpt)
    got = sorted(tuple(r) for r in spark.read.parquet(sink).collect() if r.user_id != 99)
    batch = spark.createDataFrame([(u, t, "pv") for u, t in first + second], "user_id long, ts long, behavior string")
    expected = sorted(tuple(r) for r in behavior.idle_timeout_count(batch).collect())
    assert got == expected
    assert (1, base + 90, 2) in got


def test_parse_records_shapes(spark):
    from pyspark.sql import types as T

    from rivulet.sources.lines import parse_records

    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.LongType()), T.StructField("c", T.DoubleType())])
    lines = spark.createDataFrame([("(1,2,3.5)",), ("(4, 5, 6)",), ("(7,x,1)",), ("(8,9)",)], "value string")
    good, bad = parse_records(lines, schema, sep=",", strip_parens=True)
    assert sorted(tuple(r) for r in good.collect()) == [(1, 2, 3.5), (4, 5, 6.0)]
    assert bad.count() == 2
    words = spark.createDataFrame([("hello 1000",), ("x",)], "value string")
    wschema = T.StructType([T.StructField("word", T.StringType()), T.StructField("ts", T.LongType())])
    g, b = parse_records(words, wschema, sep=" ")
    assert [tuple(r) for r in g.collect()] == [("hello", 1000)] and b.count() == 1


def test_lookup_and_side_output_streams(spark, tmp_path):
    src = str(tmp_path / "topic")
    _topic_file(spark, src, [(0, "1,10,1,100"), (1, "2,10,0,200")])
    records = spark.createDataFrame([(i, 1 if i < 12 else 2, i, 0) for i in range(15)], "rec_id long, aid long, uid long, label int")
    sink = str(tmp_path / "lookup")
    jobs.lookup_join_stream(spark, src, records, sink, str(tmp_path / "lk-ckpt"))
    got = spark.read.parquet(sink).collect()
    assert sorted(r.rec_id for r in got if r.aid == 1) == list(range(10))
    assert sorted(r.rec_id for r in got if r.aid == 2) == [12, 13, 14]
    lines = str(tmp_path / "lines")
    os.makedirs(lines)
    with open(os.path.join(lines, "a.txt"), "w") as f:
        f.write("short words and extraordinary ones\n")
    counts, side = str(tmp_path / "counts"), str(tmp_path / "side")
    jobs.side_output_stream(spark, lines, counts, side, str(tmp_path / "so-ckpt"))
    assert sorted(r.value for r in spark.read.text(side).collect()) == ["rejected: extraordinary"]
    assert sorted(r.word for r in read_batches(spark, counts).collect()) == ["and", "ones", "short", "words"]


def test_model_and_score_streams(spark, tmp_path):
    src = str(tmp_path / "topic")
    base = 1_740_960_000_000
    rows = [(i, f"{i % 3},{i},{i % 2},{base + 1000 * i}") for i in range(25)]
    # A far-future event closes every earlier model window.
    rows.append((99, f"1,1,0,{base + 10**9}"))
    _topic_file(spark, src, rows)
    models, sink = str(tmp_path / "models"), str(tmp_path / "scores")
    jobs.model_stream(spark, src, models, str(tmp_path / "m-ckpt"))
    jobs.score_stream(spark, src, models, sink, str(tmp_path / "s-ckpt"))
    got = sorted(tuple(r) for r in read_batches(spark, sink).drop("batch_id").collect() if r.offset != 99)
    events, _ = ev.decode_train_events(spark.read.parquet(src))
    expected = sorted(tuple(r) for r in ev.score_with_latest_model(events, ev.window_models(events)).collect() if r.offset != 99)
    assert got == expected
    assert any(r[4] is not None for r in got) and any(r[4] is None for r in got)


def test_buffered_join_stream_small(spark, tmp_path):
    from rivulet.streaming.stateful import tag_buffered_inputs

    ads = spark.createDataFrame([(1, 100, 7), (1, 100, 7), (1, 300, 8), (2, 10, 9)], "aid long, created_ms long, creative_id long")
    evs = spark.createDataFrame([(0, 1, 1, 50), (0, 2, 1, 150), (0, 3, 1, 400), (0, 4, 3, 5)], "partition int, offset long, aid long, ts long")
    tagged = tag_buffered_inputs(ads, evs).orderBy("arrival", "side")
    src = str(tmp_path / "src")
    rows = tagged.collect()
    for i in range(0, len(rows), 3):
        spark.createDataFrame(rows[i : i + 3], tagged.schema).coalesce(1).write.mode("append").parquet(src)
    sink = str(tmp_path / "sink")
    jobs.ad_buffered_join_stream(spark, src, sink, str(tmp_path / "ckpt"))
    got = sorted((r.offset, r.created_ms, r.creative_id, r.triggered_by) for r in spark.read.parquet(sink).collect())
    assert got == [(1, 100, 7, "left"), (1, 100, 7, "left"), (2, 100, 7, "right"), (2, 100, 7, "right"),
                   (3, 100, 7, "right"), (3, 100, 7, "right"), (3, 300, 8, "right")]


def test_buffered_join_of_ads_that_share_a_state(spark, tmp_path):
    from rivulet.streaming.sinks import run_available
    from rivulet.streaming.stateful import buffered_join, with_list_state

    src, sink = str(tmp_path / "src"), str(tmp_path / "sink")
    # Made-up rows (side, aid, arrival, created_ms, creative_id, partition, offset): two events wait, one finds its ad.
    parts = [[(1, 1, 5, None, None, 0, 1), (1, 2, 6, None, None, 0, 2), (0, 3, 7, 7, None, None, None)], [(0, 1, 8, 8, 70, None, None), (1, 3, 9, None, None, 0, 3), (0, 1, 9, 9, 71, None, None)]]
    for part in parts:
        spark.createDataFrame(part, jobs.TAGGED_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    tagged = spark.readStream.schema(jobs.TAGGED_SCHEMA).option("maxFilesPerTrigger", "1").parquet(src)
    with with_list_state(spark):
        run_available(buffered_join(tagged, buckets=1).writeStream.format("parquet").option("path", sink), str(tmp_path / "ckpt"))
    assert {tuple(r) for r in spark.read.parquet(sink).collect()} == {(0, 1, 1, 8, 70, "left"), (0, 3, 3, 7, None, "right")}


def test_trade_streams_match_batch(spark, sf001, tmp_path):
    from rivulet.plans import trades

    base = spark.read.parquet(f"{sf001}/trade_feed.parquet")
    # Replayed in event-time order so no row is behind the watermark; the
    # closing row far in the future closes every window and burst.
    closing = spark.createDataFrame([(10**13, -1, None)], "ts long, customer_id long, trade_info string")
    rows = base.unionByName(closing).orderBy("ts").collect()
    src = str(tmp_path / "src")
    step = len(rows) // 3 + 1
    for i in range(0, len(rows), step):
        spark.createDataFrame(rows[i : i + step], base.schema).coalesce(1).write.mode("append").parquet(src)
    s_sink, t_sink = str(tmp_path / "sessions"), str(tmp_path / "top")
    jobs.session_sums_stream(spark, src, s_sink, str(tmp_path / "s-ckpt"))
    jobs.tumbling_top_n_stream(spark, src, t_sink, str(tmp_path / "t-ckpt"))
    got_s = sorted(tuple(r) for r in spark.read.parquet(s_sink).collect() if r.customer_id != -1)
    exp_s = sorted(tuple(r) for r in trades.session_window_sums(base).collect())
    assert got_s == exp_s
    got_t = sorted(tuple(r) for r in read_batches(spark, t_sink).drop("batch_id").collect() if r.customer_id != -1)
    exp_t = sorted(tuple(r) for r in trades.tumbling_top_n(base).collect())
    assert got_t == exp_t


def test_pattern_match_stream_equals_batch(spark, tmp_path):
    from rivulet.operators.patterns import pattern_match as batch_match
    from rivulet.streaming.stateful import pattern_match as stream_match

    t0 = dt.datetime(2025, 3, 3)
    # Made-up messages: (id, partition, offset, seconds, a, b) with two flags.
    rows = [(1, 0, 0, 0, True, False), (1, 0, 1, 5, False, True), (1, 0, 2, 9, True, True), (2, 0, 3, 1, False, True), (1, 0, 4, 20, False, False)]
    df = spark.createDataFrame(
        [(i, p, o, t0 + dt.timedelta(seconds=s), a, b) for i, p, o, s, a, b in rows], "id long, partition int, offset long, publish_time timestamp, a boolean, b boolean"
    )
    src = str(tmp_path / "src")
    df.where("offset < 2").coalesce(1).write.parquet(src)
    df.where("offset >= 2").coalesce(1).write.mode("append").parquet(src)
    stages = {"any": F.lit(True), "a": F.col("a"), "b": F.col("b")}
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", "1").parquet(src)
    sink = str(tmp_path / "sink")
    from rivulet.streaming.sinks import run_available

    run_available(stream_match(stream, stages).writeStream.format("parquet").option("path", sink), str(tmp_path / "ckpt"))
    got = sorted(tuple(r) for r in spark.read.parquet(sink).collect())
    expected = sorted(tuple(r) for r in batch_match(df, "id", ["publish_time", "partition", "offset"], stages, ["partition", "offset"], F.lit(0)).collect())
    assert got == expected and len(got) > 10


def test_hot_items_stream_equals_batch_when_in_order(spark, tmp_path):
    from rivulet.plans import behavior

    base = 1_740_960_000
    # Made-up views of a few items over three hours, written in time order, plus
    # one late row of another kind and a closing row far in the future.
    rows = [(u % 7, (u * 13) % 5, 1, "pv", base + 37 * u) for u in range(300)]
    rows += [(1, 9, 1, "buy", base + 10), (0, 4, 1, "pv", base + 10**6)]
    schema = "userId long, itemId long, categoryId int, behavior string, timestamp long"
    src = str(tmp_path / "src")
    for i in range(0, len(rows), 100):
        spark.createDataFrame(rows[i : i + 100], schema).coalesce(1).write.mode("append").option("header", "true").csv(src)
    sink = str(tmp_path / "sink")
    jobs.hot_items_stream(spark, src, sink, str(tmp_path / "ckpt"))
    got = sorted(tuple(r) for r in read_batches(spark, sink).drop("batch_id").collect())
    batch = spark.createDataFrame(rows, schema).toDF("user_id", "item_id", "category_id", "behavior", "ts")
    closed = base + 10**6
    expected = sorted(tuple(r) for r in behavior.hot_items(batch).collect() if r.window_end.timestamp() <= closed - 3600)
    assert got == expected and len(got) > 30


def test_count_windows_and_clocked_sums_across_a_restart(spark, tmp_path):
    src, sink, ckpt = (str(tmp_path / x) for x in ("topic", "sink", "ckpt"))
    sums, sums_ckpt = str(tmp_path / "sums"), str(tmp_path / "sums-ckpt")
    # Made-up topic messages: one ad with labels 1, 0, 1 and then 1, 0, 1.
    labels = [1, 0, 1, 1, 0, 1]
    for part in (range(3), range(3, 6)):
        _topic_file(spark, src, [(i, f"7,1,{labels[i]},{i}") for i in part])
        jobs.count_window_clicks_stream(spark, src, sink, ckpt)
        jobs.sliding_sum_stream(spark, src, sums, sums_ckpt, clock="publish_time")
    assert sorted((r.n, r.clicks) for r in spark.read.parquet(sink).collect()) == [(2, 1), (4, 3), (6, 3)]
    windows = read_latest(spark, sums, ["aid", "window_end"]).collect()
    assert sum(r.label_sum for r in windows) == 5 * sum(labels) and len(windows) == 15


def test_top_speed_stream_when_distance_falls(spark, tmp_path):
    src, sink, ckpt = (str(tmp_path / x) for x in ("src", "sink", "ckpt"))
    # Made-up readings (speed, distance, ts) of one car, with a copy, and a distance that is no number.
    parts = [[(30, 0.0, 0), (20, 100.0, 1000), (20, 100.0, 1000)], [(90, 55.0, 2000), (99, float("nan"), 2500), (None, 160.0, 3000), (None, 300.0, 13_000)]]
    for part in parts:
        rows = spark.createDataFrame([(1, *r) for r in part], "car_id long, speed int, distance double, ts long")
        rows.coalesce(1).write.mode("append").parquet(src)
        jobs.top_speed_stream(spark, src, sink, ckpt)
    got = sorted(tuple(r)[1:] for r in spark.read.parquet(sink).collect())
    assert got == [(1000, 0, 30, 0.0), (3000, 2000, 90, 55.0), (13_000, None, None, None)]


def test_pattern_match_must_end_within_its_time(spark, tmp_path):
    from rivulet.streaming.sinks import run_available
    from rivulet.streaming.stateful import pattern_match

    t0 = dt.datetime(2025, 3, 3)
    # Made-up messages: (offset, seconds, a, b).
    src, schema = str(tmp_path / "src"), "id long, partition int, offset long, publish_time timestamp, a boolean, b boolean"
    for o, s, a, b in [(0, 0, True, False), (1, 4, True, False), (2, 10, False, True), (3, 60, False, True)]:
        spark.createDataFrame([(1, 0, o, t0 + dt.timedelta(seconds=s), a, b)], schema).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
    matches = pattern_match(stream, {"a": F.col("a"), "b": F.col("b")}, within_us=10_000_000)
    run_available(matches.writeStream.format("parquet").option("path", str(tmp_path / "sink")), str(tmp_path / "ckpt"))
    got = {(r.start_offset, r.stages, r.offset) for r in spark.read.parquet(str(tmp_path / "sink")).collect()}
    assert got == {(0, "a", 0), (1, "a", 1), (2, "b", 2), (3, "b", 3), (1, "a,b", 1), (1, "a,b", 2)}


def test_pattern_match_keeps_few_states_for_many_users(spark, tmp_path):
    from rivulet.streaming.stateful import pattern_match

    src, sink, ckpt = (str(tmp_path / name) for name in ("src", "sink", "ckpt"))
    messages = spark.range(3000).select("id", F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds(F.lit(1_740_960_000)).alias("publish_time"))
    messages.coalesce(1).write.parquet(src)
    stream = spark.readStream.schema(messages.schema).parquet(src)
    query = pattern_match(stream, {"a": F.lit(True), "b": F.lit(True)}).writeStream.format("parquet").option("path", sink).option("checkpointLocation", ckpt)
    query = query.trigger(availableNow=True).start()
    query.awaitTermination()
    assert sum(op["numRowsTotal"] for op in query.lastProgress["stateOperators"]) <= 300
    assert spark.read.parquet(sink).count() == 2 * 3000


def test_silent_users_fire_without_new_rows(spark, tmp_path):
    from rivulet.streaming.stateful import silent_users

    src, sink, ckpt = (str(tmp_path / name) for name in ("src", "sink", "ckpt"))
    spark.createDataFrame([(1,), (1,), (2,)], "user_id long").coalesce(1).write.parquet(src)
    rows = silent_users(spark.readStream.schema("user_id long").parquet(src), 2000)
    query = rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", ckpt).trigger(processingTime="1 second").start()
    try:
        for _ in range(60):
            time.sleep(1)
            found = sorted(map(tuple, spark.read.schema("user_id long, count long").parquet(sink).collect())) if os.path.isdir(sink) else []
            if len(found) == 2:
                break
    finally:
        query.stop()
    assert found == [(1, 2), (2, 1)]


def test_late_rows_do_not_stop_timers(spark, tmp_path):
    """Rows that are behind the newest watermark when they arrive, but not dropped."""
    src, ttl, ttl_ckpt = (str(tmp_path / name) for name in ("topic", "ttl", "ttl-ckpt"))
    for offsets in ([0], [90_000], [60, 90_100]):
        _topic_file(spark, src, [(off, "1,10,1,100") for off in offsets])
        jobs.distinct_ttl_stream(spark, src, ttl, ttl_ckpt)
    assert {0, 90_000} <= {r.offset for r in spark.read.parquet(ttl).collect()}
    behavior, idle, idle_ckpt = (str(tmp_path / name) for name in ("behavior", "idle", "idle-ckpt"))
    base = 1_740_960_000
    for times in ([base], [base + 10**5], [base + 100, base + 10**5 + 1]):
        rows = spark.createDataFrame([(1, 1, 1, "pv", t) for t in times], "userId long, itemId long, categoryId int, behavior string, timestamp long")
        rows.coalesce(1).write.mode("append").option("header", "true").csv(behavior)
        jobs.idle_timeout_stream(spark, behavior, idle, idle_ckpt)
    assert base + 60 in {r.fire_ts for r in spark.read.parquet(idle).collect()}


def test_hot_items_keep_panes_and_count_late_views_in_open_windows(spark, tmp_path):
    src, sink, ckpt = (str(tmp_path / name) for name in ("src", "sink", "ckpt"))
    base = 1_740_960_000
    # Made-up views of three files (item, seconds after base). The late view of item 1 misses only windows that have closed.
    parts = [[(1, 10), (2, 20)], [(2, 1500)], [(3, 1600)], [(1, 30), (9, 100_000)]]
    for part in parts:
        rows = spark.createDataFrame([(0, item, 1, "pv", base + s) for item, s in part], "userId long, itemId long, categoryId int, behavior string, timestamp long")
        rows.coalesce(1).write.mode("append").option("header", "true").csv(src)
    jobs.hot_items_stream(spark, src, sink, ckpt)
    got = {(int(r.window_end.timestamp()) - base, r.item_id): r.views for r in read_batches(spark, sink).collect()}
    views = {i: got[(i * 300, 1)] for i in range(1, 13)}
    assert views == {i: 1 if i * 300 <= 1499 else 2 for i in range(1, 13)}
