"""Training-event jobs against SQL on the sf0.01 and odd tables, plus small cases."""

import threading
import datetime as dt

import pytest

from oracle import assert_same, duck
from rivulet.plans import events as ev

JOBS = [
    ("decode_train_events", ev.decode_train_events_job, ev.DECODE_TRAIN_EVENTS_SQL),
    ("train_label_running_sum", ev.train_label_running_sum_job, ev.TRAIN_LABEL_RUNNING_SUM_SQL),
    ("count_window_clicks", ev.count_window_clicks_job, ev.COUNT_WINDOW_CLICKS_SQL),
    ("resumable_counts", ev.resumable_counts_batch, ev.RESUMABLE_COUNTS_SQL),
    ("train_event_stream_distinct", ev.train_event_stream_distinct_job, ev.TRAIN_EVENT_STREAM_DISTINCT_SQL),
    ("train_event_distinct_ttl", ev.train_event_distinct_ttl_job, ev.TRAIN_EVENT_DISTINCT_TTL_SQL),
    ("window_all_counts", ev.window_all_counts_job, ev.WINDOW_ALL_COUNTS_SQL),
    ("score_with_latest_model", ev.score_with_latest_model_job, ev.SCORE_WITH_LATEST_MODEL_SQL),
    ("async_enrich", ev.async_enrich_job, ev.ASYNC_ENRICH_SQL),
    ("ad_event_join", ev.ad_event_join_job, ev.AD_EVENT_JOIN_SQL),
    ("ad_buffered_join", ev.ad_buffered_join_job, ev.AD_BUFFERED_JOIN_SQL),
    ("train_lookup_join", ev.train_lookup_join_job, ev.TRAIN_LOOKUP_JOIN_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001).collect(), duck(sf001, sql))


def _topic(spark, values):
    t0 = dt.datetime(2025, 3, 3)
    rows = [("t", 0, i, t0 + dt.timedelta(seconds=s), None, v) for i, (s, v) in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key string, value string")


def test_decode_quarantines_malformed(spark):
    # Made-up topic messages for the test, most deliberately malformed.
    msgs = _topic(spark, [(0, "1,2,0,5"), (1, "1, 2,0,5"), (2, "1;2;0;5"), (3, "x,2,0,5"), (4, "1,2,,5"), (5, ""), (6, "1,2,0,5,6"), (7, "1,2,9999999999,5")])
    events, quarantine = ev.decode_train_events(msgs)
    assert [r.offset for r in events.collect()] == [0]
    assert quarantine.count() == 7


def test_count_window_small(spark):
    msgs = _topic(spark, [(i, f"9,1,{i + 1},{i}") for i in range(7)])
    events, _ = ev.decode_train_events(msgs)
    got = sorted((r.n, r.clicks) for r in ev.count_window_clicks(events).collect())
    assert got == [(2, 3), (4, 10), (6, 20)]


def test_distinct_ttl_small(spark):
    msgs = _topic(spark, [(0, "1,1,0,5"), (30, "1,1,0,5"), (90, "1,1,0,5"), (150, "1,1,0,5")])
    events, _ = ev.decode_train_events(msgs)
    assert sorted(r.offset for r in ev.distinct_with_ttl(events).collect()) == [0, 2, 3]


def test_window_all_golden(spark):
    msgs = _topic(spark, [(0, f"1,1,0,{t}") for t in range(10, 82001, 10)])
    events, _ = ev.decode_train_events(msgs)
    assert ev.window_all_counts(events).count() == 17


def test_remainder_key():
    assert ev.remainder_key(13) == "key-3" and ev.remainder_key(-13) == "key--3" and ev.remainder_key(0) == "key-0"


def test_async_enrich_unordered(spark):
    df = spark.range(50).withColumnRenamed("id", "uid")
    got = ev.async_enrich(df, "uid", ev.remainder_key, ordered=False).collect()
    assert sorted(r.uid for r in got) == list(range(50))
    assert all(r.enrich_key == ev.remainder_key(r.uid) for r in got)


def test_sliding_sum_injected_clock(spark, sf001):
    from collections import Counter

    from pyspark.sql import functions as F

    events = ev.train_events(spark, sf001)
    got = {(r.aid, int(r.window_start.timestamp() * 1000)): r.label_sum for r in ev.sliding_sum_processing_time(events, F.timestamp_millis("ts")).collect()}
    expected = Counter()
    for r in events.select("aid", "label", "ts").collect():
        first = (r.ts // 500) * 500 - 2000
        for start in range(first, first + 2500, 500):
            expected[(r.aid, start)] += r.label
    assert got == dict(expected)


def test_sliding_sum_wall_clock_conserves_labels(spark, sf001):
    events = ev.train_events(spark, sf001)
    total = sum(r.label for r in events.select("label").collect())
    rows = ev.sliding_sum_processing_time(events).collect()
    # Every row lies in exactly five windows of 2.5 s sliding by 0.5 s.
    assert sum(r.label_sum for r in rows) == 5 * total


def test_async_enrich_timeout_fails(spark):
    def slow_lookup(v):
        import time

        time.sleep(0.3)
        return "slow"

    df = spark.range(3).withColumnRenamed("id", "uid")
    with pytest.raises(Exception, match="longer than|TimeoutError"):
        ev.async_enrich(df, "uid", slow_lookup, timeout_s=0.1).collect()


def test_async_enrich_keeps_order(spark):
    df = spark.range(200).withColumnRenamed("id", "uid").coalesce(1)
    got = [r.uid for r in ev.async_enrich(df, "uid", ev.remainder_key, capacity=5).collect()]
    assert got == list(range(200))


def test_async_enrich_calls_share_their_threads(spark):
    threads = ev.async_enrich(spark.range(2000).coalesce(1), "id", lambda _: str(threading.get_ident()), capacity=5)
    assert 1 <= threads.select("enrich_key").distinct().count() <= 5
