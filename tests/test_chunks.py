"""Chunked scans give the same answer whatever the chunk size, including tiny chunks."""

import pytest

from oracle import assert_same, duck
from rivulet.plans import ads, behavior, events, text, trades
from rivulet.sources.tables import read_table


@pytest.mark.parametrize("chunk", [3, 50, 1000])
def test_text_numbering(spark, sf001, chunk):
    lines = read_table(spark, sf001, "text_lines")
    assert_same(text.number_tokens(lines, chunk).collect(), duck(sf001, text.TOKEN_SEQUENCE_SQL))
    assert_same(text.running_word_count(lines, chunk_lines=chunk).collect(), duck(sf001, text.RUNNING_WORD_COUNT_SQL))


@pytest.mark.parametrize("chunk", [7, 300])
def test_changelog(spark, sf001, chunk):
    got = ads.retract_changelog(read_table(spark, sf001, "ad_train"), chunk).collect()
    assert_same(got, duck(sf001, ads.RETRACT_CHANGELOG_SQL))


@pytest.mark.parametrize("chunk", [61, 3600])
def test_time_chunks(spark, sf001, chunk):
    beh = read_table(spark, sf001, "behavior_log")
    assert_same(behavior.idle_timeout_count(beh, chunk_s=chunk).collect(), duck(sf001, behavior.IDLE_TIMEOUT_COUNT_SQL))
    tr = read_table(spark, sf001, "trade_feed")
    assert_same(trades.session_window_sums(tr, chunk_ms=chunk).collect(), duck(sf001, trades.SESSION_WINDOW_SUMS_SQL))
    ev = events.train_events(spark, sf001)
    assert_same(events.label_running_sum(ev, chunk * 1000).collect(), duck(sf001, events.TRAIN_LABEL_RUNNING_SUM_SQL))
    assert_same(events.count_window_clicks(ev, chunk_us=chunk * 1000).collect(), duck(sf001, events.COUNT_WINDOW_CLICKS_SQL))
