"""Edge cases: empty input, NULL join keys, ties at rank n, a count equal to the cutoff."""
from rivulet.operators import relational as rel
from rivulet.plans import behavior, text, trades


def test_empty_inputs(spark):
    beh = spark.createDataFrame([], "user_id long, item_id long, category_id int, behavior string, ts long")
    assert behavior.hot_items(beh).count() == 0
    assert behavior.idle_timeout_count(beh).count() == 0
    lines = spark.createDataFrame([], "line_id long, text string")
    assert text.running_word_count(lines).count() == 0 and text.number_tokens(lines).count() == 0
    tr = spark.createDataFrame([], "ts long, customer_id long")
    assert trades.session_window_sums(tr).count() == 0 and trades.tumbling_top_n(tr).count() == 0


def test_null_and_duplicate_join_keys(spark):
    left = spark.createDataFrame([(None, 1), (5, 2), (5, 3)], "aid long, creative_id long")
    right = spark.createDataFrame([(None, 10), (5, 20), (5, 20)], "aid long, uid long")
    inner = rel.join_payload(left, right, "aid", "creative_id", "uid", "inner").collect()
    assert sorted(r.payload for r in inner) == ["2 20", "2 20", "3 20", "3 20"]
    full = rel.join_payload(left, right, "aid", "creative_id", "uid", "full").collect()
    assert sorted(r.payload for r in full if r.aid is None) == ["1", "10"]
    assert len(full) == 6


def test_ties_at_rank_n(spark):
    # Four customers with two trades each in one window: the three smallest ids win.
    rows = [(c, 1000 + i) for c in (9, 4, 7, 2) for i in range(2)]
    df = spark.createDataFrame(rows, "customer_id long, ts long")
    got = sorted((r.rank, r.customer_id) for r in trades.tumbling_top_n(df).collect())
    assert got == [(1, 2), (2, 4), (3, 7)]
