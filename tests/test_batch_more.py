"""More batch jobs compared with SQL, and hand-worked small cases."""

import pytest

from oracle import assert_same, duck
from rivulet.plans import ads, behavior, pairs, trades

CASES = [
    ("group_count_prefixed", behavior.group_count_prefixed_job, behavior.GROUP_COUNT_PREFIXED_SQL),
    ("group_collapse_repeats", behavior.group_collapse_repeats_job, behavior.GROUP_COLLAPSE_REPEATS_SQL),
    ("idle_timeout_count", behavior.idle_timeout_count_job, behavior.IDLE_TIMEOUT_COUNT_SQL),
    ("global_min_max", pairs.global_min_max_job, pairs.GLOBAL_MIN_MAX_SQL),
    ("global_min_by_max_by", pairs.global_min_by_max_by_job, pairs.GLOBAL_MIN_BY_MAX_BY_SQL),
    ("iterate_until", pairs.iterate_until_job, pairs.ITERATE_UNTIL_SQL),
    ("session_window_sums", trades.session_window_sums_job, trades.SESSION_WINDOW_SUMS_SQL),
    ("tumbling_top_n", trades.tumbling_top_n_job, trades.TUMBLING_TOP_N_SQL),
    ("labels_export", ads.labels_export, ads.LABELS_EXPORT_SQL),
    ("grade_salary_window_join", trades.grade_salary_window_join_job, trades.GRADE_SALARY_WINDOW_JOIN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001).collect(), duck(sf001, sql))


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, data_root, name, job, sql):
    odd = data_root.rstrip("/") + "/odd"
    assert_same(job(spark, odd).collect(), duck(odd, sql))


def test_sessions_golden(spark):
    df = spark.createDataFrame(
        [(1, 1), (1, 10), (2, 1), (2, 3), (2, 5), (3, 6), (3, 11)], "customer_id long, ts long"
    )
    got = sorted(tuple(r) for r in trades.session_window_sums(df).collect())
    assert got == [(1, 1, 1), (1, 10, 1), (2, 1, 3), (3, 6, 1), (3, 11, 1)]


def test_sessions_span_chunks(spark):
    # bursts crossing the one-hour chunk edge stay one burst
    edge = trades.HOUR_MS
    df = spark.createDataFrame([(7, edge - 2), (7, edge), (7, edge + 3), (7, edge + 7)], "customer_id long, ts long")
    got = sorted(tuple(r) for r in trades.session_window_sums(df).collect())
    assert got == [(7, edge - 2, 3), (7, edge + 7, 1)]


def test_tumbling_top_n_small(spark):
    rows = [(0, 10000), (0, 15000), (0, 17000), (0, 18000), (0, 20000), (0, 24999), (1, 11000), (1, 12000)]
    df = spark.createDataFrame(rows, "customer_id long, ts long")
    got = sorted(tuple(r) for r in trades.tumbling_top_n(df).collect())
    assert got == [(15000, 1, 1, 2), (15000, 2, 0, 1), (20000, 1, 0, 3), (25000, 1, 0, 2)]


def test_idle_small(spark):
    df = spark.createDataFrame([(1, 0, "pv"), (1, 30, "pv"), (1, 200, "x")], "user_id long, ts long, behavior string")
    got = sorted(tuple(r) for r in behavior.idle_timeout_count(df).collect())
    assert got == [(1, 90, 2), (1, 260, 3)]


def test_iterate_golden(spark):
    df = spark.createDataFrame([(1, 1, 40), (2, 20, 2), (3, 1, 1), (4, 0, 0), (5, 150, 3)], "pair_id long, a int, b int")
    got = {r.pair_id: r.steps for r in pairs.iterate_until(df, "a", "b").collect()}
    assert got == {1: 3, 2: 5, 3: 10, 4: None, 5: 1}
