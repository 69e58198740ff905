"""Batch jobs compared with SQL that states their result, on the sf0.01 tables."""

import pytest

from oracle import assert_same, duck
from rivulet.plans import ads, behavior

CASES = [
    ("item_window_counts", behavior.item_window_counts_job, behavior.ITEM_WINDOW_COUNTS_SQL, False),
    ("join_inner", ads.join_inner, ads.JOIN_INNER_SQL, False),
    ("join_left", ads.join_left, ads.JOIN_LEFT_SQL, False),
    ("join_right", ads.join_right, ads.JOIN_RIGHT_SQL, False),
    ("join_full", ads.join_full, ads.JOIN_FULL_SQL, False),
    ("join_left_not_null", ads.join_left_not_null, ads.JOIN_LEFT_NOT_NULL_SQL, False),
    ("join_left_default", ads.join_left_default, ads.JOIN_LEFT_DEFAULT_SQL, False),
    ("sort_table", ads.sort_table, ads.SORT_TABLE_SQL, True),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql, ordered):
    got = job(spark, sf001).collect()
    assert_same(got, duck(sf001, sql), ordered=ordered)
