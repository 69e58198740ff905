"""Reports and histories: against SQL over the tables, and on small rows."""

import pytest

from oracle import assert_same, duck
from pyspark.sql import functions as F
from rivulet.operators.scans import as_of, neighbour
from rivulet.plans import behavior, profiles, reports

CASES = [
    ("related_items", behavior.related_items_job, behavior.RELATED_ITEMS_SQL),
    ("profile_history", profiles.profile_history_job, profiles.PROFILE_HISTORY_SQL),
    ("ad_click_features", reports.ad_click_features_job, reports.AD_CLICK_FEATURES_SQL),
    ("campaign_hourly_clicks", reports.campaign_hourly_clicks_job, reports.CAMPAIGN_HOURLY_CLICKS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001).collect(), duck(sf001, sql))


def test_as_of_takes_the_row_in_force_with_its_nulls(spark):
    points = spark.createDataFrame([(1, 5), (1, 10), (1, 95), (2, 50)], "k long, t long")
    facts = spark.createDataFrame([(1, 10, 1, "old"), (1, 10, 2, "a"), (1, 30, 1, None), (2, 51, 1, "late")], "k long, at long, nth int, v string")
    got = as_of(points, facts, ["k"], "t", "at", ["nth"], ["v"], 20)
    assert {(r.k, r.t): r.v for r in got.collect()} == {(1, 5): None, (1, 10): "a", (1, 95): None, (2, 50): None}


def test_neighbours_across_chunks(spark):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, None), (1, 25, "c"), (2, 3, "z")], "k long, t long, v string")
    chunk = F.floor(F.col("t") / 10)
    before = neighbour(rows, ["k"], ["t"], chunk, F.col("v"), "b").collect()
    assert {(r.k, r.t): r.b and r.b.value for r in before} == {(1, 1): None, (1, 2): "a", (1, 25): None, (2, 3): None}
    assert {(r.k, r.t) for r in before if r.b is None} == {(1, 1), (2, 3)}
    after = neighbour(rows, ["k"], ["t"], chunk, F.col("v"), "b", ahead=True).collect()
    assert {(r.k, r.t): r.b and r.b.value for r in after} == {(1, 1): None, (1, 2): "c", (1, 25): None, (2, 3): None}


def test_views_exactly_an_hour_apart_are_related(spark):
    rows = [(1, 10, "pv", 3599), (1, 20, "pv", 7199), (1, 30, "pv", 7200), (1, 30, "pv", 7200), (1, 40, "buy", 7200), (1, 50, "pv", None)]
    log = spark.createDataFrame(rows, "user_id long, item_id long, behavior string, ts long")
    got = {(r.item_id, r["rank"], r.related_item_id, r.users) for r in behavior.related_items(log).collect()}
    assert got == {(10, 1, 20, 1), (20, 1, 10, 1), (20, 2, 30, 1), (30, 1, 20, 1)}
