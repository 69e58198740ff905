"""Profile jobs against SQL, and pattern matching against a brute-force search."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from rivulet.operators.patterns import pattern_match, stage_subsets
from rivulet.plans import profiles as pf

JOBS = [
    ("decode_profiles", pf.decode_profiles_job, pf.DECODE_PROFILES_SQL),
    ("rowtime_filter", pf.rowtime_filter_job, pf.ROWTIME_FILTER_SQL),
    ("profile_tags", pf.profile_tags_job, pf.PROFILE_TAGS_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001).collect(), duck(sf001, sql))


def brute_force_matches(rows, stage_names, preds):
    """All matches by direct search: rows are dicts sorted per id in order."""
    by_id = {}
    for r in rows:
        by_id.setdefault(r["id"], []).append(r)
    out = []
    for uid, seq in by_id.items():
        for subset in stage_subsets(stage_names):
            for i, m in enumerate(seq):
                if not preds[subset[0]](m):
                    continue
                chosen, pos, ok = [m], i, True
                for st in subset[1:]:
                    nxt = next((j for j in range(pos + 1, len(seq)) if preds[st](seq[j])), None)
                    if nxt is None:
                        ok = False
                        break
                    chosen.append(seq[nxt])
                    pos = nxt
                if ok:
                    for st, c in zip(subset, chosen):
                        out.append((uid, m["partition"], m["offset"], ",".join(subset), st, c["partition"], c["offset"]))
    return out


def test_pattern_match_brute_force(spark, sf001):
    p = pf.profiles(spark, sf001)
    flags = p.select("id", "partition", "offset", "publish_time", *[pf.matches(r).alias(r) for r in pf.RULES])
    rows = [r.asDict() for r in flags.orderBy("id", "publish_time", "partition", "offset").collect()]
    preds = {"start": lambda r: True, **{name: (lambda r, n=name: bool(r[n])) for name in pf.RULES}}
    expected = brute_force_matches(rows, ["start"] + pf.RULES, preds)
    got = [tuple(r) for r in pf.profile_pattern_match(p).collect()]
    assert sorted(got) == sorted(expected)


def test_pattern_single_event(spark):
    df = spark.createDataFrame([(41, "a", 2.0, 0, 0)], "id long, name string, price double, partition int, offset long")
    stages = {"any": F.lit(True), "name_a": F.col("name") == "a", "price": F.col("price") > 1}
    got = pattern_match(df, "id", ["partition", "offset"], stages, ["partition", "offset"], F.col("partition")).collect()
    assert sorted(r.stages for r in got if "," not in r.stages) == ["any", "name_a", "price"]


def test_pattern_match_over_many_chunks(spark):
    """Matches that leave their chunk, skip chunks without a hit, or never end."""
    rng = random.Random(3)
    rows = [{"id": i % 3, "partition": 0, "offset": i, "a": rng.random() < 0.3, "b": rng.random() < 0.15, "c": i < 90 and rng.random() < 0.1} for i in range(120)]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], "id int, partition int, offset long, a boolean, b boolean, c boolean")
    names = ["a", "b", "c"]
    expected = brute_force_matches(sorted(rows, key=lambda r: (r["id"], r["offset"])), names, {n: (lambda r, n=n: r[n]) for n in names})
    for size in (1, 7, 1000):
        got = pattern_match(df, "id", ["offset"], {n: F.col(n) for n in names}, ["partition", "offset"], F.floor(F.col("offset") / size)).collect()
        assert sorted(map(tuple, got)) == sorted(expected)


def test_pattern_match_shuffles_the_rows_once(spark, sf001):
    p = pf.profiles(spark, sf001)
    before = p._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    plan = pf.profile_pattern_match(p)._jdf.queryExecution().executedPlan().toString()
    # Once by key and day for the matches and once for the chunk summaries, which Spark reads from the same
    # exchange; then the summaries, by key and back.
    assert plan.count("Exchange hashpartitioning") - 2 * before <= 4


def test_birthday_bounds(spark):
    vals = ["1980-01-01", "1980-01-02", "1989-12-30", "1989-12-31", "1985/05/05", "19850505", "1985-2-3", "1985-02-30", "", None, "unknown"]
    df = spark.createDataFrame([(v,) for v in vals], "birthday string")
    got = [r.m for r in df.select(pf.matches("birthday").alias("m")).collect()]
    assert got == [False, True, True, False, False, False, True, False, False, False, False]


def test_decode_quarantine(spark):
    t0 = dt.datetime(2025, 3, 3)
    # made-up profile messages for the test, including broken ones
    vals = ['{"id": 1, "age": 30, "name": "x"}', '{"id": 2, "age": "abc"}', '{"id": 3', "", "null", "not json", '{"name": "no id"}', '{"id": 4, "age": 2.5}']
    msgs = spark.createDataFrame([(0, i, t0, v) for i, v in enumerate(vals)], "partition int, offset long, timestamp timestamp, value string")
    good, bad = pf.decode_profiles(msgs)
    assert [r.id for r in good.collect()] == [1]
    assert bad.count() == len(vals) - 1
