"""Top speed at distance triggers, and reading-line parsing."""

import random

from oracle import assert_same, duck
from rivulet.plans import cars


def test_top_speed_matches_sql(spark, sf001):
    assert_same(cars.top_speed_job(spark, sf001).collect(), duck(sf001, cars.TOP_SPEED_SQL))


def test_top_speed_small(spark):
    rows = [(0, 10, 0.0), (1000, 50, 20.0), (2000, 30, 40.0), (3000, 70, 60.0), (4000, None, 80.0), (5000, 90, 100.0), (6000, 40, 130.0)]
    df = spark.createDataFrame([(7, s, d, t) for t, s, d in rows] + [(7, 70, 60.0, 3000)], "car_id long, speed int, distance double, ts long")
    got = sorted(tuple(r) for r in cars.top_speed(df).collect())
    assert got == [(7, 3000, 3000, 70, 60.0), (7, 6000, 5000, 90, 100.0)]


def test_top_speed_across_chunks(spark):
    # Readings every second for three hours at 20 m/s: triggers every 3 s, across chunk edges.
    rows = [(1, 20 + (t % 7), 20.0 * t, 1000 * t) for t in range(0, 3 * 3600, 1)]
    df = spark.createDataFrame(rows, "car_id long, speed int, distance double, ts long")
    got = sorted(r.fire_ts for r in cars.top_speed(df).collect())
    assert got == [1000 * t for t in range(3, 3 * 3600, 3)]


def test_parse_lines(spark):
    lines = spark.createDataFrame([("(1,50,12.5,1000)",), ("(1,,13.0,2000)",), ("1,50,12.5,1000",), ("(1,50,12.5)",), ("(x,1,1,1)",)], "value string")
    good, bad = cars.parse_line_records(lines)
    assert sorted((tuple(r) for r in good.collect()), key=lambda r: r[3]) == [(1, 50, 12.5, 1000), (1, None, 13.0, 2000)]
    assert bad.count() == 3


def test_triggers_follow_time_when_distance_falls(spark):
    schema = "car_id long, speed int, distance double, ts long"
    fall = [(1, 10, d, 1000 * t) for t, d in enumerate([0.0, 100.0, 55.0, 160.0, float("nan")])]
    assert sorted(r.fire_ts for r in cars.top_speed(spark.createDataFrame(fall, schema)).collect()) == [1000, 3000]
    rng = random.Random(4)
    rows = [(car, 10, float(rng.randrange(0, 3 + t // 4)), 60_000 * t) for car in (1, 2) for t in range(1500)]
    expected = []
    for car in (1, 2):
        base = None
        for _, _, distance, ts in (r for r in rows if r[0] == car):
            if base is None or distance > base + 20:
                expected += [(car, ts)] * (base is not None)
                base = distance
    assert sorted((r.car_id, r.ts) for r in cars.trigger_chain(spark.createDataFrame(rows, schema), 20.0).collect()) == expected
