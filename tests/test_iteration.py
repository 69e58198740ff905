"""Repeated steps and models fitted from sums, on hand-worked rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.operators.iteration import iterate_rows
from rivulet.operators.regression import least_squares, linear_score
from rivulet.plans import events, pairs


def test_the_pair_step_equals_the_loop_inside_one_expression(spark):
    rows = spark.createDataFrame([(1, 1, 2), (2, 0, 0), (3, 150, 1), (4, None, 5), (5, 60, 60)], "pair_id long, a long, b long")
    step = lambda df: df.select("pair_id", F.col("b").alias("a"), (F.col("a") + F.col("b")).alias("b"))
    found = iterate_rows(rows, step, ~((F.col("a") < 100) & (F.col("b") < 100)), most_steps=20)
    expected = {r.pair_id: r.steps for r in pairs.iterate_until(rows, "a", "b", max_steps=20).collect()}
    assert {r.pair_id: r.steps for r in found.collect()} == expected == {1: 9, 2: None, 3: 1, 4: None, 5: 1}


def test_a_step_may_join_another_table(spark):
    """Each employee is replaced by the one above until the top is reached."""
    above = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 3)], "person long, boss long")
    rows = above.select("person", F.col("person").alias("at"))
    step = lambda df: df.join(above.toDF("at", "boss"), "at").select("person", F.col("boss").alias("at"))
    found = iterate_rows(rows, step, F.col("at") == 1)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1), (2, 1, 1), (3, 1, 2), (4, 1, 3)]
    assert iterate_rows(rows.limit(0), step, F.col("at") == 1).count() == 0


def test_weights_equal_a_direct_fit(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 2))
    y = 3 - 2 * x[:, 0] + 0.5 * x[:, 1] + rng.normal(size=300)
    rows = [(int(i % 2), *map(float, r), float(t)) for i, (r, t) in enumerate(zip(x, y, strict=True))] + [(0, None, 1.0, 1.0)]
    frame = spark.createDataFrame(rows, "g int, x1 double, x2 double, y double").repartition(5)
    models = least_squares(frame, ["g"], [F.col("x1"), F.col("x2")], F.col("y"))
    for row in models.collect():
        mine = np.arange(300) % 2 == row.g
        direct = np.linalg.lstsq(np.column_stack([np.ones(mine.sum()), x[mine]]), y[mine], rcond=None)[0]
        assert row["rows"] == 150 and np.allclose(row.weights, direct, atol=1e-5)
        score = frame.limit(1).select(linear_score(F.array(*map(F.lit, row.weights)), [F.col("x1"), F.col("x2")]), "x1", "x2").first()
        assert score[0] == pytest.approx(row.weights[0] + row.weights[1] * score[1] + row.weights[2] * score[2])


def test_events_are_scored_by_the_day_before(spark, sf0001):
    rows = events.score_with_latest_trend_job(spark, sf0001).toPandas()
    day = rows.ts // events.DAY_MS
    assert len(rows) == events.train_events(spark, sf0001).count()
    scored = rows.score.notna()
    assert scored.any() and (rows.model_end[scored].astype("datetime64[ms]").astype("int64") <= rows.ts[scored]).all()
    assert not scored[day == day.min()].any()
