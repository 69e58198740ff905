"""Small cases for the relational helpers and the batch joins."""

from pyspark.sql import functions as F

from rivulet.operators import relational as rel


def test_payload_joins_small(spark):
    left = spark.createDataFrame([(k, f"L{k}") for k in range(1, 6)], "aid long, creative_id string")
    right = spark.createDataFrame([(k, f"R{k}") for k in range(4, 11)], "aid long, uid string")
    counts = {how: rel.join_payload(left, right, "aid", "creative_id", "uid", how).count() for how in ("inner", "left", "right", "full")}
    assert counts == {"inner": 2, "left": 5, "right": 7, "full": 10}
    full = {r.aid: r.payload for r in rel.join_payload(left, right, "aid", "creative_id", "uid", "full").collect()}
    assert full[4] == "L4 R4" and full[1] == "L1" and full[10] == "R10"


def test_join_left_default_small(spark):
    left = spark.createDataFrame([("AA", 123), ("BB", 456), ("CC", 789)], "aid string, creative_id long")
    right = spark.createDataFrame([("AA", 123), ("DD", 1), ("FF", 2), ("EE", 3)], "aid string, uid long")
    got = sorted(tuple(r) for r in rel.join_left_default(left, right, "aid", ["creative_id"], "uid", "uid_text", "000").collect())
    assert got == [("AA", 123, "123"), ("BB", 456, "000"), ("CC", 789, "000")]


def test_filters_projection_union(spark):
    df = spark.createDataFrame([(1, "pv"), (2, ""), (3, None), (4, "PV"), (1, "pv")], "k long, b string")
    assert [r.k for r in rel.filter_equals(df, "b", "pv").collect()] == [1, 1]
    assert sorted(r.k for r in rel.filter_present(df, "b").collect()) == [1, 1, 4]
    p = rel.project_rename(df, {"key": "k", "kind": F.upper("b"), "one": F.lit(1)})
    assert p.columns == ["key", "kind", "one"]
    assert rel.union_distinct(df, df).count() == 4
    assert [tuple(r) for r in rel.sort_table(df.where("b IS NOT NULL"), ["k", "b"]).collect()] == [(1, "pv"), (1, "pv"), (2, ""), (4, "PV")]
