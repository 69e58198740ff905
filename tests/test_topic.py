"""Topic message codecs: delimited and JSON, both directions."""

import json

from pyspark.sql import types as T

from rivulet.sources import topic


def test_delimited_round_trip_with_nulls(spark):
    df = spark.createDataFrame([(1, 2, None), (3, None, 5)], "a long, b long, c int")
    msgs = df.select(topic.encode_delimited(["a", "b", "c"]).alias("value"))
    assert sorted(r.value for r in msgs.collect()) == ["1,2,", "3,,5"]
    back, bad = topic.decode_delimited(msgs, [("a", "long"), ("b", "long?"), ("c", "int?")])
    assert sorted(tuple(r) for r in back.collect()) == [(1, 2, None), (3, None, 5)] and bad.count() == 0


def test_json_nulls_written_and_required_fields(spark):
    df = spark.createDataFrame([(1, None)], "aid long, label int")
    value = df.select(topic.encode_json({"aid": "aid", "label": "label"}).alias("v")).first().v
    assert json.loads(value) == {"aid": 1, "label": None}
    schema = T.StructType([T.StructField("aid", T.LongType()), T.StructField("label", T.IntegerType())])
    # Made-up messages for the test, two of them deliberately broken.
    msgs = spark.createDataFrame([('{"aid": 1, "label": 0}',), ('{"label": 1}',), ('{"aid": "x"}',)], "value string")
    good, bad = topic.decode_json(msgs, schema, required=["aid"])
    assert [tuple(r) for r in good.collect()] == [(1, 0)] and bad.count() == 2
    assert "raw_value" in bad.columns
