"""Values at the edge of what the readers and operators accept."""

import time

import pytest
from pyspark.sql import types as T
from rivulet.plans.events import async_enrich
from rivulet.sources.topic import decode_json


def test_a_hung_lookup_fails_the_task_in_time(spark):
    def hang(value):
        time.sleep(60)

    began = time.monotonic()
    with pytest.raises(Exception, match="took longer"):
        async_enrich(spark.range(1), "id", hang, timeout_s=1.0).collect()
    assert time.monotonic() - began < 30


def test_json_fields_have_their_own_type(spark):
    # Made-up messages, the first three well formed.
    from pyspark.sql import types as T

    from rivulet.sources.topic import decode_json

    good = ['{"id": 1, "name": "a"}', ' {"id": 2, "name": null}', '{"id": 3}']
    bad = ['{"id": 4, "name": 5}', '{"id": 5, "name": true}', '{"id": 6, "name": {"a": 1}}', "{'id': 7}", '{"id": 8} x', '{"id": 9},{}', "null", "", None]
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    decoded, quarantine = decode_json(spark.createDataFrame([(v,) for v in good + bad], "value string"), schema)
    assert sorted(r.id for r in decoded.collect()) == [1, 2, 3]
    assert quarantine.count() == len(bad)


def test_text_after_a_json_object_is_never_accepted(spark):
    """Made-up messages that close the brackets or braces put around them."""
    schema = T.StructType([T.StructField("id", T.LongType())])
    bad = ['{"id":1}] junk', '{"id":1}],[2', '{"id":1}]', '{"id":1}}', '{"id":1},"w":{"id":2}', '{"id":1},{"id":2}', '{"id":1} x']
    rows = spark.createDataFrame([(v,) for v in [*bad, '{"id":1}', ' {"id" : 2} ']], "value string")
    good, quarantine = decode_json(rows, schema)
    assert sorted(r.id for r in good.collect()) == [1, 2]
    assert sorted(r.raw_value for r in quarantine.collect()) == sorted(bad)
