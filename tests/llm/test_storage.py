"""Tables written between the steps of a job."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rivulet.llm.storage import stored


def test_few_large_rows_are_held_at_once(spark):
    table = stored(spark.range(0, 50, 1, 1).select("id", F.array_repeat("id", 1000).alias("many")), "large", large_rows=True)
    assert table.count() == 50
    (file,) = {r.path for r in table.select(F.input_file_name().alias("path")).collect()}
    groups = pq.ParquetFile(os.path.join("/", file.removeprefix("file:").lstrip("/"))).metadata
    assert max(groups.row_group(i).num_rows for i in range(groups.num_row_groups)) <= 16
