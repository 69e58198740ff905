"""Delimited text inputs with fixed schemas: CSV with header, headerless TSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column order of the user-behaviour CSV files, as their producer writes them.
BEHAVIOR_CSV_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("itemId", T.LongType()),
        T.StructField("categoryId", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

BEHAVIOR_COLUMNS = {"userId": "user_id", "itemId": "item_id", "categoryId": "category_id", "behavior": "behavior", "timestamp": "ts"}


def _behavior_reader(reader):
    return (
        reader.schema(BEHAVIOR_CSV_SCHEMA)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )


def _rename_behavior(df: DataFrame) -> DataFrame:
    return df.select(*[df[k].alias(v) for k, v in BEHAVIOR_COLUMNS.items()])


def read_behavior_csv(spark: SparkSession, path: str) -> DataFrame:
    """User-behaviour CSV files (header line, epoch-second timestamps) as a typed table.

    Lines that do not parse fail the job, as a silent drop would bias counts.
    """
    return _rename_behavior(_behavior_reader(spark.read).csv(path))


def stream_behavior_csv(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same files read as a stream; new files in the folder are picked up as they land."""
    reader = _behavior_reader(spark.readStream)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _rename_behavior(reader.csv(path))


# Header-line CSV layouts of the ad catalogue and the training records.
AD_FEATURE_CSV_SCHEMA = T.StructType(
    [
        T.StructField("aid", T.LongType()),
        T.StructField("advertiserId", T.LongType()),
        T.StructField("campaignId", T.LongType()),
        T.StructField("creativeId", T.LongType()),
        T.StructField("creativeSize", T.IntegerType()),
        T.StructField("adCategoryId", T.LongType()),
        T.StructField("productId", T.LongType()),
        T.StructField("productType", T.IntegerType()),
        T.StructField("createdMs", T.LongType()),
    ]
)

TRAIN_RECORD_CSV_SCHEMA = T.StructType(
    [
        T.StructField("recId", T.LongType()),
        T.StructField("aid", T.LongType()),
        T.StructField("uid", T.LongType()),
        T.StructField("label", T.IntegerType()),
    ]
)


def read_header_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV files whose first line is a header, read with a fixed schema; bad lines fail the job."""
    return spark.read.schema(schema).option("header", "true").option("mode", "FAILFAST").csv(path)
