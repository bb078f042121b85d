"""Readers for the tables the jobs consume, each with an explicit schema so no
job depends on inference (an all-digit hex frame must stay text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UPLINK_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("deveui", T.StringType()),
    T.StructField("EventEnqueuedUtcTime", T.StringType()),
    T.StructField("ReceivedTimeStamp", T.StringType()),
    T.StructField("HandledTimeStamp", T.StringType()),
    T.StructField("raw", T.StringType()),
    T.StructField("values", T.StringType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("_rid", T.StringType()),
    T.StructField("_self", T.StringType()),
    T.StructField("_etag", T.StringType()),
    T.StructField("_attachments", T.StringType()),
    T.StructField("_ts", T.LongType()),
])

READING_SCHEMA = T.StructType([
    T.StructField("site_id", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("value_text", T.StringType()),
])

MARK_SCHEMA = T.StructType([
    T.StructField("site_id", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("last_ts", T.TimestampType()),
])

HORIZON_SCHEMA = T.StructType([
    T.StructField("horizon", T.StringType()),
    T.StructField("ordinal", T.LongType()),
    T.StructField("minutes", T.IntegerType()),
    T.StructField("tolerance_min", T.IntegerType()),
])

RANGE_SCHEMA = T.StructType([
    T.StructField("metric_group", T.StringType()),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
])

DONOR_SCHEMA = T.StructType([
    T.StructField("ordinal", T.LongType()),
    T.StructField("target", T.StringType()),
    T.StructField("donors", T.ArrayType(T.StringType())),
])

PROFILE_SCHEMA = T.StructType([
    T.StructField("tag", T.LongType()),
    T.StructField("tag_bits", T.IntegerType()),
    T.StructField("metric", T.StringType()),
    T.StructField("resolution", T.IntegerType()),
    T.StructField("wire_type", T.StringType()),
    T.StructField("scale", T.DoubleType()),
])

MODEL_SCHEMA = T.StructType([
    T.StructField("ordinal", T.LongType()),
    T.StructField("target", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("fills", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
])

SCHEMAS = {
    "uplinks": UPLINK_SCHEMA,
    "sensor_history": READING_SCHEMA,
    "reading_archive": READING_SCHEMA,
    "saved_models": MODEL_SCHEMA,
    "ingest_marks": MARK_SCHEMA,
    "horizons": HORIZON_SCHEMA,
    "range_rules": RANGE_SCHEMA,
    "donor_config": DONOR_SCHEMA,
    "frame_profile": PROFILE_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``{source_dir}/{name}.parquet`` with the table's declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(source_dir, name))
    if name == "range_rules":
        # A NaN upper bound means "no upper bound", like a null one.
        df = df.withColumn("hi", F.when(~F.isnan("hi"), F.col("hi")))
    if SCHEMAS.get(name) is READING_SCHEMA:
        df = df.withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    return df
