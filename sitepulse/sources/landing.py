"""Raw sources outside the Parquet tables.

* JSON-lines documents as the event store lands them, one folder per hour
  (``{root}/{YYYY-MM-DD}/{HH}/*.json``): read for a range of hours with the
  fixed uplink schema; a line that is not a JSON object goes to a rejects
  table instead of failing its file, and missing hours are skipped.
* Per-device CSV histories (``{device}.csv``, one timestamp column and one
  column per metric, headers differing between devices): imported into the
  long reading table, one CSV read per distinct header.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.sources import tables

CORRUPT = "_corrupt_record"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def hour_folders(root: str, start: datetime, end: datetime) -> list[str]:
    """The hourly landing folders covering [start, end)."""
    out = []
    t = start.replace(minute=0, second=0, microsecond=0)
    while t < end:
        out.append(f"{root.rstrip('/')}/{t:%Y-%m-%d}/{t:%H}")
        t += timedelta(hours=1)
    return out


def read_landing_json(spark: SparkSession, root: str, start: datetime,
                      end: datetime) -> tuple[DataFrame, DataFrame]:
    """(documents, rejects) of the hours in [start, end).

    Documents carry the uplink schema; rejects hold each unreadable line with
    the file it came from."""
    folders = []
    for folder in hour_folders(root, start, end):
        fs, path = _fs(spark, folder)
        if fs.exists(path):
            folders.append(folder)
    schema = T.StructType(tables.UPLINK_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])
    if not folders:
        empty = spark.createDataFrame([], schema)
        return empty.drop(CORRUPT), empty.select(F.col(CORRUPT).alias("line"),
                                                 F.lit(None).cast("string").alias("file"), "id")
    raw = (spark.read.schema(schema).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT).option("pathGlobFilter", "*.json")
           .json(folders)
           .withColumn("_file", F.col("_metadata.file_path")))
    docs = raw.filter(F.col(CORRUPT).isNull()).drop(CORRUPT, "_file")
    # The rejects branch also reads ``id`` (null on a broken line) so the scan
    # parses the lines instead of only flagging them.
    rejects = raw.filter(F.col(CORRUPT).isNotNull()).select(
        F.col(CORRUPT).alias("line"), F.col("_file").alias("file"), "id")
    return docs, rejects


def _first_line(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def csv_files(spark: SparkSession, folder: str) -> list[str]:
    fs, hpath = _fs(spark, folder)
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath)
                  if s.getPath().getName().endswith(".csv"))


def import_csv_history(spark: SparkSession, folder: str, site_id: str,
                       time_column: str = "timestamp") -> DataFrame:
    """Per-device CSVs of ``folder`` as long readings
    ``(site_id, device, metric, ts, value, value_text)``.

    The device is the file name without ``.csv``; a column named
    ``{device}_{metric}`` or ``{metric}`` gives ``metric``. Files are grouped
    by header (only first lines are read on the driver) and each group is one
    CSV read, so the data itself never passes through the driver."""
    groups: dict[str, list[str]] = {}
    for path in csv_files(spark, folder):
        groups.setdefault(_first_line(spark, path).strip(), []).append(path)
    parts = []
    for header, paths in groups.items():
        columns = [c.strip() for c in header.split(",")]
        metrics = [c for c in columns if c != time_column]
        if time_column not in columns or not metrics:
            continue
        df = (spark.read.option("header", "true").schema(
            T.StructType([T.StructField(c, T.StringType()) for c in columns])).csv(paths)
            .withColumn("_device", F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.csv$", 1)))
        long = df.unpivot([time_column, "_device"], [f"`{m}`" for m in metrics], "_column", "_text")
        metric = F.when(F.col("_column").startswith(F.concat(F.col("_device"), F.lit("_"))),
                        F.expr("substring(_column, length(_device) + 2)")).otherwise(F.col("_column"))
        number = F.col("_text").try_cast("double")
        parts.append(long.select(
            F.lit(site_id).alias("site_id"), F.col("_device").alias("device"), metric.alias("metric"),
            F.try_to_timestamp(F.col(time_column)).alias("ts"), number.alias("value"),
            F.when(number.isNull(), F.col("_text")).alias("value_text")))
    if not parts:
        return spark.createDataFrame([], tables.READING_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("ts").isNotNull() & (F.col("value").isNotNull() | F.col("value_text").isNotNull()))
