"""Streaming readers of the uplink feed and idempotent micro-batch sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sitepulse import session
from sitepulse.sources import tables
from sitepulse.sources.versions import DayTables


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def landing_stream(spark: SparkSession, landing_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """JSON-lines documents landing under ``landing_dir`` (any depth, e.g.
    ``{day}/{hour}/*.json``) as a stream with the fixed uplink schema. A line
    that does not parse becomes a row without an ``id``, which the jobs drop."""
    reader = (spark.readStream.schema(tables.UPLINK_SCHEMA).option("mode", "PERMISSIVE")
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(landing_dir)


# Files per micro-batch: bounds what one batch has to take in.
MAX_FILES_PER_TRIGGER = 64


def uplink_stream(spark: SparkSession, source_dir: str,
                  max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """The uplink table of ``source_dir`` as a stream with the fixed schema.

    A table stored as a folder of files is streamed file by file; a table
    stored as one file is picked out of its folder by name."""
    path = tables.table_path(source_dir, "uplinks")
    reader = spark.readStream.schema(tables.UPLINK_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(source_dir)


class SeenDocuments:
    """Which documents a stream has had, by the day in which they were stored.

    Files can arrive in any order and a document can be delivered again at any time. A
    batch reads only the ids of its own days, so nothing grows in the stream's state."""

    SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("day", T.DateType())])

    def __init__(self, spark: SparkSession, path: str):
        self.tables = DayTables(spark, path, {"ids": self.SCHEMA})

    def each_once(self, batch: DataFrame, change: str, write: Callable[[DataFrame], None]) -> None:
        """Give ``write`` the documents not had before. They count as seen once it
        returns; a batch that is repeated after that is skipped."""
        if self.tables.holds(change):
            return
        day = F.coalesce(F.to_date(F.timestamp_seconds("_ts")), F.lit("1970-01-01").cast("date"))
        with session.temporary_tables(self.tables.spark) as keep:
            new = keep(batch.filter(F.col("id").isNotNull()).dropDuplicates(["id"]).withColumn("day", day), "stream-documents")
            days = [r["day"] for r in new.select("day").distinct().collect()]
            seen = self.tables.read("ids", days)
            new = keep(new.join(seen.select("id"), "id", "left_anti").select(new.columns), "stream-new-documents")
            write(new.drop("day"))
            if days:
                self.tables.replace(change, days, {"ids": seen.union(new.select("id", "day"))})


def drain(writer) -> StreamingQuery:
    """Run a stream over everything that has landed, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


class BatchTable:
    """A table written one micro-batch at a time into ``batch=<id>`` folders.

    Re-running a batch after a failure overwrites that batch's folder, so the
    sink is exactly-once together with the stream checkpoint."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id:012d}")

    def read(self, schema) -> DataFrame:
        """All committed batches (with their ``batch`` number); an empty table
        when no batch has been written yet."""
        if not is_directory(self.spark, self.path):
            empty = self.spark.createDataFrame([], schema)
            return empty.withColumn("batch", F.lit(None).cast("long"))
        return self.spark.read.parquet(self.path)
