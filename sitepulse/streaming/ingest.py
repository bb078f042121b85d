"""The 10-minute reading history kept up to date from the document stream.

Documents of one bucket, or Air frames of one hour, can arrive days apart. For every
bucket and metric the history's ingest therefore keeps the sample that counts so far,
with its place in time. A late document competes with it like any other, and the Air
series of its hour is filled anew. Many small batches so end with the history of a
single run over all documents, in whatever order they come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse import config
from sitepulse import session as sp_session
from sitepulse.functions import payload as pl
from sitepulse.functions import timeparse as tp
from sitepulse.operators import air, documents, frames
from sitepulse.plans import ingest as batch_ingest
from sitepulse.plans.common import Inputs
from sitepulse.sources import store, tables
from sitepulse.sources.versions import DayTables
from sitepulse.streaming import sources

KEY = ["site_id", "device", "metric", "ts"]
DAY = T.StructField("day", T.DateType())
SAMPLE_SCHEMA = T.StructType([
    *[f for f in tables.READING_SCHEMA.fields if f.name in KEY], T.StructField("hour", T.TimestampType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("id", T.StringType()),
    T.StructField("sample_index", T.IntegerType()), T.StructField("value", T.DoubleType()), DAY])
# ``hour`` is the event hour that a value came from, null for values from before the stream.
HISTORY_SCHEMA = T.StructType([*tables.READING_SCHEMA.fields, T.StructField("hour", T.TimestampType()), DAY])


def payload_samples(docs: DataFrame) -> DataFrame:
    """Every number in the payloads of timed documents other than Air."""
    payload = pl.numeric_fields("values", config.INGEST_METRICS)
    each = F.array(*[F.struct(F.lit(m).alias("metric"), payload[m].alias("value")) for m in config.INGEST_METRICS])
    return batch_ingest.batch_documents(docs).select(
        "site_id", "device", "event_time", "id", F.inline(each)).where("value is not null").withColumns(
        {"ts": tp.bucket_floor("event_time"), "sample_index": F.lit(0)})


def air_samples(decoded: DataFrame) -> DataFrame:
    """Every sample of decoded Air frames, timed from its document's bucket."""
    timed = air.sample_times(frames.decoded_samples(decoded).withColumn("anchor", tp.bucket_floor("event_time")))
    names = F.create_map(*[F.lit(x) for pair in config.AIR_METRIC_NAMES.items() for x in pair])
    return timed.select("site_id", "device", "event_time", "id", names[F.col("metric")].alias("metric"),
                        F.col("value").cast("double").alias("value"), tp.bucket_floor("sample_time").alias("ts"), "sample_index")


def that_count(samples: DataFrame) -> DataFrame:
    """One sample per bucket and metric: the last for payloads; for Air the first of each
    event hour."""
    hourly = samples.withColumn("hour", tp.hour_floor("event_time"))
    place = F.struct("event_time", "id", "sample_index", "value")
    picked = F.when(F.col("device").startswith("Air"), F.min(place)).otherwise(F.max(place))
    return hourly.groupBy(*KEY, "hour").agg(picked.alias("_s")).select(
        *KEY, "hour", "_s.*", F.to_date("hour").alias("day"))


def readings(samples: DataFrame) -> DataFrame:
    """Readings with their event hour, from all samples that count of some days. Air
    series are scaled and filled on the 10-minute grid of each hour."""
    is_air = F.col("device").startswith("Air")
    scaled = {m: F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in config.AIR_HISTORY_METRICS}
    wide = samples.where(is_air).groupBy("site_id", "device", "hour", "ts").agg(*scaled.values())
    for metric in config.AIR_HUNDREDTHS:
        name = config.AIR_METRIC_NAMES[metric]
        wide = wide.withColumn(name, air.scale_hundredths(name))
    grid = air.resample_grid(wide, ["site_id", "device", "hour"], "ts", config.AIR_HISTORY_METRICS, backward=True, flag=None)
    filled = grid.unpivot(["site_id", "device", "hour", "ts"], config.AIR_HISTORY_METRICS, "metric", "value")
    return samples.where(~is_air).select(*KEY, "hour", "value").unionByName(filled)


def merged(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The history after new readings: per key the non-null value of the latest hour, a
    new one before a stored one of the same hour. value_text is the stored row's."""
    rows = stored.select(*KEY, "value", "value_text", "hour", F.lit(0).alias("_new")).union(
        new.select(*KEY, "value", F.lit(None).cast("string"), "hour", F.lit(1)))
    latest = F.max(F.when(F.col("value").isNotNull(), F.struct("hour", "_new", "value")))
    return rows.groupBy(*KEY).agg(latest.alias("_v"), F.max("value_text").alias("value_text")).select(
        *KEY, F.col("_v")["value"].alias("value"), "value_text", F.col("_v")["hour"].alias("hour"), F.to_date("ts").alias("day"))


class StreamedHistory:
    """A reading history under ``path`` that takes in documents batch by batch.

    ``marks`` are those from before the stream: they alone decide which documents count."""

    def __init__(self, spark: SparkSession, path: str, profile: DataFrame):
        self.spark, self.path, self.profile = spark, path, profile
        self.samples = DayTables(spark, f"{path}/samples", {"samples": SAMPLE_SCHEMA})
        self.stored = DayTables(spark, f"{path}/history", {"history": HISTORY_SCHEMA})

    def begin(self, history: DataFrame, marks: DataFrame) -> None:
        """Start from a stored history and its marks, unless that has been done."""
        if not store.path_exists(self.spark, f"{self.path}/first_marks/_SUCCESS"):
            rows = history.withColumns({"hour": F.lit(None).cast("timestamp"), "day": F.to_date("ts")})
            days = [r["day"] for r in rows.select("day").distinct().collect()]
            self.stored.replace("begin", days, {"history": rows})
            store.MarkStore.create(self.spark, f"{self.path}/marks", marks)
            marks.write.mode("overwrite").parquet(f"{self.path}/first_marks")

    def read(self) -> DataFrame:
        return self.stored.read("history").drop("hour", "day")

    def marks(self) -> DataFrame:
        """The latest committed bucket of each device."""
        return store.MarkStore(self.spark, f"{self.path}/marks").read()

    def add(self, batch: DataFrame, change: str, batch_id: int) -> None:
        """Take in a batch of documents. ``change`` names it, so that it counts once."""
        if self.stored.holds(change):
            # The run stopped right after it: only the marks may be behind.
            store.MarkStore(self.spark, f"{self.path}/marks").advance(self.read().select("site_id", "device", "ts"))
            return
        with sp_session.temporary_tables(self.spark) as keep:
            good, no_time = documents.split_event_time(documents.distinct_documents(batch))
            sources.BatchTable(self.spark, f"{self.path}/rejects/no_event_time").write(no_time, batch_id)
            marks = self.spark.read.schema(tables.MARK_SCHEMA).parquet(f"{self.path}/first_marks")
            docs = good.select("id", "site_id", "device", "event_time", "raw", "values",
                               tp.bucket_floor("event_time").alias("_bucket"))
            docs = keep(batch_ingest.after_marks(docs, marks, ts="_bucket"), "ingest-documents")
            decoded = keep(frames.decode_frames(batch_ingest.air_documents(docs).select(
                "id", "site_id", "device", "event_time", "raw"), self.profile), "ingest-frames")
            sources.BatchTable(self.spark, f"{self.path}/rejects/frames").write(frames.rejected_frames(decoded), batch_id)

            new = keep(that_count(payload_samples(docs).unionByName(air_samples(decoded))), "ingest-samples")
            days = [r["day"] for r in new.select("day").distinct().collect()]
            if not days:
                return
            if not self.samples.holds(change):
                both = self.samples.read("samples", days).unionByName(new)
                self.samples.replace(change, days, {"samples": that_count(both)})
            rows = keep(readings(self.samples.read("samples", days)), "ingest-readings")
            touched = [r[0] for r in rows.select(F.to_date("ts")).distinct().collect()]
            self.stored.replace(change, touched, {"history": merged(self.stored.read("history", touched), rows)})
            store.MarkStore(self.spark, f"{self.path}/marks").advance(rows.select("site_id", "device", "ts"))


def start_ingest(stream: DataFrame, profile: DataFrame, history: DataFrame, marks: DataFrame, out_dir: str, checkpoint: str):
    """Keep the history under ``out_dir`` up to date with a stream of documents."""
    kept = StreamedHistory(stream.sparkSession, out_dir, profile)
    kept.begin(history, marks)
    return (stream.writeStream.foreachBatch(lambda batch, batch_id: kept.add(batch, f"{checkpoint} {batch_id}", batch_id))
            .option("checkpointLocation", checkpoint))


def streamed_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the uplink feed into the folder's reading history."""
    inp = Inputs(spark, source_dir)
    root = sp_session.scratch_path(spark, "stream-ingest")
    writer = start_ingest(sources.uplink_stream(spark, source_dir), inp.frame_profile, inp.history, inp.marks,
                          f"{root}/out", f"{root}/checkpoint")
    sources.drain(writer)
    return StreamedHistory(spark, f"{root}/out", inp.frame_profile).read()
