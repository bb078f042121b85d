"""Batch ingest: uplink documents to the per-sensor 10-minute reading
history, merged into the stored history, with marks advanced after commit.

Order of work: resolve event times (rejects kept aside), drop buckets at or
behind each device's mark, drop copies of the documents that are left, merge
non-Air payloads per bucket, decode Air frames once into gap-free series,
then upsert only the touched dates and move the marks last."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sitepulse import config
from sitepulse import session as sp_session
from sitepulse.functions import payload as pl
from sitepulse.functions import timeparse as tp
from sitepulse.operators import documents
from sitepulse.plans import air as air_plan
from sitepulse.plans.common import Inputs
from sitepulse.sources import store as st


def batch_documents(docs: DataFrame) -> DataFrame:
    """Non-Air documents of the batch path (device named, not starting 'Air')."""
    return docs.filter(F.col("device").isNotNull() & ~F.col("device").startswith("Air"))


def air_documents(docs: DataFrame) -> DataFrame:
    return docs.filter(F.col("device").startswith("Air"))


def after_marks(rows: DataFrame, marks: DataFrame, ts: str = "ts") -> DataFrame:
    """Keep rows whose bucket is after their device's mark: strictly after,
    or at or after it for Air devices; devices without a mark keep all.

    The marks table has one row per device. Spark broadcasts it while its size
    allows; a larger one is shuffled, and adaptive execution splits the rows of
    a device that sends very much."""
    m = marks.select("site_id", "device", F.col("last_ts").alias("_mark"))
    keep = (F.col("_mark").isNull()
            | (F.col(ts) > F.col("_mark"))
            | (F.col("device").startswith("Air") & (F.col(ts) >= F.col("_mark"))))
    return rows.join(m, ["site_id", "device"], "left").filter(keep).drop("_mark")


def new_readings(spark: SparkSession, docs: DataFrame, profile: DataFrame,
                 marks: DataFrame | None, rejects_dir: str | None = None) -> DataFrame:
    """Readings (site_id, device, metric, ts, value) from timed documents, which
    may hold copies: merged non-Air buckets plus Air series, after the marks
    when given."""
    docs = docs.withColumn("_bucket", tp.bucket_floor("event_time"))
    if marks is not None:
        docs = after_marks(docs, marks, ts="_bucket")
    merged = documents.merge_buckets(documents.distinct_documents(batch_documents(docs).drop("_bucket")),
                                     config.INGEST_METRICS)
    non_air = merged.select("site_id", "device", "metric", "ts", "value")
    series = air_plan.air_series_from(spark, documents.distinct_documents(air_documents(docs).drop("_bucket")),
                                      profile, rejects_dir=rejects_dir)
    return non_air.unionByName(air_plan.air_readings(series))


log = logging.getLogger(__name__)


def record_run(spark: SparkSession, readings: st.ReadingStore, staged: DataFrame,
               observed: Observation) -> None:
    """Log the rows an ingest run committed and its newest bucket (observed
    while staging, no extra pass), and append the run's rows per device and
    year to ``<history>_runs``."""
    metrics = observed.get
    log.info("ingest committed %s rows, newest bucket %s", metrics.get("rows"), metrics.get("last_ts"))
    run_id = uuid.uuid4().hex[:12]
    (staged.groupBy("site_id", "device", F.year("ts").alias("year")).agg(F.count("*").alias("rows"))
     .withColumn("run_id", F.lit(run_id)).withColumn("last_ts", F.lit(metrics.get("last_ts")).cast("timestamp"))
     .write.mode("append").parquet(f"{readings.path}_runs"))


def ingest_into(spark: SparkSession, docs: DataFrame, profile: DataFrame,
                readings: st.ReadingStore, marks: st.MarkStore,
                rejects_dir: str | None = None) -> DataFrame:
    """Ingest timed documents into the stores; returns the committed history."""
    rows = new_readings(spark, docs, profile, marks.read(), rejects_dir=rejects_dir)
    observed = Observation("ingest")
    rows = rows.observe(observed, F.count(F.lit(1)).alias("rows"), F.max("ts").alias("last_ts"))
    staged = sp_session.cut_lineage(rows, spark, "ingest-new")
    readings.upsert(staged)
    marks.advance(staged.select("site_id", "device", "ts"))
    record_run(spark, readings, staged, observed)
    return readings.read()


# Jobs over a folder of input tables --------------------------------------

def merged_documents(inp: Inputs) -> DataFrame:
    """All non-Air documents merged per device, bucket and metric."""
    return documents.merge_buckets(documents.distinct_documents(batch_documents(inp.timed_uplinks)))


def raw_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct documents with their resolved event time and its source
    column; documents without one go to a rejects table."""
    inp = Inputs(spark, source_dir)
    good, rejects = documents.split_event_time(inp.uplinks)
    good, rejects = documents.distinct_documents(good), documents.distinct_documents(rejects)
    rejects.write.mode("error").parquet(sp_session.scratch_path(spark, "rejects-no-event-time"))
    return good.select("id", "site_id", "device", "deveui", "event_time", "time_source")


def payload_maps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's ``values`` text as a key-value map."""
    inp = Inputs(spark, source_dir)
    return inp.documents.select("id", pl.parse_payload_text("values").alias("payload"))


def device_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sensor family of each known device."""
    return documents.classify(Inputs(spark, source_dir).uplinks)


def typed_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-Air documents projected to the typed fields of their family."""
    return documents.project_payload(Inputs(spark, source_dir).documents)


def time_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receive time floored (batch) and rounded (stream) to 10 minutes."""
    docs = Inputs(spark, source_dir).documents
    received = tp.parse_instant("ReceivedTimeStamp")
    return (docs.select("id", received.alias("received"))
            .filter(F.col("received").isNotNull())
            .select("id", "received", tp.bucket_floor("received").alias("floor_ts"),
                    tp.bucket_nearest("received").alias("nearest_ts")))


def event_id(source_id, bucket) -> F.Column:
    """Stable event id: a hash of the source id and the output bucket."""
    return F.sha2(F.concat_ws("|", source_id, F.unix_micros(bucket).cast("string")), 256)


def event_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay-stable ids of normalised events: one per (document, bucket)."""
    docs = Inputs(spark, source_dir).documents
    bucket = tp.bucket_nearest(tp.parse_instant("ReceivedTimeStamp"))
    return (docs.filter(documents.family_of().isNotNull())
            .select("id", bucket.alias("bucket")).filter(F.col("bucket").isNotNull())
            .select("id", "bucket", event_id(F.col("id"), F.col("bucket")).alias("event_id")))


def payload_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long form of payload and metadata fields per document."""
    return documents.flatten_fields(Inputs(spark, source_dir).documents)


def channel_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known payload metrics as (id, site_id, channel, value)."""
    return documents.canonicalize(Inputs(spark, source_dir).documents)


def bucket_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-Air documents merged per device, bucket and metric."""
    return merged_documents(Inputs(spark, source_dir))


def readings_after_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """(site_id, device, ts) buckets that a run would ingest given the marks."""
    inp = Inputs(spark, source_dir)
    non_air = merged_documents(inp).select(
        "site_id", "device", "ts")
    air = (air_documents(inp.timed_uplinks)
           .select("site_id", "device", tp.bucket_floor("event_time").alias("ts")))
    rows = non_air.unionByName(air).distinct()
    return after_marks(rows, inp.marks)


def _upsert_merged(spark: SparkSession, source_dir: str) -> tuple[st.ReadingStore, st.MarkStore]:
    """Stores seeded from the folder, with the merged non-Air buckets upserted
    (touched dates only) and the marks overwritten after the commit."""
    inp = Inputs(spark, source_dir)
    root = sp_session.scratch_path(spark, "upsert")
    readings = st.ReadingStore.create(spark, f"{root}/history", inp.history)
    marks = st.MarkStore.create(spark, f"{root}/marks", inp.marks)
    new = merged_documents(inp).select(
        "site_id", "device", "metric", "ts", "value")
    staged = sp_session.cut_lineage(new, spark, "upsert-new")
    readings.upsert(staged)
    marks.advance(readings.read().select("site_id", "device", "ts"))
    return readings, marks


def upserted_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored history with merged non-Air buckets upserted cell by cell;
    only the touched dates are rewritten."""
    readings, _ = _upsert_merged(spark, source_dir)
    return readings.read()


def new_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The marks written after upserting the merged buckets: latest committed
    bucket per device, never behind the stored mark."""
    _, marks = _upsert_merged(spark, source_dir)
    return marks.read()


def ingest_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full ingest of the folder's uplinks into a store seeded with its
    sensor_history and ingest_marks; returns the committed history."""
    inp = Inputs(spark, source_dir)
    root = sp_session.scratch_path(spark, "ingest")
    readings = st.ReadingStore.create(spark, f"{root}/history", inp.history)
    marks = st.MarkStore.create(spark, f"{root}/marks", inp.marks)
    _, rejects = documents.split_event_time(inp.uplinks)
    documents.distinct_documents(rejects).write.mode("error").parquet(f"{root}/rejects/no_event_time")
    return ingest_into(spark, inp.timed_uplinks, inp.frame_profile, readings, marks,
                       rejects_dir=f"{root}/rejects/frames")


def backfill(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Re-ingest merged buckets with ts in [start, end) regardless of marks
    (open ends when None) and upsert them; returns the whole history."""
    inp = Inputs(spark, source_dir)
    new = merged_documents(inp)
    if start is not None:
        new = new.filter(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        new = new.filter(F.col("ts") < F.lit(end).cast("timestamp"))
    root = sp_session.scratch_path(spark, "backfill")
    readings = st.ReadingStore.create(spark, f"{root}/history", inp.history)
    staged = sp_session.cut_lineage(new.select("site_id", "device", "metric", "ts", "value"),
                                    spark, "backfill-new")
    readings.upsert(staged)
    return readings.read()


def ingest_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents and devices per event hour, rows and last event per device."""
    from sitepulse.operators import reports
    return reports.ingest_summary(Inputs(spark, source_dir).timed_documents)


def union_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored history and newly merged buckets combined by column name."""
    inp = Inputs(spark, source_dir)
    stored = inp.history.withColumn("source", F.lit("stored"))
    new = (merged_documents(inp)
           .select("site_id", "device", "metric", "ts", "value")
           .withColumn("source", F.lit("new")))
    return stored.unionByName(new, allowMissingColumns=True).select(
        "site_id", "device", "metric", "ts", "value", "value_text", "source")


