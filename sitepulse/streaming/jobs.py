"""Streaming jobs over the uplink feed.

Each ``start_*`` function wires a stream to its sinks and returns the
running query; the caller chooses the trigger (``availableNow`` to drain
what has landed, or a processing-time trigger for a live feed). Each job
keeps its progress in its checkpoint folder and what it knows of each device in
its output folder, and a batch counts once, so a stopped job resumes without
loss or repeats.

The functions taking ``(spark, source_dir)`` drain the folder's uplink table
once into fresh folders under the session's checkpoint root and return what
the sinks hold."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse import config
from sitepulse import session as sp_session
from sitepulse.functions import payload as pl
from sitepulse.functions import timeparse as tp
from sitepulse.operators import asof, documents, frames
from sitepulse.plans.common import Inputs
from sitepulse.sources import store
from sitepulse.streaming import sources
from sitepulse.streaming.ordered import OrderedTable

log = logging.getLogger(__name__)

# Event-time lateness accepted by the 10-minute merge before a window is final.
MERGE_LATENESS = config.OVERLAP

NORMALIZED_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("deveui", T.StringType()),
    T.StructField("received", T.TimestampType()),
    T.StructField("round_ts", T.TimestampType()),
    T.StructField("payload", pl.TEXT_MAP),
])
REJECT_SCHEMA = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("reason", T.StringType()),
])
MERGED_SCHEMA = T.StructType([
    T.StructField("site_id", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def stable_event_id(source_id) -> F.Column:
    """Event id that depends only on the source document id."""
    return F.sha2(source_id, 256)


def _is_key(field: str):
    return lambda k: F.lower(k) == F.lit(field)


def family_payload(family: F.Column, parsed: F.Column) -> F.Column:
    """The family's fields that are present in the payload (keys compared
    case-insensitively, the later key winning), values as text."""
    out = F.create_map().cast(pl.TEXT_MAP)
    for fam, fields in config.FAMILY_FIELDS.items():
        if not fields:
            continue
        entries = F.array(*[F.struct(F.lit(f).alias("key"), pl.last_field(parsed, f).alias("value"))
                            for f in fields])
        present = F.array(*[F.exists(F.map_keys(parsed), _is_key(f)) for f in fields])
        kept = F.filter(F.arrays_zip(entries.alias("e"), present.alias("p")), lambda z: z["p"])
        fam_map = F.map_from_entries(F.transform(kept, lambda z: z["e"]))
        out = F.when(family == F.lit(fam), fam_map).otherwise(out)
    return out


def normalize(stream: DataFrame) -> DataFrame:
    """Route each document to its family (unknown devices dropped), round its
    receive time to the nearest 10 minutes and project the family payload.
    Rows whose receive time does not parse keep a null ``received``."""
    family = documents.family_of()
    received = tp.parse_instant("ReceivedTimeStamp")
    routed = (stream.withColumn("family", family).filter(F.col("family").isNotNull())
              .withColumn("_payload", pl.parse_payload_text("values")))
    return routed.select(
        stable_event_id(F.col("id")).alias("event_id"), F.col("id").alias("source_id"),
        "site_id", "device", "family", "deveui", received.alias("received"),
        tp.bucket_nearest(received).alias("round_ts"),
        family_payload(F.col("family"), F.col("_payload")).alias("payload"))


# What normalising a document needs; raw frames and store metadata stay out of the stream.
NORMALIZED_FROM = ["id", "site_id", "device", "deveui", "ReceivedTimeStamp", "values", "_ts"]


def start_normalize(stream: DataFrame, out_dir: str, checkpoint: str):
    """Normalised events to ``{out_dir}/events``, unparseable documents to
    ``{out_dir}/rejects``; both are written per micro-batch, exactly once."""
    spark = stream.sparkSession
    events = sources.BatchTable(spark, f"{out_dir}/events")
    rejects = sources.BatchTable(spark, f"{out_dir}/rejects")
    seen = sources.SeenDocuments(spark, f"{out_dir}/seen")

    def write(batch: DataFrame, batch_id: int) -> None:
        def new(docs: DataFrame) -> None:
            rows = normalize(docs)
            events.write(rows.filter(F.col("received").isNotNull()), batch_id)
            rejects.write(rows.filter(F.col("received").isNull()).select(
                "source_id", "site_id", "device", F.lit("unparseable_received_time").alias("reason")), batch_id)

        seen.each_once(batch, f"{checkpoint} {batch_id}", new)

    return stream.select(*NORMALIZED_FROM).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def meter_readings(stream: DataFrame) -> DataFrame:
    """Meter documents (device name starting 'LT') with a parseable receive
    time and their ``presentvalue`` as a number."""
    received = tp.parse_instant("ReceivedTimeStamp")
    value = pl.numeric_fields("values", ["presentvalue"])["presentvalue"]
    return (stream.filter(F.col("device").startswith("LT"))
            .select("id", "site_id", "device", received.alias("received"),
                    value.alias("presentvalue"))
            .filter(F.col("received").isNotNull()))


METER_ROWS = T.StructType([
    T.StructField("row_id", T.StringType()), T.StructField("source_id", T.StringType()),
    T.StructField("site_id", T.StringType()), T.StructField("device", T.StringType()),
    T.StructField("received", T.TimestampType()), T.StructField("presentvalue", T.DoubleType()),
])


def _add_to(table: OrderedTable, checkpoint: str):
    """A batch writer into ``table``; a batch repeated after a restart counts once."""
    return lambda batch, batch_id: table.add(batch, f"{checkpoint} {batch_id}")


def meter_table(spark: SparkSession, out_dir: str) -> OrderedTable:
    """Meter readings, each with the non-null reading before it."""
    reading = F.when(F.col("presentvalue").isNotNull(), F.struct("received", "source_id", "presentvalue"))
    return OrderedTable(spark, out_dir, METER_ROWS, "received", {"reading": reading}, ties=("source_id",))


def start_meter_consumption(stream: DataFrame, out_dir: str, checkpoint: str):
    """Keep the meter readings of a feed in ``out_dir``, for :func:`read_meter_consumption`."""
    readings = meter_readings(stream.filter(F.col("id").isNotNull()))
    rows = readings.select(F.col("id").alias("row_id"), F.col("id").alias("source_id"), "site_id", "device",
                           "received", "presentvalue")
    return (rows.writeStream.foreachBatch(_add_to(meter_table(stream.sparkSession, out_dir), checkpoint))
            .option("checkpointLocation", checkpoint))


def read_meter_consumption(spark: SparkSession, out_dir: str) -> DataFrame:
    """Consumption and seconds since the meter's previous non-null reading.

    A meter's first non-null reading gets 0 and 0; a null reading gets nulls. Readings
    that arrived late are in their place, with ``late`` set to 1."""
    rows, before = meter_table(spark, out_dir).read(), F.col("before_reading")
    seconds = (F.unix_micros("received") - F.unix_micros(before["received"])) / F.lit(1e6)
    known = F.col("presentvalue").isNotNull()
    return rows.select(
        "source_id", "site_id", "device", "received", "presentvalue",
        F.when(known, F.coalesce(F.col("presentvalue") - before["presentvalue"], F.lit(0.0))).alias("consumption"),
        F.when(known, F.coalesce(F.bround(seconds).cast("long"), F.lit(0))).alias("duration_s"), "late")


def air_samples(stream: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Decoded samples of Air documents with a parseable receive time, each
    timed from the receive time and put in its nearest 10-minute bucket.
    Frames that fail to decode stay as one row with ``error`` set."""
    anchor = tp.to_millis(tp.parse_instant("ReceivedTimeStamp"))
    docs = (stream.filter(F.coalesce(documents.family_of() == "Air", F.lit(False)))
            .select("id", "site_id", "device", anchor.alias("anchor"), "raw")
            .filter(F.col("anchor").isNotNull()))
    decoded = frames.decode_frames(docs, profile_df)
    offset_ms = (F.col("frame_clock") - F.col("sample_clock")) * F.lit(1000)
    sample_time = F.timestamp_millis(F.unix_millis("anchor") - offset_ms)
    return decoded.select("id", "site_id", "device", "anchor", "sample_index", "metric", "value", "error",
                          sample_time.alias("sample_time"),
                          tp.bucket_nearest(sample_time).alias("bucket"))


AIR_METRICS = ["temperature", "humidity", "CO2", "COV"]
AIR_ROWS = T.StructType([
    T.StructField("row_id", T.StringType()), T.StructField("source_id", T.StringType()),
    T.StructField("site_id", T.StringType()), T.StructField("device", T.StringType()),
    T.StructField("bucket", T.TimestampType()), T.StructField("received", T.TimestampType()),
    *[T.StructField(m, T.DoubleType()) for m in AIR_METRICS], T.StructField("reason", T.StringType()),
])


def air_rows(docs: DataFrame, profile_df: DataFrame) -> DataFrame:
    """One row per frame and rounded bucket with the metrics as sent, in units: the last
    sample of each metric wins, and ``received`` is the time of the first sample met.
    A frame that can't be decoded is one row with a ``reason``."""
    samples = air_samples(docs.filter(F.col("id").isNotNull()).dropDuplicates(["id"]), profile_df)
    failed = F.col("error").isNotNull()
    samples = samples.withColumn("bucket", F.when(failed, tp.bucket_nearest(F.col("anchor"))).otherwise(F.col("bucket")))

    def last(metric: str) -> F.Column:
        sent = F.when((F.col("metric") == metric) & F.col("value").isNotNull(), F.col("sample_index"))
        value = F.max_by(F.col("value").cast("double"), sent)
        return F.bround(value * F.lit(0.01), 1) if metric in config.AIR_HUNDREDTHS else value

    rows = samples.groupBy("id", "site_id", "device", "bucket").agg(
        F.min_by("sample_time", "sample_index").alias("received"), *[last(m).alias(m) for m in AIR_METRICS],
        F.first("error", ignorenulls=True).alias("reason"))
    row_id = F.concat_ws("/", "id", F.unix_micros("bucket"))
    return rows.select(row_id.alias("row_id"), F.col("id").alias("source_id"), "site_id", "device", "bucket",
                       "received", *AIR_METRICS, "reason")


def _last_values(rows: list[str]) -> dict[str, F.Column]:
    return {m: F.when(F.col(m).isNotNull(), F.struct(*rows, m)) for m in AIR_METRICS}


def air_table(spark: SparkSession, out_dir: str) -> OrderedTable:
    """Air rows, each with the last non-null value of every metric before it."""
    order = ["bucket", "received", "source_id"]
    return OrderedTable(spark, out_dir, AIR_ROWS, "bucket", _last_values(order), ties=("received", "source_id"))


def start_air_events(stream: DataFrame, profile_df: DataFrame, out_dir: str, checkpoint: str):
    """Keep the Air frames of a feed in ``out_dir``, for :func:`read_air_events`."""
    table = air_table(stream.sparkSession, out_dir)
    add = _add_to(table, checkpoint)
    return (stream.writeStream.foreachBatch(lambda batch, batch_id: add(air_rows(batch, profile_df), batch_id))
            .option("checkpointLocation", checkpoint))


def read_air_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """One event per decodable frame and bucket. A null metric takes the device's latest
    earlier value, whatever order the frames arrived in."""
    rows = air_table(spark, out_dir).read().filter(F.col("reason").isNull())
    return rows.select("source_id", "site_id", "device", "bucket", "received",
                       *[F.coalesce(m, F.col(f"before_{m}")[m]).alias(m) for m in AIR_METRICS], "late")


def read_air_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Frames that could not be decoded, with the reason."""
    return air_table(spark, out_dir).read().filter(F.col("reason").isNotNull()).select(
        "source_id", "site_id", "device", "reason")


RESTART_ROWS = T.StructType([*AIR_ROWS.fields, *[T.StructField(f"first_{m}", T.DoubleType()) for m in AIR_METRICS]])


def restart_table(spark: SparkSession, out_dir: str) -> OrderedTable:
    """Like :func:`air_table`, with what stored history knew before each row."""
    order = ["bucket", "received", "source_id"]
    return OrderedTable(spark, f"{out_dir}/events", RESTART_ROWS, "bucket", _last_values(order),
                        ties=("received", "source_id"))


def known_air_values(history: DataFrame, marks: DataFrame) -> DataFrame:
    """What a restarted stream needs of the Air history: each device's last value of every
    metric up to its mark, and all later ones."""
    metric = F.create_map(*[F.lit(x) for old, new in config.AIR_METRIC_NAMES.items() for x in (new, old)])
    rows = history.filter(F.col("metric").isin(list(config.AIR_METRIC_NAMES.values())) & F.col("value").isNotNull())
    marked = rows.join(marks.groupBy("site_id", "device").agg(F.max("last_ts").alias("last_ts")), ["site_id", "device"], "left")
    old = F.coalesce(F.col("ts") <= F.col("last_ts"), F.lit(False))
    kept = marked.groupBy("site_id", "device", metric[F.col("metric")].alias("metric"),
                          F.when(~old, F.col("ts")).alias("_later")).agg(F.max_by("value", "ts").alias("value"), F.max("ts").alias("ts"))
    return kept.select("site_id", "device", "metric", "ts", "value")


def with_known_values(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``first_<metric>``: the latest of the ``known`` values before each row's bucket."""
    row = F.struct(*AIR_ROWS.fieldNames())
    empty = [F.lit(None).cast("double").alias(m) for m in AIR_METRICS]
    probes = rows.select("site_id", "device", F.col("bucket").alias("_at"), F.lit(0).alias("_kind"), *empty, row.alias("_row"))
    values = [F.when(F.col("metric") == m, F.col("value")).alias(m) for m in AIR_METRICS]
    both = probes.union(known.select("site_id", "device", "ts", F.lit(1), *values, F.lit(None).cast(probes.schema["_row"].dataType)))
    # At equal times the row comes first, so that only earlier values count.
    earlier = Window.partitionBy("site_id", "device").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    firsts = [F.last(m, ignorenulls=True).over(earlier).alias(f"first_{m}") for m in AIR_METRICS]
    return both.select("_row", *firsts).filter(F.col("_row").isNotNull()).select("_row.*", *[f"first_{m}" for m in AIR_METRICS])


def start_air_restart(stream: DataFrame, profile_df: DataFrame, history: DataFrame, marks: DataFrame,
                      out_dir: str, checkpoint: str):
    """Start the Air stream anew after the committed ``marks`` (devices without one from
    the beginning), with first values from stored ``history``. What history knew is
    stored once, so that a later restart continues with the same values."""
    spark = stream.sparkSession
    first, from_marks = f"{out_dir}/known", f"{out_dir}/marks"
    for path, rows in ((first, known_air_values(history, marks)),
                       (from_marks, marks.groupBy("site_id", "device").agg(F.max("last_ts").alias("last_ts")))):
        if not store.path_exists(spark, f"{path}/_SUCCESS"):
            rows.write.mode("overwrite").parquet(path)
    known, stored_marks = spark.read.parquet(first), spark.read.parquet(from_marks)
    add = _add_to(restart_table(spark, out_dir), checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = air_rows(batch, profile_df).join(stored_marks, ["site_id", "device"], "left").filter(
            F.col("last_ts").isNull() | (F.col("bucket") > F.col("last_ts")))
        add(with_known_values(rows, known), batch_id)

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def read_air_restart(spark: SparkSession, out_dir: str) -> DataFrame:
    """Events since the marks with, for each metric, the value known before (``last_*``)."""
    rows = restart_table(spark, out_dir).read().filter(F.col("reason").isNull())
    last = {m: F.coalesce(F.col(f"before_{m}")[m], f"first_{m}") for m in AIR_METRICS}
    return rows.select("source_id", "site_id", "device", "bucket", *[F.coalesce(m, last[m]).alias(m) for m in AIR_METRICS],
                       *[last[m].alias(f"last_{m}") for m in AIR_METRICS])


ARRIVAL_ROWS = T.StructType([
    T.StructField("row_id", T.StringType()), T.StructField("source_id", T.StringType()),
    T.StructField("site_id", T.StringType()), T.StructField("device", T.StringType()),
    T.StructField("received", T.TimestampType()), T.StructField("stored_s", T.LongType()),
])


def arrival_table(spark: SparkSession, out_dir: str) -> OrderedTable:
    """Readings by the second in which they were stored, each with the newest receive time
    among those stored before."""
    return OrderedTable(spark, out_dir, ARRIVAL_ROWS, "stored_s", {"received": F.col("received")})


def start_late_readings(stream: DataFrame, out_dir: str, checkpoint: str):
    """Keep the arrivals of a feed in ``out_dir``, for :func:`read_late_readings`."""
    rows = (stream.filter(F.col("id").isNotNull() & documents.family_of().isNotNull())
            .select(F.col("id").alias("row_id"), F.col("id").alias("source_id"), "site_id", "device",
                    tp.parse_instant("ReceivedTimeStamp").alias("received"), F.col("_ts").alias("stored_s"))
            .filter(F.col("received").isNotNull()))
    return (rows.writeStream.foreachBatch(_add_to(arrival_table(stream.sparkSession, out_dir), checkpoint))
            .option("checkpointLocation", checkpoint))


def read_late_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Readings stored after a reading of their device with a later receive time."""
    newest = F.col("before_received")
    behind = F.expr("(unix_micros(before_received) - unix_micros(received)) div 1000000")
    return arrival_table(spark, out_dir).read().filter(newest > F.col("received")).select(
        "source_id", "site_id", "device", "received", "stored_s", newest.alias("newest_received"), behind.alias("behind_s"))


def merge_stream(stream: DataFrame, lateness: str | None = MERGE_LATENESS) -> DataFrame:
    """Per (site_id, device, 10-minute window, metric) of non-Air documents:
    the non-null value with the greatest (event time, id), which is its ``order``. Documents older
    than the watermark (greatest event time seen minus ``lateness``) when
    they arrive are dropped; a window's state is released once the
    watermark passes its end. Without ``lateness`` no document is dropped."""
    payload = pl.numeric_fields("values", config.INGEST_METRICS)
    docs = (stream.filter(F.col("device").isNotNull() & ~F.col("device").startswith("Air"))
            .withColumn("event_time", tp.event_time())
            .filter(F.col("event_time").isNotNull()))
    if lateness:
        docs = docs.withWatermark("event_time", lateness)
    long = docs.select(
        "site_id", "device", "event_time", "id",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                     payload[m].alias("value"))
                            for m in config.INGEST_METRICS])).alias("m")).filter(F.col("m.value").isNotNull())
    order = F.struct("event_time", "id")
    return (long.groupBy("site_id", "device", F.window("event_time", "10 minutes").alias("w"),
                         F.col("m.metric").alias("metric"))
            .agg(F.max_by("m.value", order).alias("value"), F.max(order).alias("order"))
            .select("site_id", "device", F.col("w.start").alias("window_start"), "metric", "value", "order"))


def late_arrivals(docs: DataFrame, lateness: str = MERGE_LATENESS) -> DataFrame:
    """Ids of documents that reached the store behind the watermark: more than
    ``lateness`` before the greatest event time stored up to their ``_ts``.

    The running maximum is taken over seconds within a day and then over days, so
    it depends on the feed only and not on how a stream splits it."""
    timed = docs.withColumn("event_time", tp.event_time()).filter(F.col("event_time").isNotNull())
    seconds = (timed.groupBy("_ts").agg(F.max("event_time").alias("_latest"))
               .withColumn("_day", F.floor(F.col("_ts") / F.lit(86400))))
    within = Window.partitionBy("_day").orderBy("_ts")
    days = seconds.groupBy("_day").agg(F.max("_latest").alias("_latest"))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("_day", F.max("_latest").over(earlier).alias("_before"))
    seen = (seconds.withColumn("_latest", F.max("_latest").over(within)).join(before, "_day")
            .select("_ts", F.greatest("_latest", "_before").alias("_seen")))
    return (timed.join(seen, "_ts").filter(F.col("event_time") < F.col("_seen") - F.expr(f"interval {lateness}"))
            .select("id").distinct())


def start_bucket_merge(stream: DataFrame, out_dir: str, checkpoint: str, lateness: str | None = MERGE_LATENESS):
    """The windows of each micro-batch to ``{out_dir}``, for :func:`merged_windows`.

    Only a watermark needs state. Without ``lateness`` each batch is merged by itself, so
    its cost does not grow with the windows of earlier ones."""
    table = sources.BatchTable(stream.sparkSession, out_dir)
    if lateness:
        writer = merge_stream(stream, lateness).writeStream.outputMode("update").foreachBatch(table.write)
    else:
        writer = stream.writeStream.foreachBatch(lambda batch, batch_id: table.write(merge_stream(batch, None), batch_id))
    return writer.option("checkpointLocation", checkpoint)


def merged_windows(table: DataFrame) -> DataFrame:
    """The last value of every window and metric over all micro-batches."""
    return table.groupBy("site_id", "device", "window_start", "metric").agg(F.max_by("value", "order").alias("value"))


# Jobs over a folder of input tables --------------------------------------

def normalized_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the uplink feed through routing, projection and rounding."""
    sp_session.prepare(spark)
    root = sp_session.scratch_path(spark, "stream-normalize")
    sources.drain(start_normalize(sources.uplink_stream(spark, source_dir), f"{root}/out",
                           f"{root}/checkpoint"))
    events = sources.BatchTable(spark, f"{root}/out/events").read(NORMALIZED_SCHEMA)
    return events.select(*NORMALIZED_SCHEMA.fieldNames())


def meter_consumption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the uplink feed through the per-meter consumption stream."""
    sp_session.prepare(spark)
    root = sp_session.scratch_path(spark, "stream-meter")
    sources.drain(start_meter_consumption(sources.uplink_stream(spark, source_dir), f"{root}/out", f"{root}/checkpoint"))
    return read_meter_consumption(spark, f"{root}/out").drop("late")


def _air_events(spark: SparkSession, source_dir: str) -> DataFrame:
    profile = Inputs(spark, source_dir).frame_profile
    root = sp_session.scratch_path(spark, "stream-air")
    sources.drain(start_air_events(sources.uplink_stream(spark, source_dir), profile, f"{root}/out", f"{root}/checkpoint"))
    return read_air_events(spark, f"{root}/out").drop("late")


def air_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the uplink feed through the Air frame event stream."""
    return _air_events(spark, source_dir)


def fill_last_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Air event metrics after filling nulls from each device's last known values."""
    return _air_events(spark, source_dir).select("source_id", "bucket", *AIR_METRICS)


def previous_air_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each Air event, the device's latest stored event strictly before
    its bucket (greatest received time and source id among equals), with
    its values as stored, nulls included."""
    events = _air_events(spark, source_dir)
    prev = asof.previous_strict(events, ["site_id", "device"], ["bucket", "received", "source_id"],
                                AIR_METRICS, prefix="prev_")
    return prev.select("source_id", "bucket", "prev_bucket", *[f"prev_{m}" for m in AIR_METRICS])


def air_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Air events after the committed marks, with first values from the stored history."""
    inp = Inputs(spark, source_dir)
    root = sp_session.scratch_path(spark, "stream-air-restart")
    sources.drain(start_air_restart(sources.uplink_stream(spark, source_dir), inp.frame_profile, inp.history, inp.marks,
                             f"{root}/out", f"{root}/checkpoint"))
    return read_air_restart(spark, f"{root}/out")


def late_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streamed readings that were stored after a later reading of their device."""
    sp_session.prepare(spark)
    root = sp_session.scratch_path(spark, "stream-arrivals")
    sources.drain(start_late_readings(sources.uplink_stream(spark, source_dir), f"{root}/out", f"{root}/checkpoint"))
    return read_late_readings(spark, f"{root}/out")


def bucket_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the uplink feed through the 10-minute merge without the documents
    that came behind the watermark; their number is written beside the result."""
    sp_session.prepare(spark)
    root = sp_session.scratch_path(spark, "stream-merge")
    late = sp_session.cut_lineage(late_arrivals(Inputs(spark, source_dir).uplinks), spark, "late")
    on_time = sources.uplink_stream(spark, source_dir).join(late, "id", "left_anti")
    sources.drain(start_bucket_merge(on_time, f"{root}/out", f"{root}/checkpoint", lateness=None))
    dropped = late.count()
    log.info("bucket merge dropped %d late rows", dropped)
    spark.createDataFrame([(dropped,)], "late_rows_dropped long").write.mode("error").json(
        f"{root}/metrics")
    order = T.StructType([T.StructField("event_time", T.TimestampType()), T.StructField("id", T.StringType())])
    table = sources.BatchTable(spark, f"{root}/out").read(T.StructType([*MERGED_SCHEMA.fields, T.StructField("order", order)]))
    return merged_windows(table).select(*MERGED_SCHEMA.fieldNames())

