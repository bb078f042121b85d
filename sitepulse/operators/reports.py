"""Operational reports over documents and readings: energy per local hour,
desk occupancy profile, device health, channel completeness, late documents
and per-hour ingest counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse import config
from sitepulse.functions import payload as pl
from sitepulse.functions import timeparse as tp
from sitepulse.operators import documents

BUCKETS_PER_DAY = 144
LATE_AFTER_S = 7200


def hourly_energy(kept_intervals: DataFrame, zone: str = config.LOCAL_ZONE) -> DataFrame:
    """Energy per site and local wall-clock hour from valid meter intervals
    (an interval counts in the hour it starts). In the autumn repeated hour
    both UTC hours fall in one local hour."""
    local_hour = F.date_trunc("hour", F.from_utc_timestamp(F.col("ts"), zone))
    return (kept_intervals.withColumn("local_hour", local_hour)
            .groupBy("site_id", "local_hour")
            .agg(F.sum("cons").alias("energy"), F.count("*").alias("n_intervals"),
                 F.sum("duration_h").alias("covered_h")))


def desk_occupancy_profile(history: DataFrame, zone: str = config.LOCAL_ZONE) -> DataFrame:
    """Share of occupied readings per desk, local weekday (Monday 0) and hour."""
    occ = history.filter(F.col("device").startswith("Desk") & (F.col("metric") == "occupancy")
                         & F.col("value").isNotNull())
    wall = F.from_utc_timestamp(F.col("ts"), zone)
    return (occ.select("site_id", "device", F.weekday(wall).cast("int").alias("weekday"),
                       F.hour(wall).cast("int").alias("hour"),
                       F.col("value").isin(1.0, 2.0).cast("int").alias("_occ"))
            .groupBy("site_id", "device", "weekday", "hour")
            .agg(F.count("*").alias("n"), (F.sum("_occ") / F.count("*")).alias("occupied_share")))


def longest_gaps(times: DataFrame, keys: list[str], ts: str = "event_time") -> DataFrame:
    """Greatest whole seconds (floor) between consecutive distinct times per
    key; 0 with a single time.

    Gaps are found per (key, day) and then across day boundaries, so a very
    chatty device is spread over many window partitions instead of one."""
    distinct = times.select(*keys, ts).distinct().withColumn("_day", F.to_date(ts))
    w = Window.partitionBy(*keys, "_day").orderBy(ts)
    us = F.unix_micros(F.col(ts))
    within = (distinct.withColumn("_gap", us - F.unix_micros(F.lag(ts).over(w)))
              .groupBy(*keys, "_day")
              .agg(F.max("_gap").alias("_gap"), F.min(ts).alias("_first"), F.max(ts).alias("_last")))
    wd = Window.partitionBy(*keys).orderBy("_day")
    across = within.withColumn(
        "_cross", F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(wd)))
    best = F.greatest(F.coalesce(F.max("_gap"), F.lit(0)), F.coalesce(F.max("_cross"), F.lit(0)))
    return across.groupBy(*keys).agg(F.floor(best / F.lit(1_000_000)).cast("long")
                                     .alias("longest_gap_s"))


def device_health(timed_docs: DataFrame) -> DataFrame:
    """Per device: first and last event, documents, active 10-minute buckets,
    longest silence and documents whose payload is missing or unreadable
    (Air documents carry their readings in frames and are not counted)."""
    air = F.coalesce(documents.family_of() == "Air", F.lit(False))
    bad = (~air & pl.payload_is_bad("values")).cast("long")
    base = timed_docs.select("site_id", "device", "event_time", bad.alias("_bad"),
                             tp.bucket_floor("event_time").alias("_bucket"))
    summary = base.groupBy("site_id", "device").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.count("*").alias("n_docs"), F.count_distinct("_bucket").alias("active_buckets"),
        F.sum("_bad").alias("bad_payload"))
    gaps = longest_gaps(base, ["site_id", "device"]).withColumnsRenamed({"site_id": "_site", "device": "_device"})
    same = F.col("site_id").eqNullSafe(F.col("_site")) & F.col("device").eqNullSafe(F.col("_device"))
    return (summary.join(gaps, same, "left")
            .select("site_id", "device", "first_seen", "last_seen", "n_docs", "active_buckets",
                    "longest_gap_s", "bad_payload"))


def channel_completeness(masked: DataFrame) -> DataFrame:
    """Daily present and valid buckets per channel, and valid / 144."""
    return (masked.withColumn("day", F.to_date("ts"))
            .groupBy("site_id", "device", "metric", "day")
            .agg(F.count("value").alias("present"), F.count("value_masked").alias("valid"))
            .withColumn("completeness", F.col("valid") / F.lit(float(BUCKETS_PER_DAY))))


def late_documents(timed_docs: DataFrame, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Documents per device and event day, those stored more than
    ``late_after_s`` after their event time, and the worst lateness."""
    lateness = F.floor(F.col("_ts") - F.unix_micros("event_time") / F.lit(1e6)).cast("long")
    return (timed_docs.select("site_id", "device", F.to_date("event_time").alias("day"),
                              lateness.alias("_late"))
            .groupBy("site_id", "device", "day")
            .agg(F.count("*").alias("n_docs"),
                 F.count(F.when(F.col("_late") > late_after_s, 1)).alias("n_late"),
                 F.max("_late").alias("max_lateness_s")))


def ingest_summary(timed_docs: DataFrame) -> DataFrame:
    """Per site, event hour and device: documents and last event, plus the
    number of distinct devices of the site in that hour (null device counts
    as one device)."""
    per_device = (timed_docs.withColumn("hour", tp.hour_floor("event_time"))
                  .groupBy("site_id", "hour", "device")
                  .agg(F.count("*").alias("n_docs"), F.max("event_time").alias("last_event")))
    w = Window.partitionBy("site_id", "hour")
    return per_device.select("site_id", "hour", "device", "n_docs",
                             F.count("*").over(w).alias("n_devices"), "last_event")
