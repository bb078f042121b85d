"""Operational reports as jobs over a folder of input tables: energy per
local hour, desk occupancy profile, device health, channel completeness and
late documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators import counters, reports
from sitepulse.plans import clean as clean_plan
from sitepulse.plans.common import Inputs


def hourly_energy_by_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Energy per site and Paris wall-clock hour from valid meter intervals."""
    inp = Inputs(spark, source_dir)
    intervals = counters.meter_intervals(counters.meter_rows(inp.history))
    kept = counters.filter_spikes(intervals, counters.spike_thresholds(intervals))
    return reports.hourly_energy(kept).select("site_id", "local_hour", "energy",
                                              "n_intervals", "covered_h")


def desk_occupancy_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of occupied readings per desk, local weekday and hour."""
    return reports.desk_occupancy_profile(Inputs(spark, source_dir).history)


def device_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last heard, reporting coverage, longest silence and unreadable
    payloads per device."""
    return reports.device_health(Inputs(spark, source_dir).timed_documents)


def channel_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily share of 10-minute buckets with a valid value per channel."""
    masked = clean_plan.masked_readings(Inputs(spark, source_dir))
    return reports.channel_completeness(masked).select(
        "site_id", "device", "metric", "day", "present", "valid", "completeness")


def late_document_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents stored more than two hours after their event, per device and day."""
    return reports.late_documents(Inputs(spark, source_dir).timed_documents)


def line_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many documents hold each repeated line, for review before boilerplate is removed.

    Lines end at line feeds; carriage returns before them don't count. Blank lines are left
    out, all others are compared as they are."""
    docs = Inputs(spark, source_dir).table("documents")
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).select(
        "doc_id", F.expr(r"trim(TRAILING '\r' FROM line)").alias("line")).where(r"trim(BOTH ' \t' FROM line) <> ''")
    # First by document, so that a very common line is counted in many places.
    held = lines.groupBy("line", "doc_id").agg(F.count("*").alias("n"))
    return held.groupBy("line").agg(F.count("*").alias("n_docs"), F.sum("n").alias("n_lines")).where("n_lines > 1")
