"""Corrections of the long-term reading history, and what is read from it: unusual energy
use, and which channels can fill each other's gaps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse import config
from sitepulse import session as sp_session
from sitepulse.operators import quality
from sitepulse.plans import clean as clean_plan
from sitepulse.plans.common import Inputs
from sitepulse.sources import tables
from sitepulse.sources.versions import DayTables

# A meter value this many times its neighbours, or this fraction of them, is a glitch.
GLITCH = 10
# Desks that must report at a time for their median to stand for the room.
DESK_QUORUM = 5
CORRECTED_SCHEMA = T.StructType([
    *[f for f in tables.READING_SCHEMA.fields if f.name != "value_text"], T.StructField("corrected", T.DoubleType()),
    T.StructField("problem", T.StringType()), T.StructField("day", T.DateType())])


def corrected_meter(meter: DataFrame) -> DataFrame:
    """Meter readings as one rising counter. Glitches become null; after a restart the new
    meter's values are added to what the old one had reached."""
    series = Window.partitionBy("site_id").orderBy("ts")
    before, after, value = F.lag("value").over(series), F.lead("value").over(series), F.col("value")

    def beyond(compare) -> Column:
        near = [F.coalesce(compare(n), F.lit(True)) for n in (before, after)]
        return near[0] & near[1] & (before.isNotNull() | after.isNotNull())

    glitch = beyond(lambda n: value > n * GLITCH) | beyond(lambda n: value * GLITCH < n)
    known = meter.where("value is not null").withColumn("_glitch", glitch)
    rise = value - F.lag("value").over(series)
    steps = known.where("not _glitch").withColumn("_rise", rise)
    good = steps.select("site_id", "device", "metric", "ts", "value",
                        F.sum(F.when(F.col("_rise") >= 0, F.col("_rise")).otherwise(value)).over(series).alias("corrected"),
                        F.when(F.col("_rise") < 0, "restart").alias("problem"))
    bad = known.where("_glitch").select(*good.columns[:5], F.lit(None).cast("double"), F.lit("glitch"))
    return good.union(bad).union(meter.where("value is null").select(*good.columns[:5], F.lit(None).cast("double"), F.lit(None).cast("string")))


def corrected_sensors(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Sensor readings without impossible values; desk temperature and humidity without the
    device's usual distance, in that month, from the median of the site's desks."""
    checked = quality.with_groups(rows, rules).withColumn("_ok", quality.mask_value(F.col("value")))
    desk = F.col("device").startswith("Desk") & F.col("metric").isin("temperature", "humidity")
    month = F.trunc("ts", "month").alias("_month")
    desks = checked.where(desk & F.col("_ok").isNotNull())
    moment = ["site_id", "metric", "ts"]
    room = desks.groupBy(*moment).agg(F.median("_ok").alias("_room"), F.count("*").alias("_desks")).where(F.col("_desks") >= DESK_QUORUM)
    key = ["site_id", "device", "metric", "_month"]
    offsets = desks.join(room, moment).groupBy(*key[:3], month).agg(F.median(F.col("_ok") - F.col("_room")).alias("_offset"))
    return checked.select("*", F.when(desk, F.trunc("ts", "month")).alias("_month")).join(offsets, key, "left").select(
        "site_id", "device", "metric", "ts", "value", (F.col("_ok") - F.coalesce("_offset", F.lit(0.0))).alias("corrected"),
        F.when(F.col("value").isNotNull() & F.col("_ok").isNull(), "range").alias("problem"))


def corrected_readings(history: DataFrame, rules: DataFrame) -> DataFrame:
    """Every reading with its ``corrected`` value and the ``problem`` that it had."""
    meter = (F.col("device") == config.METER_DEVICE) & (F.col("metric") == config.METER_METRIC)
    return corrected_meter(history.where(meter)).union(corrected_sensors(history.where(~meter), rules))


def _middle(values: Column) -> Column:
    """Median of a non-empty array, to six decimals."""
    ordered, n = F.array_sort(values), F.size(values)
    return F.round((F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2, 6)


def unusual_hours(meter: DataFrame, weeks: int = 12, least: int = 6) -> DataFrame:
    """Hours whose rate of use is far from that of the same local hour in earlier weeks.

    meter: ``site_id``, ``ts`` and a rising ``counter``."""
    series = Window.partitionBy("site_id").orderBy("ts")
    hours = (F.unix_micros(F.lead("ts").over(series)) - F.unix_micros("ts")) / 3.6e9
    steps = meter.select("site_id", F.date_trunc("hour", F.from_utc_timestamp("ts", config.LOCAL_ZONE)).alias("local_hour"),
                         (F.lead("counter").over(series) - F.col("counter")).alias("rise"), hours.alias("hours"))
    rates = steps.where("hours is not null").groupBy("site_id", "local_hour").agg(
        F.round(F.sum("rise") / F.sum("hours"), 6).alias("rate"))
    later = F.explode(F.array(*[F.expr(f"local_hour + interval {7 * k} days") for k in range(1, weeks + 1)]))
    earlier = rates.select("site_id", later.alias("local_hour"), F.col("rate").alias("before")).groupBy("site_id", "local_hour").agg(
        F.collect_list("before").alias("before"))
    known = rates.join(earlier, ["site_id", "local_hour"], "left").withColumn(
        "n_before", F.when(F.col("before").isNull(), 0).otherwise(F.size("before")).cast("long"))
    compared = known.withColumn("expected", F.when(F.col("n_before") >= least, _middle(F.col("before"))))
    spread = F.when(F.col("expected").isNotNull(), _middle(F.transform("before", lambda x: F.abs(x - F.col("expected")))))
    compared = compared.withColumn("spread", spread)
    far = F.abs(F.col("rate") - F.col("expected")) > 3 * 1.4826 * F.col("spread") + 0.000001
    return compared.select("site_id", "local_hour", "rate", "n_before", "expected", "spread", far.alias("unusual"))


def pair_sums(table: DataFrame, columns: list[str]) -> DataFrame:
    """For every two columns, over the rows that have both: number, sums, squares and
    products (``i``, ``j`` and ``n``, ``x``, ``y``, ``xx``, ``yy``, ``xy``), and ``alone``, the rows
    with only ``j``. Values count from their column's mean, which keeps their digits."""
    centre = table.agg(*[F.avg(f"`{c}`") for c in columns]).first()
    values = table.select(*[(F.col(f"`{c}`") - F.lit(m or 0.0)).alias(f"c{i}") for i, (c, m) in enumerate(zip(columns, centre, strict=True))])
    names = ["n", "x", "y", "xx", "yy", "xy", "alone"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(names), len(columns), len(columns)))
        for batch in batches:
            v = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
            has = ~np.isnan(v)
            v, own = np.where(has, v, 0), has.astype(float)
            total += [own.T @ own, v.T @ own, own.T @ v, (v * v).T @ own, own.T @ (v * v), v.T @ v, (1 - own).T @ own]
        i, j = np.indices(total.shape[1:])
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), *(pa.array(t.ravel()) for t in total)], ["i", "j", *names])

    parts = values.mapInArrow(add, "i long, j long, " + ", ".join(f"{n} double" for n in names))
    return parts.groupBy("i", "j").agg(*[F.sum(n).alias(n) for n in names])


def donors(table: DataFrame, most: int = 4, rows: int = 1000) -> DataFrame:
    """For each sensor channel the ``most`` channels that follow it best and are there when
    it is missing. Desk summaries don't serve the desks that they are made of."""
    channels = [c for c in config.DECLARED_CHANNELS if c != clean_plan.COUNTER]
    columns = channels + [c for c in table.columns if c.startswith("Desk_all_")]
    name = F.array(*map(F.lit, columns))
    sums = pair_sums(table, columns).where((F.col("i") < len(channels)) & (F.col("i") != F.col("j"))).select(
        "*", F.get(name, F.col("i").cast("int")).alias("target"), F.get(name, F.col("j").cast("int")).alias("donor"))
    missing = pair_missing(table, channels)
    spread = {a: F.col(f"{a}{a}") - F.col(a) * F.col(a) / F.col("n") for a in "xy"}
    varies = (spread["x"] > 1e-12 * F.col("xx")) & (spread["y"] > 1e-12 * F.col("yy"))
    r = (F.col("xy") - F.col("x") * F.col("y") / F.col("n")) / F.sqrt(spread["x"] * spread["y"])
    own_desk = F.col("target").startswith("Desk_") & F.col("donor").startswith("Desk_all_")
    good = sums.join(missing, "target").where((F.col("n") >= rows) & (F.col("alone") * 2 >= F.col("missing")) & ~own_desk & varies)
    best = Window.partitionBy("target").orderBy(F.desc(F.round(F.abs("r"), 6)), "donor")
    return good.withColumn("r", r).withColumn("place", F.row_number().over(best)).where(F.col("place") <= most).select(
        "target", "place", "donor", "r", F.col("n").cast("long").alias("n_rows"))


def pair_missing(table: DataFrame, channels: list[str]) -> DataFrame:
    """How many rows lack each channel."""
    counts = table.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in channels])
    return counts.unpivot([], channels, "target", "missing")


# Jobs over a folder of input tables --------------------------------------

def corrected_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The long-term history with corrections, stored beside the readings as they are."""
    inp = Inputs(spark, source_dir)
    rows = corrected_readings(inp.archive, inp.range_rules).withColumn("day", F.to_date("ts"))
    stored = DayTables(spark, sp_session.scratch_path(spark, "corrected-history"), {"readings": CORRECTED_SCHEMA})
    days = [r["day"] for r in inp.archive.select(F.to_date("ts").alias("day")).distinct().collect()]
    stored.replace("corrections", days, {"readings": rows.repartition("day")})
    return stored.read("readings").drop("day")


def unusual_consumption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours in which a site used far more or less energy than usual at that local time."""
    meter = (F.col("device") == config.METER_DEVICE) & (F.col("metric") == config.METER_METRIC)
    fixed = corrected_meter(Inputs(spark, source_dir).archive.where(meter))
    return unusual_hours(fixed.where("corrected is not null").select("site_id", "ts", F.col("corrected").alias("counter")))


def chosen_donors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Donors for every sensor channel, also saved in the form that imputation reads."""
    inp = Inputs(spark, source_dir)
    checked = quality.with_groups(inp.archive, inp.range_rules)
    valid = checked.withColumn("value", quality.mask_value(F.col("value")))
    table = sp_session.cut_lineage(clean_plan.desk_aggregates(clean_plan.wide_table(valid), recode=True), spark, "donor-table")
    chosen = sp_session.cut_lineage(donors(table), spark, "chosen-donors")
    order = F.array_position(F.array(*map(F.lit, config.DECLARED_CHANNELS)), F.col("target"))
    listed = F.transform(F.array_sort(F.collect_list(F.struct("place", "donor"))), lambda d: d["donor"])
    chosen.groupBy("target").agg(listed.alias("donors")).select(order.alias("ordinal"), "target", "donors").coalesce(1).write.parquet(
        sp_session.scratch_path(spark, "donor-config"))
    return chosen
