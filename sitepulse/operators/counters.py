"""Cumulative meter operators: forward intervals, spike filtering, reset
segments and backward deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse import config
from sitepulse.functions import timeparse as tp


def meter_rows(history: DataFrame, device: str = config.METER_DEVICE,
               metric: str = config.METER_METRIC) -> DataFrame:
    """(site_id, ts, counter) of the site meter, non-null readings only."""
    return (history.filter((F.col("device") == device) & (F.col("metric") == metric)
                           & F.col("value").isNotNull())
            .select("site_id", "ts", F.col("value").alias("counter")))


def meter_intervals(meter: DataFrame) -> DataFrame:
    """Forward intervals: ``cons`` = next counter - counter, ``duration_h`` =
    hours to the next row, ``cons_rate`` = their ratio; null on the last row.

    A meter reads at most once per 10-minute bucket, so a site's series is
    bounded by its time span and fits one window partition."""
    w = Window.partitionBy("site_id").orderBy("ts")
    nxt_v, nxt_t = F.lead("counter").over(w), F.lead("ts").over(w)
    return (meter.withColumn("cons", nxt_v - F.col("counter"))
            .withColumn("duration_h", tp.hours_between(nxt_t, F.col("ts")))
            .withColumn("cons_rate", F.try_divide(F.col("cons"), F.col("duration_h")))
            .select("site_id", "ts", "counter", "cons", "duration_h", "cons_rate"))


def spike_thresholds(intervals: DataFrame, quantile: float = config.SPIKE_QUANTILE,
                     exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Per-site quantile of all non-null deltas (negative ones included); null
    for a site without any, such as one with a single reading.

    ``exact`` uses linear interpolation between order statistics; otherwise a
    Greenwald-Khanna sketch whose rank error is at most n / ``accuracy``."""
    q = (F.percentile("cons", quantile) if exact
         else F.percentile_approx("cons", quantile, accuracy))
    return intervals.groupBy("site_id").agg(q.alias("threshold"), F.count("cons").alias("n_deltas"))


def filter_spikes(intervals: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Keep intervals with cons >= 0, duration_h > 0 and cons <= threshold.

    ``thresholds`` has one row per site; the join is a plain equi-join so it
    stays correct however many sites there are (AQE broadcasts it when small)."""
    return (intervals.join(thresholds.select("site_id", "threshold"), "site_id", "inner")
            .filter((F.col("cons") >= 0) & (F.col("duration_h") > 0)
                    & (F.col("cons") <= F.col("threshold"))))


def segments(kept: DataFrame) -> DataFrame:
    """``seg_id``: running count of counter decreases between kept rows."""
    w = Window.partitionBy("site_id").orderBy("ts")
    drop = F.coalesce((F.col("counter") < F.lag("counter").over(w)).cast("long"), F.lit(0))
    past = w.rowsBetween(Window.unboundedPreceding, 0)
    return kept.withColumn("_drop", drop).withColumn("seg_id", F.sum("_drop").over(past)).drop("_drop")


def resets(kept: DataFrame) -> DataFrame:
    """Counter resets among kept meter rows: each row whose counter is below
    the previous kept row's, with both counters and the new segment number."""
    w = Window.partitionBy("site_id").orderBy("ts")
    staged = segments(kept).withColumn("counter_before", F.lag("counter").over(w)) \
        .withColumn("ts_before", F.lag("ts").over(w))
    return (staged.filter(F.col("counter") < F.col("counter_before"))
            .select("site_id", F.col("ts").alias("reset_ts"), "ts_before", "counter_before",
                    F.col("counter").alias("counter_after"), "seg_id"))


def deltas_backward(readings: DataFrame, keys: list[str], ts: str = "ts",
                    value: str = "value") -> DataFrame:
    """Consumption and whole seconds since the previous non-null reading of
    the same meter; both 0 on the first non-null reading; null readings give
    nulls and are skipped as previous values; negative deltas stay."""
    prior = (Window.partitionBy(*keys).orderBy(ts)
             .rowsBetween(Window.unboundedPreceding, -1))
    prev = F.last(F.when(F.col(value).isNotNull(), F.struct(F.col(ts).alias("t"),
                                                              F.col(value).alias("v"))),
                  ignorenulls=True).over(prior)
    staged = readings.withColumn("_prev", prev)
    seconds = (F.unix_micros(F.col(ts)) - F.unix_micros(F.col("_prev.t"))) / F.lit(1e6)
    consumption = (F.when(F.col(value).isNull(), F.lit(None).cast("double"))
                   .when(F.col("_prev").isNull(), F.lit(0.0))
                   .otherwise(F.col(value) - F.col("_prev.v")))
    duration = (F.when(F.col(value).isNull(), F.lit(None).cast("long"))
                .when(F.col("_prev").isNull(), F.lit(0).cast("long"))
                .otherwise(F.bround(seconds, 0).cast("long")))
    return (staged.withColumn("consumption", consumption)
            .withColumn("duration_s", duration).drop("_prev"))
