"""Consumption forecasts from a long reading history.

A site's energy use follows the hour and the weekend. For each site and horizon the model
is the mean rate of use after anchors of each such hour, drawn a little towards the
site's overall rate where few anchors were seen. It is made from sums, so partial results
merge and nothing is gathered in one place. The first half of a site's history trains
the model, the second half tests it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse import session as sp_session
from sitepulse.functions import calendar
from sitepulse.operators import counters, features
from sitepulse.operators.config_tables import each_horizon
from sitepulse.plans.common import Inputs

SERIES = ["site_id", "horizon"]
HOUR = ["tf_is_weekend", "tf_hour"]
# Hours at the overall rate that count beside what was seen after an hour's anchors.
PRIOR_HOURS = 2.0


def meter_rows(history: DataFrame) -> DataFrame:
    """Valid meter rows (site_id, ts, counter) with the number of their reset segment."""
    intervals = counters.meter_intervals(counters.meter_rows(history))
    return counters.segments(counters.filter_spikes(intervals, counters.spike_thresholds(intervals))).select(
        "site_id", "ts", "counter", "seg_id")


def labels(meter: DataFrame, horizons: DataFrame) -> DataFrame:
    """Consumption labels between meter rows, without those that span a meter's reset."""
    both = meter.select("site_id", "ts", F.struct("counter", "seg_id").alias("value"))
    matched = features.match_forward(both, horizons, ["site_id"]).where("counter_t0.seg_id = counter_t1.seg_id")
    plain = matched.withColumns({c: F.col(c)["counter"] for c in ("counter_t0", "counter_t1")})
    return features.forward_targets(plain, ["site_id"])


def with_hour(rows: DataFrame) -> DataFrame:
    """Add what the model knows of an anchor ``t0``."""
    hour = calendar.model_calendar("t0")
    return rows.withColumns({c: hour[c] for c in HOUR})


def train(rows: DataFrame) -> DataFrame:
    """The model: energy per hour after anchors of each hour, for every site and horizon.

    rows: labels with :func:`with_hour`. Hours that no anchor had get the overall rate."""
    seen = rows.groupBy(*SERIES, *HOUR).agg(F.sum("cons").alias("_cons"), F.sum("duration_h").alias("_hours"))
    overall = seen.groupBy(*SERIES).agg((F.sum("_cons") / F.sum("_hours")).alias("overall_rate"))
    hours = F.array(*[F.struct(F.lit(w).alias("tf_is_weekend"), F.lit(h).alias("tf_hour")) for w in (0, 1) for h in range(24)])
    rate = ((F.coalesce("_cons", F.lit(0.0)) + F.lit(PRIOR_HOURS) * F.col("overall_rate"))
            / (F.coalesce("_hours", F.lit(0.0)) + F.lit(PRIOR_HOURS)))
    return overall.select("*", F.inline(hours)).join(seen, [*SERIES, *HOUR], "left").select(
        *SERIES, *HOUR, rate.alias("rate"), "overall_rate")


def consumption_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, test and apply a forecast for every site and horizon of the long-term
    history; the models are saved and scored as read back."""
    inp = Inputs(spark, source_dir)
    meter = sp_session.cut_lineage(meter_rows(inp.archive), spark, "forecast-meter")
    span = meter.groupBy("site_id").agg(F.min("ts").alias("_first"), F.max("ts").alias("t0"))
    middle = F.timestamp_micros(F.expr("(unix_micros(_first) + unix_micros(t0)) div 2"))
    halves = span.select("site_id", middle.alias("_middle"))
    dated = with_hour(labels(meter, inp.horizons)).join(halves, "site_id")
    rows = sp_session.cut_lineage(dated.select(
        *SERIES, *HOUR, "cons", "duration_h", (F.col("t1_actual") <= F.col("_middle")).alias("trains"),
        (F.col("t0") >= F.col("_middle")).alias("tests")), spark, "forecast-labels")

    path = sp_session.scratch_path(spark, "forecast-models")
    train(rows.where("trains")).write.parquet(path)
    models = spark.read.parquet(path)

    counts = rows.groupBy(*SERIES).agg(F.count_if("trains").alias("n_train"), F.count_if("tests").alias("n_test"))

    def error(rate: str):
        return F.avg(F.abs(F.col("cons") - F.col(rate) * F.col("duration_h")))

    errors = rows.where("tests").join(models, [*SERIES, *HOUR]).groupBy(*SERIES).agg(
        error("overall_rate").alias("naive_mae"), error("rate").alias("model_mae"))
    anchors = with_hour(each_horizon(span.select("site_id", "t0"), inp.horizons, ("horizon", "minutes")))
    return (anchors.join(counts, SERIES, "left").join(errors, SERIES, "left").join(models, [*SERIES, *HOUR], "left")
            .select(*SERIES, *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_train", "n_test")], "naive_mae", "model_mae",
                    "t0", (F.col("rate") * F.col("minutes") / 60).alias("forecast")))
