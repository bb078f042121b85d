"""Clean table to training rows for every forecast horizon, and the serving
snapshot at the latest anchor.

All horizons are built in one plan with ``horizon`` as a column: labels and
lags by as-of matching per (site, horizon), trailing statistics by the block
method per (site, horizon, block), and the model calendar on the anchor.
Training features may see slightly past the anchor, because interpolation,
backward fills and the spike threshold use later rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse import config
from sitepulse import session as sp_session
from sitepulse.functions import calendar
from sitepulse.functions import timeparse as tp
from sitepulse.operators import features, windows
from sitepulse.operators.config_tables import each_horizon, horizon_field, horizon_specs
from sitepulse.plans import clean as clean_plan
from sitepulse.plans.common import Inputs
from sitepulse.sources import store as st

COUNTER = clean_plan.COUNTER
q = clean_plan.q


def _channels(table: DataFrame) -> list[str]:
    return [c for c in config.FEATURE_CHANNELS if c in table.columns]


def _meter(table: DataFrame) -> DataFrame:
    return table.select("site_id", "ts", q(COUNTER).alias("value")).filter(
        F.col("value").isNotNull())


def labels(table: DataFrame, horizons: DataFrame) -> DataFrame:
    """Forward consumption labels of every anchor and horizon."""
    matched = features.match_forward(_meter(table), horizons, ["site_id"])
    return features.forward_targets(matched, ["site_id"])


def trailing(table: DataFrame, horizons: DataFrame) -> DataFrame:
    """Trailing mean, min and max of every feature channel per anchor and horizon."""
    chans = _channels(table)
    return windows.trailing_stats(table.select("site_id", "ts", *[q(c) for c in chans]),
                                  horizons, ["site_id"], "ts", chans)


def assemble(table: DataFrame, horizons: DataFrame) -> DataFrame:
    """Label rows with current channel values, trailing statistics, lags and
    calendar attached (left joins on site, horizon and anchor).

    Size estimates leave out that every row is repeated per horizon, so without
    the hints Spark may gather these tables on the driver to broadcast them."""
    chans = _channels(table)
    targets = labels(table, horizons)
    snap = table.select("site_id", F.col("ts").alias("t0"), *[q(c) for c in chans])
    stats = trailing(table, horizons).withColumnRenamed("ts", "t0")
    lags = features.lookback(_meter(table), horizons, ["site_id"]).drop("t_prev")
    cal = calendar.model_calendar("t0")
    rows = (targets.join(snap.hint("merge"), ["site_id", "t0"], "left")
            .join(stats.hint("merge"), ["site_id", "horizon", "t0"], "left")
            .join(lags.hint("merge"), ["site_id", "horizon", "t0"], "left"))
    return rows.select(
        "*", F.col("t0").alias("timestamp"),
        F.col("counter_t0").alias(f"{COUNTER}_t0"), F.col("counter_t1").alias(f"{COUNTER}_t1"),
        *[cal[c].alias(c) for c in config.MODEL_CALENDAR_COLUMNS])


def conform(rows: DataFrame, horizons: DataFrame) -> DataFrame:
    """The fixed training schema (site_id, horizon, ordinal, then the 101
    columns); channels outside the 19 features never reach it."""
    keyed = rows.withColumn("ordinal", horizon_field(horizons, "ordinal"))
    schema = [("site_id", "string"), ("horizon", "string"), ("ordinal", "bigint")]
    return features.conform(keyed, schema + features.feature_schema())


def training_rows(table: DataFrame, horizons: DataFrame) -> DataFrame:
    """One conformed training row per (site, horizon, anchor)."""
    return conform(assemble(table, horizons), horizons)


def snapshot(table: DataFrame, horizons: DataFrame) -> DataFrame:
    """Serving rows at each site's latest anchor, one per horizon: channel
    values, calendar, trailing statistics over [t0 - h, t0] and lags matched
    at any distance (earlier row on a tie); duration_h is the horizon length.

    Aggregates, not windows: each site's rows meet its 49 anchors once."""
    chans = _channels(table)
    latest = table.groupBy("site_id").agg(F.max("ts").alias("t0"))
    anchors = each_horizon(latest, horizons, ("horizon", "ordinal", "minutes"))
    longest = max((h["minutes"] for h in horizon_specs(horizons)), default=0)
    # Only rows within the longest window of the anchor are expanded per horizon.
    recent = (table.join(latest, "site_id")
              .filter(F.col("ts") >= tp.plus_minutes("t0", F.lit(-longest))))
    start = tp.plus_minutes("t0", -F.col("minutes"))
    window_rows = (each_horizon(recent, horizons, ("horizon", "minutes"))
                   .filter((F.col("ts") >= start) & (F.col("ts") <= F.col("t0"))))
    aggs = []
    for c in chans:
        aggs += [F.avg(q(c)).alias(f"{c}_prev_mean"), F.min(q(c)).alias(f"{c}_prev_min"),
                 F.max(q(c)).alias(f"{c}_prev_max")]
    stats = window_rows.groupBy("site_id", "horizon").agg(*aggs)
    current = (table.join(latest.withColumnRenamed("t0", "ts"), ["site_id", "ts"])
               .select("site_id", q(COUNTER).alias("_c0"), *[q(c) for c in chans]))
    meter = _meter(table)
    target = tp.plus_minutes("t0", -F.col("minutes"))
    dist = F.abs(F.unix_micros("ts") - F.unix_micros(target))
    nearest = (meter.join(anchors, "site_id")
               .groupBy("site_id", "horizon")
               .agg(F.min_by(F.struct(F.col("ts").alias("t"), F.col("value").alias("v")),
                             F.struct(dist, F.col("ts"))).alias("_m")))
    rows = (anchors.join(current, "site_id", "left")
            .join(stats, ["site_id", "horizon"], "left")
            .join(nearest, ["site_id", "horizon"], "left"))
    gap_h = tp.hours_between("t0", "_m.t")
    ok = F.col("_m").isNotNull() & F.col("_c0").isNotNull() & F.col("_m.v").isNotNull() & (gap_h > 0)
    cal = calendar.model_calendar("t0")
    rows = rows.select(
        "*", (F.col("minutes") / F.lit(60.0)).alias("duration_h"),
        F.when(ok, F.col("_c0") - F.col("_m.v")).alias("cons_prev"),
        F.when(ok, F.try_divide(F.col("_c0") - F.col("_m.v"), gap_h)).alias("cons_rate_prev"),
        *[cal[c].alias(c) for c in config.MODEL_CALENDAR_COLUMNS])
    schema = [("site_id", "string"), ("horizon", "string"), ("ordinal", "bigint")]
    return features.conform(rows, schema + features.snapshot_schema())


def complete_rows(rows: DataFrame, table: DataFrame, horizons: DataFrame, past_tolerance: bool = True) -> DataFrame:
    """Rows whose requested time the data has reached; the others wait for later runs.

    With ``past_tolerance`` the data reaches past the tolerance too, so that no later
    run can find a closer match for the same anchor."""
    last = table.groupBy("site_id").agg(F.max("ts").alias("_last"))
    tol = horizon_field(horizons, "tolerance_min") if past_tolerance else F.lit(0)
    done = tp.plus_minutes("t1_requested", tol) <= F.col("_last")
    return rows.join(last, "site_id").filter(done).drop("_last")


def write_datasets(spark: SparkSession, path: str, rows: DataFrame, exists: bool) -> None:
    """Append training rows not stored yet, keyed by (site_id, horizon, t0),
    partitioned by horizon."""
    st.append_new_keys(spark, path, rows, ["site_id", "horizon", "t0"],
                              partition_by=["horizon"], exists=exists)


def publish(snapshot_rows: DataFrame, path: str) -> None:
    """Replace the serving table; each row carries its horizon label, output
    order and freshness time (its anchor)."""
    snapshot_rows.withColumn("freshness_ts", F.col("t0")).write.mode("overwrite").parquet(path)


# Jobs over a folder of input tables --------------------------------------

def _history_meter(inp: Inputs) -> DataFrame:
    return inp.history.filter(F.col("metric") == config.METER_METRIC).select(
        "site_id", "device", "ts", "value")


def trailing_history_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing statistics of every history series for all horizons."""
    inp = Inputs(spark, source_dir)
    return windows.trailing_stats(inp.history, inp.horizons, ["site_id", "device", "metric"])


def nearest_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each meter reading and horizon, the reading nearest t0 + horizon
    within the tolerance (later on a tie)."""
    inp = Inputs(spark, source_dir)
    matched = features.match_forward(_history_meter(inp), inp.horizons, ["site_id", "device"])
    return (matched.filter(F.col("t1_actual").isNotNull())
            .select("site_id", "device", "t0", "horizon", "t1_requested", "t1_actual"))


def _history_targets(inp: Inputs) -> DataFrame:
    meter = _history_meter(inp).filter(F.col("device") == config.METER_DEVICE).drop("device")
    return features.forward_targets(features.match_forward(meter, inp.horizons, ["site_id"]),
                                    ["site_id"])


def forward_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Meter consumption from each anchor to its matched future reading."""
    return _history_targets(Inputs(spark, source_dir))


def lookback_lags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Meter consumption and rate over the horizon before each anchor."""
    inp = Inputs(spark, source_dir)
    meter = _history_meter(inp).filter(F.col("device") == config.METER_DEVICE).drop("device")
    return features.lookback(meter, inp.horizons, ["site_id"])


def deduped_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """One label per matched time: the closest match, then the earliest anchor."""
    t = _history_targets(Inputs(spark, source_dir))
    return features.dedupe_labels(t, ["site_id"]).select(
        "site_id", "horizon", "t1_actual", "t0", "cons")


def latest_readings(spark: SparkSession, source_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` latest readings of every series, rank 1 the latest."""
    h = Inputs(spark, source_dir).history
    return features.latest_n(h, ["site_id", "device", "metric"], "ts", n).select(
        "site_id", "device", "metric", "ts", "value", "rank")


def anchor_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of horizons that produced a label for each anchor."""
    return features.anchor_coverage(_history_targets(Inputs(spark, source_dir)), ["site_id"])


def common_anchor_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Anchors labelled by every configured horizon."""
    inp = Inputs(spark, source_dir)
    cov = features.anchor_coverage(_history_targets(inp), ["site_id"])
    return features.common_anchors(cov, inp.horizons, ["site_id"])


def anchor_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing labels per horizon among each site's 50 latest anchors."""
    inp = Inputs(spark, source_dir)
    targets = _history_targets(inp)
    cov = features.anchor_coverage(targets, ["site_id"])
    return features.audit_anchors(cov, targets, inp.horizons, ["site_id"])


def _dataset_table(spark: SparkSession, inp: Inputs) -> DataFrame:
    """The clean table, stored: labels, statistics and lags all read it. Left in the plan,
    it would be made for each of them, and as its rows are already dealt by site, a site's
    rows of all horizons would stay in the task that cleans them. The rows of all horizons are
    many times those read, so their shuffles start wide."""
    sp_session.widen_shuffles(spark)
    return sp_session.cut_lineage(clean_plan.prune(clean_plan.detail_table(spark, inp.history, inp.range_rules)),
                                  spark, "datasets-clean")


def assembled_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label rows with their features, before the schema is fixed."""
    inp = Inputs(spark, source_dir)
    return assemble(_dataset_table(spark, inp), inp.horizons)


def conformed_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows in the fixed 101-column schema."""
    inp = Inputs(spark, source_dir)
    return training_rows(_dataset_table(spark, inp), inp.horizons)


def horizon_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows of all horizons from the cleaned history."""
    return conformed_features(spark, source_dir)


def written_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete training rows appended to a dataset table partitioned by
    horizon (twice, to show the second append adds nothing); returns the
    stored table."""
    inp = Inputs(spark, source_dir)
    table = _dataset_table(spark, inp)
    rows = complete_rows(training_rows(table, inp.horizons), table, inp.horizons)
    rows = sp_session.cut_lineage(rows, spark, "datasets-rows")
    path = sp_session.scratch_path(spark, "datasets")
    write_datasets(spark, path, rows, exists=False)
    write_datasets(spark, path, rows, exists=True)
    return spark.read.schema(rows.schema).parquet(path)


def serving_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest-anchor feature rows per site and horizon."""
    inp = Inputs(spark, source_dir)
    return snapshot(_dataset_table(spark, inp), inp.horizons)


def published_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The serving snapshot written to the serving table, read back."""
    inp = Inputs(spark, source_dir)
    path = sp_session.scratch_path(spark, "serving")
    publish(snapshot(_dataset_table(spark, inp), inp.horizons), path)
    return spark.read.parquet(path)
