"""Forecasting features: future consumption labels, lagged consumption,
de-duplication of labels, anchor coverage and the fixed training schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse import config
from sitepulse.functions import timeparse as tp
from sitepulse.operators import asof
from sitepulse.operators.config_tables import each_horizon, horizon_specs


def _per_horizon(df: DataFrame, horizons: DataFrame) -> DataFrame:
    """Every row once per horizon (a generator over the fixed horizon list)."""
    return each_horizon(df, horizons, ("horizon", "minutes", "tolerance_min"))


def match_forward(meter: DataFrame, horizons: DataFrame, keys: list[str]) -> DataFrame:
    """For each meter row t0 and horizon: t1_requested = t0 + minutes and
    t1_actual = the series row nearest to it within the tolerance (later row
    on a tie), with its value; t1_actual is null when none qualifies.

    ``meter``: keys + (ts, value). The series is repeated per horizon so each
    (series, horizon) pair is its own window partition."""
    probes = (_per_horizon(meter.select(*keys, F.col("ts").alias("t0"),
                                        F.col("value").alias("counter_t0")), horizons)
              .withColumn("t1_requested", tp.plus_minutes("t0", "minutes")))
    data = _per_horizon(meter.select(*keys, "ts", "value"), horizons).select(
        *keys, "horizon", "ts", "value")
    matched = asof.nearest(probes, data, [*keys, "horizon"], "t1_requested", "ts",
                           tolerance_min="tolerance_min", tie="later", payload=["value"],
                           prefix="m_")
    return (matched.withColumnRenamed("m_time", "t1_actual")
            .withColumnRenamed("m_value", "counter_t1"))


def forward_targets(matched: DataFrame, keys: list[str]) -> DataFrame:
    """Labels: cons = counter(t1) - counter(t0) (negatives stay), duration_h
    = hours from t0 to t1_actual, match_type exact or approx. Rows without a
    match, with a null counter at either end, or with no positive duration
    are dropped."""
    dur = tp.hours_between("t1_actual", "t0")
    return (matched.filter(F.col("t1_actual").isNotNull())
            .withColumn("duration_h", dur)
            .withColumn("cons", F.col("counter_t1") - F.col("counter_t0"))
            .withColumn("match_type", F.when(F.col("t1_actual") == F.col("t1_requested"),
                                             F.lit("exact")).otherwise(F.lit("approx")))
            .filter(F.col("counter_t0").isNotNull() & F.col("counter_t1").isNotNull()
                    & (F.col("duration_h") > 0))
            .select(*keys, "t0", "horizon", "t1_requested", "t1_actual", "match_type",
                    "duration_h", "cons", "counter_t0", "counter_t1"))


def lookback(meter: DataFrame, horizons: DataFrame, keys: list[str],
             tolerance: bool = True) -> DataFrame:
    """Lag features per meter row t0 and horizon: the row nearest t0 - minutes
    (within the tolerance unless ``tolerance`` is False; earlier row on a
    tie); cons_prev = counter(t0) - counter(match), cons_rate_prev divides by
    the hours between them. Both null without a match, with a null counter or
    without a positive gap. One row per (t0, horizon), matched or not."""
    probes = (_per_horizon(meter.select(*keys, F.col("ts").alias("t0"),
                                        F.col("value").alias("_c0")), horizons)
              .withColumn("_req", tp.plus_minutes("t0", -F.col("minutes"))))
    data = _per_horizon(meter.select(*keys, "ts", "value"), horizons).select(
        *keys, "horizon", "ts", "value")
    matched = asof.nearest(probes, data, [*keys, "horizon"], "_req", "ts",
                           tolerance_min="tolerance_min" if tolerance else None,
                           tie="earlier", payload=["value"], prefix="p_")
    gap_h = tp.hours_between("t0", "p_time")
    ok = F.col("p_time").isNotNull() & F.col("_c0").isNotNull() & F.col("p_value").isNotNull() \
        & (gap_h > 0)
    cons = F.when(ok, F.col("_c0") - F.col("p_value"))
    return matched.select(*keys, "t0", "horizon", F.col("p_time").alias("t_prev"),
                          cons.alias("cons_prev"),
                          F.when(ok, F.try_divide(F.col("_c0") - F.col("p_value"), gap_h))
                          .alias("cons_rate_prev"))


def dedupe_labels(targets: DataFrame, keys: list[str]) -> DataFrame:
    """One label per (series, horizon, t1_actual): the smallest gap to the
    requested time, then the earliest t0. A partial aggregation."""
    gap = F.abs(F.unix_micros("t1_actual") - F.unix_micros("t1_requested"))
    pick = F.min_by(F.struct(*[c for c in targets.columns]), F.struct(gap, F.col("t0")))
    return (targets.groupBy(*keys, "horizon", "t1_actual").agg(pick.alias("_row"))
            .select("_row.*"))


def anchor_coverage(targets: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct horizons that produced each anchor."""
    return targets.groupBy(*keys, "t0").agg(F.count_distinct("horizon").alias("cnt"))


def common_anchors(coverage: DataFrame, horizons: DataFrame, keys: list[str]) -> DataFrame:
    """Anchors produced by every configured horizon."""
    n = len(horizon_specs(horizons))
    return coverage.filter(F.col("cnt") == F.lit(n)).select(*keys, "t0")


def audit_anchors(coverage: DataFrame, targets: DataFrame, horizons: DataFrame,
                  keys: list[str], n_latest: int = 50) -> DataFrame:
    """For each site's ``n_latest`` most recent anchors, how many are missing
    from each horizon's labels (zeros included)."""
    w = Window.partitionBy(*keys).orderBy(F.col("t0").desc())
    latest = (coverage.filter(F.col("cnt") >= 1).withColumn("_rk", F.row_number().over(w))
              .filter(F.col("_rk") <= n_latest).select(*keys, "t0"))
    expected = each_horizon(latest, horizons, ("horizon",))
    missing = (expected.join(targets.select(*keys, "t0", "horizon"), [*keys, "t0", "horizon"],
                             "left_anti")
               .groupBy(*keys, "horizon").agg(F.count("*").alias("missing")))
    pairs = each_horizon(latest.select(*keys).distinct(), horizons, ("horizon",))
    return (pairs.join(missing, [*keys, "horizon"], "left")
            .select(*keys, "horizon", F.coalesce("missing", F.lit(0)).cast("long").alias("missing")))


def latest_n(df: DataFrame, keys: list[str], order: str, n: int) -> DataFrame:
    """The ``n`` most recent rows per key with rank 1 the latest (Spark
    applies a per-partition group limit before the shuffle)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Project onto a fixed (name, type) schema: missing columns become typed
    nulls, extra columns are dropped, order is fixed."""
    present = set(df.columns)
    return df.select(*[(F.col(f"`{n}`").cast(t) if n in present else F.lit(None).cast(t)).alias(n)
                       for n, t in columns])


def feature_schema() -> list[tuple[str, str]]:
    """The 101 columns of a training row, in order, with their types."""
    cal_types = {c: ("double" if c.endswith(("_sin", "_cos")) else "int")
                 for c in config.MODEL_CALENDAR_COLUMNS}
    label = [("t0", "timestamp"), ("timestamp", "timestamp"), ("t1_requested", "timestamp"),
             ("t1_actual", "timestamp"), ("match_type", "string"), ("duration_h", "double"),
             ("cons", "double"), ("LT_05-01_presentvalue_t0", "double"),
             ("LT_05-01_presentvalue_t1", "double")]
    snapshot = [(c, "double") for c in config.FEATURE_CHANNELS]
    calendar = [(c, cal_types[c]) for c in config.MODEL_CALENDAR_COLUMNS]
    stats = [(f"{c}_prev_{s}", "double") for c in config.FEATURE_CHANNELS
             for s in ("mean", "min", "max")]
    lags = [("cons_prev", "double"), ("cons_rate_prev", "double")]
    return label + snapshot + calendar + stats + lags


def snapshot_schema() -> list[tuple[str, str]]:
    """The 94 columns of a serving row: anchor, nominal duration, channels,
    calendar, trailing statistics and lags."""
    full = dict(feature_schema())
    names = (["t0", "duration_h"] + config.FEATURE_CHANNELS + config.MODEL_CALENDAR_COLUMNS
             + [f"{c}_prev_{s}" for c in config.FEATURE_CHANNELS for s in ("mean", "min", "max")]
             + ["cons_prev", "cons_rate_prev"])
    return [(n, full[n]) for n in names]
