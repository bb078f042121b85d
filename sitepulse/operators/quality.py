"""Range checks and discrete-value rules, desk aggregates, and handling of
Air data that stops before the table ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse import config
from sitepulse.operators.config_tables import bounded_rows, lookup


def channel_of(device="device", metric="metric") -> F.Column:
    return F.concat(F.col(device), F.lit("_"), F.col(metric))


def metric_group(channel) -> F.Column:
    """Validity group of a channel name: first matching pattern, else null."""
    channel = F.col(channel) if isinstance(channel, str) else channel
    out = None
    for group, pattern in config.METRIC_GROUP_PATTERNS:
        cond = channel.rlike(pattern)
        out = F.when(cond, F.lit(group)) if out is None else out.when(cond, F.lit(group))
    return out


def recode_occupancy(value="value", is_occupancy=None) -> F.Column:
    """An occupied desk counts 2: value 1 becomes 2, anything else unchanged."""
    v = F.col(value) if isinstance(value, str) else value
    rule = F.when(v == 1, F.lit(2.0)).otherwise(v)
    return rule if is_occupancy is None else F.when(is_occupancy, rule).otherwise(v)


def is_desk_occupancy(device="device", metric="metric") -> F.Column:
    return F.col(device).startswith("Desk") & (F.col(metric) == "occupancy")


def with_groups(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach each reading's group and limits (lo, hi). The rules table has
    one row per group (a handful); its limits become literal lookups."""
    rows = bounded_rows(rules.select("metric_group", "lo", "hi"), "range rules")
    group = metric_group(channel_of())
    return (readings.withColumn("metric_group", group)
            .withColumn("lo", lookup({r.metric_group: r.lo for r in rows}, F.col("metric_group"), "double"))
            .withColumn("hi", lookup({r.metric_group: r.hi for r in rows}, F.col("metric_group"), "double")))


def in_range(value: F.Column) -> F.Column:
    """True when value lies in [lo, hi] (hi null: no upper bound)."""
    return (value >= F.col("lo")) & (F.col("hi").isNull() | (value <= F.col("hi")))


def mask_value(value: F.Column) -> F.Column:
    """Null out a value outside its group's range; no group: unchanged."""
    return F.when(F.col("metric_group").isNull() | F.col("lo").isNull(), value) \
        .when(in_range(value), value)


def finalize_occupancy(value: F.Column) -> F.Column:
    """After imputation a desk is 0 or 2; anything else, null included, is 0."""
    return F.when(value.isin(0.0, 2.0), value).otherwise(F.lit(0.0))


def finalize_people(value: F.Column) -> F.Column:
    """People counts are non-negative whole numbers (half to even); null stays."""
    return F.bround(F.when(value < 0, F.lit(0.0)).otherwise(value), 0)


def room_aggregates(desk_readings: DataFrame, keys: list[str],
                    quorum: int = config.ROOM_QUORUM) -> DataFrame:
    """Per ``keys`` (site and time): occupancy sum (null when all null), mean
    and population standard deviation of desk temperature and humidity, each
    null with fewer than ``quorum`` readings. Input: long desk readings with
    recoded occupancy. One partial aggregation."""
    def val(metric):
        return F.when(F.col("metric") == metric, F.col("value"))

    def quorate(agg, metric):
        return F.when(F.count(val(metric)) >= quorum, agg)

    return desk_readings.groupBy(*keys).agg(
        F.sum(val("occupancy")).alias("occupancy_sum"),
        quorate(F.avg(val("temperature")), "temperature").alias("temperature_mean"),
        quorate(F.stddev_pop(val("temperature")), "temperature").alias("temperature_std"),
        quorate(F.avg(val("humidity")), "humidity").alias("humidity_mean"),
        quorate(F.stddev_pop(val("humidity")), "humidity").alias("humidity_std"),
    )


def last_real_observation(history: DataFrame) -> DataFrame:
    """Per site: latest ts with a non-null Air value, and latest ts overall."""
    air_ok = F.col("device").startswith("Air") & F.col("value").isNotNull()
    return history.groupBy("site_id").agg(
        F.max(F.when(air_ok, F.col("ts"))).alias("last_air_ts"),
        F.max("ts").alias("last_ts"))


def pad_or_cap(wide: DataFrame, bounds: DataFrame, air_cols: list[str],
               max_gap_minutes: int = config.PAD_MAX_MINUTES,
               max_rows: int = config.PAD_MAX_ROWS) -> DataFrame:
    """When Air stops at most ``max_gap_minutes`` before the table ends, carry
    Air columns forward by up to ``max_rows`` rows (interior gaps too) and flag
    rows after the last real value; otherwise drop the rows after it. Sites
    without Air data pass through unflagged.

    ``bounds`` (site_id, last_air_ts, last_ts) has one row per site."""
    gap_min = (F.unix_micros("last_ts") - F.unix_micros("last_air_ts")) / F.lit(60e6)
    staged = wide.join(bounds.select("site_id", "last_air_ts", "last_ts"), "site_id", "left")
    no_air = F.col("last_air_ts").isNull()
    pad = ~no_air & (gap_min <= max_gap_minutes)
    after = F.col("ts") > F.col("last_air_ts")
    kept = staged.filter(no_air | pad | ~after)
    w = (Window.partitionBy("site_id").orderBy("ts").rowsBetween(-max_rows, 0))
    filled = [F.when(pad, F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(w)))
              .otherwise(F.col(c)).alias(c) for c in air_cols]
    others = [c for c in wide.columns if c not in air_cols]
    return kept.select(*others, *filled,
                       F.when(pad & after, 1).otherwise(0).alias("air_is_synthetic"),
                       "last_air_ts")


def padding_runs(padded: DataFrame, reason: str = config.PADDING_REASON) -> DataFrame:
    """One record per site with padded rows: last real time, padded end, row
    count and the reason."""
    return (padded.filter(F.col("air_is_synthetic") == 1)
            .groupBy("site_id")
            .agg(F.first("last_air_ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.count("*").alias("n_rows"))
            .withColumn("reason", F.lit(reason)))
