"""Reading history to the detail and clean 10-minute tables.

Order (it is part of the meaning): align channels on the grid; keep rows with
a meter reading and derive forward meter intervals, drop spikes and number
reset segments; pad or cap stale Air data; recode occupancy and mask values
outside their range; interpolate short gaps; summarise desks; add the local
calendar; impute from donors; force discrete values; finally drop per-desk
columns and the segment id for the clean table.

The wide table has one row per site and 10-minute bucket, so per-site
windows hold at most 144 rows a day whatever the data volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse import config
from sitepulse import session as sp_session
from sitepulse.functions import calendar
from sitepulse.operators import counters, fill, impute, quality
from sitepulse.plans.common import Inputs
from sitepulse.sources import store

COUNTER = f"{config.METER_DEVICE}_{config.METER_METRIC}"
AIR_COLS = [f"{config.AIR_DEVICE}_{m}" for m in config.AIR_HISTORY_METRICS]
DESK_COLS = {m: [f"{d}_{m}" for d in config.DESKS] for m in ("temperature", "humidity", "occupancy")}
PEOPLE_COLS = ["Room_05-01_people_count_all", "Room_05-01_people_count_max"]


def q(name: str) -> F.Column:
    """Column reference for channel names, which contain '-'."""
    return F.col(f"`{name}`")


def wide_table(history: DataFrame, channels: list[str] = config.DECLARED_CHANNELS) -> DataFrame:
    """One row per (site_id, ts) where a declared channel has a row (even a
    null one), one column per channel. A single partial aggregation with
    conditional maxima (the history holds one row per key)."""
    ch = F.concat(F.col("device"), F.lit("_"), F.col("metric"))
    rows = history.select("site_id", "ts", ch.alias("channel"), "value").filter(
        F.col("channel").isin(channels))
    return rows.groupBy("site_id", "ts").agg(
        *[F.max(F.when(F.col("channel") == c, F.col("value"))).alias(c) for c in channels])


def meter_step(wide: DataFrame, quantile: float = config.SPIKE_QUANTILE) -> DataFrame:
    """Rows with a meter reading, with forward interval (cons, duration_h,
    cons_rate), spikes dropped and reset segments numbered. A bucket without
    a valid interval leaves the table, the newest row included.

    Both sides of the join grow with the history, and readings can take far less room in
    files than Spark expects: the hint keeps them from being broadcast."""
    meter = wide.filter(q(COUNTER).isNotNull()).withColumn("counter", q(COUNTER))
    intervals = counters.meter_intervals(meter.select("site_id", "ts", "counter"))
    thresholds = counters.spike_thresholds(intervals, quantile)
    kept = counters.segments(counters.filter_spikes(intervals, thresholds))
    return wide.join(kept.select("site_id", "ts", "cons", "duration_h", "cons_rate", "seg_id").hint("merge"),
                     ["site_id", "ts"], "inner")


def air_bounds(df: DataFrame) -> DataFrame:
    """Per site: latest ts with any Air value, latest ts overall."""
    any_air = F.size(F.array_compact(F.array(*[q(c) for c in AIR_COLS]))) > 0
    return df.groupBy("site_id").agg(F.max(F.when(any_air, F.col("ts"))).alias("last_air_ts"),
                                     F.max("ts").alias("last_ts"))


def range_limits(rules: DataFrame) -> dict:
    """The range rules, one row per group (a handful of rows)."""
    return impute.load_limits(rules)


def mask_wide(df: DataFrame, limits: dict) -> DataFrame:
    """Recode desk occupancy (1 -> 2) and null values outside their group's
    range, column by column; columns without a group pass through."""
    out = []
    for c in df.columns:
        col = q(c)
        if c in DESK_COLS["occupancy"]:
            col = quality.recode_occupancy(col)
        group = impute._group_of(c) if c not in ("site_id", "ts") else None
        if group in limits and limits[group][0] is not None:
            lo, hi = limits[group]
            ok = col >= F.lit(lo)
            if hi is not None:
                ok = ok & (col <= F.lit(hi))
            col = F.when(ok, col)
        out.append(col.alias(c))
    return df.select(*out)


def interpolated_columns(columns: list[str]) -> list[str]:
    import re
    return [c for c in columns if re.match(config.INTERPOLATED_PATTERN, c)
            and not c.startswith("Desk_all")]


def desk_aggregates(df: DataFrame, quorum: int = config.ROOM_QUORUM, recode: bool = False) -> DataFrame:
    """Desk_all_* columns from the per-desk columns of each row. With ``recode``, an
    occupied desk is still 1 in the table and counts 2 in the sum."""
    def values(metric):
        return F.array_compact(F.array(*[q(c) for c in DESK_COLS[metric]]))

    def mean_std(metric):
        vals = values(metric)
        n = F.size(vals)
        mean = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x) / n
        var = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)) / n
        return F.when(n >= quorum, mean), F.when(n >= quorum, F.sqrt(var))

    occ = F.transform(values("occupancy"), lambda x: quality.recode_occupancy(x)) if recode else values("occupancy")
    t_mean, t_std = mean_std("temperature")
    h_mean, h_std = mean_std("humidity")
    return df.select(
        "*",
        F.when(F.size(occ) > 0, F.aggregate(occ, F.lit(0.0), lambda a, x: a + x))
        .alias("Desk_all_occupancy_sum"),
        t_mean.alias("Desk_all_temperature_mean"), t_std.alias("Desk_all_temperature_std"),
        h_mean.alias("Desk_all_humidity_mean"), h_std.alias("Desk_all_humidity_std"))


def with_local_calendar(df: DataFrame, zone: str = config.LOCAL_ZONE) -> DataFrame:
    cal = calendar.local_calendar("ts", zone)
    return df.select("*", *[cal[c].alias(c) for c in config.LOCAL_CALENDAR_COLUMNS])


# Columns that the detail table adds to the declared channels, in order.
DETAIL_COLUMNS = (["duration_h", "cons", "cons_rate", "seg_id", "air_is_synthetic", "Desk_all_occupancy_sum"]
                  + [f"Desk_all_{m}_{s}" for m in ("temperature", "humidity") for s in ("mean", "std")]
                  + config.LOCAL_CALENDAR_COLUMNS)


def prepared_table(history: DataFrame, limits: impute.Limits) -> DataFrame:
    """Everything but imputation: rows with a valid meter interval, stale Air data padded
    or cut, values in range, short gaps filled, desk summaries and the local calendar."""
    metered = meter_step(wide_table(history))
    padded = quality.pad_or_cap(metered, air_bounds(metered), AIR_COLS).drop("last_air_ts")
    masked = mask_wide(padded, limits)
    filled = fill.interpolate_short_gaps(masked, ["site_id"], "ts", interpolated_columns(masked.columns),
                                         limit=config.INTERPOLATE_LIMIT)
    enriched = with_local_calendar(desk_aggregates(filled))
    return enriched.select("site_id", "ts", *[q(c) for c in [*config.DECLARED_CHANNELS, *DETAIL_COLUMNS]])


def finished(table: DataFrame) -> DataFrame:
    """An imputed table with whole desk and people counts, without the imputation flags."""
    table = table.drop(*[c for c in table.columns if c.endswith("__imputed")])
    return impute.finalize(table, DESK_COLS["occupancy"], PEOPLE_COLS)


def detail_table(spark: SparkSession, history: DataFrame, rules: DataFrame, donor_config: DataFrame | None = None,
                 saved_models: DataFrame | None = None) -> DataFrame:
    """The detail table (clean table plus per-desk columns and seg_id).

    Nulls are filled with ``saved_models`` where given, else with models fitted here.
    Without ``donor_config`` no imputation and no discrete finalisation run."""
    limits = range_limits(rules)
    table = prepared_table(history, limits)
    if donor_config is None:
        return table
    donors = impute.load_rules(donor_config)
    if saved_models is not None:
        models, _ = impute.usable(impute.load_models(saved_models), donors, table)
    else:
        table = sp_session.cut_lineage(table, spark, "detail-prepared")
        models = impute.fit(table, donors, limits)
    return finished(impute.score(table, models, limits))


def prune(detail: DataFrame) -> DataFrame:
    """Clean table: the detail table without per-desk channels and seg_id."""
    drop = [c for c in detail.columns if c.startswith("Desk_05")] + ["seg_id"]
    return detail.drop(*drop)


def underscore_columns(df: DataFrame) -> DataFrame:
    return df.select(*[q(c).alias(config.column_name(c)) for c in df.columns])


# Jobs over a folder of input tables --------------------------------------

def wide_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared channels of each site aligned on the 10-minute grid."""
    return underscore_columns(wide_table(Inputs(spark, source_dir).history))


def clean_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned, range-checked, interpolated, enriched and imputed
    10-minute table per site."""
    inp = Inputs(spark, source_dir)
    detail = detail_table(spark, inp.history, inp.range_rules, inp.donor_config)
    return prune(detail)


def _meter(inp: Inputs) -> DataFrame:
    return counters.meter_rows(inp.history)


def meter_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forward intervals of each site's meter."""
    return counters.meter_intervals(_meter(Inputs(spark, source_dir)))


def spike_filtered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Meter intervals without negative, empty or spiking ones."""
    intervals = counters.meter_intervals(_meter(Inputs(spark, source_dir)))
    return counters.filter_spikes(intervals, counters.spike_thresholds(intervals))


def meter_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept meter rows numbered by reset segment."""
    kept = spike_filtered(spark, source_dir)
    return counters.segments(kept).select("site_id", "ts", "counter", "seg_id")


def meter_resets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each meter reset (a replaced or restarted meter) per site, with the
    counters around it, for meter replacement audits."""
    return counters.resets(spike_filtered(spark, source_dir).select("site_id", "ts", "counter"))


def approx_spike_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-site spike threshold from a bounded-error quantile sketch."""
    intervals = counters.meter_intervals(_meter(Inputs(spark, source_dir)))
    return counters.spike_thresholds(intervals, exact=False)


def backward_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consumption and seconds since the previous reading of each meter."""
    h = Inputs(spark, source_dir).history
    meters = h.filter((F.col("metric") == config.METER_METRIC) & F.col("device").startswith("LT"))
    return counters.deltas_backward(meters, ["site_id", "device"]).select(
        "site_id", "device", "ts", "value", "consumption", "duration_s")


def metric_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity group of each channel in the history."""
    h = Inputs(spark, source_dir).history
    return (h.select(quality.channel_of().alias("channel")).distinct()
            .withColumn("metric_group", quality.metric_group("channel")))


def masked_readings(inp: Inputs) -> DataFrame:
    h = inp.history
    recoded = h.withColumn("value", quality.recode_occupancy(
        "value", quality.is_desk_occupancy()))
    grouped = quality.with_groups(recoded, inp.range_rules)
    masked = quality.mask_value(F.col("value"))
    return grouped.select("site_id", "device", "metric", "ts", "value",
                          masked.alias("value_masked"),
                          (F.col("value").isNotNull() & masked.isNull()).cast("int").alias("masked"))


def masked_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each reading with out-of-range values nulled (occupancy recoded first)."""
    return masked_readings(Inputs(spark, source_dir)).drop("value")


def recoded_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Desk occupancy with an occupied desk counted as 2."""
    h = Inputs(spark, source_dir).history
    return (h.filter(quality.is_desk_occupancy())
            .select("site_id", "device", "ts", quality.recode_occupancy("value").alias("occupancy")))


def finalized_discrete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupancy forced to 0 or 2 and people counts to whole non-negative numbers."""
    h = Inputs(spark, source_dir).history
    occ = quality.is_desk_occupancy()
    people = F.col("device").startswith("Room") & F.col("metric").isin(
        "people_count_all", "people_count_max")
    value = (F.when(occ, quality.finalize_occupancy(quality.recode_occupancy("value")))
             .otherwise(quality.finalize_people(F.col("value"))))
    return h.filter(occ | people).select("site_id", "device", "metric", "ts", value.alias("value"))


def filled_history(spark: SparkSession, source_dir: str, limit: int = 6,
                   backward: bool = True) -> DataFrame:
    """Each series filled forward by at most ``limit`` rows, then backward."""
    h = Inputs(spark, source_dir).history
    return fill.fill_forward_backward(h, ["site_id", "device", "metric"], "ts", "value",
                                      out="filled", limit=limit, backward=backward).select(
        "site_id", "device", "metric", "ts", "filled")


def interpolated_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Short gaps of temperature, humidity and Air series interpolated in time."""
    h = Inputs(spark, source_dir).history
    rows = h.filter(quality.channel_of().rlike(config.INTERPOLATED_PATTERN))
    return fill.interpolate_short_gaps(rows, ["site_id", "device", "metric"], "ts", "value",
                                       limit=config.INTERPOLATE_LIMIT).select(
        "site_id", "device", "metric", "ts", "value")


def room_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Desk summary per site and bucket with a five-desk quorum."""
    h = Inputs(spark, source_dir).history
    desks = (h.filter(F.col("device").startswith("Desk"))
             .withColumn("value", quality.recode_occupancy("value", F.col("metric") == "occupancy")))
    return quality.room_aggregates(desks, ["site_id", "ts"])


def last_real_air(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest real Air observation and latest row per site."""
    return quality.last_real_observation(Inputs(spark, source_dir).history)


def _padded(inp: Inputs) -> DataFrame:
    wide = wide_table(inp.history)
    bounds = quality.last_real_observation(inp.history)
    return quality.pad_or_cap(wide.select("site_id", "ts", *AIR_COLS), bounds, AIR_COLS)


def padded_air(spark: SparkSession, source_dir: str) -> DataFrame:
    """Air columns padded forward or capped where Air data stops early."""
    padded = _padded(Inputs(spark, source_dir)).drop("last_air_ts")
    return underscore_columns(padded.select("site_id", "ts", *AIR_COLS, "air_is_synthetic"))


def padding_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """One audit record per site whose Air values were padded. Records go to the audit
    table of the folder's deployment, where a run that is recorded stays as it is."""
    runs = quality.padding_runs(_padded(Inputs(spark, source_dir)))
    runs = sp_session.cut_lineage(runs, spark, "padding-runs")
    path = f"{sp_session.deployment_path(spark, source_dir)}/padding_audit"
    key = ["site_id", "start_ts", "end_ts"]
    store.append_new_keys(spark, path, runs, key, exists=store.path_exists(spark, path))
    return spark.read.schema(runs.schema).parquet(path).join(runs.select(*key), key, "left_semi").select(runs.columns)


def local_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paris-time calendar features of every (site, bucket)."""
    keys = Inputs(spark, source_dir).history.select("site_id", "ts").distinct()
    cal = calendar.local_calendar("ts")
    return keys.select("site_id", "ts", *[cal[c].alias(c) for c in config.LOCAL_CALENDAR_COLUMNS])


def model_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """UTC calendar features of every (site, bucket) as forecasting anchors."""
    keys = Inputs(spark, source_dir).history.select("site_id", "ts").distinct()
    cal = calendar.model_calendar("ts")
    return keys.select("site_id", "ts", *[cal[c].alias(c) for c in config.MODEL_CALENDAR_COLUMNS])


def local_to_utc(local: DataFrame, col: str, zone: str = config.LOCAL_ZONE) -> DataFrame:
    """Read ``col`` as a wall time in ``zone`` and add ``utc_ts``: a wall time
    in a spring-forward gap moves to the end of the gap; an ambiguous wall time
    (autumn overlap) and a null have no row.

    The zone's offsets a day earlier and a day later give the two instants that a
    wall time can stand for. Both show it in an overlap and neither in a gap, whose
    end is the first minute between them with the later offset."""
    wall = F.unix_micros(col)

    def offset(instant: F.Column) -> F.Column:
        return F.unix_micros(F.from_utc_timestamp(F.timestamp_micros(instant), zone)) - instant

    day, minute = 86_400_000_000, 60_000_000
    later = offset(wall + day)
    first, second = wall - offset(wall - day), wall - later
    shown, shown_too = first + offset(first) == wall, second + offset(second) == wall
    minutes = F.sequence(F.ceil(second / minute) * minute, first, F.lit(minute).cast("long"))
    gap_end = F.array_min(F.filter(minutes, lambda instant: offset(instant) == later))
    utc = (F.when(shown & shown_too & (first != second), None).when(shown, first).when(shown_too, second)
           .otherwise(gap_end))
    return local.withColumn("utc_ts", F.timestamp_micros(utc)).filter(F.col("utc_ts").isNotNull())


def normalized_timezone(spark: SparkSession, source_dir: str,
                        zone: str = config.LOCAL_ZONE) -> DataFrame:
    """Every distinct history time read as a Paris wall time, in UTC."""
    local = Inputs(spark, source_dir).history.select(F.col("ts").alias("local_ts")).distinct()
    return local_to_utc(local, "local_ts", zone)


def _stacked(table: DataFrame, targets: dict[str, str]) -> DataFrame:
    """One row per site, bucket and target: ``targets`` maps a label to its column."""
    flags = {c: q(f"{c}__imputed") if f"{c}__imputed" in table.columns else F.lit(0) for c in targets.values()}
    each = [F.struct(F.lit(t).alias("target"), q(c).alias("value"), flags[c].cast("int").alias("imputed"))
            for t, c in targets.items()]
    if not each:
        each = [F.struct(F.lit("").alias("target"), F.lit(0.0).alias("value"), F.lit(0).alias("imputed"))]
        table = table.limit(0)
    return table.select("site_id", "ts", F.inline(F.array(*each)))


def fitted_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """The imputation model of every donor rule, saved for later runs and read back."""
    inp = Inputs(spark, source_dir)
    return _fitted(inp, sp_session.cut_lineage(desk_aggregates(wide_table(inp.history), recode=True), spark, "impute-table"))


def _fitted(inp: Inputs, table: DataFrame) -> DataFrame:
    path = sp_session.scratch_path(inp.spark, "imputation-models")
    impute.save_models(inp.spark, impute.fit(table, impute.load_rules(inp.donor_config), range_limits(inp.range_rules)), path)
    return inp.spark.read.schema(impute.MODEL_SCHEMA).parquet(path)


def imputed_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Donor imputation over the wide table with desk summaries: one row per
    site, bucket and target with the value and whether it was imputed."""
    inp = Inputs(spark, source_dir)
    table = sp_session.cut_lineage(desk_aggregates(wide_table(inp.history), recode=True), spark, "impute-table")
    models = impute.load_models(_fitted(inp, table))
    columns = {config.column_name(c): c for c in table.columns}
    targets = {m.target: columns[config.column_name(m.target)] for m in models if config.column_name(m.target) in columns}
    return _stacked(impute.score(table, models, range_limits(inp.range_rules)), targets)


def imputed_with_saved_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same with the models that an earlier run saved. Those that don't fit the present
    channels and donors are skipped and listed in a table beside the result."""
    inp = Inputs(spark, source_dir)
    table = desk_aggregates(wide_table(inp.history), recode=True)
    models, skipped = impute.usable(impute.load_models(inp.saved_models), impute.load_rules(inp.donor_config), table)
    spark.createDataFrame([(m.ordinal, m.target, why) for m, why in skipped], "ordinal long, target string, reason string").coalesce(
        1).write.parquet(sp_session.scratch_path(spark, "skipped-models"))
    columns = {config.column_name(c): c for c in table.columns}
    targets: dict[str, str] = {}
    for model in models:
        column = columns[config.column_name(model.target)]
        if column not in targets.values():
            targets[model.target] = column
    return _stacked(impute.score(table, models, range_limits(inp.range_rules)), targets)
