"""Worked examples: small hand-built inputs with known answers for the
operators, including ties, limits, nulls and daylight-saving edges."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.functions import timeparse as tp
from sitepulse.operators import  counters, features, quality
from sitepulse.plans import clean as clean_plan

T0 = datetime(2025, 1, 6, 10, 0)


def at(minutes: int) -> datetime:
    return T0 + timedelta(minutes=minutes)


def series(spark, values, key=("s1", "LT_05-01", "presentvalue"), step=10):
    rows = [(key[0], key[1], key[2], at(i * step), None if v is None else float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "site_id string, device string, metric string, ts timestamp, value double")


def test_meter_intervals_and_spikes(spark):
    meter = series(spark, [100, 102, 105, 5]).select("site_id", "ts", F.col("value").alias("counter"))
    iv = counters.meter_intervals(meter).orderBy("ts").collect()
    assert [r.cons for r in iv] == [2, 3, -100, None]
    assert [r.cons_rate for r in iv] == [12, 18, -600, None]


def test_spike_threshold_example(spark):
    rows = [("s1", at(i * 10), float(d), 1 / 6, 0.0) for i, d in enumerate([2, 3, -100, 2, 50, 4])]
    iv = spark.createDataFrame(rows, "site_id string, ts timestamp, cons double, duration_h double, counter double")
    th = counters.spike_thresholds(iv)
    assert th.collect()[0].threshold == pytest.approx(49.77)
    kept = counters.filter_spikes(iv, th).orderBy("ts").collect()
    assert [r.cons for r in kept] == [2, 3, 2, 4]


def test_counter_segments_example(spark):
    rows = [("s1", at(i * 10), float(c)) for i, c in enumerate([100, 102, 5, 57])]
    kept = spark.createDataFrame(rows, "site_id string, ts timestamp, counter double")
    assert [r.seg_id for r in counters.segments(kept).orderBy("ts").collect()] == [0, 0, 1, 1]


def test_backward_deltas_example(spark):
    df = series(spark, [100, None, 103, 1])
    out = counters.deltas_backward(df, ["site_id", "device"]).orderBy("ts").collect()
    assert [r.consumption for r in out] == [0, None, 3, -102]
    assert [r.duration_s for r in out] == [0, None, 1200, 600]


def test_room_aggregates_quorum(spark):
    rows = [("s1", T0, f"Desk_05-0{i + 1}", "temperature", float(20 + i)) for i in range(5)]
    rows += [("s2", T0, f"Desk_05-0{i + 1}", "temperature", float(20 + i)) for i in range(4)]
    df = spark.createDataFrame(rows, "site_id string, ts timestamp, device string, metric string, value double")
    out = {r.site_id: r for r in quality.room_aggregates(df, ["site_id", "ts"]).collect()}
    assert out["s1"].temperature_mean == 22
    assert out["s1"].temperature_std == pytest.approx(1.414214, abs=1e-6)
    assert out["s2"].temperature_mean is None and out["s2"].temperature_std is None
    assert out["s1"].occupancy_sum is None


def test_finalize_discrete_examples(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (1.9,), (None,)], "v double")
    assert [r.o for r in df.select(quality.finalize_occupancy(F.col("v")).alias("o")).collect()] == [0, 2, 0, 0]
    df = spark.createDataFrame([(-1.0,), (0.5,), (1.5,), (2.5,), (None,)], "v double")
    assert [r.p for r in df.select(quality.finalize_people(F.col("v")).alias("p")).collect()] == [0, 0, 2, 2, None]


def test_mask_example(spark):
    rows = [("s1", "Air_05-01", "CO2", at(i), v) for i, v in enumerate([299.0, 300.0, 5000.0, 5001.0])]
    df = spark.createDataFrame(rows, "site_id string, device string, metric string, ts timestamp, value double")
    rules = spark.createDataFrame([("air_co2", 300.0, 5000.0)], "metric_group string, lo double, hi double")
    out = quality.with_groups(df, rules).select("ts", quality.mask_value(F.col("value")).alias("m"))
    assert [r.m for r in out.orderBy("ts").collect()] == [None, 300, 5000, None]


def test_event_buckets_rounding(spark):
    texts = ["2025-01-06T23:55:00Z", "2025-01-06T10:04:59.999Z", "2025-01-06T10:05:00Z",
             "2025-01-06T10:05:00+00:00", "2025-01-06T10:05:00", "not a time", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select(tp.parse_instant("t").alias("p")).select(
        "p", tp.bucket_floor("p").alias("f"), tp.bucket_nearest("p").alias("n")).collect()
    assert out[0].n == datetime(2025, 1, 7, 0, 0) and out[0].f == datetime(2025, 1, 6, 23, 50)
    assert out[1].n == datetime(2025, 1, 6, 10, 0)
    assert out[2].n == out[3].n == out[4].n == datetime(2025, 1, 6, 10, 10)
    assert out[5].p is None and out[6].p is None


def test_local_to_utc_gap_and_overlap(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 31, 2, 30),), (datetime(2024, 10, 27, 2, 30),),
                                (datetime(2024, 7, 1, 12, 0),)], "local_ts timestamp")
    out = {r.local_ts: r.utc_ts for r in clean_plan.local_to_utc(df, "local_ts").collect()}
    assert out[datetime(2024, 3, 31, 2, 30)] == datetime(2024, 3, 31, 1, 0)
    assert datetime(2024, 10, 27, 2, 30) not in out
    assert out[datetime(2024, 7, 1, 12, 0)] == datetime(2024, 7, 1, 10, 0)


@pytest.mark.parametrize("zone", ["Europe/Paris", "America/New_York", "Asia/Kolkata"])
def test_local_to_utc_equals_pandas(spark, zone):
    """Every quarter of an hour of a year, the last microsecond of a gap, and a null."""
    walls = pd.date_range("2023-12-31", "2025-01-02", freq="15min").append(pd.DatetimeIndex(["2024-03-31 02:59:59.999999"]))
    expected = walls.tz_localize(zone, nonexistent="shift_forward", ambiguous="NaT").tz_convert("UTC").tz_localize(None)
    rows = [(w.to_pydatetime(),) for w in walls] + [(None,)]
    found = {r.local_ts: r.utc_ts for r in
             clean_plan.local_to_utc(spark.createDataFrame(rows, "local_ts timestamp"), "local_ts", zone).collect()}
    assert found == {w.to_pydatetime(): u.to_pydatetime() for w, u in zip(walls, expected, strict=True) if not pd.isna(u)}


def test_local_to_utc_half_hour_gap(spark):
    """Lord Howe Island goes from 02:00 (+10:30) to 02:30 (+11:00), which is 15:30Z. pandas ends every gap on a full hour."""
    df = spark.createDataFrame([(datetime(2024, 10, 6, 2, m),) for m in (0, 15, 30)], "local_ts timestamp")
    out = {r.utc_ts for r in clean_plan.local_to_utc(df, "local_ts", "Australia/Lord_Howe").collect()}
    assert out == {datetime(2024, 10, 5, 15, 30)}


def test_common_anchors_example(spark):
    rows = [("s1", "a", "h1"), ("s1", "b", "h1"), ("s1", "c", "h1"), ("s1", "b", "h2"), ("s1", "c", "h2"),
            ("s1", "c", "h3"), ("s1", "d", "h3")]
    targets = spark.createDataFrame(rows, "site_id string, t0 string, horizon string")
    hz = spark.createDataFrame([("h1",), ("h2",), ("h3",)], "horizon string")
    cov = features.anchor_coverage(targets, ["site_id"])
    assert [r.t0 for r in features.common_anchors(cov, hz, ["site_id"]).collect()] == ["c"]


@pytest.mark.parametrize("last_minutes,expect_rows,expect_flagged", [(60, 13, 6), (70, 7, 0)])
def test_pad_or_cap_example(spark, last_minutes, expect_rows, expect_flagged):
    # Air reports every 10 minutes until 10:00; the table runs to 10:00 + last_minutes.
    end = T0 + timedelta(minutes=last_minutes)
    ts = [T0 - timedelta(minutes=60) + timedelta(minutes=10 * i)
          for i in range(int((end - (T0 - timedelta(minutes=60))).total_seconds() // 600) + 1)]
    rows = [("s1", t, 20.0 if t <= T0 else None, 1.0) for t in ts]
    wide = spark.createDataFrame(rows, "site_id string, ts timestamp, `Air_05-01_T` double, other double")
    bounds = spark.createDataFrame([("s1", T0, end)], "site_id string, last_air_ts timestamp, last_ts timestamp")
    out = quality.pad_or_cap(wide, bounds, ["Air_05-01_T"]).collect()
    assert len(out) == expect_rows
    assert sum(r.air_is_synthetic for r in out) == expect_flagged
    if expect_flagged:
        assert all(r["Air_05-01_T"] == 20.0 for r in out)


def test_meter_resets_example(spark):
    rows = [("s1", at(i * 10), float(c)) for i, c in enumerate([100, 102, 5, 57, 20])]
    kept = spark.createDataFrame(rows, "site_id string, ts timestamp, counter double")
    out = counters.resets(kept).orderBy("reset_ts").collect()
    assert [(r.reset_ts, r.counter_before, r.counter_after, r.seg_id) for r in out] == [
        (at(20), 102.0, 5.0, 1), (at(40), 57.0, 20.0, 2)]
