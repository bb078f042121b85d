"""Landing JSON-lines folders and per-device CSV histories."""

from __future__ import annotations

import json

import pandas as pd
from sitepulse.sources import landing


def test_csv_history_import(spark, tmp_path):
    # Two devices with different headers, as separate exports would have them.
    (tmp_path / "Desk_05-01.csv").write_text(
        "timestamp,Desk_05-01_temperature,Desk_05-01_occupancy\n"
        "2025-01-06 10:00:00,21.5,2\n2025-01-06 10:10:00,,0\n")
    (tmp_path / "Light_05-01.csv").write_text(
        "timestamp,light_status\n2025-01-06 10:00:00,on\n")
    out = landing.import_csv_history(spark, str(tmp_path), "s1").toPandas()
    got = sorted(map(tuple, out[["device", "metric", "value", "value_text"]].astype(object)
                     .where(out[["device", "metric", "value", "value_text"]].notna(), None).values.tolist()))
    assert got == sorted([("Desk_05-01", "temperature", 21.5, None), ("Desk_05-01", "occupancy", 2.0, None),
                          ("Desk_05-01", "occupancy", 0.0, None), ("Light_05-01", "light_status", None, "on")])
    assert set(out["site_id"]) == {"s1"}


def test_landing_stream_matches_table_stream(spark, data_root, tmp_path):
    from sitepulse.streaming import jobs, sources
    up = pd.read_parquet(data_root / "sf0.001" / "uplinks.parquet")
    folder = tmp_path / "landing" / "2025-10-26" / "16"
    folder.mkdir(parents=True)
    with open(folder / "part-0.json", "w") as f:
        for r in up.to_dict("records"):
            f.write(json.dumps({k: (None if pd.isna(v) else v) for k, v in r.items()}) + "\n")
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    query = jobs.start_normalize(sources.landing_stream(spark, str(tmp_path / "landing")), out, cp)
    query.trigger(availableNow=True).start().awaitTermination()
    got = sources.BatchTable(spark, f"{out}/events").read(jobs.NORMALIZED_SCHEMA).drop("batch")
    expected = jobs.normalized_events(spark, str(data_root / "sf0.001"))
    key = ["source_id", "event_id", "family", "round_ts"]
    assert sorted(map(tuple, got.select(*key).collect())) == sorted(map(tuple, expected.select(*key).collect()))


def test_well_compressed_tables_are_not_broadcast(spark, tmp_path):
    """Half a million rows in a small file are too many for the driver to gather."""
    path = str(tmp_path / "readings")
    spark.range(500_000).selectExpr("id", "'Room_05-01' AS device", "21.5D AS value").write.parquet(path)
    rows = spark.read.parquet(path)
    joined = rows.join(rows.withColumnRenamed("value", "other"), ["id", "device"])
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 500_000
