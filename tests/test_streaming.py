"""Streams: results over several micro-batches with a restart in between
equal the result of one pass, and per-meter consumption equals a
brute-force computation."""

from __future__ import annotations

import tempfile
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from compare import assert_same_rows, odd_or_smallest
from sitepulse.plans.common import Inputs
from sitepulse.sources import tables
from sitepulse.streaming import ingest, jobs, sources


def split_feed(spark, data_root, folder, parts: int) -> list[str]:
    """Copy the uplink table into ``parts`` files by store write time (the
    order the store delivers them), each in its own landing folder."""
    up = spark.read.parquet(str(data_root / folder / "uplinks.parquet"))
    base = tempfile.mkdtemp(prefix="feed-")
    cuts = up.approxQuantile("_ts", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *cuts, None]
    dirs = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("_ts") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("_ts") <= edges[i + 1])
        path = f"{base}/part-{i}"
        up.filter(cond).coalesce(1).write.parquet(f"{path}/uplinks.parquet")
        dirs.append(path)
    return dirs


def landing(spark, dirs: list[str], folder: str | None = None) -> str:
    """A folder whose uplink table holds the files of ``dirs``; given an
    existing ``folder``, the files not there yet land in it."""
    root = Path(folder) if folder else Path(tempfile.mkdtemp(prefix="landing-"))
    target = root / "uplinks.parquet"
    target.mkdir(exist_ok=True)
    for i, d in enumerate(dirs):
        for f in Path(d, "uplinks.parquet").glob("*.parquet"):
            link = target / f"{i:03d}-{f.name}"
            if not link.exists():
                link.symlink_to(f)
    return str(root)


def run_twice(spark, data_root, folder, start, read):
    """Run a stream over the first half of the feed, stop, then resume it
    over the whole feed with the same checkpoint."""
    dirs = split_feed(spark, data_root, folder, 4)
    root = tempfile.mkdtemp(prefix="stream-")
    first = landing(spark, dirs[:2])
    q = start(sources.uplink_stream(spark, first, max_files_per_trigger=1), f"{root}/out",
              f"{root}/cp").trigger(availableNow=True).start()
    q.awaitTermination()
    full = landing(spark, dirs, first)
    q = start(sources.uplink_stream(spark, full, max_files_per_trigger=1), f"{root}/out",
              f"{root}/cp").trigger(availableNow=True).start()
    q.awaitTermination()
    return read(f"{root}/out")


@pytest.mark.parametrize("folder", [odd_or_smallest()])
def test_normalize_resumes_without_loss_or_repeats(spark, data_root, folder):
    once = jobs.normalized_events(spark, str(data_root / folder)).toPandas()
    resumed = run_twice(spark, data_root, folder, jobs.start_normalize,
                        lambda out: sources.BatchTable(spark, f"{out}/events")
                        .read(jobs.NORMALIZED_SCHEMA).drop("batch").toPandas())
    assert resumed["source_id"].is_unique
    assert set(resumed["source_id"]) == set(once["source_id"])
    key = ["source_id", "event_id", "round_ts", "family"]
    assert_same_rows(resumed[key], once[key])


def in_any_order(spark, data_root, tmp_path, start, parts: int = 4):
    """Run a stream over the feed dealt at random into files, one file a batch, with a
    restart in between; every document comes a second time in some later file."""
    folder = data_root / odd_or_smallest()
    feed = spark.read.parquet(str(folder / "uplinks.parquet"))
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    again = feed.filter(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(20)) == 0)
    landed = feed.withColumn("part", part).union(again.withColumn("part", (part + 1) % parts)).persist()
    for i in range(parts):
        landed.filter(F.col("part") == i).drop("part").coalesce(1).write.mode("append").parquet(f"{tmp_path}/uplinks.parquet")
        if i in (1, parts - 1):
            stream = sources.uplink_stream(spark, str(tmp_path), max_files_per_trigger=1)
            sources.drain(start(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
    landed.unpersist()
    return f"{tmp_path}/out", str(folder)


def test_streamed_history_equals_a_single_run(spark, data_root, tmp_path):
    from sitepulse.plans.ingest import ingest_readings
    inp = Inputs(spark, str(data_root / odd_or_smallest()))
    out, folder = in_any_order(spark, data_root, tmp_path, lambda s, o, cp: ingest.start_ingest(
        s, inp.frame_profile, inp.history, inp.marks, o, cp), parts=3)
    expected = ingest_readings(spark, folder).toPandas()
    kept = ingest.StreamedHistory(spark, out, inp.frame_profile)
    assert_same_rows(kept.read().toPandas(), expected)
    newest = expected.groupby(["site_id", "device"])["ts"].max()
    before = {(r.site_id, r.device): r.last_ts for r in inp.marks.toPandas().itertuples()}
    marks = {(r.site_id, r.device): r.last_ts for r in kept.marks().toPandas().itertuples()}
    assert marks != before and all(marks[k] in (newest.get(k), before.get(k)) for k in marks)


def test_a_repeated_or_interrupted_batch_changes_nothing(spark, tmp_path):
    def rows(*readings):
        columns = "row_id string, source_id string, site_id string, device string, received timestamp, presentvalue double"
        return spark.createDataFrame([(i, i, "s", "LT", pd.Timestamp(t).to_pydatetime(), v) for i, t, v in readings], columns)

    table = jobs.meter_table(spark, str(tmp_path))
    table.add(rows(("a", "2025-01-01 10:00", 5.0), ("c", "2025-01-04 10:00", 9.0)), "batch 0")
    late = rows(("b", "2025-01-02 10:00", 6.0))
    write = table.tables.replace
    # The change stops after its data is written and before its index is.
    table.tables.replace = lambda change, days, tables: tables["rows"].write.partitionBy("day").parquet(
        f"{tmp_path}/rows/version=99")
    table.add(late, "batch 1")
    table.tables.replace = write

    def consumption():
        return {r["source_id"]: r["consumption"] for r in jobs.read_meter_consumption(spark, str(tmp_path)).collect()}

    assert consumption() == {"a": 0.0, "c": 4.0}
    for _ in range(2):
        jobs.meter_table(spark, str(tmp_path)).add(late, "batch 1")
        assert consumption() == {"a": 0.0, "b": 1.0, "c": 3.0}


def test_bucket_merge_drops_what_came_behind_the_watermark(spark, data_root):
    from sitepulse.plans import ingest
    folder = str(data_root / "sf0.001")
    docs = ingest.raw_events(spark, folder).select("id", "event_time").toPandas()
    up = pd.read_parquet(data_root / "sf0.001" / "uplinks.parquet")[["id", "_ts"]].drop_duplicates("id")
    docs = docs.merge(up, on="id").dropna(subset=["event_time"])
    seen = docs.groupby("_ts")["event_time"].max().sort_index().cummax()
    late = docs[docs["event_time"] < docs["_ts"].map(seen) - pd.Timedelta(hours=2)]
    assert len(late)
    found = jobs.late_arrivals(spark.read.parquet(f"{folder}/uplinks.parquet")).toPandas()
    assert set(found["id"]) == set(late["id"])


def test_feed_in_any_order_loses_no_document(spark, data_root, tmp_path):
    feed = spark.read.parquet(str(data_root / "sf0.001" / "uplinks.parquet"))
    feed.repartition(4, "id", "_ts").sortWithinPartitions(F.desc("_ts")).write.parquet(f"{tmp_path}/uplinks.parquet")
    stream = sources.uplink_stream(spark, str(tmp_path), max_files_per_trigger=1)
    sources.drain(jobs.start_normalize(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
    split = sources.BatchTable(spark, f"{tmp_path}/out/events").read(jobs.NORMALIZED_SCHEMA).toPandas()
    whole = jobs.normalized_events(spark, str(data_root / "sf0.001")).toPandas()
    assert split["batch"].nunique() > 1
    assert sorted(split["source_id"]) == sorted(whole["source_id"])


def small_feed(spark, tmp_path):
    """Made-up readings in two files, the later reading in the first one."""
    for name, minute, value in (("a", 8, 2), ("b", 3, 1)):
        time = f"2025-10-26T10:0{minute}:00Z"
        row = {"id": name, "site_id": "s", "device": "Desk_1", "EventEnqueuedUtcTime": time, "ReceivedTimeStamp": time,
               "HandledTimeStamp": time, "raw": "00", "values": f'{{"temperature": {value}}}', "_ts": 1761472800 + minute}
        spark.createDataFrame([row], tables.UPLINK_SCHEMA).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "feed" / "uplinks.parquet"))
    return sources.uplink_stream(spark, str(tmp_path / "feed"), max_files_per_trigger=1)


def test_normalizing_stores_only_what_it_needs(spark, tmp_path, monkeypatch):
    columns = []
    monkeypatch.setattr(sources.SeenDocuments, "each_once", lambda _, batch, *__: columns.append(set(batch.columns)))
    sources.drain(jobs.start_normalize(small_feed(spark, tmp_path), str(tmp_path / "out"), str(tmp_path / "checkpoint")))
    assert len(columns) == 2
    assert not {"raw", "metadata", "_attachments"} & set.union(*columns)


def test_bucket_merge_keeps_no_state_of_earlier_windows(spark, tmp_path):
    sources.drain(jobs.start_bucket_merge(small_feed(spark, tmp_path), str(tmp_path / "out"), str(tmp_path / "checkpoint"), None))
    merged = jobs.merged_windows(spark.read.parquet(str(tmp_path / "out"))).where("metric = 'temperature'").collect()
    assert [r["value"] for r in merged] == [2.0]
    assert len(list((tmp_path / "out").glob("batch=*"))) == 2
    assert not (tmp_path / "checkpoint" / "state").exists()
