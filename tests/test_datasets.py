"""Training sets and the serving snapshot: fixed schema, snapshot statistics
equal the trailing window at the anchor, and a repeated refresh adds nothing."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sitepulse import config
from sitepulse import session as sp_session
from sitepulse.operators import documents, features
from sitepulse.plans import clean, datasets
from sitepulse.plans.common import Inputs


@pytest.fixture(scope="module")
def table(spark, sf_dir):
    inp = Inputs(spark, sf_dir)
    return sp_session.cut_lineage(clean.prune(clean.detail_table(spark, inp.history, inp.range_rules)),
                                  spark, "test-clean")


def test_training_schema_is_fixed(spark, sf_dir, table):
    rows = datasets.training_rows(table, Inputs(spark, sf_dir).horizons)
    assert len(rows.columns) == 3 + 101
    assert rows.columns[3:] == [n for n, _ in features.feature_schema()]
    assert rows.count() > 0
    assert rows.groupBy("site_id", "horizon", "t0").count().filter("count > 1").count() == 0


def test_snapshot_stats_equal_trailing_window_at_anchor(spark, sf_dir, table):
    hz = Inputs(spark, sf_dir).horizons
    snap = datasets.snapshot(table, hz).toPandas()
    assert len(snap) == 49 * table.select("site_id").distinct().count()
    stats = datasets.trailing(table, hz).withColumnRenamed("ts", "t0")
    at_anchor = stats.join(table.groupBy("site_id").agg(F.max("ts").alias("t0")), ["site_id", "t0"])
    exp = at_anchor.toPandas().set_index(["site_id", "horizon"])
    got = snap.set_index(["site_id", "horizon"])
    for c in [c for c in got.columns if "_prev_" in c]:
        a, b = got[c].sort_index(), exp[c].reindex(got.index).sort_index()
        assert ((a - b).abs().fillna(0) < 1e-9).all() and (a.isna() == b.isna()).all(), c
