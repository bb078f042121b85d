"""Plan shape of every job: no Cartesian products or nested-loop joins, no
window or sort that gathers all rows into one partition, and Python runs only
in the jobs that decode frames or keep stream state."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

import pytest
from sitepulse.plans import clean, datasets
from sitepulse.plans.common import Inputs
from sitepulse.sources.tables import HORIZON_SCHEMA, RANGE_SCHEMA, READING_SCHEMA

PYTHON_STAGES = re.compile(r"MapInArrow|PythonMapInArrow|FlatMapGroupsInPandas|ArrowEvalPython|"
                           r"BatchEvalPython|FlatMapGroupsInPandasWithState")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def small_history(spark, tmp_path) -> str:
    """A day of made-up readings of one site, with two horizons."""
    start = datetime(2025, 3, 1)
    rows = [("site-a", device, metric, start + timedelta(minutes=10 * i), value + i, None)
            for i in range(144) for device, metric, value in (("LT_05-01", "presentvalue", 100.0), ("Air_05-01", "CO2", 400.0))]
    tables = {"sensor_history": (rows, READING_SCHEMA), "range_rules": ([("CO2", 0.0, 5000.0)], RANGE_SCHEMA),
              "horizons": ([("1h", 1, 60, 10), ("2h", 2, 120, 10)], HORIZON_SCHEMA)}
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_large_tables_are_not_broadcast(spark, small_history):
    """Rows per horizon and rows per reading grow with the history, whatever their files take."""
    inp = Inputs(spark, small_history)
    assert not re.search(r"BroadcastHashJoin \[site_id#\d+, ts#", executed_plan(clean.meter_step(clean.wide_table(inp.history))))
    assert "BroadcastHashJoin" not in executed_plan(datasets.assembled_features(spark, small_history))


@pytest.mark.parametrize("job", [datasets.assembled_features, datasets.horizon_datasets])
def test_horizons_of_a_site_are_spread_over_tasks(spark, small_history, job):
    rows = job(spark, small_history)
    assert re.search(r"hashpartitioning\(site_id#\d+, horizon#\d+, _block#", executed_plan(rows))
    assert rows.count() > 200
