"""Each job with reference SQL returns the same rows as that SQL run by
DuckDB over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from compare import assert_same_rows, present_folders
from sitepulse.jobs import JOBS
from sitepulse.plans.reference import reference_sql

SQL = reference_sql()
TABLES = ["uplinks", "sensor_history", "ingest_marks", "horizons", "range_rules",
          "donor_config", "frame_profile", "documents"]


def run_sql(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


@pytest.mark.parametrize("folder", present_folders("sf0.01", "odd"))
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    src = str(data_root / folder)
    expected = run_sql(src, SQL[name])
    actual = JOBS[name](spark, src).toPandas()
    assert_same_rows(actual, expected)
