"""The document and ingest jobs against brute-force pandas versions over the
small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from compare import assert_same_rows, odd_or_smallest, present_folders
from sitepulse.plans import ingest

FOLDERS = present_folders("odd", "sf0.001")


def load(data_root, folder, table):
    return pd.read_parquet(data_root / folder / f"{table}.parquet")


def naive(df: pd.DataFrame, cols) -> pd.DataFrame:
    for c in cols:
        df[c] = pd.to_datetime(df[c], utc=True).dt.tz_localize(None)
    return df


def test_event_ids_are_stable_and_distinct(spark, data_root):
    src = str(data_root / odd_or_smallest())
    a = ingest.event_ids(spark, src).toPandas()
    b = ingest.event_ids(spark, src).toPandas()
    assert not a.duplicated(["id", "bucket"]).any()
    assert a["event_id"].is_unique
    assert_same_rows(a, b)


def test_impute_from_donors_properties(spark, data_root):
    from sitepulse.plans import clean
    folder = str(data_root / "sf0.01")
    out = clean.imputed_targets(spark, folder).toPandas()
    wide = clean.wide_channels(spark, folder).toPandas()
    rules = pd.read_parquet(data_root / "sf0.01" / "range_rules.parquet").set_index("metric_group")
    donors = pd.read_parquet(data_root / "sf0.01" / "donor_config.parquet")
    groups = {"Air_05-01_T": "air_t", "Air_05-01_H": "air_h", "Air_05-01_CO2": "air_co2",
              "Air_05-01_COV": "air_cov", "Room_05-01_people_count_all": "room_people",
              "Son_05-01_leq": "noise"}
    assert set(out["target"]) == set(donors["target"])
    assert not out.duplicated(["site_id", "ts", "target"]).any()
    for target in donors["target"]:
        col = target.replace("-", "_")
        merged = out[out["target"] == target].merge(wide[["site_id", "ts", col]], on=["site_id", "ts"])
        original = merged[col]
        # Values that were present never change, and only nulls are imputed.
        assert (merged.loc[original.notna(), "value"] == original[original.notna()]).all()
        assert (merged.loc[merged["imputed"] == 1, col].isna()).all()
        lo, hi = rules.loc[groups[target], "lo"], rules.loc[groups[target], "hi"]
        filled = merged.loc[merged["imputed"] == 1, "value"]
        assert (filled >= lo - 1e-9).all()
        if pd.notna(hi):
            assert (filled <= hi + 1e-9).all()


def _numeric_text_equal(a, b):
    try:
        return float(a) == pytest.approx(float(b))
    except (TypeError, ValueError):
        return a == b
