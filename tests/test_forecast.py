"""Consumption forecasts against a plain computation over a made-up meter."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest

from sitepulse.plans import forecast

START = datetime(2025, 3, 3)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Ninety days of hourly readings, more by day than by night, with one new meter."""
    root = tmp_path_factory.mktemp("forecast")
    rng, total, rows = np.random.default_rng(2), 500.0, []
    for i in range(90 * 24):
        ts = START + timedelta(hours=i)
        total = 3.0 if i == 400 else total + (9.0 if 8 <= (ts.hour - 1) % 24 < 18 else 2.0) + rng.random()
        rows.append(("s", "LT_05-01", "presentvalue", ts, total, None))
    rows += [("quiet", "Desk_05-01", "temperature", START, 20.0, None)]
    spark.createDataFrame(rows, "site_id string, device string, metric string, ts timestamp, value double, value_text string").write.parquet(
        f"{root}/reading_archive.parquet")
    spark.createDataFrame([("1h", 1, 60, 0), ("6h", 2, 360, 60), ("12w", 3, 120960, 360)],
                          "horizon string, ordinal long, minutes int, tolerance_min int").write.parquet(f"{root}/horizons.parquet")
    return str(root), rows[:-1]


def test_forecast_of_a_daily_pattern(spark, folder):
    path, rows = folder
    found = {r["horizon"]: r for r in forecast.consumption_forecast(spark, path).collect()}
    assert set(found) == {"1h", "6h", "12w"}
    counter = [r[4] for r in rows]
    steps = np.diff(counter)
    kept = [i for i in range(len(steps)) if 0 <= steps[i] <= np.quantile(steps, 0.999)]
    middle = (kept[0] + kept[-1]) / 2
    for horizon, hours in (("1h", 1), ("6h", 6)):
        present = set(kept)
        # 6h takes a neighbour within the tolerance where the exact hour is missing, the later one on a tie.
        near = [0] if horizon == "1h" else [0, 1, -1]
        labels = [(i, j) for i in kept for j in [next((i + hours + d for d in near if i + hours + d in present), None)]
                  if j is not None and (i < 400) == (j < 400)]
        train = [(i, j) for i, j in labels if j <= middle]
        test = [(i, j) for i, j in labels if i >= middle]
        row = found[horizon]
        assert (row["n_train"], row["n_test"]) == (len(train), len(test))
        rate = sum(counter[j] - counter[i] for i, j in train) / sum(j - i for i, j in train)
        naive = np.mean([abs(counter[j] - counter[i] - rate * (j - i)) for i, j in test])
        assert row["naive_mae"] == pytest.approx(naive)
        assert row["model_mae"] < 0.5 * naive
        assert row["t0"] == START + timedelta(hours=kept[-1])
        assert 0 < row["forecast"] < 12 * hours
    assert found["12w"]["n_test"] == 0 and found["12w"]["model_mae"] is None and found["12w"]["naive_mae"] is None
