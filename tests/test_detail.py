"""The detail table, imputation models and stored tables against plain versions that go
through the rows one by one."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pytest

from compare import assert_same_rows, present_folders
from sitepulse import config
from sitepulse import session as sp_session
from sitepulse.plans import clean
from sitepulse.plans.common import Inputs

GROUPS = [("desk_occupancy", "Desk_.*_occupancy"), ("desk_temperature", "Desk_.*_temperature"),
          ("desk_humidity", "Desk_.*_humidity"), ("air_co2", "Air_.*_CO2"), ("air_cov", "Air_.*_COV"),
          ("air_h", "Air_.*_H"), ("air_t", "Air_.*_T"), ("room_people", "Room_.*_people_count"),
          ("noise", "[Ss][Oo][Nn]_"), ("tempex", "TempEx_")]
DESKS = [f"Desk_05_0{i}" for i in range(1, 7)]
AIR = ["Air_05_01_T", "Air_05_01_H", "Air_05_01_CO2", "Air_05_01_COV"]


def under(name):
    return name.replace("-", "_")


def known(value):
    return value is not None and not pd.isna(value)


def limits_of(rules):
    return {r.metric_group: (r.lo, None if pd.isna(r.hi) else r.hi) for r in rules.itertuples()}


def group(column):
    return next((g for g, pattern in GROUPS if re.match(pattern, column)), None)


def wide(history):
    """Rows per site and time: channel name to value."""
    channels = {under(c) for c in config.DECLARED_CHANNELS}
    table = {}
    for r in history.itertuples():
        channel = under(f"{r.device}_{r.metric}")
        if channel in channels:
            row = table.setdefault(r.site_id, {}).setdefault(r.ts, dict.fromkeys(channels))
            row[channel] = r.value if known(r.value) else None
    return {site: [{"ts": ts, **rows[ts]} for ts in sorted(rows)] for site, rows in table.items()}


def summarise(row, recode):
    occupancy = [row[f"{d}_occupancy"] for d in DESKS if known(row[f"{d}_occupancy"])]
    row["Desk_all_occupancy_sum"] = sum(2.0 if recode and v == 1 else v for v in occupancy) if occupancy else None
    for metric in ("temperature", "humidity"):
        values = [row[f"{d}_{metric}"] for d in DESKS if known(row[f"{d}_{metric}"])]
        row[f"Desk_all_{metric}_mean"] = np.mean(values) if len(values) >= 5 else None
        row[f"Desk_all_{metric}_std"] = np.std(values) if len(values) >= 5 else None


def score(rows, models, donors, limits):
    """Fill nulls with saved models; returns the targets that were not skipped."""
    columns, used = set(rows[0]) if rows else set(), []
    configured = {}
    for r in sorted(donors.itertuples(), key=lambda r: r.ordinal):
        configured.setdefault(under(r.target), [under(d) for d in r.donors])
    for m in sorted(models.itertuples(), key=lambda m: m.ordinal):
        target, features = under(m.target), [under(f) for f in m.features]
        wanted = [d for d in configured.get(target, features) if d in columns]
        if target not in columns or not wanted or features != wanted or len(m.weights) != len(wanted) or len(m.fills) != len(wanted):
            continue
        used.append((m.target, target))
        lo, hi = limits.get(group(target), (None, None))
        for row in rows:
            if not known(row[target]) and sum(known(row[f]) for f in features) >= math.ceil(len(features) / 2):
                value = m.intercept + sum(w * (row[f] if known(row[f]) else fill)
                                          for f, w, fill in zip(features, m.weights, m.fills, strict=True))
                value = value if lo is None else max(value, lo)
                row[target], row["filled", target] = value if hi is None else min(value, hi), True
    return used


def interpolate(times, values):
    valid = [i for i, v in enumerate(values) if known(v)]
    out = list(values)
    for i, v in enumerate(values):
        if known(v) or not any(abs(i - j) <= 2 for j in valid):
            continue
        before, after = [j for j in valid if j < i], [j for j in valid if j > i]
        if before and after:
            a, b = before[-1], after[0]
            out[i] = values[a] + (values[b] - values[a]) * ((times[i] - times[a]) / (times[b] - times[a]))
        else:
            out[i] = values[before[-1] if before else after[0]]
    return out


def detail(history, rules, donors, models):
    limits, out = limits_of(rules), []
    for site, rows in wide(history).items():
        meter = [r for r in rows if known(r["LT_05_01_presentvalue"])]
        for a, b in zip(meter, meter[1:]):
            a["cons"] = b["LT_05_01_presentvalue"] - a["LT_05_01_presentvalue"]
            a["duration_h"] = (b["ts"] - a["ts"]).total_seconds() / 3600
            a["cons_rate"] = a["cons"] / a["duration_h"]
        if len(meter) < 2:
            continue
        threshold = np.quantile([r["cons"] for r in meter[:-1]], 0.999)
        rows = [r for r in meter[:-1] if 0 <= r["cons"] <= threshold]
        segment, previous = 0, None
        for r in rows:
            segment += previous is not None and r["LT_05_01_presentvalue"] < previous
            r["seg_id"], previous = segment, r["LT_05_01_presentvalue"]
        real = [r["ts"] for r in rows if any(known(r[c]) for c in AIR)]
        pad = bool(real) and rows[-1]["ts"] - real[-1] <= pd.Timedelta(minutes=60)
        if real and not pad:
            rows = [r for r in rows if r["ts"] <= real[-1]]
        for c in AIR if pad else ():
            values = [r[c] for r in rows]
            for i, r in enumerate(rows):
                near = [v for v in values[max(0, i - 6):i + 1] if known(v)]
                r[c] = near[-1] if near else None
        for r in rows:
            r["air_is_synthetic"] = int(pad and r["ts"] > real[-1])
            for c in [c for c in r if isinstance(c, str) and group(c) in limits]:
                v = 2.0 if c.endswith("_occupancy") and r[c] == 1 else r[c]
                lo, hi = limits[group(c)]
                r[c] = v if known(v) and v >= lo and (hi is None or v <= hi) else None
        for c in [c for c in map(under, config.DECLARED_CHANNELS) if re.match(r"Desk_.*_(temperature|humidity)|Air_|TempEx_", c)]:
            for r, v in zip(rows, interpolate([r["ts"] for r in rows], [r[c] for r in rows]), strict=True):
                r[c] = v
        for r in rows:
            summarise(r, recode=False)
        score(rows, models, donors, limits)
        for r in rows:
            for d in DESKS:
                v = r[f"{d}_occupancy"]
                r[f"{d}_occupancy"] = v if v in (0.0, 2.0) else 0.0
            for c in ("Room_05_01_people_count_all", "Room_05_01_people_count_max"):
                r[c] = float(round(max(r[c], 0.0))) if known(r[c]) else None
            out.append({"site_id": site, **{k: v for k, v in r.items() if isinstance(k, str)}})
    return pd.DataFrame(out)


def inputs(spark, data_root, folder):
    inp = Inputs(spark, str(data_root / folder))
    return str(data_root / folder), *(df.toPandas() for df in (inp.history, inp.range_rules, inp.donor_config, inp.saved_models))


@pytest.mark.parametrize("folder", present_folders("sf0.01", "odd"))
def test_imputation_with_saved_models(spark, data_root, folder):
    source, history, rules, donors, models = inputs(spark, data_root, folder)
    out = []
    for site, rows in wide(history).items():
        for row in rows:
            summarise(row, recode=True)
        used = score(rows, models, donors, limits_of(rules))
        out += [(site, r["ts"], name, r[c], int(("filled", c) in r)) for r in rows for name, c in dict(used).items()]
    expected = pd.DataFrame(out, columns=["site_id", "ts", "target", "value", "imputed"])
    assert expected["imputed"].any()
    assert_same_rows(clean.imputed_with_saved_models(spark, source).toPandas(), expected, tol=1e-7)


@pytest.mark.parametrize("folder", present_folders("sf0.01", "odd"))
def test_fitted_models_have_the_least_squared_error(spark, data_root, folder):
    source, history, rules, donors, _ = inputs(spark, data_root, folder)
    rows = [r for own in wide(history).values() for r in own]
    for row in rows:
        summarise(row, recode=True)
    found = {r["ordinal"]: r for r in clean.fitted_models(spark, source).collect()}
    assert set(found) == set(donors["ordinal"])
    for rule in sorted(donors.itertuples(), key=lambda r: r.ordinal):
        model, target = found[rule.ordinal], under(rule.target)
        features = [d for d in dict.fromkeys(rule.donors) if under(d) in rows[0] and under(d) != target]
        assert model["features"] == features
        train = [r for r in rows if target in r and all(known(r[c]) for c in (target, *map(under, features)))]
        if not features or not train:
            assert model["skipped"] and model["n_train"] == 0 and model["weights"] is None
            continue
        x = np.array([[r[under(f)] for f in features] + [1.0] for r in train])
        y = np.array([r[target] for r in train])
        best = np.linalg.lstsq(x, y, rcond=None)[0]
        own = x @ np.array([*model["weights"], model["intercept"]])
        assert model["n_train"] == len(train) and not model["skipped"]
        assert ((own - y) ** 2).sum() <= ((x @ best - y) ** 2).sum() * (1 + 1e-6) + 1e-6
        score(rows, pd.DataFrame([model.asDict()]), donors[donors["ordinal"] == 0], limits_of(rules))


@pytest.fixture(scope="module")
def short_archive(spark, data_root):
    """Six weeks of one site's long-term history."""
    inp = Inputs(spark, str(data_root / "sf0.001"))
    site = inp.archive.agg({"site_id": "min"}).first()[0]
    rows = inp.archive.where("site_id = '" + site + "' and ts < '2025-06-09'")
    rows = sp_session.cut_lineage(rows, spark, "test-archive")
    detail_rows = clean.detail_table(spark, rows, inp.range_rules, inp.donor_config, inp.saved_models)
    return inp, rows, sp_session.cut_lineage(detail_rows, spark, "test-detail")
