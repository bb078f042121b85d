"""Corrections, unusual use and donor choice against plain pandas versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from compare import assert_same_rows
from sitepulse import config
from sitepulse.plans import history
from test_detail import group, limits_of, under


@pytest.fixture(scope="module")
def archive(data_root):
    folder = data_root / "sf0.001"
    rows = pd.read_parquet(folder / "reading_archive.parquet").reset_index(drop=True)
    rows["ts"] = rows["ts"].dt.tz_localize(None)
    return str(folder), rows, limits_of(pd.read_parquet(folder / "range_rules.parquet"))


def in_range(rows, limits):
    groups = [group(f"{d}_{m}") for d, m in zip(rows["device"], rows["metric"], strict=True)]
    lo = np.array([limits.get(g, (-np.inf, None))[0] for g in groups])
    hi = np.array([np.inf if limits.get(g, (0, None))[1] is None else limits[g][1] for g in groups])
    return rows["value"].isna() | ((rows["value"] >= lo) & (rows["value"] <= hi))


def corrections(rows, limits):
    rows = rows.drop(columns="value_text").assign(corrected=np.nan, problem=None)
    is_meter = (rows["device"] == "LT_05-01") & (rows["metric"] == "presentvalue")
    for _, meter in rows[is_meter & rows["value"].notna()].sort_values("ts").groupby("site_id"):
        v, last, total = meter["value"].tolist(), None, 0.0
        for i, at in enumerate(meter.index):
            near = [v[k] for k in (i - 1, i + 1) if 0 <= k < len(v)]
            if near and (all(v[i] > 10 * n for n in near) or all(v[i] * 10 < n for n in near)):
                rows.loc[at, "problem"] = "glitch"
                continue
            fell = last is not None and v[i] < last
            total += v[i] if last is None or fell else v[i] - last
            last = v[i]
            rows.loc[at, ["corrected", "problem"]] = [total, "restart" if fell else None]
    ok = in_range(rows, limits)
    others = rows[~is_meter]
    rows.loc[others.index, "problem"] = np.where(ok[others.index], None, "range")
    rows.loc[others.index, "corrected"] = others["value"].where(ok[others.index])
    desks = rows[rows["device"].str.startswith("Desk") & rows["metric"].isin(["temperature", "humidity"]) & rows["corrected"].notna()]
    moment = desks.groupby(["site_id", "metric", "ts"])["corrected"]
    distance = (desks["corrected"] - moment.transform("median"))[moment.transform("count") >= 5]
    key = [desks["site_id"], desks["device"], desks["metric"], desks["ts"].dt.strftime("%Y-%m")]
    offset = distance.reindex(desks.index).groupby(key).transform("median").fillna(0)
    rows.loc[desks.index, "corrected"] -= offset
    return rows


def test_corrected_history(spark, archive):
    folder, rows, limits = archive
    expected = corrections(rows, limits)
    assert set(expected["problem"].dropna()) == {"glitch", "restart", "range"}
    found = history.corrected_history(spark, folder).toPandas()
    key = ["site_id", "device", "metric", "ts"]
    both = found.merge(expected, on=key, suffixes=("", "_e"), validate="one_to_one")
    assert len(both) == len(found) == len(expected)
    assert np.allclose(both["corrected"], both["corrected_e"], equal_nan=True, rtol=1e-9)
    assert (both["problem"].fillna("") == both["problem_e"].fillna("")).all()


def test_unusual_consumption(spark, archive):
    folder, rows, limits = archive
    meter = corrections(rows[(rows["device"] == "LT_05-01")], limits).dropna(subset=["corrected"]).sort_values(["site_id", "ts"])
    out = []
    for site, own in meter.groupby("site_id"):
        local = own["ts"].dt.tz_localize("UTC").dt.tz_convert(config.LOCAL_ZONE).dt.tz_localize(None).dt.floor("h").iloc[:-1]
        steps = pd.DataFrame({"hour": local.array, "rise": np.diff(own["corrected"]), "h": np.diff(own["ts"]) / np.timedelta64(1, "h")})
        rates = steps.groupby("hour")[["rise", "h"]].sum()
        rates = (rates["rise"] / rates["h"]).round(6).to_dict()
        for hour, rate in rates.items():
            before = [rates[t] for k in range(1, 13) if (t := hour - pd.Timedelta(weeks=k)) in rates]
            expected = spread = unusual = None
            if len(before) >= 6:
                expected = round(float(np.median(before)), 6)
                spread = round(float(np.median([abs(b - expected) for b in before])), 6)
                unusual = abs(rate - expected) > 3 * 1.4826 * spread + 0.000001
            out.append((site, hour, rate, len(before), expected, spread, unusual))
    expected = pd.DataFrame(out, columns=["site_id", "local_hour", "rate", "n_before", "expected", "spread", "unusual"])
    found = history.unusual_consumption(spark, folder).toPandas()
    numbers = ["site_id", "local_hour", "rate", "n_before", "expected", "spread"]
    assert_same_rows(found[numbers], expected[numbers], tol=3e-6)
    both = found.merge(expected, on=["site_id", "local_hour"])
    known = both["unusual_x"].notna()
    assert (known == both["unusual_y"].notna()).all() and both["unusual_x"][known].any()
    assert (both["unusual_x"][known].astype(bool) == both["unusual_y"][known].astype(bool)).mean() > 0.999


def test_chosen_donors(spark, archive):
    folder, rows, limits = archive
    rows = rows.assign(value=rows["value"].where(in_range(rows, limits)), channel=rows["device"] + "_" + rows["metric"])
    rows = rows[rows["channel"].isin(config.DECLARED_CHANNELS)]
    table = rows.pivot_table(index=["site_id", "ts"], columns="channel", values="value", dropna=False, aggfunc="first")
    table = table.reindex(pd.MultiIndex.from_frame(rows[["site_id", "ts"]].drop_duplicates())).reindex(columns=config.DECLARED_CHANNELS)
    occupancy = table[[c for c in table if c.endswith("_occupancy")]].replace(1.0, 2.0)
    table["Desk_all_occupancy_sum"] = occupancy.sum(axis=1, min_count=1)
    for metric in ("temperature", "humidity"):
        desks = table[[c for c in table if c.startswith("Desk_05") and c.endswith(metric)]]
        full = desks.notna().sum(axis=1) >= 5
        table[f"Desk_all_{metric}_mean"] = desks.mean(axis=1).where(full)
        table[f"Desk_all_{metric}_std"] = desks.std(axis=1, ddof=0).where(full)
    out = []
    for target in config.DECLARED_CHANNELS[1:]:
        missing, options = table[target].isna(), []
        for donor in table.columns.drop(["LT_05-01_presentvalue", target]):
            both = table[[target, donor]].dropna()
            if (target.startswith("Desk_") and donor.startswith("Desk_all_")) or len(both) < 1000 or both.nunique().min() < 2:
                continue
            if table.loc[missing, donor].notna().sum() * 2 >= missing.sum():
                r = both.corr().iloc[0, 1]
                options.append((-round(abs(r), 6), donor, r, len(both)))
        out += [(target, k, donor, r, n) for k, (_, donor, r, n) in enumerate(sorted(options)[:4], 1)]
    expected = pd.DataFrame(out, columns=["target", "place", "donor", "r", "n_rows"])
    assert len(expected) > 60 and under(expected["donor"][0])
    assert_same_rows(history.chosen_donors(spark, folder).toPandas(), expected, tol=1e-7)
