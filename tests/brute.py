"""Brute-force pandas versions of the cleaning rules, used as test oracles.

These are deliberately naive: plain loops over sorted rows, no Spark.  They state
the rules directly so the distributed jobs can be checked against them.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd

VARIABLES = ("FoodProduction", "FoodLoss", "Pollution", "Co2Emission", "Pleasure",
             "WorkAmount", "FoodDiversity", "Health", "WellBeing", "EnergyHuman",
             "EnergyGreen", "EnergyFossil")
DECIMAL = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def number(text):
    if text is None or (isinstance(text, float) and math.isnan(text)):
        return None
    t = text.strip(" ")
    if not DECIMAL.match(t):
        return None
    v = float(t)
    return None if math.isinf(v) else v


def fill_down_up(values):
    out, last = [], None
    for v in values:
        if v is not None:
            last = v
        out.append(last)
    first = next((v for v in values if v is not None), None)
    return [first if v is None else v for v in out]


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def repair(log: pd.DataFrame, repairs: pd.DataFrame) -> pd.DataFrame:
    rules = {r.session_id: (r.time_pattern, r.new_session_id) for r in repairs.itertuples()}
    out = log.copy()
    new = []
    for sid, stamp in zip(out.session_id, out.time_stamp):
        sid = _none(sid)
        if sid in rules and stamp is not None and re.search(rules[sid][0], stamp):
            new.append(rules[sid][1])
        else:
            new.append(sid)
    out["session_id"] = new
    return out


def clean_trace(log: pd.DataFrame, repairs: pd.DataFrame, exclusions: pd.DataFrame,
                scope: str = "session") -> pd.DataFrame:
    log = repair(log, repairs).sort_values("seq").reset_index(drop=True)
    log = log.astype(object).where(log.notna(), None)
    log["__phase"] = [v.split("#")[0] if (var == "GameState" and v is not None) else None
                      for var, v in zip(log.variable, log.value)]
    for v in VARIABLES:
        log[v] = [val if (var == v and kind == "Single") else None
                  for var, val, kind in zip(log.variable, log.value, log.type_name)]
    key = log.session_id.map(lambda s: ("null",) if s is None else ("id", s))
    log["__key"] = key
    if scope == "global":
        for v in VARIABLES:
            log[v] = fill_down_up(list(log[v]))
    parts = []
    for _, g in log.groupby("__key", sort=False):
        g = g.copy()
        g["__phase"] = fill_down_up(list(g["__phase"]))
        if scope == "session":
            for v in VARIABLES:
                g[v] = fill_down_up(list(g[v]))
        parts.append(g)
    log = pd.concat(parts).sort_values("seq")
    act = log[(log.type_name == "String") | log.type_name.isna()].copy()
    act = act[act.session_id.notna()]
    act = act[~act.session_id.isin(set(exclusions.session_id))]
    act["phase"] = act["__phase"].map(lambda p: {"0": "I", "1": "II"}.get(p, p))
    for v in VARIABLES:
        act[v] = act[v].map(number)
    epoch = []
    for d, t in zip(act.date, act.time):
        m = re.match(r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$", t or "")
        if not m:
            epoch.append(None)
        else:
            days = (pd.Timestamp(d) - pd.Timestamp("1970-01-01")).days
            epoch.append(days * 86400 + int(t[:2]) * 3600 + int(t[3:5]) * 60 + int(t[6:8]))
    act["__epoch"] = epoch
    origin = act.groupby("session_id")["__epoch"].transform(lambda s: s.iloc[0])
    act["elapsed_s"] = [None if (a is None or b is None or pd.isna(a) or pd.isna(b)) else int(a - b)
                        for a, b in zip(act["__epoch"], origin)]
    act["elapsed_min"] = [None if s is None else float(np.round(s / 60, 2)) + 0.0
                          for s in act.elapsed_s]
    for m, v in (("human", "EnergyHuman"), ("green", "EnergyGreen"), ("fossil", "EnergyFossil")):
        vals = [x for x in act[v] if x is not None and not pd.isna(x)]
        mx = max(vals) if vals else None
        act[f"prop_{m}"] = [None if (x is None or pd.isna(x) or not mx) else
                            float(np.round(x / mx, 2)) + 0.0 for x in act[v]]
    return act.drop(columns=["__key", "__phase", "__epoch"])


def average_ranks(values):
    s = pd.Series(values, dtype=float)
    return s.rank(method="average").tolist()


def spearman(xs, ys):
    pairs = [(x, y) for x, y in zip(xs, ys)
             if x is not None and y is not None and not pd.isna(x) and not pd.isna(y)]
    if len(pairs) < 2:
        return None, len(pairs)
    rx = average_ranks([p[0] for p in pairs])
    ry = average_ranks([p[1] for p in pairs])
    mx, my = np.mean(rx), np.mean(ry)
    sxy = sum((a - mx) * (b - my) for a, b in zip(rx, ry))
    sxx = sum((a - mx) ** 2 for a in rx)
    syy = sum((b - my) ** 2 for b in ry)
    if sxx == 0 or syy == 0:
        return None, len(pairs)
    return float(np.round(sxy / math.sqrt(sxx * syy), 3)) + 0.0, len(pairs)


def trend_features(clean: pd.DataFrame) -> pd.DataFrame:
    states = clean[clean.type_name == "String"]
    rows = []
    for sid, g in states.groupby("session_id"):
        row = {"session_id": sid}
        for p in ("I", "II"):
            gp = g[g.phase == p].sort_values("seq")
            for m in ("fossil", "green", "human"):
                if len(gp) == 0:
                    row[f"{m}_{p}"] = None
                else:
                    row[f"{m}_{p}"] = spearman(list(gp.elapsed_s), list(gp[f"prop_{m}"]))[0]
        rows.append(row)
    return pd.DataFrame(rows)
