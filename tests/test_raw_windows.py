"""Session-ordered views of the raw log against plain pandas loops."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

import brute
from tracelab.plans import cleaning, jobs, quality
from tracelab.sources.tables import read_table


def _epoch(stamp):
    try:
        return int((dt.datetime.strptime(stamp, "%Y%m%dT%H:%M:%S") - dt.datetime(1970, 1, 1))
                   .total_seconds())
    except (TypeError, ValueError):
        return None


@pytest.fixture(scope="module")
def raw(sf001):
    pdf = pd.read_parquet(f"{sf001}/trace_log.parquet")
    return pdf[pdf.session_id.notna()].sort_values("seq")


def test_elapsed_time(spark, sf001, raw):
    got = {r["seq"]: (r["elapsed_s"], r["elapsed_min"])
           for r in quality.elapsed_time(read_table(spark, sf001, "trace_log")).collect()}
    want = {}
    for _, g in raw.groupby("session_id"):
        origin = _epoch(g.time_stamp.iloc[0])
        for seq, stamp in zip(g.seq, g.time_stamp):
            s = None if origin is None or _epoch(stamp) is None else _epoch(stamp) - origin
            want[seq] = (s, None if s is None else float(np.round(s / 60, 2)) + 0.0)
    assert got == want


def test_idle_gaps(spark, sf001, raw):
    got = {(r["seq"], r["prev_seq"], r["gap_s"])
           for r in quality.idle_gaps(read_table(spark, sf001, "trace_log"), 1800).collect()}
    want = set()
    for _, g in raw.groupby("session_id"):
        seqs, stamps = list(g.seq), [_epoch(s) for s in g.time_stamp]
        for i in range(1, len(seqs)):
            if stamps[i] is not None and stamps[i - 1] is not None and stamps[i] - stamps[i - 1] > 1800:
                want.add((seqs[i], seqs[i - 1], stamps[i] - stamps[i - 1]))
    assert got == want and len(got) > 0


def test_spread_variables(spark, sf001, raw):
    got = {r["seq"]: r for r in cleaning.spread_variables(read_table(spark, sf001, "trace_log")).collect()}
    assert len(got) == len(raw)
    for sid, g in list(raw.groupby("session_id"))[:40]:
        for v in ("EnergyFossil", "FoodDiversity", "Health"):
            texts = [val if var == v and val is not None else None
                     for var, val in zip(g.variable, g.value)]
            filled = brute.fill_down_up(texts)
            for seq, text in zip(g.seq, filled):
                assert got[seq][v] == brute.number(text), (sid, seq, v)


def test_timelines_markers(spark, sf001):
    tl = jobs.session_timelines(spark, sf001).toPandas()
    clean = jobs.clean_trace(spark, sf001).toPandas()
    states = clean[clean.type_name == "String"].sort_values("seq")
    for sid, g in list(tl.groupby("session_id"))[:30]:
        s = states[states.session_id == sid]
        active = s[(s[["EnergyHuman", "EnergyGreen", "EnergyFossil"]].fillna(0) != 0).any(axis=1)]
        kept = s[s.elapsed_s >= active.elapsed_s.iloc[0]]
        base = kept.elapsed_min.iloc[0]
        tmin = [float(np.round(m - base, 2)) + 0.0 for m in kept.elapsed_min]
        assert sorted(set(g.seq)) == sorted(kept.seq)
        one = g[g.measure == "fossil"].sort_values("seq")
        assert list(one.t_min) == tmin
        ph1 = [t for t, p in zip(tmin, kept.phase) if p == "I"]
        assert g.actions_i.iloc[0] == len(set(ph1))
        assert (g.phase_i_end.iloc[0] if not pd.isna(g.phase_i_end.iloc[0]) else None) == (
            ph1[-1] if ph1 else None)
