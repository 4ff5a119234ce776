import numpy as np
import pandas as pd
import pytest

from tracelab.plans import cleaning, sessions
from tracelab.sources.tables import TraceTables

ENERGY = {"human": "EnergyHuman"}


def _brute(states: pd.DataFrame, energies: dict[str, str]) -> dict:
    out = {}
    for sid, g in states.sort_values("seq").groupby("session_id", dropna=False):
        for m, c in energies.items():
            delta = g[c].astype(float).diff()
            for phase, p in g.assign(delta=delta).groupby("phase", dropna=False):
                key = (sid, None if pd.isna(phase) else phase, m)
                closing = p[c].iloc[-1]
                out[key] = (int((p["delta"] > 0).sum()), int((p["delta"] < 0).sum()),
                            None if pd.isna(closing) else float(closing))
    return out


def test_changes_on_hand_made_rows(spark):
    rows = [(1, "a", "I", 0.0), (2, "a", "I", 2.0), (3, "a", "I", 2.0), (4, "a", "I", None),
            (5, "a", "I", 1.0), (6, "a", "II", 0.5), (7, "a", "II", 3.0), (8, "b", None, 4.0)]
    df = spark.createDataFrame(rows, "seq long, session_id string, phase string, EnergyHuman double")
    for width in (1 << 20, 2):
        got = {(r["session_id"], r["phase"], r["measure"]): (r["additions"], r["removals"], r["closing"])
               for r in sessions.phase_energy_changes(df, ENERGY, width).collect()}
        assert got == {("a", "I", "human"): (1, 0, 1.0), ("a", "II", "human"): (1, 1, 3.0),
                       ("b", None, "human"): (0, 0, 4.0)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changes_match_brute_force(spark, data_dir, scale):
    t = TraceTables.load(spark, f"{data_dir}/{scale}")
    states = cleaning.state_rows(cleaning.clean_trace(t)).select(
        "seq", "session_id", "phase", *cleaning.ENERGIES.values())
    want = _brute(states.toPandas(), cleaning.ENERGIES)
    got = {(r["session_id"], r["phase"], r["measure"]): (r["additions"], r["removals"], r["closing"])
           for r in sessions.phase_energy_changes(states).collect()}
    assert set(got) == set(want)
    for key, (adds, removes, closing) in want.items():
        g = got[key]
        assert (g[0], g[1]) == (adds, removes), key
        assert (g[2] is None and closing is None) or np.isclose(g[2], closing), key
