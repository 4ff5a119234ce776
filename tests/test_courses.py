"""Energy curves, factors and distances from an expert, against plain Python and planted results."""

import random

import numpy as np
import pytest

from tracelab.plans import courses
from tracelab.plans.cleaning import VARIABLES


def states(spark, rows):
    """State rows made up for a test: (session, seq, elapsed_s, human, green, fossil)."""
    return spark.createDataFrame(
        [(s, i, e, e / 60.0, "String", h, g, f) for s, i, e, h, g, f in rows],
        "session_id string, seq long, elapsed_s long, elapsed_min double, type_name string, "
        "EnergyHuman double, EnergyGreen double, EnergyFossil double")


def plain_curve(rows):
    rows = sorted(rows, key=lambda r: r[1])
    trigger = next((r[2] for r in rows if any(r[3:])), None)
    kept = [r for r in rows if trigger is not None and r[2] >= trigger]
    if not kept:
        return None
    top = max(abs(v) for r in kept for v in r[3:] if v is not None)
    times = [(r[2] - kept[0][2], r[1], r) for r in kept]
    end = max(t for t, _, _ in times)
    return [(v or 0) / top for i in range(21)
            for v in max((t for t in times if 20 * t[0] <= i * end), key=lambda t: t[:2])[2][3:]]


def test_energy_curves_and_their_clusters(spark):
    rng = random.Random(5)
    rows, seq = [], 0
    for s in range(60):
        elapsed = 0
        for i in range(rng.randrange(1, 40)):
            seq, elapsed = seq + 1, elapsed + rng.choice([0, 0, 1, 7, 300])
            rise = i if s % 2 else 40 - i
            rows.append((f"s{s}", seq, elapsed, *(rng.choice([None, 0.0]) if i < s % 5 else float(v)
                                                  for v in (rise, rng.randrange(3), 2 * rise))))
    want = {s: plain_curve([r for r in rows if r[0] == s]) for s in {r[0] for r in rows}}
    want = {s: c for s, c in want.items() if c}
    got = courses.cluster_energy_curves(states(spark, rows), k=3, starts=8).collect()
    assert {r.session_id: r.curve for r in got} == want
    curves, cluster = np.array([r.curve for r in got]), np.array([r.cluster for r in got])
    centres = np.array([curves[cluster == j].mean(axis=0) for j in sorted(set(cluster))])
    squares = ((curves[:, None] - centres) ** 2).sum(axis=2)
    assert (squares.argmin(axis=1) + 1 == cluster).all()
    assert got[0].wss == pytest.approx(squares.min(axis=1).sum())
    assert centres.tolist() == sorted(centres.tolist())


def test_planted_factors_are_recovered(spark):
    """Made-up variables that follow three hidden causes, in blocks of four."""
    rng = np.random.default_rng(1)
    causes = rng.normal(size=(600, 3))
    values = 1000 + np.repeat(causes, 4, axis=1) * np.repeat([3, 2, 5], 4) + rng.normal(size=(600, 12)) * 0.5
    values[:, 11] = 7.0
    rows = [(f"s{i}", "String", *map(float, v + d)) for i, v in enumerate(values) for d in (-1, 1)]
    rows.append(("lacking", "String", None, *[0.0] * 11))
    clean = spark.createDataFrame(rows, "session_id string, type_name string, " + ", ".join(
        f"{v} double" for v in VARIABLES))
    got = {r.measure: r for r in courses.session_factors(clean).collect()}
    assert set(got) == set(VARIABLES[:11]) and all(r.sessions == 600 for r in got.values())
    loadings = np.array([got[v][1:4] for v in VARIABLES[:11]])
    for first in (0, 4, 8):
        block = np.abs(loadings[first:min(first + 4, 11)])
        assert (block.max(axis=1) > 0.9).all() and len(set(block.argmax(axis=1))) == 1
        assert (np.sort(block, axis=1)[:, :2] < 0.15).all()
    assert (np.diff((loadings ** 2).sum(axis=0)) <= 1e-9).all()
    assert np.allclose((loadings ** 2).sum(axis=1), [got[v].communality for v in VARIABLES[:11]])
    assert courses.session_factors(clean.where("false")).count() == 0


def table_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edit_distance_equals_the_full_table():
    rng = random.Random(2)
    for _ in range(600):
        a, b = ([rng.choice("xyz") for _ in range(rng.randrange(90))] for _ in range(2))
        search = courses.EditDistance(b)
        for item in a:
            search.add(item)
        assert search.distance == table_distance(a, b)


def test_distance_from_an_expert(spark):
    rng = random.Random(4)
    slots = ", ".join(f"{c} string" for c in courses.INSTALLED)
    rows, traces = [], {f"s{i:02}": [] for i in range(30)}
    for seq in range(900):
        s = rng.choice(list(traces))
        verb, source = rng.choice(["Install", "Adjust", "Open", "Remove"]), rng.choice([None, "r1", "r2"])
        if s == "s03":
            verb = "Open"
        if verb != "Open":
            traces[s].append((verb, source))
        shown = ["cow", "fish", "lab" if s in ("s07", "s09") else "99"] + [None] * 5
        rows.append((s, seq, verb, source, *shown))
    clean = spark.createDataFrame(rows, f"session_id string, seq long, verb string, source string, {slots}")
    codes = spark.createDataFrame([(1, "cow"), (2, "fish"), (3, "lab")], "code long, name string")
    default = min(("s07", "s09"), key=lambda s: (len(traces[s]), s))
    for expert in (None, "s03", "s11"):
        target = traces[expert or default]
        got = {tuple(r) for r in courses.expert_trace_distance(clean, codes, expert).collect()}
        want = set()
        for s, trace in traces.items():
            d, longer = table_distance(trace, target), max(len(trace), len(target))
            want.add((s, expert or default, len(trace), d, d / longer if longer else 0.0))
        assert got == want
