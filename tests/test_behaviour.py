"""Behaviour analyses against plain Python over the same clean rows."""

from collections import Counter, defaultdict

import pytest

from tracelab.operators.sequences import nearest_values, recent_values
from tracelab.plans import behaviour, cleaning
from tracelab.plans.behaviour import ACTIONS, INSTALLED, OUTCOMES
from tracelab.sources.tables import TraceTables

ENERGIES = {"human": "EnergyHuman", "green": "EnergyGreen", "fossil": "EnergyFossil"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def trace(request, spark, data_dir):
    """The clean table, and its rows per session in order."""
    path = f"{spark.conf.get('spark.checkpoint.dir')}/behaviour-{request.param}"
    cleaning.clean_trace(TraceTables.load(spark, f"{data_dir}/{request.param}")).write.mode("ignore").parquet(path)
    clean = spark.read.parquet(path)
    sessions = defaultdict(list)
    for r in clean.orderBy("seq").collect():
        sessions[r.session_id].append(r)
    return clean, sessions


def facilities(row):
    return [row[c] for c in INSTALLED if row[c] not in (None, "", "None")]


def test_action_patterns(trace):
    clean, sessions = trace
    places, holders, n = Counter(), defaultdict(set), 0
    for session, rows in sessions.items():
        verbs = [r.verb for r in rows if r.type in ("game", "ui") and r.verb is not None]
        n += bool(verbs)
        for length in range(2, 6):
            for i in range(len(verbs) - length + 1):
                pattern = (">".join(verbs[i:i + length]), length)
                places[pattern] += 1
                holders[pattern].add(session)
    want = {(*p, places[p], len(holders[p])) for p in places if len(holders[p]) >= 0.1 * n}
    got = [tuple(r) for r in behaviour.action_patterns(clean).collect()]
    assert len(got) == len(want) and set(got) == want


def test_responses_to_feedback(trace):
    clean, sessions = trace
    counts, holders = Counter(), defaultdict(set)
    for session, rows in sessions.items():
        earlier = None
        for i, r in enumerate(rows):
            if r.type_name != "String":
                continue
            last = [a for a in rows[:i] if a.verb in ACTIONS][-1:]
            following = next((a for a in rows[i + 1:] if a.verb in ACTIONS), None)
            for o in OUTCOMES if earlier else ():
                if r[o] is not None and earlier[o] is not None and r[o] != earlier[o]:
                    same = bool(last and following and last[0].source is not None
                                and last[0].source == following.source)
                    key = (o, "fall" if r[o] < earlier[o] else "rise", following.verb if following else "none", same)
                    counts[key] += 1
                    holders[key].add(session)
            earlier = r
    got = {tuple(r) for r in behaviour.responses_to_feedback(clean).collect()}
    assert got == {(*k, n, len(holders[k])) for k, n in counts.items()}


def test_session_indicators(trace):
    clean, sessions = trace
    want = {}
    for session, rows in sessions.items():
        states = [r for r in rows if r.type_name == "String"]
        order = list(dict.fromkeys(f for r in states if r.phase == "I" for f in facilities(r)))
        turns, zeros = [], []
        for v in ENERGIES.values():
            series = [r[v] for r in states if r[v] is not None]
            signs = [b > a for a, b in zip(series, series[1:]) if a != b]
            turns.append(sum(a != b for a, b in zip(signs, signs[1:])))
            zeros.append(sum(a != 0 and b == 0 for a, b in zip(series, series[1:])))
        views = sum(r.verb == "Open" and r.source == "scores" for r in rows)
        want[session] = (len(order), order, views, *turns, *zeros)
    assert {r[0]: tuple(r[1:]) for r in behaviour.session_indicators(clean).collect()} == want


def test_facility_network(trace):
    clean, sessions = trace
    states, holders = Counter(), defaultdict(set)
    for session, rows in sessions.items():
        for r in rows:
            if r.type_name == "String" and r.phase in ("I", "II"):
                names = sorted(set(facilities(r)), key=str.encode)
                for i, a in enumerate(names):
                    for b in names[i:]:
                        states[r.phase, a, b] += 1
                        holders[r.phase, a, b].add(session)
    got = {tuple(r) for r in behaviour.facility_network(clean).collect()}
    assert got == {(*k, n, len(holders[k])) for k, n in states.items()}


def profile(means):
    if None in means.values():
        return None
    top = max(means.values())
    return "+".join(k for k, v in means.items() if 2 * v >= top) if top > 0 else "none"


def test_phase_balance(trace):
    clean, sessions = trace
    got = {(r.session_id, r.phase): r for r in behaviour.phase_balance(clean).collect()}
    groups = defaultdict(list)
    for session, rows in sessions.items():
        for r in rows:
            if r.type_name == "String" and r.phase in ("I", "II"):
                groups[session, r.phase].append(r)
    assert set(got) == set(groups)
    for key, rows in groups.items():
        for kind, columns in (("energy", ENERGIES), ("outcome", {o.lower(): o for o in OUTCOMES})):
            means = {}
            for name, v in columns.items():
                values = [r[v] for r in rows if r[v] is not None]
                means[name] = sum(values) / len(values) if values else None
                assert got[key][name] == (pytest.approx(means[name]) if values else None)
            assert got[key][f"{kind}_profile"] == profile({k: got[key][k] for k in means}) == profile(means)


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_looking_back_and_ahead_across_ranges(spark, width):
    rows = [(k, i, None if (i * 7 + len(k or "")) % 3 else i) for i in range(40) for k in ("a", "bc", None)
            if (i + len(k or "")) % 4]
    df = spark.createDataFrame(rows, "k string, i long, v long")
    from pyspark.sql import functions as F
    near = nearest_values(df, ["k"], "i", {"b": F.col("v")}, {"a": F.col("v")}, bucket_width=width)
    recent = recent_values(df, ["k"], "i", "i", 3, "r", bucket_width=width)
    for r in near.collect():
        values = [v for k, _, v in rows if k == r.k and v is not None]
        assert r.b == max((v for v in values if v < r.i), default=None)
        assert r.a == min((v for v in values if v > r.i), default=None)
    for r in recent.collect():
        assert r.r == sorted(i for k, i, _ in rows if k == r.k and i <= r.i)[-3:]
