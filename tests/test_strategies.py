"""Strategies on twenty made-up sessions around four known trend patterns."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tracelab.plans import jobs, sessions, strategies
from tracelab.plans.analysis import FEATURES

# Clusters in ascending order of their centres, five sessions each.
PATTERNS = [(-0.9, 0, 0.9, -0.9, 0, 0.9), (0, 0, 0, 0, 0, 0), (0.5, 0.5, 0, 0, -0.5, 0.5),
            (0.9, -0.9, 0, 0.9, 0, -0.9)]
SIGNS = ["-,~0,+,-,~0,+", "~0,~0,~0,~0,~0,~0", "+,+,~0,~0,-,+", "+,-,~0,+,~0,-"]


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(1)
    return np.vstack([np.array(p) + rng.normal(0, 0.02, (5, 6)) for p in PATTERNS])


@pytest.fixture(scope="module")
def features(spark, points):
    rows = [(f"s{i:02d}", *map(float, p)) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "session_id string, " + ", ".join(f"{c} double" for c in FEATURES))


@pytest.fixture(scope="module")
def names(spark):
    return spark.createDataFrame([(SIGNS[0], "swap"), (SIGNS[3], "burn")], "pattern string, label string")


@pytest.fixture(scope="module")
def means_model(features):
    return strategies.fit_kmeans(features, 4, starts=6)


@pytest.fixture(scope="module")
def medoid_model(features):
    return strategies.fit_kmedoids(features, 4)


def test_kmeans_strategies(means_model, names, points):
    rows = {r["session_id"]: r for r in strategies.kmeans_strategies(means_model, names, 4).collect()}
    for i in range(20):
        r = rows[f"s{i:02d}"]
        assert (r["cluster"], r["cluster_size"], r["signature"]) == (i // 5 + 1, 5, SIGNS[i // 5])
        assert r["label"] == {0: "swap", 3: "burn"}.get(i // 5)
    means = {r["cluster"]: [r[c] for c in FEATURES] for r in strategies.cluster_means(means_model).collect()}
    for j in range(4):
        assert means[j + 1] == pytest.approx(points[5 * j:5 * j + 5].mean(axis=0))
    sizes = strategies.cluster_sizes(means_model.assignments, 5).collect()
    assert {r["cluster"]: r["sessions"] for r in sizes} == {1: 5, 2: 5, 3: 5, 4: 5, 5: 0}


def test_kmedoids_strategies(medoid_model, names, points):
    d = np.sqrt(((points[:, None] - points[None]) ** 2).sum(-1))
    best = [5 * j + int(d[5 * j:5 * j + 5, 5 * j:5 * j + 5].sum(axis=0).argmin()) for j in range(4)]
    got = strategies.kmedoids_strategies(medoid_model, names, 4)
    for r in got.sessions.collect():
        j = int(r["session_id"][1:]) // 5
        assert (r["cluster"], r["medoid_id"], r["cluster_size"]) == (j + 1, f"s{best[j]:02d}", 5)
        assert r["signature"] == SIGNS[j] and r["silhouette"] > 0.9
    assert {r["cluster"] for r in got.silhouette_summary.collect()} == {None, 1, 2, 3, 4}
    assert got.hopkins.first()["hopkins"] > 0.5
    chosen = {r["cluster"]: r["session_id"] for r in strategies.medoids(medoid_model).collect()}
    assert chosen == {j + 1: f"s{b:02d}" for j, b in enumerate(best)}
    sampled = strategies.fit_kmedoids(strategies.complete(medoid_model.points), 4, candidate_cap=100)
    assert sampled.medoid_ids == medoid_model.medoid_ids


def test_exemplars_and_nested_series(spark, means_model, points):
    timelines = spark.createDataFrame(
        [(f"s{i:02d}", s, "green", s / 2, "I", float(i)) for i in range(20) for s in (2, 1)],
        "session_id string, seq long, measure string, t_min double, phase string, value double")
    nearest = [5 * j + int(((points[5 * j:5 * j + 5] - points[5 * j:5 * j + 5].mean(axis=0)) ** 2)
                           .sum(axis=1).argmin()) for j in range(4)]
    got = strategies.exemplars(means_model, timelines).collect()
    assert {(r["cluster"], r["session_id"]) for r in got} == {(j + 1, f"s{n:02d}") for j, n in enumerate(nearest)}
    for r in sessions.nest_series(timelines).collect():
        assert [x["seq"] for x in r["series"]] == [1, 2] and r["series"][0]["value"] == float(r["session_id"][1:])


def test_positions_have_no_gaps_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(0, 60_000, 1, 6).select(F.pmod(F.xxhash64("id"), F.lit(5000)).alias("v"), "id")
        got = sessions.ordered_positions(df, [F.col("v").asc(), F.col("id").asc()])
        rows = sorted((r["position"], r["v"], r["id"]) for r in got.collect())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert [r[0] for r in rows] == list(range(1, 60_001))
    assert [r[1:] for r in rows] == sorted(r[1:] for r in rows)


@pytest.mark.parametrize("query", [jobs.strategy_by_device, jobs.assign_sessions_to_strategies])
def test_the_log_is_not_filled_again_for_the_result(spark, sf001, capsys, query):
    query(spark, sf001).explain()
    assert "Window" not in capsys.readouterr().out
