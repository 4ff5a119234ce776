import random

import pytest

from brute import spearman
from tracelab.operators.trends import average_rank, grouped_spearman


def _rho(spark, xs, ys):
    rows = [("s", float(x), None if y is None else float(y)) for x, y in zip(xs, ys)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    return grouped_spearman(df, ["g"], "x", {"m": "y"}).first()


def test_tied_ranks_use_their_mean(spark):
    row = _rho(spark, [1, 2, 2, 3, 4], [0, 0.5, 0.25, 0.5, 1])
    assert row["rho"] == 0.921 and row["pairs"] == 5


def test_incomplete_pair_is_dropped(spark):
    assert _rho(spark, [1, 2, 2, 3, 4, 2.5], [0, 0.5, 0.25, 0.5, 1, None])["rho"] == 0.921


def test_increasing_transform_keeps_rho(spark):
    xs, ys = [3, 1, 4, 1, 5, 9, 2, 6], [2, 7, 1, 8, 2, 8, 1, 8]
    assert _rho(spark, xs, ys)["rho"] == _rho(spark, [x ** 3 + 1 for x in xs], ys)["rho"]


def test_constant_or_short_series_give_null_but_keep_the_group(spark):
    assert _rho(spark, [1, 2, 3], [5, 5, 5])["rho"] is None
    row = _rho(spark, [1, 2], [None, None])
    assert row["rho"] is None and row["pairs"] == 0


def test_average_rank_example(spark):
    df = spark.createDataFrame([(i, "g", v) for i, v in enumerate([1.0, 2.0, 2.0, 3.0, None])],
                               "i long, g string, v double")
    got = {r["i"]: r["rank"] for r in average_rank(df, ["g"], "v").collect()}
    assert got == {0: 1.0, 1: 2.5, 2: 2.5, 3: 4.0, 4: None}


@pytest.mark.parametrize("width", [0.3, 7, 1e9])
def test_ranges_of_any_width_give_the_same_ranks(spark, width):
    """One group holds most rows; some keys are null."""
    rng = random.Random(3)
    rows = [("long" if i % 4 else rng.choice([None, "short"]), rng.choice([None, "I", "II"]),
             rng.choice([None, float(rng.randrange(-40, 40))]) if i % 9 == 0 else float(rng.randrange(-40, 40)),
             rng.choice([None, 0.1, 0.2, 0.7, -3.0])) for i in range(900)]
    df = spark.createDataFrame(rows, "s string, p string, x double, y double")
    groups = {}
    for s, p, x, y in rows:
        groups.setdefault((s, p), []).append((x, y))
    got = {(r.s, r.p): (r.pairs, r.rho) for r in grouped_spearman(df, ["s", "p"], "x", {"m": "y"}, width=width).collect()}
    want = {k: [(x, y) for x, y in v if x is not None and y is not None] for k, v in groups.items()}
    assert got == {k: spearman(*zip(*v))[::-1] if v else (0, None) for k, v in want.items()}
    ranks = average_rank(df, ["s", "p"], "x", width=width).where("x is not null")
    for r in ranks.collect():
        values = [x for x, _ in groups[r.s, r.p] if x is not None]
        below, ties = sum(v < r.x for v in values), values.count(r.x)
        assert r["rank"] == below + (ties + 1) / 2


def test_trends_are_worked_out_without_joins(spark, capsys):
    df = spark.createDataFrame([("s", 1.0, 2.0)], "g string, x double, y double")
    grouped_spearman(df, ["g"], "x", {"m": "y"}).explain()
    assert "Join" not in capsys.readouterr().out
