"""Fills and row neighbours must not depend on how rows are cut into order ranges."""

import random

import pandas as pd

from brute import fill_down_up
from tracelab.operators.fills import carry_fill, first_rows, previous_row


def _rows(seed=7, n=400):
    rng = random.Random(seed)
    keys = ["a", "b", "c", None]
    out = []
    for seq in range(1, n + 1):
        v = rng.choice([None, None, None, str(rng.randint(0, 9))])
        out.append((seq, rng.choice(keys), v, seq % 5 == 0))
    rng.shuffle(out)
    return out


def _brute(rows):
    df = pd.DataFrame(rows, columns=["seq", "k", "v", "flag"]).sort_values("seq")
    out = {}
    for _, g in df.groupby(df.k.fillna("<null>"), sort=False):
        filled = fill_down_up([None if pd.isna(x) else x for x in g.v])
        first_flag = g[g.flag].seq.min() if g.flag.any() else None
        for seq, f in zip(g.seq, filled):
            out[seq] = (f, first_flag)
    return out


def test_carry_fill_matches_brute_for_any_range_width(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, k string, v string, flag boolean")
    expected = _brute(rows)
    from pyspark.sql import functions as F

    for width in (1 << 20, 37, 3, 1):
        got = carry_fill(df, ["k"], "seq", ["v"], {"first_flag": (F.col("flag"), F.col("seq"))},
                         bucket_width=width).collect()
        assert len(got) == len(rows)
        assert {r["seq"]: (r["v"], r["first_flag"]) for r in got} == expected


def test_carry_fill_without_keys_runs_over_the_whole_table(spark):
    rows = [(1, "x", None), (2, "x", "5"), (3, "y", None), (4, "y", "7"), (5, "x", None)]
    df = spark.createDataFrame(rows, "seq long, k string, v string")
    got = {r["seq"]: r["v"] for r in carry_fill(df, [], "seq", ["v"], bucket_width=2).collect()}
    assert got == {1: "5", 2: "5", 3: "5", 4: "7", 5: "7"}


def test_previous_row_matches_shift(spark):
    rows = _rows(11, 300)
    df = spark.createDataFrame(rows, "seq long, k string, v string, flag boolean")
    pdf = pd.DataFrame(rows, columns=["seq", "k", "v", "flag"]).sort_values("seq")
    pdf["prev"] = pdf.groupby(pdf.k.fillna("<null>")).seq.shift(1)
    expected = {s: (None if pd.isna(p) else int(p)) for s, p in zip(pdf.seq, pdf.prev)}
    for width in (1 << 20, 5):
        got = previous_row(df, ["k"], "seq", ["seq"], "p_", width).collect()
        assert {r["seq"]: r["p_seq"] for r in got} == expected


def test_first_rows_keeps_first_and_last_n(spark):
    rows = [(i, "a" if i % 3 else "b") for i in range(1, 40)]
    df = spark.createDataFrame(rows, "seq long, k string")
    head = first_rows(df, ["k"], "seq", 2, bucket_width=4).collect()
    assert sorted((r["k"], r["seq"], r["position"]) for r in head) == [
        ("a", 1, 1), ("a", 2, 2), ("b", 3, 1), ("b", 6, 2)]
    tail = first_rows(df, ["k"], "seq", 1, from_end=True, bucket_width=4).collect()
    assert sorted((r["k"], r["seq"]) for r in tail) == [("a", 38), ("b", 39)]
