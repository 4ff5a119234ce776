"""Top-k search against scores worked out one by one."""

import math
import random

import pytest

from tracelab.llm import nearest
from tracelab.llm.storage import stored


def search(docs, k):
    vectors = stored(nearest.quantised(docs, "vec_id", "embedding", 64), "vectors")
    return nearest.top_scores(vectors.where("id % 20 = 0"), vectors, k)


def plain(rows, k):
    """Every product as a Python integer; a row is never its own neighbour."""
    usable = [(i, key, [math.floor(64 * x) for x in v]) for i, (key, v) in enumerate(rows)
              if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, key, v in usable:
        if key % 20 == 0:
            scores = sorted((-max(-(2 ** 62) + 1, min(2 ** 62 - 1, sum(a * b for a, b in zip(v, w)))), other)
                            for j, other, w in usable if j != i)
            found += [(key, r + 1, other, -s) for r, (s, other) in enumerate(scores[:k])]
    return sorted(found)


@pytest.mark.parametrize("k,bins", [(1, 16), (20, 1024)])
def test_same_as_plain_scores(spark, monkeypatch, k, bins):
    monkeypatch.setattr(nearest, "QUERIES_PER_BLOCK", 7)
    monkeypatch.setattr(nearest, "CANDIDATES_PER_BLOCK", 60)
    monkeypatch.setattr(nearest, "BINS", bins)
    rng = random.Random(1)
    common = [rng.gauss(0, 1) for _ in range(6)]
    rows = [(i, common if i % 3 == 0 else [rng.gauss(0, 1) for _ in range(6)]) for i in range(400)]
    rows += [(1000, None), (1001, [1.0, None]), (1020, [float("nan")]), (1040, [float("inf"), 1.0]), (1060, []),
             (1080, [2.0]), (40, common), (40, [0.5] * 9)]
    if k > 1:  # scores of more than 53 and of more than 62 bits
        rows += [(1100, [1e9, -1e9]), (1101, [3e8, 1e30]), (1120, [-1e25])]
    docs = spark.createDataFrame([(k, v, "x") for k, v in rows], "vec_id long, embedding array<double>, id string")
    assert sorted(tuple(r) for r in search(docs.repartition(5), k).collect()) == plain(rows, k)


def test_few_or_no_candidates(spark):
    docs = spark.createDataFrame([(0, [1.0]), (20, [-2.0]), (3, [0.0])], "vec_id long, embedding array<float>")
    assert sorted(tuple(r) for r in search(docs, 20).collect()) == [
        (0, 1, 3, 0), (0, 2, 20, -8192), (20, 1, 3, 0), (20, 2, 0, -8192)]
    assert search(docs.where("vec_id = 0"), 20).collect() == []
    assert search(docs.where("false"), 20).collect() == []
