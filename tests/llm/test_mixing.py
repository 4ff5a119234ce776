import pytest

from tracelab.llm.mixing import mix_sources


def brute_targets(sizes):
    """Share out the total by weight again and again until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > 3 * sizes[s]}
        if not over:
            target |= {s: left * weight[s] / total for s in free}
            break
        for s in over:
            target[s] = 3.0 * sizes[s]
        free -= over
        left -= sum(target[s] for s in over)
    return target


def test_mix(spark):
    rows = [(i, "word " * (1 + i % 50), f"s{i % 7}" if i % 11 else None, "x") for i in range(4000)]
    rows += [(5000, None, "s1", "x"), (5001, "", "empty", "x"), (None, "a b", "é", "x"), (7, "word " * 8, "s0", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    got = mix_sources(df).collect()
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for r in got:
        assert r.size == len((r.text or "").split()) and 0 <= r.taken <= 3 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
    want = brute_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 30 for s in sizes)
    again = {(r.doc_id, r.text): r.taken for r in mix_sources(df.repartition(5)).collect()}
    assert again == {(r.doc_id, r.text): r.taken for r in got}


def test_no_words_and_no_rows(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")
    assert [(r.size, r.target, r.taken) for r in mix_sources(df).collect()] == [(0, 0.0, 0)] * 2
    assert mix_sources(df.where("false")).count() == 0
