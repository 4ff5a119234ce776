import random

import numpy as np

from tracelab.llm.decontamination import alignment, find_leaks


def brute_alignment(a, b):
    score = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            score[i][j] = max(0, score[i - 1][j - 1] + (1 if x == y else -1), score[i - 1][j] - 1, score[i][j - 1] - 1)
    return max(map(max, score))


def test_alignment_matches_the_plain_table():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = (rng.integers(0, 4, rng.integers(1, 30)) for _ in range(2))
        assert alignment(a, b)[0] == brute_alignment(a, b)


def test_copies_and_edited_copies_are_found(spark):
    pick = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(pick.choices(words, k=40))) for i in range(12)] + [(50, None), (51, "two words")]
    docs, want = [(None, None), (900, ""), (901, "two words")], {}
    for i in range(60):
        text = pick.choices(words, k=300)
        if i < 24:
            item = items[i % 12][1].upper().split()
            if i >= 12:     # every seventh word replaced, one left out, one added
                item = ["changed" if k % 7 == 3 else w for k, w in enumerate(item)]
                item = item[:20] + item[21:30] + ["added"] + item[30:]
            text[100:100] = item
            want[i] = i % 12
        docs.append((i, " ".join(text)))
    docs.append(docs[3])
    df = spark.createDataFrame([(k, t, 0) for k, t in docs], "doc_id long, text string, score int")
    found = find_leaks(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: r.item_id for r in found} == want and len(found) == len(want)
    for r in found:
        assert r.score == 1 if r.doc_id < 12 else 0.5 <= r.score < 1
        assert r.first_word <= 100 and r.last_word >= 135


def test_leaks_repeated_often_are_found(spark):
    pick = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    items = [pick.sample(words, 39) for _ in range(3)]
    leaks = [items[0][:20], ["changed" if k % 7 == 3 else w for k, w in enumerate(items[1])], items[2]]
    docs = [(i, " ".join(pick.choices(words, k=80) + leaks[i % 3] + pick.choices(words, k=80)))
            for i in range(120)]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
        [(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i % 3) for i in range(120)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words that are long enough")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words that are long enough")], "item_id long, text string")
    assert find_leaks(docs.where("false"), items).count() == 0
    assert find_leaks(docs, items.where("false")).count() == 0
    assert find_leaks(docs, items).count() == 1
