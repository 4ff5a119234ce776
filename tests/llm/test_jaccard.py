import random
import re

import pytest
from pyspark.sql import functions as F

from tracelab.llm.components import connected_components
from tracelab.llm.jaccard import drop_similar, similar_texts


def shingle_set(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if len(words) < 4:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 4]) for i in range(len(words) - 3)}


def brute(rows):
    """Smallest key of every row's class by comparing all pairs, set sizes, and the classes."""
    sets = [shingle_set(t) for _, t in rows]
    group = list(range(len(rows)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                group[find(i)] = find(j)
    lowest = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            lowest[find(i)] = min(lowest.get(find(i), key), key)
    return [lowest.get(find(i)) for i in range(len(rows))], [len(s) for s in sets], [find(i) for i in range(len(rows))]


def corpus():
    pick = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    passage = pick.choices(words, k=40)
    rows = []
    for family in range(12):
        base = pick.choices(words, k=pick.choice([3, 5, 30, 60, 200])) + passage * (family % 3 == 0)
        for copy in range(pick.choice([1, 2, 9])):
            text = [w if pick.random() > 0.01 * copy else pick.choice(words) for w in base]
            rows.append((len(rows) + 1, " ".join(text)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "Same words"), (904, "same\twords"), (905, "a"),
             (None, rows[0][1]), (None, "only here and nowhere else at all"), (3, rows[2][1]), (3, "a"),
             (906, "the " * 3000), (907, "the " * 2000)]
    return rows


def test_classes_match_all_pairs(spark):
    rows = corpus()
    df = spark.createDataFrame([(i, k, t, "x") for i, (k, t) in enumerate(rows)],
                               "component long, doc_id long, text string, n string")
    classes, sizes, _ = brute(rows)
    got = similar_texts(df.repartition(3)).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == sorted(
        ((k, n, c) for (k, _), n, c in zip(rows, sizes, classes)), key=str)


def test_one_document_of_each_class_stays(spark):
    rows = corpus()
    df = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, row string")
    kept = drop_similar(df)
    assert kept.columns == df.columns
    left = [tuple(r)[:2] for r in kept.collect()]
    classes = dict(zip(rows, brute(rows)[2]))
    full = [classes[r] for r in left if shingle_set(r[1])]
    assert len(full) == len(set(full)) == len({c for r, c in classes.items() if shingle_set(r[1])})
    assert {900, 901, 902} <= {k for k, _ in left}


def test_a_text_that_extends_another_is_its_copy(spark):
    words = [f"w{i}" for i in range(103)]
    rows = [(1, " ".join(words[:93])), (2, " ".join(words))]
    for family in range(20):
        own = [f"f{family}x{i}" for i in range(130)]
        rows += [(len(rows) + 1, " ".join(own[:n])) for n in (130, 118, 112 - family)]
    got = similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [
        (k, c) for (k, _), c in zip(rows, brute(rows)[0])]


def test_empty_table(spark):
    assert similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_components_of_chains_and_stars(spark, seed):
    pick = random.Random(seed)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    links += [(200 + pick.randrange(30), 200 + pick.randrange(30)) for _ in range(25)]
    group = {n: n for link in links for n in link}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    linked = {n for a, b in links if a != b for n in (a, b)}
    df = spark.createDataFrame(links, "a long, b long").orderBy(F.rand(seed))
    assert {r.node: r.component for r in connected_components(df).collect()} == {n: group[n] for n in linked}
