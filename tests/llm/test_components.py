import random

from tracelab.llm.components import connected_components


def brute(links):
    lowest = {n: n for a, b in links for n in (a, b)}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def test_smallest_reachable_node(spark):
    pick = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(500, i) for i in range(480, 530) if i != 500]
    scattered = [(pick.randrange(1000, 1100), pick.randrange(1000, 1100)) for _ in range(60)]
    links = [(a, b) for a, b in chain + star + scattered + star[:5] if a != b]
    odd = [(7, 7), (None, 3), (4, None)]
    got = connected_components(spark.createDataFrame(links + odd, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == brute(links)
    assert len(got) == len(brute(links))


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
