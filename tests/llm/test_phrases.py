"""Collocations against a plain count of all phrases."""

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from tracelab.llm import phrases
from tracelab.llm.phrases import mine_phrases


def plain(rows, least, top, per):
    """All phrases counted in dictionaries, scored with whole numbers of any size."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for width in range(1, 6):
                for i in range(len(words) - width + 1):
                    counts[lang, tuple(words[i:i + width])] += 1
    often = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    held = {(lang, p[i:j]) for (lang, p), a in often.items() for i in range(len(p))
            for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= counts[lang, p[i:j]]}
    found = {}
    for (lang, p), a in often.items():
        if (lang, p) not in held:
            cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, k = min((per * a * totals[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), *cuts[k]))
    return {(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s)
            for lang, all_ in found.items() for i, (s, a, p, l, r) in enumerate(sorted(all_)[:top])}


@pytest.mark.parametrize("top", [3, 40, 100000])
def test_same_as_plain_counts(spark, top):
    rng = random.Random(top)
    vocabulary = [f"w{i}" for i in range(30)] + ["Été", "ÉTÉ", "the", "The", "x y"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    fixed = ["north sea oil rig north sea", "a b a b a b a b", "lone \t pair", "THE  quick brown fox jumps high"]
    rows = []
    for i in range(400):
        words = rng.choices(vocabulary, weights, k=rng.randrange(40))
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]) for w in words)
        rows.append((text + rng.choice(fixed) * (i % 3 == 0), rng.choice(["en", "fr", None, "und", ""])))
    rows += [(None, "en"), ("", "fr"), (" .,\n", "de"), ("solo", "it")] + [("same text again and again", "en")] * 30
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, n int")
    got = [tuple(r) for r in mine_phrases(docs.repartition(3), least=6, top=top).collect()]
    assert len(set(got)) == len(got) and set(got) == plain(rows, 6, top, 1000)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert mine_phrases(docs).collect() == []


def test_one_very_long_text(spark):
    docs = spark.createDataFrame([("red green blue. " * 300_000, "en")], "text string, lang string")
    got = [tuple(r) for r in mine_phrases(docs).collect()]
    assert got == [("en", 1, "red green blue", 300_000, 300_000, 300_000, 900_000, 3000)]


def test_scans_pass_over_phrases_with_a_rare_pair(spark, monkeypatch):
    # Made-up texts: frequent words in ever new order, and one phrase that recurs.
    rng = random.Random(5)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(60)], k=60)) + ". big red bus" for _ in range(100)]
    counted, count = [], phrases._summed

    def counting(found):
        counted.append(found.where("words > 1").count())
        return count(found)

    monkeypatch.setattr(phrases, "_summed", counting)
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")
    assert [r["phrase"] for r in mine_phrases(docs, least=50).collect()] == ["big red bus"]
    assert max(counted) < 50


def test_counting_many_words_takes_little_memory():
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(300)) for _ in range(500)] * 10
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    tracemalloc.start()
    n = 0
    for found in phrases._counted(iter([batch]), lambda block, langs: block.words_counted(langs)):
        n += sum(found["n"].to_pylist())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 1_500_000 and peak < 100 << 20
