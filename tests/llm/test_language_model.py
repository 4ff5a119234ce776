import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tracelab.llm.language_model import score_texts


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text)) + [None]


def test_scores(spark, sf001):
    rows = [(r.doc_id, r.text) for r in
            spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    rows += [(5000, None), (5001, ""), (5002, "unheard-of unheard-of"), (5003, " A a\n")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10)) == 0
    got = {r.doc_id: r for r in score_texts(df, held).collect()}

    out = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 10 == 0}
    counts = Counter(t for i, text in rows if i not in out for t in tokens(text))
    total = sum(counts.values())
    below = total + 0.1 * (len(counts) + 1)
    assert len(got) == len(rows)
    for i, text in rows:
        own, r = tokens(text), got[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (i in out, len(own), total)
        assert r.n_known == sum(counts[t] > 0 for t in own)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / below) for t in own))
        assert r.score < 0
    # The context must help on texts that were not learned from.
    assert sum(got[i].score for i in out) > sum(got[i].base_score for i in out)


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "some words"), (None, None)], "doc_id long, text string")
    rows = score_texts(df, F.lit(True)).collect()
    assert len(rows) == 2 and all(r.n_known == r.train_tokens == 0 for r in rows)
    assert score_texts(df.where("false"), F.lit(False)).count() == 0
