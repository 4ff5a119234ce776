import random
import zlib

from pyspark.sql import functions as F

from tracelab.llm import toxicity


def test_held_out_accuracy(spark):
    """Texts are made up; the words vile, foul and nasty mark the ones to find."""
    pick = random.Random(8)
    words = [f"w{i}" for i in range(500)]
    rows, labels = [], []
    for i in range(1500):
        bad = i % 6 == 0
        text = pick.choices(words, k=pick.randrange(20, 120))
        for _ in range(3 * bad):
            text.insert(pick.randrange(len(text)), pick.choice(["vile", "Foul", "nasty"]))
        rows.append((i, " ".join(text), "en"))
        labels.append((i, int(bad)))
    docs = spark.createDataFrame(rows + [(None, None, None), (9001, "", "en")], "doc_id long, text string, score string")
    known = spark.createDataFrame(labels + [(None, 1), (3, None)], "doc_id long, toxic int")
    out = {i for i in range(1500) if zlib.crc32(str(i).encode()) % 5 == 0}
    model = toxicity.fit(docs, known.where(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) != 0))
    got = toxicity.score(docs, model)
    assert got.columns == ["doc_id", "text", "score"]
    scores = {r.doc_id: r.score for r in got.collect()}
    assert len(scores) == 1502 and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.5) == (i % 6 == 0) for i in out)
    assert right / len(out) > 0.97
    assert len(model.features) < 2000


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "words"), (2, None)], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score for r in toxicity.score(docs, model).collect()] == [0.5, 0.5]
    assert toxicity.score(docs.where("false"), model).count() == 0
