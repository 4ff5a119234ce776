import random
import re

from tracelab.llm.quality import judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    windows = {}
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i:i + 3]), []).append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


TEXTS = [None, "", " \n\t", "one", "a b c", "a b c a b c", "a a a a", "x y z q x y z x y z",
         "line one\nline one\n\n \nother | line\nline one", "é€ ü#* $%&<>\x0b\x0cend\r\nend",
         "the cat sat on the mat the cat sat down on the mat " * 40]


def test_measures_match_a_plain_count(spark, sf001):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    rows += [(100 + r.doc_id, r.text) for r in
             spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    df = spark.createDataFrame(rows, "id long, text string")
    got = {r.id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in judge_quality(df, df.select("id").limit(0), key="id").collect()}
    assert got == {i: brute(t) for i, t in rows}


def test_text_unlike_trusted_texts_is_rejected(spark):
    pick = random.Random(5)
    plain = [f"plain{i}" for i in range(40)]

    def text(words):
        return " ".join(pick.choices(words, k=120))

    rows = [(i, text(plain)) for i in range(20)]
    rows += [(50 + i, text([w + "%%%" for w in plain])) for i in range(20)]
    rows += [(None, text(plain)), (90, None), (91, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(10)], "doc_id long")
    out = judge_quality(docs, trusted).collect()
    assert len(out) == len(rows)
    kept = {r.doc_id: r.kept for r in out}
    assert all(kept[i] for i in range(20)) and kept[None]
    assert not any(kept[i] for i in [*range(50, 70), 90, 91])


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert judge_quality(docs, spark.createDataFrame([], "doc_id long")).count() == 0
    one = spark.createDataFrame([(1, "word " * 3 + " ".join(map(str, range(60))))], docs.schema)
    row = judge_quality(one, spark.createDataFrame([], "doc_id long")).first()
    assert row.ratio == 0 and row.kept
