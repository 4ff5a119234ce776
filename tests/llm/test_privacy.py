import re

from pyspark.sql import functions as F

from tracelab.llm import privacy, spans

# All addresses and numbers below are made up for these tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [2 * int(d) if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else False,
            "card": 12 <= len(digits) <= 19 and luhn(digits),
            "phone": 9 <= len(digits) <= 15}[kind]


def brute(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text or "")
                  if valid(kind, m[0])]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


TEXTS = [None, "", "none", "a@b.com_c@d.com x@y", "é€𝄞 me.you+tag@mail.example.org.", "1.2.3.4.5.6.7.8",
         "999.1.1.1 01.002.0255.4 300.2.2.2", "4111 1111 1111 1111", "4111-1111-1111-1112 79927398713",
         "+1 (582) 555-8400, +44 20 7946 0958", "+1 (582) 555-8400 4111111111111111", "a" * 50_000 + "@x.org",
         "1" * 30_000, "." * 10_000, "a@b.c.d.e@f.g", "+12 3"]


def test_entities_match_python(spark, sf001):
    rows = list(enumerate(TEXTS)) + [(100 + r.doc_id, r.text) for r in spark.read.parquet(
        f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.s for r in privacy.find_private(df).select(
        "doc_id", spans.listed(F.col("known")).alias("s")).collect()}
    assert got == {i: brute(t) for i, t in rows}


def test_a_word_that_always_stands_by_an_address_is_reported(spark):
    filler = ["north", "river", "table", "lamp", "garden", "paper", "window", "stone", "cloud"]

    def text(i, middle):
        own = " ".join(f"{filler[(i * 3 + k * k) % 9]}{chr(97 + (i + k) % 26)}x" for k in range(40))
        return f"{own} please {middle} please {own[::-1]}"

    rows = [(i, text(i, "ask Zebulon at zeb@mail.example.org")) for i in range(6)]
    rows += [(100 + i, text(i + 7, "ask someone at home")) for i in range(60)]
    # The name is marked far from the address and in texts without it, but not inside other words.
    rows[0] = (0, rows[0][1] + " and" * 40 + " ZEBULON left, Zebulonia stayed")
    rows.append((50, "Once more, Zebulon."))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = privacy.find_private(df)
    clean = {r.doc_id: r.text for r in privacy.sanitise(df, found).collect()}
    assert len(clean) == len(rows)
    assert clean[0].endswith(" <term> left, Zebulonia stayed") and clean[50] == "Once more, <term>."
    for i in range(1, 6):
        assert "please ask <term>" in clean[i] and "<email>" in clean[i] and "Zebulon" not in clean[i]
    assert all(clean[i] == t for i, t in rows if i >= 100)


def test_empty_table(spark):
    assert privacy.find_private(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_texts_with_many_entities(spark):
    rows = [(1, "me@mail.example.org, 10.0.0.1 " * 5_000), (2, "1.2." * 20_000), (3, "+1 (" * 100_000),
            (4, "4 " * 150_000), (5, "a." * 150_000 + "@x")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.n for r in privacy.find_private(df).select("doc_id", F.size("known").alias("n")).collect()}
    assert found == {1: 10_000, 2: 10_000, 3: 0, 4: 0, 5: 0}
