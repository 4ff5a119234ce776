import random

from tracelab.llm.templates import drop_recurring_lines


def test_recurring_lines_go_and_copies_stay(spark):
    pick = random.Random(6)
    words = [f"{a}{b}" for a in "bcdfghjk" for b in ("amo", "elu", "iro", "ota", "usi", "aner", "olin")]

    def prose(lines):
        return [" ".join(pick.choices(words, k=pick.randrange(8, 30))) + "." for _ in range(lines)]

    notice = "This page was printed by the example library of made up texts."
    rows, own = [], {}
    for i in range(40):
        own[i] = prose(6)
        text = list(own[i])
        if i % 2:
            text.insert(3, notice)
        if i % 4 == 1:      # one template whose number and name vary
            text.append(f"Posted on day {i} of the month by {words[i]} under the usual terms of use.")
        rows.append((i, "\n".join(text), 5))
    copied = prose(8)
    for i in range(100, 130):       # near copies of one document repeat all its lines
        text = list(copied)
        text[i % 8] = text[i % 8].replace("amo", "ama", 1)
        rows.append((i, "\n".join(text), 5))
    rows += [(200, None, 5), (201, "", 5), (None, notice, 5), (202, "Yes.\nNo.\n\nYes.", 5), (203, "Yes.\nNo.", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_dropped int")
    got = {r.doc_id: r for r in drop_recurring_lines(df).collect()}
    assert len(got) == len(rows)
    for i in range(40):
        assert got[i].text == "\n".join(own[i])
        assert got[i].n_dropped == (i % 2) + (i % 4 == 1)
    before = {i: t for i, t, _ in rows}
    assert all(got[i].text == before[i] and got[i].n_dropped == 0 for i in [*range(100, 130), 200, 201, 202, 203])
    assert got[None].text == ""


def test_copies_and_long_passages_do_not_shield_boilerplate(spark):
    pick = random.Random(8)

    def letters(lines):
        return [" ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(15)) + "." for _ in range(lines)]

    notice, passage, copied = letters(1), letters(8), letters(9)
    own = {i: letters(3) for i in range(30)}
    rows = [(i, "\n".join((notice if i < 10 else passage) + own[i])) for i in own]
    rows += [(i, "\n".join(copied + notice)) for i in range(100, 140)]
    got = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {
        i: "\n".join(own.get(i, copied)) for i, _ in rows}


def test_empty_table(spark):
    assert drop_recurring_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
