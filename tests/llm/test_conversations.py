"""Conversation repair against a search through all edits.  All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from tracelab.llm import conversations

COLUMNS = "conv_id long, turn long, role string, text string"


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        ends = re.findall("[^\x20\x09-\x0d]", text)
        found.append("blank" if not ends else "duplicate" if (role, text) in seen
                     else "truncated" if ends[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows):
    """Dijkstra over (rows used, roles so far modulo pairs), with costs and audits as plain values."""
    marks = faults(rows)
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, out = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(f"{r}:{t}" for r, t in out)
        if (at, roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((at, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", at, roles + role[0], (*out, (role, ""))))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles, out))
            if marks[at] not in ("blank", "duplicate"):
                more = marks[at] == "truncated"
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, roles + (role[:1] or "?"), (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + more, audit + "R", at + 1, roles + new[0], (*out, (new, text))))


def summary(rows):
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r))
    turns = {t for t, _, _ in rows if t is not None}
    marks = faults(rows)
    cost, audit, text = cheapest(rows)
    initials = [r[:1] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *[marks.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256(text.encode()).hexdigest())


def odd_conversations(n):
    rng = random.Random(7)
    roles = ["user", "assistant"] * 6 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?  \n", "And then", "", None, " \t", "Été.", "x. y"]
    return {i: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts) if rng.random() < .5 else f"{j}.")
                for j in range(rng.randrange(1, 10))] for i in range(n)}


def test_same_as_search_through_all_edits(spark, monkeypatch):
    monkeypatch.setattr(conversations, "TURNS_PER_STEP", 3)
    given = odd_conversations(400)
    rows = [(i, *r, "x") for i, turns in given.items() for r in turns]
    turns = spark.createDataFrame(rows, COLUMNS + ", edit string").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in conversations.repair_summary(turns).collect()}
    assert got == {i: summary(turns) for i, turns in given.items()}
    lines = {}
    for r in conversations.repaired_turns(turns).orderBy("conv_id", "position").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for i, row in got.items():
        assert hashlib.sha256("\n".join(lines.get(i, [])).encode()).hexdigest() == row[-1]


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert conversations.repair_summary(none).collect() == []
    assert conversations.repaired_turns(none).collect() == []
    ids = spark.createDataFrame([(1,), (1,), (2,)], "conv_id long")
    turns = spark.createDataFrame([(2, 0, "user", "Hi."), (2, 1, "assistant", "Hello.")], COLUMNS)
    got = {r[0]: tuple(r[1:]) for r in conversations.repair_summary(turns, ids).collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got[2][5:7] == (0, "KK")


def test_long_conversation_and_long_turn(spark):
    """Sound but for one long turn that is cut short and one that is missing."""
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(30_000)]
    rows[500] = (1, 500, "user", "word " * 400_000)
    del rows[20_000]
    got = conversations.repair_summary(spark.createDataFrame(rows, COLUMNS)).first()
    assert (got.gaps, got.truncated, got.illegal, got.cost) == (1, 1, 1, 3)
    assert got.audit == "K" * 20_000 + "I" + "K" * 9_999
