"""Repair of conversations whose turns are missing, blank, repeated, cut short or misattributed.

A sound conversation is empty or has an optional system turn and then user and assistant turns in
pairs.  Edits turn any list of turns into a sound one at the lowest cost:

======  ======  =====================================================
letter  cost    edit
======  ======  =====================================================
``K``   0       keep a turn
``R``   2       give a turn the user or assistant role that fits
``D``   3       delete a turn; required if it is blank or a duplicate
``I``   2       insert an empty user or assistant turn
======  ======  =====================================================

A turn that is cut short costs 1 more unless it is deleted.  A repair is one whole number: its
high digits are the cost, and each edit's letter has a digit of fixed width below, the first edit
in the highest place and zeros after the last one.  The smallest number is then the cheapest
repair, and the first in alphabetical order among equally cheap ones, so a shortest-path search
over plain integers decides everything.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tracelab.llm.words import WORD

LETTERS = "-DIKR"
DELETE, INSERT, KEEP, RELABEL = range(1, 5)
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, RELABEL: 2}
DIGIT = 3

# Which state follows when a turn of a role comes next.  0: nothing yet, 1: after the system
# turn, 2: after a user turn, 3: after an assistant turn.  A sound conversation ends in 0 or 3.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
FITTING = {0: "u", 1: "u", 2: "a", 3: "u"}
NAMES = {"u": "user", "a": "assistant"}

# From the cheapest state, any way on from another state can be copied with edits that cost at
# most this much more, so states further behind never win.
BEHIND = 5
TURNS_PER_STEP = 256

TURN = Callable[[str, str, str], None]


class _Search:
    """Shortest path through the edits of one conversation, turn after turn.

    ``edited(letter, role, text)`` is called for every edit once all repairs that can still win
    agree on it, so only the turns since then are held.
    """

    def __init__(self, edited: TURN) -> None:
        self.edited = edited
        self.turns: list[tuple[str, str]] = []
        self.places = 3 * TURNS_PER_STEP + 2
        # The best repair that leads to each state: its number and how many letters it has.
        self.best = {0: (0, 0)}
        self.settled = 0
        self.cost = 0

    def _with(self, repair: tuple[int, int], letter: int, extra: int = 0) -> tuple[int, int]:
        number, length = repair
        return (number + ((COSTS[letter] + extra) << (DIGIT * self.places))
                + (letter << (DIGIT * (self.places - 1 - length))), length + 1)

    def _insert(self) -> None:
        for _ in range(2):
            for state, repair in list(self.best.items()):
                to = NEXT[state, FITTING[state]]
                self.best[to] = min(self.best.get(to, (1 << (DIGIT * self.places + 60), 0)),
                                    self._with(repair, INSERT))

    def add(self, role: str, text: str, unfit: bool, cut: bool) -> None:
        """Add a turn; ``unfit`` turns must go, ``cut`` ones cost more when they stay."""
        self._insert()
        after: dict[int, tuple[int, int]] = {}
        for state, repair in self.best.items():
            ways = [(state, self._with(repair, DELETE))]
            if not unfit:
                ways.append((NEXT[state, FITTING[state]], self._with(repair, RELABEL, cut)))
                if (state, role[:1]) in NEXT:
                    ways.append((NEXT[state, role[:1]], self._with(repair, KEEP, cut)))
            for to, way in ways:
                if to not in after or way < after[to]:
                    after[to] = way
        limit = (min(after.values())[0] >> (DIGIT * self.places)) + BEHIND
        self.best = {s: r for s, r in after.items() if r[0] >> (DIGIT * self.places) <= limit}
        self.turns.append((role, text))
        if len(self.turns) % TURNS_PER_STEP == 0:
            self._agree()

    def _letters(self, repair: tuple[int, int]) -> list[int]:
        number, length = repair
        return [number >> (DIGIT * (self.places - 1 - i)) & 7 for i in range(length)]

    def _agree(self) -> None:
        """Carry out the edits that all live repairs start with and make room for more."""
        repairs = {state: self._letters(r) for state, r in self.best.items()}
        common = 0
        for letters in zip(*repairs.values()):
            if len(set(letters)) > 1:
                break
            common += 1
        self._edit(next(iter(repairs.values()))[:common])
        costs = {s: r[0] >> (DIGIT * self.places) for s, r in self.best.items()}
        self.places = max(map(len, repairs.values())) - common + 3 * TURNS_PER_STEP + 2
        least = min(costs.values())
        self.cost += least
        for state, letters in repairs.items():
            number = costs[state] - least
            for letter in letters[common:]:
                number = number << DIGIT | letter
            length = len(letters) - common
            self.best[state] = number << (DIGIT * (self.places - length)), length

    def _edit(self, letters: list[int]) -> None:
        used = 0
        for letter in letters:
            role, text = ("", "") if letter == INSERT else self.turns[used]
            used += letter != INSERT
            if letter in (INSERT, RELABEL):
                role = NAMES[FITTING[self.settled]]
            if letter != DELETE:
                self.settled = NEXT[self.settled, role[:1]]
            self.edited(LETTERS[letter], role, text)
        del self.turns[:used]

    def end(self) -> int:
        """Carry out the rest of the cheapest repair and return the whole cost."""
        self._insert()
        repair = min(self.best[s] for s in (0, 3) if s in self.best)
        self._edit(self._letters(repair))
        return self.cost + (repair[0] >> (DIGIT * self.places))


def mark_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` and each turn's first fault: ``blank``, ``duplicate`` (of an
    earlier turn's role and text), ``truncated`` (its last character other than white space is not
    ``. ! ?``) or null.  A null role or text counts as one space."""
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    ending = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text).select(
        "*", F.when(~F.col("text").rlike(WORD), "blank")
        .when(F.row_number().over(earlier) > 1, "duplicate")
        .when(~ending.isin(".", "!", "?"), "truncated").alias("fault"))


def _in_order(turns: DataFrame) -> DataFrame:
    """Marked turns with each conversation in one partition, by turn; equal turns by role and text."""
    return mark_faults(turns).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "text", F.asc_nulls_first("fault"))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(i).to_pylist() for i in range(batch.num_columns)))


def _in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    part: list[tuple] = []
    chars = 0
    for row in rows:
        part.append(row)
        chars += sum(len(x) for x in row if isinstance(x, str))
        if len(part) == size or chars > 1 << 24:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)],
                                             schema=schema)
            part, chars = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)],
                                         schema=schema)


def _schema(turns: DataFrame, columns: str) -> T.StructType:
    return T.StructType([T.StructField("conv_id", turns.schema["conv_id"].dataType)]
                        + T.StructType.fromDDL(columns).fields)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: ``conv_id, position`` (from 1)``, edit, role, text``.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored.  See
    :func:`repair_summary` for nulls, ties and repeated rows.
    """
    schema = _schema(turns, "position long, edit string, role string, text string")
    arrow = to_arrow_schema(schema)

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
            done: list[tuple[str, str, str]] = []
            search, position = _Search(lambda *edit: done.append(edit)), 0
            for _, _, role, text, fault in rows:
                search.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")
                kept = [e for e in done if e[0] != "D"]
                done.clear()
                yield from ((conv_id, position + i, *e) for i, e in enumerate(kept, 1))
                position += len(kept)
            search.end()
            yield from ((conv_id, position + i, *e) for i, e in enumerate((e for e in done if e[0] != "D"), 1))

    return _in_order(turns).mapInArrow(lambda batches: _in_batches(edits(batches), arrow), schema)


def repair_summary(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults and its cheapest repair.

    ``gaps``: turn numbers missing between the smallest and the largest; ``blank``, ``duplicate``
    and ``truncated``: turns by their first fault; ``illegal``: neighbours that cannot follow each
    other; ``cost`` and ``audit``: the repair and its edits' letters; ``repaired_sha256``: a hash
    of the repaired ``role:text`` lines.  Conversations listed in ``conversations`` (``conv_id``)
    without any turn are sound and empty.

    A null turn number comes first, a null role or text counts as one space, and rows of equal
    turn number are taken by role and text.  Turns are read in order and held only until their
    edit is settled, so a conversation of any length needs little memory; the hash runs over all
    of its text, so one task reads each conversation.  An empty table gives no rows.
    """
    schema = _schema(turns, "gaps long, blank long, duplicate long, truncated long, illegal long, "
                            "cost long, audit string, repaired_sha256 string")
    arrow = to_arrow_schema(schema)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
            audit: list[str] = []
            digest = hashlib.sha256()
            lines = 0

            def edited(letter: str, role: str, text: str) -> None:
                nonlocal lines
                audit.append(letter)
                if letter != "D":
                    digest.update(f"{chr(10) * (lines > 0)}{role}:{text}".encode())
                    lines += 1

            search = _Search(edited)
            faults = {"blank": 0, "duplicate": 0, "truncated": 0}
            gaps = illegal = 0
            last_turn = last_role = None
            for _, turn, role, text, fault in rows:
                if fault:
                    faults[fault] += 1
                if turn is not None:
                    gaps += max(0, turn - last_turn - 1) if last_turn is not None else 0
                    last_turn = turn
                illegal += last_role is not None and last_role + role[:1] not in ("su", "ua", "au")
                last_role = role[:1]
                search.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")
            cost = search.end()
            yield (conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest())

    found = _in_order(turns).mapInArrow(lambda batches: _in_batches(summaries(batches), arrow), schema)
    if conversations is None:
        return found
    every = conversations.select(F.col("conv_id").alias("_id")).distinct()
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return every.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"),
        *[F.coalesce(c, F.lit(empty.get(c, 0))).alias(c) for c in found.columns[1:]])
