"""Decoding of packed game states into typed columns.

A state is ``phase#slots#news``.  Slots are eight ``;``-ended tokens for r1, r2, r3,
r4, r5, r6, r8 and ext (there is no r7).  A token is a bare word such as ``None`` or
``code!human*green*fossil`` with an optional ``!variant``.  News is
``[visualized]*[appeared]``.  Every field is a Spark expression over split arrays,
so decoding is a projection: no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelab.functions.scalars import recode, sql_text, to_number_sql
from tracelab.runtime import bounded_rows

# Slot order inside the packed state, and the fields each slot keeps.
SLOT_LAYOUT: dict[str, tuple[str, ...]] = {
    "r1": ("install", "variant", "human", "green", "fossil"),
    "r2": ("install", "variant", "human", "green", "fossil"),
    "r3": ("install", "variant", "human", "green", "fossil"),
    "r4": ("install", "variant", "human", "green", "fossil"),
    "r5": ("install", "human", "green", "fossil"),
    "r6": ("install", "human", "green", "fossil"),
    "r8": ("install", "human", "green", "fossil"),
    "ext": ("install", "human"),
}

# Phase digit of the packed state and its label.
PHASE_LABELS = {"0": "I", "1": "II"}

ENERGY_INDEX = {"human": 0, "green": 1, "fossil": 2}


def slot_columns(layout: Mapping[str, Sequence[str]] = SLOT_LAYOUT) -> list[str]:
    """Names of the decoded slot columns, ``s_<slot>_<field>``, in layout order."""
    return [f"s_{slot}_{field}" for slot, fields in layout.items() for field in fields]


def facility_names(codes: DataFrame, max_entries: int = 10_000) -> dict[str, str]:
    """Code text to facility name, from the fixed code dictionary (size-checked)."""
    rows = bounded_rows(codes.select("code", "name"), max_entries, "facility_codes")
    return {str(r["code"]): r["name"] for r in sorted(rows, key=lambda r: r["code"])
            if r["code"] is not None}


def _map_sql(names: Mapping[str, str]) -> str:
    if not names:
        return "CAST(map() AS MAP<STRING,STRING>)"
    return "map(" + ", ".join(f"{sql_text(k)}, {sql_text(v)}" for k, v in names.items()) + ")"


def envelope(value: Column) -> tuple[Column, Column, Column]:
    """Phase, slots and news pieces of a packed state; missing pieces are null."""
    parts = F.split(value, "#")
    return F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)


def phase_label(raw: Column) -> Column:
    """``0`` becomes ``I`` and ``1`` becomes ``II``; other text is kept."""
    return recode(raw, PHASE_LABELS)


def decode_state_columns(df: DataFrame, state: str, codes: Mapping[str, str],
                         layout: Mapping[str, Sequence[str]] = SLOT_LAYOUT) -> DataFrame:
    """Add the decoded phase, slot and news columns of the packed state in ``state``.

    Decoding runs in three projections, so each split is computed once per row:
    pieces of the state, pieces of every slot token, then the typed fields.  Without
    ``!`` a token is the install and every other field is null.  Otherwise the install
    is the text before the first ``!`` (a listed code becomes its name), the variant
    is the third ``!`` piece (empty text when absent) and the energies are the first
    three ``*`` pieces of the second ``!`` piece, null when it has no ``*`` or a piece
    is not a number.  Missing tokens give nulls; extra tokens are ignored.
    ``codes`` maps code text to facility name.
    """
    base = [f"`{c}`" for c in df.columns]
    n = len(layout)
    stage1 = df.selectExpr(
        "*", f"get(split(`{state}`, '#'), 0) AS __dec_phase",
        f"get(split(get(split(`{state}`, '#'), 2), '[*]'), 0) AS news_visualized",
        f"get(split(get(split(`{state}`, '#'), 2), '[*]'), 1) AS news_appeared",
        f"split(get(split(`{state}`, '#'), 1), ';') AS __toks")
    stage2 = stage1.selectExpr(
        "*", *[f"get(__toks, {i}) AS __tok{i}" for i in range(n)],
        *[f"split(get(__toks, {i}), '!') AS __pc{i}" for i in range(n)])
    stage3 = stage2.selectExpr(
        "*", *[f"split(get(__pc{i}, 1), '[*]') AS __am{i}" for i in range(n)])
    code_map = _map_sql(codes)
    phase_sql = ("CASE WHEN __dec_phase = '0' THEN 'I' WHEN __dec_phase = '1' THEN 'II' "
                 "ELSE __dec_phase END AS phase")
    fields = []
    for i, (slot, names) in enumerate(layout.items()):
        bang = f"instr(__tok{i}, '!') > 0"
        star = f"instr(get(__pc{i}, 1), '*') > 0"
        for field in names:
            if field == "install":
                code = f"get(__pc{i}, 0)"
                sql = (f"CASE WHEN {bang} THEN coalesce(try_element_at({code_map}, {code}), {code}) "
                       f"ELSE __tok{i} END")
            elif field == "variant":
                sql = f"CASE WHEN {bang} THEN coalesce(get(__pc{i}, 2), '') END"
            else:
                amount = to_number_sql(f"get(__am{i}, {ENERGY_INDEX[field]})")
                sql = f"CASE WHEN {bang} AND {star} THEN {amount} END"
            fields.append(f"{sql} AS s_{slot}_{field}")
    return stage3.selectExpr(*base, phase_sql, *fields, "news_visualized", "news_appeared")


def decode_states(df: DataFrame, codes: Mapping[str, str], value: str = "value",
                  keep: Sequence[str] = ("seq", "session_id"),
                  layout: Mapping[str, Sequence[str]] = SLOT_LAYOUT) -> DataFrame:
    """Decode ``value`` into phase, the slot columns and the two news lists."""
    return decode_state_columns(df.select(*keep, value), value, codes, layout).drop(value)


# Reasons a state record does not decode cleanly.
MALFORMED_REASONS = ("null_value", "bad_phase", "slot_count", "bad_energy", "unknown_code",
                     "missing_news")


def malformed_reasons(value: Column, code_texts: Column, slot_count: int = 8) -> Column:
    """An array of the reasons that apply to one packed state.

    ``code_texts`` is an array literal of the listed codes as text.
    """
    phase, slots, news = envelope(value)
    tokens = F.split(slots, ";")
    n_tokens = F.size(tokens)
    # Exactly eight tokens each ended by ';': nine pieces with an empty last one.
    count_ok = (n_tokens == slot_count + 1) & (F.get(tokens, slot_count) == "")
    listed = F.slice(tokens, 1, slot_count)
    occupied = F.filter(listed, lambda t: F.instr(t, "!") > 0)
    whole = r"^[0-9]+$"

    def energy_bad(t):
        energy = F.get(F.split(t, "!"), 1)
        parts = F.split(energy, r"\*")
        return (F.instr(F.coalesce(energy, F.lit("")), "*") == 0) | F.exists(
            parts, lambda p: ~p.rlike(whole))

    bad_energy = F.exists(occupied, energy_bad)
    unknown = F.exists(occupied, lambda t: ~F.array_contains(code_texts, F.get(F.split(t, "!"), 0)))
    reasons = F.array(
        F.when(value.isNull(), F.lit("null_value")),
        F.when(value.isNotNull() & ~F.coalesce(phase.isin("0", "1"), F.lit(False)),
               F.lit("bad_phase")),
        F.when(value.isNotNull() & ~F.coalesce(count_ok, F.lit(False)), F.lit("slot_count")),
        F.when(value.isNotNull() & F.coalesce(bad_energy, F.lit(False)), F.lit("bad_energy")),
        F.when(value.isNotNull() & F.coalesce(unknown, F.lit(False)), F.lit("unknown_code")),
        F.when(value.isNotNull() & (news.isNull() | (F.instr(F.coalesce(news, F.lit("")), "*") == 0)),
               F.lit("missing_news")),
    )
    return F.filter(reasons, lambda r: r.isNotNull())
