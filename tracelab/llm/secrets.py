"""Secrets in texts: known formats, and strings whose characters look random.

Known formats are found by pattern.  Other secrets are told by Shannon entropy: a window
slides over every long string of code characters, the counts of its characters change by
one that enters and one that leaves, and the string is reported when its densest window
reaches the limit of its character class.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelab.llm.spans import SPAN, all_matches, matches
from tracelab.llm.templates import bind

_ASSIGNED = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
             r"([A-Za-z0-9+/_.=-]+)")

# Known formats in the order in which spans that start together are listed.
KNOWN = {
    "assign": (_ASSIGNED, lambda m: F.length(F.regexp_extract(m, _ASSIGNED, 1)) >= 12),
    "access": ("AKIA[A-Z0-9]+", lambda m: F.length(m) >= 18),
    # A run of hex digits is matched whole, so the length can be part of the pattern.
    "hex": ("[0-9a-f]{16,}", None),
}

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Bits per character from which a window looks random, by the characters of the string.
LIMITS = {r"^[0-9a-fA-F]+$": 3.0, r"^[A-Za-z0-9]+$": 3.6, "": 3.8}
# Strings that are long or dense without being secret: without both letters and digits,
# UUIDs, and dates with times.  Paths and names made of plain words are told by their parts.
ALLOWED = (r"^[^0-9]+$", r"^[^A-Za-z]+$",
           r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           r"^[0-9]{4}-?[0-9]{2}-?[0-9]{2}[T_-]")


def _plain_parts(value: Column) -> Column:
    """Whether a string is made of words, each with up to four digits, between separators.

    The parts are tested one by one: a single pattern with a repeated group needs a stack
    as deep as the string has parts.
    """
    parts = F.split(value, "[/_=+-]+")
    return ((F.size(parts) > 1) & F.element_at(parts, -1).rlike("^[A-Za-z]*[0-9]{0,4}$")
            & F.forall(F.slice(parts, 1, F.size(parts) - 1), lambda part: part.rlike("^[A-Za-z]+[0-9]{0,4}$")))


def densest_window(value: Column) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of an ASCII string.

    With n characters in the window and c of each kind, entropy is log2(n) - sum(c * log2(c)) / n.
    The sum changes only by the character that enters and the one that leaves.
    """
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 1)])

    def slide(codes: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            new, old = F.get(codes, i), F.coalesce(F.get(codes, i - WINDOW), F.lit(-1))
            n_new, n_old = F.get(acc["counts"], new), F.get(acc["counts"], old)
            change = F.when(new == old, F.lit(0.0)).otherwise(
                F.get(weight, n_new + 1) - F.get(weight, n_new)
                + F.coalesce(F.get(weight, n_old - 1) - F.get(weight, n_old), F.lit(0.0)))
            counts = F.transform(acc["counts"], lambda c, k: c + F.when(k == new, 1).otherwise(0)
                                 - F.when(k == old, 1).otherwise(0))
            total = acc["total"] + change
            least = F.when(i < WINDOW - 1, acc["least"]).otherwise(F.least(acc["least"], total))
            return F.struct(counts.alias("counts"), total.alias("total"), least.alias("least"))

        first = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"),
                         F.lit(1e9).alias("least"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), first, step,
                           lambda acc: math.log2(WINDOW) - acc["least"] / WINDOW)

    codes = F.transform(F.sequence(F.lit(1), F.length(value)),
                        lambda i: F.ascii(F.substring(value, i, F.lit(1))))
    return bind(codes, slide)


def _looks_random(value: Column) -> Column:
    allowed = _plain_parts(value)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    limit = F.lit(None).cast("double")
    for pattern, bits in reversed(LIMITS.items()):
        limit = F.when(value.rlike(pattern), bits).otherwise(limit)
    return F.when(allowed, False).otherwise(densest_window(value) >= limit)


def find_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """Documents with ``known`` and ``secrets``, arrays of spans.

    ``known`` holds the matches of known formats, by start and then in the order of
    :data:`KNOWN`; ``secrets`` adds random-looking strings (kind ``entropy``) that no known
    match touches.  Spans count code points from 0 and exclude their end.  Null and empty
    texts have none.  Columns with the names of added ones are replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    found = documents.withColumn("known", all_matches(value, KNOWN))
    dense = matches(value, CANDIDATE, "entropy", len(KNOWN), _looks_random)
    fresh = F.filter(dense, lambda s: ~F.exists("known", lambda k: (
        k["start"] < s["end"]) & (s["start"] < k["end"])))
    return found.withColumn("secrets", F.array_sort(F.concat(F.col("known"), fresh.cast(SPAN))))
