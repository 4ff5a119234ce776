"""Places of pattern matches in texts, in code points, with SQL functions alone."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracelab.llm.templates import bind

# Matches are placed in runs of this many, since adding to one long array takes quadratic time.
RUN = 64
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def matches(text: Column, pattern: str | Column, kind: str, rank: int,
            valid: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost non-overlapping matches of a pattern as spans with an exclusive end.

    A text is split at the matches; the lengths of the parts between them and of the
    matches themselves add up to the places.  ``valid`` drops matches after the search, so
    a dropped one still keeps others from starting inside it.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern

    def shifted(span: Column, by: Column) -> Column:
        return F.struct((span["start"] + by).alias("start"), span["rank"].alias("rank"),
                        (span["end"] + by).alias("end"), span["kind"].alias("kind"), span["value"].alias("value"))

    def place(parts: Column) -> Column:
        def add(acc: Column, part: Column) -> Column:
            start = acc["at"] + F.length(part["gap"])
            end = start + F.length(part["value"])
            span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                            F.lit(kind).alias("kind"), part["value"].alias("value"))
            return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

        first = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
        runs = F.transform(F.sequence(F.lit(0), F.size(parts) - 1, F.lit(RUN)),
                           lambda i: F.aggregate(F.slice(parts, i + 1, RUN), first, add))

        def join(acc: Column, run: Column) -> Column:
            own = F.struct(acc["at"].alias("by"), run["spans"].alias("spans"))
            return F.struct((acc["at"] + run["at"]).alias("at"), F.concat(acc["runs"], F.array(own)).alias("runs"))

        none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<struct<by:int,spans:{SPAN}>>").alias("runs"))
        return F.flatten(F.aggregate(runs, none, join, lambda acc: F.transform(
            acc["runs"], lambda run: F.transform(run["spans"], lambda s: shifted(s, run["by"])))))

    found = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = bind(found, lambda f: F.transform(
        F.slice(F.split(text, pattern, -1), 1, F.size(f)),
        lambda gap, i: F.struct(gap.alias("gap"), F.get(f, i).alias("value"))))
    spans = bind(parts, place)
    if valid is not None:
        spans = F.filter(spans, lambda s: valid(s["value"]))
    return F.when(F.rlike(text, pattern), spans).otherwise(F.array().cast(SPAN))


def all_matches(text: Column, kinds: Mapping[str, tuple[str, Callable[[Column], Column] | None]]) -> Column:
    """Spans of several kinds, by start and then in the order of the kinds."""
    return F.array_sort(F.concat(*[matches(text, pattern, kind, rank, valid)
                                   for rank, (kind, (pattern, valid)) in enumerate(kinds.items())]))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets.

    ``spans`` are in order of start; where they overlap, the earlier one counts.
    """
    def step(acc: Column, s: Column) -> Column:
        kept = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        return F.when(s["start"] < acc["at"], acc).otherwise(F.struct(
            s["end"].alias("at"), F.concat(acc["out"], kept, F.lit("<"), s["kind"], F.lit(">")).alias("out")))

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, first, step, lambda acc: F.concat(
        acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
