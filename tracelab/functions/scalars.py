"""Scalar column functions used inside the table jobs.

All are built from Spark SQL built-ins so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent ("1e3").
# Comma decimals ("1,25"), words ("NaN", "n/a") and symbols ("-", "∞") do not match.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_text(value: str) -> str:
    """A Spark SQL string literal holding ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_number_sql(expr: str) -> str:
    """SQL text of :func:`to_number` applied to the SQL expression ``expr``."""
    t = f"trim({expr})"
    return (f"(CASE WHEN {t} RLIKE {sql_text(DECIMAL_TEXT)} AND "
            f"abs(try_cast({t} AS DOUBLE)) < CAST('Infinity' AS DOUBLE) "
            f"THEN try_cast({t} AS DOUBLE) END)")


def to_number(c) -> Column:
    """Read number text as a double; junk, empty, NaN and infinite values give null.

    Surrounding spaces are ignored.  Only plain decimal text is accepted, so the
    result does not depend on the JVM's more permissive float parser.
    """
    if isinstance(c, str):
        return F.expr(to_number_sql(f"`{c}`"))
    text = F.trim(c)
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def round_even(c, digits: int) -> Column:
    """Round half to even at ``digits`` places, as ``numpy.round`` does.

    ``rint`` works on the binary value of ``x * 10**digits``, so 0.125 gives 0.12.
    Adding 0.0 turns a negative zero into zero.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def recode(c, mapping: Mapping[str, str] | Column) -> Column:
    """Replace values found in ``mapping``; other values, such as ``None`` text, pass through."""
    if isinstance(mapping, Column):
        table = mapping
    else:
        pairs = []
        for key, value in mapping.items():
            pairs += [F.lit(key), F.lit(value)]
        table = F.create_map(*pairs)
    col = _col(c)
    return F.coalesce(F.try_element_at(table, col), col)


def matches(c, pattern, ignore_case: bool = False) -> Column:
    """Regular-expression test that is false, not null, for null input."""
    pat = F.lit(pattern) if isinstance(pattern, str) else pattern
    if ignore_case:
        pat = F.concat(F.lit("(?i)"), pat)
    return F.coalesce(F.regexp_like(_col(c), pat), F.lit(False))


def short_id(c, head: int = 2, tail: int = 2) -> Column:
    """A short display label: the first ``head`` and last ``tail`` characters."""
    col = _col(c)
    return F.concat(F.substring(col, 1, head), F.substring(col, -tail, tail))


def epoch_seconds(date_col, time_col) -> Column:
    """Whole seconds since 1970-01-01 of a date plus an ``HH:mm:ss`` clock text.

    Invalid clock text gives null.  The arithmetic avoids time zones altogether.
    """
    t = _col(time_col)
    ok = t.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$")
    secs = (F.substring(t, 1, 2).cast("long") * 3600
            + F.substring(t, 4, 2).cast("long") * 60
            + F.substring(t, 7, 2).cast("long"))
    days = F.datediff(_col(date_col), F.lit("1970-01-01").cast("date")).cast("long")
    return F.when(ok, days * 86400 + secs)


def combine_date_time(date_col, time_col) -> Column:
    """A timestamp without zone from one column's date and another's clock text."""
    t = _col(time_col)
    ok = t.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$")
    d = _col(date_col)
    return F.when(ok, F.try_make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d),
        F.substring(t, 1, 2).cast("int"), F.substring(t, 4, 2).cast("int"),
        F.substring(t, 7, 2).cast("decimal(16,6)")))


def stamp_to_timestamp(c) -> Column:
    """Parse ``yyyyMMdd'T'HH:mm:ss`` text to a timestamp without zone; invalid text gives null."""
    s = _col(c)
    ok = s.rlike(r"^[0-9]{8}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$")
    parsed = F.try_make_timestamp_ntz(
        F.substring(s, 1, 4).cast("int"), F.substring(s, 5, 2).cast("int"),
        F.substring(s, 7, 2).cast("int"), F.substring(s, 10, 2).cast("int"),
        F.substring(s, 13, 2).cast("int"), F.substring(s, 16, 2).cast("decimal(16,6)"))
    return F.when(ok, parsed)


def stamp_epoch(c) -> Column:
    """Whole seconds since 1970 of ``yyyyMMdd'T'HH:mm:ss`` text; invalid text gives null."""
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", origin, stamp_to_timestamp(c))


