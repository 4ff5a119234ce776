"""Carry-forward fills that stay balanced when one key holds a large share of rows.

A window partitioned by session sends each session to one task, so a session that
holds a third of the log would run in a single task.  Instead rows are cut into
ranges of the order column (``bucket_width`` consecutive order values).  Each
(key, range) is filled by a window of bounded size; the last value of every range,
a table with one row per range, is carried into the next range by a second, small
window; one equi-join on (key, range) brings the carry-in back.  The join reuses the
first window's partitioning, so the big side is shuffled once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20


def carry_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    heads: Mapping[str, tuple[Column, Column]] | None = None,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Fill each of ``columns`` down, then up, within ``keys`` in ``order``.

    Every row gets the latest non-null value at or before it; rows before the first
    non-null value take the first later one.  ``heads`` maps an output column name to
    ``(condition, value)``: the value on the first row, in order, where the condition
    holds (null when no row qualifies), repeated on every row of the key.  With no
    ``keys`` the fill runs over the whole table.  Null keys form a group of their own.
    """
    heads = dict(heads or {})
    bucket = "__fill_bucket"
    key_cols, extra = [], []
    for i, k in enumerate(keys):
        extra += [F.col(k).isNull().alias(f"__fk_null{i}"),
                  F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"__fk_val{i}")]
        key_cols += [f"__fk_null{i}", f"__fk_val{i}"]
    extra.append(F.floor(F.col(order) / F.lit(bucket_width)).cast("long").alias(bucket))
    extra += [F.when(cond, F.struct(F.col(order).alias("o"), value.alias("v"))).alias(f"__fh_{name}")
              for name, (cond, value) in heads.items()]
    staged = df.select("*", *extra)

    part = key_cols + [bucket]
    in_range = (Window.partitionBy(*part).orderBy(order)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = staged.select(
        "*", *[F.last(c, ignorenulls=True).over(in_range).alias(f"__fd_{i}")
               for i, c in enumerate(columns)])

    aggs = []
    for i, c in enumerate(columns):
        marked = F.when(F.col(c).isNotNull(), F.col(order))
        aggs += [F.max_by(c, marked).alias(f"__ft_{i}"), F.min_by(c, marked).alias(f"__fu_{i}")]
    aggs += [F.min(f"__fh_{name}").alias(f"__fm_{name}") for name in heads]
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("__fn")]
    ranges = staged.groupBy(*part).agg(*aggs)

    across = Window.partitionBy(*key_cols).orderBy(bucket) if key_cols else Window.orderBy(bucket)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    whole = across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = ranges.select(
        *[F.col(c).alias(f"__fr{c}") for c in part],
        *[F.last(f"__ft_{i}", ignorenulls=True).over(before).alias(f"__fi_{i}")
          for i in range(len(columns))],
        *[F.first(f"__fu_{i}", ignorenulls=True).over(whole).alias(f"__fv_{i}")
          for i in range(len(columns))],
        *[F.min(f"__fm_{name}").over(whole).alias(f"__fw_{name}") for name in heads],
    )

    cond = [local[c] == carry[f"__fr{c}"] for c in part]
    joined = local.join(carry, cond, "inner")
    out = []
    filled = {c: i for i, c in enumerate(columns)}
    for c in df.columns:
        if c in filled:
            i = filled[c]
            out.append(F.coalesce(F.col(f"__fd_{i}"), F.col(f"__fi_{i}"), F.col(f"__fv_{i}")).alias(c))
        else:
            out.append(F.col(c))
    out += [F.col(f"__fw_{name}")["v"].alias(name) for name in heads]
    return joined.select(*out)


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    prefix: str = "prev_",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``<prefix><col>``: the value of each column on the previous row of the key.

    The previous row is taken in ``order`` within ``keys``; the key's first row gets
    nulls.  Like :func:`carry_fill`, rows are cut into order ranges so that no task
    holds a whole key: the last row of every range is carried into the next one.
    """
    bucket = "__prev_bucket"
    key_cols, extra = [], []
    for i, k in enumerate(keys):
        extra += [F.col(k).isNull().alias(f"__pk_null{i}"),
                  F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"__pk_val{i}")]
        key_cols += [f"__pk_null{i}", f"__pk_val{i}"]
    extra += [F.floor(F.col(order) / F.lit(bucket_width)).cast("long").alias(bucket),
              F.struct(*[F.col(c).alias(f"v{i}") for i, c in enumerate(columns)]).alias("__prev_row")]
    staged = df.select("*", *extra)
    part = key_cols + [bucket]
    in_range = Window.partitionBy(*part).orderBy(order)
    local = staged.select("*", F.lag("__prev_row").over(in_range).alias("__prev_local"))
    tails = staged.groupBy(*part).agg(F.max_by("__prev_row", order).alias("__prev_tail"))
    across = Window.partitionBy(*key_cols).orderBy(bucket) if key_cols else Window.orderBy(bucket)
    carry = tails.select(*[F.col(c).alias(f"__pr{c}") for c in part],
                         F.lag("__prev_tail").over(across).alias("__prev_in"))
    joined = local.join(carry, [local[c] == carry[f"__pr{c}"] for c in part], "inner")
    prev = F.coalesce(F.col("__prev_local"), F.col("__prev_in"))
    return joined.select(*[F.col(c) for c in df.columns],
                         *[prev[f"v{i}"].alias(f"{prefix}{c}") for i, c in enumerate(columns)])


def first_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    n: int,
    from_end: bool = False,
    out: str = "position",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Keep the first ``n`` rows of each key in ``order`` (the last ``n`` when
    ``from_end``), numbered 1.. from that end in column ``out``.

    Each order range keeps at most ``n`` candidates, so the final per-key ranking
    sees at most ``n`` rows per range instead of the whole key.
    """
    o = F.col(order).desc() if from_end else F.col(order).asc()
    bucket = F.floor(F.col(order) / F.lit(bucket_width))
    local = Window.partitionBy(*keys, bucket).orderBy(o)
    candidates = df.withColumn("__fr_local", F.row_number().over(local)).where(
        F.col("__fr_local") <= n).drop("__fr_local")
    ranked = candidates.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(o)))
    return ranked.where(F.col(out) <= n).withColumn(out, F.col(out).cast("long"))
