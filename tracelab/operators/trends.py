"""Average ranks and grouped Spearman correlation.

Ranks come from counts of distinct values: rows are first aggregated to ``(group, value,
count)`` with map-side combining.  The values of a group are then cut into ranges of fixed
width.  Counts run up within each range, and a table with one row per range carries the
totals of the lower ones, so a session that holds a third of the log is ranked by many tasks.

Spearman's rho is the Pearson correlation of average ranks.  With ``n`` pairs the
centred, doubled rank ``d = 2 * rank - (n + 1)`` is a whole number, so the three
sums are exact integers (kept as decimals) and do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelab.functions.scalars import round_even

_EXACT = "decimal(38,0)"

# Width of the value ranges that one task ranks, such as 18 hours of elapsed seconds.
VALUE_RANGE = 1 << 16


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where nulls match nulls; right's key columns are dropped."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c)
                       for c in right.columns])
    cond = [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys]
    joined = left.join(r, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def value_ranks(df: DataFrame, keys: Sequence[str], col: str, weight: str | None = None,
                width: float = VALUE_RANGE) -> DataFrame:
    """Per group and distinct non-null value: ``below`` (rows with smaller values), ``ties``
    (rows with this value) and ``n`` (rows in the group).

    ``weight`` names a column with the number of rows that each row stands for.  ``width``
    only decides how the work is cut, never the result.
    """
    keys = list(keys)
    counts = (df.where(F.col(col).isNotNull())
              .groupBy(*keys, col).agg(F.sum(weight or F.lit(1)).alias("ties"))
              .withColumn("__range", F.floor(F.col(col) / F.lit(float(width)))))
    within = Window.partitionBy(*keys, "__range").orderBy(col)
    local = counts.withColumn("__up_to", F.sum("ties").over(within))
    ranges = counts.groupBy(*keys, "__range").agg(F.sum("ties").alias("__rows"))
    across = Window.partitionBy(*keys)
    before = F.sum("__rows").over(across.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select(*keys, "__range", F.coalesce(before, F.lit(0)).alias("__before"),
                           F.sum("__rows").over(across).alias("n"))
    return null_safe_join(local, ranges, [*keys, "__range"]).select(
        *keys, col, "ties", (F.col("__before") + F.col("__up_to") - F.col("ties")).alias("below"), "n")


def average_rank(df: DataFrame, keys: Sequence[str], col: str, out: str = "rank",
                 width: float = VALUE_RANGE) -> DataFrame:
    """Add the 1-based rank of ``col`` within ``keys``; ties share the mean of their
    positions ([1, 2, 2, 3] gives 1, 2.5, 2.5, 4).  Null values get a null rank."""
    ranks = value_ranks(df, keys, col, width=width).select(
        *keys, col, (F.col("below") + (F.col("ties") + 1) / 2.0).alias(out))
    return null_safe_join(df, ranks, list(keys) + [col], "left")


def grouped_spearman(df: DataFrame, keys: Sequence[str], x: str, ys: Mapping[str, str],
                     digits: int = 3, width: float = VALUE_RANGE) -> DataFrame:
    """Spearman's rho of ``x`` against each column in ``ys`` per group, in long form.

    Output: ``keys``, ``measure`` (the names of ``ys``), ``pairs`` (complete pairs
    used) and ``rho`` rounded half-even to ``digits``.  Pairs with a null are dropped
    before ranking.  rho is null with fewer than two pairs or a constant side.
    Every group present in ``df`` gets its rows, even with no complete pair.
    """
    keys = list(keys)
    long = df.select(*keys, F.col(x).alias("__x"),
                     *[F.col(c).cast("double").alias(m) for m, c in ys.items()])
    long = long.unpivot(ids=keys + ["__x"], values=list(ys), variableColumnName="measure",
                        valueColumnName="__y")
    group = keys + ["measure"]
    # Incomplete pairs weigh nothing, so their groups stay without taking part in the ranks.
    complete = F.col("__x").isNotNull() & F.col("__y").isNotNull()
    rows = long.withColumn("__n", F.when(complete, 1).otherwise(0).cast("long"))

    def ranked(rows: DataFrame, col: str, cut: str, out: str) -> DataFrame:
        """Add twice the average rank within the range ``cut`` of values, less one."""
        spec = Window.partitionBy(*group, cut).orderBy(col)
        up_to = F.sum("__n").over(spec.rangeBetween(Window.unboundedPreceding, Window.currentRow))
        ties = F.sum("__n").over(spec.rangeBetween(Window.currentRow, Window.currentRow))
        return (rows.withColumn(cut, F.floor(F.col(col) / F.lit(float(width))))
                .withColumn(out, (2 * up_to - ties).cast(_EXACT)))

    # Pairs are ranked by x, summed per value of y, and those sums ranked by y.  What is left is
    # one row per range of x and y, to which the ranks of the lower ranges are added at the end.
    n, dx, dy = F.col("__n"), F.col("__dx"), F.col("__dy")
    by_y = (ranked(rows, "__x", "__xs", "__dx").groupBy(*group, "__xs", "__y")
            .agg(F.sum(n).alias("__n"), F.sum(n * dx).alias("__sx"), F.sum(n * dx * dx).alias("__sxx")))
    cut = (ranked(by_y, "__y", "__ys", "__dy").groupBy(*group, "__xs", "__ys")
           .agg(F.sum(n).alias("__n"), F.sum("__sx").alias("__sx"), F.sum("__sxx").alias("__sxx"),
                F.sum(n * dy).alias("__sy"), F.sum(n * dy * dy).alias("__syy"),
                F.sum(F.col("__sx") * dy).alias("__sxy")))

    def shift(by: str) -> Column:
        """What turns a doubled rank within a range into the distance from the middle rank."""
        whole = Window.partitionBy(*group)
        spec = whole.orderBy(by)
        up_to = F.sum("__n").over(spec.rangeBetween(Window.unboundedPreceding, Window.currentRow))
        own = F.sum("__n").over(spec.rangeBetween(Window.currentRow, Window.currentRow))
        return (2 * (up_to - own) - F.sum("__n").over(whole)).cast(_EXACT)

    cut = cut.withColumn("__cx", shift("__xs")).withColumn("__cy", shift("__ys"))
    cx, cy = F.col("__cx"), F.col("__cy")
    res = cut.groupBy(*group).agg(
        F.sum(n).alias("pairs"),
        F.sum(F.col("__sxy") + cx * F.col("__sy") + cy * F.col("__sx") + n * cx * cy).alias("__sxy"),
        F.sum(F.col("__sxx") + 2 * cx * F.col("__sx") + n * cx * cx).alias("__sxx"),
        F.sum(F.col("__syy") + 2 * cy * F.col("__sy") + n * cy * cy).alias("__syy"))
    sxx = F.col("__sxx").cast("double")
    syy = F.col("__syy").cast("double")
    rho = F.when((F.col("pairs") >= 2) & (sxx > 0) & (syy > 0),
                 round_even(F.col("__sxy").cast("double") / F.sqrt(sxx * syy), digits))
    return res.select(*group, "pairs", rho.alias("rho"))


def pivot_features(long: DataFrame, key: str, spread: Sequence[str], value: str,
                   levels: Sequence[tuple[str, ...]], names: Sequence[str]) -> DataFrame:
    """One row per ``key`` with a column per level of the ``spread`` columns.

    ``levels`` lists the value tuples in output order and ``names`` their column
    names; an absent level gives null.  Conditional aggregation keeps the column list
    fixed, with no extra job to discover pivot values.
    """
    aggs = []
    for level, name in zip(levels, names):
        cond = F.lit(True)
        for c, v in zip(spread, level):
            cond = cond & (F.col(c) == F.lit(v))
        aggs.append(F.max(F.when(cond, F.col(value))).alias(name))
    return long.groupBy(key).agg(*aggs)
