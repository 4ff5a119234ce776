"""Looking back and ahead along ordered rows, balanced when one key holds many rows.

As in :mod:`tracelab.operators.fills`, rows are cut into ranges of the order column.  Windows
run within a key and range, and a small table with one row per range carries across ranges what
the next ones need.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelab.operators.fills import DEFAULT_BUCKET_WIDTH
from tracelab.operators.trends import null_safe_join

_RANGE = "__seq_range"


def nearest_values(df: DataFrame, keys: Sequence[str], order: str, before: Mapping[str, Column] = {},
                   after: Mapping[str, Column] = {}, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add for every row the closest non-null value before it and after it within its key.

    ``before`` and ``after`` map new column names to the value looked for; the row's own value
    does not count, and a row without such a neighbour gets null.  ``order`` must be unique
    within a key.
    """
    looks = [(name, value, True) for name, value in before.items()]
    looks += [(name, value, False) for name, value in after.items()]
    part = [*keys, _RANGE]
    staged = df.select("*", F.floor(F.col(order) / F.lit(bucket_width)).alias(_RANGE),
                       *[value.alias(f"__v_{name}") for name, value, _ in looks])
    inside = Window.partitionBy(*part).orderBy(order)
    across = Window.partitionBy(*keys).orderBy(_RANGE)

    def look(window, name: str, back: bool) -> Column:
        if back:
            return F.last(name, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return F.first(name, ignorenulls=True).over(window.rowsBetween(1, Window.unboundedFollowing))

    local = staged.select("*", *[look(inside, f"__v_{name}", back).alias(f"__l_{name}") for name, _, back in looks])
    ends = staged.groupBy(*part).agg(*[
        (F.max_by if back else F.min_by)(f"__v_{name}", F.when(F.col(f"__v_{name}").isNotNull(), F.col(order)))
        .alias(f"__e_{name}") for name, _, back in looks])
    carried = ends.select(*part, *[look(across, f"__e_{name}", back).alias(f"__c_{name}") for name, _, back in looks])
    return null_safe_join(local, carried, part).select(
        *df.columns, *[F.coalesce(f"__l_{name}", f"__c_{name}").alias(name) for name, _, _ in looks])


def recent_values(df: DataFrame, keys: Sequence[str], order: str, value: str, n: int, out: str,
                  bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``out``: the values of the up to ``n`` latest rows of the key, the row's own last.

    ``value`` must not be null, and ``order`` must be unique within a key.
    """
    part = [*keys, _RANGE]
    staged = df.withColumn(_RANGE, F.floor(F.col(order) / F.lit(bucket_width)))
    inside = Window.partitionBy(*part).orderBy(order)
    local = staged.withColumn("__own", F.collect_list(value).over(inside.rowsBetween(1 - n, 0)))
    # The last row of a range knows the values that the next ranges may need.
    ends = local.groupBy(*part).agg(F.max_by("__own", order).alias("__end"))
    across = Window.partitionBy(*keys).orderBy(_RANGE).rowsBetween(1 - n, -1)
    carried = ends.select(*part, F.flatten(F.collect_list("__end").over(across)).alias("__earlier"))
    both = F.concat("__earlier", "__own")
    return null_safe_join(local, carried, part).select(
        *df.columns, F.slice(both, F.greatest(F.size(both) - n + 1, F.lit(1)), n).alias(out))
