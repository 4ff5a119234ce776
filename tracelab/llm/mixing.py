"""Mixing of sources to target weights by nested hash thresholds.

Every document has a fixed hash.  A source's budget becomes a threshold: documents whose
hash lies below it are taken.  Word sums per hash bucket locate the threshold within one
bucket, and only the documents of that boundary bucket are looked at again, bucket by
finer bucket.  Nothing is sorted, a larger budget always takes a superset of a smaller
one, and reruns take the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelab.llm.storage import stored
from tracelab.llm.words import WORD

# Hash bits that one histogram resolves, and how many histograms refine each other.
LEVEL_BITS = 12
LEVELS = 5


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Words to take from each source: ``sizes`` has source and source_size.

    Sources in code point order (null last) get the weights in turn.  All sizes together
    are shared out by weight; no source gets more than ``most_repeats`` times its size,
    and what it cannot use goes to the others by weight.  The result is the level at
    which capped and uncapped sources add up to the total.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    ranked = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int")))
    # A source reaches its cap when the words per unit of weight reach this level.
    ranked = ranked.withColumn("cap", F.lit(float(most_repeats)) * F.col("source_size"))
    ranked = ranked.withColumn("full_at", F.col("cap") / F.col("weight"))
    by_level = Window.orderBy("full_at", F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = ranked.select(
        "source", "source_size", "cap", "weight", "full_at",
        ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
         / F.sum("weight").over(after)).alias("level"))
    # The first source that stays below its cap sets the level for all.
    level = F.min(F.when(F.col("level") <= F.col("full_at"),
                         F.struct("full_at", (-F.col("level")).alias("low")))).over(everything)
    return levels.withColumn("first", level).select(
        "source", "source_size", F.least("cap", -F.col("first.low") * F.col("weight")).alias("target"))


def _thresholds(sizes: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per source the hash below which documents add up to ``wanted`` words.

    ``sizes`` has source, size and spot (the hash); ``wanted`` has source and wanted.
    """
    state = wanted.select("source", "wanted", F.lit(0).cast("long").alias("edge"))
    for level in range(1, LEVELS + 1):
        shift = LEVEL_BITS * (LEVELS - level)
        held = sizes.join(state.withColumnRenamed("source", "owner"),
                          F.col("source").eqNullSafe(F.col("owner")))
        if level > 1:
            held = held.where(F.shiftright("spot", shift + LEVEL_BITS)
                              == F.shiftright("edge", shift + LEVEL_BITS))
        sums = held.groupBy("source", F.shiftright("spot", shift).alias("bucket")).agg(
            F.first("wanted").alias("wanted"), F.sum("size").alias("words"))
        up_to = Window.partitionBy("source").orderBy("bucket")
        sums = sums.withColumn("below", F.sum("words").over(up_to) - F.col("words"))
        last = level == LEVELS
        # The boundary bucket is the last one that starts within the budget; of the last
        # level it is taken when that brings the sum nearer to the budget.
        sums = sums.where("below <= wanted").groupBy("source").agg(
            F.max(F.struct("bucket", "below", "words", "wanted")).alias("b"))
        edge = F.col("b.bucket")
        if last:
            edge = edge + F.when(2 * (F.col("b.wanted") - F.col("b.below")) >= F.col("b.words"), 1
                                 ).otherwise(0)
        state = stored(sums.select("source", (F.col("b.wanted") - F.col("b.below")).alias("wanted"),
                                   F.shiftleft(edge, shift).alias("edge")), "thresholds")
    return state.select("source", "edge")


def mix_sources(documents: DataFrame, key: str = "doc_id", text: str = "text",
                source: str = "source", weights: Sequence[float] = (5, 2, 1),
                most_repeats: int = 3) -> DataFrame:
    """All documents with the words that a mix by source weights takes of each.

    Adds ``size`` (words of the text; 0 for null), ``source_size``, ``target`` (see
    :func:`source_targets`) and ``taken``, a multiple of ``size``: every document is taken
    as often as its source's target holds the whole source, and once more where its hash
    is below the source's threshold.  ``taken`` of a source differs from its target by
    half the document at the threshold at most.

    Null sources form one source.  Rows that repeat in key, source and size share a hash
    and are taken together.  An empty table gives an empty result; without any words all targets
    are 0.  Columns of ``documents`` with the names of added ones are replaced.
    """
    spot = F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string"), F.col(source).cast("string"),
                                           F.col("size")), 64 - LEVEL_BITS * LEVELS)
    sized = documents.withColumn(
        "size", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"))
    sizes = stored(sized.select(F.col(source).alias("source"), "size", spot.alias("spot")), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(totals, weights, most_repeats), "targets")
    once = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))
                  ).otherwise(0).cast("long")
    plan = targets.withColumn("times", once)
    edges = _thresholds(sizes, plan.select(
        "source", (F.col("target") - F.col("times") * F.col("source_size")).alias("wanted")))
    plan = plan.join(edges.withColumnRenamed("source", "owner"),
                     F.col("source").eqNullSafe(F.col("owner")), "left").select(
        F.struct("source", "source_size", "target", "times", "edge").alias("_mix"))
    kept = [c for c in sized.columns if c not in ("source_size", "target", "taken")]
    return sized.select(*kept).join(
        plan, F.col(source).eqNullSafe(F.col("_mix.source")), "left").select(
        *kept, "_mix.source_size", "_mix.target",
        (F.col("size") * (F.col("_mix.times") + F.when(spot < F.col("_mix.edge"), 1).otherwise(0))
         ).alias("taken"))
