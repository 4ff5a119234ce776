"""Exact similarity join on word shingles with a token-group matrix.

Two texts link when the Jaccard similarity of their shingle sets reaches a threshold.
All texts are joined, yet only a few pairs are ever compared:

1.  Texts with the same set become one entry.
2.  Shingles are ordered from rare to common.  Linked sets must share a shingle in the
    first part of that order (the prefix), so only prefixes are shuffled.
3.  Among the sets that share a rare shingle, the one that shares most of its own is
    the centre.  Members are compared with their centres, which finds nearly all links
    in time linear in the size of a family of copies.
4.  The groups so found become columns of a matrix: for every rare shingle and group,
    one cell with bounds on the members that hold it.  A set of another group is
    checked against the cells; only groups whose bound reaches the threshold are
    opened, and their members compared.

Cells are plain aggregates, so a family that holds a large share of all texts is never
gathered in one place, and no pairs within a group are listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelab.llm import words
from tracelab.llm.components import connected_components
from tracelab.llm.storage import stored, summed_vector

# Counters that tell common shingles from rare ones; each sums the shingles of one hash range.
COUNTERS = 1 << 18
_SHIFT = np.uint64(64 - 18)


def _distinct_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of every text."""
    for lo, hi, hashes, bounds in words.hashed_texts(texts, lower=True):
        windows, cuts = words.shingles(hashes, bounds, width)
        for i in range(hi - lo):
            yield np.unique(windows[cuts[i]:cuts[i + 1]])


def _signature(tokens: np.ndarray) -> tuple[int, int]:
    """128 bits that tell a set from any other."""
    second = words.mix(tokens + np.uint64(0x9E3779B97F4A7C15))
    return (int(tokens.sum(dtype=np.uint64).view(np.int64)),
            int(second.sum(dtype=np.uint64).view(np.int64)))


def _parities(tokens: np.ndarray) -> bytes:
    """For each hash bucket, whether it holds an odd number of tokens; a bit per token or more.

    Where two sets differ in a bucket, at least one token is in one set alone.
    """
    size = max(64, 1 << int(len(tokens)).bit_length())
    at = (tokens & np.uint64(size - 1)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=size) & 1).tobytes()


def _least_overlap(a: Column, b: Column, percent: int) -> Column:
    """Shared tokens that sets of these sizes need in order to link."""
    return F.ceil(percent * (a + b) / F.lit(100.0 + percent) - 1e-9)


def _sketches(documents: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """Per row: set size, signature, parities and the prefix of rare shingles."""
    texts = documents.select(F.col(text).alias("text"))

    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        held, size = [], 0
        for tokens in _distinct_shingles(batch.column(0), width):
            held.append(tokens)
            size += len(tokens)
            if size > COUNTERS:
                total += np.bincount((np.concatenate(held) >> _SHIFT).astype(np.int64),
                                     minlength=COUNTERS)
                held, size = [], 0
        if held:
            total += np.bincount((np.concatenate(held) >> _SHIFT).astype(np.int64),
                                 minlength=COUNTERS)

    frequency = texts.sparkSession.sparkContext.broadcast(
        summed_vector(texts, COUNTERS, count).astype(np.float32))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 36
        common = frequency.value
        for batch in batches:
            sizes, firsts, seconds, parities, prefixes = [], [], [], [], []
            for tokens in _distinct_shingles(batch.column(1), width):
                n = len(tokens)
                reach = n - -(-percent * n // 100) + 1 if n else 0
                order = np.lexsort((tokens, common[(tokens >> _SHIFT).astype(np.int64)]))
                a, b = _signature(tokens)
                sizes.append(n)
                firsts.append(a)
                seconds.append(b)
                parities.append(_parities(tokens) if n else b"")
                prefixes.append(tokens[order[:reach]].view(np.int64))
            rows = np.arange(row, row + len(batch))
            row += len(batch)
            ends = np.cumsum([0] + [len(p) for p in prefixes])
            flat = np.concatenate([np.zeros(0, np.int64), *prefixes])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(rows), pa.array(sizes, pa.int64()),
                 pa.array(firsts, pa.int64()), pa.array(seconds, pa.int64()),
                 pa.array(parities, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
                names=["key", "text_hash", "row", "n", "sig_a", "sig_b", "parities", "prefix"])

    kind = documents.schema[key].dataType.simpleString()
    keyed = documents.select(F.col(key).alias("key"), F.col(text).alias("text"),
                             F.xxhash64(text).alias("text_hash"))
    return stored(keyed.mapInArrow(
        sketch, f"key {kind}, text_hash long, row long, n long, sig_a long, sig_b long, parities binary, "
                "prefix array<long>"), "sketches")


def _fold(bits: bytes, size: int) -> int:
    """Parities over fewer buckets, as a number."""
    while len(bits) > size:
        half = len(bits) // 2
        bits = (int.from_bytes(bits[:half]) ^ int.from_bytes(bits[half:])).to_bytes(half)
    return int.from_bytes(bits)


def _linked(pairs: DataFrame, sets: DataFrame, tokens_of, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that reach the threshold, compared exactly.

    A first pass compares parities, which bound the tokens that two sets do not share;
    token sets are only made and moved for the pairs that it leaves.
    """
    def may_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, na, nb, pa_, pb = (c.to_pylist() for c in batch.columns)
            keep = []
            for x, y, bits_x, bits_y in zip(na, nb, pa_, pb):
                size = min(len(bits_x), len(bits_y))
                apart = (_fold(bits_x, size) ^ _fold(bits_y, size)).bit_count()
                shared = (x + y - apart) // 2
                keep.append(100 * shared >= percent * (x + y - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = {c: sets.select(F.col("set").alias(c), F.col("n").alias(f"n_{c}"),
                           F.col("parities").alias(f"bits_{c}")) for c in "ab"}
    left = stored(pairs.join(side["a"], "a").join(side["b"], "b")
                  .select("a", "b", "n_a", "n_b", "bits_a", "bits_b")
                  .mapInArrow(may_link, "a long, b long"), "candidates")
    tokens = tokens_of(left.select(F.explode(F.array("a", "b")).alias("set")).distinct())
    return stored(left.join(tokens.toDF("a", "tokens_a"), "a").join(tokens.toDF("b", "tokens_b"), "b")
                  .select("a", "b", "tokens_a", "tokens_b")
                  .mapInArrow(link, "a long, b long"), "links")


def similar_texts(documents: DataFrame, key: str = "doc_id", text: str = "text",
                  width: int = 4, percent: int = 85) -> DataFrame:
    """Every row's class of similar texts.

    Words are taken after lowering A-Z; a text's set holds its distinct shingles of
    ``width`` words, or its whole word sequence where it has fewer.  Two texts link when
    100 * shared >= ``percent`` * distinct shingles of both; classes are the connected
    components of these links.

    Returns ``key``, ``n_shingles``, ``component_id`` (the smallest key of the class),
    ``is_first`` (true for one row of each class, one that has the smallest key) and
    ``text_hash``.
    Texts without words, null ones included, have no shingles, link with nothing and
    are classes of their own.  Repeated rows and keys stay and share their class.  Rows with a null key
    take part; a class of only such rows has a null ``component_id``.  Other columns of
    ``documents`` are not read.
    """
    sketches = _sketches(documents, key, text, width, percent)
    classes = stored(sketches.where("n > 0").groupBy("sig_a", "sig_b")
                     .agg(F.min("row").alias("set"), F.min("key").alias("first_key")), "sets")
    sets = sketches.join(classes.select(F.col("set").alias("row")), "row").select(
        F.col("row").alias("set"), "key", "n", "parities", "prefix")
    sets = stored(sets, "set_sketches")

    entries = sets.select("set", "n", F.size("prefix").alias("reach"),
                          F.posexplode("prefix").alias("pos", "token"))
    shared = entries.groupBy("token").count().where("count > 1").select("token")
    # What a set holds after this token: in all, and in the prefix and in another set's prefix.
    later = F.row_number().over(Window.partitionBy("set").orderBy(F.desc("pos"))) - 1
    entries = stored(entries.join(shared, "token").withColumn("later", later)
                     .withColumn("rest", F.col("n") - F.col("pos") - 1), "shared_shingles")

    def tokens_of(wanted: DataFrame) -> DataFrame:
        """Token sets, made again from the texts of the wanted sets alone."""
        def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(_distinct_shingles(batch.column(0), width))
                marks = [_signature(t) for t in rows]
                yield pa.RecordBatch.from_pydict({
                    "sig_a": pa.array([m[0] for m in marks], pa.int64()),
                    "sig_b": pa.array([m[1] for m in marks], pa.int64()),
                    "tokens": pa.array([t.tobytes() for t in rows], pa.binary())})

        keys = sets.join(wanted, "set").select(F.col("key").alias("wanted_key")).distinct()
        texts = (documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
                 .join(keys, F.col("key").eqNullSafe(F.col("wanted_key")), "left_semi")
                 .select("text"))
        made = texts.mapInArrow(tokens, "sig_a long, sig_b long, tokens binary")
        return stored(made.join(classes, ["sig_a", "sig_b"]).join(wanted, "set", "left_semi")
                      .select("set", "tokens").dropDuplicates(["set"]), "token_sets")

    sizes_fit = "100 * least(n, other_n) >= {0} * greatest(n, other_n)".format(percent)

    def behind(n: Column) -> Column:
        """Tokens of a set of this size that stand behind its prefix."""
        return F.ceil(percent * n / F.lit(100.0) - 1e-9) - 1

    def reach(least_n: Column, most_n: Column, later: Column, rest: Column) -> Column:
        """Whether a set and one of these sizes can share enough from their first common token on.

        What they share stands in both prefixes or behind the prefix that ends first, which
        can be that of either set.
        """
        after = F.least(F.least("later", later) + behind(F.greatest("n", most_n)), "rest", rest)
        return 1 + after >= _least_overlap(F.col("n"), least_n, percent)

    fits = reach(F.col("other_n"), F.col("other_n"), F.col("other_later"), F.col("other_rest"))

    # Centres: the set that shares the largest part of its prefix.
    part = entries.groupBy("set").agg((F.count("*") / F.first("reach")).alias("part"))
    centres = entries.join(part, "set").groupBy("token").agg(
        F.max(F.struct("part", F.expr("-set as low"), "n", "later", "rest")).alias("c"))
    centres = centres.select("token", (-F.col("c.low")).alias("centre"), F.col("c.n").alias("other_n"),
                             F.col("c.later").alias("other_later"), F.col("c.rest").alias("other_rest"))
    to_centres = (entries.join(centres, "token").where("set != centre").where(sizes_fit).where(fits)
                  .select(F.col("set").alias("a"), F.col("centre").alias("b")).distinct())
    links = _linked(to_centres, sets, tokens_of, percent)

    # The matrix: bounds of every group's members by rare shingle.
    groups = connected_components(links)
    widths = groups.groupBy("component").agg(F.count("*").alias("width"))
    named = entries.join(groups.join(widths, "component").withColumnRenamed("node", "set"),
                         "set", "left").select(
        "token", "set", "n", "later", "rest", F.coalesce("component", "set").alias("group"),
        F.coalesce("width", F.lit(1)).alias("width"))
    named = stored(named, "grouped_shingles")
    cells = named.groupBy("token", "group").agg(
        F.first("width").alias("group_width"), F.min("n").alias("least_n"),
        F.max("n").alias("most_n"), F.max("later").alias("most_later"),
        F.max("rest").alias("most_rest"))
    cells = cells.withColumnRenamed("group", "other")
    nearest = F.greatest(F.col("least_n"), F.ceil(percent * F.col("n") / 100.0 - 1e-9))
    farthest = F.least(F.col("most_n"), F.floor(100 * F.col("n") / F.lit(float(percent)) + 1e-9))
    open_cells = named.join(cells, "token").where(
        "(width < group_width or (width = group_width and group > other)) "
        f"and 100 * least_n <= 100 * n * 100 / {percent} + 100 "
        f"and 100 * most_n >= {percent} * n").where(
        reach(nearest, farthest, F.col("most_later"), F.col("most_rest"))).select(
        "token", "other", "set", "n", "later", "rest")
    members = named.select("token", F.col("group").alias("other"), F.col("set").alias("b"),
                           F.col("n").alias("other_n"), F.col("later").alias("other_later"),
                           F.col("rest").alias("other_rest"))
    across = (open_cells.join(members, ["token", "other"]).where(sizes_fit).where(fits)
              .select(F.col("set").alias("a"), "b").distinct())
    links = links.union(_linked(across, sets, tokens_of, percent))

    found = connected_components(links)
    final = classes.join(found.withColumnRenamed("node", "set"), "set", "left").select(
        "set", "sig_a", "sig_b", "first_key", F.coalesce("component", "set").alias("component"))
    lowest = final.groupBy("component").agg(F.min("first_key").alias("component_id"))
    final = final.join(lowest, "component").select("sig_a", "sig_b", "component", "component_id")
    filled = sketches.where("n > 0").select(
        "key", "text_hash", "row", "n", "sig_a", "sig_b").join(
        final, ["sig_a", "sig_b"])
    first = filled.where("key <=> component_id").groupBy("component").agg(
        F.min("row").alias("first_row"))
    filled = filled.join(first, "component", "left").select(
        "key", "n", "component_id", (F.col("row") == F.col("first_row")).alias("is_first"), "text_hash")
    empty = sketches.where("n = 0").select(
        "key", "n", F.col("key").alias("component_id"), F.lit(True).alias("is_first"), "text_hash")
    return filled.union(empty).select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), "component_id", "is_first", "text_hash")


def drop_similar(documents: DataFrame, key: str = "doc_id", text: str = "text",
                 width: int = 4, percent: int = 85) -> DataFrame:
    """One document of each class of :func:`similar_texts`, with all its columns.

    The document with the smallest key stays.  Texts without words are no copies of each
    other and stay; of rows that repeat in key and text, one stays.
    """
    first = stored(similar_texts(documents, key, text, width, percent).where("is_first").select(
        F.col(key).alias("_first_key"), F.col("text_hash").alias("_first_hash")), "first_texts")
    marked = documents.withColumn("_text_hash", F.xxhash64(text))
    kept = marked.join(first, F.col(key).eqNullSafe(F.col("_first_key"))
                       & (F.col("_text_hash") == F.col("_first_hash")), "left_semi")
    return kept.dropDuplicates([key, "_text_hash"]).select(documents.columns)
