"""Removal of recurring lines by a log-template tree of fixed depth.

The tree sorts lines by their number of words, then by their leading words, in which
anything with a digit counts as a variable field.  Lines that meet in one leaf differ in
the rest at most.  The rest is cut into segments of equally many words, and the most common
content of each segment makes up the leaf's template; segments with fields that vary between
lines are generalised.  A template that recurs in documents that
are otherwise unrelated is boilerplate, and its lines are dropped.

Copies of one document repeat all its lines without being boilerplate.  Each class of
copies and near copies therefore counts as one document, and a template must recur in
several classes.  Near copies are texts that share four fifths of their five-word
shingles, as told from the smallest shingle hashes of each; texts are compared when they
share one of the very smallest and are about equally long.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelab.llm.components import connected_components
from tracelab.llm.storage import stored
from tracelab.llm.words import WORD

SPACES = r"[\x20\x09-\x0D]+"
SEGMENTS = 4
# Near copies: words of a shingle, and the least similarity of two sets of them.
SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Smallest shingle hashes kept of a text, and how many of them bring texts together.
SKETCH = 64
BLOCK_KEYS = 6
# Texts are compared when one is at most this many times as long as the other.
LENGTH_RATIO = 1.3
# Members of a block that are compared with one copy of its centre.
MEMBERS_PER_CENTRE = 500


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def line_words(line: Column) -> Column:
    """The words of a line; none for a blank one."""
    return F.filter(F.split(line, SPACES), lambda w: w != "")


def _line_key(line: Column, lead: int) -> Column:
    """Leaf, segments and whole content of a line, variable fields left out, as hashes."""
    def key(tokens: Column) -> Column:
        rest = F.size(tokens) - lead

        def segment(number: int) -> Column:
            """One of the equal parts that follow the leading words; null where it is empty."""
            first, last = (F.floor(rest * k / SEGMENTS).cast("int") for k in (number, number + 1))
            return F.when(last > first, F.hash(F.slice(tokens, first + lead + 1, last - first)))

        return F.struct(F.xxhash64(rest, F.slice(tokens, 1, lead)).alias("leaf"),
                        F.xxhash64(tokens).alias("line"),
                        F.array(*[segment(n) for n in range(SEGMENTS)]).alias("segments"))

    masked = F.when(line.rlike("[0-9]"), F.regexp_replace(
        line, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", "0")).otherwise(line)
    return bind(F.split(masked, " "), key)


def fingerprints(text: Column) -> Column:
    """Four fingerprints of a text, each of which near copies mostly share.

    Each is the first of the text's sentences in some order of their hashes; the text as
    a whole stands in where no sentence is long enough to tell texts apart.  A passage that
    many texts share can come first in one order, and so make unrelated texts look alike,
    but hardly in all four.
    """
    sentences = F.filter(F.split(text, r"[.!?\n]"), lambda s: F.length(s) >= 20)
    hashes = bind(F.transform(sentences, lambda s: F.xxhash64(s)),
                  lambda h: F.when(F.size(h) > 0, h).otherwise(F.array(F.xxhash64(text))))
    return bind(hashes, lambda h: bind(
        F.transform(h, lambda x: x.bitwiseXOR(F.lit(0x5555555555555555))),
        lambda other: F.array(F.array_min(h), F.array_max(h), F.array_min(other), F.array_max(other))))


def _sketch(text: Column) -> Column:
    """The smallest hashes of a text's distinct shingles, sorted; a shorter text is one shingle."""
    hashes = F.transform(line_words(text), lambda w: F.xxhash64(w))
    shingles = bind(hashes, lambda h: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(h) - SHINGLE_WORDS + 1, F.lit(1))),
        lambda i: F.xxhash64(F.slice(h, i, SHINGLE_WORDS))))
    return F.slice(F.sort_array(F.array_distinct(shingles)), 1, SKETCH)


def _alike(a: Column, b: Column) -> Column:
    """Whether the smallest hashes of two texts together are mostly found in both."""
    return bind(F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH), lambda least: F.size(
        F.array_intersect(F.array_intersect(least, a), b)) >= SIMILARITY * F.size(least))


def _near_copies(texts: DataFrame) -> DataFrame:
    """Class of every text that has a near copy, from columns ``row`` and ``text``.

    Texts with one of their first hashes and a length class in common form a block.  Members are
    compared with the block's first text alone, so no pairs within a block are listed, and
    a large block's centre is handed out in several copies.
    """
    length = F.floor(F.log(F.octet_length("text") + F.lit(1.0)) / math.log(LENGTH_RATIO))
    sketches = stored(texts.select("row", length.alias("length"), _sketch(F.col("text")).alias("sketch")),
                      "sketches")
    # A text also enters the next length class, so that neighbours across a border meet.
    blocks = (sketches.select("row", "length", F.explode(F.slice("sketch", 1, BLOCK_KEYS)).alias("print"))
              .select("row", F.explode(F.array(F.xxhash64("print", "length"),
                                               F.xxhash64("print", F.col("length") + 1))).alias("block")))
    centres = blocks.groupBy("block").agg(F.min("row").alias("centre"), F.max("row").alias("last"))
    pairs = stored(blocks.join(centres.where("centre != last"), "block").where("row != centre")
                   .select("row", "centre").distinct(), "candidates")

    copies = pairs.groupBy("centre").agg(F.ceil(F.count("*") / MEMBERS_PER_CENTRE).alias("copies"))
    held = pairs.select("row").union(pairs.select("centre")).distinct()
    sets = stored(sketches.join(held, "row", "left_semi").select("row", "sketch").dropDuplicates(["row"]),
                  "compared")
    spread = (sets.toDF("centre", "other").join(copies, "centre")
              .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))))
    links = (pairs.join(copies, "centre").withColumn("copy", F.pmod(F.xxhash64("row"), F.col("copies")))
             .drop("copies").join(sets, "row").join(spread, ["centre", "copy"])
             .where(_alike(F.col("sketch"), F.col("other")))
             .select(F.col("row").alias("a"), F.col("centre").alias("b")))
    return connected_components(links).toDF("row", "class")


def _recurring(lines: DataFrame, by: str, documents: int) -> DataFrame:
    """Values of ``by`` found in enough documents, each class of near copies counted once."""
    return (lines.select(by, "class").distinct().groupBy(by).agg(F.count("*").alias("n"))
            .where(F.col("n") >= documents).select(by))


def drop_recurring_lines(documents: DataFrame, text: str = "text", min_documents: int = 3,
                         min_words: int = 5, lead: int = 4, agreement: float = 0.5) -> DataFrame:
    """Documents without the lines of templates that recur across them.

    A template recurs when its lines stand in at least ``min_documents`` documents that are
    not near copies of one another.  A line belongs to its
    leaf's template when at least ``agreement`` of its segments hold the leaf's most
    common content; a line that recurs word for word is a template of its own.  Lines of
    fewer than ``min_words`` words are too short to tell boilerplate from chance and stay.

    Adds ``n_dropped``, the lines removed (0 for null and empty texts, which are returned
    as they are).  Lines that stay keep their order and spelling.  Repeated rows are
    copies and are cleaned alike.  A column named n_dropped is replaced; all others are
    passed through, with any name but ``_text_hash``.
    """
    def long_enough(line: Column) -> Column:
        return line.rlike(rf"^(?:{SPACES})?(?:{WORD}{SPACES}){{{min_words - 1}}}[^\x20\x09-\x0D]")

    texts = documents.where(F.col(text).isNotNull()).select(
        F.xxhash64(text).alias("row"), F.col(text).alias("text"))

    # Keys are made before the lines are spread out, once per document.
    keys = F.transform(F.split("text", "\n"), lambda line, at: F.when(
        long_enough(line), F.struct((at + 1).alias("at"), _line_key(line, lead).alias("key"))))
    lines = stored(texts.select("row", F.explode(F.filter(keys, lambda k: k.isNotNull())).alias("k"))
                   .select("row", "k.at", "k.key.*"), "lines")

    # Most leaves hold lines of one or two texts and can be left out at once.
    often = (lines.select("leaf", "row").distinct().groupBy("leaf").agg(F.count("*").alias("n"))
             .where(F.col("n") >= min_documents).select("leaf"))
    lines = stored(lines.join(often, "leaf").join(_near_copies(texts), "row", "left")
                   .withColumn("class", F.coalesce("class", "row")), "shared_lines")
    word_for_word = _recurring(lines, "line", min_documents)

    # Leaves whose lines differ get a template from the most common content of each segment.
    varied = lines.groupBy("leaf").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a != b")
    varied = varied.join(_recurring(lines, "leaf", min_documents), "leaf").select("leaf")
    varied = stored(lines.join(varied, "leaf"), "leaf_lines")
    usual = (varied.select("leaf", F.posexplode("segments").alias("segment", "content"))
             .groupBy("leaf", "segment", "content").agg(F.count("*").alias("n"))
             .groupBy("leaf", "segment").agg(F.max(F.struct("n", "content")).alias("top"))
             .groupBy("leaf").agg(F.sort_array(F.collect_list(F.struct("segment", "top.content")))
                                  .alias("template")))
    alike = F.zip_with("segments", "template.content", lambda a, b: F.coalesce(a == b, F.lit(False)))
    fitting = varied.join(usual, "leaf").where(
        F.size(F.filter(alike, lambda x: x))
        >= agreement * F.size(F.filter("segments", lambda s: s.isNotNull())))
    by_template = fitting.join(_recurring(fitting, "leaf", min_documents), "leaf").select("line")

    dropped = word_for_word.union(by_template).distinct()
    found = lines.join(dropped, "line").groupBy("row").agg(
        F.sort_array(F.collect_set("at")).alias("_dropped")).withColumnRenamed("row", "_text_hash")

    def left_over(parts: Column, dropped: Column) -> Column:
        """The lines between those dropped, taken as whole stretches."""
        return bind(F.concat(F.array(F.lit(0)), dropped, F.array(F.size(parts) + 1)), lambda cuts: F.flatten(
            F.transform(F.sequence(F.lit(1), F.size(cuts) - 1), lambda i: F.slice(
                parts, F.get(cuts, i - 1) + 1, F.get(cuts, i) - F.get(cuts, i - 1) - 1))))

    joined = documents.withColumn("_text_hash", F.xxhash64(text)).join(found, "_text_hash", "left")
    cut = bind(F.split(text, "\n"), lambda parts: F.array_join(left_over(parts, F.col("_dropped")), "\n"))
    cleaned = {text: F.when(F.col("_dropped").isNull(), F.col(text)).otherwise(cut),
               "n_dropped": F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).cast("long")}
    names = [c for c in documents.columns if c != "n_dropped"]
    return joined.select(*[cleaned.get(c, F.col(c)).alias(c) for c in names],
                         cleaned["n_dropped"].alias("n_dropped"))
