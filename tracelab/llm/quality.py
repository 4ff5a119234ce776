"""Quality rules: text measures and a likelihood ratio of hashed word n-grams.

A document is scored by how much likelier its words and word pairs are in trusted texts
than in the corpus as a whole, averaged over them.  Both distributions are counts over
hash buckets, so their size is fixed however many different n-grams the corpus has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelab.llm.storage import stored
from tracelab.llm.templates import bind, line_words

BUCKETS = 1 << 16
SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\x0c\r"


# Bits of a packed run that hold its place in the text; the others hold part of its hash.
_PLACE_BITS = 24


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text.

    ``hashes`` are those of the words.  Windows are sorted as single numbers made of hash
    and place, so equal ones stand side by side; their whole hashes are then compared.
    """
    def covered(places: Column) -> Column:
        """Each place covers three words, or fewer where the next one starts sooner."""
        reach = F.transform(places, lambda p, i: F.least(F.get(places, i + 1) - p, F.lit(3)))
        return F.aggregate(reach, F.lit(0), lambda n, x: n + x)

    def count(runs: Column) -> Column:
        def place(packed: Column) -> Column:
            return packed.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).cast("int")

        def again(packed: Column) -> Column:
            def equals(run: Column, other: Column) -> Column:
                near = F.shiftright(run.bitwiseXOR(other), _PLACE_BITS) == 0
                return F.coalesce(near & (F.get(runs, place(run)) == F.get(runs, place(other))), F.lit(False))

            found = F.filter(packed, lambda x, i: equals(x, F.get(packed, i - 1)) | equals(x, F.get(packed, i + 1)))
            return F.sort_array(F.transform(found, place))

        packed = F.sort_array(F.transform(runs, lambda h, i: F.shiftleft(
            F.shiftright(h, _PLACE_BITS), _PLACE_BITS).bitwiseOR(i.cast("long"))))
        return bind(bind(packed, again), covered)

    runs = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
                       lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))
    return F.when(F.size(hashes) < 4, 0).otherwise(bind(runs, count))


def measures(text: Column) -> Column:
    """Character, symbol and line counts of a text; all 0 for null and empty ones."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        F.length(F.translate(text, _SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))


def _hashes(text: Column) -> Column:
    return F.transform(line_words(F.coalesce(text, F.lit(""))), lambda w: F.xxhash64(w))


def repetition(hashes: Column) -> list[Column]:
    """Words and repeated words of a text, given the hashes of its words."""
    return [F.size(hashes).cast("long").alias("n_words"),
            _repeated_words(hashes).cast("long").alias("n_repeat_words")]


def _buckets(hashes: Column) -> Column:
    """Hash buckets of all words and neighbouring pairs of a text."""
    pairs = F.transform(F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0))),
                        lambda h, i: F.xxhash64(F.get(hashes, i), h))
    return F.transform(F.concat(hashes, pairs), lambda h: h.bitwiseAND(F.lit(BUCKETS - 1)).cast("int"))


def ratio_weights(documents: DataFrame, trusted: DataFrame, key: str, text: str,
                  sample_rows: int, prior: float) -> DataFrame:
    """One row with the log-likelihood ratio of every bucket, trusted texts over all texts.

    All documents are counted.  ``trusted`` names the trusted ones; where it has more than
    ``sample_rows`` keys, a hash picks about that many.  ``prior`` is the count by which
    both sides are smoothed, so that buckets seen a few times say little.
    """
    total = trusted.count()
    part = 1 << 30 if total <= sample_rows else int(sample_rows / total * (1 << 30))
    chosen = trusted.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < part).select(
        F.col(key).alias("trusted_key")).distinct()
    # The sample's size is bounded, so it may go to every task.
    counted = (documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
               .join(F.broadcast(chosen), F.col("key") == F.col("trusted_key"), "left")
               .select(F.col("trusted_key").isNotNull().cast("long").alias("good"),
                       F.explode(bind(_hashes(F.col("text")), _buckets)).alias("bucket"))
               .groupBy("bucket").agg(F.count("*").alias("seen"), F.sum("good").alias("good")))
    every = documents.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    counts = every.join(counted, "bucket", "left").na.fill(0, ["seen", "good"])
    table = counts.agg(F.sort_array(F.collect_list(F.struct("bucket", "seen", "good"))).alias("b"),
                       (F.sum("good") / F.greatest(F.sum("seen"), F.lit(1))).alias("share"))
    return table.select(F.transform("b", lambda x: F.log(
        (x["good"] + prior) / (x["seen"] * F.col("share") + prior))).alias("weights"))


def judge_quality(documents: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
                  sample_rows: int = 20_000, prior: float = 30.0, least_ratio: float = -0.05,
                  least_words: int = 50) -> DataFrame:
    """Measures and verdict of every document.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier line), ``n_repeat_words`` (words in three-word windows that
    occur again), ``base_failed`` (fewer than ``least_words`` words, or more than half of them
    repeated), ``ratio`` (mean log-likelihood ratio, 0 without words) and ``kept``: not
    failed, and a ratio from ``least_ratio``.  The threshold is fixed, so equal texts always
    get equal verdicts.  Null texts count as empty.  Without trusted documents all ratios
    are 0.  Only the key and these columns are returned.
    """
    weights = stored(ratio_weights(documents, trusted, key, text, sample_rows, prior), "ratios")
    # The one row of ratios joins as a scalar; the optimiser moves it to its only use.
    given = documents.select(F.col(key), F.col(text), weights.scalar().alias("_ratios"))

    def mean(buckets: Column) -> Column:
        total = F.aggregate(buckets, F.lit(0.0), lambda total, i: total + F.get(F.col("_ratios"), i))
        return total / F.greatest(F.size(buckets), F.lit(1))

    measured = given.select(
        F.col(key), measures(F.col(text)).alias("m"),
        bind(_hashes(F.col(text)), lambda h: F.struct(*repetition(h), bind(_buckets(h), mean).alias("ratio"))
             ).alias("w"))
    words, repeated = F.col("w.n_words"), F.col("w.n_repeat_words")
    failed = (words < least_words) | (100 * repeated > 50 * words)
    return measured.select(
        key, words.alias("n_words"), "m.word_chars", "m.n_symbols", "m.n_dup_lines",
        repeated.alias("n_repeat_words"), failed.alias("base_failed"), "w.ratio",
        (~failed & (F.col("w.ratio") >= least_ratio)).alias("kept"))
