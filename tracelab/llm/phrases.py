"""Collocations: phrases whose words stand together more often than their parts would.

The score of a phrase is the lift of its weakest cut into a first part and a rest.  No
phrase that starts with ``q`` can score more than ``per * n / f(q)``, where ``f(q)`` counts
``q`` and ``n`` all words of the language, so counts of prefixes bound everything that grows
from them.  Growth goes best bound first: each scan of the texts counts the continuations of
the open prefixes with the best bounds, and the search ends when every prefix left has a bound
below the score of the last phrase that is to be reported.

A scan decides what to count with a bit table of fixed size, made from hashes of the phrases
asked for.  A false hit only counts a phrase that nobody asked for.

Most phrases are rare, and none occurs more often than any two words next to each other in it.
So one scan first counts such pairs by a number made from each, which is small to move, and later
scans pass over phrases with a rare pair.  Pairs that share a number can only raise its count, so
no common phrase is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelab.llm import words
from tracelab.llm.storage import stored

LONGEST = 5
FILTER_BITS = 24
NUMBER_BITS = 32
COMMON_BITS = 26
# Words counted at once.  Spark adds up the counts of a task's blocks before it moves them, so
# small blocks keep memory low and shuffle no more.
FLUSH_WORDS = 1 << 19

# What a mark in the bit table asks for: words that occur often enough to be part of a phrase,
# prefixes to continue by one word, phrases to extend by the word before them, and phrases to
# count as they are.
WORD, GROW, PRECEDE, COUNT = range(1, 5)

COUNTS = "lang string, phrase string, words int, n long"

_FORM = np.arange(256, dtype=np.uint8)
_FORM[65:91] += 32
_FORM[list(b".,;:!?\x0b\x0c\r")] = 10
_FORM[9] = 32
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _normal(data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes with one space between words and a line feed at every piece's end, and
    where the texts that started at ``offsets`` start now."""
    form = _FORM[np.frombuffer(data, dtype=np.uint8)]
    kept = np.ones(len(form), dtype=bool)
    kept[1:] = (form[1:] != 32) | (form[:-1] != 32)
    return form[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]


def _seeds(langs: list[str]) -> np.ndarray:
    """One hash per language, so that equal phrases of two languages differ."""
    return words.hash_words("\n".join(x.encode().hex() or "-" for x in langs).encode(), False)[0]


def _longer(grams: np.ndarray, hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of phrases of ``width`` words from those one word shorter."""
    n = max(len(hashes) - width + 1, 0)
    return words.mix(grams[:n] * _STEP + hashes[width - 1:])


def _slots(grams: np.ndarray, kind: int) -> np.ndarray:
    return words.mix(grams + np.uint64(kind)) >> np.uint64(64 - FILTER_BITS)


def _bits(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (table[slots >> slots.dtype.type(3)] >> (slots & slots.dtype.type(7)).astype(np.uint8)) & 1 > 0


def _marked(table: np.ndarray, grams: np.ndarray, kind: int) -> np.ndarray:
    return _bits(table, _slots(grams, kind))


def _numbers(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - NUMBER_BITS)).astype(np.uint32)


class _Block:
    """Words of many texts, gathered until there are enough to count phrases among them."""

    def __init__(self) -> None:
        self.parts: list[tuple] = []
        self.words = self.bytes = self.pieces = 0

    def add(self, data: bytes, offsets: np.ndarray, lang: np.ndarray) -> None:
        """Add texts joined by line feeds; ``lang`` numbers each text's language."""
        form, offsets = _normal(data, offsets)
        hashes, starts, ends = words.hash_words(form.tobytes(), False)
        text = np.searchsorted(offsets, starts, side="right") - 1
        piece = np.cumsum(form == 10)
        self.parts.append((form, hashes, starts + self.bytes, ends + self.bytes,
                           piece[starts] + self.pieces, lang[text]))
        self.words += len(hashes)
        self.bytes += len(form)
        self.pieces += int(piece[-1])

    def words_counted(self, langs: list[str]) -> Iterator[pa.RecordBatch]:
        """Counts of single words."""
        form, hashes, starts, ends, _, lang = (np.concatenate(x) for x in zip(*self.parts))
        grams = words.mix(hashes + _seeds(langs)[lang])
        yield self._rows(form, starts, ends, lang, langs, grams, np.arange(len(hashes)), 1)

    def pairs(self, table: np.ndarray, langs: list[str]) -> tuple[np.ndarray, ...]:
        """Hashes of all words, the same by language, those of the pairs at every word, and whether
        a pair's words stand in one piece and are both in ``table``."""
        hashes, piece, lang = (np.concatenate([part[i] for part in self.parts]) for i in (1, 4, 5))
        grams = words.mix(hashes + _seeds(langs)[lang])
        often = _marked(table, grams, WORD)
        return hashes, grams, _longer(grams, hashes, 2), (piece[:-1] == piece[1:]) & often[:-1] & often[1:]

    def pairs_counted(self, table: np.ndarray, langs: list[str]) -> Iterator[pa.RecordBatch]:
        """Counts of the numbers of all pairs of words in ``table``."""
        _, _, pairs, whole = self.pairs(table, langs)
        numbers, n = np.unique(_numbers(pairs[whole]), return_counts=True)
        yield pa.RecordBatch.from_pydict({"number": pa.array(numbers.view(np.int32)),
                                          "n": pa.array(n.astype(np.int64))})

    def phrases_counted(self, table: np.ndarray, common: np.ndarray, langs: list[str]) -> Iterator[pa.RecordBatch]:
        """Counts of the phrases that ``table`` asks for and whose pairs are all in ``common``."""
        form, starts, ends, lang = (np.concatenate([part[i] for part in self.parts]) for i in (0, 2, 3, 5))
        hashes, grams, longer, linked = self.pairs(table, langs)
        linked &= _bits(common, _numbers(longer) >> np.uint32(NUMBER_BITS - COMMON_BITS))
        at = np.flatnonzero(linked)
        for width in range(2, LONGEST + 1):
            if width > 2:
                longer = _longer(grams, hashes, width)
                at = at[at < len(longer)]
                at = at[linked[at + width - 2]]
            asked = (_marked(table, grams[at], GROW) | _marked(table, grams[at + 1], PRECEDE)
                     | _marked(table, longer[at], COUNT))
            yield self._rows(form, starts, ends, lang, langs, longer, at[asked], width)
            grams = longer

    @staticmethod
    def _rows(form, starts, ends, lang, langs, grams, at, width) -> pa.RecordBatch:
        _, first, n = np.unique(grams[at], return_index=True, return_counts=True)
        at = at[first]
        lengths = ends[at + width - 1] - starts[at]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        take = np.arange(offsets[-1]) + np.repeat(starts[at] - offsets[:-1], lengths)
        text = pa.LargeStringArray.from_buffers(
            len(at), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(form[take]))
        names = pa.DictionaryArray.from_arrays(pa.array(lang[at], pa.int32()), pa.array(langs, pa.string()))
        return pa.RecordBatch.from_pydict({
            "lang": names.cast(pa.string()), "phrase": text.cast(pa.string()),
            "words": pa.array(np.full(len(at), width), pa.int32()), "n": pa.array(n, pa.int64())})


def _counted(batches: Iterator[pa.RecordBatch],
             count: Callable[[_Block, list[str]], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """What ``count`` finds in blocks of the texts of ``batches`` (lang, text)."""
    for batch in batches:
        names = batch.column(0).dictionary_encode()
        langs = names.dictionary.to_pylist()
        lang = names.indices.to_numpy(zero_copy_only=False)
        block = _Block()
        for lo, hi, data, offsets in words.chunks(batch.column(1)):
            block.add(data, offsets, lang[lo:hi])
            if block.words >= FLUSH_WORDS:
                yield from count(block, langs)
                block = _Block()
        if block.words:
            yield from count(block, langs)


def _scan(texts: DataFrame, schema: str,
          count: Callable[[_Block, list[str]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """What ``count`` finds in blocks of all texts."""
    return texts.select("lang", "text").mapInArrow(lambda batches: _counted(batches, count), schema)


def _summed(found: DataFrame) -> DataFrame:
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def _count_words(texts: DataFrame) -> DataFrame:
    return _summed(_scan(texts, COUNTS, lambda block, langs: block.words_counted(langs)))


def _common_pairs(texts: DataFrame, table: np.ndarray, least: int) -> np.ndarray:
    """A bit table with the numbers of all pairs of words that occur ``least`` times or more."""
    shared = texts.sparkSession.sparkContext.broadcast(table)
    numbers = _scan(texts, "number int, n long", lambda block, langs: block.pairs_counted(shared.value, langs))
    common = numbers.groupBy("number").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    slot = F.shiftrightunsigned(F.col("number"), NUMBER_BITS - COMMON_BITS)
    return _combined(common.select(slot.cast("long").alias("at")), COMMON_BITS)


def _count_phrases(texts: DataFrame, table: np.ndarray, common: Broadcast) -> DataFrame:
    """Count the phrases that ``table`` asks for; those with a rare pair may be left out."""
    shared = texts.sparkSession.sparkContext.broadcast(table)
    return _summed(_scan(texts, COUNTS,
                         lambda block, langs: block.phrases_counted(shared.value, common.value, langs)))


def _combined(slots: DataFrame, size: int) -> np.ndarray:
    """A bit table of ``2 ** size`` bits with those named in column ``at`` set.

    Spark combines the slots of each 64-bit word, so the driver gets at most the table itself.
    """
    bits = (slots.groupBy(F.expr("at div 64").alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits")).toArrow())
    table = np.zeros(1 << (size - 6), dtype=np.int64)
    table[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return table.astype("<i8").view(np.uint8)


def _bit_table(marks: DataFrame) -> np.ndarray:
    """The bit table of ``marks`` (lang, phrase, kind); tasks turn phrases into slots."""
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).dictionary_encode()
            seeds = _seeds(names.dictionary.to_pylist())[names.indices.to_numpy(zero_copy_only=False)]
            kinds = batch.column(2).to_numpy(zero_copy_only=False)
            found = []
            for lo, hi, hashes, bounds in words.hashed_texts(batch.column(1), False):
                width = np.diff(bounds)
                grams, seed = words.mix(hashes + np.repeat(seeds[lo:hi], width)), seeds[lo:hi]
                for w in range(1, LONGEST + 1):
                    if w > 1:
                        grams = _longer(grams, hashes, w)
                    for kind in (WORD, GROW, PRECEDE, COUNT):
                        found.append(_slots(grams[bounds[:-1][(width == w) & (kinds[lo:hi] == kind)]], kind))
            at = np.unique(np.concatenate(found)).astype(np.int64) if found else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_pydict({"at": pa.array(at)})

    return _combined(marks.select("lang", "phrase", "kind").mapInArrow(slots, "at long"), FILTER_BITS)


def _part(first: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def _scored(known: DataFrame, totals: DataFrame, per: int) -> DataFrame:
    """Every phrase of two words or more with its weakest cut.

    ``lacking`` lists its parts that were never counted.  They occur at least as often as the
    phrase, and with that count ``score`` is the most that the phrase can reach; without lacking
    parts it is exact.
    """
    phrases = known.where("words > 1")
    cuts = phrases.select("lang", "phrase", "n", F.explode(F.expr("sequence(1, words - 1)")).alias("k"),
                          "words")
    cuts = cuts.select("lang", "phrase", "n", "k", _part(1, F.col("k")).alias("first"),
                       _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    counts = known.select("lang", F.col("phrase").alias("part"), F.col("n").alias("count"))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.withColumnsRenamed({"part": side, "count": name}), ["lang", side], "left")
    big = "decimal(38,0)"
    value = F.expr(f"cast(n as {big}) * {per} * total div (cast(coalesce(l, n) as {big}) * coalesce(r, n))")
    cuts = cuts.join(totals, "lang").withColumn("score", value)
    lacking = [F.when(F.col(c).isNull(), F.col(p)) for c, p in (("l", "first"), ("r", "rest"))]
    weakest = cuts.groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"),
        F.array_distinct(F.flatten(F.collect_list(F.array_compact(F.array(*lacking))))).alias("lacking"))
    return phrases.join(weakest, ["lang", "phrase"]).select(
        "lang", "phrase", "words", "n", "grown", "preceded", "cut.score", "cut.l", "cut.r", "lacking")


def _contained(known: DataFrame) -> DataFrame:
    """Phrases that a phrase one word longer holds at every place they occur."""
    longer = known.where("words > 2")
    held = [longer.select("lang", _part(first, F.col("words") - 1).alias("phrase"), "n") for first in (1, 2)]
    return held[0].union(held[1]).distinct()


def _best(scored: DataFrame, known: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language among those that nothing can change any more."""
    settled = scored.where((F.size("lacking") == 0) & ((F.col("words") == LONGEST)
                                                       | (F.col("grown") & F.col("preceded"))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    return (settled.join(_contained(known), ["lang", "phrase", "n"], "left_anti")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))


def _held_back(known: DataFrame) -> DataFrame:
    """Per language, the count from which words wait for the first scores: those below it make
    up half of all places.  Sums over powers of two stand for the single counts."""
    size = F.floor(F.log2("n")).cast("int")
    sums = known.where("words = 1").groupBy("lang", size.alias("size")).agg(F.sum("n").alias("places"))
    up_to = F.sum("places").over(Window.partitionBy("lang").orderBy("size"))
    half = F.sum("places").over(Window.partitionBy("lang")) / 2
    return (sums.select("lang", "size", (up_to >= half).alias("over")).where("over")
            .groupBy("lang").agg(F.pow(F.lit(2.0), F.min("size")).alias("waits")))


def mine_phrases(docs: DataFrame, least: int = 100, top: int = 2000, per: int = 1000) -> DataFrame:
    """The ``top`` collocations of each language, ranked by score.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored.  Texts are lower-cased (A-Z),
    cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at spaces and tabs.
    A phrase has 2 to 5 words of one piece and occurs at least ``least`` times.  Cut after its
    first ``k`` words it scores ``floor(per * n(phrase) * total / (l * r))``, with the counts of the
    two parts; the lowest score counts, the smallest ``k`` among equals.  A phrase that one longer
    phrase holds at every occurrence is left out.  Equal scores rank by count, then by text.

    Returns ``lang, rank, phrase, a, l, r, n, score``: ``a`` is the phrase's count, ``n`` all words
    of the language.  A null language counts as ``und``; null and empty texts hold no words;
    repeated rows count again; an empty table gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    single = stored(_count_words(texts), "phrase_words")
    totals = stored(single.groupBy("lang").agg(F.sum("n").alias("total")), "phrase_totals")
    known = stored(single.where(F.col("n") >= least)
                   .select("*", F.lit(False).alias("grown"), F.lit(False).alias("preceded")), "phrases")
    words_ = known.select("lang", "phrase", F.lit(WORD).alias("kind"))
    common = docs.sparkSession.sparkContext.broadcast(_common_pairs(texts, _bit_table(words_), least))
    waits = _held_back(known)
    first = True
    while True:
        scored = stored(_scored(known, totals, per), "phrase_scores")
        best = stored(_best(scored, known, top), "phrases_best")
        # The score that still matters, once a language has enough phrases.
        least_score = (totals.join(best.where(F.col("rank") == top).select("lang", "score"), "lang", "left")
                       .select("lang", "total", F.coalesce("score", F.lit(0)).alias("matters")))
        open_ = known.where(~F.col("grown") & (F.col("words") < LONGEST)).join(least_score, "lang").where(
            F.expr(f"cast(total as decimal(38,0)) * {per} div n") >= F.col("matters"))
        if first:
            open_ = open_.join(waits, "lang").where(F.col("n") < F.col("waits"))
        hopeful = scored.join(least_score, "lang").where(F.col("score") >= F.col("matters"))
        asked = [open_.select("lang", "phrase", F.lit(GROW).alias("kind")),
                 hopeful.where(~F.col("preceded") & (F.col("words") < LONGEST))
                 .select("lang", "phrase", F.lit(PRECEDE)),
                 hopeful.select("lang", F.explode("lacking"), F.lit(COUNT))]
        marks = stored(reduce(DataFrame.union, asked).distinct(), "phrase_marks")
        if marks.isEmpty() and not first:
            break
        first = False
        found = _count_phrases(texts, _bit_table(marks.union(words_)), common).where(F.col("n") >= least)
        done = marks.groupBy("lang", "phrase").agg(F.bool_or(F.col("kind") == GROW).alias("grown"),
                                                   F.bool_or(F.col("kind") == PRECEDE).alias("preceded"))
        every = known.unionByName(found, allowMissingColumns=True).unionByName(
            done, allowMissingColumns=True)
        known = stored(every.groupBy("lang", "phrase").agg(
            F.max("words").alias("words"), F.max("n").alias("n"),
            F.coalesce(F.bool_or("grown"), F.lit(False)).alias("grown"),
            F.coalesce(F.bool_or("preceded"), F.lit(False)).alias("preceded")).where("n is not null"), "phrases")
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"),
                       "l", "r", "score").join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
