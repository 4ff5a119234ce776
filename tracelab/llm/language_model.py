"""Log probabilities of texts from a hashed maximum-entropy model with word classes.

The probability of a word is that of its class after the words before it, times that of the
word within its class.  Frequent words are classes of their own; the others are classed by
their ending.  The class comes from a softmax over hashed features: the word before, the one
before that, the two together, and the third word back.  Weights start from the counts of
class after feature and are improved by gradient updates, each summed over the tasks of a
job.  Every training text takes part in one of the updates.  Within a class, words are weighted by their counts in all training texts.

Counts of frequent words fit a table of fixed size that every task gets.  The many rare ones
are looked up by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelab.llm import words
from tracelab.llm.storage import stored, summed_vector

CLASSES = 64
TOP_WORDS = 23
ENDINGS = CLASSES - TOP_WORDS - 1
FEATURES = 4
ROWS = 1 << 13
# The end of a text is a token with a class of its own.
END = np.uint64(0x5BD1E9955BD1E995)
# Slots of the table of frequent words.  A word with at least total/2**19 occurrences is frequent.
SLOT_BITS = 21
FREQUENT_BITS = 19
# Every task that sums weights hands on a whole vector, so small partitions are read together.
TASK_TOKENS = 4_000_000


@dataclass(frozen=True)
class Training:
    """Number of gradient updates, among which the training texts are dealt, and their rate."""

    updates: int = 3
    rate: float = 0.5


@dataclass
class Tokens:
    """Words of a chunk of texts, each text followed by its end."""

    word: np.ndarray
    ending: np.ndarray
    text: np.ndarray


def _tokens(texts: pa.Array) -> Iterator[tuple[int, int, Tokens]]:
    for lo, hi, data, offsets in words.chunks(texts):
        hashes, starts, ends = words.hash_words(data, lower=True)
        last = words.lowered(data)
        pair = last[ends - 1].astype(np.uint64) * np.uint64(256) + last[np.maximum(ends - 2, 0)]
        ending = (words.mix(pair + np.uint64(7)) % np.uint64(ENDINGS)).astype(np.int64)
        bounds = np.searchsorted(starts, offsets)
        text = np.repeat(np.arange(hi - lo), np.diff(bounds))
        yield lo, hi, Tokens(np.insert(hashes, bounds[1:], END), np.insert(ending, bounds[1:], -1),
                             np.insert(text, bounds[1:], np.arange(hi - lo)))


def _features(t: Tokens) -> list[np.ndarray]:
    """Weight rows of every token; places before a text count as ends."""
    def back(k: int) -> np.ndarray:
        before = np.full(len(t.word), END)
        same = t.text[k:] == t.text[:-k] if len(t.text) > k else np.zeros(0, bool)
        before[k:][same] = t.word[:len(same)][same]
        return before

    one, two, three = back(1), back(2), back(3)
    keys = (one + np.uint64(1), two + np.uint64(2), one * np.uint64(31) + two, three + np.uint64(3))
    return [(words.mix(k) % np.uint64(ROWS)).astype(np.int64) + i * ROWS for i, k in enumerate(keys)]


def _classes(t: Tokens, top: np.ndarray) -> np.ndarray:
    """Class of every token; ``top`` holds the most frequent words in ascending order."""
    found = t.ending + TOP_WORDS
    if len(top):
        at = np.minimum(np.searchsorted(top, t.word), len(top) - 1)
        found = np.where(top[at] == t.word, at, found)
    return np.where(t.word == END, CLASSES - 1, found)


def _class_logs(features: list[np.ndarray], classes: np.ndarray, weights: np.ndarray, bias: np.ndarray,
                rows: int = 8192) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Per run of tokens: its place, log probabilities of their classes, and all probabilities."""
    for a in range(0, len(classes), rows):
        at = slice(a, min(a + rows, len(classes)))
        logits = bias + weights[features[0][at]]
        for f in features[1:]:
            logits += weights[f[at]]
        own = logits[np.arange(len(logits)), classes[at]]
        shares = np.exp(logits, out=logits)
        total = shares.sum(axis=1)
        yield at, own - np.log(total), shares / total[:, None]


def _fit(texts: DataFrame, top: np.ndarray, share: np.ndarray, training: Training,
         tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias.  ``texts`` has ``key`` and ``text``; ``share`` is each class's part of all tokens."""
    spark = texts.sparkSession
    cells = FEATURES * ROWS * CLASSES
    texts = texts.coalesce(max(spark.sparkContext.defaultParallelism, -(-tokens // TASK_TOKENS)))

    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for _, _, t in _tokens(batch.column(0)):
            classes = _classes(t, top)
            for f in _features(t):
                np.add.at(total, f * CLASSES + classes, 1.0)

    pairs = summed_vector(texts.select("text"), cells, count).reshape(-1, CLASSES)
    seen = pairs.sum(axis=1, keepdims=True)
    weights = (0.5 * np.log((pairs + 5 * share) / (seen + 5) / share)).astype(np.float32)
    bias = np.log(share).astype(np.float32)

    columns = np.arange(CLASSES)
    for update in range(training.updates):
        now = spark.sparkContext.broadcast(weights)

        def slope(batch: pa.RecordBatch, total: np.ndarray) -> None:
            slopes, hits = total[:cells], total[cells:]
            for _, _, t in _tokens(batch.column(0)):
                features, classes = _features(t), _classes(t, top)
                for at, _, shares in _class_logs(features, classes, now.value, bias):
                    shares[np.arange(len(shares)), classes[at]] -= 1
                    errors = shares.astype(np.float64).ravel()
                    for f in features:
                        np.add.at(slopes, (f[at][:, None] * CLASSES + columns).ravel(), errors)
                        np.add.at(hits, f[at], 1.0)

        batch = texts.where(F.pmod(F.xxhash64("key"), F.lit(training.updates)) == update)
        total = summed_vector(batch.select("text"), cells + FEATURES * ROWS, slope)
        # The curvature of a weight is about its class's share of the tokens that have the feature.
        steps = total[:cells].reshape(-1, CLASSES) / (2 * total[cells:, None] * share + 20)
        weights = weights - (training.rate * steps).clip(-1, 1).astype(np.float32)
    return weights, bias


def score_texts(documents: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text",
                training: Training = Training()) -> DataFrame:
    """Log10 probability of every text, its end included, under two models.

    All rows for which ``held_out`` is not true are learned from.  Returns ``key``,
    ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those found in training
    texts), ``train_tokens``, ``base_score`` (word counts alone, smoothed by 0.1) and ``score`` (the
    class model).  A-Z are lowered; null and empty texts consist of their end.  Repeated
    rows count as often as they occur.  Without training texts every token is unknown.
    """
    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"),
                            F.coalesce(held_out, F.lit(False)).alias("held"))
    known = rows.where("not held").select("key", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(t.word, t.ending) for _, _, t in _tokens(batch.column(0))]
            if parts:
                word, first, n = np.unique(np.concatenate([p[0] for p in parts]), return_index=True,
                                           return_counts=True)
                ending = np.concatenate([p[1] for p in parts])[first]
                yield pa.RecordBatch.from_pydict({"word": word.view(np.int64), "ending": ending, "n": n})

    counts = stored(known.select("text").mapInArrow(count, "word long, ending long, n long")
                    .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")), "words")
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    total, distinct = sum(r["n"] for r in by_ending), sum(r["v"] for r in by_ending)

    # At most 2**FREQUENT_BITS words can reach this count, so the table has a fixed bound.
    frequent = counts.where(F.col("n") >= max(2.0, total / 2 ** FREQUENT_BITS)).orderBy(
        F.desc("n"), "word").toArrow()
    word = frequent["word"].to_numpy().view(np.uint64)
    n = frequent["n"].to_numpy()
    own = np.flatnonzero(word != END)[:TOP_WORDS]
    own = own[np.argsort(word[own])]
    top = word[own]
    class_n, class_v = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in by_ending:
        at = CLASSES - 1 if r["ending"] < 0 else r["ending"] + TOP_WORDS
        class_n[at], class_v[at] = r["n"], r["v"]
    for i, j in enumerate(own):
        at = frequent["ending"][int(j)].as_py() + TOP_WORDS
        class_n[at], class_v[at] = class_n[at] - n[j], class_v[at] - 1
        class_n[i], class_v[i] = n[j], 1
    weights, bias = _fit(known, top, (class_n + 1) / (class_n.sum() + CLASSES), training, total)

    # Of frequent words that fall into one slot the most frequent stays; the others are joined.
    slot = (word >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    first = np.unique(slot, return_index=True)[1]
    sent = documents.sparkSession.sparkContext.broadcast(
        (weights, word[first], np.log(n[first] + 0.1).astype(np.float64)))
    within = np.log(class_n + 0.1 * (class_v + 1))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        model, table_words, table_logs = sent.value
        slots, logs = np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS)
        at = (table_words >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        slots[at], logs[at] = table_words, table_logs
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for lo, hi, t in _tokens(batch.column(1)):
                size = hi - lo
                classes = _classes(t, top)
                value = -within[classes]
                for part, own_logs, _ in _class_logs(_features(t), classes, model, bias):
                    value[part] += own_logs
                at = (t.word >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
                found = slots[at] == t.word
                counted = np.where(found, logs[at], 0.0)
                rare = ~found
                cuts = np.append(0, np.cumsum(np.bincount(t.text[rare], minlength=size)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, size), batch.column(2).slice(lo, size),
                     pa.array(np.arange(row, row + size)), pa.array(np.bincount(t.text, minlength=size)),
                     pa.array(np.bincount(t.text[found], minlength=size)),
                     pa.array(np.bincount(t.text, weights=counted, minlength=size)),
                     pa.array(np.bincount(t.text, weights=value, minlength=size)),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(t.word[rare].view(np.int64)))],
                    names=["key", "held", "row", "n_tokens", "n_found", "count_logs", "class_logs", "rare"])
                row += size

    scored = stored(rows.select("key", "text", "held").mapInArrow(
        rate, f"key {kind}, held boolean, row long, n_tokens long, n_found long, count_logs double, "
              "class_logs double, rare array<long>"), "scored")
    rare = (scored.select("row", F.explode("rare").alias("word"))
            .join(counts.select("word", "n"), "word", "left").groupBy("row")
            .agg(F.count("n").alias("n_rare"), F.sum(F.log(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_logs")))
    summed = scored.drop("rare").join(rare, "row", "left").na.fill(0, ["n_rare", "rare_logs"])
    counted = F.col("count_logs") + F.col("rare_logs")
    ten = math.log(10)
    return summed.select(
        F.col("key").alias(key), F.col("held").alias("held_out"), "n_tokens",
        (F.col("n_found") + F.col("n_rare")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        ((counted - F.col("n_tokens") * math.log(total + 0.1 * (distinct + 1))) / ten).alias("base_score"),
        ((counted + F.col("class_logs")) / ten).alias("score"))
