"""Search for benchmark items in training texts: shared n-grams, then local alignment.

Each test item is cut into word n-grams.  Training texts are scanned once for places that
hold any of them; a fixed-size bit filter of the items' n-grams keeps everything else out.
A place is compared with every item that it shares an n-gram with, however often that n-gram
occurs, so leaks that are repeated many times are found like single ones.  Places that hold
too few of an item's words to reach the score are passed over; Smith-Waterman alignment over
words scores the others, so copies with words replaced, added or left out are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelab.llm import words
from tracelab.llm.storage import stored, summed_vector

FILTER_BITS = 21
# Words kept on either side of a hit; hits nearer to each other form one place.
MARGIN = 64


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places of each n-gram in the filter."""
    return ((grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64),
            (grams & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64))


def _windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams and text bounds, without the stand-ins of texts shorter than an n-gram."""
    grams, cuts = words.shingles(hashes, bounds, width)
    full = np.repeat(np.diff(bounds) >= width, np.diff(cuts))
    return grams[full], np.append(0, np.cumsum(np.where(np.diff(bounds) >= width, np.diff(cuts), 0)))


def alignment(item: np.ndarray, place: np.ndarray) -> tuple[int, int]:
    """Best local alignment of two word sequences, and the end of it in ``place``.

    A match scores 1; a replaced, added or missing word costs 1.
    """
    at = np.arange(len(place) + 1)
    above, best, end = np.zeros(len(place) + 1, np.int64), 0, 0
    for word in item:
        row = np.zeros(len(place) + 1, np.int64)
        row[1:] = np.maximum(above[:-1] + np.where(place == word, 1, -1), above[1:] - 1)
        np.maximum(row, 0, out=row)
        # A run of added words lowers the score by 1 a word from the best start before it.
        above = np.maximum.accumulate(row + at) - at
        top = int(above.argmax())
        if above[top] > best:
            best, end = int(above[top]), top
    return best, end


def find_leaks(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text", width: int = 4,
               least_score: float = 0.5) -> DataFrame:
    """Pairs of a training text and a test item that it holds, edited or not.

    ``score`` is the alignment score over the item's words: 1 for a word-for-word copy.
    Pairs from ``least_score`` are returned with ``first_word`` and ``last_word``, the
    part of the text searched around the best match, counted from 0.  Case of A-Z is
    ignored.

    Null and empty texts hold nothing; items of fewer than ``width`` words are too short
    to be told from chance and are never found.  Each pair of keys is returned once, with
    its best place, however often rows or items repeat.  Rows with a null key are
    searched too and return a null key.
    """
    item_type = items.schema[item_key].dataType.simpleString()
    key_type = documents.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, hashes, bounds in words.hashed_texts(batch.column(1), lower=True):
                grams, cuts = _windows(hashes, bounds, width)
                yield pa.RecordBatch.from_pydict({
                    "item": batch.column(0).slice(lo, hi - lo),
                    "words": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                                      pa.array(hashes.view(np.int64))),
                    "grams": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()),
                                                      pa.array(grams.view(np.int64)))})

    tests = stored(items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text"))
                   .mapInArrow(cut, f"item {item_type}, words array<long>, grams array<long>")
                   .where("size(grams) > 0").distinct()
                   .select(F.monotonically_increasing_id().alias("test"), "*"), "items")

    def mark(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for slots in _slots(batch.column(0).flatten().to_numpy().view(np.uint64)):
            total[slots] = 1

    known = documents.sparkSession.sparkContext.broadcast(
        np.packbits(summed_vector(tests.select("grams"), 1 << FILTER_BITS, mark) > 0))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.unpackbits(known.value).astype(bool)
        for batch in batches:
            rows, firsts, places, grams_of = [], [], [], []
            for lo, _, hashes, bounds in words.hashed_texts(batch.column(1), lower=True):
                grams, cuts = _windows(hashes, bounds, width)
                one, two = _slots(grams)
                hits = np.flatnonzero(held[one] & held[two])
                if not len(hits):
                    continue
                owner = np.searchsorted(cuts, hits, side="right") - 1
                word = hits - cuts[owner] + bounds[owner]
                apart = (np.diff(owner) > 0) | (np.diff(word) > MARGIN)
                for part in np.split(np.arange(len(hits)), np.flatnonzero(apart) + 1):
                    text_at = owner[part[0]]
                    first = max(bounds[text_at], word[part[0]] - MARGIN)
                    last = min(bounds[text_at + 1], word[part[-1]] + width + MARGIN)
                    rows.append(lo + text_at)
                    firsts.append(first - bounds[text_at])
                    places.append(hashes[first:last].view(np.int64))
                    grams_of.append(np.unique(grams[hits[part]]).view(np.int64))
            yield pa.RecordBatch.from_pydict({
                "key": batch.column(0).take(pa.array(rows, pa.int64())),
                "first_word": pa.array(firsts, pa.int64()),
                "words": pa.array(places, pa.list_(pa.int64())),
                "grams": pa.array(grams_of, pa.list_(pa.int64()))})

    places = stored(documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
                    .mapInArrow(scan, f"key {key_type}, first_word long, words array<long>, "
                                      "grams array<long>")
                    .select(F.monotonically_increasing_id().alias("place"), "*"), "places")

    hits = places.select("place", F.explode("grams").alias("gram"))
    grams = tests.select("test", F.explode(F.array_distinct("grams")).alias("gram"))
    pairs = hits.join(grams, "gram").select("place", "test").distinct()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for item, place in zip(batch.column("item_words"), batch.column("words")):
                item, place = item.values.to_numpy(), place.values.to_numpy()
                # No more words can match than the place holds at all.
                most = np.isin(item, place).sum() / len(item)
                scores.append(alignment(item, place)[0] / len(item) if most >= least_score else 0.0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("key", "item", "first_word", "last_word")),
                 pa.array(scores, pa.float64())],
                names=["key", "item", "first_word", "last_word", "score"])

    scored = (pairs.join(places.drop("grams"), "place")
              .join(tests.select("test", "item", F.col("words").alias("item_words")), "test")
              .withColumn("last_word", F.col("first_word") + F.size("words") - 1)
              .select("key", "item", "first_word", "last_word", "words", "item_words")
              .mapInArrow(align, f"key {key_type}, item {item_type}, first_word long, "
                                 "last_word long, score double"))
    best = (scored.where(F.col("score") >= least_score).groupBy("key", "item")
            .agg(F.max(F.struct("score", (-F.col("first_word")).alias("early"), "last_word")).alias("b")))
    return best.select(F.col("key").alias(key), F.col("item").alias(item_key), "b.score",
                       (-F.col("b.early")).alias("first_word"), "b.last_word")
