"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

The model is a logistic regression fitted with FTRL-proximal updates: every feature has a
learning rate of its own, which falls as the feature is seen, and an L1 penalty keeps the
weights of uninformative features at exactly zero.  The weights that remain are few, so
they reach every task, and whole texts are scored in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelab.llm import words

FEATURE_BITS = 20


@dataclass(frozen=True)
class Training:
    """Settings of a fit.

    ``sample_rows`` bounds the labelled rows that are learned from: where there are more,
    a hash of the key picks about that many.  They are dealt to groups of about
    ``group_rows``; each group is fitted by one task, and the weights are averaged.
    """

    sample_rows: int = 24_000
    group_rows: int = 6_000
    passes: int = 4
    rate: float = 1.0
    l1: float = 8.0
    l2: float = 0.1


@dataclass(frozen=True)
class Model:
    """Nonzero weights by feature number, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts in a chunk, and the text that each belongs to.

    Features are words, pairs of neighbours, and pairs with one word between them.
    """
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    found, owners = [hashes], [owner]
    for gap, salt in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        if len(hashes) > gap:
            near = owner[gap:] == owner[:-gap]
            pair = words.mix(hashes[:-gap] * np.uint64(salt) + hashes[gap:])
            found.append(pair[near])
            owners.append(owner[gap:][near])
    numbers = (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    return numbers, np.concatenate(owners)


def _text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of every text, in ascending order."""
    for lo, hi, hashes, bounds in words.hashed_texts(texts, lower=True):
        numbers, owners = _features(hashes, bounds)
        both = np.unique((owners << FEATURE_BITS) | numbers)
        cuts = np.searchsorted(both, np.arange(hi - lo + 1) << FEATURE_BITS)
        for i in range(hi - lo):
            yield both[cuts[i]:cuts[i + 1]] & ((1 << FEATURE_BITS) - 1)


def _fit_group(rows: list[np.ndarray], labels: np.ndarray, t: Training) -> np.ndarray:
    """FTRL-proximal over the rows of one group; the last weight is the bias."""
    bias = 1 << FEATURE_BITS
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        own = z[at]
        shrunk = np.sign(own) * np.maximum(np.abs(own) - np.where(at == bias, 0.0, t.l1), 0.0)
        return -shrunk / ((1.0 + np.sqrt(n[at])) / t.rate + t.l2)

    rows = [np.append(r, bias) for r in rows]
    for _ in range(t.passes):
        for at, label in zip(rows, labels):
            w = weights(at)
            slope = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            seen = n[at] + slope * slope
            z[at] += slope - (np.sqrt(seen) - np.sqrt(n[at])) / t.rate * w
            n[at] = seen
    return weights(np.arange(bias + 1))


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        label: str = "toxic", training: Training = Training()) -> Model:
    """Learn from the rows of ``labels`` (key and a 0/1 label) and the texts they name.

    Rows with a null key or label are passed over.  Without any labelled row the model is
    empty and scores every text 0.5.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")
                          ).where("key is not null and label is not null")
    total = known.count()
    if total > training.sample_rows:
        part = int(training.sample_rows / total * (1 << 30))
        known = known.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < part)
    groups = max(1, round(min(total, training.sample_rows) / training.group_rows))
    # The sample's size is bounded, so it may go to every task.
    rows = (documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .join(F.broadcast(known), "key")
            .select(F.pmod(F.xxhash64("key", F.lit(1)), F.lit(groups)).alias("group"),
                    F.xxhash64("key", F.lit(2)).alias("place"), "text", "label"))

    def fit_group(table: pa.Table) -> pa.Table:
        texts = table["text"].combine_chunks()
        found = list(_text_features(texts))
        # Rows arrive in any order; a fixed one makes reruns agree.
        order = sorted(range(len(found)), key=lambda i: (table["place"][i].as_py(),
                                                         found[i].sum(), table["label"][i].as_py()))
        weights = _fit_group([found[i] for i in order],
                             table["label"].to_numpy()[order].astype(float), training)
        at = np.flatnonzero(weights)
        return pa.table({"feature": pa.array(at), "weight": pa.array(weights[at])})

    fitted = (rows.groupBy("group").applyInArrow(fit_group, "feature long, weight double")
              .groupBy("feature").agg((F.sort_array(F.collect_list("weight"))).alias("w"))
              .selectExpr("feature", f"aggregate(w, 0D, (a, x) -> a + x) / {groups} as weight")
              .orderBy("feature").toArrow())
    at, weight = fitted["feature"].to_numpy(), fitted["weight"].to_numpy()
    is_bias = at == 1 << FEATURE_BITS
    return Model(at[~is_bias], weight[~is_bias], float(weight[is_bias].sum()))


def score(documents: DataFrame, model: Model, text: str = "text",
          keep: list[str] | None = None) -> DataFrame:
    """Every row with ``score``, the probability from 0 to 1 that its text is toxic.

    Whole texts are scored; one without words, null included, gets the score of the bias.
    ``keep`` names the columns to return (all by default); one named score is replaced.
    """
    kept = [c for c in (keep or documents.columns) if c != "score"]
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        dense[sent.value.features] = sent.value.weights
        for batch in batches:
            logits = np.full(len(batch), sent.value.bias)
            for lo, hi, hashes, bounds in words.hashed_texts(batch.column(len(kept)), lower=True):
                numbers, owners = _features(hashes, bounds)
                hit = np.flatnonzero(dense[numbers])
                both = np.unique((owners[hit] << FEATURE_BITS) | numbers[hit])
                logits[lo:hi] += np.bincount(both >> FEATURE_BITS, minlength=hi - lo,
                                             weights=dense[both & ((1 << FEATURE_BITS) - 1)])
            scores = 1.0 / (1.0 + np.exp(-np.clip(logits, -700, 700)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], pa.array(scores)],
                                             names=[*(f"c{i}" for i in range(len(kept))), "score"])

    given = documents.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)],
                             F.col(text).alias("scored_text"))
    fields = ", ".join(f"c{i} {given.schema[i].dataType.simpleString()}" for i in range(len(kept)))
    scored = given.mapInArrow(rate, f"{fields}, score double" if kept else "score double")
    return scored.toDF(*kept, "score")
