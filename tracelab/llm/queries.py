"""Corpus jobs over a folder of Parquet tables, each with its production settings.

Every function takes a session and the folder, reads whole tables and returns one row
per document or page unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelab.llm import (decontamination, jaccard, language_model, mixing, nearest, phrases, privacy,
                          quality, secrets, spans, templates, toxicity, webpages)
from tracelab.llm.storage import stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """A fixed fold number from a key, the same in every run."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-duplicate documents: 4-word shingles, Jaccard similarity from 0.85."""
    return jaccard.similar_texts(_table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(_fold("doc_id", 5) != 0)
    model = toxicity.fit(documents, labels)
    return toxicity.score(documents, model, keep=["doc_id"]).select(
        "doc_id", (F.coalesce(_fold("doc_id", 5), F.lit(-1)) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes, its sources weighing 5, 2 and 1 in turn."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, copied or edited, with their alignment scores."""
    return decontamination.find_leaks(_table(spark, folder, "documents"),
                                      _table(spark, folder, "benchmark"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines of templates that recur across documents."""
    return templates.drop_recurring_lines(_table(spark, folder, "documents")).select(
        "doc_id", "text", "n_dropped")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document; trusted are those labelled good."""
    trusted = _table(spark, folder, "labels").where("quality = 1 and doc_id is not null")
    return quality.judge_quality(_table(spark, folder, "documents"), trusted)


def _digest(found: Column) -> Column:
    """A checksum of a list of spans."""
    return F.sha2(spans.listed(found), 256)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by known format, a checksum of those, and all spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents")).select(
        "doc_id", "known", "secrets")
    return found.select(
        "doc_id", *[spans.count_of(F.col("known"), kind).alias(f"n_{kind}") for kind in secrets.KNOWN],
        _digest(F.col("known")).alias("base_sha256"), spans.listed(F.col("secrets")).alias("spans"))


def document_privacy(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a checksum of those, and all spans."""
    found = privacy.find_private(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *[spans.count_of(F.col("known"), kind).alias(f"n_{kind}") for kind in privacy.PROTECTED],
        _digest(F.col("known")).alias("base_sha256"), spans.listed(F.col("private")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return webpages.main_texts(_table(spark, folder, "pages"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    return language_model.score_texts(_table(spark, folder, "documents"), _fold("doc_id", 10) == 0)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language: 2 to 5 words, found 100 times or more."""
    return phrases.mine_phrases(_table(spark, folder, "documents"), least=100, top=2000)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For one vector in twenty, the 20 others with the largest inner product, in 64ths."""
    vectors = stored(nearest.quantised(_table(spark, folder, "embeddings"), "vec_id", "embedding", 64), "vectors")
    return nearest.top_scores(vectors.where("id % 20 = 0"), vectors, k=20)
