"""A training-corpus pipeline over a documents table.

Toxic documents go, lines that recur across documents are cut, one document of each group of
near copies stays, documents that hold benchmark items go, and the rest is mixed to source
weights.  Each stage takes a session, the documents that the stage before it kept, and the folder
of the other tables.  It returns documents with the same columns; the last one adds how often
each is to be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelab.llm import decontamination, jaccard, mixing, templates, toxicity
from tracelab.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score(docs, model).where("score < 0.5").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines of recurring templates; their length follows."""
    cleaned = templates.drop_recurring_lines(docs).select(docs.columns)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars"))
                                     .otherwise(F.length("text").cast("long")))
    return cleaned


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies, the one with the smallest id."""
    return jaccard.drop_similar(docs, width=5, percent=80)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item, copied or edited."""
    marked = docs.withColumn("_text_hash", F.xxhash64("text"))
    leaks = decontamination.find_leaks(marked, spark.read.parquet(f"{folder}/benchmark.parquet"),
                                       key="_text_hash")
    leaks = stored(leaks.select("_text_hash").distinct(), "leaks")
    return marked.join(leaks, "_text_hash", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the mix takes, with their words and the words taken, repeats counted."""
    return mixing.mix_sources(docs).where("taken > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_leaks),
    ("source_mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
