"""Landing, snapshots and CSV export of trace tables.

Every writer targets a folder passed by the caller and is safe to run again
without removing anything already there: landing appends only records it has not
stored before, a snapshot written again becomes the stamp's new version, and CSV export
needs a new folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelab.functions.scalars import stamp_to_timestamp
from tracelab.runtime import one_per_key, read_if_stored
from tracelab.sources.tables import TRACE_LOG_SCHEMA

RAW_LOG_SCHEMA = T.StructType(
    [f for f in TRACE_LOG_SCHEMA.fields if f.name in ("seq", "session_id", "device", "time_stamp")]
    + [T.StructField("ts", T.TimestampNTZType())]
    + [f for f in TRACE_LOG_SCHEMA.fields
       if f.name not in ("seq", "session_id", "device", "time_stamp")])

# A record is set aside whole, so it can be repaired and landed from the quarantine.
QUARANTINE_SCHEMA = T.StructType(list(TRACE_LOG_SCHEMA.fields) + [T.StructField("reason", T.StringType())])


def ingest_exports(log: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Land exported rows as a typed raw log partitioned by date, plus a quarantine.

    A record is a ``statement_id``; where files overlap, the row with the smallest
    ``seq`` is kept.  Records without
    session id or with an unreadable ``time_stamp`` go to the quarantine with a
    reason.  Records already landed in either table are left out and the rest is
    appended, so running the job again over the same files adds nothing and never
    rewrites what an earlier run stored.  Returns the two tables read back.
    """
    spark = log.sparkSession
    first = one_per_key(log, "statement_id", ("seq",))
    stored = [t.select("statement_id") for t in (
        read_if_stored(spark, f"{out_dir}/raw_log", RAW_LOG_SCHEMA),
        read_if_stored(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)) if t is not None]
    if stored:
        # Stored ids are as many as the records landed; Spark picks the join by size.
        first = first.join(reduce(DataFrame.unionByName, stored), "statement_id", "left_anti")
    ts = stamp_to_timestamp(F.col("time_stamp"))
    reason = (F.when(F.col("session_id").isNull(), F.lit("null_session_id"))
              .when(ts.isNull(), F.lit("bad_time_stamp")))
    marked = first.select("*", ts.alias("ts"), reason.alias("__reason"))
    good = marked.where(F.col("__reason").isNull()).select(*RAW_LOG_SCHEMA.fieldNames())
    bad = marked.where(F.col("__reason").isNotNull()).select(
        *TRACE_LOG_SCHEMA.fieldNames(), F.col("__reason").alias("reason"))
    good.write.mode("append").partitionBy("date").parquet(f"{out_dir}/raw_log")
    bad.write.mode("append").partitionBy("reason").parquet(f"{out_dir}/quarantine")
    raw = spark.read.schema(RAW_LOG_SCHEMA).parquet(f"{out_dir}/raw_log").select(
        *RAW_LOG_SCHEMA.fieldNames())
    quarantine = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{out_dir}/quarantine")
    return raw, quarantine


def _versions(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("snapshot", T.StringType()),
                                         T.StructField("version", T.LongType())])


def _latest_version(table: DataFrame | None, stamp: str) -> int:
    """The newest version of a stamp, 0 if it was never written; reads partition names only."""
    if table is None:
        return 0
    newest = table.where(F.col("snapshot") == F.lit(stamp)).agg(F.max("version")).first()[0]
    return newest or 0


def write_snapshot(clean: DataFrame, checks: DataFrame, table_dir: str, stamp: str) -> bool:
    """Store ``clean`` under ``snapshot = stamp`` only if every check passed.

    Writing a stamp again replaces it: the rows go into a new version, and readers see the
    newest version alone.  Files of earlier versions and other stamps are not touched, so
    a write that stops half-way leaves the last snapshot as it was.  Returns whether the
    snapshot was written.
    """
    failed = checks.where(~F.coalesce(F.col("passed"), F.lit(False))).limit(1).count()
    if failed:
        return False
    table = read_if_stored(clean.sparkSession, table_dir, _versions(clean.schema))
    version = _latest_version(table, stamp) + 1
    (clean.withColumn("snapshot", F.lit(stamp)).withColumn("version", F.lit(version).cast("long"))
     .write.mode("append").partitionBy("snapshot", "version").parquet(table_dir))
    return True


def read_snapshot(spark: SparkSession, table_dir: str, stamp: str, schema: T.StructType) -> DataFrame:
    """The newest version of one snapshot, with the clean table's columns and ``snapshot``;
    every other partition is pruned.  An unknown stamp or table gives no rows."""
    table = read_if_stored(spark, table_dir, _versions(schema))
    if table is None:
        return spark.createDataFrame([], _versions(schema)).drop("version")
    return table.where((F.col("snapshot") == F.lit(stamp))
                       & (F.col("version") == _latest_version(table, stamp))).drop("version")


def number_text(c: str) -> F.Column:
    """A double as its shortest decimal text: whole numbers without a fraction."""
    x = F.col(c)
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(1e15))
    return F.when(whole, x.cast("long").cast("string")).otherwise(x.cast("string"))


def export_csv(df: DataFrame, out_dir: str) -> None:
    """Write ``df`` as comma-separated text with a header line per file.

    Numbers are written in their shortest decimal form, nulls as empty fields, and
    fields holding commas, quotes or line breaks are quoted.  ``out_dir`` must not
    exist yet; nothing already on disk is replaced.
    """
    texts = df.select(*[number_text(f.name).alias(f.name)
                        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
                        else F.col(f.name).cast("string").alias(f.name) for f in df.schema.fields])
    # Spark trims fields by default; spaces are part of the text.
    (texts.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out_dir))


# Stands for a quoted empty field while reading, which Spark would take for a null.
_EMPTY = "\x01empty\x01"


def read_csv(spark: SparkSession, in_dir: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`export_csv` back with the given types."""
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.schema(text).option("header", True).option("escape", '"')
           .option("emptyValue", _EMPTY).option("multiLine", True).csv(in_dir))
    return raw.select(*[F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name))
                        .cast(f.dataType).alias(f.name) for f in schema.fields])
