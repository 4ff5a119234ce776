"""Cross-checks of the cleaning job's stages, used to gate a snapshot write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelab.operators.decode import slot_columns
from tracelab.plans.cleaning import (
    CLEAN_COLUMNS,
    UPDATE_KIND,
    clean_trace,
    exclude_sessions,
    repair_sessions,
)
from tracelab.plans.quality import decode_game_states
from tracelab.sources.tables import TraceTables

DECODED_COLUMNS = ("phase", *slot_columns(), "news_visualized", "news_appeared")


def _row(spark: SparkSession, check: str, expected, actual) -> DataFrame:
    return spark.range(1).select(F.lit(check).alias("check"),
                                 F.lit(expected).cast("long").alias("expected"),
                                 F.lit(actual).cast("long").alias("actual"))


def _from(df: DataFrame, check: str, expected: F.Column, actual: F.Column) -> DataFrame:
    return df.agg(expected.cast("long").alias("expected"), actual.cast("long").alias("actual")) \
        .select(F.lit(check).alias("check"), "expected", "actual")


def reconcile_stages(tables: TraceTables, clean: DataFrame | None = None) -> DataFrame:
    """Six checks with ``check, expected, actual, passed``:

    repaired_single_start, repair_keeps_rows, decode_adds_columns, widen_drop_rows,
    clean_column_names and sessions_present.
    """
    spark = tables.trace_log.sparkSession
    log = tables.trace_log
    repaired = repair_sessions(log, tables.session_repairs)
    clean = clean if clean is not None else clean_trace(tables)

    repaired_ids = (tables.session_repairs.select(F.col("new_session_id").alias("session_id"))
                    .unionByName(tables.session_repairs.select("session_id")).distinct())
    starts = (repaired.where(F.col("verb") == F.lit("Start")).groupBy("session_id")
              .agg(F.count(F.lit(1)).alias("starts")))
    multi = repaired_ids.join(starts, "session_id").where(F.col("starts") > 1)
    checks = [_from(multi, "repaired_single_start", F.lit(0), F.count(F.lit(1)))]

    before = log.agg(F.count(F.lit(1)).alias("n"), F.count_if(
        F.col("type_name") == F.lit(UPDATE_KIND)).alias("singles"))
    after = repaired.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("type_name") == "String") | F.col("type_name").isNull()).alias("kept"))
    b, a = before.first(), after.first()
    checks.append(_row(spark, "repair_keeps_rows", 0, a["n"] - b["n"]))

    decoded = decode_game_states(log, tables.facility_codes)
    added = [c for c in decoded.columns if c not in log.columns and c in DECODED_COLUMNS]
    checks.append(_row(spark, "decode_adds_columns", len(DECODED_COLUMNS), len(added)))
    checks.append(_row(spark, "widen_drop_rows", b["singles"], a["n"] - a["kept"]))
    missing = set(clean.columns) ^ set(CLEAN_COLUMNS)
    checks.append(_row(spark, "clean_column_names", 0, len(missing)))

    present = clean.agg(F.count_distinct("session_id").alias("n")).first()["n"]
    expected = exclude_sessions(repaired.select("session_id"), tables.session_exclusions) \
        .agg(F.count_distinct("session_id").alias("n")).first()["n"]
    checks.append(_row(spark, "sessions_present", expected, present))

    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("check", "expected", "actual",
                      (F.col("expected") == F.col("actual")).alias("passed"))
