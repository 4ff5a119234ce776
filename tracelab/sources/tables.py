"""Declared schemas and loaders for the trace tables.

Tables are read with these schemas, never inferred, so a malformed file fails on
read instead of silently changing column types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRACE_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("time_stamp", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("time", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("verb", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("type_name", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("app_version", T.StringType()),
    T.StructField("statement_id", T.StringType()),
    T.StructField("export_file", T.StringType()),
    T.StructField("row_in_file", T.LongType()),
])

SESSION_REPAIRS_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("time_pattern", T.StringType()),
    T.StructField("new_session_id", T.StringType()),
    T.StructField("note", T.StringType()),
])

SESSION_EXCLUSIONS_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("noted_at", T.TimestampNTZType()),
])

FACILITY_CODES_SCHEMA = T.StructType([
    T.StructField("code", T.LongType()),
    T.StructField("name", T.StringType()),
])

STRATEGY_NAMES_SCHEMA = T.StructType([
    T.StructField("pattern", T.StringType()),
    T.StructField("label", T.StringType()),
])

SCHEMAS = {
    "trace_log": TRACE_LOG_SCHEMA,
    "session_repairs": SESSION_REPAIRS_SCHEMA,
    "session_exclusions": SESSION_EXCLUSIONS_SCHEMA,
    "facility_codes": FACILITY_CODES_SCHEMA,
    "strategy_names": STRATEGY_NAMES_SCHEMA,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class TraceTables:
    """The raw log and its hand-kept side tables."""

    trace_log: DataFrame
    session_repairs: DataFrame
    session_exclusions: DataFrame
    facility_codes: DataFrame
    strategy_names: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "TraceTables":
        return cls(*(read_table(spark, base_dir, n) for n in (
            "trace_log", "session_repairs", "session_exclusions", "facility_codes",
            "strategy_names")))

    def with_log(self, trace_log: DataFrame) -> "TraceTables":
        return TraceTables(trace_log, self.session_repairs, self.session_exclusions,
                           self.facility_codes, self.strategy_names)
