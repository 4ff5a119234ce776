"""Checks and profiles of the raw trace log, used to find junk before cleaning.

All of these are grouped aggregates with map-side combining, so a session or value
holding a large share of the log does not concentrate raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelab.functions.scalars import stamp_epoch, to_number
from tracelab.operators.decode import MALFORMED_REASONS, decode_states, malformed_reasons
from tracelab.operators.fills import DEFAULT_BUCKET_WIDTH, carry_fill, previous_row
from tracelab.runtime import bounded_rows, join_small
from tracelab.plans.cleaning import STATE_KIND, STATE_VARIABLE, UPDATE_KIND

PROFILE_COLUMNS = ("device", "type", "verb", "source", "type_name", "variable", "lang",
                   "app_version")

# Fields that identify a repeated record within a session.
RECORD_FIELDS = ("session_id", "time_stamp", "type", "verb", "source", "type_name",
                 "variable", "value")


def session_sizes(log: DataFrame) -> DataFrame:
    """Rows per session id, rows without session forming one group."""
    return log.groupBy("session_id").agg(F.count(F.lit(1)).alias("rows"))


def start_counts(log: DataFrame) -> DataFrame:
    """Number of ``Start`` records per session; more than one means merged games."""
    counts = (log.where(F.col("session_id").isNotNull()).groupBy("session_id")
              .agg(F.count_if(F.col("verb") == F.lit("Start")).alias("starts")))
    return counts.select("session_id", "starts", (F.col("starts") > 1).alias("merged"))


def duplicate_state_counts(log: DataFrame) -> DataFrame:
    """State records logged at least twice for one session and second."""
    states = log.where(F.col("type_name") == F.lit(STATE_KIND))
    groups = states.groupBy("session_id", "time_stamp").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("value").alias("distinct_values"))
    return groups.where(F.col("n") >= 2)


def dedupe_events(log: DataFrame, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """First row (smallest ``seq``) of each group of rows equal on ``fields``;
    nulls count as equal."""
    return log.groupBy(*fields).agg(F.min("seq").alias("seq")).select("seq", *fields)


def elapsed_time(log: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Seconds and minutes since the session's first row (smallest ``seq``)."""
    from tracelab.functions.scalars import round_even

    rows = log.where(F.col("session_id").isNotNull()).select(
        "seq", "session_id", stamp_epoch("time_stamp").alias("__t"))
    origin = {"__origin": (F.lit(True), F.col("__t"))}
    filled = carry_fill(rows, ["session_id"], "seq", [], origin, bucket_width)
    secs = (F.col("__t") - F.col("__origin")).alias("elapsed_s")
    return filled.select("seq", "session_id", secs).select(
        "seq", "session_id", "elapsed_s", round_even(F.col("elapsed_s") / 60.0, 2).alias("elapsed_min"))


def idle_gaps(log: DataFrame, threshold_s: int = 1800,
              bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Rows more than ``threshold_s`` seconds after the previous row of their session."""
    rows = log.where(F.col("session_id").isNotNull()).select(
        "seq", "session_id", stamp_epoch("time_stamp").alias("__t"))
    prev = previous_row(rows, ["session_id"], "seq", ["seq", "__t"], "__prev", bucket_width)
    gap = F.col("__t") - F.col("__prev__t")
    return prev.select("seq", "session_id", F.col("__prevseq").alias("prev_seq"),
                       gap.alias("gap_s")).where(F.col("gap_s") > threshold_s)


def profile_columns(log: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Frequency of every exact value, null included, of each profiled column."""
    texts = log.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = texts.unpivot(ids=[], values=list(columns), variableColumnName="column_name",
                         valueColumnName="value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def value_parse_rejects(log: DataFrame) -> DataFrame:
    """Variable updates whose value text is not a number, by variable and exact text."""
    updates = log.where(F.col("type_name") == F.lit(UPDATE_KIND))
    rejected = updates.where(to_number("value").isNull())
    return rejected.groupBy("variable", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("session_id").alias("sessions"))


def export_file_overlap(log: DataFrame) -> DataFrame:
    """Per export file: rows, rows whose record also appears in another file, seq
    range and distinct sessions."""
    per_file = log.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("rows"), F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"), F.count_distinct("session_id").alias("sessions"))
    pairs = log.groupBy("statement_id", "export_file").agg(F.count(F.lit(1)).alias("__c"))
    files = pairs.groupBy("statement_id").agg(F.count(F.lit(1)).alias("__files"))
    repeated = (pairs.join(files, "statement_id").groupBy("export_file")
                .agg(F.sum(F.when(F.col("__files") > 1, F.col("__c")).otherwise(0)).alias("repeated")))
    return per_file.join(repeated, "export_file").select(
        "export_file", "rows", F.col("repeated").cast("long").alias("repeated"), "first_seq",
        "last_seq", "sessions")


def select_sessions(log: DataFrame, listed: DataFrame) -> DataFrame:
    """Raw rows of the sessions in ``listed`` (session_id, reason), with the sorted
    distinct reasons each session is listed for."""
    reasons = listed.groupBy(F.col("session_id").alias("__listed")).agg(
        F.sort_array(F.collect_set("reason")).alias("reasons"))
    joined = join_small(log, reasons, F.col("session_id") == F.col("__listed"), "inner")
    return joined.select("seq", "session_id", "verb", "type_name", "reasons")


def decode_game_states(log: DataFrame, codes: DataFrame) -> DataFrame:
    """Every ``GameState`` row decoded into phase, slot fields and news lists."""
    from tracelab.operators.decode import facility_names

    states = log.where(F.col("variable") == F.lit(STATE_VARIABLE))
    return decode_states(states, facility_names(codes))


def malformed_states(log: DataFrame, codes: DataFrame, max_codes: int = 10_000) -> DataFrame:
    """State records that do not decode cleanly, one row per record and reason."""
    rows = bounded_rows(codes.select("code"), max_codes, "facility_codes")
    code_texts = F.array(*[F.lit(str(r["code"])) for r in rows if r["code"] is not None]) \
        if rows else F.array().cast("array<string>")
    states = log.where(F.col("variable") == F.lit(STATE_VARIABLE))
    listed = states.select("seq", "session_id", "value",
                           F.explode(malformed_reasons(F.col("value"), code_texts)).alias("reason"))
    return listed.select("seq", "session_id", "reason", "value")


def quality_report(log: DataFrame, exclusions: DataFrame, codes: DataFrame,
                   idle_threshold_s: int = 1800) -> DataFrame:
    """One row per health metric of a raw log load."""
    base = log.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(F.col("session_id").isNull()).alias("null_session_rows"),
        F.count_if(F.col("device").isNull()).alias("null_device_rows"),
        F.count_if(F.col("type_name") == F.lit(STATE_KIND)).alias("state_rows"),
    )
    repeated = (log.groupBy("statement_id").agg(F.count(F.lit(1)).alias("c"))
                .agg(F.count_if(F.col("c") > 1).alias("repeated_statements")))
    dup = duplicate_state_counts(log).agg(F.count(F.lit(1)).alias("duplicate_state_groups"))
    merged = start_counts(log).agg(F.count_if(F.col("merged")).alias("merged_sessions"))
    rejects = value_parse_rejects(log).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rejected_values"))
    malformed = malformed_states(log, codes).agg(
        F.count_distinct("seq").alias("malformed_states"))
    present = (exclusions.select("session_id").distinct()
               .join(log.select("session_id").distinct(), "session_id")
               .agg(F.count(F.lit(1)).alias("excluded_present")))
    gaps = idle_gaps(log, idle_threshold_s).agg(F.count(F.lit(1)).alias("idle_gaps"))
    parts = [base, repeated, dup, merged, rejects, malformed, present, gaps]
    longs = []
    for p in parts:
        longs.append(p.unpivot(ids=[], values=p.columns, variableColumnName="metric",
                               valueColumnName="value")
                     .select("metric", F.col("value").cast("long").alias("value")))
    out = longs[0]
    for part in longs[1:]:
        out = out.unionByName(part)
    return out


__all__ = [
    "MALFORMED_REASONS", "PROFILE_COLUMNS", "RECORD_FIELDS", "dedupe_events",
    "decode_game_states", "duplicate_state_counts", "elapsed_time", "export_file_overlap",
    "idle_gaps", "malformed_states", "profile_columns", "quality_report", "select_sessions",
    "session_sizes", "start_counts", "value_parse_rejects",
]


# Reference SQL for the raw-log checks, over the tables registered under their own
# names.  Tests compare each job with its statement.
SESSION_SIZES_SQL = """
SELECT session_id, count(*) AS rows FROM trace_log GROUP BY session_id
"""

START_COUNTS_SQL = """
SELECT session_id,
       count(*) FILTER (WHERE verb = 'Start') AS starts,
       count(*) FILTER (WHERE verb = 'Start') > 1 AS merged
FROM trace_log WHERE session_id IS NOT NULL GROUP BY session_id
"""

DUPLICATE_STATE_COUNTS_SQL = """
SELECT session_id, time_stamp, count(*) AS n, count(DISTINCT value) AS distinct_values
FROM trace_log WHERE type_name = 'String'
GROUP BY session_id, time_stamp HAVING count(*) >= 2
"""

DEDUPE_EVENTS_SQL = """
SELECT min(seq) AS seq, session_id, time_stamp, type, verb, source, type_name, variable, value
FROM trace_log
GROUP BY session_id, time_stamp, type, verb, source, type_name, variable, value
"""

EXPORT_FILE_OVERLAP_SQL = """
WITH files_per_record AS (
  SELECT statement_id, count(DISTINCT export_file) AS files FROM trace_log GROUP BY statement_id
)
SELECT t.export_file, count(*) AS rows,
       count(*) FILTER (WHERE f.files > 1) AS repeated,
       min(t.seq) AS first_seq, max(t.seq) AS last_seq,
       count(DISTINCT t.session_id) AS sessions
FROM trace_log t JOIN files_per_record f USING (statement_id)
GROUP BY t.export_file
"""

SELECT_SESSIONS_SQL = """
SELECT t.seq, t.session_id, t.verb, t.type_name, r.reasons
FROM trace_log t
JOIN (SELECT session_id, list_sort(list(DISTINCT reason)) AS reasons
      FROM session_exclusions GROUP BY session_id) r
  ON t.session_id = r.session_id
"""

# One grouped count per profiled column; GROUP BY keeps null as its own value.
PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n "
    f"FROM trace_log GROUP BY {c}" for c in PROFILE_COLUMNS)

ELAPSED_TIME_SQL = """
WITH t AS (
  SELECT seq, session_id,
         epoch(try_strptime(time_stamp, '%Y%m%dT%H:%M:%S'))::BIGINT AS secs
  FROM trace_log WHERE session_id IS NOT NULL
), o AS (
  SELECT seq, session_id, secs - first_value(secs) OVER (PARTITION BY session_id ORDER BY seq) AS elapsed_s
  FROM t
)
SELECT seq, session_id, elapsed_s, round_even(elapsed_s / 60.0, 2) AS elapsed_min FROM o
"""

IDLE_GAPS_SQL = """
WITH t AS (
  SELECT seq, session_id,
         epoch(try_strptime(time_stamp, '%Y%m%dT%H:%M:%S'))::BIGINT AS secs
  FROM trace_log WHERE session_id IS NOT NULL
), g AS (
  SELECT seq, session_id, lag(seq) OVER w AS prev_seq, secs - lag(secs) OVER w AS gap_s
  FROM t WINDOW w AS (PARTITION BY session_id ORDER BY seq)
)
SELECT seq, session_id, prev_seq, gap_s FROM g WHERE gap_s > 1800
"""

SESSION_STATS_SQL = """
SELECT session_id, count(*) AS rows, count(*) FILTER (WHERE verb = 'Start') AS starts,
       min(try_strptime(time_stamp, '%Y%m%dT%H:%M:%S')) AS first_ts,
       max(try_strptime(time_stamp, '%Y%m%dT%H:%M:%S')) AS last_ts,
       min(seq) AS first_seq
FROM trace_log WHERE session_id IS NOT NULL GROUP BY session_id
"""

VALUE_PARSE_REJECTS_SQL = """
SELECT variable, value, count(*) AS n, count(DISTINCT session_id) AS sessions
FROM trace_log
WHERE type_name = 'Single'
  AND NOT coalesce(
        regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(trim(value) AS DOUBLE)), false)
GROUP BY variable, value
"""
