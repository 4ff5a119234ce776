"""Session-level summaries of the clean action table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelab.runtime import checkpoint_root
from tracelab.functions.scalars import round_even
from tracelab.operators.fills import DEFAULT_BUCKET_WIDTH, first_rows, previous_row


def session_durations(clean: DataFrame) -> DataFrame:
    """Largest elapsed second and row count of every session."""
    return clean.groupBy("session_id").agg(F.max("elapsed_s").alias("duration_s"),
                                           F.count(F.lit(1)).alias("rows"))


def duration_by_device(clean: DataFrame) -> DataFrame:
    """Each distinct (session, device) pair with the session's full duration; a
    session on two tablets appears under both, null device included."""
    pairs = clean.select("session_id", "device").distinct()
    return pairs.join(session_durations(clean).select("session_id", "duration_s"), "session_id")


def long_sessions(clean: DataFrame, threshold_s: int = 4000) -> DataFrame:
    """Sessions whose duration is strictly above ``threshold_s``."""
    return (session_durations(clean).where(F.col("duration_s") > threshold_s)
            .select("session_id", "duration_s"))


def mean_duration(clean: DataFrame, digits: int = 2) -> DataFrame:
    """Mean session duration in seconds and minutes, rounded half-even."""
    mean = F.avg("duration_s")
    return session_durations(clean).agg(
        F.count(F.lit(1)).alias("sessions"), round_even(mean, digits).alias("mean_s"),
        round_even(mean / 60.0, digits).alias("mean_min"))


def ordered_positions(df: DataFrame, order: Sequence, out: str = "position") -> DataFrame:
    """Number the rows of ``df`` 1.. in ``order`` with no gaps, without a global window.

    Rows are range-partitioned on the order, numbered within each partition, and
    offset by the row counts of earlier partitions (one row per partition).  The ranged
    rows are written once: their bounds come from a sample, and the counts and the numbers
    must see the same ones.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("__p", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("__i", F.row_number().over(
        Window.partitionBy("__p").orderBy(*order)))
    sizes = local.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select("__p", F.coalesce(F.sum("__n").over(
        Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__o"))
    numbered = local.join(F.broadcast(offsets), "__p")
    return numbered.withColumn(out, (F.col("__o") + F.col("__i")).cast("long")).drop(
        "__p", "__i", "__o")


def rank_sessions(clean: DataFrame) -> DataFrame:
    """Sessions from longest to shortest duration, ties by ascending id."""
    durations = session_durations(clean).select("session_id", "duration_s")
    return ordered_positions(durations, [F.col("duration_s").desc_nulls_last(),
                                         F.col("session_id").asc()])


def top_values(clean: DataFrame, col: str = "elapsed_s", n: int = 6) -> DataFrame:
    """The ``n`` largest distinct values of ``col`` with their row counts and the
    smallest session id holding each."""
    groups = clean.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
        F.count(F.lit(1)).alias("count"), F.min("session_id").alias("session_id"))
    return groups.orderBy(F.col("value").desc()).limit(n)


def session_slice(clean: DataFrame, n: int = 5, from_end: bool = False,
                  between: tuple[int, int] | None = None,
                  bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The first (or last) ``n`` rows of each session, optionally inside an
    inclusive window of elapsed seconds."""
    rows = clean.select("seq", "session_id", "elapsed_s")
    if between is not None:
        rows = rows.where(F.col("elapsed_s").between(between[0], between[1]))
    return first_rows(rows, ["session_id"], "seq", n, from_end, "position", bucket_width)


def row_deltas(clean: DataFrame, columns: Sequence[str] = ("EnergyHuman", "EnergyGreen",
                                                           "EnergyFossil", "elapsed_s"),
               bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Change of each column from the previous row of the same session."""
    rows = clean.select("seq", "session_id", *columns)
    prev = previous_row(rows, ["session_id"], "seq", list(columns), "__prev_", bucket_width)
    return prev.select("seq", "session_id", *[
        (F.col(c) - F.col(f"__prev_{c}")).alias(f"{c}_diff") for c in columns])


def phase_energy_changes(states: DataFrame, energies: dict[str, str] | None = None,
                         bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Energy additions, removals and closing level per session, phase and measure.

    Consecutive state rows of a session are compared in ``seq`` order: a rise of an
    energy counts as an addition and a fall as a removal, in the phase of the later
    row (so the first change of phase II counts there).  A comparison with a null
    on either side counts as neither.  ``closing`` is the energy on the phase's last
    state row.  The previous row comes from the range-cut lookup, and the counts
    are partial aggregates, so a very long session is not one task.
    """
    from tracelab.plans.cleaning import ENERGIES

    energies = dict(energies or ENERGIES)
    cols = list(energies.values())
    rows = states.select("seq", "session_id", "phase", *cols)
    prev = previous_row(rows, ["session_id"], "seq", cols, "__prev_", bucket_width)
    per_measure = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(c).cast("double").alias("value"),
                 (F.col(c) - F.col(f"__prev_{c}")).cast("double").alias("delta"))
        for m, c in energies.items()])
    long = prev.select("seq", "session_id", "phase", F.explode(per_measure).alias("__e")).select(
        "seq", "session_id", "phase", "__e.*")
    return long.groupBy("session_id", "phase", "measure").agg(
        F.count_if(F.col("delta") > 0).alias("additions"),
        F.count_if(F.col("delta") < 0).alias("removals"),
        F.max_by("value", "seq").alias("closing"))


def phase_actions(states: DataFrame) -> DataFrame:
    """Distinct elapsed seconds per session in phase I and phase II (0 if absent)."""
    return states.groupBy("session_id").agg(
        F.count_distinct(F.when(F.col("phase") == "I", F.col("elapsed_s"))).alias("actions_i"),
        F.count_distinct(F.when(F.col("phase") == "II", F.col("elapsed_s"))).alias("actions_ii"))


def nest_series(timelines: DataFrame) -> DataFrame:
    """One row per session holding its timeline rows as an ordered list."""
    rows = F.struct("seq", "measure", "t_min", "phase", "value")
    ordered = F.array_sort(F.collect_list(rows))
    series = F.transform(ordered, lambda r: F.struct(
        r["seq"].alias("seq"), r["t_min"].alias("t_min"), r["phase"].alias("phase"),
        r["measure"].alias("measure"), r["value"].alias("value")))
    return timelines.groupBy("session_id").agg(series.alias("series"))


def direction_counts(features: DataFrame, phases=("I", "II"),
                     measures=("fossil", "green", "human")) -> DataFrame:
    """Sessions with a rising, falling, flat or undefined trend per phase and measure."""
    long = features.select(F.explode(F.array(*[
        F.struct(F.lit(p).alias("phase"), F.lit(m).alias("measure"), F.col(f"{m}_{p}").alias("rho"))
        for p in phases for m in measures])).alias("t")).select("t.*")
    return long.groupBy("phase", "measure").agg(
        F.count_if(F.col("rho") > 0).alias("rising"), F.count_if(F.col("rho") < 0).alias("falling"),
        F.count_if(F.col("rho") == 0).alias("flat"), F.count_if(F.col("rho").isNull()).alias("undefined"))


# The clean table's rows as the timing, phase and energy queries need them, stated
# directly on the raw tables: repaired session ids, kept kinds (state rows and
# events), listed sessions excluded, the phase and three energies carried down and
# then up within the session, and each row's seconds from its session's first kept
# row in seq order.
KEPT_ROWS_SQL = """
WITH log AS (
  SELECT t.seq, t.device, t.type_name,
         CASE WHEN r.session_id IS NOT NULL
                   AND coalesce(regexp_matches(t.time_stamp, r.time_pattern), false)
              THEN r.new_session_id ELSE t.session_id END AS session_id,
         (t.type_name = 'String' OR t.type_name IS NULL) AS kept,
         CASE WHEN t.variable = 'GameState' THEN split_part(t.value, '#', 1) END AS phase_raw,
         CASE WHEN t.variable = 'EnergyHuman' AND t.type_name = 'Single' THEN t.value END AS h_raw,
         CASE WHEN t.variable = 'EnergyGreen' AND t.type_name = 'Single' THEN t.value END AS g_raw,
         CASE WHEN t.variable = 'EnergyFossil' AND t.type_name = 'Single' THEN t.value END AS f_raw,
         CASE WHEN regexp_full_match(t.time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN (t.date - DATE '1970-01-01') * 86400
                   + CAST(substr(t.time, 1, 2) AS BIGINT) * 3600
                   + CAST(substr(t.time, 4, 2) AS BIGINT) * 60
                   + CAST(substr(t.time, 7, 2) AS BIGINT) END AS secs
  FROM trace_log t LEFT JOIN session_repairs r ON t.session_id = r.session_id
), carried AS (
  SELECT *, coalesce(
           last_value(phase_raw IGNORE NULLS) OVER (PARTITION BY session_id ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(phase_raw IGNORE NULLS) OVER (PARTITION BY session_id ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS phase_text,
         coalesce(last_value(h_raw IGNORE NULLS) OVER down, first_value(h_raw IGNORE NULLS) OVER whole) AS h_text,
         coalesce(last_value(g_raw IGNORE NULLS) OVER down, first_value(g_raw IGNORE NULLS) OVER whole) AS g_text,
         coalesce(last_value(f_raw IGNORE NULLS) OVER down, first_value(f_raw IGNORE NULLS) OVER whole) AS f_text
  FROM log
  WINDOW down AS (PARTITION BY session_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         whole AS (PARTITION BY session_id ORDER BY seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), actions AS (
  SELECT session_id, seq, device, type_name,
         CASE phase_text WHEN '0' THEN 'I' WHEN '1' THEN 'II' ELSE phase_text END AS phase,
         CASE WHEN regexp_full_match(trim(h_text), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(h_text) AS DOUBLE)) THEN TRY_CAST(trim(h_text) AS DOUBLE) END AS EnergyHuman,
         CASE WHEN regexp_full_match(trim(g_text), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(g_text) AS DOUBLE)) THEN TRY_CAST(trim(g_text) AS DOUBLE) END AS EnergyGreen,
         CASE WHEN regexp_full_match(trim(f_text), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(f_text) AS DOUBLE)) THEN TRY_CAST(trim(f_text) AS DOUBLE) END AS EnergyFossil,
         secs - first_value(secs) OVER (PARTITION BY session_id ORDER BY seq) AS elapsed_s
  FROM carried WHERE kept AND session_id IS NOT NULL
)
SELECT *, round_even(elapsed_s / 60.0, 2) AS elapsed_min FROM actions
WHERE session_id NOT IN (SELECT session_id FROM session_exclusions)
"""

# Distinct action seconds of each session's state rows in phase I and phase II.
PHASE_ACTIONS_SQL = f"""
SELECT session_id,
       count(DISTINCT CASE WHEN phase = 'I' THEN elapsed_s END) AS actions_i,
       count(DISTINCT CASE WHEN phase = 'II' THEN elapsed_s END) AS actions_ii
FROM ({KEPT_ROWS_SQL}) WHERE type_name = 'String' GROUP BY session_id
"""

# Minutes at which each session's phases end and begin, by seq order of state rows.
PHASE_BOUNDS_SQL = f"""
SELECT session_id,
       arg_max_null(elapsed_min, seq) FILTER (WHERE phase = 'I') AS phase_i_end,
       arg_min_null(elapsed_min, seq) FILTER (WHERE phase = 'II') AS phase_ii_start,
       arg_max_null(elapsed_min, seq) FILTER (WHERE phase = 'II') AS phase_ii_end,
       arg_max_null(elapsed_min, seq) AS last_min
FROM ({KEPT_ROWS_SQL}) WHERE type_name = 'String' GROUP BY session_id
"""

# Duration (largest elapsed second) and row count per clean session.
SESSION_DURATIONS_SQL = f"""
SELECT session_id, max(elapsed_s) AS duration_s, count(*) AS rows
FROM ({KEPT_ROWS_SQL}) GROUP BY session_id
"""

# Each (session, device) pair of the clean rows with the session's full duration.
DURATION_BY_DEVICE_SQL = f"""
SELECT DISTINCT k.session_id, k.device, d.duration_s
FROM ({KEPT_ROWS_SQL}) k JOIN ({SESSION_DURATIONS_SQL}) d ON k.session_id = d.session_id
"""

# The six largest elapsed seconds with their row counts and smallest session id.
TOP_ELAPSED_SQL = f"""
SELECT elapsed_s AS value, count(*) AS count, min(session_id) AS session_id
FROM ({KEPT_ROWS_SQL}) WHERE elapsed_s IS NOT NULL
GROUP BY elapsed_s ORDER BY value DESC LIMIT 6
"""

# The first five clean rows of each session in seq order.
SESSION_SLICE_SQL = f"""
SELECT seq, session_id, elapsed_s, position FROM (
  SELECT seq, session_id, elapsed_s,
         row_number() OVER (PARTITION BY session_id ORDER BY seq) AS position
  FROM ({KEPT_ROWS_SQL}))
WHERE position <= 5
"""

# Change of each carried energy and of elapsed seconds from the previous clean row.
ROW_DELTAS_SQL = f"""
SELECT seq, session_id,
       EnergyHuman - lag(EnergyHuman) OVER w AS EnergyHuman_diff,
       EnergyGreen - lag(EnergyGreen) OVER w AS EnergyGreen_diff,
       EnergyFossil - lag(EnergyFossil) OVER w AS EnergyFossil_diff,
       elapsed_s - lag(elapsed_s) OVER w AS elapsed_s_diff
FROM ({KEPT_ROWS_SQL})
WINDOW w AS (PARTITION BY session_id ORDER BY seq)
"""

# State rows from each session's first non-zero energy on, with rebased minutes.
TRIM_TO_FIRST_ACTIVITY_SQL = f"""
WITH states AS (SELECT * FROM ({KEPT_ROWS_SQL}) WHERE type_name = 'String'),
trigger AS (
  SELECT session_id, arg_min_null(elapsed_s, seq) AS trigger_s FROM states
  WHERE coalesce(EnergyHuman <> 0, false) OR coalesce(EnergyGreen <> 0, false)
        OR coalesce(EnergyFossil <> 0, false)
  GROUP BY session_id
), kept AS (
  SELECT s.* FROM states s JOIN trigger t ON s.session_id = t.session_id
  WHERE s.elapsed_s >= t.trigger_s
), first AS (
  SELECT session_id, arg_min_null(elapsed_min, seq) AS first_min FROM kept GROUP BY session_id
)
SELECT k.seq, k.session_id, k.elapsed_s, round_even(k.elapsed_min - f.first_min, 2) AS t_min
FROM kept k JOIN first f ON k.session_id = f.session_id
"""

# Each carried energy over its table-wide maximum, half to even at 2 places.
SCALE_ENERGY_SQL = f"""
SELECT seq,
       CASE WHEN max(EnergyHuman) OVER () <> 0
            THEN round_even(EnergyHuman / max(EnergyHuman) OVER (), 2) + 0.0 END AS prop_human,
       CASE WHEN max(EnergyGreen) OVER () <> 0
            THEN round_even(EnergyGreen / max(EnergyGreen) OVER (), 2) + 0.0 END AS prop_green,
       CASE WHEN max(EnergyFossil) OVER () <> 0
            THEN round_even(EnergyFossil / max(EnergyFossil) OVER (), 2) + 0.0 END AS prop_fossil
FROM ({KEPT_ROWS_SQL})
"""

# Mean rank of the fossil share within session and phase over state rows.
AVERAGE_RANK_SQL = f"""
WITH shares AS (
  SELECT seq, session_id, phase, type_name,
         CASE WHEN max(EnergyFossil) OVER () <> 0
            THEN round_even(EnergyFossil / max(EnergyFossil) OVER (), 2) + 0.0 END AS prop_fossil
  FROM ({KEPT_ROWS_SQL})
)
SELECT seq, session_id, phase, prop_fossil,
       rank() OVER (PARTITION BY session_id, phase ORDER BY prop_fossil)
       + (count(*) OVER (PARTITION BY session_id, phase, prop_fossil) - 1) / 2.0 AS rank
FROM shares WHERE type_name = 'String' AND prop_fossil IS NOT NULL
"""

# Trimmed, rebased share series of state rows, one row per measure, with the phase
# markers and distinct action minutes of the trimmed rows.
SESSION_TIMELINES_SQL = f"""
WITH base AS (
  SELECT *,
         CASE WHEN max(EnergyHuman) OVER () <> 0
            THEN round_even(EnergyHuman / max(EnergyHuman) OVER (), 2) + 0.0 END AS prop_human,
         CASE WHEN max(EnergyGreen) OVER () <> 0
            THEN round_even(EnergyGreen / max(EnergyGreen) OVER (), 2) + 0.0 END AS prop_green,
         CASE WHEN max(EnergyFossil) OVER () <> 0
            THEN round_even(EnergyFossil / max(EnergyFossil) OVER (), 2) + 0.0 END AS prop_fossil
  FROM ({KEPT_ROWS_SQL})
), states AS (SELECT * FROM base WHERE type_name = 'String'),
trigger AS (
  SELECT session_id, arg_min_null(elapsed_s, seq) AS trigger_s FROM states
  WHERE coalesce(EnergyHuman <> 0, false) OR coalesce(EnergyGreen <> 0, false)
        OR coalesce(EnergyFossil <> 0, false)
  GROUP BY session_id
), kept AS (
  SELECT s.* FROM states s JOIN trigger t ON s.session_id = t.session_id
  WHERE s.elapsed_s >= t.trigger_s
), first AS (
  SELECT session_id, arg_min_null(elapsed_min, seq) AS first_min FROM kept GROUP BY session_id
), trimmed AS (
  SELECT k.*, round_even(k.elapsed_min - f.first_min, 2) AS t_min
  FROM kept k JOIN first f ON k.session_id = f.session_id
), markers AS (
  SELECT session_id,
         arg_max_null(t_min, seq) FILTER (WHERE phase = 'I') AS phase_i_end,
         arg_min_null(t_min, seq) FILTER (WHERE phase = 'II') AS phase_ii_start,
         arg_max_null(t_min, seq) FILTER (WHERE phase = 'II') AS phase_ii_end,
         count(DISTINCT CASE WHEN phase = 'I' THEN t_min END) AS actions_i,
         count(DISTINCT CASE WHEN phase = 'II' THEN t_min END) AS actions_ii
  FROM trimmed GROUP BY session_id
), series AS (
  SELECT session_id, seq, t_min, phase,
         unnest(['human', 'green', 'fossil']) AS measure,
         unnest([prop_human, prop_green, prop_fossil]) AS value
  FROM trimmed
)
SELECT s.session_id, s.seq, s.t_min, s.phase, s.measure, s.value, m.phase_i_end,
       m.phase_ii_start, m.phase_ii_end, m.actions_i, m.actions_ii
FROM series s JOIN markers m ON s.session_id = m.session_id
"""

# Spearman's rho of each energy share against elapsed seconds per session and phase:
# the Pearson correlation of average ranks over complete pairs, half to even at 3
# places; null with fewer than two pairs or a constant side.
GROUPED_SPEARMAN_SQL = f"""
WITH base AS (
  SELECT session_id, phase, elapsed_s, type_name,
         CASE WHEN max(EnergyHuman) OVER () <> 0
            THEN round_even(EnergyHuman / max(EnergyHuman) OVER (), 2) + 0.0 END AS human,
         CASE WHEN max(EnergyGreen) OVER () <> 0
            THEN round_even(EnergyGreen / max(EnergyGreen) OVER (), 2) + 0.0 END AS green,
         CASE WHEN max(EnergyFossil) OVER () <> 0
            THEN round_even(EnergyFossil / max(EnergyFossil) OVER (), 2) + 0.0 END AS fossil
  FROM ({KEPT_ROWS_SQL})
), long AS (
  SELECT session_id, phase, elapsed_s AS x,
         unnest(['fossil', 'green', 'human']) AS measure,
         unnest([fossil, green, human]) AS y
  FROM base WHERE type_name = 'String'
), pairs AS (
  SELECT * FROM long WHERE x IS NOT NULL AND y IS NOT NULL
), ranked AS (
  SELECT session_id, phase, measure,
         rank() OVER (PARTITION BY session_id, phase, measure ORDER BY x)
           + (count(*) OVER (PARTITION BY session_id, phase, measure, x) - 1) / 2.0 AS rx,
         rank() OVER (PARTITION BY session_id, phase, measure ORDER BY y)
           + (count(*) OVER (PARTITION BY session_id, phase, measure, y) - 1) / 2.0 AS ry
  FROM pairs
), sums AS (
  SELECT session_id, phase, measure, count(*) AS pairs,
         corr(rx, ry) AS r, var_pop(rx) AS vx, var_pop(ry) AS vy
  FROM ranked GROUP BY session_id, phase, measure
), groups AS (SELECT DISTINCT session_id, phase, measure FROM long)
SELECT g.session_id, g.phase, g.measure, coalesce(s.pairs, 0) AS pairs,
       CASE WHEN s.pairs >= 2 AND s.vx > 0 AND s.vy > 0 THEN round_even(s.r, 3) END AS rho
FROM groups g LEFT JOIN sums s
  ON g.session_id = s.session_id AND g.phase IS NOT DISTINCT FROM s.phase AND g.measure = s.measure
"""

# The six trends per session: fossil, green, human in phase I, then phase II.
TREND_FEATURES_SQL = f"""
SELECT session_id,
       max(rho) FILTER (WHERE measure = 'fossil' AND phase = 'I') AS fossil_I,
       max(rho) FILTER (WHERE measure = 'green' AND phase = 'I') AS green_I,
       max(rho) FILTER (WHERE measure = 'human' AND phase = 'I') AS human_I,
       max(rho) FILTER (WHERE measure = 'fossil' AND phase = 'II') AS fossil_II,
       max(rho) FILTER (WHERE measure = 'green' AND phase = 'II') AS green_II,
       max(rho) FILTER (WHERE measure = 'human' AND phase = 'II') AS human_II
FROM ({GROUPED_SPEARMAN_SQL}) GROUP BY session_id
"""

# Sessions with a rising, falling, flat or undefined trend per phase and measure.
TREND_DIRECTION_SQL = f"""
WITH long AS (
  SELECT unnest(['I', 'I', 'I', 'II', 'II', 'II']) AS phase,
         unnest(['fossil', 'green', 'human', 'fossil', 'green', 'human']) AS measure,
         unnest([fossil_I, green_I, human_I, fossil_II, green_II, human_II]) AS rho
  FROM ({TREND_FEATURES_SQL})
)
SELECT phase, measure, count(*) FILTER (WHERE rho > 0) AS rising,
       count(*) FILTER (WHERE rho < 0) AS falling, count(*) FILTER (WHERE rho = 0) AS flat,
       count(*) FILTER (WHERE rho IS NULL) AS undefined
FROM long GROUP BY phase, measure
"""

# Timelines of the first and second sessions numbered by ascending session id.
SESSION_BY_ORDINAL_SQL = f"""
WITH t AS ({SESSION_TIMELINES_SQL}),
numbers AS (
  SELECT session_id, row_number() OVER (ORDER BY session_id) AS ordinal
  FROM (SELECT DISTINCT session_id FROM t)
)
SELECT n.ordinal, t.session_id, t.seq, t.measure, t.t_min, t.value
FROM t JOIN numbers n ON t.session_id = n.session_id
WHERE n.ordinal IN (1, 2)
"""

# Sessions playing longer than 4000 seconds.
LONG_SESSIONS_SQL = f"""
SELECT session_id, duration_s FROM ({SESSION_DURATIONS_SQL}) WHERE duration_s > 4000
"""

# Longest first, ties by ascending session id, numbered without gaps.
RANK_SESSIONS_SQL = f"""
SELECT session_id, duration_s,
       row_number() OVER (ORDER BY duration_s DESC, session_id ASC) AS position
FROM ({SESSION_DURATIONS_SQL})
"""

# Mean duration in seconds and minutes, each rounded half to even at 2 places.
MEAN_SESSION_DURATION_SQL = f"""
SELECT count(*) AS sessions, round_even(avg(duration_s), 2) AS mean_s,
       round_even(avg(duration_s) / 60, 2) AS mean_min
FROM ({SESSION_DURATIONS_SQL})
"""
