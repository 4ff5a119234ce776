"""The cleaning job: raw trace log to the clean action table.

Steps, in order:

1. repair merged sessions (rows of a later game get their own id),
2. read the phase digit of every state and carry it within the session,
3. widen the 12 variables to columns and carry each one's latest value text,
4. keep actions (state rows and game events; variable updates go),
5. read the variables as numbers and time each row from the session's first action,
6. drop rows without session and the sessions listed for exclusion,
7. scale the three energies by their table-wide maximum.

Steps 2, 3 and the session origin of step 5 share one skew-safe fill
(:func:`tracelab.operators.fills.carry_fill`), so the log is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelab.functions.scalars import (
    combine_date_time,
    epoch_seconds,
    matches,
    round_even,
    short_id,
    to_number,
)
from tracelab.operators.decode import (
    decode_state_columns,
    envelope,
    facility_names,
    phase_label,
    slot_columns,
)
from tracelab.operators.fills import DEFAULT_BUCKET_WIDTH, carry_fill
from tracelab.runtime import checkpoint_root, join_small, stored
from tracelab.sources.tables import TraceTables

# Rows of the log that one task fills when values carry across sessions.
GLOBAL_BUCKET_WIDTH = 1 << 17

# The 12 game variables, in the order of the clean table.
VARIABLES = ("FoodProduction", "FoodLoss", "Pollution", "Co2Emission", "Pleasure",
             "WorkAmount", "FoodDiversity", "Health", "WellBeing", "EnergyHuman",
             "EnergyGreen", "EnergyFossil")

# Energy measures and the variable each one scales.
ENERGIES = {"human": "EnergyHuman", "green": "EnergyGreen", "fossil": "EnergyFossil"}

STATE_VARIABLE = "GameState"
STATE_KIND = "String"
UPDATE_KIND = "Single"

CLEAN_COLUMNS = (
    ["seq", "device", "session_id", "session_label", "ts", "elapsed_s", "elapsed_min",
     "type", "verb", "source", "type_name", "game_state", "phase", *VARIABLES,
     "prop_human", "prop_green", "prop_fossil"]
    + slot_columns() + ["news_visualized", "news_appeared"]
)


def repair_sessions(log: DataFrame, repairs: DataFrame) -> DataFrame:
    """Give the later game of each merged session its own id.

    A row moves to a rule's ``new_session_id`` when the rule names exactly its
    session id and its ``time_stamp`` matches the rule's pattern (case-sensitive).
    The row count does not change; ``original_session_id`` keeps the logged id.
    """
    rules = repairs.select(F.col("session_id").alias("__rule_id"),
                           F.col("time_pattern").alias("__rule_pattern"),
                           F.col("new_session_id").alias("__rule_new"))
    joined = join_small(log, rules, F.col("session_id") == F.col("__rule_id"), "left")
    hit = F.col("__rule_id").isNotNull() & matches(F.col("time_stamp"), F.col("__rule_pattern"))
    return joined.select(
        *[F.when(hit, F.col("__rule_new")).otherwise(F.col(c)).alias(c) if c == "session_id"
          else F.col(c) for c in log.columns],
        F.col("session_id").alias("original_session_id"),
    )


def exclude_sessions(df: DataFrame, exclusions: DataFrame, key: str = "session_id") -> DataFrame:
    """Drop rows without session id and rows of sessions listed for exclusion."""
    listed = exclusions.select(F.col("session_id").alias("__excluded")).distinct()
    kept = df.where(F.col(key).isNotNull())
    return join_small(kept, listed, F.col(key) == F.col("__excluded"), "left_anti")


def _staged(log: DataFrame) -> DataFrame:
    phase_raw, _, _ = envelope(F.col("value"))
    is_state = F.col("variable") == F.lit(STATE_VARIABLE)
    return log.select(
        "seq", "session_id", "device", "date", "time", "type", "verb", "source",
        "type_name", "variable", "value",
        F.when(is_state, phase_raw).alias("__phase"),
        # Only variable updates feed the carried values.
        *[F.when((F.col("variable") == F.lit(v)) & (F.col("type_name") == F.lit(UPDATE_KIND)),
                 F.col("value")).alias(v) for v in VARIABLES],
        (F.coalesce(F.col("type_name") == F.lit(STATE_KIND), F.lit(False))
         | F.col("type_name").isNull()).alias("__action"),
        epoch_seconds("date", "time").alias("__epoch"),
    )


def widen_and_fill(log: DataFrame, scope: str = "session",
                   bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Widen variables to columns and carry them, with the phase, over all raw rows.

    ``scope="session"`` carries variables within the session.  ``scope="global"``
    carries them over the whole log in ``seq`` order across session boundaries, as
    the original analysis did; the phase is carried within the session either way.
    Adds ``__origin``, the epoch second of each session's first action row.
    """
    staged = _staged(log)
    origin = {"__origin": (F.col("__action"), F.col("__epoch"))}
    if scope == "session":
        return carry_fill(staged, ["session_id"], "seq", ["__phase", *VARIABLES], origin,
                          bucket_width)
    if scope == "global":
        # The second fill reads its input twice; written once, the log is filled once.
        checkpoint_root(log.sparkSession)
        across = carry_fill(staged, [], "seq", list(VARIABLES), None,
                            min(bucket_width, GLOBAL_BUCKET_WIDTH)).checkpoint()
        return carry_fill(across, ["session_id"], "seq", ["__phase"], origin, bucket_width)
    raise ValueError(f"unknown fill scope {scope!r}")


def scaled(col: Column, top: Column | float | None, digits: int = 2) -> Column:
    """``round_even(col / top, digits)``; null when the maximum is zero or null."""
    top = top if isinstance(top, Column) else F.lit(top).cast("double")
    return F.when(top != 0, round_even(col.cast("double") / top, digits))


SCALED = {f"prop_{m}": v for m, v in ENERGIES.items()}


def clean_unscaled(tables: TraceTables, scope: str = "session",
                   bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The clean action table without the energy shares (which need the table-wide
    maxima): one row per kept action with every variable's latest value, elapsed
    time and the decoded state."""
    log = repair_sessions(tables.trace_log, tables.session_repairs)
    filled = widen_and_fill(log, scope, bucket_width)
    actions = exclude_sessions(filled.where(F.col("__action")), tables.session_exclusions)
    game_state = F.when(F.col("variable") == F.lit(STATE_VARIABLE), F.col("value"))
    elapsed = F.col("__epoch") - F.col("__origin")
    typed = actions.select(
        "seq", "device", "session_id", short_id("session_id").alias("session_label"),
        combine_date_time("date", "time").alias("ts"), elapsed.alias("elapsed_s"),
        round_even(elapsed / 60.0, 2).alias("elapsed_min"),
        "type", "verb", "source", "type_name", game_state.alias("game_state"),
        phase_label(F.col("__phase")).alias("phase"),
        *[to_number(v).alias(v) for v in VARIABLES],
    )
    decoded = decode_state_columns(typed.withColumnRenamed("phase", "__carried_phase"),
                                   "game_state", facility_names(tables.facility_codes))
    return decoded.drop("phase").withColumnRenamed("__carried_phase", "phase")


def apply_scale(unscaled: DataFrame, tops: dict[str, Column | float | None]) -> DataFrame:
    """Add the energy shares for the given maxima and order the clean columns."""
    return unscaled.select("*", *[scaled(F.col(v), tops[out]).alias(out)
                                  for out, v in SCALED.items()]).select(*CLEAN_COLUMNS)


def clean_trace(tables: TraceTables, scope: str = "session",
                bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The clean action table: one row per kept action, with every variable's
    latest value, elapsed time, energy shares and the decoded state.

    Nothing is kept between calls, so the table always follows its files.  The maxima
    behind the shares are a scalar subquery over the energies alone; plans that do not
    read the shares do not run it.
    """
    unscaled = clean_unscaled(tables, scope, bucket_width)
    tops = unscaled.agg(F.struct(*[F.max(v).cast("double").alias(out)
                                   for out, v in SCALED.items()]).alias("tops")).scalar()
    return apply_scale(unscaled, {out: tops[out] for out in SCALED})


def clean_columns(tables: TraceTables, columns: Sequence[str]) -> DataFrame:
    """Some columns of the clean table, stored.

    The energy shares need the table-wide maxima first.  Plans that read the shares, or read the
    table more than once, widen and fill the log a single time this way.
    """
    kept = [c for c in CLEAN_COLUMNS if c not in SCALED and (c in columns or c in SCALED.values())]
    actions = stored(clean_unscaled(tables).select(kept), "clean_columns")
    tops = actions.agg(*[F.max(v).cast("double").alias(out) for out, v in SCALED.items()]).first()
    return actions.select("*", *[scaled(F.col(v), tops[out]).alias(out)
                                 for out, v in SCALED.items()]).select(*columns)


def state_rows(clean: DataFrame) -> DataFrame:
    """State snapshots of the clean table, the rows the trend analyses use."""
    return clean.where(F.col("type_name") == F.lit(STATE_KIND))


def spread_variables(log: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Raw rows with a session, widened to one numeric column per variable holding
    its latest value within the session (before the first: the first later one)."""
    rows = log.where(F.col("session_id").isNotNull())
    staged = rows.select(
        "seq", "session_id",
        F.when(F.col("variable") == F.lit(STATE_VARIABLE), F.col("value")).alias("game_state"),
        *[F.when(F.col("variable") == F.lit(v), F.col("value")).alias(v) for v in VARIABLES])
    filled = carry_fill(staged, ["session_id"], "seq", list(VARIABLES), None, bucket_width)
    return filled.select("seq", "session_id", "game_state",
                         *[to_number(v).alias(v) for v in VARIABLES])


def _spread_variables_sql() -> str:
    number = ("CASE WHEN regexp_full_match(trim({t}), "
              "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
              "AND isfinite(TRY_CAST(trim({t}) AS DOUBLE)) THEN TRY_CAST(trim({t}) AS DOUBLE) END")
    raw = ",\n         ".join(f"CASE WHEN variable = '{v}' THEN value END AS {v}_raw" for v in VARIABLES)
    carried = ",\n         ".join(
        f"coalesce(last_value({v}_raw IGNORE NULLS) OVER down, "
        f"first_value({v}_raw IGNORE NULLS) OVER whole) AS {v}_text" for v in VARIABLES)
    typed = ",\n       ".join(f"{number.format(t=v + '_text')} AS {v}" for v in VARIABLES)
    return f"""
WITH staged AS (
  SELECT seq, session_id, CASE WHEN variable = 'GameState' THEN value END AS game_state,
         {raw}
  FROM trace_log WHERE session_id IS NOT NULL
), carried AS (
  SELECT seq, session_id, game_state,
         {carried}
  FROM staged
  WINDOW down AS (PARTITION BY session_id ORDER BY seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         whole AS (PARTITION BY session_id ORDER BY seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT seq, session_id, game_state,
       {typed}
FROM carried
"""


# Every raw row with a session, each variable carried down then up within the
# session and read as a number, stated directly on the raw log.
SPREAD_VARIABLES_SQL = _spread_variables_sql()