"""Per-session analyses of the clean table: trends, timelines and phase markers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelab.functions.scalars import round_even
from tracelab.operators.trends import grouped_spearman, pivot_features
from tracelab.plans.cleaning import state_rows
from tracelab.runtime import stored

MEASURES = ("fossil", "green", "human")
PHASES = ("I", "II")
FEATURES = tuple(f"{m}_{p}" for p in PHASES for m in MEASURES)
ENERGY_COLUMNS = ("EnergyHuman", "EnergyGreen", "EnergyFossil")


def session_trends(clean: DataFrame, digits: int = 3) -> DataFrame:
    """Spearman trend of each energy share against elapsed seconds, per session and
    phase, in long form: ``session_id, phase, measure, pairs, rho``."""
    states = state_rows(clean)
    return grouped_spearman(states, ["session_id", "phase"], "elapsed_s",
                            {m: f"prop_{m}" for m in MEASURES}, digits)


def trend_features(clean: DataFrame, digits: int = 3) -> DataFrame:
    """Six trends per session with a state row: fossil, green, human in phase I, then
    phase II; a phase the session never reached gives nulls."""
    long = session_trends(clean, digits)
    levels = [(m, p) for p in PHASES for m in MEASURES]
    return pivot_features(long, "session_id", ["measure", "phase"], "rho", levels, FEATURES)


def rank_states(clean: DataFrame, col: str = "prop_fossil") -> DataFrame:
    """Average rank of ``col`` within session and phase over state rows with a value."""
    from tracelab.operators.trends import average_rank

    rows = stored(state_rows(clean).where(F.col(col).isNotNull()).select(
        "seq", "session_id", "phase", col), "ranked_states")
    return average_rank(rows, ["session_id", "phase"], col, "rank")


def trim_to_first_activity(states: DataFrame) -> DataFrame:
    """Keep state rows from each session's first activity on, with rebased minutes.

    The trigger is the first row in ``seq`` order with a non-zero energy; rows at or
    after its elapsed second stay, including earlier rows of that same second.
    Sessions never active vanish.  ``t_min`` is minutes since the first kept row.  The
    state rows are read several times, so callers pass a stored table.
    """
    active = F.lit(False)
    for c in ENERGY_COLUMNS:
        active = active | F.coalesce(F.col(c) != 0, F.lit(False))
    trigger = (states.where(active).groupBy("session_id")
               .agg(F.min_by("elapsed_s", "seq").alias("__trigger_s")))
    kept = states.join(trigger, "session_id").where(F.col("elapsed_s") >= F.col("__trigger_s"))
    first = (kept.groupBy("session_id")
             .agg(F.min_by("elapsed_min", "seq").alias("__first_min")))
    return (kept.join(first, "session_id")
            .withColumn("t_min", round_even(F.col("elapsed_min") - F.col("__first_min"), 2))
            .drop("__trigger_s", "__first_min"))


def phase_markers(rows: DataFrame, time_col: str, key: str = "session_id") -> DataFrame:
    """Per session: end of phase I, start and end of phase II and the last time, by
    ``seq`` order, plus the number of distinct times in each phase (0 if absent)."""
    def in_phase(p):
        return F.when(F.col("phase") == F.lit(p), F.col("seq"))

    return rows.groupBy(key).agg(
        F.max_by(time_col, in_phase("I")).alias("phase_i_end"),
        F.min_by(time_col, in_phase("II")).alias("phase_ii_start"),
        F.max_by(time_col, in_phase("II")).alias("phase_ii_end"),
        F.max_by(time_col, "seq").alias("last_min"),
        F.count_distinct(F.when(F.col("phase") == "I", F.col(time_col))).alias("actions_i"),
        F.count_distinct(F.when(F.col("phase") == "II", F.col(time_col))).alias("actions_ii"),
    )


def session_timelines(clean: DataFrame) -> DataFrame:
    """Trimmed, rebased energy-share series of state rows, one row per kept row and
    measure, with each session's phase markers on every row."""
    states = state_rows(clean).select("session_id", "seq", "elapsed_s", "elapsed_min", "phase", *ENERGY_COLUMNS,
                                      *[f"prop_{m}" for m in MEASURES])
    trimmed = stored(trim_to_first_activity(stored(states, "timeline_states")), "timelines")
    markers = phase_markers(trimmed, "t_min").drop("last_min")
    series = trimmed.select(
        "session_id", "seq", "t_min", "phase",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"prop_{m}").alias("value"))
                            for m in ("human", "green", "fossil")])).alias("__m"))
    series = series.select("session_id", "seq", "t_min", "phase", "__m.measure", "__m.value")
    return series.join(markers, "session_id").select(
        "session_id", "seq", "t_min", "phase", "measure", "value", "phase_i_end",
        "phase_ii_start", "phase_ii_end", "actions_i", "actions_ii")


def session_numbers(df: DataFrame, key: str = "session_id", out: str = "ordinal") -> DataFrame:
    """Number the distinct ``key`` values 1.. in ascending byte order."""
    from tracelab.plans.sessions import ordered_positions

    return ordered_positions(df.select(key).distinct(), [F.col(key).asc()], out)


__all__ = [
    "FEATURES", "MEASURES", "PHASES", "phase_markers", "rank_states",
    "session_numbers", "session_timelines", "session_trends", "trend_features",
    "trim_to_first_activity",
]
