"""What players do: recurring actions, responses to feedback, and what they build and favour."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelab.operators.decode import SLOT_LAYOUT
from tracelab.operators.sequences import nearest_values, recent_values
from tracelab.plans.cleaning import ENERGIES, state_rows
from tracelab.runtime import stored

ACTIONS = ("Install", "Remove", "Adjust")
OUTCOMES = ("Health", "Pleasure", "WellBeing")
INSTALLED = tuple(f"s_{slot}_install" for slot in SLOT_LAYOUT)


def is_action() -> Column:
    """Rows on which a player changes an element of the game."""
    return F.col("verb").isin(*ACTIONS)


def facilities_in_place() -> Column:
    """Facility names that the slots hold, in slot order, repeated as often as installed."""
    return F.filter(F.array(*INSTALLED), lambda x: x.isNotNull() & (x != "") & (x != "None"))


def action_patterns(clean: DataFrame, longest: int = 5, min_share: float = 0.1) -> DataFrame:
    """Sequences of 2 to ``longest`` consecutive verbs found in at least ``min_share`` of sessions.

    Only game and ui rows with a verb count as steps.  A longer pattern can only be common if
    its first and its last part, one verb shorter, are, so each length is counted only where
    both were found.  Returns ``pattern, length, occurrences, sessions``.
    """
    steps = clean.where(F.col("type").isin("game", "ui") & F.col("verb").isNotNull()).select(
        "session_id", "seq", "verb")
    # One row per session and window of verbs is all that the counts need.
    recent = recent_values(stored(steps, "player_steps"), ["session_id"], "seq", "verb", longest, "recent")
    windows = stored(recent.groupBy("session_id", "recent").agg(F.count("*").alias("n")), "step_windows")
    least = windows.agg(F.count_distinct("session_id")).first()[0] * min_share
    found: list[DataFrame] = []
    for length in range(2, longest + 1):
        verbs = F.slice("recent", -length, length)
        rows = windows.where(F.size("recent") >= length).select("session_id", "n", verbs.alias("verbs"))
        if found:
            for first in (1, 2):
                part = found[-1].select(F.col("verbs").alias("part"))
                rows = rows.join(part, F.slice("verbs", first, length - 1) == F.col("part"), "left_semi")
        counts = (rows.groupBy("verbs", "session_id").agg(F.sum("n").alias("n"))
                  .groupBy("verbs").agg(F.sum("n").alias("occurrences"), F.count("*").alias("sessions")))
        found.append(stored(counts.where(F.col("sessions") >= least), "common_patterns"))
    return reduce(DataFrame.union, found).select(
        F.array_join("verbs", ">").alias("pattern"), F.size("verbs").alias("length"), "occurrences", "sessions")


def responses_to_feedback(clean: DataFrame) -> DataFrame:
    """What players do next when an outcome falls or rises from one state row to the next.

    ``response`` is the verb of the next action, ``none`` if the session has no more;
    ``same_source`` tells whether it changes the element that the action before the feedback
    changed.  Returns ``outcome, change, response, same_source, n, sessions``.
    """
    rows = stored(clean.select("session_id", "seq", "type_name", "verb", "source", *OUTCOMES), "feedback_rows")
    action = F.when(is_action(), F.struct("verb", "source"))
    state = F.when(F.col("type_name") == "String", F.struct(*OUTCOMES))
    seen = state_rows(nearest_values(rows, ["session_id"], "seq", {"earlier": state, "last": action},
                                     {"next": action}))
    changes = F.array(*[F.struct(F.lit(o).alias("outcome"), (F.col(o) - F.col(f"earlier.{o}")).alias("by"))
                        for o in OUTCOMES])
    feedback = seen.select("session_id", "last", "next", F.explode(changes).alias("c")).where("c.by != 0")
    return (feedback.groupBy(
        F.col("c.outcome").alias("outcome"), F.when(F.col("c.by") < 0, "fall").otherwise("rise").alias("change"),
        F.coalesce("next.verb", F.lit("none")).alias("response"),
        F.coalesce(F.col("next.source") == F.col("last.source"), F.lit(False)).alias("same_source"), "session_id")
        .agg(F.count("*").alias("n")).groupBy("outcome", "change", "response", "same_source")
        .agg(F.sum("n").alias("n"), F.count("session_id").alias("sessions")))


def session_indicators(clean: DataFrame) -> DataFrame:
    """Per session: facilities explored in phase I and their order, visits to the score view, and
    how often each energy turns (changes against its last change) and returns to zero."""
    clean = stored(clean.select("session_id", "seq", "type_name", "phase", "verb", "source", *ENERGIES.values(),
                                *INSTALLED), "indicator_rows")
    states = state_rows(clean)
    slots = F.array(*[F.struct(F.lit(i).alias("slot"), F.col(c).alias("name")) for i, c in enumerate(INSTALLED)])
    shown = (states.where("phase = 'I'").select("session_id", "seq", F.explode(slots).alias("s"))
             .where("s.name is not null and s.name not in ('', 'None')"))
    order = (shown.groupBy("session_id", F.col("s.name").alias("name"))
             .agg(F.min(F.struct("seq", "s.slot")).alias("first"))
             .groupBy("session_id").agg(F.sort_array(F.collect_list(F.struct("first", "name"))).alias("shown"))
             .select("session_id", F.col("shown.name").alias("order_i")))

    levels = states.select("session_id", "seq", *[F.col(v).alias(m) for m, v in ENERGIES.items()])
    levels = nearest_values(levels, ["session_id"], "seq", {f"was_{m}": F.col(m) for m in ENERGIES})
    steps = levels.select("*", *[F.signum(F.col(m) - F.col(f"was_{m}")).alias(f"step_{m}") for m in ENERGIES])
    moved = {f"moved_{m}": F.when(F.col(f"step_{m}") != 0, F.col(f"step_{m}")) for m in ENERGIES}
    steps = nearest_values(steps, ["session_id"], "seq", moved)
    energy = steps.groupBy("session_id").agg(
        *[F.count_if(F.col(f"step_{m}") * F.col(f"moved_{m}") < 0).alias(f"turns_{m}") for m in ENERGIES],
        *[F.count_if((F.col(m) == 0) & (F.col(f"was_{m}") != 0)).alias(f"zeros_{m}") for m in ENERGIES])

    views = clean.groupBy("session_id").agg(
        F.count_if((F.col("verb") == "Open") & (F.col("source") == "scores")).alias("summary_views"))
    counts = [c for c in energy.columns if c != "session_id"]
    none = F.array().cast("array<string>")
    return views.join(order, "session_id", "left").join(energy, "session_id", "left").select(
        "session_id", F.coalesce(F.size("order_i"), F.lit(0)).cast("long").alias("elements_i"),
        F.coalesce("order_i", none).alias("order_i"), "summary_views",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def facility_network(clean: DataFrame) -> DataFrame:
    """Facilities that stand together in each phase: one row per phase and pair, with the state
    rows and sessions that show both.  A facility paired with itself is a node."""
    names = F.array_sort(F.array_distinct(facilities_in_place()))
    rows = state_rows(clean).where(F.col("phase").isin("I", "II")).select("phase", "session_id", names.alias("names"))
    # Rows that show the same facilities are counted before their pairs are formed.
    rows = rows.groupBy("phase", "session_id", "names").agg(F.count("*").alias("n"))
    pairs = (rows.select("*", F.explode("names").alias("facility_a"))
             .select("*", F.explode("names").alias("facility_b")).where("facility_a <= facility_b"))
    return (pairs.groupBy("phase", "facility_a", "facility_b", "session_id").agg(F.sum("n").alias("n"))
            .groupBy("phase", "facility_a", "facility_b")
            .agg(F.sum("n").alias("states"), F.count("session_id").alias("sessions")))


def _profile(names: tuple[str, ...]) -> Column:
    """The names whose value is at least half of the largest, joined by ``+``."""
    largest = F.greatest(*names)
    strong = F.array_compact(F.array(*[F.when(2 * F.col(c) >= largest, F.lit(c)) for c in names]))
    complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in names])
    return F.when(complete, F.when(largest > 0, F.array_join(strong, "+")).otherwise("none"))


def phase_balance(clean: DataFrame) -> DataFrame:
    """Mean energies and outcomes per session and phase, and which of each three are favoured."""
    measures = {**ENERGIES, **{o.lower(): o for o in OUTCOMES}}
    states = state_rows(clean).where(F.col("phase").isin("I", "II"))
    # Decimal sums do not depend on the order of rows, so equal shares stay equal.
    means = states.groupBy("session_id", "phase").agg(*[
        (F.sum(F.col(v).cast("decimal(28,8)")).cast("double") / F.count(v)).alias(m) for m, v in measures.items()])
    return means.select("*", _profile(tuple(ENERGIES)).alias("energy_profile"),
                        _profile(tuple(o.lower() for o in OUTCOMES)).alias("outcome_profile"))
