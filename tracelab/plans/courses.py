"""How sessions differ as wholes: energy curves, factors of the game's variables, and the distance
of each session's actions from an expert's."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelab.operators import clustering
from tracelab.operators.decode import facility_names
from tracelab.plans.analysis import ENERGY_COLUMNS, trim_to_first_activity
from tracelab.plans.behaviour import INSTALLED, is_action
from tracelab.plans.cleaning import VARIABLES, state_rows
from tracelab.runtime import materialize, stored

CURVE_ENERGIES = ("EnergyHuman", "EnergyGreen", "EnergyFossil")


# Energy curves ------------------------------------------------------------------------

def energy_curves(clean: DataFrame, steps: int = 20) -> DataFrame:
    """Each session's energies at ``steps + 1`` evenly spaced moments, as shares of its largest.

    Time starts at the player's first move and ends at the last state row.  A moment shows the
    latest row up to it, so a session needs one row per moment, however many it has.
    """
    states = stored(state_rows(clean).select("session_id", "seq", "elapsed_s", "elapsed_min", *ENERGY_COLUMNS),
                    "curve_states")
    kept = stored(trim_to_first_activity(states).drop("elapsed_min", "t_min"), "curve_rows")
    bounds = kept.groupBy("session_id").agg(
        F.min_by("elapsed_s", "seq").alias("start"), F.max("elapsed_s").alias("end"),
        F.max(F.greatest(*[F.abs(c) for c in ENERGY_COLUMNS])).alias("largest"))
    s, length = F.col("elapsed_s") - F.col("start"), F.col("end") - F.col("start")
    # The first moment that a row counts for; the rows before the start count from the first on.
    moment = F.when((s <= 0) | (length == 0), 0).otherwise(F.ceil((steps * s).cast("decimal(38,0)") / length))
    shares = F.array(*[F.coalesce(F.col(c) / F.col("largest"), F.lit(0.0)) for c in CURVE_ENERGIES])
    points = (kept.join(bounds, "session_id").groupBy("session_id", moment.cast("int").alias("moment"))
              .agg(F.max_by(shares, F.struct("elapsed_s", "seq")).alias("shares"))
              .groupBy("session_id").agg(F.collect_list(F.struct("moment", "shares")).alias("points")))

    def at(i: Column) -> Column:
        return F.array_max(F.filter("points", lambda p: p["moment"] <= i))["shares"]

    return points.select("session_id", F.flatten(F.transform(
        F.sequence(F.lit(0), F.lit(steps)), at)).alias("curve"))


def cluster_energy_curves(clean: DataFrame, k: int = 4, starts: int = 25) -> DataFrame:
    """Sessions grouped by the shape of their energy curves with k-means: ``session_id, curve,
    cluster, wss``."""
    curves = materialize(energy_curves(clean))
    names = [f"c{i}" for i in range(len(CURVE_ENERGIES) * 21)]
    points = curves.select("session_id", *[F.col("curve")[i].alias(c) for i, c in enumerate(names)])
    if points.isEmpty():
        return curves.select("*", F.lit(0).alias("cluster"), F.lit(0.0).alias("wss"))
    labels, _, wss = clustering.kmeans(points, names, k, starts)
    return curves.join(labels, "session_id").select("session_id", "curve", "cluster", F.lit(wss).alias("wss"))


# Factors ------------------------------------------------------------------------------

def _correlations(rows: DataFrame, names: list[str]) -> tuple[list[str], np.ndarray, int]:
    """The measures that vary, their correlation matrix, and the number of rows."""
    first = rows.agg(F.count("*").alias("n"), *[F.avg(c).alias(c) for c in names],
                     *[F.min(c).alias(f"min_{c}") for c in names], *[F.max(c).alias(f"max_{c}") for c in names]).first()
    used = [c for c in names if first["n"] and first[f"min_{c}"] != first[f"max_{c}"]]
    if not used:
        return [], np.zeros((0, 0)), first["n"]
    # Products of distances from the mean lose no digits when the mean is large.
    centred = rows.select(*[(F.col(c) - first[c]).alias(c) for c in used])
    sums = centred.agg(*[F.sum(F.col(a) * F.col(b)) for i, a in enumerate(used) for b in used[i:]]).first()
    product = np.zeros((len(used), len(used)))
    product[np.triu_indices(len(used))] = sums
    product = product + np.triu(product, 1).T
    size = np.sqrt(np.diag(product))
    return used, product / np.outer(size, size), first["n"]


def varimax(loadings: np.ndarray, starts: int = 50, seed: int = 42) -> np.ndarray:
    """Rotate loadings so that the squares of each factor's loadings vary as much as possible.

    The criterion has several local maxima, so the rotation starts from many bases.
    """
    p, k = loadings.shape
    rng = np.random.default_rng(seed)
    best, top = loadings, -1.0
    for start in range(starts):
        turn = np.eye(k) if start == 0 else np.linalg.qr(rng.normal(size=(k, k)))[0]
        before = -1.0
        while True:
            turned = loadings @ turn
            value = np.var(turned ** 2, axis=0).sum()
            if value <= before * (1 + 1e-12) + 1e-300:
                break
            before = value
            u, _, v = np.linalg.svd(loadings.T @ (turned ** 3 - turned * (turned ** 2).mean(axis=0)))
            turn = u @ v
        if value > top:
            best, top = turned, value
    return best


def session_factors(clean: DataFrame, factors: int = 3) -> DataFrame:
    """Factor loadings of the game's variables over the sessions' mean values.

    Spark averages the variables per session and sums their products over all sessions; only the
    12 by 12 correlation matrix reaches the driver.  Loadings are its leading principal components,
    rotated by :func:`varimax`, the strongest factor first.  Sessions that lack a variable and
    variables that never vary are left out.
    """
    means = state_rows(clean).groupBy("session_id").agg(*[F.avg(v).alias(v) for v in VARIABLES])
    measures, matrix, sessions = _correlations(materialize(means.dropna()), list(VARIABLES))
    columns = [f"factor_{i + 1}" for i in range(factors)]
    schema = "measure string, " + "".join(f"{c} double, " for c in columns) + "communality double, sessions long"
    if not measures:
        return clean.sparkSession.createDataFrame([], schema)
    values, vectors = np.linalg.eigh(matrix)
    kept = np.argsort(-values)[:factors]
    loadings = varimax(vectors[:, kept] * np.sqrt(np.maximum(values[kept], 0)))
    loadings = loadings[:, np.argsort(-(loadings ** 2).sum(axis=0), kind="stable")]
    largest = loadings[np.abs(loadings).argmax(axis=0), np.arange(loadings.shape[1])]
    loadings = np.pad(loadings * np.where(largest < 0, -1, 1), ((0, 0), (0, factors - loadings.shape[1])))
    return clean.sparkSession.createDataFrame(
        [(m, *map(float, row), float((row ** 2).sum()), sessions) for m, row in zip(measures, loadings)], schema)


# Distance from an expert ----------------------------------------------------------------

class EditDistance:
    """Edits between a fixed sequence and one that arrives item by item.

    Two whole numbers hold a column of the usual table of distances, one bit for each place
    where it rises or falls by one, so a step costs a few operations on long integers.
    """

    def __init__(self, target: list) -> None:
        self.size = len(target)
        self.places: dict = {}
        for i, item in enumerate(target):
            self.places[item] = self.places.get(item, 0) | 1 << i
        self.all = (1 << self.size) - 1
        self.restart()

    def restart(self) -> None:
        self.rises, self.falls, self.distance = self.all, 0, self.size
        self.length = 0

    def add(self, item) -> None:
        self.length += 1
        if not self.size:
            self.distance = self.length
            return
        equal = self.places.get(item, 0)
        diagonal = (((equal & self.rises) + self.rises) ^ self.rises) | equal | self.falls
        up = self.falls | ~(diagonal | self.rises) & self.all
        down = self.rises & diagonal
        last = 1 << (self.size - 1)
        self.distance += bool(up & last) - bool(down & last)
        up, down = (up << 1 | 1) & self.all, down << 1 & self.all
        self.rises = down | ~(diagonal | up) & self.all
        self.falls = up & diagonal


def most_varied_session(clean: DataFrame, names: list[str]) -> str | None:
    """The session that installs the most kinds of known facilities; ties go to fewer actions,
    then to the smaller id."""
    shown = (clean.select("session_id", F.explode(F.array(*INSTALLED)).alias("name"))
             .where(F.col("name").isin(names)).groupBy("session_id").agg(F.count_distinct("name").alias("kinds")))
    actions = clean.groupBy("session_id").agg(F.count_if(is_action()).alias("actions"))
    best = (actions.join(shown, "session_id", "left")
            .orderBy(F.desc(F.coalesce("kinds", F.lit(0))), "actions", "session_id").first())
    return best and best["session_id"]


def expert_trace_distance(clean: DataFrame, facility_codes: DataFrame, expert: str | None = None) -> DataFrame:
    """Smallest number of actions to insert, delete or replace that turns each session's actions
    into the expert's, and its share of the longer of the two.

    ``expert`` is a session id, by default :func:`most_varied_session`.  Each task holds the
    expert's actions and reads the others in order, one at a time.
    """
    clean = stored(clean.select("session_id", "seq", "verb", "source", *INSTALLED), "expert_rows")
    expert = expert or most_varied_session(clean, list(facility_names(facility_codes).values()))
    actions = clean.where(is_action()).select("session_id", "seq", "verb", "source")
    target = [(r["verb"], r["source"]) for r in
              actions.where(F.col("session_id") == F.lit(expert)).orderBy("seq").collect()]

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = EditDistance(target)
        rows = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("session_id", "verb", "source"))))
        found = []
        for session, own in groupby(rows, key=lambda r: r[0]):
            search.restart()
            for _, verb, source in own:
                search.add((verb, source))
            found.append((session, search.length, search.distance))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["session_id", "actions", "distance"])

    traced = (actions.repartition("session_id").sortWithinPartitions("session_id", "seq")
              .mapInArrow(distances, "session_id string, actions long, distance long"))
    longer = F.greatest("actions", F.lit(len(target)))
    return clean.select("session_id").distinct().join(traced, "session_id", "left").select(
        "session_id", F.lit(expert).alias("expert_id"), F.coalesce("actions", F.lit(0)).alias("actions"),
        F.coalesce("distance", F.lit(len(target))).cast("long").alias("distance")).withColumn(
        "share", F.when(longer > 0, F.col("distance") / longer).otherwise(0.0))
