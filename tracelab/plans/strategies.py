"""Playing strategies: sessions grouped by their six energy trends.

k-means runs on all sessions with undefined trends read as 0 (no trend); k-medoids
runs on the sessions whose six trends are all defined.  Each group is described by
its centre (mean or medoid), the sign pattern of that centre and, where the pattern
is listed in the strategy names, its name.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelab.operators import clustering, gap, validation
from tracelab.operators.columns import drop_incomplete, fill_missing
from tracelab.plans.analysis import FEATURES
from tracelab.runtime import materialize

SIGN_THRESHOLD = 0.3


def zero_filled(features: DataFrame) -> DataFrame:
    """All sessions, undefined trends replaced by 0."""
    return fill_missing(features, FEATURES, 0.0)


def complete(features: DataFrame) -> DataFrame:
    """Sessions whose six trends are all defined."""
    return drop_incomplete(features, FEATURES)


def signature(cols=FEATURES, threshold: float = SIGN_THRESHOLD) -> F.Column:
    """``+`` above the threshold, ``-`` below its negative, else ``~0``, comma-joined."""
    signs = [F.when(F.col(c) > threshold, "+").when(F.col(c) < -threshold, "-").otherwise("~0")
             for c in cols]
    return F.concat_ws(",", *signs)


def name_signatures(centres: DataFrame, names: DataFrame,
                    threshold: float = SIGN_THRESHOLD) -> DataFrame:
    """``cluster, signature, label`` for centres holding the six feature columns."""
    signed = centres.select("cluster", signature(FEATURES, threshold).alias("signature"))
    labels = names.select(F.col("pattern").alias("signature"), "label")
    return signed.join(labels, "signature", "left").select("cluster", "signature", "label")


@dataclass
class KMeansModel:
    assignments: DataFrame      # session_id, cluster
    centres: np.ndarray         # k x 6, cluster j+1 in row j
    wss: float
    points: DataFrame           # session_id + six zero-filled features

    def centre_frame(self) -> DataFrame:
        spark = self.points.sparkSession
        rows = [(j + 1, *map(float, c)) for j, c in enumerate(self.centres)]
        return spark.createDataFrame(rows, "cluster int, " + ", ".join(f"{c} double" for c in FEATURES))


def fit_kmeans(features: DataFrame, k: int = 4, starts: int = 25, seed: int = 42) -> KMeansModel:
    points = materialize(zero_filled(features).select("session_id", *FEATURES))
    labels, centres, wss = clustering.kmeans(points, FEATURES, k, starts, seed=seed)
    return KMeansModel(labels, centres, wss, points)


def kmeans_sessions(model: KMeansModel) -> DataFrame:
    return model.assignments.select("session_id", "cluster", F.lit(model.wss).alias("wss"))


def cluster_means(model: KMeansModel) -> DataFrame:
    """Mean zero-filled features of each non-empty cluster."""
    joined = model.points.join(model.assignments, "session_id")
    return joined.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in FEATURES])


def cluster_sizes(assignments: DataFrame, k: int) -> DataFrame:
    """Sessions per cluster 1..k, 0 for an empty cluster."""
    spark = assignments.sparkSession
    all_k = spark.range(1, k + 1).select(F.col("id").cast("int").alias("cluster"))
    counts = assignments.groupBy("cluster").agg(F.count(F.lit(1)).alias("sessions"))
    return all_k.join(counts, "cluster", "left").select(
        "cluster", F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"))


def kmeans_strategies(model: KMeansModel, names: DataFrame, k: int) -> DataFrame:
    sizes = cluster_sizes(model.assignments, k).withColumnRenamed("sessions", "cluster_size")
    named = name_signatures(model.centre_frame(), names)
    return (model.assignments.join(sizes, "cluster").join(named, "cluster")
            .select("session_id", "cluster", "cluster_size", "signature", "label"))


@dataclass
class KMedoidsModel:
    assignments: DataFrame      # session_id, cluster, medoid_id, distance
    medoid_ids: list
    total: float
    points: DataFrame           # session_id + six features, complete rows


def fit_kmedoids(features: DataFrame, k: int = 4, candidate_cap: int | None = None,
                 seed: int = 42) -> KMedoidsModel:
    """PAM on complete sessions; with ``candidate_cap`` the medoids are chosen from a
    uniform hash sample of at most that many sessions, costed against all of them."""
    points = materialize(complete(features).select("session_id", *FEATURES))
    candidates = None
    if candidate_cap is not None:
        candidates = points.orderBy(F.xxhash64(F.lit(seed), "session_id"), "session_id").limit(
            candidate_cap)
    assigned, medoids, total = clustering.kmedoids(points, FEATURES, k, candidates)
    return KMedoidsModel(assigned, medoids, total, points)


def kmedoids_sessions(model: KMedoidsModel) -> DataFrame:
    return model.assignments.select("session_id", "cluster", "medoid_id", "distance",
                                    F.lit(model.total).alias("total_distance"))


def medoids(model: KMedoidsModel) -> DataFrame:
    spark = model.points.sparkSession
    ids = spark.createDataFrame([(j + 1, m) for j, m in enumerate(model.medoid_ids)],
                                "cluster int, session_id string")
    return ids.join(model.points, "session_id").select("cluster", "session_id", *FEATURES)


@dataclass
class ValidatedStrategies:
    """k-medoids strategies with the checks reported beside them."""

    sessions: DataFrame          # one row per session
    hopkins: DataFrame           # n, hopkins, complement
    silhouette_summary: DataFrame


def kmedoids_strategies(model: KMedoidsModel, names: DataFrame, k: int) -> ValidatedStrategies:
    widths = validation.silhouette(model.points, FEATURES, model.assignments)
    sizes = cluster_sizes(model.assignments, k).withColumnRenamed("sessions", "cluster_size")
    named = name_signatures(medoids(model), names)
    sessions = (model.assignments.join(sizes, "cluster").join(named, "cluster")
                .join(widths.select("session_id", F.col("width").alias("silhouette")), "session_id")
                .select("session_id", "cluster", "medoid_id", "cluster_size", "silhouette",
                        "signature", "label"))
    return ValidatedStrategies(sessions, validation.hopkins(model.points, FEATURES),
                               validation.silhouette_summary(widths))


def gap_curve(features: DataFrame, solver: str, k_max: int = 10, refs: int = 100,
              seed: int = 42) -> DataFrame:
    points = zero_filled(features) if solver == "kmeans" else complete(features)
    points = materialize(points.select("session_id", *FEATURES))
    return gap.gap_curve(points, list(FEATURES), solver, k_max, refs, seed)


def exemplars(model: KMeansModel, timelines: DataFrame) -> DataFrame:
    """Per cluster the member nearest its mean (ties to the smaller id), with that
    session's timeline."""
    means = cluster_means(model)
    dist = F.sqrt(sum(((F.col(c) - F.col(f"m_{c}")) ** 2 for c in FEATURES), F.lit(0.0)))
    members = model.points.join(model.assignments, "session_id").join(
        means.select("cluster", *[F.col(c).alias(f"m_{c}") for c in FEATURES]), "cluster")
    chosen = members.groupBy("cluster").agg(
        F.min(F.struct(dist.alias("d"), F.col("session_id"))).alias("__m")).select(
        "cluster", F.col("__m.session_id").alias("session_id"))
    return timelines.join(F.broadcast(chosen), "session_id").select(
        "cluster", "session_id", "seq", "measure", "t_min", "value")


def agreement(kmeans_labels: DataFrame, kmedoids_labels: DataFrame) -> DataFrame:
    a = kmeans_labels.select("session_id", F.col("cluster").alias("kmeans_cluster"))
    b = kmedoids_labels.select("session_id", F.col("cluster").alias("kmedoids_cluster"))
    return a.join(b, "session_id").groupBy("kmeans_cluster", "kmedoids_cluster").agg(
        F.count(F.lit(1)).alias("sessions"))


def by_device(labels: DataFrame, clean: DataFrame) -> DataFrame:
    pairs = clean.select("session_id", "device").distinct()
    return pairs.join(labels, "session_id").groupBy("device", "cluster").agg(
        F.count(F.lit(1)).alias("sessions"))


def assign_later_sessions(features: DataFrame, clean: DataFrame, names: DataFrame,
                          k: int = 4, train_share: float = 0.75, seed: int = 42) -> DataFrame:
    """Fit k-means on the sessions that started in the earlier part of the period
    (the first ``train_share`` of start dates), then place each later session in the
    strategy of its nearest centre."""
    starts = clean.groupBy("session_id").agg(F.to_date(F.min("ts")).alias("start_date"))
    cutoff = starts.agg(F.percentile_approx(F.unix_date("start_date"), train_share)).first()[0]
    dated = features.join(starts, "session_id")
    early = dated.where(F.unix_date("start_date") <= cutoff).select("session_id", *FEATURES)
    later = dated.where(F.unix_date("start_date") > cutoff)
    model = fit_kmeans(early, k, seed=seed)
    placed = clustering.assign_nearest(zero_filled(later), FEATURES, model.centres)
    named = name_signatures(model.centre_frame(), names)
    return (placed.join(later.select("session_id", "start_date"), "session_id")
            .join(named, "cluster")
            .select("session_id", "start_date", "cluster", "distance", "signature", "label"))
