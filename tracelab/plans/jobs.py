"""Job entry points: each reads the trace tables below ``base_dir`` and returns a DataFrame.

These are the named queries of the library.  Each one binds table paths to the
operators in :mod:`tracelab.operators` and the plans beside this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelab.operators import gap, validation
from tracelab.plans import (analysis, behaviour, cleaning, courses, quality, reconcile, sessions,
                            strategies)
from tracelab.runtime import materialize, stored
from tracelab.sources.tables import TraceTables


def _tables(spark: SparkSession, base_dir: str) -> TraceTables:
    return TraceTables.load(spark, base_dir)


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_trace(_tables(spark, base_dir))


# Cleaning --------------------------------------------------------------------------

def clean_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean action table, variables carried within each session."""
    return _clean(spark, base_dir)


def clean_trace_global_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean action table with variables carried across sessions in log order."""
    clean = cleaning.clean_trace(_tables(spark, base_dir), scope="global")
    return clean.select("seq", "session_id", "phase", "elapsed_s", *cleaning.VARIABLES,
                        "prop_human", "prop_green", "prop_fossil")


def repair_merged_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw row with its repaired and original session id."""
    t = _tables(spark, base_dir)
    return cleaning.repair_sessions(t.trace_log, t.session_repairs).select(
        "seq", "session_id", "original_session_id")


def spread_variables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows widened to the latest value of every variable within the session."""
    return cleaning.spread_variables(_tables(spark, base_dir).trace_log)


def scale_energy_proportions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy shares of the table-wide maximum on every clean row."""
    return _clean(spark, base_dir).select("seq", "prop_human", "prop_green", "prop_fossil")


def reconcile_trace_stages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six cross-checks of the cleaning stages."""
    return reconcile.reconcile_stages(_tables(spark, base_dir))


# Raw-log quality ------------------------------------------------------------------

def session_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per raw session id."""
    return quality.session_sizes(_tables(spark, base_dir).trace_log)


def start_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start records per raw session id."""
    return quality.start_counts(_tables(spark, base_dir).trace_log)


def duplicate_state_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """State records repeated within a session and second."""
    return quality.duplicate_state_counts(_tables(spark, base_dir).trace_log)


def dedupe_trace_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """First row of each group of repeated records."""
    return quality.dedupe_events(_tables(spark, base_dir).trace_log)


def elapsed_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds and minutes since each raw session's first row."""
    return quality.elapsed_time(_tables(spark, base_dir).trace_log)


def idle_gaps(spark: SparkSession, base_dir: str, threshold_s: int = 1800) -> DataFrame:
    """Pauses longer than ``threshold_s`` between consecutive rows of a session."""
    return quality.idle_gaps(_tables(spark, base_dir).trace_log, threshold_s)


def profile_trace_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value frequencies of the raw text columns."""
    return quality.profile_columns(_tables(spark, base_dir).trace_log)


def value_parse_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variable updates whose value is not a number."""
    return quality.value_parse_rejects(_tables(spark, base_dir).trace_log)


def export_file_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and repeated records per export file."""
    return quality.export_file_overlap(_tables(spark, base_dir).trace_log)


def select_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows of the sessions listed for exclusion, with their reasons."""
    t = _tables(spark, base_dir)
    return quality.select_sessions(t.trace_log, t.session_exclusions)


def decode_game_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every packed state decoded."""
    t = _tables(spark, base_dir)
    return quality.decode_game_states(t.trace_log, t.facility_codes)


def malformed_state_quarantine(spark: SparkSession, base_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """State records that do not decode cleanly, with the reasons, stored as a table of
    their own below ``out_dir`` so that they can be set aside and repaired."""
    from tracelab.runtime import work_path

    t = _tables(spark, base_dir)
    path = f"{out_dir or work_path(spark, 'quarantine')}/malformed_states"
    quality.malformed_states(t.trace_log, t.facility_codes).write.parquet(path)
    return spark.read.parquet(path)


def trace_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health metrics of the raw log."""
    t = _tables(spark, base_dir)
    return quality.quality_report(t.trace_log, t.session_exclusions, t.facility_codes)


# Sessions ---------------------------------------------------------------------------

def session_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duration and row count of each clean session."""
    return sessions.session_durations(_clean(spark, base_dir))


def duration_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session durations per tablet."""
    return sessions.duration_by_device(_clean(spark, base_dir))


def long_sessions(spark: SparkSession, base_dir: str, threshold_s: int = 4000) -> DataFrame:
    """Sessions longer than ``threshold_s`` seconds."""
    return sessions.long_sessions(_clean(spark, base_dir), threshold_s)


def mean_session_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean session duration."""
    return sessions.mean_duration(_clean(spark, base_dir))


def rank_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions from longest to shortest."""
    return sessions.rank_sessions(_clean(spark, base_dir))


def top_values(spark: SparkSession, base_dir: str, col: str = "elapsed_s", n: int = 6) -> DataFrame:
    """The largest values of a clean column with counts and a session holding each."""
    return sessions.top_values(_clean(spark, base_dir), col, n)


def session_slice(spark: SparkSession, base_dir: str, n: int = 5, from_end: bool = False,
                  between: tuple[int, int] | None = None) -> DataFrame:
    """First or last rows of each session."""
    return sessions.session_slice(_clean(spark, base_dir), n, from_end, between)


def row_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of the energies and elapsed time from the previous row."""
    return sessions.row_deltas(_clean(spark, base_dir))


def session_phase_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy additions, removals and closing levels per session, phase and measure,
    from the clean state rows."""
    return sessions.phase_energy_changes(cleaning.state_rows(_clean(spark, base_dir)))


def phase_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phase end and start times of each session's untrimmed state rows."""
    states = cleaning.state_rows(_clean(spark, base_dir))
    return analysis.phase_markers(states, "elapsed_min").select(
        "session_id", "phase_i_end", "phase_ii_start", "phase_ii_end", "last_min")


def phase_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct action times per session and phase."""
    return sessions.phase_actions(cleaning.state_rows(_clean(spark, base_dir)))


# Trends and timelines ------------------------------------------------------------

def trend_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six Spearman trends per session."""
    return analysis.trend_features(_clean(spark, base_dir))


def grouped_spearman(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman trend per session, phase and energy share, in long form."""
    return analysis.session_trends(_clean(spark, base_dir))


def average_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average rank of the fossil share within session and phase."""
    return analysis.rank_states(_clean(spark, base_dir), "prop_fossil")


def trend_direction_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rising, falling, flat and undefined trends per phase and measure."""
    return sessions.direction_counts(analysis.trend_features(_clean(spark, base_dir)))


def trim_to_first_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """State rows from the first activity on."""
    states = cleaning.state_rows(_clean(spark, base_dir)).select(
        "seq", "session_id", "elapsed_s", "elapsed_min", *analysis.ENERGY_COLUMNS)
    trimmed = analysis.trim_to_first_activity(stored(states, "trimmed_states"))
    return trimmed.select("seq", "session_id", "elapsed_s", "t_min")


def session_timelines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed energy-share series with phase markers."""
    return analysis.session_timelines(_clean(spark, base_dir))


def nest_session_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each session's timeline as one ordered list."""
    return sessions.nest_series(analysis.session_timelines(_clean(spark, base_dir)))


def session_by_ordinal(spark: SparkSession, base_dir: str,
                       ordinals: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Timelines of the n-th sessions in id order."""
    timelines = analysis.session_timelines(_clean(spark, base_dir))
    numbers = analysis.session_numbers(timelines).where(F.col("ordinal").isin(list(ordinals)))
    return timelines.join(F.broadcast(numbers), "session_id").select(
        "ordinal", "session_id", "seq", "measure", "t_min", "value")


# Behaviour and courses of play --------------------------------------------------------

def action_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequences of 2 to 5 actions that a tenth of the sessions or more have in common."""
    return behaviour.action_patterns(_clean(spark, base_dir))


def responses_to_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    """What players do after health, pleasure or well-being falls or rises."""
    return behaviour.responses_to_feedback(_clean(spark, base_dir))


def session_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elements explored, score views, turns and returns to zero per session."""
    return behaviour.session_indicators(_clean(spark, base_dir))


def facility_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facilities that players install together in each phase."""
    return behaviour.facility_network(_clean(spark, base_dir))


def phase_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which energies and outcomes each session favours in each phase."""
    return behaviour.phase_balance(_clean(spark, base_dir))


def cluster_energy_curves(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Sessions grouped by the shape of their energy curves."""
    return courses.cluster_energy_curves(_clean(spark, base_dir), k)


def session_factors(spark: SparkSession, base_dir: str, factors: int = 3) -> DataFrame:
    """The few dimensions along which the game's variables differ between sessions."""
    return courses.session_factors(_clean(spark, base_dir), factors)


def expert_trace_distance(spark: SparkSession, base_dir: str, expert: str | None = None) -> DataFrame:
    """Edits between each session's actions and an expert's."""
    t = _tables(spark, base_dir)
    return courses.expert_trace_distance(cleaning.clean_trace(t), t.facility_codes, expert)


# Strategies ---------------------------------------------------------------------------

def _trend_rows(t: TraceTables, *more: str) -> DataFrame:
    """The clean table's columns that trends are worked out from, and ``more``."""
    return cleaning.clean_columns(t, ["session_id", "type_name", "phase", "elapsed_s",
                                      *[f"prop_{m}" for m in analysis.MEASURES], *more])


def _features(spark: SparkSession, base_dir: str) -> DataFrame:
    return materialize(analysis.trend_features(_trend_rows(_tables(spark, base_dir))))


def kmeans_sessions(spark: SparkSession, base_dir: str, k: int = 4, starts: int = 25) -> DataFrame:
    """k-means clusters of sessions on zero-filled trends, with the total sum of squares."""
    return strategies.kmeans_sessions(strategies.fit_kmeans(_features(spark, base_dir), k, starts))


def cluster_means(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Mean trends of each k-means cluster."""
    return strategies.cluster_means(strategies.fit_kmeans(_features(spark, base_dir), k))


def cluster_sizes(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Sessions per k-means cluster."""
    model = strategies.fit_kmeans(_features(spark, base_dir), k)
    return strategies.cluster_sizes(model.assignments, k)


def cluster_signatures(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Sign pattern and strategy name of each k-means centre."""
    model = strategies.fit_kmeans(_features(spark, base_dir), k)
    return strategies.name_signatures(strategies.cluster_means(model),
                                      _tables(spark, base_dir).strategy_names)


def kmeans_strategies(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Each session's k-means strategy with its size, sign pattern and name."""
    model = strategies.fit_kmeans(_features(spark, base_dir), k)
    return strategies.kmeans_strategies(model, _tables(spark, base_dir).strategy_names, k)


def strategy_by_device(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """k-means strategies per tablet."""
    clean = _trend_rows(_tables(spark, base_dir), "device")
    model = strategies.fit_kmeans(analysis.trend_features(clean), k)
    return strategies.by_device(model.assignments, clean)


def kmedoids_sessions(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """PAM clusters of complete-trend sessions."""
    return strategies.kmedoids_sessions(strategies.fit_kmedoids(_features(spark, base_dir), k))


def sampled_kmedoids(spark: SparkSession, base_dir: str, k: int = 4,
                     candidates: int = 2000) -> DataFrame:
    """PAM with medoids drawn from a sample of candidates, costed on all sessions."""
    model = strategies.fit_kmedoids(_features(spark, base_dir), k, candidate_cap=candidates)
    return strategies.kmedoids_sessions(model).drop("distance")


def medoids(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Each PAM cluster's medoid session and its trends."""
    return strategies.medoids(strategies.fit_kmedoids(_features(spark, base_dir), k))


def kmedoids_strategies(spark: SparkSession, base_dir: str, k: int = 4,
                        out_dir: str | None = None) -> DataFrame:
    """Each complete session's PAM strategy with silhouette, sign pattern and name.

    Three tables are stored below ``out_dir``: ``sessions`` (the result), ``hopkins`` (the
    clustering tendency of the same sessions) and ``silhouette_summary`` (per cluster)."""
    from tracelab.runtime import work_path

    model = strategies.fit_kmedoids(_features(spark, base_dir), k)
    found = strategies.kmedoids_strategies(model, _tables(spark, base_dir).strategy_names, k)
    out = out_dir or work_path(spark, "kmedoids_strategies")
    for name in ("sessions", "hopkins", "silhouette_summary"):
        getattr(found, name).write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/sessions")


def pairwise_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance between every pair of complete-trend sessions."""
    points = strategies.complete(_features(spark, base_dir))
    return validation.pairwise_distances(points, analysis.FEATURES)


def silhouette(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Silhouette width and neighbour cluster of each PAM-clustered session."""
    model = strategies.fit_kmedoids(_features(spark, base_dir), k)
    return validation.silhouette(model.points, analysis.FEATURES, model.assignments).drop("sampled")


def silhouette_summary(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Size and mean silhouette per PAM cluster and overall."""
    model = strategies.fit_kmedoids(_features(spark, base_dir), k)
    widths = validation.silhouette(model.points, analysis.FEATURES, model.assignments)
    return validation.silhouette_summary(widths)


def sampled_silhouette(spark: SparkSession, base_dir: str, k: int = 4,
                       per_cluster: int = 1000) -> DataFrame:
    """Silhouette widths against per-cluster samples."""
    model = strategies.fit_kmedoids(_features(spark, base_dir), k)
    return validation.sampled_silhouette(model.points, analysis.FEATURES, model.assignments,
                                         per_cluster)


def hopkins_statistic(spark: SparkSession, base_dir: str, n: int = 40) -> DataFrame:
    """Clustering tendency of the complete-trend sessions."""
    points = strategies.complete(_features(spark, base_dir))
    return validation.hopkins(points, analysis.FEATURES, n)


def gap_kmeans(spark: SparkSession, base_dir: str, refs: int = 100) -> DataFrame:
    """Gap curve of k-means for k = 1..10."""
    return strategies.gap_curve(_features(spark, base_dir), "kmeans", refs=refs)


def gap_kmedoids(spark: SparkSession, base_dir: str, refs: int = 100) -> DataFrame:
    """Gap curve of k-medoids for k = 1..10."""
    return strategies.gap_curve(_features(spark, base_dir), "kmedoids", refs=refs)


def choose_k(spark: SparkSession, base_dir: str, refs: int = 100) -> DataFrame:
    """Number of strategies chosen from the k-means gap curve."""
    return gap.choose_k(strategies.gap_curve(_features(spark, base_dir), "kmeans", refs=refs))


def ordered_dissimilarity(spark: SparkSession, base_dir: str, k: int = 4, bins: int = 20) -> DataFrame:
    """Mean distance per tile of the cluster-ordered distance matrix."""
    model = strategies.fit_kmedoids(_features(spark, base_dir), k)
    return validation.ordered_dissimilarity(model.points, analysis.FEATURES, model.assignments, bins)


def cluster_projection(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Principal-component view of the k-means clustered sessions."""
    model = strategies.fit_kmeans(_features(spark, base_dir), k)
    projected = validation.projection(model.points, analysis.FEATURES)
    return projected.join(model.assignments, "session_id").select(
        "session_id", "cluster", "pc1", "pc2", "var1", "var2")


def cluster_hulls(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Convex outline of each k-means cluster in the projection."""
    return validation.cluster_hulls(cluster_projection(spark, base_dir, k))


def cluster_exemplars(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """The session nearest each k-means centre, with its timeline."""
    clean = _clean(spark, base_dir)
    model = strategies.fit_kmeans(analysis.trend_features(clean), k)
    return strategies.exemplars(model, analysis.session_timelines(clean))


def kmeans_kmedoids_agreement(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Cross-table of k-means and PAM strategies over sessions both cluster."""
    features = _features(spark, base_dir)
    a = strategies.fit_kmeans(features, k)
    b = strategies.fit_kmedoids(features, k)
    return strategies.agreement(a.assignments, b.assignments)


def assign_sessions_to_strategies(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Later sessions placed into strategies fitted on earlier ones."""
    t = _tables(spark, base_dir)
    clean = _trend_rows(t, "ts")
    features = materialize(analysis.trend_features(clean))
    return strategies.assign_later_sessions(features, clean, t.strategy_names, k)


# Sources, sinks and streams ------------------------------------------------------------

_CLEAN_OUT = ("seq", "session_id", "phase", "elapsed_s", "prop_human", "prop_green", "prop_fossil")


def _table_pattern(base_dir: str, name: str) -> str:
    """A path pattern matching one table below ``base_dir``, whether it is a single
    parquet file or a folder of parts; file streams need a pattern or a folder."""
    return f"{base_dir.rstrip('/')}/{name}[.]parquet"


def _run_stamp(t: TraceTables, run_date: str | None) -> str:
    """The snapshot stamp: the given run date, else the last logged date."""
    if run_date is not None:
        return run_date.replace("-", "")
    last = t.trace_log.agg(F.max("date")).first()[0]
    return last.strftime("%Y%m%d")


def ingest_trace_exports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed raw log landed by date, re-exported copies dropped, junk quarantined."""
    from tracelab.runtime import work_path
    from tracelab.sources.exports import ingest_exports

    out = out_dir or work_path(spark, "ingest")
    raw, _ = ingest_exports(_tables(spark, base_dir).trace_log, out)
    return raw


def write_trace_snapshot(spark: SparkSession, base_dir: str, run_date: str | None = None,
                         table_dir: str | None = None) -> DataFrame:
    """Store the clean table under a dated stamp when every reconciliation check passes."""
    from tracelab.runtime import work_path
    from tracelab.sources.exports import read_snapshot, write_snapshot

    t = _tables(spark, base_dir)
    clean = cleaning.clean_trace(t)
    stamp = _run_stamp(t, run_date)
    target = table_dir or work_path(spark, "snapshots")
    written = write_snapshot(clean, reconcile.reconcile_stages(t, clean), target, stamp)
    out = read_snapshot(spark, target, stamp, clean.schema)
    if not written:
        out = out.limit(0)
    return out.select("snapshot", *_CLEAN_OUT)


def read_trace_snapshot(spark: SparkSession, base_dir: str, stamp: str | None = None,
                        table_dir: str | None = None) -> DataFrame:
    """One dated snapshot of the clean table (written first when ``table_dir`` is not given)."""
    from tracelab.runtime import work_path
    from tracelab.sources.exports import read_snapshot, write_snapshot

    t = _tables(spark, base_dir)
    clean = cleaning.clean_trace(t)
    stamp = stamp or _run_stamp(t, None)
    if table_dir is None:
        table_dir = work_path(spark, "snapshots")
        write_snapshot(clean, reconcile.reconcile_stages(t, clean), table_dir, stamp)
    return read_snapshot(spark, table_dir, stamp, clean.schema).select(*_CLEAN_OUT)


def export_trace_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decoded state rows written as CSV with a header, read back typed."""
    from tracelab.runtime import work_path
    from tracelab.sources.exports import export_csv, read_csv

    t = _tables(spark, base_dir)
    decoded = quality.decode_game_states(t.trace_log, t.facility_codes)
    out = out_dir or work_path(spark, "csv")
    export_csv(decoded, out)
    return read_csv(spark, out, decoded.schema).select(
        "seq", "session_id", "phase", "s_r1_install", "s_r1_human", "news_appeared")


def incremental_clean_trace(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                            runs: int = 2) -> DataFrame:
    """The clean table kept up to date as export files land, fed here in ``runs``
    groups of files in name order."""
    from tracelab.runtime import work_path
    from tracelab.streaming import incremental

    t = _tables(spark, base_dir)
    state = state_dir or work_path(spark, "incremental")
    raw = t.trace_log.withColumn(incremental.UNIT, F.col("export_file"))
    files = [r[0] for r in raw.select(incremental.UNIT).distinct().orderBy(incremental.UNIT).collect()]
    step = max(1, -(-len(files) // runs))
    for i in range(0, len(files), step):
        incremental.update(t, raw, state, files[i:i + step])
    table = incremental.current_table(spark, state, incremental.cleaning_schema(t))
    return table.select(*_CLEAN_OUT[:4], "EnergyHuman", "EnergyGreen", "EnergyFossil",
                        *_CLEAN_OUT[4:])


def stream_clean_trace(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The clean table built from the raw log read as a stream."""
    from tracelab.runtime import work_path
    from tracelab.streaming import streams

    t = _tables(spark, base_dir)
    stream = streams.read_log_stream(spark, _table_pattern(base_dir, "trace_log"))
    table = streams.stream_clean_trace(stream, t, work_dir or work_path(spark, "stream-clean"))
    return table.select(*_CLEAN_OUT)


def stream_decode_states(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """State records decoded as they stream in."""
    from tracelab.runtime import work_path
    from tracelab.streaming import streams

    work = work_dir or work_path(spark, "stream-decode")
    stream = streams.read_log_stream(spark, _table_pattern(base_dir, "trace_log"))
    decoded = streams.stream_decode_states(stream, _tables(spark, base_dir).facility_codes,
                                           f"{work}/out", f"{work}/checkpoint")
    return decoded.select("seq", "session_id", "phase", "s_r1_install", "s_r1_human", "news_appeared")


def stream_session_stats(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-session counts and time range maintained over the streamed raw log."""
    from tracelab.runtime import work_path
    from tracelab.streaming import streams

    work = work_dir or work_path(spark, "stream-stats")
    stream = streams.read_log_stream(spark, _table_pattern(base_dir, "trace_log"))
    return streams.stream_session_stats(stream, f"{work}/out", f"{work}/checkpoint")
