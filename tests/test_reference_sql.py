"""Raw-log jobs against their reference SQL run in DuckDB over the same files."""

import duckdb
import pytest

from tracelab.plans import cleaning, jobs, quality, sessions

CASES = [
    ("session_sizes", quality.SESSION_SIZES_SQL),
    ("start_counts", quality.START_COUNTS_SQL),
    ("duplicate_state_counts", quality.DUPLICATE_STATE_COUNTS_SQL),
    ("dedupe_trace_events", quality.DEDUPE_EVENTS_SQL),
    ("export_file_overlap", quality.EXPORT_FILE_OVERLAP_SQL),
    ("select_sessions", quality.SELECT_SESSIONS_SQL),
    ("profile_trace_columns", quality.PROFILE_COLUMNS_SQL),
    ("elapsed_time", quality.ELAPSED_TIME_SQL),
    ("idle_gaps", quality.IDLE_GAPS_SQL),
    ("stream_session_stats", quality.SESSION_STATS_SQL),
    ("value_parse_rejects", quality.VALUE_PARSE_REJECTS_SQL),
    ("session_durations", sessions.SESSION_DURATIONS_SQL),
    ("long_sessions", sessions.LONG_SESSIONS_SQL),
    ("rank_sessions", sessions.RANK_SESSIONS_SQL),
    ("mean_session_duration", sessions.MEAN_SESSION_DURATION_SQL),
    ("duration_by_device", sessions.DURATION_BY_DEVICE_SQL),
    ("top_values", sessions.TOP_ELAPSED_SQL),
    ("phase_actions", sessions.PHASE_ACTIONS_SQL),
    ("phase_bounds", sessions.PHASE_BOUNDS_SQL),
    ("session_slice", sessions.SESSION_SLICE_SQL),
    ("row_deltas", sessions.ROW_DELTAS_SQL),
    ("trim_to_first_activity", sessions.TRIM_TO_FIRST_ACTIVITY_SQL),
    ("scale_energy_proportions", sessions.SCALE_ENERGY_SQL),
    ("average_rank", sessions.AVERAGE_RANK_SQL),
    ("session_timelines", sessions.SESSION_TIMELINES_SQL),
    ("grouped_spearman", sessions.GROUPED_SPEARMAN_SQL),
    ("trend_features", sessions.TREND_FEATURES_SQL),
    ("trend_direction_counts", sessions.TREND_DIRECTION_SQL),
    ("spread_variables", cleaning.SPREAD_VARIABLES_SQL),
    ("session_by_ordinal", sessions.SESSION_BY_ORDINAL_SQL),
]


def _norm(rows):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name,sql", CASES)
def test_job_matches_reference_sql(spark, data_dir, name, sql):
    for scale in ("sf0.01", "odd"):
        base = f"{data_dir}/{scale}"
        con = duckdb.connect()
        for table in ("trace_log", "session_exclusions", "session_repairs"):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base}/{table}.parquet')")
        want = con.execute(sql).fetchall()
        got = getattr(jobs, name)(spark, base)
        columns = [d[0] for d in con.execute(sql).description]
        have = [tuple(r[c] for c in columns) for r in got.collect()]
        assert _norm(have) == _norm(want), (name, scale)
