import datetime as dt

import pandas as pd
import pytest

import brute
from tracelab.plans import analysis, cleaning, quality
from tracelab.sources.tables import SCHEMAS, TraceTables, read_table


def _state(phase):
    return f"{phase}#" + "None;" * 8 + "#[]*[]"


# A made-up two-session log; session a puts fossil energy in, session b never does.
SMALL = [
    (1, "a", "10:00:00", "Start", None, None, None),
    (2, "a", "10:00:00", "Init", "Single", "EnergyFossil", "0"),
    (3, "a", "10:00:05", "Update", "String", "GameState", _state(0)),
    (4, "a", "10:00:10", "Update", "Single", "EnergyFossil", "2"),
    (5, "a", "10:00:10", "Update", "String", "GameState", _state(0)),
    (6, "a", "10:00:30", "Update", "Single", "EnergyFossil", "8"),
    (7, "a", "10:00:30", "Update", "String", "GameState", _state(0)),
    (8, "a", "10:01:00", "Update", "String", "GameState", _state(1)),
    (9, "a", "10:01:30", "Update", "Single", "EnergyFossil", "1"),
    (10, "a", "10:01:30", "Update", "String", "GameState", _state(1)),
    (11, "b", "11:00:00", "Start", None, None, None),
    (12, "b", "11:00:00", "Init", "Single", "EnergyFossil", "0"),
    (13, "b", "11:00:20", "Update", "String", "GameState", _state(0)),
    (14, "b", "11:00:40", "Update", "String", "GameState", _state(0)),
]


def small_tables(spark):
    day = dt.date(2024, 3, 1)
    rows = [(seq, sid, "kiosk-01", f"20240301T{t}", day, t, "system", verb, "model", kind, var,
             val, "fr", "1.0", f"st{seq}", "dump_w00.xlsx", seq)
            for seq, sid, t, verb, kind, var, val in SMALL]
    log = spark.createDataFrame(rows, SCHEMAS["trace_log"])
    empty = lambda name: spark.createDataFrame([], SCHEMAS[name])
    codes = spark.createDataFrame([(5, "crops")], SCHEMAS["facility_codes"])
    return TraceTables(log, empty("session_repairs"), empty("session_exclusions"), codes,
                       empty("strategy_names"))


def test_small_log_clean_table(spark):
    clean = {r["seq"]: r for r in cleaning.clean_trace(small_tables(spark)).collect()}
    assert sorted(clean) == [1, 3, 5, 7, 8, 10, 11, 13, 14]
    assert [clean[s]["phase"] for s in (1, 3, 8, 10, 11)] == ["I", "I", "II", "II", "I"]
    assert [clean[s]["elapsed_s"] for s in (1, 3, 5, 7, 8, 10)] == [0, 5, 10, 30, 60, 90]
    assert [clean[s]["prop_fossil"] for s in (1, 3, 5, 7, 8, 10)] == [0.0, 0.0, 0.25, 1.0, 1.0, 0.12]
    assert clean[11]["EnergyFossil"] == 0.0


def test_small_log_global_fill_crosses_sessions(spark):
    clean = {r["seq"]: r for r in cleaning.clean_trace(small_tables(spark), scope="global").collect()}
    assert clean[11]["EnergyFossil"] == 1.0


def test_small_log_trends_and_timeline(spark):
    clean = cleaning.clean_trace(small_tables(spark))
    feats = {r["session_id"]: r for r in analysis.trend_features(clean).collect()}
    assert feats["a"]["fossil_I"] == 1.0 and feats["a"]["fossil_II"] == -1.0
    assert feats["b"]["fossil_I"] is None and feats["b"]["fossil_II"] is None
    timeline = analysis.session_timelines(clean).where("measure = 'fossil'").collect()
    assert {r["session_id"] for r in timeline} == {"a"}
    assert sorted((r["seq"], r["t_min"]) for r in timeline) == [
        (5, 0.0), (7, 0.33), (8, 0.83), (10, 1.33)]
    r = timeline[0]
    assert (r["phase_i_end"], r["phase_ii_start"], r["actions_i"], r["actions_ii"]) == (0.33, 0.83, 2, 2)


@pytest.fixture(scope="module")
def sf001_clean(spark, sf001):
    tables = TraceTables.load(spark, sf001)
    got = cleaning.clean_trace(tables).toPandas()
    log = pd.read_parquet(f"{sf001}/trace_log.parquet")
    expected = brute.clean_trace(log, pd.read_parquet(f"{sf001}/session_repairs.parquet"),
                                 pd.read_parquet(f"{sf001}/session_exclusions.parquet"))
    return got, expected, tables


def _same(a, b):
    a = None if a is None or (isinstance(a, float) and pd.isna(a)) else a
    b = None if b is None or (isinstance(b, float) and pd.isna(b)) else b
    if a is None or b is None:
        return a is None and b is None
    return a == b or abs(float(a) - float(b)) < 1e-9


def test_clean_trace_matches_brute_force(sf001_clean):
    got, expected, _ = sf001_clean
    assert len(got) == len(expected)
    m = expected.merge(got, on="seq", suffixes=("_e", "_g"))
    assert len(m) == len(got)
    for c in ["session_id", "phase", "elapsed_s", "elapsed_min", "prop_human", "prop_green",
              "prop_fossil", *cleaning.VARIABLES]:
        bad = [s for s, x, y in zip(m.seq, m[c + "_e"], m[c + "_g"]) if not _same(x, y)]
        assert not bad, (c, bad[:5])


def test_trend_features_match_brute_force(spark, sf001_clean):
    got, expected, tables = sf001_clean
    want = brute.trend_features(expected).set_index("session_id")
    have = analysis.trend_features(cleaning.clean_trace(tables)).toPandas().set_index("session_id")
    assert sorted(want.index) == sorted(have.index)
    for c in analysis.FEATURES:
        for sid in want.index:
            assert _same(want.loc[sid, c], have.loc[sid, c]), (sid, c)


def test_clean_trace_is_independent_of_fill_range_width(spark, sf001_clean):
    _, _, tables = sf001_clean
    wide = cleaning.clean_trace(tables).select("seq", "phase", "EnergyFossil", "elapsed_s")
    narrow = cleaning.clean_trace(tables, bucket_width=97).select(
        "seq", "phase", "EnergyFossil", "elapsed_s")
    assert wide.exceptAll(narrow).count() == 0 and narrow.exceptAll(wide).count() == 0


def test_raw_log_counts_match_pandas(spark, sf001):
    log = read_table(spark, sf001, "trace_log")
    pdf = pd.read_parquet(f"{sf001}/trace_log.parquet")
    sizes = {r["session_id"] or "<null>": r["rows"] for r in quality.session_sizes(log).collect()}
    assert sizes == pdf.groupby(pdf.session_id.fillna("<null>")).size().to_dict()
    starts = {r["session_id"]: r["starts"] for r in quality.start_counts(log).collect()}
    want = (pdf[pdf.session_id.notna()].assign(s=lambda d: d.verb == "Start")
            .groupby("session_id").s.sum().to_dict())
    assert starts == want
    deduped = quality.dedupe_events(log).count()
    key = list(quality.RECORD_FIELDS)
    assert deduped == len(pdf[key].astype(str).drop_duplicates())
    rejects = quality.value_parse_rejects(log).collect()
    singles = pdf[pdf.type_name == "Single"]
    n_bad = sum(brute.number(v) is None for v in singles.value)
    assert sum(r["n"] for r in rejects) == n_bad


def test_clean_trace_matches_brute_force_on_odd_tables(spark, data_dir):
    base = f"{data_dir}/odd"
    got = cleaning.clean_trace(TraceTables.load(spark, base)).toPandas()
    expected = brute.clean_trace(pd.read_parquet(f"{base}/trace_log.parquet"),
                                 pd.read_parquet(f"{base}/session_repairs.parquet"),
                                 pd.read_parquet(f"{base}/session_exclusions.parquet"))
    assert len(got) == len(expected)
    m = expected.merge(got, on="seq", suffixes=("_e", "_g"))
    for c in ["session_id", "phase", "elapsed_s", "prop_fossil", "EnergyHuman", "Health"]:
        bad = [s for s, x, y in zip(m.seq, m[c + "_e"], m[c + "_g"]) if not _same(x, y)]
        assert not bad, (c, bad[:5])


def test_clean_table_follows_its_files(spark, sf001, scratch):
    """Files replaced by another program are read anew, and unused columns are not computed."""
    import shutil

    import pyarrow.parquet as pq

    from tracelab.plans import jobs

    for name in ("session_repairs", "session_exclusions", "facility_codes", "strategy_names"):
        shutil.copy(f"{sf001}/{name}.parquet", scratch)
    log = pq.read_table(f"{sf001}/trace_log.parquet")
    pq.write_table(log, f"{scratch}/trace_log.parquet")
    before = jobs.session_durations(spark, scratch)
    plan = before._jdf.queryExecution().optimizedPlan().toString()
    assert "s_r1_install" not in plan and "prop_human" not in plan
    n = before.count()
    pq.write_table(log.slice(0, len(log) // 3), f"{scratch}/trace_log.parquet")
    assert 0 < jobs.session_durations(spark, scratch).count() < n


def test_some_clean_columns_fill_the_log_once(spark, sf001, capsys):
    tables = TraceTables.load(spark, sf001)
    names = ["session_id", "elapsed_s", "prop_green", "device"]
    got = cleaning.clean_columns(tables, names)
    got.explain()
    assert "Window" not in capsys.readouterr().out
    want = cleaning.clean_trace(tables).select(names)
    assert got.columns == names and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
