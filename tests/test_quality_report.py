import pandas as pd

from tracelab.plans import quality
from tracelab.sources.tables import TraceTables


def test_report_counts_what_pandas_counts(spark, sf001):
    t = TraceTables.load(spark, sf001)
    got = {r["metric"]: r["value"] for r in quality.quality_report(
        t.trace_log, t.session_exclusions, t.facility_codes).collect()}
    log = pd.read_parquet(f"{sf001}/trace_log.parquet")
    excluded = pd.read_parquet(f"{sf001}/session_exclusions.parquet")["session_id"].dropna().unique()
    assert got["rows"] == len(log) and got["sessions"] == log["session_id"].nunique()
    assert got["null_session_rows"] == log["session_id"].isna().sum()
    assert got["null_device_rows"] == log["device"].isna().sum()
    assert got["state_rows"] == (log["type_name"] == "String").sum()
    assert got["repeated_statements"] == (log["statement_id"].value_counts() > 1).sum()
    assert got["merged_sessions"] == (log[log["verb"] == "Start"].groupby("session_id").size() > 1).sum()
    assert got["excluded_present"] == log["session_id"].isin(excluded).groupby(log["session_id"]).any().sum()
    by_time = log.dropna(subset=["session_id"]).sort_values(["session_id", "seq"])
    stamp = pd.to_datetime(by_time["time_stamp"], format="%Y%m%dT%H:%M:%S")
    assert got["idle_gaps"] == (stamp.groupby(by_time["session_id"]).diff().dt.total_seconds() > 1800).sum()
    assert len(got) == 12
