import os

from pyspark.sql import functions as F

from test_cleaning import small_tables
from tracelab.plans import cleaning, quality, reconcile
from tracelab.sources import exports
from tracelab.sources.tables import TRACE_LOG_SCHEMA


def test_snapshot_round_trip_and_restamp(spark, scratch):
    t = small_tables(spark)
    clean = cleaning.clean_trace(t)
    checks = reconcile.reconcile_stages(t, clean)
    assert all(r["passed"] for r in checks.collect())
    table = os.path.join(scratch, "snap")
    assert exports.write_snapshot(clean, checks, table, "20240301")
    assert exports.write_snapshot(clean, checks, table, "20240302")
    assert exports.write_snapshot(clean, checks, table, "20240301")
    back = exports.read_snapshot(spark, table, "20240301", clean.schema).drop("snapshot")
    assert back.count() == clean.count()
    assert back.exceptAll(clean).count() == 0
    assert exports.read_snapshot(spark, table, "20240302", clean.schema).count() == clean.count()
    assert exports.read_snapshot(spark, table, "19990101", clean.schema).count() == 0


def test_writing_a_stamp_again_replaces_its_rows(spark, scratch):
    clean = cleaning.clean_trace(small_tables(spark))
    checks = spark.createDataFrame([("x", 1, 1, True)], "check string, expected long, actual long, passed boolean")
    table = os.path.join(scratch, "snap")
    for stamp, rows in (("20240301", clean), ("20240302", clean), ("20240301", clean.where("seq <= 5"))):
        assert exports.write_snapshot(rows, checks, table, stamp)
    first = exports.read_snapshot(spark, table, "20240301", clean.schema)
    assert {r.seq for r in first.collect()} == {r.seq for r in clean.where("seq <= 5").collect()}
    assert exports.read_snapshot(spark, table, "20240302", clean.schema).count() == clean.count()


def test_failed_check_writes_nothing(spark, scratch):
    t = small_tables(spark)
    clean = cleaning.clean_trace(t)
    failing = spark.createDataFrame([("x", 1, 2, False)], "check string, expected long, actual long, passed boolean")
    table = os.path.join(scratch, "snap")
    assert not exports.write_snapshot(clean, failing, table, "20240301")
    assert not os.path.exists(table)


def test_csv_round_trip(spark, scratch):
    t = small_tables(spark)
    decoded = quality.decode_game_states(t.trace_log, t.facility_codes)
    out = os.path.join(scratch, "csv")
    exports.export_csv(decoded, out)
    back = exports.read_csv(spark, out, decoded.schema)
    assert back.exceptAll(decoded).count() == 0 and decoded.exceptAll(back).count() == 0
    text = open([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".csv")][0]).read()
    assert text.startswith("seq,session_id,phase")


def test_csv_keeps_spaces_empty_text_and_nulls(spark, scratch):
    rows = [(1, " a ", 1.5), (2, "", None), (3, None, 2.0), (4, 'x, "y"\nz', -0.25), (5, "  ", 1e20)]
    df = spark.createDataFrame(rows, "seq long, word string, amount double")
    out = os.path.join(scratch, "csv")
    exports.export_csv(df, out)
    assert sorted(map(tuple, exports.read_csv(spark, out, df.schema).collect())) == rows


def test_ingest_is_idempotent_and_quarantines(spark, scratch):
    t = small_tables(spark)
    # Made-up damaged rows: a re-exported copy (same statement id, later seq), a new
    # record without session and a new record with an impossible stamp.
    names = TRACE_LOG_SCHEMA.fieldNames()

    def variant(seq, new_seq, **changes):
        return t.trace_log.where(f"seq = {seq}").select(*[
            (F.lit(new_seq).cast("long") if c == "seq" else
             F.lit(changes[c]).cast(TRACE_LOG_SCHEMA[c].dataType) if c in changes else F.col(c)).alias(c)
            for c in names])

    extra = variant(3, 103).unionByName(variant(4, 104, session_id=None, statement_id="st-nosession"))
    bad = variant(5, 200, time_stamp="20240399T99:00:00", statement_id="st-bad")
    log = t.trace_log.unionByName(extra).unionByName(bad)
    out = os.path.join(scratch, "ingest")
    raw, quarantine = exports.ingest_exports(log, out)
    first = raw.count(), quarantine.count()
    raw2, quarantine2 = exports.ingest_exports(log, out)
    assert (raw2.count(), quarantine2.count()) == first
    distinct = log.select("statement_id").distinct().count()
    assert first[0] + first[1] == distinct
    assert {r["reason"] for r in quarantine2.collect()} == {"null_session_id", "bad_time_stamp"}
    assert raw2.where("seq >= 100").count() == 0
    # A later file with one new record (made up here) appends only that record;
    # what the earlier runs stored stays as it is.
    landed = sorted(os.path.join(d, f) for d, _, fs in os.walk(out) for f in fs if f.endswith(".parquet"))
    later = log.unionByName(variant(6, 300, statement_id="st-later"))
    raw3, quarantine3 = exports.ingest_exports(later, out)
    assert (raw3.count(), quarantine3.count()) == (first[0] + 1, first[1])
    assert raw3.where("statement_id = 'st-later'").count() == 1
    kept = sorted(os.path.join(d, f) for d, _, fs in os.walk(out) for f in fs if f.endswith(".parquet"))
    assert set(landed) <= set(kept)
