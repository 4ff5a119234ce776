from pyspark.sql import functions as F

from tracelab.functions import epoch_seconds, round_even, short_id, to_number


def test_to_number_rejects_junk(spark):
    texts = ["12", " 12 ", "1.5", "1e3", "-2", "NaN", "", "n/a", "1,25", "-", "∞", "Infinity",
             "1e999", None, "0x10", "1d"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(to_number("t")).collect()]
    assert got == [12.0, 12.0, 1.5, 1000.0, -2.0, None, None, None, None, None, None, None,
                   None, None, None, None]


def test_round_even_halves_and_negative_zero(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (-0.001,), (2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(round_even("x", 2)).collect()]
    assert got[0] == 0.12
    assert got[1] == 0.14
    assert got[2] == 0.0 and str(got[2]) == "0.0"
    assert got[4] is None
    whole = df.select(round_even("x", 0)).collect()[3][0]
    assert whole == 2.0


def test_short_id_and_epoch(spark):
    df = spark.createDataFrame([("5c0e998c-18", "2024-02-05", "10:00:05")],
                               "s string, d string, t string").select(
        "s", F.col("d").cast("date").alias("d"), "t")
    row = df.select(short_id("s").alias("label"), epoch_seconds("d", "t").alias("e")).first()
    assert row["label"] == "5c18"
    assert row["e"] == 1707127205
    bad = df.select(epoch_seconds("d", F.lit("25:00:00"))).first()[0]
    assert bad is None
