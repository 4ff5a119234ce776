from tracelab.operators.columns import drop_incomplete, fill_missing


def test_missing_values_are_filled_or_dropped(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("b", None, 2.0), ("c", 3.0, 4.0)],
                               "session_id string, x double, y double")
    assert fill_missing(df, ["x", "y"]).where("x = 0 or y = 0").count() == 2
    assert [r[0] for r in drop_incomplete(df, ["x", "y"]).collect()] == ["c"]
