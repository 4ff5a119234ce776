from tracelab.runtime import one_per_key


def test_one_row_per_key_moves_only_repeated_rows(spark):
    rows = [("a", 2, "x"), ("a", 1, "z"), ("a", 1, "y"), ("b", 5, None), (None, 4, "n"), (None, 3, "m")]
    df = spark.createDataFrame(rows, "key string, seq int, text string")
    got = one_per_key(df, "key", ("seq",))
    assert sorted(map(tuple, got.select("key", "seq", "text").collect()), key=str) == sorted(
        [("a", 1, "y"), ("b", 5, None), (None, 3, "m")], key=str)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1 and "LeftAnti" in plan
