from tracelab.operators.decode import decode_states, malformed_reasons, slot_columns
from pyspark.sql import functions as F

CODES = {"1": "chicken", "2": "cow", "3": "fish", "4": "insect", "5": "crops",
         "6": "leguminous", "7": "veggies", "8": "meat_transfo", "9": "vegetarian_transfo",
         "10": "resto", "11": "market", "12": "lab", "13": "hunting"}

# A made-up packed state covering each slot case.
STATE = "1#2!3*1*5!Abc;None;7!2*0*0;99!1*1*1;11!0*4*2!Xyz;5!8;None;13!9*7*7;#[a1]*[a1,a2]"


def _decode(spark, values):
    df = spark.createDataFrame([(i, "s", v) for i, v in enumerate(values)],
                               "seq long, session_id string, value string")
    return {r["seq"]: r.asDict() for r in decode_states(df, CODES).collect()}


def test_full_state(spark):
    r = _decode(spark, [STATE])[0]
    assert r["phase"] == "II"
    assert (r["s_r1_install"], r["s_r1_variant"], r["s_r1_human"], r["s_r1_green"],
            r["s_r1_fossil"]) == ("cow", "Abc", 3.0, 1.0, 5.0)
    assert (r["s_r2_install"], r["s_r2_variant"], r["s_r2_human"]) == ("None", None, None)
    assert (r["s_r3_install"], r["s_r3_variant"], r["s_r3_human"]) == ("veggies", "", 2.0)
    assert (r["s_r4_install"], r["s_r4_variant"], r["s_r4_fossil"]) == ("99", "", 1.0)
    assert (r["s_r5_install"], r["s_r5_human"], r["s_r5_green"], r["s_r5_fossil"]) == (
        "market", 0.0, 4.0, 2.0)
    assert (r["s_r6_install"], r["s_r6_human"], r["s_r6_green"]) == ("crops", None, None)
    assert (r["s_r8_install"], r["s_r8_human"]) == ("None", None)
    assert (r["s_ext_install"], r["s_ext_human"]) == ("hunting", 9.0)
    assert (r["news_visualized"], r["news_appeared"]) == ("[a1]", "[a1,a2]")
    assert len(slot_columns()) == 34


def test_reset_null_and_bad_energy(spark):
    rows = _decode(spark, ["0#None#[]", None, "0#3!1?*2*3;#[]*[]", "2#None"])
    reset = rows[0]
    assert reset["phase"] == "I" and reset["s_r1_install"] == "None"
    assert reset["s_r2_install"] is None and reset["news_appeared"] is None
    assert all(v is None for k, v in rows[1].items() if k not in ("seq", "session_id"))
    assert rows[2]["s_r1_install"] == "fish" and rows[2]["s_r1_human"] is None
    assert rows[2]["s_r1_green"] == 2.0
    assert rows[3]["phase"] == "2" and rows[3]["news_visualized"] is None


def test_malformed_reasons(spark):
    good = "0#" + "None;" * 8 + "#[]*[]"
    values = [good, None, "0#None#[]", "5#" + "None;" * 8 + "#[]*[]",
              "0#1!1*x*1;" + "None;" * 7 + "#[]*[]", "0#99!1*1*1;" + "None;" * 7 + "#[]*[]",
              "0#5!8;" + "None;" * 7 + "#[]*[]"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    codes = F.array(*[F.lit(c) for c in CODES])
    got = [sorted(r[0]) for r in df.select(malformed_reasons(F.col("v"), codes)).collect()]
    assert got == [[], ["null_value"], ["missing_news", "slot_count"], ["bad_phase"],
                   ["bad_energy"], ["unknown_code"], ["bad_energy"]]
