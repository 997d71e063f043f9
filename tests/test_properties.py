"""Properties over generated rows (each example is one batch, one job)."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from examflow.functions import linear
from examflow.operators import encoding
from examflow.operators.models import LinearModel
from examflow.spec import RAW_SCHEMA

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
MORE = settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))

texts = st.one_of(st.none(), st.sampled_from(["Male", "Female", "flat", "normal", "TRUE", " 1 ", "zz", "",
                                              "reversable defect", "Male "]), st.text(max_size=6))
doubles = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True), st.sampled_from([3e10, -1.0, 0.5]))
ints = st.one_of(st.none(), st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1))


def raw_row():
    return st.tuples(st.integers(0, 10 ** 12), st.just("S-1"), ints, texts, texts, doubles, doubles, texts, texts,
                     doubles, texts, doubles, texts, doubles, texts, ints)


@SETTINGS
@given(st.lists(raw_row(), min_size=1, max_size=40))
def test_encoding_keeps_rows_and_never_nulls(spark, rows):
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    out = encoding.encode_records(df, keep=["exam_id"]).collect()
    assert len(out) == len(rows)
    assert all(v is not None for r in out for v in r)


record_values = st.tuples(*[st.one_of(st.none(), st.integers(-(2 ** 31), 2 ** 31 - 1)) for _ in range(9)],
                          st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True)),
                          *[st.one_of(st.none(), st.integers(-5, 5)) for _ in range(4)])


@SETTINGS
@given(st.lists(st.floats(-3, 3), min_size=3 * 14, max_size=3 * 14),
       st.lists(st.tuples(*[st.integers(-100, 300) for _ in range(13)]), min_size=1, max_size=20))
def test_softmax_sums_to_one_and_matches_argmax(spark, ws, xs):
    model = LinearModel("p", (0, 1, 2), tuple(ws[0:3]),
                        tuple(tuple(ws[3 + 13 * k: 3 + 13 * (k + 1)]) for k in range(3)))
    df = spark.createDataFrame([tuple(float(v) for v in x) for x in xs], ", ".join(f"{f} double" for f in model.features))
    m = df.select(F.array(*linear.margins(model)).alias("m"), linear.predict(model).alias("p"))
    rows = m.select("p", linear.softmax(F.col("m")).alias("q")).collect()
    for r in rows:
        assert abs(sum(r["q"]) - 1) < 1e-9
        assert r["q"].index(max(r["q"])) == r["p"] or r["q"][r["p"]] == max(r["q"])


def py_line_class(text):
    import re
    t = text.strip(" \t\r")
    if t.lower() == "prediction" or not re.fullmatch(r"[0-9]+(\.[0-9]*)?", t):
        return None
    v = float(t)
    return int(v) if v == int(v) and v < 2 ** 31 else None


@MORE
@given(st.lists(st.text(alphabet="0123456789. \t\r-+eE", max_size=8), min_size=1, max_size=60))
def test_log_line_rule_matches_python(spark, lines):
    from examflow.functions.prediction_text import line_class
    df = spark.createDataFrame([(x,) for x in lines], "t string")
    got = [r[0] for r in df.select(line_class(F.col("t"))).collect()]
    assert got == [py_line_class(x) for x in lines]


@MORE
@given(st.lists(st.one_of(st.floats(min_value=0, max_value=1),
                          st.integers(0, 10 ** 6).map(lambda k: k / 10 ** 6),
                          st.integers(1, 2000).flatmap(lambda d: st.integers(0, d).map(lambda n: n / d))),
                min_size=1, max_size=60))
def test_percent_text_matches_python_formatting(spark, ratios):
    from examflow.functions.formatting import format_percent
    df = spark.createDataFrame([(x,) for x in ratios], "r double")
    got = [r[0] for r in df.select(format_percent(F.col("r"))).collect()]
    assert got == [f"{100 * x:.2f}%" for x in ratios]


flag_texts = st.one_of(st.none(), st.sampled_from(["TRUE", " true ", "1", "0", "False", "yes", "", "\t1\r"]),
                       st.text(alphabet="truefalsTRUEFALS01 \t\r\n ", max_size=7))
category_texts = st.one_of(st.none(), st.sampled_from(["Male", "Female", "flat", "asymptomatic", "normal"]),
                           st.text(alphabet="MaleFmlfatnor  ​-", max_size=8))


@MORE
@given(st.lists(st.tuples(flag_texts, category_texts), min_size=1, max_size=60))
def test_flags_and_categories_match_python(spark, rows):
    from examflow.functions.cleaning import category_code, flag_to_int
    from examflow.spec import CP_CODES, SEX_CODES
    df = spark.createDataFrame(rows, "f string, c string")
    got = df.select(flag_to_int("f"), category_code("c", SEX_CODES), category_code("c", CP_CODES)).collect()
    want = [(1 if f is not None and f.strip(" \t\r\n").lower() in ("true", "1") else 0,
             SEX_CODES.get(c, -1) if c is not None else -1,
             CP_CODES.get(c, -1) if c is not None else -1) for f, c in rows]
    assert [tuple(r) for r in got] == want
