"""Scalar rules on small hand-built rows, odd values included."""

import math

from pyspark.sql import functions as F

from examflow.functions import cleaning, formatting, prediction_text
from examflow.spec import SEX_CODES


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_int_or_default_numbers(spark):
    vals = [1.9, -1.9, 0.5, None, float("nan"), float("inf"), 3e10, -1.0, 2147483647.5]
    got = [r[0] for r in one_col(spark, vals, "double").select(cleaning.int_or_default("x")).collect()]
    assert got == [1, -1, 0, 0, 0, 0, 0, -1, 2147483647]


def test_int_or_default_text(spark):
    got = [r[0] for r in one_col(spark, [" 7 ", "1.9", "abc"], "string").select(cleaning.int_or_default("x")).collect()]
    assert got == [7, 0, 0]


def test_double_or_default_keeps_infinity(spark):
    vals = [1.9, None, float("nan"), float("inf"), float("-inf")]
    got = [r[0] for r in one_col(spark, vals, "double").select(cleaning.double_or_default("x")).collect()]
    assert got[:3] == [1.9, 0.0, 0.0] and math.isinf(got[3]) and got[4] == float("-inf")


def test_flags(spark):
    vals = ["TRUE", "True", " TRUE", "1", "FALSE", "False ", "0", "yes", "zz", "", None]
    got = [r[0] for r in one_col(spark, vals, "string").select(cleaning.flag_to_int("x")).collect()]
    assert got == [1, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0]


def test_category_exact_match(spark):
    vals = ["Male", "Female", "male", "Male ", "Male\u00a0", "M\u200bale", None]
    got = [r[0] for r in one_col(spark, vals, "string").select(cleaning.category_code("x", SEX_CODES)).collect()]
    assert got == [1, 0, -1, -1, -1, -1, -1]


def test_percent_format_rounds_stored_double(spark):
    vals = [0.4, 1 / 32, 0.02675, 0.3 / 100 * 100, 1.0, 0.0, 1 / 3]
    got = [r[0] for r in one_col(spark, vals, "double").select(formatting.format_percent(F.col("x"))).collect()]
    expected = [f"{100 * v:.2f}%" for v in vals]
    assert got == expected


def test_log_line_classes(spark):
    vals = ["1", "1.0", " 1 ", "0\r", "2.00", "prediction", "", "nan", "1.0.0", "-", "-1", "1.5", "pred"]
    got = [r[0] for r in one_col(spark, vals, "string").select(prediction_text.line_class(F.col("x"))).collect()]
    assert got == [1, 1, 1, 0, 2, None, None, None, None, None, None, None, None]


def test_whole_class(spark):
    vals = [1.0, 0.0, 2.5, -1.0, None, float("nan"), 4.0]
    got = [r[0] for r in one_col(spark, vals, "double").select(prediction_text.whole_class(F.col("x"))).collect()]
    assert got == [1, 0, None, None, None, None, 4]
