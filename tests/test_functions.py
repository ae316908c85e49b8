"""Scalar cleaning expressions on small, deliberately untidy values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from daybook.functions import (format_fixed, guess_format, is_bad_measure_text,
                               is_missing_token, normalize_label, parse_date,
                               parse_day_first_or_iso, parse_measure, parse_with_format_column)


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_day_first_and_iso_dates(spark):
    values = ["03/01/2023", "3/4/2021", " 5/4/2025\t", "2024-01-05", "31/02/2025", "12/13/2024",
              "15-07-2024", "yesterday", "", None, "2024/13/45", "0", " 20/04/2025"]
    got = _one(spark, values, parse_day_first_or_iso)
    assert got == [dt.date(2023, 1, 3), dt.date(2021, 4, 3), dt.date(2025, 4, 5),
                   dt.date(2024, 1, 5), None, None, None, None, None, None, None, None,
                   dt.date(2025, 4, 20)]


def test_strict_day_first_rejects_iso(spark):
    got = _one(spark, ["2024-01-05", "5/1/2024"], lambda c: parse_date(c, "d/M/yyyy"))
    assert got == [None, dt.date(2024, 1, 5)]


def test_measures_truncate_toward_zero(spark):
    values = ["7", " 7 ", "3.0", "7.25", "-3.9", "+4", "1e2", "007", ".5", "-0.5", "NA", "n/a",
              "null", "-", "NaN", "none", "", None, "seven", "12 min", "1,200", "Infinity"]
    got = _one(spark, values, parse_measure)
    assert got == [7, 7, 3, 7, -3, 4, 100, 7, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0]


def test_bad_measure_text_is_not_missing(spark):
    values = ["seven", "NA", None, "5", "1,200", " "]
    assert _one(spark, values, is_bad_measure_text) == [True, False, False, False, True, False]


def test_missing_tokens_any_case(spark):
    values = ["na", " N/A ", "Null", "nan", "NONE", "-", "", None, "x", "--"]
    assert _one(spark, values, is_missing_token) == [True] * 8 + [False, False]


def test_labels_trim_unicode_space_and_upper_case(spark):
    values = [" scan ", "\tWorm", "phishing ", "intrusión física", "straße", "NA", "",
              None, "nan"]
    got = _one(spark, values, normalize_label)
    assert got == ["SCAN", "WORM", "PHISHING", "INTRUSIÓN FÍSICA", "STRASSE", "UNKNOWN",
                   "UNKNOWN", "UNKNOWN", "UNKNOWN"]


def test_fixed_two_decimals(spark):
    values = [1234.5, 0.125, -2.5, 1e6, None, 0.0]
    got = _one(spark, values, lambda c: format_fixed(c, 2), "double")
    assert got == ["1234.50", "0.13", "-2.50", "1000000.00", None, "0.00"]


def test_layout_guessed_from_one_value(spark):
    values = ["2024-01-05", "03/01/2023", "13/01/2023", "junk"]
    assert _one(spark, values, guess_format) == ["yyyy-MM-dd", "M/d/yyyy", "d/M/yyyy",
                                                 "d/M/yyyy"]
    df = spark.createDataFrame([("03/01/2023", "M/d/yyyy"), ("03/01/2023", "d/M/yyyy"),
                                ("13/01/2023", "M/d/yyyy"), ("2023-01-03", "yyyy-MM-dd")],
                               "t string, f string")
    got = [r[0] for r in df.select(parse_with_format_column("t", F.col("f"))).collect()]
    assert got == [dt.date(2023, 3, 1), dt.date(2023, 1, 3), None, dt.date(2023, 1, 3)]


def test_only_exact_date_shapes_are_dates(spark):
    texts = ["003/4/2021", "2024-01-5T", "1/2/+20240", "1/2/-2024", "2024-1-05"]
    assert _one(spark, texts, parse_day_first_or_iso) == [None] * 5


def test_whole_numbers_keep_every_digit(spark):
    assert _one(spark, ["9007199254740993", "-9007199254740993", "+7", "3.9"], parse_measure) == [
        9007199254740993, -9007199254740993, 7, 3]


def test_large_measures_keep_every_digit(spark):
    texts = ["9007199254740993.7", "-9007199254740993.0", "9007199254740993e0", ".5", "+4", "1e2", "9e30", "x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_measure("t").alias("n"))
    assert [r.n for r in df.collect()] == [9007199254740993, -9007199254740993, 9007199254740993, 0, 4, 100, 0, 0]
