"""Smaller operators: filters, formats, fills, missing counts, numbering, plain CSV reads.

Values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os


from pyspark.sql import functions as F

from daybook.functions.dates import format_date
from daybook.functions.numbers import cast_measure
from daybook.operators import clean as C
from daybook.operators import filters as FL
from daybook.operators import reports as R
from daybook.operators.numbering import number_rows, rank_rows

ROWS = [(dt.date(2022, 12, 31), "2022-12-31", "a", 1.5), (dt.date(2023, 1, 1), "2023-01-01", "b",
                                                          None),
        (dt.date(2023, 12, 31), "2023-12-31", None, float("nan")), (None, None, "c", -2.7)]


def _df(spark):
    return spark.createDataFrame(ROWS, "d date, t string, k string, v double")


def test_filters(spark):
    df = _df(spark)
    assert FL.filter_year(df, "d", 2023).count() == 2
    assert FL.filter_prefix(df, "t", "2023").count() == 2
    assert FL.filter_date_range(df, "d", dt.date(2022, 12, 31), dt.date(2023, 1, 1)).count() == 1
    assert FL.drop_missing(df, ["d"]).count() == 3


def test_formats_and_casts(spark):
    row = _df(spark).select(format_date("d", "yyyy-MM").alias("m"),
                            format_date("d", "yyyy").alias("y"),
                            cast_measure("v", "long").alias("n")).first()
    assert (row.m, row.y, row.n) == ("2022-12", "2022", 1)
    got = [r[0] for r in _df(spark).select(cast_measure("v", "long")).collect()]
    assert got == [1, None, None, -2]


def test_fills_and_missing_counts(spark):
    df = _df(spark)
    filled = C.fill_from_expr(df, "v", F.lit(9.0))
    assert [r.v for r in filled.collect()] == [1.5, 9.0, 9.0, -2.7]
    mean = C.fill_mean(df, "v").collect()
    assert [round(r.v, 6) for r in mean] == [1.5, -0.6, -0.6, -2.7]
    missing = {r.field: r.missing for r in C.missing_by_column(df).collect()}
    assert missing == {"d": 1, "t": 1, "k": 1, "v": 2}
    typed = C.fill_by_type(df, "UNKNOWN", 0)
    assert typed.where(F.col("k").isNull() | F.isnan("v") | F.col("v").isNull()).count() == 0


def test_numbering_is_independent_of_partitioning(spark):
    base = spark.range(0, 3000).select((F.col("id") * 7919 % 3000).alias("x"))
    one = number_rows(base.coalesce(1), [F.col("x").asc()]).collect()
    many = number_rows(base.repartition(9), [F.col("x").asc()]).collect()
    assert sorted((r.position, r.x) for r in one) == [(i, i) for i in range(3000)]
    assert sorted((r.position, r.x) for r in many) == [(i, i) for i in range(3000)]


def test_ranks_break_ties_by_key_with_null_last(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), (None, 5), ("c", 9), ("d", None)],
                               "k string, v bigint")
    ranked = R.ranked_totals(df, "k", "v").orderBy("rank").collect()
    assert [(r.rank, r.k) for r in ranked] == [(1, "c"), (2, "a"), (3, "b"), (4, None), (5, "d")]
    top = R.top_k(df, "k", "v", 2).orderBy("rank").collect()
    assert [(r.rank, r.k, r.total) for r in top] == [(1, "c", 9), (2, "a", 5)]
    same = rank_rows(df, [F.col("v").desc_nulls_last(), F.col("k").asc_nulls_last()])
    assert [r.k for r in same.orderBy("rank").collect()] == ["c", "a", "b", None, "d"]


def test_month_series_on_empty_input(spark):
    empty = spark.createDataFrame([], "d date, v bigint")
    assert R.monthly_totals(empty, "d", "v", 2025).count() == 0
    assert R.monthly_resampled(empty, "d", "v", 2025).count() == 0
    calendar = R.month_calendar(empty, "d", "v", 2025).collect()
    assert len(calendar) == 12 and all(r.total == 0 for r in calendar)
