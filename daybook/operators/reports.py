"""Report operators: category totals, monthly series, year totals and top-k.

All totals are grouped aggregations, which Spark combines partially on the map
side before the shuffle, so a category holding a large share of the rows costs
one partial row per task, not a hot reducer. Year filters are date ranges, so
they reach the Parquet scan of a stored table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import in_year, month_text
from daybook.operators.numbering import number_rows, rank_rows


def totals_by(df: DataFrame, key: str, measure: str, out: str = "total",
              keep_null_key: bool = True) -> DataFrame:
    """Sum of ``measure`` per ``key``. A group of only nulls sums to null."""
    src = df if keep_null_key else df.where(F.col(key).isNotNull())
    return src.groupBy(key).agg(F.sum(measure).alias(out))


def totals_in_key_order(df: DataFrame, key: str, measure: str, out: str = "total") -> DataFrame:
    """Totals per key, presented in key order (code point order)."""
    return totals_by(df, key, measure, out).orderBy(F.col(key).asc_nulls_last())


def ranked_totals(df: DataFrame, key: str, measure: str, out: str = "total",
                  rank: str = "rank") -> DataFrame:
    """Totals per key with a 1-based rank: largest first, ties by key, null key last."""
    totals = totals_by(df, key, measure, out)
    return rank_rows(totals, [F.col(out).desc_nulls_last(), F.col(key).asc_nulls_last()],
                     name=rank).select(rank, key, out)


def top_k(df: DataFrame, key: str, measure: str, k: int, out: str = "total",
          rank: str = "rank") -> DataFrame:
    """The k keys with the largest totals, ties by key ascending, null key last.

    ``orderBy().limit(k)`` plans as a single take-ordered step over partial
    top-k lists, so only k rows per task travel.
    """
    totals = totals_by(df, key, measure, out)
    top = totals.orderBy(F.col(out).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col(out).desc_nulls_last(), F.col(key).asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias(rank), key, out)


def top_k_per_group(df: DataFrame, group: Column, group_name: str, key: str, measure: str,
                    k: int, out: str = "total", rank: str = "rank") -> DataFrame:
    """Top k keys within each group (e.g. each year), ties by key, null key last."""
    totals = df.groupBy(group.alias(group_name), F.col(key)).agg(F.sum(measure).alias(out))
    w = Window.partitionBy(group_name).orderBy(F.col(out).desc_nulls_last(),
                                               F.col(key).asc_nulls_last())
    ranked = totals.withColumn(rank, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank) <= k).select(group_name, rank, key, out)


def year_total(df: DataFrame, date: str, measure: str, year: int,
               out: str = "total") -> DataFrame:
    """One row: the sum of ``measure`` over rows dated in ``year``; null when none."""
    return df.where(in_year(date, year)).agg(F.sum(measure).alias(out))


def monthly_totals(df: DataFrame, date: str, measure: str, year: int | None = None,
                   out: str = "total", zero_for_null: bool = False) -> DataFrame:
    """Sum per observed month (``yyyy-MM``), for one year or all; undated rows skipped.

    ``zero_for_null`` makes a month whose values are all null total 0.
    """
    src = df.where(F.col(date).isNotNull())
    if year is not None:
        src = src.where(in_year(date, year))
    agg = F.sum(measure)
    if zero_for_null:
        agg = F.coalesce(agg, F.lit(0).cast(dict(df.dtypes)[measure]))
    return (src.groupBy(F.trunc(F.col(date), "month").alias("__m"))
            .agg(agg.alias(out))
            .select(month_text("__m").alias("month"), out))


def _months_between(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last, F.expr("interval 1 month")))


def month_calendar(df: DataFrame, date: str, measure: str, year: int,
                   out: str = "total") -> DataFrame:
    """All twelve months of ``year``, 0 where a month has no rows."""
    spark = df.sparkSession
    months = spark.range(1).select(_months_between(
        F.lit(_dt.date(year, 1, 1)), F.lit(_dt.date(year, 12, 1))).alias("__m"))
    dtype = dict(df.dtypes)[measure]
    sums = (df.where(in_year(date, year))
            .groupBy(F.trunc(F.col(date), "month").alias("__m"))
            .agg(F.sum(measure).alias("__s")))
    return (months.join(sums, "__m", "left")
            .select(month_text("__m").alias("month"),
                    F.coalesce(F.col("__s"), F.lit(0).cast(dtype)).alias(out)))


def monthly_resampled(df: DataFrame, date: str, measure: str, year: int | None = None,
                      out: str = "total") -> DataFrame:
    """Months from the first to the last observed month, 0 in the gaps.

    The calendar is built from one aggregated row (first and last month), so
    only the month list, never the data, is expanded.
    """
    src = df.where(F.col(date).isNotNull())
    if year is not None:
        src = src.where(in_year(date, year))
    dtype = dict(df.dtypes)[measure]
    sums = (src.groupBy(F.trunc(F.col(date), "month").alias("__m"))
            .agg(F.coalesce(F.sum(measure), F.lit(0).cast(dtype)).alias("__s")))
    bounds = sums.agg(F.min("__m").alias("__a"), F.max("__m").alias("__b")).where(
        F.col("__a").isNotNull())
    months = bounds.select(_months_between(F.col("__a"), F.col("__b")).alias("__m"))
    return (months.join(sums, "__m", "left")
            .select(month_text("__m").alias("month"),
                    F.coalesce(F.col("__s"), F.lit(0).cast(dtype)).alias(out)))


def distinct_in_first_order(df: DataFrame, col: str, order: Column,
                            position: str = "position") -> DataFrame:
    """Distinct values of ``col`` numbered 1, 2, … by first appearance in ``order``.

    ``order`` is a comparable struct; each value's first appearance is a
    grouped minimum, then the distinct values are ranked.
    """
    firsts = df.groupBy(col).agg(F.min(order).alias("__first"))
    ranked = number_rows(firsts, [F.col("__first").asc()], name=position, start=1)
    return ranked.select(F.col(position).cast("int").alias(position), col)


def label_variants(df: DataFrame, raw: str, normalized: Column) -> DataFrame:
    """Each raw spelling of a label with its normalised form and row count."""
    return (df.groupBy(F.col(raw).alias("raw_type"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("raw_type", normalized.alias("normalised_type"), "n_rows"))
