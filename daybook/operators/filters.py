"""Row filters on dated records.

Year and range filters are written as half-open date ranges so they reach the
Parquet scan as pushed filters (``year(d) = y`` would hide the column).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import in_range, in_year


def drop_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null (NaN counts as missing for floats)."""
    return df.na.drop(subset=cols)


def filter_year(df: DataFrame, date: str, year: int) -> DataFrame:
    """Rows dated in one calendar year; undated rows fall out."""
    return df.where(in_year(date, year))


def filter_date_range(df: DataFrame, date: str, start: _dt.date, end: _dt.date) -> DataFrame:
    """Rows with ``start <= date < end``."""
    return df.where(in_range(date, start, end))


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Rows whose text starts with ``prefix`` (case-sensitive), e.g. ISO dates of one year."""
    return df.where(F.col(col).startswith(prefix))
