"""Date parsing and formatting expressions.

Delivered dates are typed by hand: day-first ``d/M/yyyy`` with one- or
two-digit day and month, ISO ``yyyy-MM-dd``, padding, junk and impossible days.
Every parse returns null instead of failing under ANSI mode, so a bad line
never stops a job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.text import _col, trim_unicode

# The three date layouts the jobs understand, as Spark datetime patterns.
ISO = "yyyy-MM-dd"
MONTH_FIRST = "M/d/yyyy"
DAY_FIRST = "d/M/yyyy"


def _slashed(t: Column, fmt: str) -> Column:
    """``d/M/yyyy`` or ``M/d/yyyy`` text as a date; year 0000 does not exist."""
    exact = t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$") & ~t.endswith("/0000")
    return F.when(exact, F.try_to_date(t, fmt))


def _iso(t: Column) -> Column:
    """``yyyy-MM-dd`` text (exactly that shape) as a date.

    The text then goes through Spark's string-to-date cast, which checks the
    calendar (30 February is null) and is much cheaper than a pattern formatter.
    """
    ok = t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & ~t.startswith("0000")
    return F.when(ok, t.try_cast("date"))


def parse_date(c: Column | str, fmt: str) -> Column:
    """Parse trimmed text with one layout; failures and impossible days are null."""
    t = trim_unicode(c)
    if fmt == ISO:
        return _iso(t)
    if fmt in (DAY_FIRST, MONTH_FIRST):
        return _slashed(t, fmt)
    return F.try_to_date(t, fmt)


def parse_day_first_or_iso(c: Column | str) -> Column:
    """Day-first ``d/M/yyyy``, else ISO ``yyyy-MM-dd``, else null."""
    return day_first_or_iso_trimmed(trim_unicode(c))


def day_first_or_iso_trimmed(t: Column | str) -> Column:
    """As :func:`parse_day_first_or_iso`, for text that is already trimmed.

    Written so that a filter on it (where Spark does not share repeated
    sub-expressions) stays cheap: one formatter parse and one cast.
    """
    t = _col(t)
    return F.coalesce(_slashed(t, DAY_FIRST), _iso(t))


def parse_with_format_column(c: Column | str, fmt: Column) -> Column:
    """Parse with a layout held in a column (one value per job)."""
    t = trim_unicode(c)
    return (F.when(fmt == ISO, _iso(t))
            .when(fmt == MONTH_FIRST, _slashed(t, MONTH_FIRST))
            .otherwise(_slashed(t, DAY_FIRST)))


def guess_format(c: Column | str) -> Column:
    """The pattern one sample value suggests: ISO, else month-first, else day-first.

    This mirrors a reader that looks at the first value only and applies its
    layout to the whole column.
    """
    t = _col(c)
    return (F.when(parse_date(t, ISO).isNotNull(), F.lit(ISO))
            .when(parse_date(t, MONTH_FIRST).isNotNull(), F.lit(MONTH_FIRST))
            .otherwise(F.lit(DAY_FIRST)))


def month_text(d: Column | str) -> Column:
    """Month bucket as ``yyyy-MM`` text."""
    return F.date_format(_col(d), "yyyy-MM")


def year_bounds(year: int) -> tuple[_dt.date, _dt.date]:
    """Half-open bounds of a calendar year, as literals a Parquet scan can push down."""
    return _dt.date(year, 1, 1), _dt.date(year + 1, 1, 1)


def in_year(d: Column | str, year: int) -> Column:
    """Range predicate for one calendar year; null dates fall out.

    ``year(d) = y`` hides the column from the Parquet reader, a range does not.
    """
    lo, hi = year_bounds(year)
    c = _col(d)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def in_range(d: Column | str, start: _dt.date, end: _dt.date) -> Column:
    """Half-open date range ``start <= d < end``."""
    c = _col(d)
    return (c >= F.lit(start)) & (c < F.lit(end))


# Report layouts for dates: day, month, year and a full timestamp.
DAY_TEXT = "yyyy-MM-dd"
MONTH_TEXT = "yyyy-MM"
YEAR_TEXT = "yyyy"
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def format_date(d: Column | str, fmt: str = DAY_TEXT) -> Column:
    """Date or timestamp as report text in one of the layouts above (or any pattern)."""
    return F.date_format(_col(d), fmt)


def date_parts(d: Column | str) -> tuple[Column, Column]:
    """The year (int) and the month bucket (first day of the month) of a date."""
    c = _col(d)
    return F.year(c), F.trunc(c, "month")
