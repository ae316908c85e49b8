"""Numeric cleaning and report-formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.text import _col, is_missing_token, trim_unicode

# A decimal number as typed: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. Thousands separators, units, words
# and Infinity/NaN spellings do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed text is a decimal number."""
    return F.coalesce(trim_unicode(c).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(c: Column | str) -> Column:
    """Trimmed decimal text as a double; anything else is null."""
    t = trim_unicode(c)
    return F.when(is_decimal_text(c), t.try_cast("double"))


def truncate_to_long(x: Column | str) -> Column:
    """Truncate toward zero into a bigint; NaN, infinities and overflow give null."""
    v = _col(x)
    return F.when(~F.isnan(v), v.try_cast("long"))


def whole_number(text: Column | str, number: Column | str) -> Column:
    """Trimmed text truncated toward zero; ``number`` is its value as a double.

    Without an exponent the digits before the point are the result, and with one a wide
    decimal gives it: a double is exact only up to 2^53.
    """
    t = _col(text)
    plain = F.when(t.rlike("^[+-]?[0-9]+([.][0-9]*)?$"), F.substring_index(t, ".", 1).try_cast("long"))
    wide = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(38,18)").try_cast("long"))
    return F.coalesce(plain, wide, truncate_to_long(number))


def is_whole_text(c: Column | str) -> Column:
    """True when the trimmed text is a decimal number whose value is whole and fits 64 bits."""
    t = trim_unicode(c)
    plain = t.rlike("^[+-]?[0-9]+([.]0*)?$") & F.substring_index(t, ".", 1).try_cast("long").isNotNull()
    value = t.try_cast("decimal(38,18)")
    scaled = t.rlike(DECIMAL_PATTERN) & t.rlike("[eE]|^[+-]?[.]") & (value == value.try_cast("long"))
    return F.coalesce(plain, F.lit(False)) | F.coalesce(scaled, F.lit(False))


def parse_measure(c: Column | str, default: int | None = 0) -> Column:
    """A count typed as text, truncated toward zero.

    Null, missing tokens and other text give ``default``.
    """
    v = whole_number(trim_unicode(c), parse_decimal(c))
    return F.coalesce(v, F.lit(default).cast("long")) if default is not None else v


def is_bad_measure_text(c: Column | str) -> Column:
    """Text that is present (not null or a missing token) but is not a number."""
    return ~is_missing_token(c) & ~is_decimal_text(c)


def nan_to_null(c: Column | str) -> Column:
    """Floating NaN becomes SQL null, so fills and means treat it as missing."""
    v = _col(c)
    return F.when(~F.isnan(v), v)


def format_fixed(c: Column | str, decimals: int = 2) -> Column:
    """Fixed-decimal text, rounded half away from zero, no grouping separators.

    Rounding is done in decimal arithmetic first, so binary doubles just below
    a half do not flip the result.
    """
    v = _col(c)
    exact = v.try_cast("decimal(38,10)")
    rounded = F.round(exact, decimals).cast(f"decimal(38,{decimals})").cast("string")
    plain = F.format_string(f"%.{decimals}f", v)
    return F.when(v.isNotNull(), F.coalesce(rounded, plain))


def decimal_from_trimmed(t: Column | str) -> Column:
    """Trimmed decimal text as a double; anything else is null."""
    v = _col(t)
    return F.when(v.rlike(DECIMAL_PATTERN), v.try_cast("double"))


def cast_measure(c: Column | str, to: str) -> Column:
    """Truncate toward zero into ``bigint`` or widen to ``double``; NaN gives null."""
    v = _col(c)
    if to in ("long", "bigint"):
        return truncate_to_long(v)
    return v.try_cast(to)
