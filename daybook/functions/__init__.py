"""Column expressions shared by the jobs: text, dates and numbers."""

from daybook.functions.dates import (DAY_FIRST, ISO, MONTH_FIRST, guess_format, in_range,
                                     in_year, month_text, parse_date,
                                     parse_day_first_or_iso, parse_with_format_column)
from daybook.functions.numbers import (format_fixed, is_bad_measure_text, is_decimal_text,
                                       nan_to_null, parse_decimal, parse_measure,
                                       truncate_to_long)
from daybook.functions.text import (MISSING_TOKENS, is_missing_token, normalize_label,
                                    null_if_missing, trim_unicode)

__all__ = [
    "DAY_FIRST", "ISO", "MONTH_FIRST", "MISSING_TOKENS", "format_fixed", "guess_format",
    "in_range", "in_year", "is_bad_measure_text", "is_decimal_text", "is_missing_token",
    "month_text", "nan_to_null", "normalize_label", "null_if_missing", "parse_date",
    "parse_day_first_or_iso", "parse_decimal", "parse_measure", "parse_with_format_column",
    "trim_unicode", "truncate_to_long",
]
