"""Text cleaning expressions: Unicode trimming, missing tokens, label normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that mean "no value" in delivered files, compared after trimming and
# upper-casing.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "NAN", "NONE", "-")

# Characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, the spaces U+2000 to U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
UNICODE_WHITE_SPACE = ("\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
                       + "".join(chr(c) for c in range(0x2000, 0x200B))
                       + "\u2028\u2029\u202f\u205f\u3000")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: Column | str) -> Column:
    """Strip Unicode white space from both ends; null stays null.

    Plain ``trim`` removes only ASCII spaces; trimming by a character set is
    much cheaper than a regular expression.
    """
    return F.btrim(_col(c), F.lit(UNICODE_WHITE_SPACE))


def is_missing_token(c: Column | str) -> Column:
    """True when the trimmed text is null or a missing token in any case."""
    t = F.upper(trim_unicode(c))
    return t.isNull() | t.isin(*MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    """Trimmed text, or null when it is a missing token."""
    t = trim_unicode(c)
    return F.when(is_missing_token(c), F.lit(None).cast("string")).otherwise(t)


def normalize_label(c: Column | str, unknown: str | None = "UNKNOWN") -> Column:
    """Trim Unicode white space and upper-case by full case mapping.

    Null, empty and missing tokens become ``unknown`` (pass None to keep them
    null).
    """
    label = F.upper(trim_unicode(c))
    fallback = F.lit(unknown) if unknown is not None else F.lit(None).cast("string")
    return F.when(is_missing_token(c), fallback).otherwise(label)


def label_from_upper(u: Column | str, unknown: str = "UNKNOWN") -> Column:
    """A label already trimmed and upper-cased; null or a missing token becomes ``unknown``."""
    v = _col(u)
    return F.when(v.isNull() | v.isin(*MISSING_TOKENS), F.lit(unknown)).otherwise(v)
