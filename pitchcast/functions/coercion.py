"""Text-to-value coercion with the feed's defaults, written as Spark columns.

Every field of a topic message arrives as text. Counts and expected values are
accepted only when the whole text is plain digits (with an optional fraction for
expected values); anything else becomes the default. The checks run under ANSI
mode without raising because casts go through ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text patterns. \A and \z anchor at the very ends, so a trailing newline
# does not slip through as it would with $.
INT_PATTERN = r"\A[0-9]+\z"
FLOAT_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"
# ISO-8601 date-time with 'T' or a space, seconds, optional fraction and zone.
TIMESTAMP_PATTERN = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
                     r"(\.[0-9]{1,9})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z")
ZONE_SUFFIX = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def guarded_int(text: Column | str, default: int = 0) -> Column:
    """Digits-only text as a 32-bit integer; null on overflow; else ``default``."""
    t = _col(text)
    return (F.when(t.rlike(INT_PATTERN), t.try_cast("int"))
            .otherwise(F.lit(default).cast("int")))


def guarded_float(text: Column | str, default: float = 0.0) -> Column:
    """Digits with an optional fraction as a double; else ``default``."""
    t = _col(text)
    return (F.when(t.rlike(FLOAT_PATTERN), t.try_cast("double"))
            .otherwise(F.lit(default).cast("double")))


def int_matches(text: Column | str) -> Column:
    """True when the text has the shape of a count (it may still overflow)."""
    return F.coalesce(_col(text).rlike(INT_PATTERN), F.lit(False))


def float_matches(text: Column | str) -> Column:
    return F.coalesce(_col(text).rlike(FLOAT_PATTERN), F.lit(False))


def iso_timestamp(text: Column | str) -> Column:
    """ISO-8601 text to a timestamp; text without a zone is read as UTC.

    Epoch digits, bare dates, ``n/d`` and other text give null. The zone is
    made explicit before parsing, so the result does not depend on the
    session time zone.
    """
    t = _col(text)
    zoned = F.when(t.rlike(ZONE_SUFFIX), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(TIMESTAMP_PATTERN), F.try_to_timestamp(zoned))


def utc_iso_text(ts: Column | str) -> Column:
    """A timestamp rendered as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                              _col(ts).cast("timestamp_ntz"))
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def decimal_comma(text: Column | str) -> Column:
    """Replace every comma with a dot, as the stat pages' cleaning does."""
    return F.translate(_col(text), ",", ".")


def blank_to_null(text: Column | str) -> Column:
    """Empty text becomes null; other text is kept."""
    t = _col(text)
    return F.when(t != F.lit(""), t)
