"""Calendar dates of timestamps in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                              c.cast("timestamp_ntz")).cast("date")


def utc_month(ts: Column | str) -> Column:
    """The first day of a timestamp's UTC calendar month."""
    return F.trunc(utc_date(ts), "month")
