"""Equi-join plus a forward time interval, for batch and streaming inputs.

``left_ts <= right_ts <= left_ts + within`` on equal keys. Joining on the key
alone would compare every pair of rows sharing a club, which grows with the
square of a club's history and puts a busy club in one task. Both sides get a
time bucket as wide as the interval: the right row has one bucket, and the left
row is copied into the (at most two) buckets its interval touches. The pair is
then found exactly once, on (key, bucket), and the range test removes the rest.
The range condition stays on the raw event-time columns so a streaming join can
evict state behind the watermarks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_COL = "_interval_bucket"


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_ts: str, right_ts: str, within_seconds: int = 10,
                  how: str = "inner") -> DataFrame:
    """Rows of ``left`` and ``right`` with equal keys and ``right_ts`` in
    ``[left_ts, left_ts + within_seconds]``, both bounds inclusive.

    Null keys and null times never match. Column names of the two sides must
    differ except for none; callers rename before joining.
    """
    width_us = max(int(within_seconds), 1) * 1_000_000
    lo = F.floor(F.unix_micros(F.col(left_ts)) / F.lit(width_us))
    hi = F.floor((F.unix_micros(F.col(left_ts)) + F.lit(int(within_seconds) * 1_000_000))
                 / F.lit(width_us))
    left_b = left.withColumn(BUCKET_COL, F.explode(F.sequence(lo, hi)))
    right_b = right.withColumn(
        BUCKET_COL + "_r", F.floor(F.unix_micros(F.col(right_ts)) / F.lit(width_us)))
    cond = ((left_b[left_key] == right_b[right_key])
            & (left_b[BUCKET_COL] == right_b[BUCKET_COL + "_r"])
            & (right_b[right_ts] >= left_b[left_ts])
            & (right_b[right_ts] <= left_b[left_ts]
               + F.expr(f"INTERVAL {int(within_seconds)} SECONDS")))
    return left_b.join(right_b, cond, how).drop(BUCKET_COL, BUCKET_COL + "_r")
