"""Ordered-sequence steps (previous row, running maximum) without one task per key.

A window partitioned by club alone puts the whole history of a busy club, or of
a single-partition topic, into one task. These operators cut each sequence into
blocks (by time or by offset range), run the window inside each block, and
stitch blocks together through a small per-block summary: one row per key and
block, whose own window is tiny.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "_seq_block"


def previous_row(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                 block: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>`` (and ``prev_<order>``) from the row just before, per key.

    ``block`` must be non-decreasing along ``order`` within a key (for example
    the day of the ordering timestamp). Rows are ordered by ``order`` inside a
    key; the first row of a key gets nulls. The input is shuffled once, by
    (key, block): the block summaries are taken from the windowed rows, and
    that shuffle is reused when the summaries are joined back.
    """
    carried = [*order, *values]
    b = df.withColumn(_BLOCK, block)
    inner = Window.partitionBy(*keys, _BLOCK).orderBy(*order)
    whole = Window.partitionBy(*keys, _BLOCK)
    windowed = b.select(
        "*", *[F.lag(c).over(inner).alias(prefix + c) for c in carried],
        F.row_number().over(inner).alias("_seq_rn"),
        F.max(F.struct(*[F.col(c) for c in carried])).over(whole).alias("_last"))
    # Last row of every block, then the last row of the previous non-empty block.
    blocks = Window.partitionBy(*keys).orderBy(_BLOCK)
    prev_block = (windowed.where(F.col("_seq_rn") == 1)
                  .select(*keys, _BLOCK, F.lag("_last").over(blocks).alias("_prev_last")))
    joined = windowed.drop("_last").join(prev_block, [*keys, _BLOCK], "left")
    first = F.col("_seq_rn") == 1
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(first, F.col("_prev_last")[c]).otherwise(F.col(prefix + c)).alias(prefix + c)
          for c in carried])


def running_max_before(df: DataFrame, keys: list[str], order: str, value: str,
                       block_size: int = 1 << 20, out: str = "seen_max") -> DataFrame:
    """Largest ``value`` among rows strictly earlier in ``order`` (a long), per key.

    Blocks are ``order // block_size``; the running maximum inside a block is
    combined with the maximum of all earlier blocks of the key. The default
    block of about a million offsets keeps both levels near a million rows per
    task even for a single partition of 10^12 records. As above, the
    block maxima come from the windowed rows, so the input is shuffled once.
    """
    b = df.withColumn(_BLOCK, F.floor(F.col(order) / F.lit(block_size)))
    ordered = Window.partitionBy(*keys, _BLOCK).orderBy(order)
    inner = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys, _BLOCK)
    local = b.select("*", F.max(value).over(inner).alias("_seq_local"),
                     F.max(value).over(whole).alias("_seq_block_max"),
                     F.row_number().over(ordered).alias("_seq_rn"))
    earlier = (Window.partitionBy(*keys).orderBy(_BLOCK)
               .rowsBetween(Window.unboundedPreceding, -1))
    per_block = (local.where(F.col("_seq_rn") == 1)
                 .select(*keys, _BLOCK,
                         F.max("_seq_block_max").over(earlier).alias("_seq_earlier")))
    joined = local.join(per_block, [*keys, _BLOCK], "left")
    return joined.select(*[F.col(c) for c in df.columns],
                         F.greatest("_seq_local", "_seq_earlier").alias(out))
