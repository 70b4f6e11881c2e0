"""Running totals and ranks over groups of any size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(df: DataFrame, value: Column, group: list[str], order: list[str],
                       name: str, rows: int) -> DataFrame:
    """Adds ``name``, the sum of ``value`` over the rows before this one in its group, and
    ``name_all``, the sum over the whole group.

    Each group is dealt into about the square root of ``rows`` blocks by a hash of
    ``order``. A window runs within each block and another over the blocks' sums, so even a
    group that holds most rows is never in one task. The row order is fixed by the data,
    whichever executor computes it. ``df`` is read twice: store it first if it is costly.
    """
    blocks = math.isqrt(max(rows, 1)) + 1
    dealt = df.withColumns({"_value": value.cast("long"),
                            "_block": F.pmod(F.xxhash64(*order), F.lit(blocks))})
    keys = [*group, "_block"]
    sums = dealt.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
    whole = Window.partitionBy(*group)
    sums = sums.select(
        *(F.col(k).alias(f"_of_{k}") for k in keys),
        (F.sum("_sum").over(whole.orderBy("_block")) - F.col("_sum")).alias("_earlier"),
        F.sum("_sum").over(whole).alias(f"{name}_all"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    counted = dealt.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    joined = counted.join(sums, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    return joined.withColumn(name, F.col("_earlier") + F.col("_inside")).drop(
        "_value", "_inside", "_earlier", *(f"_of_{k}" for k in keys), "_block")
