"""Exact and estimated medians per group that hold up under heavy skew.

Spark's ``median`` keeps every distinct value of a group in one aggregation
buffer, so a group holding a third of the rows (or the global "everyone else"
row of a leaderboard) would be gathered into a single task. ``exact_medians``
instead selects order statistics after a range-partitioned sort:

1. values of every (group, metric) are laid out in one global order by
   ``repartitionByRange`` on (group, metric, value); a hot group is split over
   many partitions by value, so no task holds more than its share;
2. a row's position is ``monotonically_increasing_id()`` after sorting each
   partition, i.e. (partition index, index within the partition);
3. a small aggregate gives, per group and partition, the row count and first
   position; a window over those pieces (at most one per partition per group)
   turns them into rank offsets;
4. the two middle ranks of each group become target positions, and a join on
   the position fetches the middle values. The target table has two rows per
   group; AQE broadcasts it when its measured size allows, else it is a
   balanced shuffle join on a unique long key.

The sorted rows are stored in the shared checkpoint folder, so both of their readers see the
same positions, also after an executor is lost.
The median of an even count is the mean of the two middle values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchcast.session import ensure_checkpoint_dir

_M, _V, _POS, _PART = "_med_metric", "_med_value", "_med_pos", "_med_part"
_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition above bit 33


def _long_values(df: DataFrame, keys: list[str], values: dict[str, str]) -> DataFrame:
    items = F.explode(F.array(*[
        F.struct(F.lit(i).alias(_M), F.col(c).cast("double").alias(_V))
        for i, c in enumerate(values.values())]))
    return (df.select(*[F.col(k) for k in keys], items.alias("_e"))
            .select(*keys, F.col("_e." + _M).alias(_M), F.col("_e." + _V).alias(_V))
            .where(F.col(_V).isNotNull()))


def exact_medians(df: DataFrame, keys: list[str], values: dict[str, str],
                  counts: dict[str, str] | None = None) -> DataFrame:
    """Exact median of each value column per group of ``keys``, nulls ignored.

    ``values`` maps output column name to input column. ``counts`` optionally
    maps an output count column to one of the ``values`` outputs and returns
    the number of non-null values behind that median. Only groups with at least
    one non-null value appear; a column with no value in a group is null. With
    ``keys=[]`` the result is one global row (or none for empty input).
    """
    return _ranked_medians(_long_values(df, keys, values), keys, list(values), counts)


def _pivot(per_metric: DataFrame, keys: list[str], names: list[str],
           counts: dict[str, str] | None) -> DataFrame:
    """One row per group with a median column (and count columns) per metric."""
    result_cols = [F.max(F.when(F.col(_M) == i, F.col("_median"))).alias(name)
                   for i, name in enumerate(names)]
    for out, src in (counts or {}).items():
        result_cols.append(F.coalesce(
            F.max(F.when(F.col(_M) == names.index(src), F.col("_total"))),
            F.lit(0)).cast("long").alias(out))
    result = per_metric.groupBy(*keys).agg(*result_cols)
    if not keys:
        # A global aggregate always yields one row; keep it only for non-empty input.
        result = result.where(F.coalesce(*[F.col(n) for n in names]).isNotNull())
    return result


def _ranked_medians(long: DataFrame, keys: list[str], names: list[str],
                    counts: dict[str, str] | None) -> DataFrame:
    """Medians by rank selection after a range-partitioned sort (steps 1-4 above)."""
    order = [*keys, _M, _V]
    ranged = (long.repartitionByRange(*[F.col(c) for c in order])
              .sortWithinPartitions(*order)
              .withColumn(_POS, F.monotonically_increasing_id()))
    ensure_checkpoint_dir(long.sparkSession)
    ranged = ranged.checkpoint()

    pieces = (ranged.groupBy(*keys, _M, F.shiftright(F.col(_POS), _POSITION_BITS).alias(_PART))
              .agg(F.count(F.lit(1)).alias("_n"), F.min(_POS).alias("_first")))
    group = Window.partitionBy(*keys, _M)
    running = group.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    pieces = (pieces
              .withColumn("_before", F.coalesce(F.sum("_n").over(running), F.lit(0)))
              .withColumn("_total", F.sum("_n").over(group)))
    middle = F.explode(F.array(
        F.floor((F.col("_total") - 1) / 2).cast("long"),
        F.floor(F.col("_total") / 2).cast("long")))
    targets = (pieces.select("_before", "_n", "_first", "_total", middle.alias("_k"))
               .where((F.col("_k") >= F.col("_before"))
                      & (F.col("_k") < F.col("_before") + F.col("_n")))
               .select((F.col("_first") + F.col("_k") - F.col("_before")).alias(_POS),
                       "_total"))

    picked = ranged.join(targets, _POS, "inner")
    per_metric = (picked.groupBy(*keys, _M)
                  .agg(F.sum(F.col(_V) * F.lit(0.5)).alias("_median"),
                       F.max("_total").alias("_total")))
    return _pivot(per_metric, keys, names, counts)


# Just above one half: for groups of up to 2^50 values this rank lands on the upper
# middle value, while 0.5 lands on the lower one.
_UPPER_MIDDLE = 0.5 + 2.0 ** -50


def approx_medians(df: DataFrame, keys: list[str], values: dict[str, str],
                   accuracy: int = 10_000) -> DataFrame:
    """Estimated medians with bounded memory per group (``percentile_approx``).

    Each group keeps one quantile sketch whose size depends on ``accuracy``
    only, so partial aggregates of a hot group merge cheaply. The estimate is
    the mean of the sketch's values at the lower and upper middle ranks: exact
    while a group is small enough for the sketch to hold it, and within about
    ``1/accuracy`` of rank 0.5 beyond that.
    """
    aggs = []
    for name, c in values.items():
        both = F.percentile_approx(F.col(c).cast("double"),
                                   F.array(F.lit(0.5), F.lit(_UPPER_MIDDLE)), accuracy)
        aggs.append(((both[0] + both[1]) / F.lit(2.0)).alias(name))
    return df.groupBy(*keys).agg(*aggs)
