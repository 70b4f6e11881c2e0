"""Median-based leaderboards: top groups plus one "Other" row.

Rows are grouped by name exactly as stored. A group's score is the median of
its predictions (or of its actual values for the older ranking); the top ``k``
groups are listed, and one extra row summarises every remaining row (the median
of the rows themselves, not of their group medians). The extra row is flagged
with ``is_other`` so a player literally named "Other" stays an ordinary group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchcast.operators.medians import approx_medians, exact_medians
from pitchcast.session import ensure_checkpoint_dir

LEADERBOARD_COLUMNS = ["rank", "player", "is_other", "median_predicted", "median_actual"]


def group_medians(rows: DataFrame, key: str, predicted: str, actual: str,
                  exact: bool = True) -> DataFrame:
    """Per group: ``median_predicted`` and ``median_actual`` (nulls ignored)."""
    values = {"median_predicted": predicted, "median_actual": actual}
    if exact:
        return exact_medians(rows, [key], values)
    return approx_medians(rows, [key], values)


def _ranking(rank_by: str, key: str):
    if rank_by == "predicted":
        return [F.col("median_predicted").desc_nulls_last(), F.col(key).asc()]
    if rank_by == "actual":
        return [F.col("median_actual").desc_nulls_last(),
                F.col("median_predicted").desc_nulls_last(), F.col(key).asc()]
    raise ValueError(f"rank_by must be 'predicted' or 'actual', not {rank_by!r}")


LEADERBOARD_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("player", T.StringType()),
    T.StructField("is_other", T.BooleanType()),
    T.StructField("median_predicted", T.DoubleType()),
    T.StructField("median_actual", T.DoubleType()),
])


def leaderboard(rows: DataFrame, key: str, predicted: str, actual: str, k: int = 10,
                rank_by: str = "predicted", exact: bool = True) -> DataFrame:
    """Top ``k`` groups of ``key`` by median, plus an "Other" row.

    Input rows need a non-null ``predicted``; rows with a null ``key`` are left
    out. The group medians are computed once; their top
    ``k`` (a bounded report of ``k`` rows, taken with ``TakeOrderedAndProject``)
    come back to the driver, and the "Other" row is the median over the rows
    whose name is not among those ``k``.
    """
    spark = rows.sparkSession
    used = rows.where(F.col(key).isNotNull() & F.col(predicted).isNotNull()).select(
        F.col(key), F.col(predicted), F.col(actual))
    medians = group_medians(used, key, predicted, actual, exact)
    top = medians.orderBy(*_ranking(rank_by, key)).limit(k).collect()
    names = [r[key] for r in top]
    ranked = spark.createDataFrame(
        [(i + 1, r[key], False, _float(r["median_predicted"]), _float(r["median_actual"]))
         for i, r in enumerate(top)], LEADERBOARD_SCHEMA)
    rest = used.where(~F.col(key).isin(names)) if names else used
    other_values = {"median_predicted": predicted, "median_actual": actual}
    if exact:
        other = exact_medians(rest, [], other_values)
    else:
        other = approx_medians(rest, [], other_values).where(F.col("median_predicted").isNotNull())
    other_row = other.select(
        F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("player"),
        F.lit(True).alias("is_other"),
        F.col("median_predicted").cast("double").alias("median_predicted"),
        F.col("median_actual").cast("double").alias("median_actual"))
    return ranked.unionByName(other_row)


def _float(v):
    return None if v is None else float(v)


def top_per_group(rows: DataFrame, group: str, key: str, predicted: str, actual: str,
                  k: int = 3) -> DataFrame:
    """Per ``group``, its ``k`` keys with the highest median ``predicted``.

    The window runs over group medians (one row per group and key), so a club
    with many rows is still only as large as its number of players.
    """
    used = rows.where(F.col(key).isNotNull() & F.col(predicted).isNotNull())
    medians = exact_medians(used, [group, key],
                            {"median_predicted": predicted, "median_actual": actual})
    w = Window.partitionBy(group).orderBy(F.col("median_predicted").desc_nulls_last(),
                                          F.col(key).asc())
    return (medians.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def leaderboards_by(rows: DataFrame, group: str, key: str, predicted: str, actual: str,
                    k: int = 10) -> DataFrame:
    """The leaderboard of every ``group`` (such as a day), all in one plan.

    Per group its top ``k`` keys by median ``predicted``, and one "Other" row over the group's
    remaining rows unless there are none. The ranking window sees one row per group and key, and
    each task hands on only the ``k`` best of a group. All "Other" medians are selected together,
    by rank, so a group with most of the rows does not end up in one task.
    """
    used = rows.where(F.col(key).isNotNull() & F.col(predicted).isNotNull()).select(
        F.col(group), F.col(key).alias("player"), F.col(predicted).alias("predicted"),
        F.col(actual).alias("actual"))
    values = {"median_predicted": "predicted", "median_actual": "actual"}
    best = Window.partitionBy(group).orderBy(F.desc("median_predicted"), "player")
    top = (exact_medians(used, [group, "player"], values)
           .withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
           .withColumn("is_other", F.lit(False)))
    ensure_checkpoint_dir(rows.sparkSession)
    top = top.checkpoint()  # read twice
    rest = used.join(top.select(group, "player"), [group, "player"], "left_anti")
    other = exact_medians(rest, [group], values).withColumns({
        "rank": F.lit(None).cast("int"), "player": F.lit(None).cast("string"),
        "is_other": F.lit(True)})
    return top.unionByName(other).select(group, *LEADERBOARD_COLUMNS)
