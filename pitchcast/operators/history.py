"""Season totals as a history of versions that can be corrected at any time.

Totals only grow, so a total at some moment is the largest value stamped until then. A step is a
moment at which at least one of the totals rises. Steps hold all there is to know about the records
behind them: steps and new records together, however late those come, give the same steps as all
records at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchcast.functions.times import utc_date

LINE = ["goals", "assists", "xg", "xag"]


def _rises(rows: DataFrame, keys: list[str], at: str, totals: list[str]) -> DataFrame:
    """The first row of each key and those with a larger total than all before, with the largest
    values so far. Equal times must not repeat within a key."""
    order = Window.partitionBy(*keys).orderBy(at)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risen = reduce(Column.__or__, (
        F.col(t).isNotNull() & F.coalesce(F.col(t) > F.max(t).over(before), F.lit(True))
        for t in totals))
    others = [c for c in rows.columns if c not in totals]
    return rows.select(*others, *(F.max(t).over(so_far).alias(t) for t in totals),
                       (risen | (F.row_number().over(order) == 1)).alias("_risen")).where(
                           "_risen").drop("_risen")


def steps(rows: DataFrame, keys: list[str], at: str, totals: list[str]) -> DataFrame:
    """When the ``totals`` of each key rose, and to what; a key's first row always counts.

    The steps within each day are found first. So a player who is scraped all the time is spread
    over many tasks, and few rows are left to be put in order for the whole season.
    """
    each = rows.groupBy(*keys, at).agg(*(F.max(t).alias(t) for t in totals))
    daily = _rises(each.withColumn("_day", utc_date(at)), [*keys, "_day"], at, totals)
    return _rises(daily.drop("_day"), keys, at, totals)


def with_club_played(rows: DataFrame, clubs: DataFrame, at: str) -> DataFrame:
    """Adds ``played``, the most matches that the row's club had played by the time ``at``.

    ``clubs`` has ``team``, ``at`` and ``played`` wherever a club's number rose. A club has few
    such rows, about one for each match, so they travel as one list.
    """
    lists = clubs.where("played is not null").groupBy("team").agg(
        F.collect_list(F.struct(F.col("at").alias("since"), "played")).alias("_steps"))
    known = F.filter("_steps", lambda s: s["since"] <= F.col(at))
    return rows.join(lists, "team", "left").withColumn(
        "played", F.array_max(F.transform(known, lambda s: s["played"]))).drop("_steps")


def versions(players: DataFrame) -> DataFrame:
    """Gapless versions of each player's line from the steps of its totals.

    A total without any value yet is 0. ``valid_to`` is null for the version that still holds.
    """
    order = Window.partitionBy("team", "player").orderBy("at")
    lines = players.select("team", "player", "at", *(
        F.coalesce(c, F.lit(0)).alias(c) for c in LINE))
    line = F.struct(*LINE)
    changed = lines.withColumn("_before", F.lag(line).over(order)).where(
        F.col("_before").isNull() | (line != F.col("_before"))).drop("_before")
    return changed.select("team", "player", F.col("at").alias("valid_from"),
                          F.lead("at").over(order).alias("valid_to"), *LINE)
