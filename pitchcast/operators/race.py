"""Every player's chance to end the season among the top scorers.

A final total is the goals so far and a Poisson count with the player's expected remaining goals.
A player is among the top ten if fewer than ten others end with strictly more. For each possible
total, the number of players who end above it is the sum of independent yes-or-no events. The
distribution of such a sum is a product of one short polynomial for each player. Each task multiplies
those of its players, and Spark multiplies the tasks' products, so no task needs all players. To
judge one player, its own polynomial is divided out again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP = 10
# Powers kept beyond those asked for. What lies above them fades when a likely event is divided out.
SPARE = 20


def more_than(goals: float, remaining: float, totals: np.ndarray) -> np.ndarray:
    """The chance to end with more than each of ``totals``, which rise by one."""
    if not len(totals):
        return np.zeros(0)
    further = np.arange(max(int(totals[-1] - goals), 0) + 1)
    logs = np.concatenate([[0.0], np.cumsum(np.log(further[1:]))])
    log_mean = np.log(remaining) if remaining > 0 else -np.inf
    with np.errstate(invalid="ignore"):
        chance = np.exp(np.where(further == 0, 0.0, further * log_mean) - remaining - logs)
    below = np.minimum(np.cumsum(chance), 1.0)
    at = (totals - goals).astype(int)
    return np.where(at < 0, 1.0, 1.0 - below[np.maximum(at, 0)])


def product(factors: Iterator[np.ndarray], start: np.ndarray) -> np.ndarray:
    """``start`` times all factors; rows are totals, columns powers, the highest ones cut off."""
    out = start
    for factor in factors:
        grown = np.zeros_like(out)
        for power in range(min(factor.shape[1], out.shape[1])):
            grown[:, power:] += factor[:, power:power + 1] * out[:, :out.shape[1] - power]
        out = grown
    return out


def few_others(counts: np.ndarray, above: np.ndarray, top: int = TOP) -> np.ndarray:
    """The chance that fewer than ``top`` others end above each total.

    ``counts`` has the distribution of how many end above it, the player included, who does so with
    the chance ``above``. Unlikely events are divided out from the lowest power on, likely ones from
    the highest on, so that errors shrink at each step.
    """
    up_to = np.cumsum(counts, axis=1)
    stay = 1 - above
    likely = above > 0.7
    lower = np.zeros(len(above))
    for power in range(top):
        lower = (up_to[:, power] - above * lower) / np.where(likely, 1.0, stay)
        lower = np.where(likely, 0.0, lower)
    upper = up_to[:, -1]
    for power in range(counts.shape[1] - 1, top - 1, -1):
        upper = (up_to[:, power] - stay * upper) / np.where(likely, above, 1.0)
        upper = np.where(likely, upper, 0.0)
    return np.clip(np.where(likely, upper, lower), 0, 1)


def _open_totals(players: DataFrame, top: int) -> DataFrame:
    """Per month, the totals that may or may not be enough: from ``low`` up to below ``high``.

    With fewer goals than the eleventh has already, ten others are ahead for certain. Practically
    never do ten players exceed the tenth highest of generous upper limits.
    """
    limit = F.ceil(F.col("goals") + F.col("remaining") + 8 * F.sqrt("remaining") + 12)

    def place(value: str, rank: int, name: str) -> DataFrame:
        order = Window.partitionBy("month").orderBy(F.desc(value))
        return limits.withColumn("_rank", F.row_number().over(order)).where(
            F.col("_rank") <= rank).groupBy("month").agg(
                F.when(F.count("*") == rank, F.min(value)).otherwise(0).alias(name))

    limits = players.select("month", "goals", limit.alias("limit"))
    return place("goals", top + 1, "low").join(place("limit", top, "high"), "month").select(
        "month", F.col("low").cast("long"), F.greatest("low", "high").cast("long").alias("high"))


def top_chances(players: DataFrame, top: int = TOP) -> DataFrame:
    """Adds ``chance`` to ``players``, who have a ``month``, ``goals`` and ``remaining``.

    Each month is judged by itself. ``players`` is read several times: store it if it is costly.
    """
    powers = top + SPARE
    ranged = players.join(_open_totals(players, top), "month")

    def none_above(low: int, high: int) -> np.ndarray:
        start = np.zeros((high - low, powers))
        start[:, 0] = 1
        return start

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict = {}
        for batch in batches:
            for (month, low, high), rows in batch.groupby(["month", "low", "high"]):
                totals = np.arange(low, high)
                above = (more_than(g, r, totals) for g, r in zip(rows["goals"], rows["remaining"]))
                found[month, low, high] = product(
                    (np.stack([1 - a, a], axis=1) for a in above),
                    found.get((month, low, high), none_above(low, high)))
        yield pd.DataFrame([(*k, v.tobytes()) for k, v in found.items()],
                           columns=["month", "low", "high", "counts"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        month, low, high = parts.iloc[0][["month", "low", "high"]]
        counts = product((np.frombuffer(p).reshape(-1, powers) for p in parts["counts"]),
                         none_above(low, high))
        return pd.DataFrame({"month": [month], "counts": [counts.tobytes()]})

    counts = ranged.select("month", "low", "high", "goals", "remaining").mapInPandas(
        multiply, "month date, low long, high long, counts binary").groupBy("month").applyInPandas(
            merge, "month date, counts binary")

    @F.pandas_udf("double")
    def chance(low: pd.Series, high: pd.Series, goals: pd.Series, remaining: pd.Series,
               counts: pd.Series) -> pd.Series:
        out = []
        for a, b, g, r, c in zip(low, high, goals, remaining, counts):
            above = more_than(g, r, np.arange(a - 1, b))
            exactly, enough = above[:-1] - above[1:], above[-1]
            out.append(enough + float(exactly @ few_others(
                np.frombuffer(c).reshape(-1, powers), above[1:], top)))
        return pd.Series(out, dtype="float64")

    return ranged.join(counts, "month").select(
        *players.columns, chance("low", "high", "goals", "remaining", "counts").alias("chance"))
