"""Per-match rates and season projections, identical in training and serving."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SEASON_MATCHES = 38
# Added to matches played before dividing, so a club with 0 matches gives a
# finite (very large) rate instead of a division error.
RATE_EPSILON = 0.000001


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def per_match_rate(expected: Column | str, played: Column | str,
                   eps: float = RATE_EPSILON) -> Column:
    """``expected / (played + eps)``; null when either input is null."""
    return _col(expected).cast("double") / (_col(played).cast("double") + F.lit(eps))


def season_projection(actual: Column | str, expected: Column | str,
                      played: Column | str, season: int = SEASON_MATCHES) -> Column:
    """``actual + (expected / played) * (season - played)``: the training label.

    Null when any input is null or when ``played`` is 0. Not clamped: more than
    ``season`` matches played lowers the label.
    """
    p = _col(played).cast("double")
    return (_col(actual).cast("double")
            + F.try_divide(_col(expected).cast("double"), p) * (F.lit(float(season)) - p))


@dataclass(frozen=True)
class Target:
    """Column names of one projection target on the English feature schema."""

    name: str          # 'goals' or 'assists'
    actual: str        # season-to-date count
    expected: str      # expected count
    rate: str          # expected per match
    label: str         # extrapolated season total
    prediction: str    # model output
    index_actual: str  # field names in index documents
    index_expected: str
    index_prediction: str


GOALS = Target("goals", "goals", "xg", "xg_per_match", "label_goals",
               "predicted_goals", "Reti", "xG", "prediction_gol")
ASSISTS = Target("assists", "assists", "xag", "xag_per_match", "label_assists",
                 "predicted_assists", "Assist", "xAG", "prediction_assist")
TARGETS = (GOALS, ASSISTS)
