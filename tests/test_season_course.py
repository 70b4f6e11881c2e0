"""The season's history and the race for the top ten, against plain versions of both."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from pitchcast.operators.decode import decode_player_records, decode_team_records
from pitchcast.operators.race import top_chances
from pitchcast.plans.history import (extend_history, player_season_history, read_history,
                                     top_ten_race_by_month)
from pitchcast.plans.messages import player_records, team_records


def _rows(df):
    return sorted(map(str, df.collect()))


def test_order_and_repeats_of_records_change_no_version(spark, small_dir, tmp_path):
    whole = _rows(player_season_history(spark, small_dir))
    teams, players = team_records(spark, small_dir), player_records(spark, small_dir)
    for part in ("offset % 3 = 1", "offset % 3 = 0", "offset % 3 = 0", "offset % 3 = 2"):
        stored = extend_history(decode_team_records(teams.where(part)),
                                decode_player_records(players.where(part)), str(tmp_path))
    assert _rows(read_history(stored)) == whole


def _plain_chances(players: list[tuple[int, float]], top: int = 10) -> list[float]:
    """Each player's chance by the full distribution of the others, for totals up to 120."""
    def exactly(k: int, goals: int, mean: float) -> float:
        if k < goals:
            return 0.0
        if mean == 0:
            return float(k == goals)
        return math.exp((k - goals) * math.log(mean) - mean - math.lgamma(k - goals + 1))

    chance = np.array([[exactly(k, *p) for k in range(120)] for p in players])
    above = 1 - np.cumsum(chance, axis=1)
    found = []
    for i in range(len(players)):
        ahead = np.zeros((120, len(players) + 1))
        ahead[:, 0] = 1
        for j in range(len(players)):
            if j != i:
                p = above[j][:, None]
                ahead[:, 1:] = ahead[:, 1:] * (1 - p) + ahead[:, :-1] * p
                ahead[:, 0] *= 1 - p[:, 0]
        found.append(float(chance[i] @ ahead[:, :top].sum(axis=1)))
    return found


def test_chances_equal_the_full_distribution(spark):
    rng = np.random.default_rng(3)
    # Made-up months: an open race, one that is decided but for ties, and fewer players than places.
    months = [[(int(g), float(r)) for g, r in zip(rng.integers(0, 25, 60), rng.gamma(1, 5, 60))],
              [(g // 3, 0.0) for g in range(40)], [(1, 0.5)] * 9, [(3, 40.0)] * 14]
    rows = [(dt.date(2026, m, 1), i, g, r) for m, players in enumerate(months, 1)
            for i, (g, r) in enumerate(players)]
    table = spark.createDataFrame(rows, "month date, player int, goals int, remaining double")
    found = {(r.month.month, r.player): r.chance for r in top_chances(table.repartition(5)).collect()}
    assert len(found) == len(rows)
    for month, players in enumerate(months, 1):
        for i, want in enumerate(_plain_chances(players)):
            assert found[month, i] == pytest.approx(want, abs=1e-6)
    assert top_chances(table.where("false")).count() == 0


def test_ten_players_end_among_the_top_ten(spark, small_dir):
    rows = top_ten_race_by_month(spark, small_dir).groupBy("month").agg(
        {"chance": "sum", "*": "count"}).collect()
    assert rows and all(r["sum(chance)"] > min(9.99, r["count(1)"] - 0.01) for r in rows)
