"""The club/player interval join: bounds, keys, multiple matches, lateness."""

from __future__ import annotations

import datetime as dt


from pitchcast.operators.interval_join import interval_join

NOON = dt.datetime(2026, 10, 4, 12, 0, 0)


def _join(spark, teams, players):
    t = spark.createDataFrame(teams, "tid int, team string, team_ts timestamp")
    p = spark.createDataFrame(players, "pid int, pteam string, player_ts timestamp")
    return interval_join(t, p, "team", "pteam", "team_ts", "player_ts", 10)


def test_bounds_are_inclusive_and_forward_only(spark):
    s = dt.timedelta(seconds=1)
    players = [
        (1, "North", NOON - dt.timedelta(milliseconds=1)), (2, "North", NOON),
        (3, "North", NOON + 10 * s), (4, "North", NOON + 10 * s + dt.timedelta(milliseconds=1)),
        (5, "north", NOON + s), (6, None, NOON + s), (7, "North", None),
    ]
    got = _join(spark, [(1, "North", NOON)], players).select("pid").collect()
    assert sorted(r.pid for r in got) == [2, 3]


def test_two_club_rows_in_range_give_two_rows(spark):
    teams = [(1, "North", NOON), (2, "North", NOON + dt.timedelta(seconds=5))]
    players = [(1, "North", NOON + dt.timedelta(seconds=7))]
    assert _join(spark, teams, players).count() == 2


def test_matches_brute_force_on_many_rows(spark):
    import random
    random.seed(7)
    base = dt.datetime(2026, 1, 1)
    teams = [(i, random.choice("AB"), base + dt.timedelta(seconds=random.randint(0, 300)))
             for i in range(60)]
    players = [(i, random.choice("AB"),
                base + dt.timedelta(milliseconds=random.randint(-5000, 310000)))
               for i in range(400)]
    got = sorted((r.tid, r.pid) for r in _join(spark, teams, players).collect())
    want = sorted((t[0], p[0]) for t in teams for p in players
                  if t[1] == p[1] and t[2] <= p[2] <= t[2] + dt.timedelta(seconds=10))
    assert got == want
