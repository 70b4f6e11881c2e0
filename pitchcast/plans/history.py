"""The course of every player's season: its stored history, and the race for the top ten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchcast.functions.rates import SEASON_MATCHES
from pitchcast.functions.times import utc_month
from pitchcast.operators.decode import decode_player_records, decode_team_records
from pitchcast.operators.history import LINE, steps, versions, with_club_played
from pitchcast.operators.race import top_chances
from pitchcast.plans import sql_fragments as sq
from pitchcast.plans.messages import (HEADER_PLAYER, decode_player_messages, decode_team_messages,
                                      normal_name, player_records, team_records)
from pitchcast.session import materialize, run_dir
from pitchcast.sources.versions import current_version, publish_version


def known_players(players: DataFrame) -> DataFrame:
    """Player snapshots that name a club, a player and a time, with the club's normal name."""
    return players.where(
        F.col("team").isNotNull() & F.col("player").isNotNull() & F.col("player_ts").isNotNull()
        & (F.col("player") != HEADER_PLAYER)).withColumn("team", normal_name("team"))


def known_teams(teams: DataFrame) -> DataFrame:
    """Club snapshots that name a club and a time, with the club's normal name."""
    return teams.where("team is not null and team_ts is not null").withColumn(
        "team", normal_name("team"))


def extend_history(teams: DataFrame, players: DataFrame, root: str) -> DataFrame:
    """Take decoded records up into the history below ``root`` and switch its readers to the result.

    The table has the steps of all players' totals and, without a player, of the clubs' matches
    played. Records may come late, in any portions and more than once.
    """
    rows = known_players(players).select(
        "team", "player", F.col("player_ts").alias("at"), *LINE).unionByName(
            known_teams(teams).select("team", F.col("team_ts").alias("at"), "played"),
            allowMissingColumns=True)
    stored = current_version(rows.sparkSession, root)
    if stored is not None:
        rows = rows.unionByName(stored)
    return publish_version(steps(rows, ["team", "player"], "at", [*LINE, "played"]), root)


def read_history(stored: DataFrame) -> DataFrame:
    """A stored history as one row per version of a player's line."""
    clubs = stored.where("player is null").select("team", "at", "played")
    return with_club_played(versions(stored.where("player is not null")), clubs, "valid_from")


def player_season_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each player's season as versions, to look up the state at any past moment.

    The history lies below ``root``, by default in a new folder. It is first made from the records
    that reached the broker in the first half of the time, then corrected by all others.
    """
    root = root or run_dir(spark, "history")
    teams, players = team_records(spark, folder), player_records(spark, folder)
    half = players.agg(F.timestamp_micros(F.floor(
        (F.unix_micros(F.min("timestamp")) + F.unix_micros(F.max("timestamp"))) / 2)).alias("at"))
    early = F.coalesce(F.col("timestamp") <= F.lit(half.first()["at"]), F.lit(False))
    for part in (early, ~early):
        stored = extend_history(decode_team_records(teams.where(part)),
                                decode_player_records(players.where(part)), root)
    return read_history(stored)


def monthly_outlook(teams: DataFrame, players: DataFrame) -> DataFrame:
    """Per month and player with a record in it, the goals so far and those still to be expected
    at the player's rate of expected goals. Players whose club has not played are left out."""
    months = known_players(players).groupBy(
        "team", "player", utc_month("player_ts").alias("month")).agg(
            F.max("goals").alias("goals"), F.max("xg").alias("xg"))
    so_far = Window.partitionBy("team", "player").orderBy("month")
    totals = months.select("team", "player", "month", *(
        F.coalesce(F.max(c).over(so_far), F.lit(0)).alias(c) for c in ("goals", "xg")))
    clubs = known_teams(teams).groupBy("team", utc_month("team_ts").alias("at")).agg(
        F.max("played").alias("played"))
    left = F.greatest(F.lit(SEASON_MATCHES) - F.col("played"), F.lit(0))
    return with_club_played(totals, clubs, "month").where("played > 0").select(
        "month", "team", "player", "goals",
        (F.col("xg") / F.col("played") * left).alias("remaining"))


def top_ten_race_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each month, every player's chance to end the season among the ten top scorers."""
    outlook = monthly_outlook(decode_team_messages(spark, folder),
                              decode_player_messages(spark, folder))
    return top_chances(materialize(spark, outlook, "race", "outlook"))


PLAYER_SEASON_HISTORY_SQL = f"""WITH {sq.DECODED_PLAYERS}, {sq.DECODED_TEAMS},
stamped AS (
  SELECT {sq.normal_name('team')} AS team, player, player_ts AS since, max(goals) AS goals,
         max(assists) AS assists, max(xg) AS xg, max(xag) AS xag
  FROM decoded_players
  WHERE team IS NOT NULL AND player IS NOT NULL AND player_ts IS NOT NULL
    AND player <> 'Giocatore'
  GROUP BY ALL
),
lines AS (
  SELECT team, player, since, {', '.join(f'coalesce(max({c}) OVER so_far, 0) AS {c}' for c in LINE)}
  FROM stamped WINDOW so_far AS (PARTITION BY team, player ORDER BY since)
),
changes AS (
  SELECT * FROM lines WINDOW times AS (PARTITION BY team, player ORDER BY since)
  QUALIFY row_number() OVER times = 1
    OR {' OR '.join(f'{c} <> lag({c}) OVER times' for c in LINE)}
),
clubs AS (
  SELECT {sq.normal_name('team')} AS team, team_ts, max(played) AS played
  FROM decoded_teams WHERE team IS NOT NULL AND team_ts IS NOT NULL GROUP BY ALL
),
played AS (
  SELECT team, team_ts, max(played) OVER (PARTITION BY team ORDER BY team_ts) AS played FROM clubs
)
SELECT c.team, player, since AS valid_from,
       lead(since) OVER (PARTITION BY c.team, player ORDER BY since) AS valid_to,
       goals, assists, xg, xag, p.played
FROM changes c ASOF LEFT JOIN played p ON c.team = p.team AND c.since >= p.team_ts"""
