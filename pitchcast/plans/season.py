"""Jobs over the course of a season: monthly form, and how early projections can be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchcast.functions.rates import TARGETS
from pitchcast.functions.times import utc_month
from pitchcast.operators import models
from pitchcast.operators.decode import POSITION, decode_player_records, decode_team_records
from pitchcast.operators.features import join_features
from pitchcast.plans import sql_fragments as sq
from pitchcast.plans.messages import (decode_player_messages, decode_team_messages,
                                      player_records, team_records)
from pitchcast.plans.training import dump_features, fit_models, score_rows
from pitchcast.session import run_dir
from pitchcast.streaming.season import SeasonPaths, play_season

HEADER_PLAYER = "Giocatore"
# A club that played fewer matches has not finished its season.
FINISHED_AFTER = 34
TOTALS = ["goals", "assists", "xg", "xag"]


def monthly_gains(players: DataFrame) -> DataFrame:
    """Per club, player and month with a record, by how much each season total grew.

    A total at a month's end is the largest value stamped until then. The records shrink to one
    row per player and month before they are put in order, so the window over a player's months
    stays small however often they are scraped.
    """
    known = players.where(
        F.col("team").isNotNull() & F.col("player").isNotNull() & F.col("player_ts").isNotNull()
        & (F.col("player") != HEADER_PLAYER))
    months = known.groupBy("team", "player", utc_month("player_ts").alias("month")).agg(
        *(F.max(c).alias(c) for c in TOTALS))
    by_month = Window.partitionBy("team", "player").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_month.rowsBetween(Window.unboundedPreceding, -1)

    def total(column: str, rows: Window) -> Column:
        return F.coalesce(F.max(column).over(rows), F.lit(0))

    return months.select("team", "player", "month", *(
        (total(c, so_far) - total(c, before)).alias(c) for c in TOTALS))


def player_form_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """In which months each player scored above or below expectation."""
    return monthly_gains(decode_player_messages(spark, folder)).withColumn(
        "excess", F.col("goals") - F.col("xg"))


def forecast_errors(forecasts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """How far projections and labels were from the season's outcome, per target and matches
    played. ``forecasts`` are scored feature rows, ``outcomes`` has each player's final totals."""
    known = forecasts.join(outcomes, ["team", "player"])
    each = F.explode(F.array(*(F.struct(
        F.lit(t.name).alias("target"), F.col(t.prediction).alias("predicted"),
        F.col(t.label).alias("label"), F.col(f"final_{t.actual}").cast("double").alias("outcome"),
        models.usable(t).alias("usable")) for t in TARGETS)))
    off = F.col("predicted") - F.col("outcome")
    return (known.select("played", each.alias("f")).select("played", "f.*")
            .where(F.col("usable") & F.col("outcome").isNotNull())
            .groupBy("target", "played").agg(
                F.count("*").alias("forecasts"), F.sqrt(F.avg(off * off)).alias("model_rmse"),
                F.sqrt(F.avg(F.pow(F.col("label") - F.col("outcome"), 2))).alias("formula_rmse"),
                F.avg(off).alias("model_bias")))


def season_outcomes(players: DataFrame, teams: DataFrame,
                    finished_after: int = FINISHED_AFTER) -> DataFrame:
    """Each player's final totals, for clubs whose season is over."""
    finished = teams.groupBy("team").agg(F.max("played").alias("_played")).where(
        F.col("_played") >= finished_after).select("team")
    return players.groupBy("team", "player").agg(
        *(F.max(t.actual).alias(f"final_{t.actual}") for t in TARGETS)).join(finished, "team")


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the season models, and of the plain extrapolation, against the real outcome."""
    rows = dump_features(spark, folder)
    outcomes = season_outcomes(decode_player_messages(spark, folder),
                               decode_team_messages(spark, folder))
    return forecast_errors(score_rows(rows, fit_models(rows)), outcomes)


def retrain_monthly_and_serve(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's feature rows scored by models trained on all earlier months.

    A row belongs to the month in which the later of its two records reached the broker.
    """
    keep = [*POSITION, "timestamp"]
    features = join_features(decode_team_records(team_records(spark, folder), keep),
                             decode_player_records(player_records(spark, folder), keep),
                             keep_arrival=True)
    return play_season(features, SeasonPaths(run_dir(spark, "season")))


def _gain(column: str) -> str:
    return (f"coalesce(max({column}) OVER so_far, 0) - coalesce(max({column}) OVER before, 0) "
            f"AS {column}")


PLAYER_FORM_BY_MONTH_SQL = f"""WITH {sq.DECODED_PLAYERS},
months AS (
  SELECT team, player, CAST(date_trunc('month', player_ts) AS DATE) AS month,
         max(goals) AS goals, max(assists) AS assists, max(xg) AS xg, max(xag) AS xag
  FROM decoded_players
  WHERE team IS NOT NULL AND player IS NOT NULL AND player_ts IS NOT NULL
    AND player <> 'Giocatore'
  GROUP BY ALL
),
gains AS (
  SELECT team, player, month, {', '.join(map(_gain, TOTALS))}
  FROM months
  WINDOW so_far AS (PARTITION BY team, player ORDER BY month),
         before AS (PARTITION BY team, player ORDER BY month
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, goals - xg AS excess FROM gains"""


def _forecasts(target: str, actual: str, expected: str) -> str:
    return f"""SELECT '{target}' AS target, d.played,
         m.b0 + m.w1 * d.{actual} + m.w2 * {sq.rate('d.' + expected, 'd.played')} AS predicted,
         {sq.label('d.' + actual, 'd.' + expected, 'd.played')} AS label, o.{actual} AS outcome
  FROM dump d JOIN outcomes o ON d.team = o.team AND d.player = o.player, {target}_model m
  WHERE d.{actual} IS NOT NULL AND d.{expected} IS NOT NULL AND d.played > 0
    AND o.{actual} IS NOT NULL"""


FORECAST_BACKTEST_SQL = f"""WITH {sq.DUMP_ROWS}, {sq.dump_model('goals', 'goals', 'xg')},
{sq.dump_model('assists', 'assists', 'xag')}, {sq.DECODED_PLAYERS}, {sq.DECODED_TEAMS},
outcomes AS (
  SELECT team, player, max(goals) AS goals, max(assists) AS assists FROM decoded_players
  WHERE team IN (SELECT team FROM decoded_teams GROUP BY team HAVING max(played) >= 34)
  GROUP BY team, player
),
forecasts AS ({_forecasts('goals', 'goals', 'xg')}
  UNION ALL {_forecasts('assists', 'assists', 'xag')})
SELECT target, played, count(*) AS forecasts, sqrt(avg(pow(predicted - outcome, 2))) AS model_rmse,
       sqrt(avg(pow(label - outcome, 2))) AS formula_rmse, avg(predicted - outcome) AS model_bias
FROM forecasts GROUP BY target, played"""


def _timed(name: str) -> str:
    """Records whose offset is a struct with the broker time, so that the join keeps both."""
    return f"""timed_{name} AS (
  SELECT struct_pack(o := "offset", t := "timestamp") AS "offset", "partition", value
  FROM {name}_messages
)"""


def _monthly(target: str, actual: str, expected: str) -> str:
    """Models of every month from the usable rows of the months before, and what they score."""
    rate = f"{expected}_per_match"
    return f"""
{target}_train AS (
  SELECT month, CAST({actual} AS DOUBLE) AS x1, {rate} AS x2,
         {sq.label(actual, expected, 'played')} AS y
  FROM features_by_month WHERE {actual} IS NOT NULL AND {rate} IS NOT NULL AND played > 0
),
{target}_earlier AS (
  SELECT m.month AS served, t.x1, t.x2, t.y
  FROM (SELECT DISTINCT month FROM features_by_month) m JOIN {target}_train t ON t.month < m.month
),
{target}_fits AS ({sq.ols(f'{target}_earlier', 'x1', 'x2', 'y', 'served,')}
  GROUP BY served
  HAVING var_pop(x1) * var_pop(x2) > 0
     AND 1 - pow(covar_pop(x1, x2), 2) / (var_pop(x1) * var_pop(x2)) > 1e-12
),
{target}_docs AS (
  SELECT f.team_offset.o AS team_offset, f.player_offset.o AS player_offset, '{target}' AS kind,
         f.month, f.player, f.role, f.team, f.{actual} AS actual, f.{expected} AS expected,
         m.my - m.w1 * m.m1 - m.w2 * m.m2 + m.w1 * f.{actual} + m.w2 * f.{rate} AS predicted,
         m.n AS trained_rows
  FROM features_by_month f JOIN {target}_fits m ON f.month = m.served
  WHERE f.{actual} IS NOT NULL AND f.{rate} IS NOT NULL
)"""


RETRAIN_MONTHLY_AND_SERVE_SQL = f"""WITH {_timed('team')}, {_timed('player')},
{sq.decoded_teams('timed_team')}, {sq.decoded_players('timed_player')},
features_by_month AS (
  SELECT *, CAST(date_trunc('month', timezone('UTC', greatest(team_offset.t, player_offset.t)))
                 AS DATE) AS month
  FROM ({sq.features_from('decoded_teams', 'decoded_players')})
),{_monthly('goals', 'goals', 'xg')},{_monthly('assists', 'assists', 'xag')}
SELECT * FROM goals_docs UNION ALL SELECT * FROM assists_docs"""
