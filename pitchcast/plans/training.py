"""Training, scoring and projection jobs on dumped feature rows and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast import catalog
from pitchcast.functions.rates import ASSISTS, GOALS, TARGETS, Target, per_match_rate, season_projection
from pitchcast.operators import models
from pitchcast.operators.leaderboard import leaderboard
from pitchcast.plans import sql_fragments as sq
from pitchcast.plans.features import feature_files_dir, features
from pitchcast.plans.messages import (decode_player_messages, decode_team_messages,
                                      latest_player_stats, latest_team_played)
from pitchcast.session import materialize, run_dir, shared_dir
from pitchcast.sources.feature_dump import (DUMP_SCHEMA, english_features, feature_names,
                                            parse_dump_lines)
from pitchcast.sources.files import json_scan
from pitchcast.streaming import training_set
from pitchcast.streaming.features import table_streams


def parse_feature_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Dumped feature files as typed rows, one per JSON line."""
    return parse_dump_lines(catalog.load(spark, folder, catalog.FEATURE_DUMP))


def dump_features(spark: SparkSession, folder: str) -> DataFrame:
    return english_features(parse_feature_dump(spark, folder))


def with_labels(rows: DataFrame) -> DataFrame:
    """Add per-match rates and season labels for both targets."""
    out = rows
    for t in TARGETS:
        out = (out.withColumn(t.rate, per_match_rate(t.expected, "played"))
               .withColumn(t.label, season_projection(t.actual, t.expected, "played")))
    return out


def season_projection_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per dumped row: per-match rates and extrapolated season labels."""
    return with_labels(dump_features(spark, folder)).select(
        "file_name", "line_no", "xg_per_match", "xag_per_match", "label_goals",
        "label_assists")


def training_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Dumped rows left out of fitting, per target, with the first reason."""
    rows = dump_features(spark, folder)
    parts = []
    for t in TARGETS:
        parts.append(rows.select("file_name", "line_no", F.lit(t.name).alias("target"),
                                 models.exclusion_reason(t).alias("reason")))
    return parts[0].unionByName(parts[1]).where(F.col("reason").isNotNull())


def fit_models(rows: DataFrame) -> list[models.FittedModel]:
    return models.fit_all(rows, TARGETS)


def season_models_dir(spark: SparkSession) -> str:
    """Where training leaves the season models, for serving to load them."""
    return f"{shared_dir(spark)}/pitchcast/season_models"


def train_season_models(spark: SparkSession, folder: str,
                        models_dir: str | None = None) -> DataFrame:
    """Fit the goal and assist models on the dump, save them, report the fit.

    The models replace those in ``models_dir``, by default ``season_models_dir``.
    """
    return train_on(dump_features(spark, folder), models_dir)


def train_on_feature_files(spark: SparkSession, files_dir: str | None = None,
                           models_dir: str | None = None) -> DataFrame:
    """The same training on the feature files that ``team_player_features`` appends to."""
    rows = json_scan(spark, files_dir or feature_files_dir(spark), DUMP_SCHEMA)
    return train_on(feature_names(rows), models_dir)


def grow_training_set(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Gather the feature rows of the dump and of both topics, read as streams, in one set of
    training files without repeats, train both models on them and return the rows.

    ``root`` keeps the files, the models and the streams' progress, by default in a new folder.
    ``in_dump`` tells whether the dump holds a row.
    """
    root = root or run_dir(spark, "training_set")
    dump = parse_feature_dump(spark, folder)
    training_set.append_from_dump(dump, f"{root}/files")
    training_set.append_from_topics(*table_streams(spark, folder), f"{root}/files",
                                    f"{root}/checkpoint")
    train_on_feature_files(spark, f"{root}/files", f"{root}/models")
    dumped = training_set.feature_rows(dump).distinct().withColumn("in_dump", F.lit(True))
    rows = training_set.stored_rows(spark, f"{root}/files")
    return training_set.matched(rows, dumped, "left").select(
        *(f"l.{name}" for name in training_set.ROW_FIELDS),
        F.coalesce("r.in_dump", F.lit(False)).alias("in_dump"))


def train_on(features: DataFrame, models_dir: str | None = None) -> DataFrame:
    """Fit both models, save them and report the fit. The narrow numeric rows are stored
    once, and the fits and the report read those."""
    spark = features.sparkSession
    rows = materialize(spark, features.select("played", "goals", "assists", "xg", "xag"),
                       "training", "rows")
    fitted = fit_models(rows)
    base = models_dir or season_models_dir(spark)
    for m in fitted:
        models.save(m, f"{base}/{m.target.name}")
    return models.summarise(spark, rows, fitted)


def score_rows(rows: DataFrame, fitted: list[models.FittedModel]) -> DataFrame:
    """Labels and predictions of both models for every row (null in, null out)."""
    out = with_labels(rows)
    for m in fitted:
        out = out.withColumn(m.target.prediction, m.predict(m.target.actual, m.target.rate))
    return out


def _scores(scored: DataFrame) -> DataFrame:
    return scored.select("file_name", "line_no", "label_goals", "predicted_goals",
                         "label_assists", "predicted_assists")


def score_feature_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Both models, fitted on the dump, applied to every dumped row."""
    rows = dump_features(spark, folder)
    return _scores(score_rows(rows, fit_models(rows)))


def reloaded_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save both models, load them in a new session and score the dump."""
    rows = dump_features(spark, folder)
    base = run_dir(spark, "reloaded_models")
    for m in fit_models(rows):
        models.save(m, f"{base}/{m.target.name}")
    fresh = spark.newSession()
    loaded = [models.load(f"{base}/{t.name}", t, fresh) for t in TARGETS]
    return _scores(score_rows(dump_features(fresh, folder), loaded))


def latest_season_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Season projections from each player's latest line and club matches played."""
    fitted = fit_models(dump_features(spark, folder))
    players = latest_player_stats(decode_player_messages(spark, folder))
    teams = (latest_team_played(decode_team_messages(spark, folder))
             .where(F.col("played").isNotNull()).select("team", "played"))
    rows = with_labels(players.join(teams, "team", "inner"))
    for m in fitted:
        rows = rows.withColumn(m.target.prediction, m.predict(m.target.actual, m.target.rate))
    return rows.select("team", "player", "played", "goals", "assists", "predicted_goals",
                       "predicted_assists")


def projected_leaderboard(spark: SparkSession, folder: str, target: Target,
                          k: int = 10) -> DataFrame:
    """End to end in batch: join the topics, fit ``target`` on the joined rows,
    score them and rank players by median projection, plus an Other row.

    The narrow joined table is written once below the shared folder, so the fit
    and the ranking read it instead of repeating the join.
    """
    joined = features(spark, folder).select("player", "played", target.actual,
                                            target.expected, target.rate)
    path = run_dir(spark, f"projected_{target.name}") + "/features"
    joined.write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    model = models.fit(rows, target)
    scored = (rows.where(F.col(target.actual).isNotNull() & F.col(target.rate).isNotNull())
              .withColumn(target.prediction, model.predict(target.actual, target.rate)))
    return leaderboard(scored, "player", target.prediction, target.actual, k)


def projected_top_scorers_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten projected scorers from the topics, fitted and scored in batch."""
    return projected_leaderboard(spark, folder, GOALS)


def projected_top_assisters_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten projected assist makers from the topics, fitted and scored in batch."""
    return projected_leaderboard(spark, folder, ASSISTS)


# Reference SQL (DuckDB) stating what the jobs above return. Models are the
# closed-form least-squares solution from population covariances.

PARSE_FEATURE_DUMP_SQL = """SELECT file_name, line_no,
  json_extract_string(line, '$."Squadra"') AS Squadra,
  TRY_CAST(json_extract(line, '$."PG"') AS BIGINT) AS PG,
  json_extract_string(line, '$."squadreTimestamp"') AS squadreTimestamp,
  json_extract_string(line, '$."Giocatore"') AS Giocatore,
  json_extract_string(line, '$."Ruolo"') AS Ruolo,
  json_extract_string(line, '$."SquadraGiocatori"') AS SquadraGiocatori,
  TRY_CAST(json_extract(line, '$."Reti"') AS BIGINT) AS Reti,
  TRY_CAST(json_extract(line, '$."Assist"') AS BIGINT) AS Assist,
  TRY_CAST(json_extract(line, '$."xG"') AS DOUBLE) AS xG,
  TRY_CAST(json_extract(line, '$."xAG"') AS DOUBLE) AS xAG,
  json_extract_string(line, '$."giocatoriTimestamp"') AS giocatoriTimestamp,
  TRY_CAST(json_extract(line, '$."xG_per_partita"') AS DOUBLE) AS xG_per_partita,
  TRY_CAST(json_extract(line, '$."xAG_per_partita"') AS DOUBLE) AS xAG_per_partita
FROM feature_dump"""

SEASON_PROJECTION_LABELS_SQL = f"""WITH {sq.DUMP_ROWS}
SELECT file_name, line_no, {sq.rate('xg', 'played')} AS xg_per_match,
       {sq.rate('xag', 'played')} AS xag_per_match,
       {sq.label('goals', 'xg', 'played')} AS label_goals,
       {sq.label('assists', 'xag', 'played')} AS label_assists
FROM dump"""


def _dumped(field: str, kind: str) -> str:
    return f"""TRY_CAST(json_extract(line, '$."{field}"') AS {kind})"""


GROW_TRAINING_SET_SQL = f"""WITH {sq.FEATURES},
both_inputs AS (
  SELECT {sq.field('Squadra', 'line')} AS team, {_dumped('PG', 'BIGINT')} AS played,
         {sq.iso_ts(sq.field('squadreTimestamp', 'line'))} AS team_ts,
         {sq.field('Giocatore', 'line')} AS player, {sq.field('Ruolo', 'line')} AS role,
         {_dumped('Reti', 'BIGINT')} AS goals, {_dumped('Assist', 'BIGINT')} AS assists,
         {_dumped('xG', 'DOUBLE')} AS xg, {_dumped('xAG', 'DOUBLE')} AS xag,
         {sq.iso_ts(sq.field('giocatoriTimestamp', 'line'))} AS player_ts, true AS dumped
  FROM feature_dump
  UNION ALL
  SELECT team, played, team_ts, player, role, goals, assists, xg, xag, player_ts, false
  FROM features
)
SELECT * EXCLUDE dumped, bool_or(dumped) AS in_dump FROM both_inputs GROUP BY ALL"""


def _exclusions(target: str, actual: str, expected: str) -> str:
    return f"""SELECT file_name, line_no, '{target}' AS target,
         CASE WHEN played IS NULL THEN 'missing_played'
              WHEN {actual} IS NULL THEN 'missing_actual'
              WHEN {expected} IS NULL THEN 'missing_expected'
              WHEN played <= 0 THEN 'zero_played' END AS reason
  FROM dump"""


TRAINING_EXCLUSIONS_SQL = f"""WITH {sq.DUMP_ROWS}
SELECT * FROM ({_exclusions('goals', 'goals', 'xg')}
  UNION ALL {_exclusions('assists', 'assists', 'xag')}) WHERE reason IS NOT NULL"""

_DUMP_MODELS = f"""{sq.DUMP_ROWS}, {sq.dump_model('goals', 'goals', 'xg')},
{sq.dump_model('assists', 'assists', 'xag')}"""


def _summary(target: str) -> str:
    return f"""SELECT '{target}' AS target, m.w1 AS weight_actual, m.w2 AS weight_rate,
         m.b0 AS intercept,
         (SELECT sqrt(avg(pow(y - (m.b0 + m.w1 * x1 + m.w2 * x2), 2))) FROM {target}_train) AS rmse,
         (SELECT count(*) FROM {target}_train) AS rows_used,
         (SELECT count(*) FROM dump) - (SELECT count(*) FROM {target}_train) AS rows_left_out
  FROM {target}_model m"""


TRAIN_SEASON_MODELS_SQL = f"""WITH {_DUMP_MODELS}
{_summary('goals')} UNION ALL {_summary('assists')}"""


def _prediction(target: str, actual: str, expected: str, played: str = "played") -> str:
    return (f"(SELECT b0 FROM {target}_model) + (SELECT w1 FROM {target}_model) * {actual}"
            f" + (SELECT w2 FROM {target}_model) * {sq.rate(expected, played)}")


SCORE_FEATURE_DUMP_SQL = f"""WITH {_DUMP_MODELS}
SELECT file_name, line_no, {sq.label('goals', 'xg', 'played')} AS label_goals,
       {_prediction('goals', 'goals', 'xg')} AS predicted_goals,
       {sq.label('assists', 'xag', 'played')} AS label_assists,
       {_prediction('assists', 'assists', 'xag')} AS predicted_assists
FROM dump"""

RELOADED_MODEL_SCORES_SQL = SCORE_FEATURE_DUMP_SQL

LATEST_SEASON_PROJECTION_SQL = f"""WITH {_DUMP_MODELS}, {sq.PLAYER_LATEST},
{sq.DECODED_TEAMS}, {sq.TEAM_LATEST_BODY}
SELECT p.team, p.player, t.played, p.goals, p.assists,
       {_prediction('goals', 'p.goals', 'p.xg', 't.played')} AS predicted_goals,
       {_prediction('assists', 'p.assists', 'p.xag', 't.played')} AS predicted_assists
FROM player_latest p JOIN team_latest t ON p.team = t.team WHERE t.played IS NOT NULL"""


def _projected(target: str, actual: str, expected: str, rate: str) -> str:
    return f"""WITH {sq.FEATURES},
train AS (
  SELECT CAST({actual} AS DOUBLE) AS x1, {rate} AS x2,
         {sq.label(actual, expected, 'played')} AS y
  FROM features WHERE {actual} IS NOT NULL AND {rate} IS NOT NULL
    AND played IS NOT NULL AND played > 0
),
fit AS ({sq.ols('train', 'x1', 'x2', 'y')}),
model AS (SELECT w1, w2, my - w1 * m1 - w2 * m2 AS b0 FROM fit),
scored AS (
  SELECT player, {actual} AS actual,
         (SELECT b0 FROM model) + (SELECT w1 FROM model) * {actual}
           + (SELECT w2 FROM model) * {rate} AS predicted
  FROM features WHERE {actual} IS NOT NULL AND {rate} IS NOT NULL
),
{sq.leaderboard('scored', 'player', 'predicted', 'actual')}"""


PROJECTED_TOP_SCORERS_BATCH_SQL = _projected("goals", "goals", "xg", "xg_per_match")
PROJECTED_TOP_ASSISTERS_BATCH_SQL = _projected("assists", "assists", "xag", "xag_per_match")


def model_residuals_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Per club, how well both season models fit its dumped training rows.

    Both models are fitted on the whole dump; per club and target this gives
    the rows used, the mean residual (label minus prediction: a positive value
    means the model under-projects that club) and the root mean squared
    residual. Clubs whose players the linear projection systematically misses
    show up with a large mean residual.
    """
    rows = dump_features(spark, folder)
    fitted = fit_models(rows)
    parts = []
    for m in fitted:
        t = m.target
        residual = (season_projection(t.actual, t.expected, "played")
                    - m.predict(t.actual, per_match_rate(t.expected, "played")))
        parts.append(rows.where(models.usable(t) & F.col("team").isNotNull()).select(
            "team", F.lit(t.name).alias("target"), residual.alias("residual")))
    both = parts[0].unionByName(parts[1])
    return both.groupBy("team", "target").agg(
        F.count(F.lit(1)).alias("rows_used"), F.avg("residual").alias("mean_residual"),
        F.sqrt(F.avg(F.pow("residual", 2))).alias("rmse"))


def _residuals(target: str, actual: str, expected: str) -> str:
    return f"""SELECT team, '{target}' AS target,
         {sq.label(actual, expected, 'played')}
           - ({_prediction(target, actual, expected)}) AS residual
  FROM dump WHERE {actual} IS NOT NULL AND {expected} IS NOT NULL AND played IS NOT NULL
    AND played > 0 AND team IS NOT NULL"""


MODEL_RESIDUALS_BY_TEAM_SQL = f"""WITH {_DUMP_MODELS},
residuals AS ({_residuals('goals', 'goals', 'xg')}
  UNION ALL {_residuals('assists', 'assists', 'xag')})
SELECT team, target, count(*) AS rows_used, avg(residual) AS mean_residual,
       sqrt(avg(residual * residual)) AS rmse
FROM residuals GROUP BY team, target"""
