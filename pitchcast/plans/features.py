"""Jobs around the club/player interval join: features and what the join loses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.operators import decode
from pitchcast.operators.features import FEATURE_COLUMNS, join_features, to_dump_format
from pitchcast.operators.interval_join import interval_join
from pitchcast.operators.replays import first_copies
from pitchcast.plans import sql_fragments as sq
from pitchcast.plans.messages import player_records, team_records
from pitchcast.session import materialize, run_dir, shared_dir
from pitchcast.sources.files import ndjson_sink


def decoded_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    teams = decode.decode_team_records(team_records(spark, folder))
    players = decode.decode_player_records(player_records(spark, folder))
    return teams, players


def features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of both topics, without side effects."""
    teams, players = decoded_inputs(spark, folder)
    return join_features(teams, players)


def feature_files_dir(spark: SparkSession) -> str:
    """Where feature rows gather as JSON files, for training to read them."""
    return f"{shared_dir(spark)}/pitchcast/feature_files"


def team_player_features(spark: SparkSession, folder: str,
                         files_dir: str | None = None) -> DataFrame:
    """Club and player snapshots joined within 10 s, with per-match rates.

    The join runs once: its rows are written as a table below the shared
    folder, appended from there in the training file format to the JSON files in
    ``files_dir`` (by default ``feature_files_dir``), and returned from the table.
    """
    base = run_dir(spark, "features")
    features(spark, folder).write.mode("overwrite").parquet(base + "/rows")
    rows = spark.read.parquet(base + "/rows")
    ndjson_sink(to_dump_format(rows), files_dir or feature_files_dir(spark), mode="append")
    return rows


def team_player_features_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The feature join after dropping replayed broker records."""
    teams = decode.decode_team_records(first_copies(team_records(spark, folder)))
    players = decode.decode_player_records(first_copies(player_records(spark, folder)))
    return join_features(teams, players)


def _pairs_per_player(spark: SparkSession, folder: str, job: str):
    """Decoded topics (each decoded once and stored) and join pairs per player record."""
    teams, players = decoded_inputs(spark, folder)
    teams = materialize(spark, teams, job, "teams")
    players = materialize(spark, players, job, "players")
    joined = join_features(teams, players, keep_partitions=True)
    per_player = (joined.groupBy(F.col("player_partition").alias("partition"),
                                 F.col("player_offset").alias("offset"))
                  .agg(F.count(F.lit(1)).alias("pairs"),
                       F.min("team_offset").alias("first_team_offset"),
                       F.max("team_offset").alias("last_team_offset")))
    return teams, players, per_player


def unmatched_player_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every player record the interval join loses, with the first reason."""
    teams, players, per_player = _pairs_per_player(spark, folder, "unmatched")
    lost = players.join(per_player.select("partition", "offset"), ["partition", "offset"],
                        "left_anti")
    known = (teams.where(F.col("team").isNotNull() & F.col("team_ts").isNotNull())
             .groupBy("team").agg(F.lit(True).alias("_known")))
    # Club records stamped up to 10 s after the player record.
    early = interval_join(
        lost.select(F.col("partition").alias("_p"), F.col("offset").alias("_o"),
                    F.col("team").alias("_pt"), F.col("player_ts").alias("_pts")),
        teams.select(F.col("team").alias("_tt"), F.col("team_ts").alias("_tts")),
        "_pt", "_tt", "_pts", "_tts", 10)
    early = (early.where(F.col("_tts") > F.col("_pts"))
             .groupBy(F.col("_p").alias("partition"), F.col("_o").alias("offset"))
             .agg(F.lit(True).alias("_early")))
    reason = (F.when(F.col("team").isNull(), "null_team")
              .when(F.col("player_ts").isNull(), "null_time")
              .when(F.col("_known").isNull(), "unknown_team")
              .when(F.col("_early").isNotNull(), "before_team")
              .otherwise("after_window"))
    return (lost.join(known, "team", "left").join(early, ["partition", "offset"], "left")
            .select("partition", "offset", "team", "player", "player_ts",
                    reason.alias("reason")))


def join_loss_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Per club: player records the join keeps and loses, and rows it makes."""
    _, players, per_player = _pairs_per_player(spark, folder, "join_loss")
    per_record = (players.where(F.col("team").isNotNull())
                  .join(per_player, ["partition", "offset"], "left")
                  .select("team", F.coalesce("pairs", F.lit(0)).alias("pairs")))
    return per_record.groupBy("team").agg(
        F.count(F.lit(1)).alias("player_records"),
        F.count(F.when(F.col("pairs") > 0, 1)).alias("matched"),
        F.count(F.when(F.col("pairs") == 0, 1)).alias("unmatched"),
        F.sum("pairs").cast("long").alias("joined_rows"))


def multi_match_player_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Player records that pair with two or more club records."""
    _, players, per_player = _pairs_per_player(spark, folder, "multi_match")
    multi = per_player.where(F.col("pairs") >= 2)
    return (players.join(multi, ["partition", "offset"], "inner")
            .select("partition", "offset", "team", "player",
                    F.col("pairs").alias("matches"), "first_team_offset",
                    "last_team_offset"))


__all__ = ["FEATURE_COLUMNS", "team_player_features", "team_player_features_dedup",
           "unmatched_player_messages", "join_loss_by_team", "multi_match_player_rows"]


# Reference SQL (DuckDB) stating what the jobs above return.

TEAM_PLAYER_FEATURES_SQL = f"""WITH {sq.FEATURES}
SELECT {sq.FEATURE_COLUMNS} FROM features"""

TEAM_PLAYER_FEATURES_DEDUP_SQL = f"""WITH
first_teams AS (
  SELECT * FROM team_messages
  QUALIFY row_number() OVER (PARTITION BY topic, value ORDER BY "partition", "offset") = 1
),
first_players AS (
  SELECT * FROM player_messages
  QUALIFY row_number() OVER (PARTITION BY topic, value ORDER BY "partition", "offset") = 1
),
{sq.decoded_teams('first_teams')}, {sq.decoded_players('first_players')},
features AS ({sq.features_from('decoded_teams', 'decoded_players')})
SELECT {sq.FEATURE_COLUMNS} FROM features"""

_PAIRS = f"""{sq.FEATURES},
pairs AS (
  SELECT player_partition, player_offset, count(*) AS pairs,
         min(team_offset) AS first_team_offset, max(team_offset) AS last_team_offset
  FROM features GROUP BY player_partition, player_offset
)"""

UNMATCHED_PLAYER_MESSAGES_SQL = f"""WITH {_PAIRS},
lost AS (
  SELECT p.* FROM decoded_players p
  WHERE NOT EXISTS (SELECT 1 FROM pairs m
                    WHERE m.player_partition = p."partition" AND m.player_offset = p."offset")
)
SELECT l."partition", l."offset", l.team, l.player, l.player_ts,
       CASE WHEN l.team IS NULL THEN 'null_team'
            WHEN l.player_ts IS NULL THEN 'null_time'
            WHEN NOT EXISTS (SELECT 1 FROM decoded_teams t
                             WHERE t.team = l.team AND t.team_ts IS NOT NULL) THEN 'unknown_team'
            WHEN EXISTS (SELECT 1 FROM decoded_teams t
                         WHERE t.team = l.team AND t.team_ts > l.player_ts
                           AND t.team_ts <= l.player_ts + INTERVAL 10 SECOND) THEN 'before_team'
            ELSE 'after_window' END AS reason
FROM lost l"""

JOIN_LOSS_BY_TEAM_SQL = f"""WITH {_PAIRS},
per_record AS (
  SELECT p.team, coalesce(m.pairs, 0) AS pairs FROM decoded_players p
  LEFT JOIN pairs m ON m.player_partition = p."partition" AND m.player_offset = p."offset"
  WHERE p.team IS NOT NULL
)
SELECT team, count(*) AS player_records, count(*) FILTER (WHERE pairs > 0) AS matched,
       count(*) FILTER (WHERE pairs = 0) AS unmatched, CAST(sum(pairs) AS BIGINT) AS joined_rows
FROM per_record GROUP BY team"""

MULTI_MATCH_PLAYER_ROWS_SQL = f"""WITH {_PAIRS}
SELECT p."partition", p."offset", p.team, p.player, m.pairs AS matches,
       m.first_team_offset, m.last_team_offset
FROM decoded_players p JOIN pairs m
  ON m.player_partition = p."partition" AND m.player_offset = p."offset"
WHERE m.pairs >= 2"""
