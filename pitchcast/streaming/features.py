"""The club/player feature join as a stream, and hourly counts over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast import catalog
from pitchcast.operators import decode
from pitchcast.operators.features import FEATURE_COLUMNS, join_features
from pitchcast.session import run_dir
from pitchcast.sources.topics import topic_stream
from pitchcast.streaming.runner import drain

WATERMARK_DELAY = "30 minutes"


def topic_streams(spark: SparkSession, folder: str, team_glob: str | None = None,
                  player_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Club and player record streams from a folder of record files."""
    teams = topic_stream(spark, folder, team_glob, max_files_per_trigger)
    players = topic_stream(spark, folder, player_glob, max_files_per_trigger)
    return teams, players


def stream_features(team_records: DataFrame, player_records: DataFrame,
                    delay: str = WATERMARK_DELAY) -> DataFrame:
    """Decoded, watermarked club and player streams joined within 10 s.

    Each side's watermark trails its largest ingest time by ``delay``; the
    interval condition on the two event-time columns lets Spark drop join
    state that no future row can match.
    """
    teams = (decode.decode_team_records(team_records)
             .where(F.col("team_ts").isNotNull()).withWatermark("team_ts", delay))
    players = (decode.decode_player_records(player_records)
               .where(F.col("player_ts").isNotNull()).withWatermark("player_ts", delay))
    return join_features(teams, players)


def table_streams(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Club and player record streams over the two topic tables in ``folder``."""
    team_path, team_glob = catalog.stream_location(spark, folder, catalog.TEAM_MESSAGES)
    player_path, player_glob = catalog.stream_location(spark, folder, catalog.PLAYER_MESSAGES)
    return topic_stream(spark, team_path, team_glob), topic_stream(spark, player_path, player_glob)


def team_player_features_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The feature join run as a stream; appended rows read back when drained."""
    base = run_dir(spark, "features_stream")
    joined = stream_features(*table_streams(spark, folder))
    drain(joined, base + "/checkpoint", base + "/rows")
    return spark.read.parquet(base + "/rows").select(*FEATURE_COLUMNS)


def hourly_feature_counts(features: DataFrame) -> DataFrame:
    """Joined rows and distinct players per club and hour of ``team_ts``.

    A window is appended once, after the watermark passes its end; the set of
    players kept per window is bounded by a club's roster.
    """
    return (features.groupBy("team", F.window("team_ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.size(F.collect_set("player")).cast("long").alias("players"))
            .select("team", F.col("w.start").alias("window_start"), "rows", "players"))


def feature_counts_by_hour_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly feature counts per club, emitted as windows close."""
    base = run_dir(spark, "feature_counts_stream")
    counts = hourly_feature_counts(stream_features(*table_streams(spark, folder)))
    drain(counts, base + "/checkpoint", base + "/rows")
    return spark.read.parquet(base + "/rows")
