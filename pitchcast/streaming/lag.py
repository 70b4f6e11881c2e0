"""Hourly delivery lag per topic, kept current while the topics stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchcast.plans.messages import hourly_lag, lag_rows
from pitchcast.session import run_dir
from pitchcast.streaming.features import table_streams
from pitchcast.streaming.runner import drain


def message_lag_by_hour_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly lag table, rebuilt from the running aggregate after each micro-batch.

    State is one row per topic and hour, so the complete result stays small;
    each micro-batch overwrites the stored table with it. Over the whole input
    it equals the batch job.
    """
    base = run_dir(spark, "lag_stream")
    teams, players = table_streams(spark, folder)
    counts = hourly_lag(lag_rows(teams).unionByName(lag_rows(players)))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(base + "/table")

    drain(counts, base + "/checkpoint", output_mode="complete", foreach_batch=store)
    return spark.read.parquet(base + "/table")
