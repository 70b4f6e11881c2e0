"""One growing set of training files that holds each feature row once.

Feature rows come from the live join of both topics and from earlier dumps, and both repeat them:
topics are replayed, jobs are restarted, dumps overlap. A row is appended only if no file holds an
equal one, so none of these changes the set. Each micro-batch has a folder of its own that is
overwritten if the batch runs again, and whose rows then do not count as known.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchcast.functions.coercion import iso_timestamp
from pitchcast.sources.feature_dump import DUMP_SCHEMA
from pitchcast.sources.files import if_written, ndjson_sink
from pitchcast.streaming.features import stream_features
from pitchcast.streaming.runner import drain

# The fields that make a feature row, by their names in the training files.
ROW_FIELDS = {"team": "Squadra", "played": "PG", "team_ts": "squadreTimestamp",
              "player": "Giocatore", "role": "Ruolo", "goals": "Reti", "assists": "Assist",
              "xg": "xG", "xag": "xAG", "player_ts": "giocatoriTimestamp"}
_TIMES = ("team_ts", "player_ts")
_COUNTS = ("played", "goals", "assists")


def feature_rows(dump: DataFrame, *keep: str) -> DataFrame:
    """Rows of training files or dumps as typed feature rows, before the columns ``keep``; other
    fields are left out."""
    return dump.select(*(
        (iso_timestamp(field) if name in _TIMES else F.col(field)).alias(name)
        for name, field in ROW_FIELDS.items()), *keep)


def stored_rows(spark: SparkSession, files: str) -> DataFrame | None:
    """All feature rows in the training files with the ``part`` that holds them, or None before
    the first."""
    schema = T.StructType([*DUMP_SCHEMA.fields, T.StructField("part", T.StringType())])
    dump = if_written(lambda: spark.read.schema(schema).json(files))
    return None if dump is None else feature_rows(dump, "part")


def matched(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """Join feature rows that are equal in all fields; null equals null."""
    left, right = rows.alias("l"), others.alias("r")
    return left.join(right, F.expr(" and ".join(f"l.{n} <=> r.{n}" for n in ROW_FIELDS)), how)


def append_new_rows(rows: DataFrame, files: str, part: str) -> None:
    """Write those of ``rows`` that no other part of the training files holds, each once, as
    ``part``."""
    rows = rows.select(*(F.col(name).cast("long").alias(name) if name in _COUNTS else name
                         for name in ROW_FIELDS)).distinct()
    known = stored_rows(rows.sparkSession, files)
    if known is not None:
        rows = matched(rows, known.where(F.col("part") != part), "left_anti")
    ndjson_sink(rows.withColumnsRenamed(ROW_FIELDS), f"{files}/part={part}")


def append_from_topics(team_records: DataFrame, player_records: DataFrame, files: str,
                       checkpoint: str) -> None:
    """Append the feature rows of both topic streams, as far as they have arrived. The same
    checkpoint resumes where it stopped; a new one reads everything again and adds nothing."""
    stream = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex
    drain(stream_features(team_records, player_records), checkpoint,
          foreach_batch=lambda batch, number: append_new_rows(batch, files, f"{stream}-{number}"))


def append_from_dump(dump: DataFrame, files: str) -> None:
    """Append the feature rows of a dump."""
    append_new_rows(feature_rows(dump), files, f"dump-{uuid.uuid4().hex}")
