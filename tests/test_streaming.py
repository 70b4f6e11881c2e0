"""Streaming jobs over record files arriving in turns."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from pitchcast.streaming.features import stream_features
from pitchcast.streaming.runner import drain


def _scratch(spark) -> str:
    return f"{spark.conf.get('spark.checkpoint.dir')}/stream-{uuid.uuid4().hex}"


def _team(offset, ts):
    return offset, ts, {"Squadra": "North", "PG": 5, "@timestamp": ts.isoformat() + "Z"}


def _player(offset, ts, name):
    return offset, ts, {"Giocatore": name, "Squadra": "North", "Reti": 1, "Assist": 0,
                        "xG": 0.5, "xAG": 0.1, "@timestamp": ts.isoformat() + "Z"}


def test_join_state_is_evicted_behind_the_watermark(spark, small_dir):
    from pitchcast.streaming.features import table_streams
    base = _scratch(spark)
    query = drain(stream_features(*table_streams(spark, small_dir)), base + "/checkpoint",
                  base + "/out")
    read = sum(p["numInputRows"] for p in query.recentProgress)
    kept = sum(op["numRowsTotal"] for op in query.lastProgress["stateOperators"])
    # Only rows within 30 minutes of the latest ingest times stay in the join state.
    assert read > 0 and kept < 0.2 * read


def test_streams_follow_tables_stored_as_folders(spark, small_dir):
    from pitchcast import catalog
    from pitchcast.plans.features import features
    from pitchcast.streaming.features import team_player_features_stream
    folder = _scratch(spark)
    for name in (catalog.TEAM_MESSAGES, catalog.PLAYER_MESSAGES):
        catalog.load(spark, small_dir, name).repartition(3).write.parquet(
            catalog.table_path(folder, name))
    assert catalog.stream_location(spark, small_dir, catalog.TEAM_MESSAGES)[1] is not None
    assert catalog.stream_location(spark, folder, catalog.TEAM_MESSAGES)[1] is None
    streamed = team_player_features_stream(spark, folder)
    assert sorted(streamed.collect()) == sorted(features(spark, small_dir).collect())
