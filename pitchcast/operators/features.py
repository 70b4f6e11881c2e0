"""Feature rows: decoded club and player snapshots joined within the interval."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.rates import per_match_rate
from pitchcast.operators.interval_join import interval_join

JOIN_WITHIN_SECONDS = 10

FEATURE_COLUMNS = [
    "team_offset", "player_offset", "team", "played", "team_ts", "player",
    "role", "goals", "assists", "xg", "xag", "player_ts", "xg_per_match",
    "xag_per_match",
]


def join_features(teams: DataFrame, players: DataFrame,
                  within_seconds: int = JOIN_WITHIN_SECONDS,
                  keep_partitions: bool = False, keep_arrival: bool = False) -> DataFrame:
    """Join decoded club rows to decoded player rows and add per-match rates.

    Not an as-of join: a player row within range of two club rows gives two
    rows. ``played`` comes from the club row, so rates are per club match.
    With ``keep_partitions`` the topic partitions of both records are kept as
    ``team_partition`` and ``player_partition``. With ``keep_arrival``, ``arrived_at`` is when
    the later of both records reached the broker (their ``timestamp``).
    """
    def arrival(side: str) -> list[Column]:
        return [F.col("timestamp").alias(f"_{side}_arrived")] if keep_arrival else []

    t = teams.select(
        *arrival("team"),
        F.col("offset").alias("team_offset"), F.col("partition").alias("team_partition"),
        F.col("team"), F.col("played"), F.col("team_ts"))
    p = players.select(
        *arrival("player"),
        F.col("offset").alias("player_offset"), F.col("partition").alias("player_partition"),
        F.col("team").alias("player_team"),
        "player", "role", "goals", "assists", "xg", "xag", "player_ts")
    joined = interval_join(t, p, "team", "player_team", "team_ts", "player_ts",
                           within_seconds)
    extra = ["team_partition", "player_partition"] if keep_partitions else []
    if keep_arrival:
        extra.append(F.greatest("_team_arrived", "_player_arrived").alias("arrived_at"))
    return joined.select(
        "team_offset", "player_offset", "team", "played", "team_ts", "player",
        "role", "goals", "assists", "xg", "xag", "player_ts",
        per_match_rate("xg", "played").alias("xg_per_match"),
        per_match_rate("xag", "played").alias("xag_per_match"),
        *extra,
    )


def to_dump_format(features: DataFrame) -> DataFrame:
    """Feature rows under the field names the training files use."""
    return features.select(
        F.col("team").alias("Squadra"), F.col("played").alias("PG"),
        F.col("team_ts").alias("squadreTimestamp"), F.col("player").alias("Giocatore"),
        F.col("role").alias("Ruolo"), F.col("team").alias("SquadraGiocatori"),
        F.col("goals").alias("Reti"), F.col("assists").alias("Assist"),
        F.col("xg").alias("xG"), F.col("xag").alias("xAG"),
        F.col("player_ts").alias("giocatoriTimestamp"),
        F.col("xg_per_match").alias("xG_per_partita"),
        F.col("xag_per_match").alias("xAG_per_partita"),
        "team_offset", "player_offset")
