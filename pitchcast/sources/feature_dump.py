"""Feature rows dumped as JSON lines by earlier serving runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field types as schema inference gives them for the dump: counts as 64-bit
# integers, timestamps left as text.
DUMP_SCHEMA = T.StructType([
    T.StructField("Squadra", T.StringType()),
    T.StructField("PG", T.LongType()),
    T.StructField("squadreTimestamp", T.StringType()),
    T.StructField("Giocatore", T.StringType()),
    T.StructField("Ruolo", T.StringType()),
    T.StructField("SquadraGiocatori", T.StringType()),
    T.StructField("Reti", T.LongType()),
    T.StructField("Assist", T.LongType()),
    T.StructField("xG", T.DoubleType()),
    T.StructField("xAG", T.DoubleType()),
    T.StructField("giocatoriTimestamp", T.StringType()),
    T.StructField("xG_per_partita", T.DoubleType()),
    T.StructField("xAG_per_partita", T.DoubleType()),
])


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` to typed rows; an absent key gives null."""
    j = F.from_json(F.col("line"), DUMP_SCHEMA)
    return lines.select("file_name", "line_no",
                        *[j[f.name].alias(f.name) for f in DUMP_SCHEMA.fields])


def feature_names(dump: DataFrame, *keep: str) -> DataFrame:
    """Dump rows under the feature names the models use, after the columns ``keep``."""
    return dump.select(
        *keep,
        F.col("Squadra").alias("team"), F.col("PG").alias("played"),
        F.col("Giocatore").alias("player"), F.col("Ruolo").alias("role"),
        F.col("Reti").alias("goals"), F.col("Assist").alias("assists"),
        F.col("xG").alias("xg"), F.col("xAG").alias("xag"))


def english_features(dump: DataFrame) -> DataFrame:
    """Typed dump rows under the models' feature names, with the line they come from."""
    return feature_names(dump, "file_name", "line_no")
