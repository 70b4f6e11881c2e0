"""Decode broker records of the club and player topics into typed snapshots.

Each record value is UTF-8 JSON. Fields are read with an all-text schema, so
keys are case-sensitive, unknown keys are ignored and a value that is not a JSON
object yields null text; coercion then applies the feed's defaults.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchcast.functions.coercion import guarded_float, guarded_int, iso_timestamp
from pitchcast.functions.records import END_MARK

TEAM_SCHEMA = T.StructType([
    T.StructField("Squadra", T.StringType()),
    T.StructField("PG", T.StringType()),
    T.StructField("@timestamp", T.StringType()),
])

PLAYER_SCHEMA = T.StructType([
    T.StructField("Giocatore", T.StringType()),
    T.StructField("Ruolo", T.StringType()),
    T.StructField("Squadra", T.StringType()),
    T.StructField("Reti", T.StringType()),
    T.StructField("Assist", T.StringType()),
    T.StructField("xG", T.StringType()),
    T.StructField("xAG", T.StringType()),
    T.StructField("@timestamp", T.StringType()),
])

PARSE_FAILURE_TAG = "_jsonparsefailure"
# Where a record stands in its topic.
POSITION = ["offset", "partition"]


def value_text(value: Column | str = "value") -> Column:
    """Broker value bytes as text."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def fields(schema: T.StructType, value: Column | str = "value") -> Column:
    """Parse a record value into the given all-text struct; null unless it is one JSON object.

    As with feed lines, the value is parsed in an array before a mark, here a record that has
    it in the schema's first field, so text after the object does not go unnoticed.
    """
    first = schema.fieldNames()[0]
    mark = json.dumps({first: END_MARK}, ensure_ascii=False)
    wrapped = F.concat(F.lit("["), value_text(value), F.lit(f",{mark}]"))
    parsed = F.from_json(wrapped, T.ArrayType(schema))
    return F.transform(F.array(parsed), lambda a: F.when(
        (F.size(a) == 2) & (F.get(a, F.lit(1)).getField(first) == END_MARK),
        F.get(a, F.lit(0))))[0]


def text_fields(records: DataFrame, schema: T.StructType, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus the value parsed once into the all-text ``schema``
    as ``_f0``, ``_f1``, ... in field order.

    The parse sits in a one-row generator. Without it the optimizer copies the
    parse into filters it pushes below (such as the not-null tests a join
    infers on club name and time) and parses each value several times.
    """
    parsed = records.select(*keep, F.explode(F.array(fields(schema))).alias("_j"))
    return parsed.select(*keep, *[F.col("_j")[f.name].alias(f"_f{i}")
                                  for i, f in enumerate(schema.fields)])


def _decoded(records: DataFrame, schema: T.StructType, keep: Sequence[str],
             more: Sequence[str]) -> DataFrame:
    """``keep`` columns, the schema's texts as ``_f0`` and so on, and the texts of the further
    JSON fields ``more`` under their names."""
    full = T.StructType(schema.fields + [T.StructField(name, T.StringType()) for name in more])
    first = len(schema.fields)
    return text_fields(records, full, keep).withColumnsRenamed(
        {f"_f{first + i}": name for i, name in enumerate(more)})


def decode_team_records(records: DataFrame, keep: Sequence[str] = POSITION,
                        more: Sequence[str] = ()) -> DataFrame:
    """Club records to ``team, played, team_ts``, after the record columns ``keep`` and before
    the texts of the further JSON fields ``more``."""
    t = _decoded(records, TEAM_SCHEMA, keep, more)
    return t.select(
        *keep,
        F.col("_f0").alias("team"),
        guarded_int("_f1").alias("played"),
        iso_timestamp("_f2").alias("team_ts"),
        *more,
    )


def decode_player_records(records: DataFrame, keep: Sequence[str] = POSITION,
                          more: Sequence[str] = ()) -> DataFrame:
    """Player records to typed snapshots; the player's own PG is ignored. ``keep`` and ``more``
    are as for club records."""
    t = _decoded(records, PLAYER_SCHEMA, keep, more)
    return t.select(
        *keep,
        F.col("_f0").alias("player"),
        F.col("_f1").alias("role"),
        F.col("_f2").alias("team"),
        guarded_int("_f3").alias("goals"),
        guarded_int("_f4").alias("assists"),
        guarded_float("_f5").alias("xg"),
        guarded_float("_f6").alias("xag"),
        iso_timestamp("_f7").alias("player_ts"),
        *more,
    )
