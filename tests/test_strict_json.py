"""One JSON object per line or value, and nothing else."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitchcast.functions.records import expand_message, strict_object
from pitchcast.operators.decode import decode_team_records
from pitchcast.operators.models import exclusion_reason
from pitchcast.functions.rates import GOALS

CLUB = '{"Squadra":"N","PG":3}'


@pytest.mark.parametrize("text, accepted", [
    (CLUB, True), (CLUB + "\r", True), (CLUB + "\t\n", True), ("  " + CLUB, True),
    (CLUB + CLUB, False), (CLUB + " trailing", False), (CLUB + "," + CLUB, False),
    ("[" + CLUB + "]", False), ("3", False), ("", False), ("null", False), (CLUB[:-1], False),
    (CLUB + ',"#end"', False), (None, False)])
def test_only_one_object_is_accepted(spark, text, accepted):
    df = spark.createDataFrame([(0, 0, text)], "offset long, partition int, text string")
    assert df.select(strict_object("text").isNotNull()).first()[0] is accepted
    row = decode_team_records(df.withColumn("value", F.col("text").cast("binary"))).first()
    assert (row["team"], row["played"]) == (("N", 3) if accepted else (None, 0))


def test_not_a_number_is_no_feed_record_but_decodes_to_the_default(spark):
    df = spark.createDataFrame([(0, 0, '{"Squadra":"N","PG":NaN}')],
                               "offset long, partition int, text string")
    assert df.select(strict_object("text").isNull()).first()[0]
    row = decode_team_records(df.withColumn("value", F.col("text").cast("binary"))).first()
    assert (row["team"], row["played"]) == ("N", 0)


def test_message_with_a_line_break_is_merged(spark):
    df = spark.createDataFrame([('{"message": "{\\"Reti\\":2}\\n"}',)], "text string")
    merged = df.select(expand_message(strict_object("text")).alias("r"))
    assert merged.select(F.map_contains_key("r", F.lit("Reti"))).first()[0]


def test_rows_without_finite_inputs_are_not_fitted(spark):
    rows = [(1, 2, 3.0), (1, 2, float("nan")), (1, 2, float("inf")), (0, 2, 1.0), (None, 2, 1.0)]
    df = spark.createDataFrame(rows, "played int, goals long, xg double")
    assert [r[0] for r in df.select(exclusion_reason(GOALS)).collect()] == [
        None, "missing_expected", "missing_expected", "zero_played", "missing_played"]
