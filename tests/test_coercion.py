"""Text coercion, timestamps, record decoding, rates and labels on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchcast.functions.coercion import guarded_float, guarded_int, iso_timestamp
from pitchcast.functions.rates import per_match_rate, season_projection
from pitchcast.operators.decode import decode_player_records, decode_team_records

COUNTS = [
    ("12", 12, 12.0), ("007", 7, 7.0), ("25.0", 0, 25.0), ("0.1", 0, 0.1),
    ("99999999999", None, 99999999999.0), ("-3", 0, 0.0), ("+3", 0, 0.0), (" 3", 0, 0.0),
    (".5", 0, 0.0), ("5.", 0, 0.0), ("1,5", 0, 0.0), ("1.0E-5", 0, 0.0), ("Reti", 0, 0.0),
    ("", 0, 0.0), (None, 0, 0.0), ("3\n", 0, 0.0),
]


def test_guarded_numbers(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in COUNTS], "t string")
    got = df.select("t", guarded_int("t").alias("i"), guarded_float("t").alias("f")).collect()
    assert [(r.t, r.i, r.f) for r in got] == COUNTS


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_coercion_never_raises(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(guarded_int("t"), guarded_float("t"), iso_timestamp("t")).collect()
    assert len(rows) == len(texts)


def test_iso_timestamps(spark):
    cases = [
        ("2026-10-04T18:00:03.123Z", dt.datetime(2026, 10, 4, 18, 0, 3, 123000)),
        ("2026-10-04 18:00:03", dt.datetime(2026, 10, 4, 18, 0, 3)),
        ("2026-10-04T18:00:03+02:00", dt.datetime(2026, 10, 4, 16, 0, 3)),
        ("1791234567890", None), ("n/d", None), ("2026", None), ("2026-10-04", None), (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(iso_timestamp("t")).collect()]
    assert got == [want for _, want in cases]


def _records(spark, values):
    rows = [(i, 0, v.encode() if v is not None else None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "offset long, partition int, value binary")


def test_decoding_follows_the_text_schema(spark):
    values = ['{"Squadra":"North","PG":25}', '{"Squadra":"North","PG":25.0}',
              '{"Squadra":"North","PG":"-"}', '{"squadra":"x","PG":1}', '{bad',
              '[{"Squadra":"x"}]', '{"Squadra":" North ","PG":99999999999,'
              '"@timestamp":"2026-10-04T18:00:03.123Z"}']
    got = decode_team_records(_records(spark, values)).orderBy("offset").collect()
    assert [(r.team, r.played) for r in got] == [
        ("North", 25), ("North", 0), ("North", 0), (None, 1), (None, 0), (None, 0),
        (" North ", None)]
    assert got[-1].team_ts == dt.datetime(2026, 10, 4, 18, 0, 3, 123000)


def test_player_decoding_fractions_and_nan(spark):
    values = ['{"Giocatore":"A","xG":7.5,"xAG":0.0001,"Reti":3.0,"Assist":"2"}',
              '{"Giocatore":"B","xG":NaN,"xAG":"7,5","Reti":null}',
              '{"Giocatore":"Giocatore","Reti":"Reti"}']
    got = decode_player_records(_records(spark, values)).orderBy("offset").collect()
    assert [(r.player, r.goals, r.assists, r.xg, r.xag) for r in got] == [
        ("A", 0, 2, 7.5, 0.0), ("B", 0, 0, 0.0, 0.0), ("Giocatore", 0, 0, 0.0, 0.0)]


@pytest.mark.parametrize("actual,expected,played,rate,label", [
    (10, 7.5, 25, 0.300000, 13.9), (10, 7.6, 38, 0.200000, 10.0),
    (10, 8.0, 40, 0.200000, 9.6), (1, 0.5, 0, 500000.0, None)])
def test_rates_and_labels(spark, actual, expected, played, rate, label):
    df = spark.createDataFrame([(actual, expected, played)], "a int, e double, p int")
    r = df.select(per_match_rate("e", "p").alias("rate"),
                  season_projection("a", "e", "p").alias("label")).first()
    assert round(r.rate, 6) == pytest.approx(rate)
    assert (r.label is None) if label is None else r.label == pytest.approx(label)
