"""Exact medians per group against brute force, and the leaderboard rule."""

from __future__ import annotations

import math
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from pitchcast.operators.leaderboard import leaderboard
from pitchcast.operators.medians import _UPPER_MIDDLE, approx_medians, exact_medians


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
                          st.one_of(st.none(), st.integers(-50, 50).map(float)),
                          st.one_of(st.none(), st.floats(-1e6, 1e6))),
                min_size=1, max_size=200),
       st.integers(1, 9))
def test_exact_medians_match_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, a double, b double").repartition(parts)
    got = {r.g: (r.ma, r.mb, r.na) for r in
           exact_medians(df, ["g"], {"ma": "a", "mb": "b"}, counts={"na": "ma"}).collect()}
    groups = {g for g, a, b in rows if a is not None or b is not None}
    assert set(got) == groups
    for g in groups:
        a = [x for k, x, _ in rows if k == g and x is not None]
        b = [y for k, _, y in rows if k == g and y is not None]
        want = (statistics.median(a) if a else None, statistics.median(b) if b else None, len(a))
        assert got[g][2] == want[2]
        for x, y in zip(got[g][:2], want[:2]):
            assert (x is None and y is None) or abs(x - y) <= 1e-9 * max(1.0, abs(y))


def test_global_median_and_empty_input(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 1, 4, 2]], "v double")
    assert exact_medians(df, [], {"m": "v"}).first().m == 3.0
    assert exact_medians(df.where("v > 10"), [], {"m": "v"}).count() == 0


def test_equals_the_built_in_median_bit_for_bit(spark):
    import random
    random.seed(11)
    rows = [(random.choice("abc"), random.random() * 100) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double")
    ranked = {r.g: r.m for r in exact_medians(df, ["g"], {"m": "v"}).collect()}
    plain = {r.g: r.m for r in df.groupBy("g").agg(F.median("v").alias("m")).collect()}
    assert ranked == plain


def _docs(spark):
    rows = [("A", 10.0, 1), ("A", 20.0, 2), ("B", 12.0, 3), ("B", None, 4), ("C", 12.0, 5),
            ("D", 1.0, 6), ("D", 2.0, 7), ("D", 3.0, 8), (None, 99.0, 9)]
    return spark.createDataFrame(rows, "name string, pred double, actual long")


def test_leaderboard_other_is_median_of_rows(spark):
    got = leaderboard(_docs(spark), "name", "pred", "actual", k=2).collect()
    top = [(r["rank"], r.player, r.median_predicted) for r in got if not r.is_other]
    other = [r for r in got if r.is_other]
    assert top == [(1, "A", 15.0), (2, "B", 12.0)]
    assert len(other) == 1 and other[0].median_predicted == 2.5 and other[0].player is None
    assert other[0].median_actual == 6.5


def test_leaderboard_without_rest_has_no_other_row(spark):
    got = leaderboard(_docs(spark), "name", "pred", "actual", k=4).collect()
    assert len(got) == 4 and not any(r.is_other for r in got)


def test_player_named_other_is_ordinary(spark):
    df = spark.createDataFrame([("Other", 5.0, 1), ("X", 1.0, 1)], "name string, pred double, actual long")
    got = leaderboard(df, "name", "pred", "actual", k=1).collect()
    assert [(r.player, r.is_other) for r in got] == [("Other", False), (None, True)]


def test_approx_median_is_an_element_near_the_middle(spark):
    values = [float(v) for v in range(1, 1002)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    m = approx_medians(df, ["g"], {"m": "v"}).first().m
    assert values[int(0.49 * 1001) - 1] <= m <= values[int(0.51 * 1001)]


def test_upper_middle_rank_does_not_depend_on_the_group_size():
    for size in [2, 3, 10, 1001, 10**7, 10**8 + 2, 10**12 + 1, 10**14]:
        assert math.ceil(_UPPER_MIDDLE * size) == size // 2 + 1
