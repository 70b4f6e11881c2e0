"""Blocked previous-row and running-maximum steps against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pitchcast.operators.sequences import previous_row, running_max_before


def test_previous_row_across_blocks(spark):
    random.seed(3)
    rows = [(random.choice("XY"), i, random.randint(0, 9)) for i in range(300)]
    random.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, t long, v int")
    got = {(r.k, r.t): (r.prev_t, r.prev_v) for r in
           previous_row(df, ["k"], ["t"], ["v"], block=F.floor(F.col("t") / 17)).collect()}
    for k in "XY":
        seq = sorted((t, v) for kk, t, v in rows if kk == k)
        for i, (t, v) in enumerate(seq):
            want = (seq[i - 1][0], seq[i - 1][1]) if i else (None, None)
            assert got[(k, t)] == want


def test_running_max_before(spark):
    random.seed(5)
    rows = [(i % 2, i, random.randint(0, 1000)) for i in range(500)]
    df = spark.createDataFrame(rows, "p int, o long, v long")
    got = {(r.p, r.o): r.seen_max for r in
           running_max_before(df, ["p"], "o", "v", block_size=7).collect()}
    for p in (0, 1):
        best = None
        for _, o, v in sorted(r for r in rows if r[0] == p):
            assert got[(p, o)] == best
            best = v if best is None else max(best, v)
