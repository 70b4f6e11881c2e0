"""Periodic runs against a plain test of every period."""

import hashlib
import random

import numpy as np

from pitchcast.llm import periods


def brute(words):
    """Every maximal stretch of each period; the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(12, 2 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up_words(rng, size, letters):
    words = []
    while len(words) < size:
        part = [rng.randrange(letters) for _ in range(rng.randint(1, 40))]
        words += (part * rng.randint(1, 6))[:rng.randint(1, 200)]
    return words[:size]


def test_finds_every_run():
    rng = random.Random(4)
    for turn in range(400):
        words = made_up_words(rng, rng.randint(1, 300), rng.choice([1, 2, 2, 3, 30]))
        found = periods.find_runs(np.array(words, np.int64))
        assert [tuple(r) for r in found.tolist()] == brute(words), words


def test_next_occurrence():
    rng = np.random.default_rng(1)
    values = rng.permutation(200)
    tree = periods.WaveletTree(values, 400)
    low = rng.integers(0, 200, 500)
    high = np.minimum(low + rng.integers(0, 60, 500), 200)
    least = rng.integers(0, 220, 500)
    want = [min((v for v in values[a:b] if v >= x), default=-1) for a, b, x in zip(low, high, least)]
    assert tree.successor(low, high, least).tolist() == want


def test_digests_of_texts(spark, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(f"w{w}" for w in made_up_words(rng, rng.randint(1, 400), 3)) for _ in range(40)]
    texts += ["", None, " \n", "a b \x1c" * 30, "é\t" * 12, "é " * 11, "x\x00 x " * 20]
    rows = [(i if i else None, t, "w", 1) for i, t in enumerate(texts + texts[:3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, collapsed string, runs int")
    found = periods.run_digests(docs).collect()

    def want(number, text):
        words = (text or "").encode().split()
        runs = brute(words)
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in sorted(runs, key=lambda r: (r[0], r[2])))
        return (number, len(runs), *best, best[1] and 1000 * best[1] // best[2],
                hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())

    assert sorted(map(repr, map(tuple, found))) == sorted(repr(want(i, t)) for i, t, *_ in rows)
    assert periods.run_digests(docs.limit(0)).count() == 0
