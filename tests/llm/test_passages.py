"""Removal of known passages against a plain search for every window."""

import random

import pytest

from pitchcast.llm import passages


def brute(rows, length):
    texts = [((i if i is not None else float("inf")), (t or "").encode()) for i, t in rows]
    out = []
    for own, text in texts:
        gone = [False] * len(text)
        earlier = {t[a:a + length] for i, t in texts if i < own
                   for a in range(len(t) - length + 1)}
        for a in range(len(text) - length + 1):
            if text[a:a + length] in earlier:
                gone[a:a + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((len(text), sum(gone), spans, bytes(c for c, g in zip(text, gone) if not g)))
    return out


def made_up_texts(seed):
    """Copies, cuts and joins of a few random texts, some over two letters only."""
    rng = random.Random(seed)
    base = ["".join(rng.choices("ab" if k % 3 == 0 else "abcdeé \n", k=rng.randint(40, 400)))
            for k in range(12)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(base)
            at = rng.randrange(len(source))
            parts.append(source[at:at + rng.randint(1, 150)])
        texts.append("".join(parts))
    return texts + ["a" * 200, "a" * 49, "a" * 50, "a" * 51, "ab" * 90, "", None]


@pytest.mark.parametrize("length", [16, 50])
def test_removes_what_a_plain_search_finds(spark, length):
    rows = list(enumerate(made_up_texts(length)))
    random.Random(1).shuffle(rows)
    rows += [(None, rows[0][1]), rows[1], rows[1], (5, "x" * 60), (5, "x" * 60 + "y")]
    docs = spark.createDataFrame([(i, t, "k", b"i") for i, t in rows],
                                 "doc_id long, text string, key string, id binary")
    found = passages.without_known_passages(docs.repartition(5), length=length).collect()
    want = [(i, *rest) for (i, _), rest in zip(rows, brute(rows, length))]
    assert sorted(map(repr, want)) == sorted(
        repr((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])))
        for r in found)


def test_long_texts_are_cut_into_pieces(spark, monkeypatch):
    monkeypatch.setattr(passages, "PIECE", 130)
    texts = [t for t in made_up_texts(3) if t]
    data = [t.encode() for t in texts]
    whole = {}
    for number, text in enumerate(data):
        for bytes_, bounds, parts in passages._pieces([text], 50):
            _, places, first, last = passages.anchors(bytes_, bounds, 50)
            for p, a, b in zip(places, first, last):
                part = max(k for k in range(len(parts)) if bounds[k][0] <= p)
                for start in range(a, b + 1):
                    at = start - bounds[part][0] + parts[part][1]
                    whole.setdefault(text[at:at + 50], set()).add(int(p) - start)
    windows = {t[a:a + 50] for t in data for a in range(len(t) - 49)}
    assert set(whole) == windows
    assert all(len(places) == 1 for places in whole.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert passages.without_known_passages(docs).count() == 0
