"""Vectors, pages and conversations against brute force."""

import base64
import gzip
import hashlib
import re

import numpy as np

from pitchcast.llm import conversations, neighbours, warc


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:130] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    known = spark.createDataFrame(rows, "id long, vector array<float>")
    odd = spark.createDataFrame([(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16),
                                 (9003, [None] * 16)], known.schema)
    valid = known.union(odd).where(neighbours._valid(known["vector"]))
    index = neighbours.index_vectors(valid, 11)
    found = neighbours.nearest(index, valid.where("id % 100 = 0")).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        far = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        best = np.lexsort((np.arange(len(far)), far))[:10]
        hits += len(set(best) & set(own.id))
        assert np.allclose(own.sort_values("rank").score, np.sort(far[own.id]))
    assert found.query_id.nunique() == 15 and hits >= 0.9 * 150
    first = found[found.query_id == 0].sort_values("rank")
    assert first.id.tolist() == list(range(100, 110))


def test_every_vector_can_be_reached():
    rng = np.random.default_rng(6)
    for turn in range(300):
        size = int(rng.integers(1, 90))
        centres = rng.normal(size=(3, 8)) * 10
        vectors = centres[rng.integers(0, 3, size)] + rng.normal(size=(size, 8)) * 0.01 ** (turn % 3)
        vectors = np.unique(vectors, axis=0).astype(np.float32)
        graph, start = neighbours.build_graph(vectors)
        ids, _ = neighbours._search(vectors, graph, start, vectors[:2], neighbours.BEAM)
        assert all(set(row) - {-1} == set(range(len(vectors))) for row in ids)


def test_neighbour_search_spreads_over_query_blocks(spark, monkeypatch):
    rows = [(i, [float(i), 1.0]) for i in range(60)]
    known = spark.createDataFrame(rows, "id long, vector array<float>")
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 7)
    found = neighbours.nearest(neighbours.index_vectors(known, 2), known, 1)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join Inner, .*block#\d+L? = block#\d+", plan)
    assert sorted(r["query_id"] for r in found.collect()) == list(range(60))


def test_archive_round_trip(spark, tmp_path):
    # Made up for the test, with the marks that separate records inside a payload.
    pages = [(3, "http://a/\n", "same"), (1, None, "same"), (2, "u", None), (4, "u", ""),
             (5, "u", "é\r\n\r\nWARC/1.1\r\n" * 2000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = str(tmp_path / "archive")
    warc.write_archive(table, path)
    stored = {r["page_id"]: r for r in warc.open_archive(spark, path).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in stored.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("revisit", 2),
        5: ("response", None)}
    for i, _, html in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (stored[i]["payload_bytes"], stored[i]["payload_digest"]) == (len(payload), digest)
        if stored[i]["record_type"] == "response":
            assert bytes(stored[i]["payload"]) == payload
    heads = warc.open_archive(spark, path, payload=False).where("record_type = 'revisit'")
    assert {r["page_id"] for r in heads.collect()} == {3, 4}
    files = list((tmp_path / "archive").glob("*.warc.gz"))
    assert b"".join(gzip.decompress(f.read_bytes()) for f in files).count(b"WARC-Type") == 5


def test_only_the_longest_states_stay(spark):
    # Made-up chat turns.
    talk = [(0, "user", "hi"), (1, "assistant", "hello"), (2, "user", None)]
    rows = [(c, *turn) for c, size in ((1, 1), (2, 2), (3, 3), (4, 3)) for turn in talk[:size]]
    rows += [(5, 0, "user", "other"), (5, 0, "user", "other"), (None, 0, "user", "hi"),
             (6, None, "user", "hi"), (7, 0, "user", "hi"), (7, 1, "assistant", "bye")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = conversations.format_conversations(turns).collect()
    assert sorted((r["conv_id"], r["turn"] or 0) for r in found) == [
        (3, 0), (3, 1), (3, 2), (5, 0), (6, 0), (7, 0), (7, 1)]
    text = "".join(r["rendered"] for r in sorted(found, key=lambda r: r["turn"] or 0)
                   if r["conv_id"] == 7)
    assert text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nbye<|im_end|>\n"
    assert conversations.format_conversations(turns.where("false")).count() == 0
