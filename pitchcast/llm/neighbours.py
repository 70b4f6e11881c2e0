"""Nearest neighbours by searching pruned directed graphs.

Vectors are dealt into shards of about ``SHARD_VECTORS`` by a hash, and each shard gets a graph.
Vectors enter it in batches. A greedy search from the shard's centre proposes neighbours for
each; robust pruning then keeps the nearest and drops those that a kept one is clearly closer
to (by the factor ``SLACK``), so that the edges point in different directions. Edges are added
both ways and pruned again where a vector has too many.

A query walks each shard's graph with a beam of the ``BEAM`` best vectors so far. The results of
all shards are merged and ranked by Euclidean distance, computed in double precision. Queries
come in blocks, so a task holds one shard and one block.

Of equal vectors only the ``k + 1`` smallest ids are indexed, which is all that a ranking with
ties to smaller ids can return. Vectors that are null or zero, or that hold a null or a
component that is not finite, take no part. Vectors only meet others of their length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchcast.llm.tables import read_table, settled

EMBEDDINGS = "embeddings"
QUERY_STEP = 100
NEIGHBOURS = 10
SHARD_VECTORS = 4096
QUERY_BLOCK = 1024
DEGREE, BEAM, SLACK = 32, 96, 1.2
_STEP = 4
_BATCH = 512


def _search(vectors: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray,
            beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``beam`` vectors found for each query, nearest first; -1 where there are none."""
    count, sizes = len(queries), (vectors ** 2).sum(axis=1)
    rows = np.arange(count)[:, None]
    ids = np.full((count, beam), -1)
    far = np.full((count, beam), np.inf, np.float32)
    ids[:, 0] = start
    far[:, 0] = sizes[start] - 2 * queries @ vectors[start]
    done = np.zeros((count, beam), bool)
    seen = np.zeros((count, len(vectors) + 1), bool)  # the last column is for absent neighbours
    seen[:, [start, -1]] = True
    while True:
        open_far = np.where(done, np.inf, far)
        pick = np.argsort(open_far, axis=1)[:, :_STEP]
        live = np.isfinite(open_far[rows, pick])
        if not live.any():
            return ids, far
        done[rows, pick] = True
        near = np.where(live[:, :, None], graph[ids[rows, pick]], -1).reshape(count, -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[rows, near]] = -1
        seen[rows, near] = True
        distance = sizes[near] - 2 * np.einsum("qd,qnd->qn", queries, vectors[near], optimize=True)
        distance[near < 0] = np.inf
        all_far = np.concatenate([far, distance], axis=1)
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far = all_far[rows, best]
        ids = np.concatenate([ids, near], axis=1)[rows, best]
        done = np.concatenate([done, np.zeros_like(near, bool)], axis=1)[rows, best]


def _prune(vectors: np.ndarray, points: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours for each point out of ``near`` (-1: none)."""
    near = np.where(near == points[:, None], -1, near)
    found = vectors[near]
    sizes = (found ** 2).sum(axis=2)
    between = sizes[:, :, None] + sizes[:, None, :] - 2 * found @ found.transpose(0, 2, 1)
    own = ((found - vectors[points][:, None, :]) ** 2).sum(axis=2)
    own[near < 0] = np.inf
    rows, kept = np.arange(len(points)), np.full((len(points), DEGREE), -1)
    for i in range(DEGREE):
        best = own.argmin(axis=1)
        live = np.isfinite(own[rows, best])
        if not live.any():
            break
        kept[live, i] = near[rows, best][live]
        own[SLACK ** 2 * between[rows, best] <= own] = np.inf
        own[rows, best] = np.inf
    return kept


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Each vector's neighbours, padded with -1, and the vector where searches start."""
    start = int(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin())
    order = np.concatenate([[start], np.delete(np.arange(len(vectors)), start)])
    graph = np.full((len(vectors), DEGREE), -1)
    at = 1
    while at < len(order):
        batch = order[at:at + min(_BATCH, at)]
        at += len(batch)
        near, _ = _search(vectors, graph, start, vectors[batch], BEAM)
        graph[batch] = _prune(vectors, batch, near)
        ends, begins = graph[batch].ravel(), np.repeat(batch, DEGREE)
        ends, begins = ends[ends >= 0], begins[ends >= 0]
        turn = np.argsort(ends, kind="stable")
        ends, begins = ends[turn], begins[turn]
        targets, first, times = np.unique(ends, return_index=True, return_counts=True)
        # A vector that many new ones point to is pruned as often as it takes to see them all.
        for part in range(0, int(times.max(initial=0)), DEGREE):
            open_targets = times > part
            places = first[open_targets, None] + part + np.arange(DEGREE)
            valid = part + np.arange(DEGREE) < times[open_targets, None]
            new = np.where(valid, begins[np.minimum(places, len(begins) - 1)], -1)
            targets_now = targets[open_targets]
            graph[targets_now] = _prune(vectors, targets_now,
                                        np.concatenate([graph[targets_now], new], axis=1))
    return _connected(vectors, graph, start), start


def _connected(vectors: np.ndarray, graph: np.ndarray, start: int) -> np.ndarray:
    """The graph with one more edge for some vectors, so that each can be reached from ``start``.

    Pruning may drop all edges to a vector. It then gets one from the nearest vector that can be
    reached and has not given its additional edge away; a vector just linked always has its own.
    """
    reached, links = np.zeros(len(vectors), bool), np.full(len(vectors), -1)
    new = np.array([start])
    while True:
        while len(new):
            reached[new] = True
            near = np.unique(graph[new])
            new = near[(near >= 0) & ~reached[near]]
        lost = np.flatnonzero(~reached)
        if not len(lost):
            return np.column_stack([graph, links])
        free = np.flatnonzero(reached & (links < 0))
        far = ((vectors[free] - vectors[lost[0]]) ** 2).sum(axis=1)
        links[free[far.argmin()]] = lost[0]
        new = lost[:1]


def _valid(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _index_shard(shard: pd.DataFrame) -> pd.DataFrame:
    rows = shard.sort_values("id")
    all_vectors = np.stack(rows["vector"].to_numpy()).astype("<f8")
    vectors, copy_of = np.unique(all_vectors, axis=0, return_inverse=True)
    graph, start = build_graph(vectors.astype(np.float32))
    return pd.DataFrame({
        "shard": shard["shard"].iloc[:1], "size": shard["size"].iloc[:1], "start": [start],
        "ids": [rows["id"].to_numpy("<i8").tobytes()], "vectors": [vectors.tobytes()],
        "copy_of": [copy_of.ravel().astype("<i4").tobytes()], "graph": [graph.astype("<i4").tobytes()]})


def index_vectors(vectors: DataFrame, copies: int) -> DataFrame:
    """One row per shard with its ids, vectors and graph. ``vectors``: ``id`` and ``vector``."""
    equal = Window.partitionBy("vector").orderBy("id")
    known = settled(vectors.withColumn("copy", F.row_number().over(equal)).where(
        F.col("copy") <= copies).drop("copy"))
    shards = known.count() // SHARD_VECTORS + 1
    dealt = known.select("id", "vector", F.size("vector").alias("size"),
                         F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"))
    return dealt.groupBy("shard", "size").applyInPandas(
        _index_shard, "shard long, size int, start int, ids binary, vectors binary, "
                      "copy_of binary, graph binary")


def nearest(index: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id`` and ``score`` of the ``k`` nearest vectors found
    for each query, other than the one of the query's own id."""

    def search(pair: pd.DataFrame) -> pd.DataFrame:
        row, size = pair.iloc[0], int(pair["size"].iloc[0])
        ids = np.frombuffer(row["ids"], "<i8")
        vectors = np.frombuffer(row["vectors"], "<f8").reshape(-1, size)
        graph = np.frombuffer(row["graph"], "<i4").reshape(len(vectors), -1)
        copy_of = np.frombuffer(row["copy_of"], "<i4")
        wanted = np.stack(row["query_vectors"]).astype("<f8")
        found, _ = _search(vectors.astype(np.float32), graph, int(row["start"]),
                           wanted.astype(np.float32), max(BEAM, k + 1))
        by_copy = np.argsort(copy_of, kind="stable")
        first = np.searchsorted(copy_of[by_copy], np.arange(len(vectors) + 1))
        out = []
        for query, vector, near in zip(row["query_ids"], wanted, found):
            near = near[near >= 0]
            scores = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
            times = first[near + 1] - first[near]
            own = np.concatenate([ids[by_copy[first[n]:first[n + 1]]] for n in near])
            part = pd.DataFrame({"query_id": query, "id": own, "score": np.repeat(scores, times)})
            out.append(part[part["id"] != query].sort_values(["score", "id"]).head(k))
        return pd.concat(out)

    count = queries.count() // QUERY_BLOCK + 1
    blocks = queries.groupBy(F.size("vector").alias("size"),
                             F.pmod(F.xxhash64("id"), F.lit(count)).alias("block")).agg(
        F.collect_list("id").alias("query_ids"), F.collect_list("vector").alias("query_vectors"))
    # Joined by block as well, as all vectors may have one size.
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    found = index.withColumn("block", every).join(blocks, ["size", "block"]).groupBy("shard", "size", "block").applyInPandas(
        search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def neighbours_of_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings for each one whose id is divisible by 100."""
    rows = read_table(spark, folder, EMBEDDINGS).select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector")).where(_valid(F.col("vector")))
    found = nearest(index_vectors(rows, NEIGHBOURS + 1), rows.where(F.col("id") % QUERY_STEP == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
