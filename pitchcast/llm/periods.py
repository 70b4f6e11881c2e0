"""Stretches of text that repeat themselves, such as loops of generated text.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are the same) that is
at least two periods and ``SHORTEST`` words long, and that no neighbouring word extends. All runs
of all periods are found, each exactly once:

1. The words of some texts are ranked by what follows them, in a suffix array. On the way, each
   power of two gives the ranks of all blocks of that many words.
2. A run with period ``q`` holds a block of about half a period whose next copy lies ``q`` words on.
   So blocks of each size are looked up in the stretch behind them: a wavelet tree over the suffix
   array gives a block's next occurrence from a given place on. Occurrences close together form a
   progression, which needs two look-ups however many they are.
3. Each distance to an occurrence is a candidate period. The ranks tell how far it holds.

Words are runs of characters other than ASCII white space. Each text is judged alone, so the table
is read once and nothing is shuffled. A null text has no words. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORTEST = 12
# Words that are ranked together; a longer text is ranked alone.
CHUNK_WORDS = 1 << 17


def block_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """For each power of two, where the blocks of that many symbols start in the suffix array.
    Equal blocks have equal ranks. The last list ranks all suffixes; each ends with -1."""
    count = len(symbols)
    order = np.argsort(symbols, kind="stable")
    new = np.diff(symbols[order], prepend=-1) != 0
    rank = np.full(count + 1, -1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(count), 0))
    ranks, size = [rank], 1
    while True:
        sizes = np.bincount(rank[:-1], minlength=count)
        open_ = np.flatnonzero(sizes[rank[:-1]] > 1)
        if not len(open_):
            return ranks
        keys = rank[open_] * (count + 1) + rank[np.minimum(open_ + size, count)] + 1
        order = np.argsort(keys, kind="stable")
        open_, keys = open_[order], keys[order]
        at = np.arange(len(open_))
        group = np.maximum.accumulate(np.where(np.diff(rank[open_], prepend=-1) != 0, at, 0))
        within = np.maximum.accumulate(np.where(np.diff(keys, prepend=-1) != 0, at, 0))
        rank = rank.copy()
        rank[open_] += within - group
        ranks.append(rank)
        size *= 2


class WaveletTree:
    """Finds the next larger value in any range of a list of numbers from 0 to ``limit``."""

    def __init__(self, values: np.ndarray, limit: int):
        self.ones = []
        for bit in reversed(range(max(limit, 1).bit_length())):
            high = (values >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(high)]))
            values = np.concatenate([values[high == 0], values[high == 1]])

    def _step(self, ones: np.ndarray, low: np.ndarray, high: np.ndarray, up: np.ndarray):
        zeros = len(ones) - 1 - ones[-1]
        return (np.where(up, zeros + ones[low], low - ones[low]),
                np.where(up, zeros + ones[high], high - ones[high]))

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value of at least ``least`` in each range, or -1."""
        below, a, b = np.zeros(len(low), np.int64), low, high
        for level, ones in enumerate(self.ones):
            up = (least >> (len(self.ones) - 1 - level)) & 1 == 1
            below += np.where(up, (b - a) - (ones[b] - ones[a]), 0)
            a, b = self._step(ones, a, b, up)
        found = below < high - low
        value, a, b = np.zeros(len(low), np.int64), low, high
        for ones in self.ones:
            zeros = (b - a) - (ones[b] - ones[a])
            up = below >= zeros
            below = below - np.where(up, zeros, 0)
            value = value * 2 + up
            a, b = self._step(ones, a, b, up & found)
        return np.where(found, value, -1)


def _alike_after(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from ``a`` on equal those from ``b`` on."""
    start = a
    for level in reversed(range(len(ranks))):
        step = (ranks[level][a] == ranks[level][b]).astype(np.int64) << level
        a, b = a + step, b + step
    return a - start


def _alike_before(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols before ``a`` equal those before ``b``, which is larger."""
    start = a
    for level in reversed(range(len(ranks))):
        size = 1 << level
        same = ranks[level][np.maximum(a - size, 0)] == ranks[level][np.maximum(b - size, 0)]
        step = (same & (a >= size)).astype(np.int64) << level
        a, b = a - step, b - step
    return start - a


def _candidates(ranks: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods that may hold there: every run is among them."""
    count = len(ranks[0]) - 1
    order = np.empty(count, np.int64)
    order[ranks[-1][:-1]] = np.arange(count)
    repeated = np.bincount(ranks[2][:-1], minlength=count)[ranks[2][order]] > 1
    tree = WaveletTree(order[repeated], count)
    before = np.concatenate([[0], np.cumsum(repeated)])
    for level in range(2, len(ranks) - 1):
        size, rank = 1 << level, ranks[level]
        # A run of period q holds SHORTEST - q or q places whose blocks recur q places on.
        place = np.arange(0, count, 3 if level == 2 else size)
        sizes = np.bincount(rank[:-1], minlength=count)
        place = place[sizes[rank[place]] > 1]
        low = before[rank[place]]
        high = low + sizes[rank[place]]
        nearest = 1 if level == 2 else 2 * size - 1
        for shift in range(nearest, 4 * size - 1, size):
            end = place + min(shift + size, 4 * size - 1)
            first = tree.successor(low, high, np.minimum(place + shift, count))
            hit = (first >= 0) & (first < end)
            at, first, end = place[hit], first[hit], end[hit]
            second = tree.successor(low[hit], high[hit], first + 1)
            several = (second >= 0) & (second < end)
            gap = np.where(several, second - first, 1)
            length = gap + _alike_after(ranks, first, np.where(several, second, count))
            copies = np.where(several, np.minimum(length - size, end - 1 - first) // gap, 0)
            # Periods made of a shorter one that holds all the way are that one's runs.
            reach = gap + _alike_after(ranks, at, np.minimum(at + gap, count))
            made_up = several & ((first - at) % gap == 0) & (first - at > gap) & (
                reach >= first - at + copies * gap + size)
            at, first, gap, copies = (x[~made_up] for x in (at, first, gap, copies))
            each = np.repeat(np.arange(len(at)), copies + 1)
            number = np.arange(len(each)) - np.repeat(np.cumsum(copies + 1) - copies - 1, copies + 1)
            yield at[each], first[each] - at[each] + number * gap[each]


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """Start, length and period of every run in a list of numbers of at least 0, in order."""
    runs = [np.zeros((0, 3), np.int64)]
    if len(symbols) >= SHORTEST:
        ranks = block_ranks(symbols)
        for at, period in _candidates(ranks) if len(ranks) > 3 else ():
            start = at - _alike_before(ranks, at, at + period)
            length = at + period + _alike_after(ranks, at, at + period) - start
            long = length >= np.maximum(SHORTEST, 2 * period)
            runs.append(np.column_stack([start, length, period])[long])
    found = np.concatenate(runs)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def _runs_of_texts(texts: list[list[bytes]]) -> Iterator[np.ndarray]:
    """The runs of each text. A symbol stands for a word of one text, so texts do not mix."""
    sizes = np.array([len(t) for t in texts])
    words = np.empty(sizes.sum(), object)
    words[:] = [w for t in texts for w in t]
    codes, known = pd.factorize(words)
    runs = find_runs(np.repeat(np.arange(len(texts)), sizes) * len(known) + codes)
    starts = np.cumsum(sizes) - sizes
    cuts = np.searchsorted(runs[:, 0], np.append(starts, sizes.sum()))
    for start, a, b in zip(starts, cuts, cuts[1:]):
        yield runs[a:b] - [start, 0, 0]


def _chunks(texts: list[list[bytes]]) -> Iterator[list[list[bytes]]]:
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > CHUNK_WORDS:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        at = 0
        # A text's bytes split at exactly the ASCII white space.
        for texts in _chunks([t.split() for t in batch["text"]]):
            runs = list(_runs_of_texts(texts))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].iloc[at:at + len(texts)].array,
                "n_words": [len(t) for t in texts],
                "starts": [r[:, 0] for r in runs], "lengths": [r[:, 1] for r in runs],
                "periods": [r[:, 2] for r in runs],
                "collapsed": [_collapsed(t, r) for t, r in zip(texts, runs)]})
            at += len(texts)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every document.

    ``runs`` are structs of ``start`` (a word's number, from 0), ``length`` and ``period``, by
    start and period. ``collapsed`` is the text with each run cut to its first period, words
    joined by single spaces.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    found = docs.select(F.col(id_col).cast("string").alias("doc_id"), text.alias("text")).mapInPandas(
        _search, "doc_id string, n_words long, starts array<long>, lengths array<long>, "
        "periods array<long>, collapsed binary")
    runs = F.arrays_zip(F.col("starts").alias("start"), F.col("lengths").alias("length"),
                        F.col("periods").alias("period"))
    return found.select(F.col("doc_id").cast(docs.schema[id_col].dataType).alias("doc_id"),
                        "n_words", runs.alias("runs"), F.col("collapsed").cast("string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one (ties: the first, then the shortest
    period) with its exponent in thousandths, and SHA-256 digests of all runs and of the
    collapsed text."""
    longest: Column = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(
        ",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(F.col("longest.length") * 1000 / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
