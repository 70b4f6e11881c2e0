"""Text quality as a logistic regression over hashed word n-grams.

The features of a text are its words and pairs of words, and the same for the words'
shapes (``Word,`` is ``Aa,`` and ``WORD!!`` is ``A!!``), each hashed to one of 2^18 weights.
All pairs of a word and the same word again share one weight.
A score is a sparse dot product: the mean weight of the text's features, through the
logistic function.

Training follows the regularised leader: one pass over the labelled texts, in which each
weight moves at its own rate and stays zero until there is enough evidence for it. The pass
runs in one task, over a sample of at most ``max_rows`` labelled texts, so neither its time
nor its memory grows with the corpus.

An empty or null text has no features and gets the score of the bias alone. Labels that are
null or belong to no document are ignored; without any label all scores are 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.llm import wordhash
from pitchcast.llm.tables import DOCUMENTS, read_table, texts

LABELS = "labels"
MAX_TRAINING_ROWS = 16_000
KEEP_SCORE = 0.3
FOLDS = 5

_WEIGHTS = 1 << 18
# A text's mean weight is scaled up, so that weights of ordinary size can decide alone.
_SCALE = 8.0
_SAME_WORD_AGAIN = np.uint64(0xD1B54A32D192ED03)
_RATE, _SMOOTHING, _L1, _L2 = 0.5, 1.0, 0.02, 0.1


def _shape_codes(chars: np.ndarray) -> np.ndarray:
    """Each character's kind: capital, small letter, digit, or the sign itself."""
    kinds = chars.copy()
    kinds[chars > 0x7F] = _kinds()[chars[chars > 0x7F]]
    kinds[(chars >= 0x41) & (chars <= 0x5A)] = 0x41
    kinds[(chars >= 0x61) & (chars <= 0x7A)] = 0x61
    kinds[(chars >= 0x30) & (chars <= 0x39)] = 0x30
    return kinds


_table: list[np.ndarray] = []


def _kinds() -> np.ndarray:
    if not _table:
        kinds = np.arange(0x110000, dtype=np.uint32)
        for code in range(0x80, 0x110000):
            if chr(code).isalpha():
                kinds[code] = 0x41 if chr(code).isupper() else 0x61
        _table.append(kinds)
    return _table[0]


def features(text: str) -> np.ndarray:
    """The weight numbers of the text's words, shapes and pairs of either."""
    chars = wordhash.codes(text)
    starts, inside = wordhash.word_starts(chars)
    if not len(starts):
        return np.zeros(0, np.int64)
    words = wordhash.hash_runs(np.where(inside, chars, 0), starts)
    kinds = np.where(inside, _shape_codes(chars), 0)
    turns = np.ones(len(kinds), bool)
    turns[1:] = kinds[1:] != kinds[:-1]
    turns &= inside
    places = np.cumsum(turns) - 1
    shapes = wordhash.hash_runs(kinds[turns], places[starts]) ^ np.uint64(1)
    pairs = wordhash.chained(words, 2)
    pairs[words[1:] == words[:-1]] = _SAME_WORD_AGAIN
    found = np.concatenate([words, pairs, shapes, wordhash.chained(shapes, 2)])
    return (found >> np.uint64(64 - 18)).astype(np.int64)


def _chance(total: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


class Leader:
    """Weights of a logistic regression that follow the regularised leader.

    The last weight is the bias; it is not regularised.
    """

    def __init__(self):
        self.pull, self.seen = np.zeros(_WEIGHTS + 1), np.zeros(_WEIGHTS + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        pull, rate = self.pull[at], (_SMOOTHING + np.sqrt(self.seen[at])) / _RATE
        plain = np.abs(pull) > _L1
        return np.where(plain, (np.sign(pull) * _L1 - pull) / (rate + _L2), 0.0)

    def learn(self, text: str, label: float) -> None:
        at, counts = np.unique(features(text), return_counts=True)
        values = np.append(counts * (_SCALE / max(counts.sum(), 1)), 1.0)
        at = np.append(at, _WEIGHTS)
        weights = self.weights(at)
        slope = (_chance(float(weights @ values)) - label) * values
        seen = self.seen[at]
        self.pull[at] += slope - (np.sqrt(seen + slope ** 2) - np.sqrt(seen)) / _RATE * weights
        self.seen[at] = seen + slope ** 2


def train(labelled: DataFrame, text_col: str, label_col: str) -> np.ndarray:
    """The weights learnt from a bounded table of texts and labels (1: good, 0: bad)."""

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leader = Leader()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                leader.learn(text, label)
        yield pd.DataFrame({"weights": [leader.weights(slice(None)).astype("<f4").tobytes()]})

    rows = labelled.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                           F.col(label_col).cast("double").alias("label"))
    one = rows.repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")
    learnt = one.mapInPandas(follow, "weights binary").first()
    return np.frombuffer(learnt["weights"], "<f4") if learnt else np.zeros(_WEIGHTS + 1, "<f4")


def score(spark: SparkSession, weights: np.ndarray, text: Column) -> Column:
    """The chance from 0 to 1 that a text is of good quality."""
    shared = spark.sparkContext.broadcast(weights)  # always 2^18 + 1 numbers

    @F.pandas_udf("double")
    def score_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        for batch in batches:
            scores = []
            for text in batch:
                at = features(text or "")
                scores.append(_chance(known[-1] + _SCALE * known[at].mean() if len(at)
                                      else known[-1]))
            yield pd.Series(scores, dtype="float64")

    return score_texts(text)


def held_out(doc_id: Column) -> Column:
    """The fold that no training sees: every fifth document, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def fit_from_labels(docs: DataFrame, labels: DataFrame,
                    max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Weights from at most ``max_rows`` labelled documents outside the held-out fold."""
    chosen = (labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
              .select(F.col("doc_id").alias("_labelled"), "quality")
              .orderBy(F.xxhash64("_labelled"), "_labelled", "quality").limit(max_rows))
    # Broadcast: it has at most max_rows rows of two numbers.
    known = docs.select("doc_id", "text").join(F.broadcast(chosen),
                                               F.col("doc_id") == F.col("_labelled"))
    return train(known, "text", "quality")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether it is good enough to keep."""
    docs = texts(read_table(spark, folder, DOCUMENTS))
    weights = fit_from_labels(docs, read_table(spark, folder, LABELS))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         score(spark, weights, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
