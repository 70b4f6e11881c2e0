"""Quality rules for documents: repetition counts and perplexity bands per language.

A modified Kneser-Ney model over character trigrams is counted over all documents.
Characters are mapped to 128 symbols (printable ASCII keeps its own), so the model never has
more than 2^21 trigrams, whatever the corpus: each task sums its documents' counts, Spark
sums those of all tasks, and the finished model is a sorted array of trigram codes beside an
array of log probabilities, small enough for every worker.

A document's perplexity is high for noise and low for monotonous text. For each language the
middle half of all documents sets a band on the logarithm of perplexity, three times as wide
on either side. Documents outside the band of their language are rejected, so a language
without outliers loses none. The band is wider for short texts, whose perplexity varies more.

Noise made of usual letters has a usual perplexity by characters. So the words and their order are
judged as well, by a model that grows with the texts (``word_order``). Only its upper side counts,
as copies of other texts have a low perplexity and are no noise. The edge is as far above the upper
quarter as three times the distance from there to the median, both for the language and for its
texts of about the same length; the higher of the two holds.

A null text has no words. Documents of a null language share a band. A text without any
character has no perplexity; it is rejected for its lack of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.llm import word_order, wordhash
from pitchcast.llm.tables import DOCUMENTS, read_table, settled

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WORDS = 5
SYMBOLS = "#*$%&|<>"
BAND_WIDTH = 3.0
# The least distance of a band's edges from its middle half, as log perplexity: a fixed
# part, and one that shrinks with the square root of the number of characters.
LEAST_MARGIN, SHORT_TEXT_MARGIN = 0.3, 6.0

_BITS = 7
_SYMBOLS = 1 << _BITS
_BLANK = 0


def _symbols(chars: np.ndarray) -> np.ndarray:
    """Symbol numbers from 0 to 127: white space and controls, printable ASCII, and 32
    symbols that all other characters share."""
    return np.where(chars <= 0x20, _BLANK, np.where(chars < 0x7F, chars - 0x20,
                                                    96 + chars % 32)).astype(np.int64)


def trigrams(text: str) -> np.ndarray:
    """One code for each character with the two before it."""
    symbols = np.concatenate([[_BLANK, _BLANK], _symbols(wordhash.codes(text))])
    return (symbols[:-2] << 2 * _BITS) | (symbols[1:-1] << _BITS) | symbols[2:]


class Model(NamedTuple):
    """Log probabilities of the trigrams seen, by sorted code, and of pairs for the rest."""

    codes: np.ndarray
    log_chance: np.ndarray
    log_unseen: np.ndarray  # by the two characters before: the weight left for unseen ones
    log_pair: np.ndarray

    def log_chances(self) -> np.ndarray:
        """The log probability of every possible trigram, by code."""
        unseen = self.log_unseen[:, None] + self.log_pair.reshape(_SYMBOLS, _SYMBOLS)[
            np.arange(_SYMBOLS ** 2) % _SYMBOLS]
        chances = unseen.ravel()
        chances[self.codes] = self.log_chance
        return chances


def log_perplexity(text: str | None, log_chances: np.ndarray) -> float | None:
    return float(-log_chances[trigrams(text)].mean(dtype=np.float64)) if text else None


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more."""
    of = [max(int((counts == i).sum()), 1) for i in range(1, 5)]
    share = of[0] / (of[0] + 2 * of[1])
    cut = [i - (i + 1) * share * of[i] / of[i - 1] for i in range(1, 4)]
    return np.array([0.0, *(min(max(c, 0.1), i) for i, c in enumerate(cut, 1))])


def _discounted(counts: np.ndarray, contexts: np.ndarray, size: int):
    """Each count's share of its context after the discount, and each context's freed share."""
    cut = _discounts(counts)[np.minimum(counts, 3).astype(int)]
    totals = np.maximum(np.bincount(contexts, counts, size), 1e-300)
    freed = np.bincount(contexts, cut, size) / totals
    freed[np.bincount(contexts, minlength=size) == 0] = 1.0
    return (counts - cut) / totals[contexts], freed


def fit(codes: np.ndarray, counts: np.ndarray) -> Model:
    """The model for trigram ``counts``; ``codes`` are sorted and distinct."""
    pairs = np.bincount(codes & (_SYMBOLS ** 2 - 1), minlength=_SYMBOLS ** 2)
    pair_codes = np.flatnonzero(pairs)
    ends = np.bincount(pair_codes & (_SYMBOLS - 1), minlength=_SYMBOLS)
    single = (ends + 1) / (ends.sum() + _SYMBOLS)
    share, freed = _discounted(pairs[pair_codes], pair_codes >> _BITS, _SYMBOLS)
    pair = np.repeat(freed, _SYMBOLS) * np.tile(single, _SYMBOLS)
    pair[pair_codes] += share
    share, freed = _discounted(counts, codes >> _BITS, _SYMBOLS ** 2)
    chance = share + freed[codes >> _BITS] * pair[codes & (_SYMBOLS ** 2 - 1)]
    logs = [np.log(np.maximum(x, 1e-12)).astype(np.float32) for x in (chance, freed, pair)]
    return Model(codes, *logs)


def count_trigrams(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each trigram code occurs in all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(_SYMBOLS ** 3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                if text:
                    found, times = np.unique(trigrams(text), return_counts=True)
                    counts[found] += times
        codes = np.flatnonzero(counts)
        yield pd.DataFrame({"code": codes, "n": counts[codes]})

    each = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "code long, n long")
    return each.groupBy("code").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, text_col: str = "text") -> Model:
    counts = count_trigrams(docs, text_col).toPandas().sort_values("code")  # at most 2^21 rows
    return fit(counts["code"].to_numpy(np.int64), counts["n"].to_numpy(np.float64))


def repeated_words(words: np.ndarray) -> int:
    """Words in windows of five that occur twice or more, each word counted once."""
    windows = wordhash.chained(words, REPEAT_WORDS)
    if len(windows) < 2:
        return 0
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[which] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + REPEAT_WORDS, -1)
    return int((np.cumsum(edges) > 0).sum())


_MARKS = np.zeros(128, bool)
_MARKS[[ord(c) for c in SYMBOLS]] = True


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    if not text:
        return 0, 0, 0, 0, 0
    chars = wordhash.codes(text)
    starts, inside = wordhash.word_starts(chars)
    words = wordhash.hash_runs(np.where(inside, chars, 0), starts)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return (len(starts), int(inside.sum()), int(_MARKS[chars[chars < 128]].sum()),
            len(lines) - len(set(lines)), repeated_words(words))


_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _measured(spark: SparkSession, model: Model, text: Column) -> Column:
    shared = spark.sparkContext.broadcast(model)  # at most 2^21 trigrams

    schema = ", ".join(f"{name} long" for name in _MEASURES) + ", n_chars long, log_ppl double"

    @F.pandas_udf(schema)
    def measure_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        chances = shared.value.log_chances()
        for batch in batches:
            rows = [(*measure(t), len(t or ""), log_perplexity(t, chances)) for t in batch]
            yield pd.DataFrame(rows, columns=[*_MEASURES, "n_chars", "log_ppl"]).astype(
                {"log_ppl": "float64"})

    return measure_texts(text)


def _word_edge(quarters: str) -> Column:
    """The highest usual ``word_log_ppl`` for its median and upper quarter."""
    middle, upper = F.col(quarters)[0], F.col(quarters)[1]
    return upper + F.greatest(BAND_WIDTH * (upper - middle), F.lit(LEAST_MARGIN))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> DataFrame:
    """Per document: its measures, ``log_ppl``, ``word_log_ppl``, ``base_failed`` and the
    verdict ``kept``.

    ``text_hash`` is the ``xxhash64`` of the text, to tell rows of the same id apart.
    """
    model = train(docs, text_col)
    words = word_order.word_perplexities(docs, F.col(text_col))
    scored = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(lang_col), F.lit("")).alias("lang"),
        F.xxhash64(F.col(text_col)).alias("text_hash"),
        _measured(docs.sparkSession, model, F.col(text_col)).alias("m")).select(
            "doc_id", "lang", "text_hash", "m.*")
    scored = settled(scored.join(words, "text_hash", "left").withColumn(
        "length_class", F.floor(F.log2(F.col("n_words") + 1))))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    quarters = F.percentile_approx("log_ppl", F.array(F.lit(0.25), F.lit(0.75)), 1000)
    upper_half = F.percentile_approx("word_log_ppl", F.array(F.lit(0.5), F.lit(0.75)), 1000)
    bands = scored.groupBy(F.col("lang").alias("band_lang")).agg(
        quarters.alias("q"), upper_half.alias("of_lang"))
    lengths = scored.groupBy("lang", "length_class").agg(upper_half.alias("of_length"))
    margin = (F.greatest(BAND_WIDTH * (F.col("q")[1] - F.col("q")[0]), F.lit(LEAST_MARGIN))
              + SHORT_TEXT_MARGIN / F.sqrt(F.greatest("n_chars", F.lit(1))))
    inside = F.col("log_ppl").between(F.col("q")[0] - margin, F.col("q")[1] + margin)
    usual = F.col("word_log_ppl") <= F.greatest(_word_edge("of_lang"), _word_edge("of_length"))
    return scored.join(lengths, ["lang", "length_class"], "left").join(
        bands, F.col("lang") == F.col("band_lang"), "left").select(
        "doc_id", *_MEASURES, failed.alias("base_failed"),
        (~failed & F.coalesce(inside & usual, F.lit(False))).alias("kept"), "log_ppl", "text_hash",
        "word_log_ppl")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict of the quality rules for every document of the folder."""
    return judge(read_table(spark, folder, DOCUMENTS))
