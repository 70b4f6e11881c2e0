"""Near-duplicate texts, found by order min-hashing and checked by alignment.

A text is the sequence of its runs of five words, each labelled with how often it has
occurred before, so that every element is unique. For each of ``ORDERS`` random orders the four
smallest elements, in the order in which they stand in the text, form a sketch. Two texts are
likely to share a sketch if they contain the same elements in the same order, which is what few
edits leave behind.

Texts that share a sketch form a group, and groups of the same texts count once. All texts of a
group are compared, except those that earlier links have joined already. Most pairs are ruled out
by the number of elements they share, which is counted for one text and all others at once. The
texts of a large group are dealt over blocks, and every two blocks are compared in a task of their
own, so a task holds a bounded part of a group however large it is.

A comparison aligns two texts: it finds the longest sequence of elements that both contain in
the same order. Shared elements only count within a band around the diagonal, as wide as the
threshold allows the texts to be shifted. The similarity is that sequence's length over the
number of distinct elements of both. Pairs of 0.8 or more are linked, and linked texts form a
class, named by its smallest document id.

Equal texts are in one class from the start and compared once. Texts of under five words have
a single element, the whole text. Null and empty texts, and texts without words, only match
equal ones; null counts as empty. Documents are told apart by id and text, so an id that occurs
with several texts is in the class of each. A class whose ids are all null has a null name.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.llm import wordhash
from pitchcast.llm.components import connected_components
from pitchcast.llm.tables import DOCUMENTS, read_table, settled, texts

WORDS = 5
SIMILARITY = 0.8
ORDERS = 20
SKETCH_ELEMENTS = 4
# Elements of the texts that form a block of a group.
BLOCK_ELEMENTS = 1 << 19
# Numbers that are ordered at once when a text is sketched, and links that are handed on at once.
_ORDERED, _LINKS = 1 << 16, 10_000

_TEXT = ["text_a", "text_b"]


def elements(text: str) -> np.ndarray:
    """The text's runs of words, as hashes that also tell repeated runs apart."""
    words = wordhash.word_hashes(text)
    if not len(words):
        return words
    runs = wordhash.chained(words, min(WORDS, len(words)))
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    first = np.ones(len(runs), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    if first.all():
        return runs
    places = np.arange(len(runs))
    earlier = np.empty(len(runs), np.uint64)
    earlier[order] = places - np.maximum.accumulate(np.where(first, places, 0))
    return wordhash.mix(runs + earlier * np.uint64(0x9E3779B97F4A7C15))


def sketches(found: np.ndarray) -> list[int]:
    """The sketches of a text's elements, one for each random order."""
    if not len(found):
        return []
    seeds = wordhash.mix(np.arange(1, ORDERS + 1, dtype=np.uint64)) | np.uint64(1)
    size, step, out = min(SKETCH_ELEMENTS, len(found)), max(_ORDERED // len(found), 1), []
    for at in range(0, ORDERS, step):
        values = seeds[at:at + step, None] * found
        places = np.sort(np.argpartition(values, size - 1, axis=1)[:, :size], axis=1)
        out.append(wordhash.chained(np.take_along_axis(values, places, 1).T, size)[0])
    return np.concatenate(out).view(np.int64).tolist()


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """The share of both texts' elements that can be aligned; 0 if it is sure to be too low."""
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (len(a) + len(b)) * (1 - least) / (1 + least) + 1
    near = np.abs(at_a - at_b) <= band
    path = at_b[near][np.argsort(at_a[near])]
    if len(path) > 1 and (np.diff(path) < 0).any():
        ends: list[int] = []
        for place in path.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        aligned = len(ends)
    else:
        aligned = len(path)
    return aligned / (len(a) + len(b) - aligned)


def joining_links(texts: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs of similar texts, as places in ``texts``. They join all texts that similar pairs can
    join; pairs that are joined by earlier ones are left out."""
    by_size = sorted(range(len(texts)), key=lambda i: len(texts[i]))
    texts = [texts[i] for i in by_size]
    sizes = np.array([len(t) for t in texts])
    starts = np.append(0, np.cumsum(sizes))
    _, codes = np.unique(np.concatenate(texts), return_inverse=True)
    own, classes = np.zeros(len(codes), np.int32), np.arange(len(texts))
    # Texts from there on are too long to be similar.
    ends = np.searchsorted(SIMILARITY * sizes, sizes, side="right")
    for i, end in enumerate(ends.tolist()):
        apart = classes[i + 1:end] != classes[i]
        if not apart.any():
            continue
        own[codes[starts[i]:starts[i + 1]]] = 1
        shared = np.add.reduceat(own[codes[starts[i + 1]:starts[end]]],
                                 starts[i + 1:end] - starts[i + 1])
        own[codes[starts[i]:starts[i + 1]]] = 0
        alike = apart & (shared / (sizes[i] + sizes[i + 1:end] - shared) >= SIMILARITY)
        for j in (np.flatnonzero(alike) + i + 1).tolist():
            if classes[j] != classes[i] and similarity(texts[i], texts[j]) >= SIMILARITY:
                classes[classes == classes[j]] = classes[i]
                yield by_size[i], by_size[j]


def _groups(sketched: DataFrame) -> DataFrame:
    """``id`` and group (``key``) of each text that shares a sketch, with the number of elements in
    the group. ``sketched`` has ``id``, ``size`` and ``sketches``."""
    each = sketched.select("id", "size", F.posexplode("sketches").alias("sketch", "value")).select(
        "id", "size", F.xxhash64("sketch", "value").alias("key"))
    shared = each.groupBy("key").agg(
        F.count("*").alias("n"), F.sum("size").alias("total"),
        F.bit_xor(F.xxhash64("id")).alias("ids_a"),
        F.bit_xor(F.xxhash64(F.lit("b"), "id")).alias("ids_b")).where("n > 1")
    different = shared.groupBy("n", "total", "ids_a", "ids_b").agg(F.min("key").alias("key"))
    return settled(each.join(different.select("key", "total"), "key").select("id", "key", "total"))


def _links(members: DataFrame, parts: DataFrame) -> DataFrame:
    """Links that join all similar texts of each group; ``parts`` holds the texts' elements."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for b in batches for row in zip(b["cell"], b["id"], b["elements"]))
        found: list[tuple[int, int]] = []
        for _, cell in groupby(rows, itemgetter(0)):
            _, ids, texts = zip(*cell)
            found += ((ids[i], ids[j]) for i, j in joining_links(
                [np.frombuffer(t, "<u4") for t in texts]))
            if len(found) >= _LINKS:
                yield pd.DataFrame(found, columns=["a", "b"])
                found = []
        if found:
            yield pd.DataFrame(found, columns=["a", "b"])

    # A cell holds two blocks of a group, which has two at least.
    blocks = F.greatest(F.lit(2), F.ceil(F.col("total") / BLOCK_ELEMENTS))
    dealt = members.withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks"))).withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where(
                "other != block")
    cells = dealt.select("id", F.xxhash64("key", F.least("block", "other"), F.greatest(
        "block", "other")).alias("cell"))
    return cells.join(parts, "id").repartition("cell").sortWithinPartitions("cell").mapInPandas(
        link, "a long, b long")


def _hashed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return texts(docs, id_col, text_col).toDF("doc_id", "text").select(
        "doc_id", "text", F.xxhash64("text").alias("text_a"),
        F.xxhash64(F.lit("b"), "text").alias("text_b"))


def _classified_texts(known: DataFrame) -> DataFrame:
    """Each distinct text with its hashes, the number of its class, its smallest document id
    (``doc_id``), and that of its class (``class_id``)."""

    @F.pandas_udf("size int, sketches array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [elements(t) for t in batch]
            yield pd.DataFrame({"size": [len(f) for f in found],
                                "sketches": pd.Series([sketches(f) for f in found], dtype=object)})

    @F.pandas_udf("binary")
    def told(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([elements(t).astype("<u4").tobytes() for t in batch], dtype=object)

    # Texts are numbered, as an id may be null or occur with several texts.
    distinct = settled(
        known.select("doc_id", *_TEXT, sketch("text").alias("own")).groupBy(*_TEXT)
        .agg(F.min("doc_id").alias("doc_id"), F.first("own").alias("own"))
        .withColumn("id", F.monotonically_increasing_id()).select("*", "own.*").drop("own"))

    members = _groups(distinct)
    of = distinct.join(members, "id", "left_semi").select("id", F.col("doc_id").alias("of"), *_TEXT)
    parts = known.join(of, _TEXT).where(F.col("doc_id").eqNullSafe(F.col("of")))
    # A repeated row is there once.
    parts = settled(parts.select("id", told("text").alias("elements")).dropDuplicates(["id"]))
    joined = connected_components(settled(_links(members, parts)))
    classes = distinct.join(joined, "id", "left").withColumn(
        "class", F.coalesce("component", "id"))
    names = classes.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return classes.select("class", "doc_id", *_TEXT).join(names, "class")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among its near duplicates, per document."""
    known = _hashed(docs, id_col, text_col)
    named = _classified_texts(known).select(*_TEXT, "class_id")
    return known.select("doc_id", *_TEXT).join(named, _TEXT).select("doc_id", "class_id")


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with a single row of every class: that with the smallest id."""
    known = _hashed(docs, "doc_id", "text")
    kept = _classified_texts(known).groupBy("class").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *_TEXT)).alias("kept")).select(
            F.col("kept.doc_id").alias("_doc"), *(F.col(f"kept.{t}").alias(f"_{t}") for t in _TEXT))
    text = F.coalesce(docs["text"], F.lit(""))
    found = docs.join(kept, docs["doc_id"].eqNullSafe(F.col("_doc"))
                      & (F.xxhash64(text) == F.col("_text_a"))
                      & (F.xxhash64(F.lit("b"), text) == F.col("_text_b")))
    # A repeated row is there once.
    return found.dropDuplicates(["_doc", "_text_a", "_text_b"]).select(docs.columns)


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document of the folder."""
    return near_duplicate_classes(read_table(spark, folder, DOCUMENTS))
