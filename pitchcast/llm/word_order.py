"""How unusual the words of each text and their order are, judged by all other texts.

An interpolated Kneser-Ney model over pairs of words, counted over all texts with Spark. A pair
counts once for each distinct text that has it, less the text that is judged. So noise does not
become usual by being part of what the model learns from.

The model has a row for every pair, so it grows with the texts and is never sent to every worker.
Instead the pairs of all texts are dealt over a square of cells, its rows by the first word and its
columns by the second, so that even the pairs of a very frequent word are spread. A batch of texts
stores its pairs for each cell sorted and packed, at about four bytes each, in a table with buckets of
cells. So they are never shuffled, though read twice: to count what is known of each word, and to sum
up the chances of each text's pairs. The table is dropped in the end.

Frequent words have small numbers, which take less space when packed. They are chosen from a part of
the texts, which has no effect on the results. The number of cells grows with the texts, so the sums
of a text are added up over all cells of a task before they are shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchcast.llm import wordhash
from pitchcast.llm.tables import settled

DISCOUNT = 0.75
# What a word that no other text has counts as, in pairs.
UNKNOWN = 0.5

# Words are told apart by hashes of 36 bits. Their numbers begin after those of frequent words, which
# are counted in texts of about so many characters; 0 stands before the first word of a text.
_HASH_BITS, _WORD_BITS = 36, 37
_WORD_MASK = np.uint64((1 << _WORD_BITS) - 1)
_FREQUENT_WORDS = (1 << 16) - 1
_COUNTED_CHARS = 10_000_000
# Characters of text whose pairs share a cell, and the words and texts of a batch.
_CELL_CHARS = 25_000_000
_BATCH_WORDS, _BATCH_TEXTS = 1 << 20, 1 << 16
# Every task writes a file for each bucket. A bucket may have many cells, read one by one.
_MOST_BUCKETS = 64
# Sums that a task holds to add to them.
_HELD_SUMS = 1 << 24
# Texts with copies are marked by their hash modulo this, so the marks stay small.
_COPY_SLOTS = 1 << 21
# What is known of words is packed in so many parts for each row or column of cells.
_PARTS = 16
# Bytes before compression. A pair: first word, second word (both divided by the side of the square, as
# the cell tells the rest), text in the batch, count. A word: itself, texts of the pairs it begins, and
# the pairs that it begins and ends.
_PAIR, _WORD = (5, 5, 2, 4), (5, 5, 5, 5)
# Sums are whole numbers of small units, so that they take few bytes and their order has no effect.
_SUM, _SUM_UNITS = (8,), 1 << 24
_SUMS = "batch long, size long, packed binary"


def _pack(columns: list[np.ndarray], widths: tuple[int, ...]) -> bytes:
    """Numbers byte by byte, compressed."""
    planes = [c.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.ravel()
              for c, width in zip(columns, widths)]
    return pa.compress(np.concatenate(planes).tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, size: int, widths: tuple[int, ...]) -> Iterator[np.ndarray]:
    planes, at = np.frombuffer(pa.decompress(packed, size * sum(widths), codec="zstd"), np.uint8), 0
    for width in widths:
        wide = np.zeros((size, 8), np.uint8)
        wide[:, :width] = planes[at:at + width * size].reshape(width, size).T
        yield wide.view("<u8").ravel()
        at += width * size


def _steps(sorted_words: np.ndarray) -> np.ndarray:
    return np.diff(sorted_words, prepend=np.zeros(1, np.uint64))


def _from_steps(steps: np.ndarray) -> np.ndarray:
    return np.cumsum(steps, dtype=np.uint64)


def _pair_steps(before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Steps of sorted pairs; those of the second words start anew with each first word."""
    firsts, seconds = _steps(before), _steps(word)
    new = np.flatnonzero(firsts)
    seconds[new] = word[new]
    return firsts, seconds


def _from_pair_steps(firsts: np.ndarray, seconds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    word = _from_steps(seconds)
    new = np.union1d(np.flatnonzero(firsts), 0)
    word -= np.repeat(word[new] - seconds[new], np.diff(new, append=len(word)))
    return _from_steps(firsts), word


def _hashes(text: str) -> np.ndarray:
    return wordhash.word_hashes(text) >> np.uint64(64 - _HASH_BITS)


def _frequent_words(texts: DataFrame, chars: int) -> np.ndarray:
    """Hashes of frequent words, the most frequent first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(
                _hashes, batch["text"])]), return_counts=True)
            yield pd.DataFrame({"word": words.astype(np.int64), "n": n})

    part = texts.where(F.pmod("text_hash", F.lit(max(chars // _COUNTED_CHARS, 1))) == 0)
    counts = part.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where("n > 1")
    most = counts.orderBy(F.desc("n"), "word").limit(_FREQUENT_WORDS).toPandas()
    return most["word"].to_numpy(np.uint64)


def _numbers(words: np.ndarray, frequent: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The numbers of hashed words; ``frequent`` is sorted and not empty."""
    at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
    return np.where(frequent[at] == words, ranks[at] + np.uint64(1),
                    words + np.uint64(_FREQUENT_WORDS + 1))


def _dealt(words: list[np.ndarray], side: int) -> Iterator[tuple[int, int, bytes]]:
    """Each cell with the number of pairs that a batch of texts has there, and these packed."""
    sizes = np.array([len(w) for w in words])
    word = np.concatenate(words)
    if not len(word):
        return
    text = np.repeat(np.arange(len(words)), sizes)
    before = np.concatenate([np.zeros(1, np.uint64), word[:-1]])
    before[np.flatnonzero(np.diff(text, prepend=-1))] = 0
    cell = before % np.uint64(side) * np.uint64(side) + word % np.uint64(side)
    first = (cell << np.uint64(_WORD_BITS)) | before
    order = np.lexsort((word, first))  # stable: equal pairs stay in the order of their texts
    first, word, text = first[order], word[order], text[order]
    new = np.ones(len(word), bool)
    new[1:] = (first[1:] != first[:-1]) | (word[1:] != word[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new)
    n = np.diff(starts, append=len(word))
    first, word, text = first[starts], word[starts], text[starts]
    cell = first >> np.uint64(_WORD_BITS)
    edges = [*np.flatnonzero(np.diff(cell, prepend=cell[:1] + np.uint64(1))), len(cell)]
    for a, b in zip(edges, edges[1:]):
        steps = _pair_steps((first[a:b] & _WORD_MASK) // np.uint64(side), word[a:b] // np.uint64(side))
        yield int(cell[a]), b - a, _pack([*steps, text[a:b], n[a:b]], _PAIR)


def _pairs(cell: pd.DataFrame, side: int):
    """The pairs of a cell: which are equal, the two words of each different one, the number of
    texts that have it, and for each batch its texts and counts."""
    total, at, parts = int(cell["size"].sum()), 0, []
    before, word = np.empty(total, np.uint64), np.empty(total, np.uint64)
    for packed, size in zip(cell["packed"], cell["size"]):
        firsts, seconds, text, n = _unpack(packed, size, _PAIR)
        before[at:at + size], word[at:at + size] = _from_pair_steps(firsts, seconds)
        parts.append((text.astype(np.uint16), n.astype(np.uint32)))
        at += size
    row, column = divmod(int(cell["cell"].iloc[0]), side)
    for words, rest in ((before, row), (word, column)):
        words *= np.uint64(side)
        words += np.uint64(rest)
    key = wordhash.mix(before * np.uint64(0x9E3779B97F4A7C15) + word)
    order = np.argsort(key)
    key = key[order]
    new = np.ones(total, bool)
    new[1:] = key[1:] != key[:-1]
    del key
    which = np.empty(total, np.uint32)
    which[order] = np.cumsum(new, dtype=np.uint32) - np.uint32(1)
    starts = np.flatnonzero(new)
    at = order[starts]
    del order
    return which, before[at], word[at], np.diff(starts, append=total), parts


def _known_words(cell: pd.DataFrame, side: int) -> pd.DataFrame:
    """What the pairs of two texts or more in a cell tell of their words."""
    if cell["cell"].iloc[0] < 0:
        return pd.DataFrame({c: [] for c in ("word", "total", "kinds", "ends")}, dtype="int64")
    _, before, word, texts, _ = _pairs(cell, side)
    known = texts > 1  # what is left of these without any one text
    first, of = np.unique(before[known], return_inverse=True)
    last, ends = np.unique(word[known], return_counts=True)
    return pd.DataFrame({
        "word": np.concatenate([first, last]),
        "total": np.append(np.bincount(of, texts[known], len(first)), np.zeros(len(last))),
        "kinds": np.append(np.bincount(of, minlength=len(first)), np.zeros(len(last))),
        "ends": np.append(np.zeros(len(first)), ends)}).astype("int64")


def _packed_words(part: pd.DataFrame) -> pd.DataFrame:
    """What all cells tell of some words, in one row."""
    words = part.groupby("word")[["total", "kinds", "ends"]].sum().reset_index()
    columns = [words[c].to_numpy(np.uint64) for c in ("word", "total", "kinds", "ends")]
    return pd.DataFrame({
        "part": part["part"].iloc[:1], "n_words": len(words), "pairs": words["ends"].sum(),
        "last_words": (words["ends"] > 0).sum(),
        "words": [_pack([_steps(columns[0]), *columns[1:]], _WORD)]})


def _packed_sums(batches: Iterable[int], sums: list[np.ndarray]) -> pd.DataFrame:
    """A row for each batch; its size is below zero, unlike that of a row that names texts."""
    return pd.DataFrame({"batch": batches, "size": [-len(x) for x in sums],
                         "packed": [_pack([x], _SUM) for x in sums]})


def _summed(cell: pd.DataFrame, known: pd.DataFrame, side: int, pairs: int,
            last_words: int) -> pd.DataFrame:
    """For each batch, the negative logarithms of the chances of its texts' pairs in a cell, summed
    by text. The rows that name a batch's texts are passed on."""
    if not len(cell) or cell["cell"].iloc[0] < 0:
        return cell[["batch", "size", "packed"]]
    which, before, word, texts, parts = _pairs(cell, side)
    # The last place stands for all words that are in no known pair.
    columns = [[np.array([x], np.uint64)] for x in (1 << _WORD_BITS, 0, 0, 0)]
    for packed, size in zip(known["words"], known["n_words"]):
        steps, *rest = _unpack(packed, size, _WORD)
        for column, values in zip(columns, (_from_steps(steps), *rest)):
            column.append(values)
    codes, total, kinds, ends = (np.concatenate(c) for c in columns)
    order = np.argsort(codes)
    codes, total, kinds, ends = codes[order], total[order], kinds[order], ends[order]
    single = (ends + UNKNOWN) / (pairs + UNKNOWN * (last_words + 1))

    def place(of: np.ndarray) -> np.ndarray:
        at = np.searchsorted(codes, of)
        return np.where(codes[at] == of, at, len(codes) - 1)

    first, alone = place(before), single[place(word)]
    shared = np.maximum(texts - 1 - DISCOUNT, 0) + DISCOUNT * kinds[first] * alone
    log_chance = np.log(np.where(total[first] > 0, shared / np.maximum(total[first], 1), alone))
    sums, at = [], 0
    for text, n in parts:
        sums.append(np.bincount(text, n * -log_chance[which[at:at + len(text)]]))
        at += len(text)
    return _packed_sums(cell["batch"], [np.rint(x * _SUM_UNITS).astype(np.uint64) for x in sums])


def _added_up(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row of sums for each batch instead of one for each cell. Once many are held, those of
    further batches are passed on as they are."""
    held: dict[int, np.ndarray] = {}
    room = _HELD_SUMS
    for some in rows:
        passed = np.ones(len(some), bool)
        for i, (batch, size, packed) in enumerate(zip(some["batch"], some["size"], some["packed"])):
            longer = -size - len(held.get(batch, ()))
            if size > 0 or longer > room:
                continue
            if longer > 0:
                room -= longer
                held[batch] = np.append(held.get(batch, np.zeros(0, np.uint64)),
                                        np.zeros(longer, np.uint64))
            held[batch][:-size] += next(_unpack(packed, -size, _SUM))
            passed[i] = False
        yield some[passed]
    for batch, sums in held.items():
        yield _packed_sums([batch], [sums])


def _perplexities(batch: pd.DataFrame) -> pd.DataFrame:
    """The texts of a batch, from the row that names them and their sums in all cells."""
    names = batch["size"] > 0
    hashes, n_words = np.frombuffer(batch["packed"][names].iloc[0], np.int64).reshape(2, -1)
    total = np.zeros(len(hashes), np.uint64)
    for packed, size in zip(batch["packed"][~names], batch["size"][~names]):
        total[:-size] += next(_unpack(packed, -size, _SUM))
    some = n_words > 0
    return pd.DataFrame({"text_hash": hashes[some], "word_log_ppl": total[some] / _SUM_UNITS / n_words[some]})


def _distinct_texts(texts: DataFrame) -> DataFrame:
    """``texts`` without copies. Only texts that may have copies are shuffled."""
    every = texts.withColumn("slot", F.pmod("text_hash", F.lit(_COPY_SLOTS)))
    # Broadcast: at most _COPY_SLOTS numbers.
    copied = F.broadcast(every.groupBy("text_hash", "slot").count().where("count > 1")
                         .select("slot").distinct())
    return every.join(copied, "slot", "left_anti").unionByName(
        every.join(copied, "slot", "left_semi").dropDuplicates(["text_hash"])).drop("slot")


def _packed_pairs(texts: DataFrame, side: int, frequent: np.ndarray) -> DataFrame:
    """The pairs of batches of texts by ``cell``, and a row below zero that names each batch."""
    if not len(frequent):
        frequent = np.full(1, _WORD_MASK)  # no word's hash
    ranks = np.argsort(frequent)
    shared = texts.sparkSession.sparkContext.broadcast(  # at most _FREQUENT_WORDS
        (frequent[ranks], ranks.astype(np.uint64)))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        hashes, words, held = [], [], 0

        def rows() -> pd.DataFrame:
            names = np.array([hashes, [len(w) for w in words]], np.int64).tobytes()
            return pd.DataFrame([(-1 - number, len(hashes), names), *_dealt(words, side)],
                                columns=["cell", "size", "packed"]).assign(batch=number)

        for batch in batches:
            for text_hash, text in zip(batch["text_hash"], batch["text"]):
                hashes.append(text_hash)
                words.append(_numbers(_hashes(text), *shared.value))
                held += len(words[-1])
                if held >= _BATCH_WORDS or len(words) == _BATCH_TEXTS:
                    yield rows()
                    number, hashes, words, held = number + 1, [], [], 0
        if words:
            yield rows()

    return texts.mapInPandas(deal, "cell long, size long, packed binary, batch long")


def _packed_parts(pairs: DataFrame, side: int) -> DataFrame:
    """What is known of each word, in parts whose words share their row and column of cells."""
    def known(cell: pd.DataFrame) -> pd.DataFrame:
        return _known_words(cell, side)

    return pairs.groupBy("cell").applyInPandas(
        known, "word long, total long, kinds long, ends long").withColumn(
            "part", F.col("word") % (side * _PARTS)).groupBy("part").applyInPandas(
                _packed_words, "part long, n_words long, pairs long, last_words long, words binary")


def word_perplexities(docs: DataFrame, text: Column) -> DataFrame:
    """``text_hash`` (``xxhash64``) and ``word_log_ppl`` of every distinct text with words."""
    spark = docs.sparkSession
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 1
    side = ceil(sqrt(chars / _CELL_CHARS))
    table = f"word_pairs_{uuid.uuid4().hex}"
    texts = docs.select(text.alias("text"), F.xxhash64(text).alias("text_hash")).where(
        "text is not null")
    _packed_pairs(_distinct_texts(texts), side, _frequent_words(texts, chars)).write.bucketBy(
        min(2 * side * side, _MOST_BUCKETS), "cell").saveAsTable(table)
    try:
        pairs = spark.table(table)
        known = settled(_packed_parts(pairs, side))
        size = known.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("pairs", "last_words"))).first()
        line, at = F.sequence(F.lit(0), F.lit(side - 1)), F.col("part") % side
        cells = F.array_union(F.transform(line, lambda i: at * side + i),
                              F.transform(line, lambda i: i * side + at))
        dealt = known.select(F.explode(cells).alias("cell"), "n_words", "words")

        def summed(cell: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
            return _summed(cell, words, side, *size)

        sums = pairs.groupBy("cell").cogroup(dealt.groupBy("cell")).applyInPandas(
            summed, _SUMS)
        if side * side > _MOST_BUCKETS:
            sums = sums.mapInPandas(_added_up, _SUMS)
        return settled(sums.groupBy("batch").applyInPandas(
            _perplexities, "text_hash long, word_log_ppl double"))
    finally:
        spark.sql(f"DROP TABLE {table}")
