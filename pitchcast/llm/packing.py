"""Packing of tokenised documents into training sequences of one length.

Documents longer than a sequence fill whole sequences first. What is left of each document,
its tail, is packed by a plan that depends on the lengths only:

1. Tails are counted by length class (a 256th of a sequence). All combinations of up to
   three classes that fill a sequence are enumerated, and non-negative least squares gives
   the number of times to use each, so that together they match the counts. The numbers
   are rounded down.
2. The remaining tails are combined greedily, longest first, where that wastes little.
3. Tails for which no good partners exist are cut at powers of two. These blocks fill
   sequences without a gap, and the last blocks form shorter sequences that need no
   padding because their length is a power of two too.

Only the 256 counts reach the Spark driver. Tails get ranks within their class, and the plan
maps ranges of ranks to sequences.

A null or empty text is a document of one token, its end mark. Repeated rows are packed
once each.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchcast.llm.bpe import ID_BYTES, Tokenizer, n_ids
from pitchcast.llm.running import with_running_total
from pitchcast.llm.tables import DOCUMENTS, read_table, settled, texts

SEQUENCE_TOKENS = 2048
END_ID = 1
CLASSES = 256
# The greedy step accepts a combination that leaves up to this many classes unfilled.
LARGEST_GAP = 4
# Sequence numbers are spread over this many kinds of sequence, so that they never clash.
_KINDS = 32
_COMBINED, _WHOLE, _BLOCKS = 0, 1, 2


class Combination(NamedTuple):
    """Length classes that share a sequence, and how many such sequences to build."""

    classes: tuple[int, ...]
    times: int


def _fillings() -> np.ndarray:
    """Every way to fill a sequence with one, two or three classes; absent ones are 0."""
    a, b = np.meshgrid(np.arange(CLASSES), np.arange(CLASSES), indexing="ij")
    c = CLASSES - a - b
    ordered = (a <= b) & (b <= c)
    return np.stack([a[ordered], b[ordered], c[ordered]], axis=1)


def solve_repeats(counts: np.ndarray, fillings: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose class totals come closest to ``counts``.

    An active-set solver: it adds the filling that reduces the error most, solves for the
    fillings in use, and drops those that would become negative.
    """
    scale = max(counts.sum(), 1)
    target = counts / scale
    columns = np.zeros((len(fillings), CLASSES + 1))
    for part in fillings.T:
        np.add.at(columns, (np.arange(len(fillings)), part), 1)
    columns[:, 0] = 0
    repeats, used = np.zeros(len(fillings)), np.zeros(len(fillings), bool)
    for _ in range(4 * CLASSES):
        gain = columns @ (target - columns[used].T @ repeats[used])
        gain[used] = 0
        best = int(gain.argmax())
        if gain[best] <= 1e-9:
            break
        used[best] = True
        while True:
            active = np.flatnonzero(used)
            solved = np.linalg.lstsq(columns[active].T, target, rcond=None)[0]
            if (solved > 0).all():
                repeats[:] = 0
                repeats[active] = solved
                break
            falling = solved <= 0
            old = repeats[active]
            step = (old[falling] / (old[falling] - solved[falling] + 1e-30)).min()
            repeats[active] = old + step * (solved - old)
            used[active[falling & (repeats[active] <= 1e-15)]] = False
            repeats[~used] = 0
    return repeats * scale


def plan_combinations(counts: np.ndarray) -> list[Combination]:
    """Combinations for tails counted by class (``counts[c]`` of class c, from 1).

    Tails that no combination takes are left to be cut.
    """
    left, plan = counts.astype(np.int64), []

    def take(classes: list[int], most: int) -> None:
        kinds, each = np.unique(classes, return_counts=True)
        times = min(most, int((left[kinds] // each).min()))
        if times:
            left[kinds] -= times * each
            plan.append(Combination(tuple(classes), times))

    fillings = _fillings()
    repeats = solve_repeats(left, fillings)
    for i in np.argsort(-repeats, kind="stable"):
        if repeats[i] < 1:
            break
        take([int(c) for c in fillings[i] if c], int(repeats[i]))
    for longest in range(CLASSES, 0, -1):
        while left[longest]:
            room, classes, free = CLASSES, [], left.copy()
            for c in range(longest, 0, -1):
                fits = min(int(free[c]), room // c)
                classes += [c] * fits
                room -= c * fits
            if room > LARGEST_GAP:
                break
            take(classes, int(left[longest]))
    return plan


def _checksum(ids: Column, start: Column, length: Column) -> Column:
    return F.crc32(F.substring(ids, (start * ID_BYTES + 1).cast("int"),
                               (length * ID_BYTES).cast("int")))


def measure(encoded: DataFrame, id_col: str, ids_col: str, window: int) -> DataFrame:
    """Per document: its tokens, its full pieces, its tail, and the tail's blocks.

    All checksums are taken here, in the pass that has the ids, so that later steps move
    only lengths.
    """
    ids = F.concat(F.col(ids_col), F.lit(bytearray(END_ID.to_bytes(ID_BYTES, "little"))))
    df = encoded.select(F.col(id_col).alias("doc_id"), ids.alias("ids"))
    df = df.withColumn("doc_tokens", n_ids(F.col("ids")))
    full = F.floor(F.col("doc_tokens") / window)
    tail = F.col("doc_tokens") % window

    def piece(start: Column, length: Column) -> Column:
        return F.struct(start.cast("long").alias("start"), length.cast("long").alias("length"),
                        _checksum(F.col("ids"), start, length).alias("ids_crc32"))

    def block(size: int) -> Column:
        # The larger blocks of the tail, the higher bits of its length, come first.
        start = full * window + F.floor(tail / (2 * size)) * (2 * size)
        return F.when(tail.bitwiseAND(F.lit(size)) != 0, piece(start, F.lit(size)))

    sizes = [1 << i for i in reversed(range(window.bit_length() - 1))]
    return df.select(
        "doc_id", "doc_tokens", full.alias("n_full"), tail.alias("tail"),
        F.transform(F.sequence(F.lit(1).cast("long"), full + 1),
                    lambda i: F.when(i <= full, piece((i - 1) * window, F.lit(window)))
                    ).alias("full"),
        F.when(tail > 0, piece(full * window, tail)).alias("rest"),
        F.array_compact(F.array(*map(block, sizes))).alias("blocks"))


def pack(encoded: DataFrame, id_col: str = "doc_id", ids_col: str = "ids",
         window: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: where it starts in its document and where it lies in a sequence.

    ``ids_col`` holds encodings (see ``bpe``); each document is closed by the end mark.
    ``window`` must be a power of two, at least 256.
    """
    if window < CLASSES or window & (window - 1):
        raise ValueError(f"a sequence must hold a power of two of tokens, {CLASSES} or more")
    spark = encoded.sparkSession
    docs = settled(measure(encoded, id_col, ids_col, window))
    tails = docs.where("tail > 0").select(
        "doc_id", "doc_tokens", "rest", "blocks",
        F.ceil(F.col("tail") / (window // CLASSES)).cast("int").alias("class"))
    counts = np.zeros(CLASSES + 1, np.int64)
    for row in tails.groupBy("class").count().collect():
        counts[row["class"]] = row["count"]
    plan = plan_combinations(counts)

    slots, taken, first = [], np.zeros(CLASSES + 1, np.int64), 0
    for classes, times in plan:
        for slot, c in enumerate(classes):
            slots.append((c, int(taken[c]), int(taken[c]) + times, first, slot))
            taken[c] += times
        first += times
    slot_table = spark.createDataFrame(
        slots, "slot_class int, from_rank long, to_rank long, first long, slot int")

    ranked = with_running_total(tails, F.lit(1), ["class"], ["doc_id", "rest"], "rank",
                                int(counts.sum()))
    placed = ranked.join(
        F.broadcast(slot_table),  # bounded: it depends on the number of classes only
        (F.col("class") == F.col("slot_class")) & (F.col("rank") >= F.col("from_rank"))
        & (F.col("rank") < F.col("to_rank")), "left")
    placed = settled(placed.select(
        "doc_id", "doc_tokens", "slot", "rest", F.when(F.col("slot").isNull(), F.col("blocks"))
        .alias("blocks"), (F.col("first") + F.col("rank") - F.col("from_rank")).alias("sequence")))

    def rows(df: DataFrame, piece: str, kind: Column, sequence: Column, offset: Column):
        return df.select("doc_id", f"{piece}.start", f"{piece}.length", f"{piece}.ids_crc32",
                         "doc_tokens", (sequence * _KINDS + kind).cast("long").alias("sequence_id"),
                         offset.cast("long").alias("offset"))

    before = F.sum("rest.length").over(Window.partitionBy("sequence").orderBy("slot").rowsBetween(
        Window.unboundedPreceding, -1))
    combined = rows(placed.where("slot is not null").withColumn("before", before), "rest",
                    F.lit(_COMBINED), F.col("sequence"), F.coalesce("before", F.lit(0)))

    long_docs = docs.where("n_full > 0").select("doc_id", "doc_tokens", "n_full", "full")
    numbered = with_running_total(long_docs.withColumn("kind", F.lit(_WHOLE)), F.col("n_full"),
                                  ["kind"], ["doc_id", "full"], "earlier", long_docs.count())
    whole = numbered.select("doc_id", "doc_tokens", "earlier", F.posexplode("full").alias("i", "p"))
    whole = rows(whole.where("p is not null"), "p", F.lit(_WHOLE), F.col("earlier") + F.col("i"),
                 F.lit(0))

    cut = placed.where("slot is null").select("doc_id", "doc_tokens", F.explode("blocks").alias("p"))
    cut = cut.withColumn("size", F.col("p.length"))
    cut = with_running_total(cut, F.lit(1), ["size"], ["doc_id", "p"], "rank", cut.count())
    # Blocks left over after the full sequences form sequences of a power of two of blocks:
    # one for each bit of their number, the highest bit first.
    each = F.lit(window) / F.col("size")
    last = F.floor(F.col("rank_all") / each) * each
    over, at = F.col("rank_all") - last, F.col("rank") - last
    bit = F.floor(F.log2(over.cast("long").bitwiseXOR(at.cast("long"))) + 1e-9)
    start = F.when(at < 0, F.floor(F.col("rank") / each) * each).otherwise(
        last + F.floor(at / F.pow(F.lit(2), bit + 1)) * F.pow(F.lit(2), bit + 1))
    cut = cut.withColumn("first", start.cast("long"))
    blocks = rows(cut, "p", F.lit(_BLOCKS) + F.log2("size").cast("int"), F.col("first"),
                  (F.col("rank") - F.col("first")) * F.col("size"))
    return combined.unionByName(whole).unionByName(blocks)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder, packed into sequences of 2048 tokens."""
    return pack_texts(read_table(spark, folder, DOCUMENTS))


def pack_texts(docs: DataFrame) -> DataFrame:
    tokenizer = Tokenizer(docs.sparkSession)
    return pack(texts(docs).select("doc_id", tokenizer.encode(F.col("text")).alias("ids")))
