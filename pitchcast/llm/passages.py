"""Removal of passages that an earlier document already has, byte by byte.

A byte goes if it lies in a string of ``length`` bytes that also starts in a document with a
smaller id. All documents are judged as they came in, not by what is left of earlier ones.

1. Every window of ``length`` bytes names the smallest of its 16-byte strings (its anchor), so
   equal windows name the same one, at the same place. Anchors that two documents share are
   found by their hashes; the rest of the texts need no comparison.
2. The windows around a shared anchor form a segment. Segments with the same anchor are laid on
   top of each other and get one more symbol each per round, from the last column to the first.
   A round passes once through the symbols, in the order of the suffixes that follow them (the
   column's part of the collection's Burrows-Wheeler transform), and so gets the order of the
   longer suffixes and their common prefixes with their neighbours.
3. Neighbours with a common prefix of ``length`` or more are equal windows, and all but those of
   the smallest id are removed.

Equal segments are first compared within a batch of documents, where one copy stands for all, so
a group of copies never meets in a single task. Between the steps, Spark shuffles packed arrays.

A null text counts as empty. A null id counts as larger than all others. Rows with equal ids do
not match each other. Other columns are not read, so their names cannot clash.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.llm.tables import DOCUMENTS, read_table
from pitchcast.llm.wordhash import mix

GRAM = 16
# Odd multipliers that join two strings of 1, 2, 4 and 8 bytes.
_FACTORS = tuple(map(np.uint64, (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F,
                                 0x165667B19E3779F9, 0xD6E8FEB86659FD93)))
LENGTH = 50
# Bytes looked at together: long texts are cut into overlapping pieces of this size.
PIECE = 1 << 20
BUCKET_BYTES = 32 << 20
_PLACE_BITS = np.uint64(22)
# No UTF-8 text holds this byte. It fills a segment up to its full width.
_BLANK = 0xFF
_LAST_ID = np.iinfo(np.int64).max
_PACKED = ("bucket int, answer boolean, grams binary, places binary, segments binary, "
           "owners binary, documents binary")


def _pieces(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of several texts in a row, with the number and the place of each text's piece."""
    parts, size = [], 0
    for number, text in enumerate(texts):
        for at in range(0, max(len(text) - length + 1, 0), PIECE - length + 1):
            part = text[at:at + PIECE]
            if size + len(part) > PIECE:
                yield _joined(parts)
                parts, size = [], 0
            parts.append((number, at, part))
            size += len(part)
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for _, _, p in parts])
    starts = np.cumsum(sizes) - sizes
    return (np.frombuffer(b"".join(p for _, _, p in parts), np.uint8),
            np.column_stack([starts, starts + sizes]),
            np.array([(number, at) for number, at, _ in parts]))


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The hash (48 bits) and place of every anchor in ``data``, and its first and last window's
    start."""
    grams = data.astype(np.uint64)
    for level, factor in enumerate(_FACTORS):
        grams = grams[:-1 << level] * factor + grams[1 << level:]
    grams = mix(grams)
    place = np.arange(len(grams), dtype=np.uint64)
    least = (grams >> _PLACE_BITS << _PLACE_BITS) | place
    span, covered = length - GRAM + 1, 1
    while covered < span:
        step = min(covered, span - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    inside = np.zeros(len(least) + 1, np.int32)
    np.add.at(inside, bounds[:, 0], 1)
    np.add.at(inside, np.minimum(bounds[:, 1] - length + 1, len(least)), -1)
    windows = np.flatnonzero(np.cumsum(inside)[:-1])
    named = (least[windows] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.diff(named, prepend=-1))
    last = np.append(new[1:], len(named)) - 1
    return grams[named[new]] >> np.uint64(16), named[new], windows[new], windows[last]


def _packed(batch: pd.DataFrame, owner: np.ndarray, grams: np.ndarray, chosen: np.ndarray,
            buckets: int, **columns: np.ndarray) -> pd.DataFrame:
    """One row for each bucket, with the chosen rows of the arrays in it, by anchor. ``owner``, a
    row number in the batch, is stored as a place in a list of the keys and ids of its documents.
    The anchors themselves are left out if there are ``columns``: segments hold them."""
    bucket = (grams % np.uint64(buckets)).astype(np.int64)
    chosen = chosen[np.lexsort((grams[chosen], bucket[chosen]))]
    numbers, starts = np.unique(bucket[chosen], return_index=True)
    parts = np.split(chosen, starts[1:]) if len(numbers) else []
    known = batch[["key", "id"]].to_numpy(np.int64)
    listed = [np.unique(owner[p], return_inverse=True) for p in parts]
    return pd.DataFrame({
        "bucket": numbers.astype(np.int32), "answer": False,
        "owners": [_planes(at.astype(np.uint32)) for _, at in listed],
        "documents": [known[own].tobytes() for own, _ in listed]} | {
        name: [_planes(values[p]) for p in parts] for name, values in columns.items()} | (
        {} if columns else {"grams": [_planes(np.diff(grams[p], prepend=np.uint64(0)))
                                      for p in parts]}), columns=_names(_PACKED))


def _planes(values: np.ndarray) -> bytes:
    """All first bytes of the values, then all second bytes and so on: small values leave long
    runs of zeros, which the shuffle's compression removes. Text is compressed here, as that
    needs to look further back."""
    if values.ndim == 2:
        return zlib.compress(values.tobytes(), 6)
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(planes: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _grams(packed: pd.DataFrame) -> np.ndarray:
    return np.concatenate([np.cumsum(_from_planes(g, np.uint64)) for g in packed["grams"]])


def _documents(packed: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The keys and ids of the documents that the packed arrays' rows belong to."""
    return np.concatenate([
        np.frombuffer(documents, np.int64).reshape(-1, 2)[_from_planes(owners, np.uint32)]
        for owners, documents in zip(packed["owners"], packed["documents"])]).T


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


def _answers(keys: np.ndarray, values: np.ndarray, buckets: int) -> pd.DataFrame:
    """One row for each bucket of documents, with their keys and a value for each. It passes
    through the step after this one as it is."""
    bucket = keys % buckets
    order = np.lexsort((keys, bucket))
    numbers, starts = np.unique(bucket[order], return_index=True)
    parts = np.split(order, starts[1:]) if len(numbers) else []
    return pd.DataFrame({"bucket": numbers.astype(np.int32), "answer": True,
                         "owners": [keys[p].tobytes() for p in parts],
                         "grams": [values[p].tobytes() for p in parts]}, columns=_names(_PACKED))


def _by_document(rows: pd.DataFrame) -> pd.DataFrame:
    """All values for each document of a bucket, in one row."""
    keys = np.frombuffer(b"".join(rows["owners"]), np.int64)
    values = np.frombuffer(b"".join(rows["grams"]), np.int64).reshape(len(keys), -1)
    order = np.argsort(keys, kind="stable")
    own, starts = np.unique(keys[order], return_index=True)
    return pd.DataFrame({"key": own, "answers": [
        p.tobytes() for p in np.split(values[order], starts[1:])]})


def _find_anchors(length: int, buckets: int):
    """Answers the documents that share an anchor within the batch; each anchor goes on once."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
            for data, bounds, parts in _pieces(batch["text"].tolist(), length):
                grams, places, _, _ = anchors(data, bounds, length)
                part = np.searchsorted(bounds[:, 0], places, "right") - 1
                found.append((grams, parts[part, 0]))
            grams, owner = (np.concatenate(x) for x in zip(*found))
            ids = batch["id"].to_numpy(np.int64)[owner]
            order = np.lexsort((ids, grams))
            grams, owner, ids = grams[order], owner[order], ids[order]
            starts = np.flatnonzero(np.diff(grams, prepend=~grams[:1]))
            if not len(starts):
                continue
            ends = np.append(starts[1:], len(grams)) - 1
            shared = ids[starts] != ids[ends]
            told = np.repeat(shared, ends - starts + 1)
            yield _answers(batch["key"].to_numpy(np.int64)[owner[told]], grams[told], buckets)
            # An anchor that is known to be shared is marked by two different ids.
            picked = np.concatenate([starts, ends[shared]])
            yield _packed(batch, owner, grams, picked, buckets)
    return find


def _share_anchors(buckets: int):
    """Answers the documents whose anchors others have too."""

    def share(rows: pd.DataFrame) -> pd.DataFrame:
        done = rows["answer"]
        packed = rows[~done]
        if not len(packed):
            return rows
        grams, (keys, ids) = _grams(packed), _documents(packed)
        order = np.lexsort((ids, grams))
        grams, keys, ids = grams[order], keys[order], ids[order]
        starts = np.flatnonzero(np.diff(grams, prepend=~grams[:1]))
        ends = np.append(starts[1:], len(grams)) - 1
        told = np.repeat(ids[starts] != ids[ends], ends - starts + 1)
        return pd.concat([rows[done], _answers(keys[told], grams[told], buckets)])
    return share


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    total = np.zeros(len(rows), np.uint64)
    for column in rows.view(np.uint64).T:
        total = mix(total * np.uint64(3) + column)
    return total


def _cut_segments(length: int, buckets: int):
    """Segments around the anchors that a document shares. Of equal ones in a batch, those of
    the smallest id go on; the others are answered: all their windows are known."""
    left = length - GRAM
    width = -(-(length + left) // 8) * 8

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shared = [np.unique(np.frombuffer(s, np.uint64)) for s in batch["answers"]]
            found = []
            for data, bounds, parts in _pieces(batch["text"].tolist(), length):
                grams, places, first, last = anchors(data, bounds, length)
                part = np.searchsorted(bounds[:, 0], places, "right") - 1
                owner = parts[part, 0]
                chosen = np.zeros(len(grams), bool)
                cuts = np.flatnonzero(np.diff(owner, prepend=-1))
                for a, b in zip(cuts, np.append(cuts[1:], len(owner))):
                    known = shared[owner[a]]
                    at = np.minimum(np.searchsorted(known, grams[a:b]), len(known) - 1)
                    chosen[a:b] = known[at] == grams[a:b]
                grams, places, first, last, part = (
                    x[chosen] for x in (grams, places, first, last, part))
                columns = places[:, None] - left + np.arange(width)
                real = (columns >= first[:, None]) & (columns < last[:, None] + length)
                segments = np.where(real, data[np.clip(columns, 0, len(data) - 1)], _BLANK)
                windows = _bits(first - places + left, last - places + left)
                found.append((grams, parts[part, 0], places - bounds[part, 0] + parts[part, 1],
                              windows, segments.astype(np.uint8)))
            if not found:
                continue
            grams, owner, places, windows, segments = (np.concatenate(x) for x in zip(*found))
            if not len(grams):
                continue
            keys, ids = batch[["key", "id"]].to_numpy(np.int64)[owner].T
            like = mix(_row_hashes(segments) ^ grams)
            order = np.lexsort((ids, like))
            starts = np.flatnonzero(np.diff(like[order], prepend=~like[order][:1]))
            first = order[np.repeat(starts, np.diff(starts, append=len(order)))]
            later = (ids[order] > ids[first]) & (segments[order] == segments[first]).all(axis=1)
            late, rest = order[later], order[~later]
            yield _answers(keys[late], np.column_stack([places[late], windows[late]]), buckets)
            yield _packed(batch, owner, grams, rest, buckets, segments=segments,
                          places=places.astype(np.uint32))
    return cut


def _bits(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A number with the bits from ``first`` to ``last`` set."""
    one = np.int64(1)
    return (one << (last + 1)) - (one << first)


def known_windows(groups: np.ndarray, ids: np.ndarray, segments: np.ndarray,
                  length: int) -> np.ndarray:
    """For each segment, bit ``i`` is set if the window from column ``i`` on is also in a
    segment of the same group with a smaller id.

    ``order`` holds the segments by group and then by what follows the current column;
    ``common`` is the length of the prefix that each has in common with the one before it.
    """
    result = np.zeros(len(groups), np.int64)
    order = np.argsort(groups, kind="stable")
    group = np.cumsum(np.diff(groups[order], prepend=~groups[order][:1]) != 0)
    common = np.zeros(len(order), np.int16)
    for column in range(2 * length - GRAM - 1, -1, -1):
        symbols = segments[order, column]
        keys = group * 256 + symbols
        moved = np.argsort(keys, kind="stable")
        keys = keys[moved]
        same = np.flatnonzero((keys[1:] == keys[:-1]) & (keys[1:] % 256 != _BLANK)) + 1
        longer = np.zeros(len(order), np.int16)
        if len(same):
            # The least common prefix between two suffixes that the same symbol precedes.
            between = np.column_stack([moved[same - 1] + 1, moved[same] + 1]).ravel()
            longer[same] = 1 + np.minimum.reduceat(np.append(common, 0), between)[::2]
        order, common = order[moved], longer
        if column <= length - GRAM:
            starts = np.flatnonzero(common < length)
            smallest = np.minimum.reduceat(ids[order], starts)
            later = ids[order] > np.repeat(smallest, np.diff(starts, append=len(order)))
            result[order[later]] |= np.int64(1) << np.int64(column)
    return result


def _compare_segments(length: int, buckets: int):
    width = -(-(2 * length - GRAM) // 8) * 8

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        done = rows["answer"]
        packed = rows[~done]
        if not len(packed):
            return rows
        keys, ids = _documents(packed)
        segments = np.frombuffer(b"".join(map(zlib.decompress, packed["segments"])), np.uint8)
        segments = segments.reshape(-1, width)
        anchor = np.ascontiguousarray(segments[:, length - GRAM:length]).view(np.uint64)
        groups = mix(anchor[:, 0] * _FACTORS[0] + mix(anchor[:, 1]))
        windows = known_windows(groups, ids, segments, length)
        hit = windows != 0
        places = np.concatenate([_from_planes(p, np.uint32) for p in packed["places"]]).astype(np.int64)
        return pd.concat([rows[done], _answers(
            keys[hit], np.column_stack([places[hit], windows[hit]]), buckets)])
    return compare


def _digest(length: int, keep_text: bool):
    columns = np.arange(length - GRAM + 1)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, answers in zip(batch["text"], batch["answers"]):
                found = np.frombuffer(answers or b"", np.int64)
                removed, spans, kept = 0, 0, text
                if len(found):
                    places, windows = found.reshape(-1, 2).T
                    anchor, column = np.nonzero(windows[:, None] >> columns & 1)
                    starts = places[anchor] - length + GRAM + column
                    edges = np.bincount(starts, minlength=len(text) + 1)
                    edges -= np.bincount(starts + length, minlength=len(text) + 1)
                    gone = np.cumsum(edges[:-1]) > 0
                    removed = int(gone.sum())
                    spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((len(text), removed, spans,
                             kept if keep_text else hashlib.sha256(kept).hexdigest()))
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(
                rows, columns=["n_bytes", "n_removed", "n_spans", "kept"], index=batch.index)],
                axis=1)
    return digest


def without_known_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           length: int = LENGTH, keep_text: bool = True) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``
    of every document. ``kept`` is what remains, as bytes, because a cut may fall inside a
    character; without ``keep_text`` it is the SHA-256 of that in hexadecimal.

    ``length`` may be 16 to 77.
    """
    if not GRAM <= length <= GRAM + 61:
        raise ValueError(f"length must be {GRAM} to {GRAM + 61}, not {length}")
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", F.coalesce("doc_id", F.lit(_LAST_ID)).alias("id"),
        F.xxhash64("doc_id", "text").alias("key"), "text")
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1

    def by_document(answers: DataFrame) -> DataFrame:
        return answers.where("answer").groupBy("bucket").applyInPandas(
            _by_document, "key long, answers binary")

    shared = (rows.mapInPandas(_find_anchors(length, buckets), _PACKED)
              .groupBy("bucket").applyInPandas(_share_anchors(buckets), _PACKED))
    known = (rows.join(by_document(shared), "key")
             .mapInPandas(_cut_segments(length, buckets), _PACKED)
             .groupBy("bucket").applyInPandas(_compare_segments(length, buckets), _PACKED))
    return rows.join(by_document(known), "key", "left").mapInPandas(
        _digest(length, keep_text), "doc_id long, n_bytes long, n_removed long, n_spans long, "
        f"kept {'binary' if keep_text else 'string'}")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of the folder's documents, as counts and a digest."""
    return without_known_passages(read_table(spark, folder, DOCUMENTS),
                                  keep_text=False).withColumnRenamed("kept", "kept_sha256")
