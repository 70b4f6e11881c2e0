"""Byte-pair encoding with a compiled merge automaton.

A tokenizer file's merges are compiled, in order, into a deterministic automaton over
tokens. It starts with one state and a loop for every byte. The gadget for a merge
``u v -> uv`` adds an arc ``uv`` beside every path ``u v`` and then removes that path, so
the automaton accepts exactly the token sequences that the merges can leave behind. For
each text there is one such sequence: its encoding.

The state after a token depends on that token alone, so the automaton is kept in factored
form. It holds the removed pair of each gadget and the two parts of each token; a
transition is derived from these at its first use and then looked up.

Texts are first split into words as byte-level tokenizers do (contractions, letters,
numbers, other signs, each with one leading space, and white space). An encoding is a
binary value, the ids as little-endian unsigned 32-bit integers. Decoding emits the byte
labels of the ids' arcs.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.llm.tables import DOCUMENTS, read_table, texts

TOKENIZER_FILE = "byte_bpe_50k.json"
ID_BYTES = 4
# Words whose encodings a worker remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 600_000

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_NEVER = 1 << 60
_START = 4


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _character_kinds() -> np.ndarray:
    kinds = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        group = unicodedata.category(chr(code))[0]
        if group in "LNZ":
            kinds[code] = {"L": _LETTER, "N": _NUMBER, "Z": _SPACE}[group]
    kinds[[*range(0x09, 0x0E), 0x85]] = _SPACE
    return kinds


class MergeAutomaton:
    """The compiled automaton with its word splitter; encodes and decodes single texts."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]],
                 special: dict[str, int]):
        letters = _byte_letters()
        self.labels = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for token, i in vocabulary.items():
            self.labels[i] = bytes(letters[c] for c in token)
        self.special = special
        for token, i in special.items():
            self.labels[i] = token.encode()
        size = len(self.labels)
        self.left, self.right, self.born = [-1] * size, [-1] * size, [-1] * size
        self.removed: dict[tuple[int, int], int] = {}
        self.arcs = {self.labels[vocabulary[c]]: vocabulary[c] for c in letters if c in vocabulary}
        for rank, (a, b) in enumerate(merges):
            self._add_gadget(rank, vocabulary[a], vocabulary[b], vocabulary[a + b])
        # The longest arc that starts with some bytes, so that no longer one is tried there.
        self.reach: dict[bytes, int] = {}
        for label in self.arcs:
            start = label[:_START]
            self.reach[start] = max(self.reach.get(start, 0), len(label))
        self.kinds = _character_kinds()
        self._start_run()

    @classmethod
    def from_file(cls, path: str) -> MergeAutomaton:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m)
                  for m in stored["model"]["merges"]]
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        return cls(stored["model"]["vocab"], merges, special)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("transitions", "words")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._start_run()

    def _start_run(self) -> None:
        self.transitions: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}

    def _add_gadget(self, rank: int, u: int, v: int, merged: int) -> None:
        # Without a path u v at this point, the merge can never apply and adds no arc.
        if self._passes(u, v):
            self.arcs[self.labels[merged]] = merged
        self.left[merged], self.right[merged], self.born[merged] = u, v, rank
        self.removed[u, v] = rank

    def _passes(self, x: int, y: int) -> bool:
        """Whether an arc ``y`` leaves the state after ``x``.

        Goes back in time through the pieces that met at the border of the two tokens. If
        one of the gadgets removed such a pair while both pieces were there, the merge
        would have joined them. In a run of equal pieces the left pair is merged first.
        """
        x_until = y_until = _NEVER
        while True:
            rank = self.removed.get((x, y))
            if rank is not None and rank < x_until and rank <= y_until:
                return False
            if self.born[x] > self.born[y]:
                x_until, x = self.born[x], self.right[x]
            elif self.born[y] >= 0:
                y_until, y = self.born[y], self.left[y]
            else:
                return True

    def _encode_word(self, word: bytes) -> bytes:
        """The one accepted path that spells ``word``, tried from long arcs to short ones."""
        arcs, transitions, longest = self.arcs, self.transitions, self.reach
        whole = arcs.get(word)
        if whole is not None:
            return whole.to_bytes(ID_BYTES, "little")
        path, last, at, end, dead = [], None, 0, len(word), set()
        stop = min(end, longest.get(word[:_START], _START - 1))
        while at < end:
            while stop > at:
                token = arcs.get(word[at:stop])
                if token is not None and stop not in dead:
                    if last is None:
                        break
                    step = (last, token)
                    passes = transitions.get(step)
                    if passes is None:
                        passes = transitions[step] = self._passes(last, token)
                    if passes:
                        break
                stop -= 1
            else:
                # Only one accepted path leads to a position, so a dead end stays one.
                dead.add(at)
                stop = at - 1
                at -= len(self.labels[path.pop()])
                last = path[-1] if path else None
                continue
            path.append(token)
            last, at = token, stop
            stop = min(end, at + longest.get(word[at:at + _START], _START - 1))
        return b"".join([i.to_bytes(ID_BYTES, "little") for i in path])

    def split(self, text: str) -> list[str]:
        """``text`` cut into words; joined, they give it back."""
        if not text:
            return []
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kinds = self.kinds[codes]
        starts = np.ones(len(codes) + 1, bool)
        starts[1:-1] = kinds[1:] != kinds[:-1]
        # The last white space before a word stands alone, or joins the word if it is a space.
        before = np.flatnonzero((kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE))
        starts[before] = True
        starts[before[codes[before] == 0x20] + 1] = False
        quotes = np.flatnonzero(codes == 0x27)
        if len(quotes):
            for at in quotes[starts[quotes]].tolist():
                tail = text[at + 1:at + 3]
                size = 2 if tail in ("re", "ve", "ll") else 1 if tail[:1] in tuple("stmd") else 0
                if size:
                    starts[at + 1] = False
                    starts[at + 1 + size] = True
        cuts = np.flatnonzero(starts).tolist()
        return [text[a:b] for a, b in zip(cuts, cuts[1:])]

    def _encode_plain(self, text: str) -> bytes:
        words, known = self.split(text), self.words
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            pass
        if len(known) > REMEMBERED_WORDS:
            known.clear()
            self.transitions.clear()
        for word in words:
            if word not in known:
                known[word] = self._encode_word(word.encode())
        return b"".join([known[w] for w in words])

    def encode(self, text: str) -> bytes:
        for token, i in self.special.items():
            if token in text:
                return i.to_bytes(ID_BYTES, "little").join(map(self.encode, text.split(token)))
        return self._encode_plain(text)

    def decode(self, ids: bytes) -> str:
        labels = self.labels
        return b"".join([labels[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode(
            errors="replace")


class Tokenizer:
    """Encodes and decodes columns with one automaton, sent to each worker once.

    The automaton's size is bounded by the vocabulary file, which only the Spark driver reads.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.shared = spark.sparkContext.broadcast(
            MergeAutomaton.from_file(path or tokenizer_path()))

    def encode(self, text: Column) -> Column:
        """The ids of each text, as little-endian unsigned 32-bit integers; null for null."""
        shared = self.shared

        @F.pandas_udf("binary")
        def encode_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encode = shared.value.encode
            for batch in batches:
                yield pd.Series([None if t is None else encode(t) for t in batch], dtype=object)

        return encode_texts(text)

    def decode(self, ids: Column) -> Column:
        """The text of each encoding; bytes that are no valid UTF-8 become U+FFFD."""
        shared = self.shared

        @F.pandas_udf("string")
        def decode_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            decode = shared.value.decode
            for batch in batches:
                yield pd.Series([None if i is None else decode(i) for i in batch], dtype=object)

        return decode_ids(ids)

    def round_trip(self, text: Column) -> Column:
        """``ids`` and ``decoded`` of each text, made by the same worker; null for null."""
        shared = self.shared

        @F.pandas_udf("ids binary, decoded string")
        def encode_and_decode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            automaton = shared.value
            for batch in batches:
                ids = [None if t is None else automaton.encode(t) for t in batch]
                yield pd.DataFrame({"ids": ids, "decoded": [
                    None if i is None else automaton.decode(i) for i in ids]}, dtype=object)

        return encode_and_decode(text)


def n_ids(ids: Column) -> Column:
    return (F.octet_length(ids) / ID_BYTES).cast("long")


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number of its ids and digests of the ids and of their decoded text."""
    decoded = texts(read_table(spark, folder, DOCUMENTS)).select(
        "doc_id", Tokenizer(spark).round_trip(F.col("text")).alias("r")).select("doc_id", "r.*")
    return decoded.select(
        "doc_id", n_ids(F.col("ids")).alias("n_tokens"),
        F.sha2(F.col("ids"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
