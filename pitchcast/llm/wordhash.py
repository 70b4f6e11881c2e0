"""64-bit hashes of the words of a text, computed for all its characters at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def codes(text: str) -> np.ndarray:
    """The text's code points; lone surrogates count as themselves."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that all their bits depend on each other."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    powers = np.full(max(count, 1), _BASE, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_SHORT = _powers(256)


def word_starts(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words start (runs of other characters than ASCII white space), and the
    mask of their characters."""
    inside = (chars != 0x20) & ((chars < 0x09) | (chars > 0x0D))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    return np.flatnonzero(first), inside


def hash_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for each run of ``values`` that begins at ``starts``; zeros do not count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = np.diff(starts, append=len(values))
    within = np.arange(starts[0], len(values)) - np.repeat(starts, sizes)
    longest = int(sizes.max())
    powers = _SHORT if longest <= len(_SHORT) else _powers(longest)
    terms = values[starts[0]:].astype(np.uint64) * powers[within]
    return mix(np.add.reduceat(terms, starts - starts[0]))


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word of ``text``, in order."""
    chars = codes(text)
    starts, inside = word_starts(chars)
    return hash_runs(np.where(inside, chars, 0), starts)


def chained(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive hashes, in order."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    count = len(hashes) - size + 1
    out = hashes[:count]
    for i in range(1, size):
        out = mix(out * np.uint64(3) + hashes[i:i + count])
    return out
