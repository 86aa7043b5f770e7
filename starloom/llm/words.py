"""Words of whole texts as arrays of 64-bit hashes, for use inside Spark tasks.

A word is a run of characters other than ASCII white space (tab to carriage
return, and space). Texts are hashed where they lie in the Arrow buffer, a few
megabytes at a time, so that a task's memory does not grow with its partition.
Equal words have equal hashes in every task; different words differ but for a
chance of about 2^-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
_U64 = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15  # odd, and 5 modulo 8: its powers repeat only after 2^62 steps
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    steps = np.full(_BLOCK, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS, _INVERSES = _powers(_BASE), _powers(_INVERSE)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class SpanHashes:
    """Hashes of any spans of a byte array, each from two prefix sums."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        scale, total = 1, 0
        for at in range(0, len(data), _BLOCK):
            part = data[at : at + _BLOCK]
            own = np.cumsum(_BYTE_VALUES[part] * _POWERS[: len(part)])
            own = own * np.uint64(scale) + np.uint64(total)
            self._sums[at + 1 : at + 1 + len(part)] = own
            scale, total = scale * pow(_BASE, _BLOCK, 1 << 64) & _U64, int(own[-1])
        shift = pow(_INVERSE, _BLOCK, 1 << 64)
        blocks = [1]
        for _ in range(len(data) // _BLOCK):
            blocks.append(blocks[-1] * shift & _U64)
        self._blocks = np.array(blocks, np.uint64)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = _INVERSES[starts % _BLOCK] * self._blocks[starts // _BLOCK]
        return mix((self._sums[ends] - self._sums[starts]) * back)


@dataclass
class Words:
    """The words of some consecutive texts.

    ``data`` holds the texts' bytes and ``offsets`` where each begins (one more
    for the end). Word i is ``data[starts[i]:ends[i]]``; the words of text t are
    those from ``first[t]`` to ``first[t + 1]``.
    """

    row: int  # position of the first text in the array it came from
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def texts(self) -> np.ndarray:
        """For each word, which text it lies in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and, for each text, the first of its words."""
    space = _IS_SPACE[data]
    fresh = np.ones(len(data) + 1, bool)  # nothing of the same word stands before this byte
    fresh[1:] = space
    fresh[offsets] = True
    starts = np.flatnonzero(~space & fresh[:-1])
    closed = np.ones(len(data), bool)  # the word, if any, ends with this byte
    closed[:-1] = space[1:]
    closed[offsets[offsets > 0] - 1] = True
    ends = np.flatnonzero(~space & closed) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string array; a null counts as an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def pieces(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut a sequence into runs of at most ``most`` in total size (a larger element stands alone)."""
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
        yield at, to
        at = to


def words_of(texts: pa.Array, lower: bool = False, most_bytes: int = 4 << 20) -> Iterator[Words]:
    """The words of all texts of an array, in pieces of whole texts of about ``most_bytes``.

    ``lower`` folds A-Z to a-z first. Null and empty texts have no words.
    """
    data, offsets = text_buffers(texts)
    for a, b in pieces(np.diff(offsets), most_bytes):
        part, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        part = _LOWER[part] if lower else part
        starts, ends, first = split_words(part, own)
        yield Words(a, part, own, starts, ends, first, SpanHashes(part).of(starts, ends))


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words that lies in one text, and the word it starts with."""
    n = len(words.hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words.hashes[k : k + n]
    texts = words.texts
    at = np.flatnonzero(texts[:n] == texts[width - 1 :])
    return mix(total[at]), at
