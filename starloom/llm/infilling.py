"""Reordering of texts for models that learn to fill in a missing middle part.

A text is cut between units, which are words with the white space before them.
The cuts are found in UTF-8 bytes taken eight at a time as one integer: arithmetic on
it marks the last byte of every unit, the marks are counted per integer, and a cut is
looked up first among the running counts, then inside one integer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import pieces, text_buffers

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_BYTES_AT_ONCE = 1 << 24
_ONES = np.uint64(0x0101010101010101)  # 1 in each byte
_HIGH = _ONES << np.uint64(7)  # the highest bit of each byte; marks are set there


def _at_least(low: np.ndarray, least: int) -> np.ndarray:
    """Marks the bytes that are ``least`` or more; all must be below 128."""
    return low + _ONES * np.uint64(128 - least) & _HIGH


def _white(words: np.ndarray) -> np.ndarray:
    """Marks blanks and the control characters from tab to carriage return."""
    low = words & ~_HIGH
    return (~_at_least(low ^ _ONES * np.uint64(0x20), 1) | _at_least(low, 0x09) & ~_at_least(low, 0x0E)) & ~words & _HIGH


class Marks:
    """Marked bytes, which can be counted up to a place and found by number."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))

    def count(self, end: np.ndarray) -> np.ndarray:
        """How many bytes before ``end`` are marked."""
        word, bits = end >> 3, (end & 7).astype(np.uint64) << np.uint64(3)
        return self._before[word] + np.bitwise_count(self._words[word] & (np.uint64(1) << bits) - np.uint64(1))

    def find(self, number: np.ndarray) -> np.ndarray:
        """The place of marked byte ``number``, counted from 0."""
        word = np.searchsorted(self._before, number, side="right") - 1
        left = (number - self._before[word]).astype(np.uint64)
        so_far = (self._words[word] >> np.uint64(7)) * _ONES  # in each byte: the marks in it and those before it
        return word * 8 + np.bitwise_count((left * _ONES | _HIGH) - so_far & _HIGH)


class Texts:
    """Some texts as one row of bytes, with marks on the last byte of each unit and on the first of each character."""

    def __init__(self, texts: pa.Array):
        data, places = text_buffers(texts)
        padded = np.full((len(data) // 8 + 1) * 8, 0x20, np.uint8)
        padded[: len(data)] = data
        self.data, self.start, self.end = memoryview(padded), places[:-1], places[1:]
        words = padded.view("<u8")
        white = _white(words)
        next_white = white >> np.uint64(8) | np.append(white[1:], _HIGH) << np.uint64(56)
        units = ~white & next_white & _HIGH
        last = self.end[self.end > self.start] - 1
        np.bitwise_or.at(units, last >> 3, np.uint64(0x80) << ((last & 7).astype(np.uint64) << np.uint64(3)))
        self._units, self._characters = Marks(units), Marks((~words | words << np.uint64(1)) & _HIGH)
        self._first = self._units.count(self.start)

    def units(self) -> np.ndarray:
        """How many units each text has."""
        return self._units.count(self.end) - self._first

    def after(self, units: np.ndarray) -> np.ndarray:
        """The place after so many units of each text."""
        places, some = self.start.copy(), units > 0
        places[some] = self._units.find((self._first + units)[some] - 1) + 1
        return places

    def characters(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._characters.count(end) - self._characters.count(start)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about 16 MB of text, or of one longer text."""
    for batch in batches:
        sizes = np.diff(text_buffers(batch["text"])[1])
        yield from (batch.slice(a, b - a) for a, b in pieces(sizes, _BYTES_AT_ONCE))


def _reorder(seed: int, percent: int, suffix_first: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    marks = [x.encode() for x in (PREFIX, SUFFIX, MIDDLE)]
    p, s, m = marks

    def reorder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            texts = Texts(batch["text"])
            drawn = b"".join(sha256(f"{seed}:{'' if x is None else x}".encode()).digest()[:16] for x in batch["key"].to_pylist())
            h = np.frombuffer(drawn, ">u4").reshape(-1, 4).astype(np.int64)
            n = texts.units()
            cuts = np.sort(h[:, :2] % (n + 1)[:, None], axis=1)
            first, second = texts.after(cuts[:, 0]), texts.after(cuts[:, 1])
            asked, spm = h[:, 2] % 100 < percent, h[:, 3] % 100 < suffix_first
            forms, out = [], []
            for a, b, c, d, wanted, other in zip(*(x.tolist() for x in (texts.start, first, second, texts.end, asked, spm))):
                text = bytes(texts.data[a:d])
                if not text or not wanted or any(x in text for x in marks):
                    forms.append("plain")
                    out.append(text)
                    continue
                prefix, middle, suffix = text[: b - a], text[b - a : c - a], text[c - a :]
                forms.append("spm" if other else "psm")
                out.append(b"".join((s, suffix, p, prefix, m, middle) if other else (p, prefix, s, suffix, m, middle)))
            forms = pa.array(forms)
            plain = pc.equal(forms, "plain")
            sizes = [pc.if_else(plain, None, pa.array(texts.characters(*x))) for x in ((texts.start, first), (first, second))]
            # The bytes come from valid strings cut between characters, so they need no second check.
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(n), forms, *sizes, pa.array(out, pa.binary()).view(pa.string())],
                                             ["key", "n_units", "form", "prefix_chars", "middle_chars", "text"])

    return reorder


def reorder_for_infilling(docs: DataFrame, key: str, text: str, percent: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Per document: key, n_units, form, prefix_chars, middle_chars and the reordered text.

    About ``percent`` of the documents are cut in three at random places between
    units and written with markers before each part: as prefix, suffix, middle (form
    ``psm``) or, for ``suffix_first`` percent of them, suffix, prefix, middle (``spm``).
    The others keep their text (``plain``), as do empty texts and those that hold a
    marker. A part may be empty. The choices depend on ``seed`` and the key alone.

    A null text counts as an empty one. Rows that repeat a key are each reordered,
    with the same choices; a null key counts as an empty one. An empty table gives no rows.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    schema = "key bigint, n_units bigint, form string, prefix_chars bigint, middle_chars bigint, text string"
    return rows.mapInArrow(_reorder(seed, percent, suffix_first), schema)


def _between(text: Column, start: str, end: str) -> Column:
    return F.substring_index(F.substring_index(text, start, -1), end, 1)


def original(text: Column, form: Column) -> Column:
    """The text as it was before :func:`reorder_for_infilling`."""
    psm = F.concat(_between(text, PREFIX, SUFFIX), F.substring_index(text, MIDDLE, -1), _between(text, SUFFIX, MIDDLE))
    spm = F.concat(_between(text, PREFIX, MIDDLE), F.substring_index(text, MIDDLE, -1), _between(text, SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(text)


def infilling_documents(spark, folder: str) -> DataFrame:
    """Reorder all documents for infilling, and show by checksums what came out and that the text can be had back."""
    found = reorder_for_infilling(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text")
    return found.select(
        F.col("key").alias("doc_id"), F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2(original(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )
