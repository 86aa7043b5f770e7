"""Token ids of whole texts, for use inside Spark tasks."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starloom.llm.words import SpanHashes, pieces, text_buffers

_MOST_PIECES = 1_000_000
_LONGEST = 64  # bytes; longer pieces are left to the library
_BYTES_AT_ONCE = 1 << 20
_LETTER, _DIGIT, _OTHER, _WHITE, _ODD = range(5)


def _byte_characters() -> dict[int, str]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in shown]
    return {x: chr(x) for x in shown} | {x: chr(256 + i) for i, x in enumerate(hidden)}


@cache
def _kinds() -> np.ndarray:
    """For each character of up to three bytes, what it counts as where texts are cut.

    White space beyond ASCII is odd, and so are controls that some take for it: the
    library deals with texts that hold them.
    """

    def kind(x: str) -> int:
        if x in " \t\n\v\f\r":
            return _WHITE
        if x.isspace() or x == "\0":
            return _ODD
        return {"L": _LETTER, "N": _DIGIT}.get(unicodedata.category(x)[0], _OTHER)

    return np.array([kind(chr(x)) for x in range(1 << 16)], np.uint8)


def _kind_of_bytes(data: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte belongs to; those of four bytes are odd."""
    found = _kinds()[data]
    leads = np.flatnonzero(data >= 0xC0)
    if len(leads):
        padded = np.append(data, np.zeros(3, np.uint8)).astype(np.int32)
        lead, second, third = padded[leads], padded[leads + 1] & 0x3F, padded[leads + 2] & 0x3F
        code = np.where(lead < 0xE0, (lead & 0x1F) << 6 | second, (lead & 0x0F) << 12 | second << 6 | third)
        kinds = np.where(lead < 0xF0, _kinds()[code], _ODD)
        found[leads] = found[leads + 1] = kinds
        long = leads[lead >= 0xE0]
        found[long + 2] = kinds[lead >= 0xE0]
        long = leads[lead >= 0xF0]
        found[long + 3] = _ODD
    return found


def _cut(data: np.ndarray, kinds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces begin that a byte-level BPE encodes on their own.

    These are runs of letters, of digits or of other characters, each with the blank
    before it; English endings such as 's; and runs of white space, without their last
    character if a word follows, which stands alone or is that word's blank.
    """
    sizes = np.diff(offsets)
    first, last = offsets[:-1][sizes > 0], offsets[1:][sizes > 0] - 1
    white = kinds == _WHITE
    before, after = np.zeros((2, len(data)), bool)
    before[1:], after[:-1] = white[:-1], white[1:]
    after[last] = True
    begins = np.ones(len(data), bool)
    begins[1:] = np.where(before[1:], data[:-1] != 0x20, kinds[1:] != kinds[:-1])
    begins = np.where(white, ~before | ~after, begins)
    begins[first] = True
    quotes = np.flatnonzero((data == 0x27) & begins)
    if len(quotes):
        # Three more places, so that endings at the very end need no care.
        padded, begins, fresh = np.append(data, np.zeros(3, np.uint8)), np.append(begins, [True] * 3), np.zeros(len(data) + 3, bool)
        fresh[first] = fresh[len(data):] = True
        one, two = padded[quotes + 1], padded[quotes + 2]
        short = np.isin(one, list(b"stmd")) & ~fresh[quotes + 1]
        long = np.isin(one.astype(np.int32) << 8 | two, [int.from_bytes(x, "big") for x in (b"re", b"ve", b"ll")])
        long &= ~fresh[quotes + 1] & ~fresh[quotes + 2]
        begins[quotes[short | long] + 1] = False
        begins[quotes[short] + 2] = begins[quotes[long] + 3] = True
        begins = begins[: len(data)]
    return np.flatnonzero(begins)


def place(slots: np.ndarray, at: np.ndarray, entries: np.ndarray, free: int) -> None:
    """Put each entry into the first free slot from its own on, going round."""
    while len(entries):
        open_ = slots[at] == free
        slots[at[open_]] = entries[open_]  # of several entries for one slot the last stays
        left = slots[at] != entries
        entries, at = entries[left], (at[left] + 1) % len(slots)


class _Merges:
    """The merges of a BPE, applied to many pieces at once."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [x.split(" ") if isinstance(x, str) else x for x in merges]
        keys = np.array([vocabulary[a] << 16 | vocabulary[b] for a, b in pairs], np.int64)
        self._keys = np.append(keys, -1)
        self._slots = np.full(1 << 20, len(keys), np.int32)  # open addressing; the last rank is no pair's
        place(self._slots, self._at(keys), np.arange(len(keys), dtype=np.int32), len(keys))
        self._results = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self._bytes = np.array([vocabulary[x] for _, x in sorted(_byte_characters().items())], np.int64)

    def _at(self, keys: np.ndarray) -> np.ndarray:
        return (keys * 0x9E3779B1 >> 12) & (len(self._slots) - 1)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each pair; the number of all pairs for one that is never joined."""
        at, none = self._at(keys), len(self._keys) - 1
        ranks = self._slots[at]
        wrong = np.flatnonzero((self._keys[ranks] != keys) & (ranks < none))
        while len(wrong):
            at[wrong] = (at[wrong] + 1) & (len(self._slots) - 1)
            ranks[wrong] = found = self._slots[at[wrong]]
            wrong = wrong[(self._keys[found] != keys[wrong]) & (found < none)]
        return ranks

    def encode(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some pieces, which stand in a row, and how many each has.

        Each turn joins the pair that was learned first in every piece, wherever it
        stands there. Pieces without a pair to join are done.
        """
        ids, owner, done = self._bytes[data], np.repeat(np.arange(len(sizes)), sizes), []
        none = len(self._results)
        while len(ids):
            same = owner[1:] == owner[:-1]
            ranks = np.full(len(ids), none, np.int32)
            ranks[:-1] = np.where(same, self._find(ids[:-1] << 16 | ids[1:]), none)
            starts = np.flatnonzero(np.append(True, ~same))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(ids))))
            joined = (ranks == best) & (ranks < none)
            twice = np.flatnonzero(joined[1:] & joined[:-1]) + 1  # as in aaa: every other pair of such a run stays
            for x in twice.tolist():
                joined[x] &= not joined[x - 1]
            ids[joined] = self._results[ranks[joined]]
            open_, kept = best < none, np.append(True, ~joined[:-1])
            done.append((owner[~open_], ids[~open_]))
            ids, owner = ids[open_ & kept], owner[open_ & kept]
        owner, ids = (np.concatenate(x) for x in zip(*done)) if done else (ids, ids)
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes))


_BYTES = str.maketrans({chr(x): y for x, y in _byte_characters().items()})


class _Pieces:
    """Token ids of pieces seen before, found by the pieces' hashes."""

    def __init__(self, most: int = _MOST_PIECES):
        self._slots = np.zeros(1 << (4 * most).bit_length(), np.int32)  # open addressing; 0 is an empty slot
        self._hashes, self._begins, self._sizes = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint16)

    def __len__(self) -> int:
        return len(self._hashes) - 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The entry of each hash; 0 for unknown ones."""
        at = (hashes & np.uint64(len(self._slots) - 1)).astype(np.int64)
        entries = self._slots[at]
        wrong = np.flatnonzero((entries > 0) & (self._hashes[entries] != hashes))
        while len(wrong):
            at[wrong] = (at[wrong] + 1) % len(self._slots)
            entries[wrong] = self._slots[at[wrong]]
            wrong = wrong[(entries[wrong] > 0) & (self._hashes[entries[wrong]] != hashes[wrong])]
        return entries

    def add(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        entries = np.arange(len(self._hashes), len(self._hashes) + len(hashes), dtype=np.int32)
        at = (hashes & np.uint64(len(self._slots) - 1)).astype(np.int64)
        place(self._slots, at, entries, 0)
        self._begins = np.append(self._begins, len(self._ids) + np.cumsum(sizes) - sizes)
        self._hashes, self._sizes = np.append(self._hashes, hashes), np.append(self._sizes, sizes)
        self._ids = np.append(self._ids, ids.astype(np.uint16))

    def ids(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some entries in a row, and how many each has."""
        sizes = self._sizes[entries]
        shift = self._begins[entries] - (np.cumsum(sizes) - sizes)
        return self._ids[np.arange(sizes.sum()) + np.repeat(shift, sizes)], sizes


class TextEncoder:
    """Encodes texts with a BPE file of the tokenizers library.

    A byte-level BPE cuts texts into pieces, mostly words, and encodes each on its own.
    With such a file, pieces seen before are looked up by a 64-bit hash, many at once,
    and new ones are encoded together. Texts with characters of four bytes, white space
    beyond ASCII or special tokens, and all texts with other files, go to the library
    whole. Either way the ids are those of ``encode(text, add_special_tokens=False)``.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self.vocabulary = self._tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2" if self.vocabulary <= 1 << 16 else "<u4")  # the smallest that holds every id
        self._known = _Pieces()
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        split = parts["pre_tokenizer"] or {}
        special = [re.escape(x["content"].encode()) for x in parts["added_tokens"]]
        self._special = re.compile(b"|".join(special)) if special else None
        self._by_piece = (
            parts["model"]["type"] == "BPE" and split.get("type") == "ByteLevel" and not split["add_prefix_space"] and split.get("use_regex", True)
            and self.vocabulary <= 1 << 16 and not parts["normalizer"] and not parts["truncation"] and not parts["padding"]
            and not any(parts["model"].get(x) for x in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        )
        if self._by_piece:
            self._merges = _Merges(parts["model"]["vocab"], parts["model"]["merges"])

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        sizes = ends - starts
        long = sizes > _LONGEST
        short = np.where(long, 0, sizes)
        at = np.arange(short.sum()) + np.repeat(starts - (np.cumsum(short) - short), short)
        self._known.add(hashes[~long], *self._merges.encode(data[at], short[~long]))
        if long.any():
            texts = [data[a:b].tobytes().decode("latin-1").translate(_BYTES) for a, b in zip(starts[long].tolist(), ends[long].tolist())]
            ids = [[x.id for x in self._model.tokenize(x)] for x in texts]
            self._known.add(hashes[long], np.array([y for x in ids for y in x]), np.array([len(x) for x in ids]))

    def _by_pieces(self, data: np.ndarray, kinds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has."""
        starts = _cut(data, kinds, offsets)
        ends = np.append(starts, len(data))[1:]
        hashes = SpanHashes(data).of(starts, ends)
        entries = self._known.find(hashes)
        if not entries.all():
            unknown = np.flatnonzero(entries == 0)
            new, first = np.unique(hashes[unknown], return_index=True)
            places = unknown[first]
            if len(self._known) + len(new) > _MOST_PIECES:  # forget all, and learn what these texts hold
                new, places = np.unique(hashes, return_index=True)
                self._known = _Pieces(max(len(new), _MOST_PIECES))
            self._learn(data, starts[places], ends[places], new)
            entries = self._known.find(hashes)
        ids, sizes = self._known.ids(entries)
        return ids, np.diff(np.append(0, np.cumsum(sizes))[np.searchsorted(starts, offsets)])

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For some texts at a time: the ids of all in a row, and how many each has. A null counts as an empty text."""
        data, offsets = text_buffers(texts)
        for a, b in pieces(np.diff(offsets), _BYTES_AT_ONCE):
            part, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            whole = np.full(b - a, not self._by_piece)
            if self._by_piece:
                special = [x.start() for x in self._special.finditer(part.tobytes())] if self._special else []
                kinds = _kind_of_bytes(part)
                odd = np.concatenate((np.flatnonzero(kinds == _ODD), special)).astype(np.int64)
                whole[np.searchsorted(own, odd, "right") - 1] = True
            # Runs of texts that are encoded the same way.
            cuts = [0, *(np.flatnonzero(whole[1:] != whole[:-1]) + 1).tolist(), b - a]
            for x, y in zip(cuts, cuts[1:]):
                some = part[own[x] : own[y]]
                if whole[x]:
                    ids = [self._whole(some[p - own[x] : q - own[x]].tobytes().decode()) for p, q in zip(own[x:y], own[x + 1 : y + 1])]
                    yield np.array([z for t in ids for z in t], self.kind), np.array([len(t) for t in ids], np.int64)
                else:
                    yield self._by_pieces(some, kinds[own[x] : own[y]], own[x : y + 1] - own[x])


def with_end(ids: np.ndarray, sizes: np.ndarray, end: int) -> pa.Array:
    """One binary value for each text: its ids and ``end`` after them."""
    ends = np.cumsum(sizes)
    offsets = (np.append(0, ends + np.arange(1, len(sizes) + 1)) * ids.itemsize).astype(np.int64)
    values = pa.py_buffer(np.insert(ids, ends, end))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), values]).cast(pa.binary())


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The encoder of a file, loaded once in each Python worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
