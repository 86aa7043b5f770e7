"""Removal of passages that earlier documents already hold, found by recompression.

Recompression names runs of equal words, then rounds of adjacent pairs, until a
name stands for a few words. A name is a hash of what it stands for, so all tasks
name alike without a shared dictionary, and which symbols pair depends on the two
symbols only. Equal passages therefore get equal names inside, whatever stands
around them. A passage can only be repeated if all the names that are certain for
it occur in more than one document; only such passages are compared in full.

Documents are dealt into chunks, and each chunk is worked on as arrays. Chunks ask
about hashes by sending each distinct one once to the task that gathers all equal
ones, so a passage in a third of all documents costs no more than one per chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import groups
from starloom.llm.words import Words, mix, windows, words_of

_PAIR_ROUNDS = 4
_LAST = np.iinfo(np.int64).max


@dataclass
class Parse:
    """Symbols of consecutive texts.

    ``first_certain[w]`` is the first symbol that is the same in every text that
    goes on like this one from word w; ``last_certain[w]`` bounds those that are
    the same in every text that reads like this one up to word w.
    """

    symbols: np.ndarray
    texts: np.ndarray
    first_certain: np.ndarray
    last_certain: np.ndarray


def recompress(words: Words) -> Parse:
    """Name runs of words, then pairs of symbols round by round."""
    symbols, texts = words.hashes, words.texts
    n = len(symbols)
    if not n:
        return Parse(symbols, texts, np.zeros(1, np.int64), np.zeros(1, np.int64))
    new = np.ones(n, bool)
    new[1:] = (symbols[1:] != symbols[:-1]) | (texts[1:] != texts[:-1])
    at, place = np.flatnonzero(new), np.cumsum(new) - 1
    length = np.diff(at, append=n).astype(np.uint64)
    symbols, texts = np.where(length > 1, mix(symbols[at] + length), symbols[at]), texts[at]
    # A run may go on beyond either end of a passage, so its first and last are uncertain.
    first, last = np.append(place + 1, len(at)), np.concatenate(([0], place))
    for turn in range(1, _PAIR_ROUNDS + 1):
        right = mix(symbols + np.uint64(turn)) >> np.uint64(63) == 1  # pairs to the left, others to the right
        n = len(symbols)
        joined = np.zeros(n + 1, bool)  # with the symbol before
        joined[1:n] = ~right[:-1] & right[1:] & (texts[1:] == texts[:-1])
        kept = np.flatnonzero(~joined[:n])
        place = np.concatenate(([0], np.cumsum(~joined[:n])))  # new symbols before each old one
        first = place[np.minimum(first + np.append(right, False)[first], n)]
        last = place[last - np.where(last > 0, ~right[last - 1], False)]
        pair = joined[kept + 1]
        after = symbols[np.minimum(kept + 1, n - 1)]
        symbols, texts = np.where(pair, mix(symbols[kept] * np.uint64(0x9E3779B97F4A7C15) + after), symbols[kept]), texts[kept]
    return Parse(symbols, texts, first, last)


def _in(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values are among some sorted ones."""
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def _lowest(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, with the lowest key of each."""
    order = np.argsort(hashes, kind="stable")
    hashes, keys = hashes[order], keys[order]
    if not len(hashes):
        return hashes, keys
    at = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    return hashes[at], np.minimum.reduceat(keys, at)


def _several(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes that come with more than one key, in order, with the lowest key of each.

    One sixteenth of the hashes is sorted at a time, so this takes little memory beside ``runs``.
    """
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for part in range(16):
        picked = [(hashes[own], keys[own]) for hashes, keys in runs for own in [hashes >> np.uint64(60) == part]]
        hashes, keys = (np.concatenate(x) for x in zip(*picked))
        if not len(hashes):
            continue
        order = np.argsort(hashes, kind="stable")
        hashes, keys = hashes[order], keys[order]
        at = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
        low = np.minimum.reduceat(keys, at)
        more = low < np.maximum.reduceat(keys, at)
        found.append((hashes[at[more]], low[more]))
    hashes, keys = (np.concatenate(x) for x in zip(*found))
    return hashes, keys


def _chunk_words(chunk: pa.Table) -> Iterator[tuple[Words, np.ndarray, pa.Array]]:
    for batch in chunk.combine_chunks().to_batches():
        keys = batch["key"].fill_null(_LAST).to_numpy()
        for words in words_of(batch["text"]):
            yield words, keys[words.row : words.row + len(words.counts)], batch


def _told(answers: pa.Table) -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(answers["hashes"].to_pylist()), np.uint64))


_ASK = "part int, chunk int, hashes binary, keys binary"


def _ask(chunk: int, parts: int, hashes: np.ndarray, keys: np.ndarray | None) -> pa.Table:
    """One row for each task that gathers hashes, with those of this chunk that belong there."""
    part = (mix(hashes) >> np.uint64(33)).astype(np.int64) % parts
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=parts))
    hashes, keys = hashes[order], None if keys is None else keys[order]
    rows = [(p, chunk, hashes[a:b].tobytes(), b"" if keys is None else keys[a:b].tobytes())
            for p, (a, b) in enumerate(zip([0, *ends.tolist()], ends.tolist())) if b > a]
    kinds = [("part", pa.int32()), ("chunk", pa.int32()), ("hashes", pa.binary()), ("keys", pa.binary())]
    return pa.table([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)], names=[name for name, _ in kinds])


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell each chunk which of its hashes other chunks have, or have for a lower key if keys came along."""
    for group in groups(batches, "part"):
        chunks, asked = group["chunk"].to_numpy(), [np.frombuffer(x, np.uint64) for x in group["hashes"].to_pylist()]
        hashes, owner = np.concatenate(asked), np.repeat(np.arange(len(asked)), [len(x) for x in asked])
        keys = np.frombuffer(b"".join(group["keys"].to_pylist()), np.int64)
        order = np.argsort(hashes, kind="stable")
        new = np.concatenate(([True], hashes[order][1:] != hashes[order][:-1]))
        at, run = np.flatnonzero(new), np.cumsum(new) - 1
        if len(keys):
            yes = np.minimum.reduceat(keys[order], at)[run] < keys[order]
        else:
            yes = np.diff(at, append=len(hashes))[run] > 1
        hit = np.sort(order[yes])
        ends = np.searchsorted(owner[hit], np.arange(len(asked) + 1))
        hashes = hashes[hit]
        for k, (a, b) in enumerate(zip(ends.tolist(), ends[1:].tolist())):
            if b > a:
                yield pa.RecordBatch.from_arrays([pa.array(chunks[k : k + 1], pa.int32()), pa.array([hashes[a:b].tobytes()])], ["chunk", "hashes"])


def remove_repeats(docs: DataFrame, key: str, text: str, width: int = 13, output: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Take out every word in a run of ``width`` words that a document with a lower key has too.

    Runs are judged on the input, not on what is left of it. Returns per document
    key, n_words, n_removed and, by ``output``, the remaining ``text`` with its line
    breaks, or the ``sha256`` of the remaining words joined by one blank. Null texts
    have no words and stay null. The columns in ``carry`` come along as the fields of a
    struct ``carried``. A null key counts as the highest; rows with equal
    keys take nothing from each other. An empty table gives no rows.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    carried = [F.struct(*carry).alias("carried")] if carry else []
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"), *carried)
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("key", F.length("text")), F.lit(parts)).cast("int")).repartition(parts, "chunk")

    def ask_symbols(chunk: pa.Table) -> pa.Table:
        found = [np.unique(recompress(words).symbols) for words, _, _ in _chunk_words(chunk)]
        return _ask(chunk["chunk"][0].as_py(), parts, np.unique(np.concatenate(found)), None)

    def candidates(chunk: pa.Table, shared: np.ndarray) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray]]:
        """Runs of words that other chunks may have: their hashes and first words."""
        for words, keys, _ in _chunk_words(chunk):
            parse = recompress(words)
            hashes, starts = windows(words, width)
            alone = np.concatenate(([0], np.cumsum(~_in(parse.symbols, shared))))
            a, b = parse.first_certain[starts], parse.last_certain[starts + width]
            maybe = alone[np.maximum(a, b)] == alone[a]
            yield words, keys, hashes[maybe], starts[maybe]

    def ask_runs(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        if not chunk.num_rows:
            return _ask(0, parts, np.zeros(0, np.uint64), None)
        some = [_lowest(hashes, keys[words.texts[starts]]) for words, keys, hashes, starts in candidates(chunk, _told(answers))]
        hashes, keys = _lowest(*(np.concatenate(x) for x in zip(*some)))
        return _ask(chunk["chunk"][0].as_py(), parts, hashes, keys)

    def cut(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        return _cut(chunk, answers, width, output)

    asked = dealt.groupBy("chunk").applyInArrow(ask_symbols, _ASK)
    answer = "chunk int, hashes binary"
    shared = asked.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(_answer, answer)
    asked = dealt.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(ask_runs, _ASK)
    lower = asked.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(_answer, answer)
    result = f"key bigint, n_words bigint, n_removed bigint, {output} string"
    if carry:
        result += f", carried {dealt.schema['carried'].dataType.simpleString()}"
    return dealt.groupBy("chunk").cogroup(lower.groupBy("chunk")).applyInArrow(cut, result)


def _cut(chunk: pa.Table, answers: pa.Table, width: int, output: str) -> pa.Table:
    """The result for one chunk, told which of its runs other chunks have for a lower key."""
    names = ["key", "n_words", "n_removed", output, *(["carried"] if "carried" in chunk.column_names else [])]
    if not chunk.num_rows:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), *(chunk.schema.field(x).type for x in names[4:])]
        return pa.table([pa.array([], kind) for kind in kinds], names=names)
    lower, found = _told(answers), []
    # A run that repeats within the chunk needs no answer: all its documents but the lowest lose it.
    # The words are cut twice, since those of a whole chunk take many times the memory of its texts.
    own, low = _several([(hashes, keys[words.texts[starts]]) for words, keys, _ in _chunk_words(chunk) for hashes, starts in [windows(words, width)]])
    for words, keys, batch in _chunk_words(chunk):
        hashes, starts = windows(words, width)
        repeated = _in(hashes, lower)
        if len(own):
            at = np.minimum(np.searchsorted(own, hashes), len(own) - 1)
            repeated |= (own[at] == hashes) & (low[at] < keys[words.texts[starts]])
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, starts[repeated], 1)
        np.add.at(change, starts[repeated] + width, -1)
        gone = np.cumsum(change[:-1]) > 0
        n = len(words.counts)
        removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[words.first])
        left = _texts(words, gone, removed) if output == "text" else _digests(words, gone, removed)
        texts = batch["text"].slice(words.row, n)
        if output == "text" and texts.null_count:
            left = [None if null else x for x, null in zip(left, texts.is_null().to_pylist())]
        same = [batch[x].slice(words.row, n) for x in ("key", *names[4:])]
        found.append(pa.table([same[0], pa.array(words.counts), pa.array(removed), pa.array(left, pa.string()), *same[1:]], names=names))
    return pa.concat_tables(found)


def _digests(words: Words, gone: np.ndarray, removed: np.ndarray) -> Iterator[str]:
    data, kept = words.data.tobytes(), ~gone
    for t, (a, b) in enumerate(zip(words.offsets.tolist(), words.offsets[1:].tolist())):
        own = data[a:b].split()
        if removed[t]:
            own = compress(own, kept[words.first[t] : words.first[t + 1]].tolist())
        yield hashlib.sha256(b" ".join(own)).hexdigest()


def _texts(words: Words, gone: np.ndarray, removed: np.ndarray) -> Iterator[str]:
    """Each text without its removed words and the white space after them."""
    data = words.data.tobytes()
    for t, (a, b) in enumerate(zip(words.offsets.tolist(), words.offsets[1:].tolist())):
        if not removed[t]:
            yield data[a:b].decode()
            continue
        first, last = words.first[t], words.first[t + 1]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], gone[first:last], [False])))).reshape(-1, 2)
        ends = [*words.starts[first:last].tolist(), b]
        parts, at = [], a
        for x, y in edges.tolist():
            parts.append(data[at : ends[x]])
            at = ends[y]
        yield b"".join([*parts, data[at:b]]).decode()


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """What is left of every document without the 13-word runs of lower-numbered documents."""
    found = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text", output="sha256")
    return found.select(F.col("key").alias("doc_id"), "n_words", "n_removed", F.col("sha256").alias("kept_sha256"))
