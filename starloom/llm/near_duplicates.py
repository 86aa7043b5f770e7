"""Near-duplicate documents by SetSketch registers.

A document is the set of its five-word shingles. Its sketch keeps, for each of 96
registers, the smallest of the random numbers that the shingles draw there,
truncated to a power of 1.001. Sketches of parts merge by the larger register,
and the more two sets share, the more registers agree. Documents with four equal
registers in one of 24 bands meet in a bucket. Within a bucket, the joint
likelihood of the registers estimates how similar two documents are; pairs that
may reach the limit are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.frames import groups, store
from starloom.llm.words import Words, mix, windows, words_of

SHINGLE = 5
BANDS, ROWS = 24, 4
REGISTERS = BANDS * ROWS
_RATE, _POWER = 20.0, 1.001
# Pairs whose estimate falls this many standard deviations short of the limit are not confirmed.
_SLACK = 5
# Shingles of a bucket that one task takes; larger buckets are compared block by block.
_BLOCK_SHINGLES = 4_000_000


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, text after text, and their number.

    A text with fewer words than a shingle has one: all its words.
    """
    found, at = windows(words, SHINGLE)
    starts = np.searchsorted(at, words.first)
    sets = []
    for t, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
        if a == b:
            own = words.hashes[words.first[t] : words.first[t + 1]]
            sets.append(mix(np.bitwise_xor.reduce(mix(own + np.arange(1, len(own) + 1, dtype=np.uint64)), keepdims=True)) if len(own) else own)
        else:
            sets.append(np.unique(found[a:b]))
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.array([len(x) for x in sets], np.int64)


def sketches(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Registers of consecutive sets, one row each; those of an empty set are 0.

    Each element draws ascending points of a random process of its own, each point
    for a random register, until none can lower a register of its set.
    """
    lowest = np.full((len(sizes), REGISTERS), np.inf)
    owner, state = np.repeat(np.arange(len(sizes)), sizes), elements
    point = np.zeros(len(elements))
    while len(owner):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        point = point - np.log(((state >> np.uint64(11)).astype(float) + 1) / (1 << 53)) / (_RATE * REGISTERS)
        register = (mix(state) >> np.uint64(32)).astype(np.int64) % REGISTERS
        np.minimum.at(lowest.reshape(-1), owner * REGISTERS + register, point)
        alive = point < lowest.max(axis=1)[owner]
        owner, state, point = owner[alive], state[alive], point[alive]
    with np.errstate(divide="ignore"):
        return np.clip(np.floor(1 - np.log(lowest) / np.log(_POWER)), 0, 65535).astype(np.uint16)


def similarity(own: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of a set with each of others, from registers and set sizes.

    A register of the first set is higher, lower or equal with chances u - vJ,
    v - uJ and J, where u and v are the shares of the two sizes in their sum; the
    best J solves a quadratic equation.
    """
    higher, equal = (own > others).sum(axis=1), (own == others).sum(axis=1)
    lower = REGISTERS - higher - equal
    u = size / (size + sizes)
    v = 1 - u
    b = equal * (u * u + v * v) + v * v * higher + u * u * lower
    a = u * v * REGISTERS
    return (b - np.sqrt(np.maximum(b * b - 4 * a * equal * u * v, 0))) / (2 * a)


def link(sets: list[np.ndarray], registers: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (first, other) that join the sets of each similarity component.

    Walks each component, comparing every set reached only with those not yet reached.
    """
    sizes = np.array([len(x) for x in sets])
    ends = np.cumsum(sizes)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sets = [codes[b - n : b] for b, n in zip(ends.tolist(), sizes.tolist())]
    marked, left, links = np.zeros(codes.max() + 1, bool), np.arange(len(sets)), []
    limit = percent / 100
    least = limit - _SLACK * np.sqrt(limit * (1 - limit) / REGISTERS)
    while len(left) > 1:
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            one = reached.pop()
            near = 100 * np.minimum(sizes[left], sizes[one]) >= percent * np.maximum(sizes[left], sizes[one])
            near[near] = similarity(registers[one], sizes[one], registers[left[near]], sizes[left[near]]) >= least
            near = np.flatnonzero(near)
            marked[sets[one]] = True
            shared = np.array([np.count_nonzero(marked[sets[x]]) for x in left[near]], np.int64)
            marked[sets[one]] = False
            linked = near[100 * shared >= percent * (sizes[one] + sizes[left[near]] - shared)]
            links += [(first, x) for x in left[linked]]
            reached += left[linked].tolist()
            left = np.delete(left, linked)
    return links


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch["text"], lower=True):
            elements, sizes = shingles(words)
            registers = sketches(elements, sizes)
            bands = registers.astype(np.uint64).reshape(-1, BANDS, ROWS)
            key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
            for row in range(ROWS):
                key = mix(key * np.uint64(65_537) + bands[:, :, row])
            ends = np.concatenate(([0], np.cumsum(mix(elements), dtype=np.uint64)))
            at = np.concatenate(([0], np.cumsum(sizes)))
            whole = ends[at[1:]] - ends[at[:-1]]
            n = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch["key"].slice(words.row, n), pa.array(sizes), pa.array(whole.view(np.int64)),
                 pa.array([x.tobytes() for x in registers], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(key.reshape(-1).view(np.int64)))],
                ["key", "n_shingles", "whole", "registers", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch["text"], lower=True):
            elements, sizes = shingles(words)
            ends, n = np.cumsum(sizes), len(sizes)
            sets = pa.array([elements[b - s : b].tobytes() for b, s in zip(ends.tolist(), sizes.tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[x].slice(words.row, n) for x in ("key", "registers", "tasks")), sets], ["key", "registers", "tasks", "elements"])


def near_duplicates(docs: DataFrame, key: str, text: str, percent: int = 75) -> DataFrame:
    """Per document: key, n_shingles, component (lowest key reachable over links) and kept (it is that key).

    Two documents are linked if their shingle sets share at least ``percent`` of
    their union. Case is folded for A-Z only. Null texts and texts without words
    are linked with nothing. A row with a null key is its own component and kept;
    rows that repeat a key count as one document each. An empty table gives no rows.

    Documents with equal sets are first reduced to one. Buckets with the same
    members are compared once, and a bucket too large for a task is compared in
    blocks, so every two members meet.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    sketched = store(rows.mapInArrow(_sketch, "key bigint, n_shingles bigint, whole bigint, registers binary, bands array<bigint>"), "sketches")
    filled = sketched.where("n_shingles > 0 and key is not null")
    first = filled.groupBy("whole", "n_shingles").agg(F.min("key").alias("first"))
    ones = first.select(F.col("first").alias("key")).join(filled, "key").dropDuplicates(["key"])

    members = ones.select("key", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), F.sum(F.xxhash64("key").cast("decimal(20,0)")).alias("who")
    ).where("n > 1").groupBy("who", "n", "shingles").agg(F.min("bucket").alias("bucket"))
    blocks = F.ceil(F.col("shingles") / _BLOCK_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    pairs = members.join(buckets.select("bucket", blocks.alias("blocks")), "bucket").select(
        "key", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    tasks = pairs.groupBy("key").agg(F.collect_set(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))).alias("tasks"))
    wanted = tasks.join(ones.select("key", "registers"), "key")
    sets = rows.join(wanted, "key").mapInArrow(_full_sets, "key bigint, registers binary, tasks array<bigint>, elements binary")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "task"):
            keys = group["key"].to_numpy()
            found = [np.frombuffer(x, np.uint64) for x in group["elements"].to_pylist()]
            registers = np.frombuffer(b"".join(group["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
            links = np.array(link(found, registers, percent), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(keys[links[:, 0]]), pa.array(keys[links[:, 1]])], ["a", "b"])

    dealt = sets.select(F.explode("tasks").alias("task"), "key", "registers", "elements")
    links = dealt.repartition("task").sortWithinPartitions("task", "key").mapInArrow(confirm, "a bigint, b bigint")
    components = connected_components(links).withColumnRenamed("node", "first")
    reached = first.join(components, "first", "left").select("whole", "n_shingles", F.coalesce("component", "first").alias("component"))
    out = sketched.select("key", "n_shingles", "whole").join(reached, ["whole", "n_shingles"], "left")
    component = F.when(F.col("key").isNotNull(), F.coalesce("component", "key"))
    return out.select("key", "n_shingles", component.alias("component")).withColumn("kept", F.col("key").eqNullSafe(F.col("component")))


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Near-duplicate component of every document, and which document of each component stays."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text")
    return found.select(F.col("key").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")
