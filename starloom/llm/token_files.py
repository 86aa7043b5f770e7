"""Token ids of documents in binary shard files with constant-time access by document key.

Each shard holds the documents of one range of keys, in ascending order:

* ``NAME.ids``: the token ids of all its documents, raw, as little-endian
  unsigned integers of 2 bytes (4 if the vocabulary needs them);
* ``NAME.index``: NumPy arrays with a minimal perfect hash over the shard's keys.
  A key hashes to a slot of its own among as many slots as there are keys; the
  slot holds a fingerprint of the key, which tells keys of other shards apart,
  and the document's place, whose offsets bound its ids in the raw file.

A task writes its shard under a name of its own and reports it in its result row,
so a repeated or lost task leaves at most an unlisted file behind.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.frames import deal, shared_folder, store
from starloom.llm.tokens import default_tokenizer, encoder
from starloom.llm.words import mix
from starloom.runtime import scratch_path

END_OF_TEXT = 0
_SALT = np.uint64(0x9E3779B97F4A7C15)


class KeyIndex:
    """A minimal perfect hash over distinct 64-bit keys, by levels of bit arrays.

    At each level a key hashes to one bit. Keys alone at their bit keep it; the
    others go on to the next level. A key's slot is the number of set bits before
    its own. A key and its slot's fingerprint match for members, and for other
    keys with a chance of 2^-32.
    """

    def __init__(self, levels: np.ndarray, bits: np.ndarray, fingerprints: np.ndarray):
        self.levels, self.bits, self.fingerprints = levels, bits, fingerprints
        self._before = np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)))

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return mix(keys + _SALT * np.uint64(level + 1)) % np.uint64(size)

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        keys = np.unique(keys).astype(np.uint64)
        levels, bits, left = [0], [], keys
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            place = cls._place(left, len(levels) - 1, size)
            alone = np.bincount(place.astype(np.int64), minlength=size) == 1
            bits.append(np.packbits(alone, bitorder="little").view("<u8"))
            levels.append(levels[-1] + size)
            left = left[~alone[place]]
        index = cls(np.array(levels), np.concatenate(bits) if bits else np.zeros(0, np.uint64), np.zeros(len(keys), np.uint32))
        index.fingerprints[index._slots(keys)] = mix(keys).astype(np.uint32)
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (a, b) in enumerate(zip(self.levels, self.levels[1:])):
            bit = self._place(keys[left], level, b - a) + np.uint64(a)
            word, within = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
            here = (self.bits[word] >> within) & np.uint64(1) == 1
            below = self.bits[word] & ((np.uint64(1) << within) - np.uint64(1))
            slots[left[here]] = (self._before[word] + np.bitwise_count(below))[here]
            left = left[~here]
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 for keys that are not in the index."""
        keys = np.asarray(keys).astype(np.uint64)
        slots = self._slots(keys)
        if len(self.fingerprints):
            slots[self.fingerprints[slots] != mix(keys).astype(np.uint32)] = -1
        return slots


class Shard:
    """Reads one shard. ``ids(key)`` are the ids of a key's first document, or None."""

    def __init__(self, folder: str, name: str):
        files, path = shared_folder(folder)
        with files.open_input_file(f"{path}/{name}.index") as file:
            parts = np.load(io.BytesIO(file.read()))
        self.keys, self.nulls, self.offsets = parts["keys"], int(parts["nulls"]), parts["offsets"]
        self._kind, self._places = parts["kind"].item(), parts["places"]
        self._index = KeyIndex(parts["levels"], parts["bits"], parts["fingerprints"])
        self._file = files.open_input_file(f"{path}/{name}.ids")

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Where the first document of each key stands in the shard; -1 if nowhere."""
        slots = self._index.find(keys)
        return np.where(slots < 0, -1, self._places[slots]) if len(self._places) else np.full(len(keys), -1)

    def at(self, place: int) -> np.ndarray:
        a, b = (int(x) * np.dtype(self._kind).itemsize for x in self.offsets[place : place + 2])
        return np.frombuffer(self._file.read_at(b - a, a), self._kind)

    def ids(self, key: int) -> np.ndarray | None:
        place = self.places(np.array([key]))[0]
        return None if place < 0 else self.at(place)


def write_token_files(docs: DataFrame, key: str, text: str, tokenizer: str, folder: str | None = None) -> DataFrame:
    """Encode every text, append id 0 to each document and write shards in ascending order of ``key``.

    ``folder`` is a shared folder; by default a new one in the checkpoint folder.
    Returns the manifest, one row per shard: folder, name, documents, tokens, and
    start, the ids in all shards before it. A null text is encoded as an empty one.
    Null keys come first; they and repeated keys keep all their documents, and
    ``Shard.ids`` finds the first. An empty table gives an empty manifest.
    """
    folder = folder or scratch_path(docs.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        files, path = shared_folder(folder)
        files.create_dir(path, recursive=True)
        name, keys, counts, nulls = f"shard-{uuid.uuid4().hex}", [], [], 0
        with files.open_output_stream(f"{path}/{name}.ids", buffer_size=1 << 20) as out:
            for batch in batches:
                nulls += batch["key"].null_count
                keys.append(batch["key"].drop_null().to_numpy())
                for ids, sizes in encode.encode(batch["text"]):
                    out.write(np.insert(ids, np.cumsum(sizes), END_OF_TEXT).tobytes())
                    counts.append(sizes + 1)
        if not counts:
            files.delete_file(f"{path}/{name}.ids")
            return
        own, counts = np.concatenate(keys), np.concatenate(counts)
        index, (distinct, first) = KeyIndex.build(own), np.unique(own, return_index=True)
        places = np.zeros(len(distinct), np.int64)
        places[index.find(distinct)] = first + nulls
        data = io.BytesIO()
        np.savez(data, keys=own, nulls=nulls, kind=encode.kind.str, places=places, levels=index.levels, bits=index.bits,
                 fingerprints=index.fingerprints, offsets=np.concatenate(([0], np.cumsum(counts))))
        with files.open_output_stream(f"{path}/{name}.index") as out:
            out.write(data.getvalue())
        low = int(own[0]) if len(own) else None
        yield pa.RecordBatch.from_pylist(
            [{"folder": folder, "name": name, "first_key": None if nulls else low, "documents": len(counts), "tokens": int(counts.sum())}],
            schema=pa.schema([("folder", pa.string()), ("name", pa.string()), ("first_key", pa.int64()), ("documents", pa.int64()), ("tokens", pa.int64())]),
        )

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    shards = rows.repartitionByRange("key").sortWithinPartitions("key", F.xxhash64("text"))
    shards = shards.mapInArrow(write, "folder string, name string, first_key bigint, documents bigint, tokens bigint")
    # One row per shard, so this running total is small however many documents there are.
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    return store(shards, "manifest").withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document in the shards of a manifest: key, start (ids of all documents before it), ids.

    ``ids`` holds little-endian unsigned 32-bit ids. Documents are found by key
    through each shard's index.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row["folder"], row["name"])
                same = np.concatenate(([False], shard.keys[1:] == shard.keys[:-1]))[: len(shard.keys)]
                nth = np.arange(len(same)) - np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
                places = np.concatenate((np.arange(shard.nulls), shard.places(shard.keys) + nth)).astype(np.int64)
                keys = [None] * shard.nulls + shard.keys.tolist()
                for a in range(0, len(keys), 500):
                    own = places[a : a + 500]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[a : a + 500], pa.int64()), pa.array(row["start"] + shard.offsets[own], pa.int64()),
                         pa.array([shard.at(p).astype("<u4").tobytes() for p in own], pa.binary())], ["key", "start", "ids"])

    shards = manifest.select("folder", "name", "start")
    return deal(shards, "name", manifest).mapInArrow(read, "key bigint, start bigint, ids binary")


def token_files(spark, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' token ids to shard files and summarise what the files hold.

    Per document: doc_id, start (ids of all documents before it), n_tokens (with
    the end id) and ids_crc32 (over the ids as little-endian unsigned 32-bit
    integers), all taken from the files read back.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = read_token_files(write_token_files(docs, "doc_id", "text", tokenizer or default_tokenizer()))
    return found.select(
        F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
