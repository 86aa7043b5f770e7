"""Packing of documents into training sequences, each with documents like the one it starts with.

Documents are dealt into shards by likeness, and each shard gets a BM25 index over
its token ids, with weights that hold for all documents. A sequence starts with a seed
document; the index returns the unused documents nearest to it, and these fill the
rest of the sequence. A document that does not fit is cut, and what is left of it
starts the next one. So only the last sequences of a shard are not full.

A seed finds no neighbours in other shards. One shard for all documents would find
them all, at a cost that grows with the square of the number of documents.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import store
from starloom.llm.tokens import default_tokenizer, encoder, with_end

END_OF_TEXT = 0
_K1, _B = 1.2, 0.75
_COMMON = 32  # terms of more than one in so many documents are kept as rows with a weight for every document
_FIRST = 32
_SEEDS = 256
_SHARD_TOKENS, _SHARD_DOCUMENTS = 8_000_000, 4_096  # about, whichever comes first
_SAMPLE = 262_144  # most documents that the order of shards is fitted on
_DIRECTIONS, _LEAF = 64, 24


def occurrences(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and count of every distinct term of each document, in that order."""
    keys = np.repeat(np.arange(len(sizes), dtype=np.uint64) << np.uint64(32), sizes) | ids
    keys, counts = np.unique(keys[ids != END_OF_TEXT], return_counts=True)
    return (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(ids.dtype), counts


class Terms:
    """BM25 weights of token ids, from the number of documents that hold each one."""

    def __init__(self, found: np.ndarray, documents: int, tokens: int):
        self._mean = tokens / max(documents, 1)
        self.idf = np.log1p((documents - found + 0.5) / (found + 0.5))

    def weigh(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Weights of terms that occur so often in documents of such lengths."""
        damped = _K1 * (1 - _B + _B * lengths / self._mean)
        return (self.idf[terms] * counts * (_K1 + 1) / (counts + damped)).astype(np.float32)


class Likeness:
    """Places between 0 and 1 for documents, close together for like ones.

    Each term counts towards one of a few directions, by chance. A sample of the
    documents' vectors is halved again and again along the direction in which it is
    widest, and each part gets as much of the range as it has of the sample's size.
    Inside the smallest parts, documents stand in their order along that direction, and
    equal ones are spread over the room of all such in the sample. So large groups of
    copies fill many shards.
    """

    def __init__(self, idf: np.ndarray):
        chance = np.random.default_rng(1)
        self._direction = chance.integers(0, _DIRECTIONS, len(idf))
        self._weight = idf * chance.choice([-1.0, 1.0], len(idf))
        self._weight[END_OF_TEXT] = 0
        self._tree: tuple = ()

    def vectors(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        owner = np.repeat(np.arange(len(sizes)) * _DIRECTIONS, sizes)
        found = np.bincount(owner + self._direction[ids], self._weight[ids], len(sizes) * _DIRECTIONS).reshape(-1, _DIRECTIONS)
        return (found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def fit(self, vectors: np.ndarray, sizes: np.ndarray) -> None:
        self._tree = self._halve(vectors.astype(float), sizes)

    def _halve(self, vectors: np.ndarray, sizes: np.ndarray) -> tuple:
        if len(vectors) < 2:
            return ()
        way = np.linalg.eigh(np.cov(vectors.T))[1][:, -1]
        along = vectors @ way
        middle = np.median(along)
        right = along > middle
        if not right.any():
            right = along >= middle
            middle = np.nextafter(middle, -np.inf)
        if right.all() or len(vectors) < 2 * _LEAF:
            return way, np.sort(along)
        share = sizes[~right].sum() / sizes.sum()
        return way, middle, share, self._halve(vectors[~right], sizes[~right]), self._halve(vectors[right], sizes[right])

    def places(self, vectors: np.ndarray, spread: np.ndarray) -> np.ndarray:
        """The place of each vector; ``spread`` (0 to 1) tells equal ones apart."""
        places = np.array(spread, float)

        def put(some: np.ndarray, node: tuple, low: float, high: float) -> None:
            if not len(some):
                return
            if len(node) < 3:
                if node:
                    way, order = node
                    along = vectors[some] @ way
                    first, last = np.searchsorted(order, along - 1e-5), np.searchsorted(order, along + 1e-5, "right")
                    places[some] = (first + places[some] * (last - first + 1)) / (len(order) + 1)
                places[some] = low + places[some] * (high - low)
                return
            way, middle, share, left, right = node
            over, cut = vectors[some] @ way > middle, low + share * (high - low)
            put(some[~over], left, low, cut)
            put(some[over], right, cut, high)

        put(np.arange(len(vectors)), self._tree, 0.0, 1.0)
        return places


class Index:
    """BM25 over the token ids of a shard's documents, which stand in a row."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, weights: Terms):
        self._owner, self._term, counts = occurrences(ids, sizes)
        self._weight = weights.weigh(self._term, counts, sizes[self._owner])
        self._own = np.searchsorted(self._owner, np.arange(len(sizes) + 1))
        self._size, found = len(sizes), np.bincount(self._term, minlength=1)
        common = found * _COMMON > self._size
        self._row = np.where(common, np.cumsum(common) - 1, -1)
        self._common = np.zeros((int(common.sum()), self._size), np.float32)
        dense = common[self._term]
        self._common[self._row[self._term[dense]], self._owner[dense]] = self._weight[dense]
        order = np.argsort(self._term, kind="stable")
        self._docs, self._scores = self._owner[order], self._weight[order]
        self._lists = np.concatenate(([0], np.cumsum(found)))
        self._blocks: dict[int, np.ndarray] = {}

    def _common_scores(self, seed: int) -> np.ndarray:
        """Scores of all documents over the seed's common terms, worked out for a block of seeds at once."""
        block, row = divmod(seed, _SEEDS)
        if block not in self._blocks:
            first, last = self._own[block * _SEEDS], self._own[min((block + 1) * _SEEDS, self._size)]
            rows, has = self._row[self._term[first:last]], np.zeros((_SEEDS, len(self._common)), np.float32)
            has[self._owner[first:last][rows >= 0] - block * _SEEDS, rows[rows >= 0]] = 1
            self._blocks[block] = has @ self._common
        return self._blocks[block][row]

    def nearest(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """Unused documents that share a term with the seed, by their score over all its terms, ties in order."""
        terms = self._term[self._own[seed] : self._own[seed + 1]]
        rare = terms[self._row[terms] < 0].astype(np.int64)
        starts, sizes = self._lists[rare], self._lists[rare + 1] - self._lists[rare]
        at = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        scores = np.bincount(self._docs[at], self._scores[at], self._size).astype(np.float32) + self._common_scores(seed)
        scores[~unused] = 0
        first = np.partition(scores, -_FIRST)[-_FIRST] if len(scores) > _FIRST else 0
        for some in (scores >= first, scores < first):  # most sequences are full before the second part is sorted
            found = np.flatnonzero(some & (scores > 0))
            yield from found[np.argsort(-scores[found], kind="stable")].tolist()


def fill(keys: Sequence, ids: np.ndarray, sizes: np.ndarray, length: int, weights: Terms) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover every document once.

    Documents with equal keys that are not null never share a sequence.
    """
    index, unused = Index(ids, sizes, weights), np.ones(len(sizes), bool)
    fresh, waiting, sizes = iter(range(len(sizes))), deque(), sizes.tolist()
    sequence, offset, seed, near, here = 0, 0, 0, None, set()

    def fits(doc: int) -> bool:
        return keys[doc] is None or keys[doc] not in here

    def following() -> int | None:
        for _ in range(len(waiting)):
            if fits(doc := waiting.popleft()):
                return doc
            waiting.append(doc)
        for doc in fresh:
            if unused[doc]:
                if fits(doc):
                    return doc
                unused[doc] = False
                waiting.append(doc)
        return None

    doc = following()
    while doc is not None:
        unused[doc], start = False, 0
        while start < sizes[doc]:
            if offset == length:
                sequence, offset, here = sequence + 1, 0, set()
            if offset == 0:
                seed, near = doc, None
            here.add(keys[doc])
            piece = min(sizes[doc] - start, length - offset)
            yield doc, start, piece, sequence, offset
            start, offset = start + piece, offset + piece
        doc = None
        if offset < length:
            near = near or index.nearest(seed, unused)
            doc = next((x for x in near if unused[x] and fits(x)), None)
        if doc is None:
            if offset == length:
                here = set()
            doc = following()
            if doc is None and waiting:  # only copies of what is here are left
                sequence, offset, here, doc = sequence + 1, 0, set(), waiting.popleft()


_PIECES = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                     ("sequence_id", pa.int64()), ("offset", pa.int64())])
_ROWS = 2_000


def _ids(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a binary column in a row, and how many each value has."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].view(kind), np.diff(offsets) // kind.itemsize


def _encode(tokenizer: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Token ids of each text and the id 0 after it, in as few bytes as the vocabulary needs."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for ids, sizes in encoder(tokenizer).encode(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["key"].slice(row, len(sizes)), with_end(ids, sizes, END_OF_TEXT)], ["key", "ids"])
                row += len(sizes)

    return encode


def _count(vocabulary: int, kind: np.dtype) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many documents hold each id; after the last id, the number of documents and that of their tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary + 2, np.int64)
        for batch in batches:
            ids, sizes = _ids(batch["ids"], kind)
            counts[:vocabulary] += np.bincount(occurrences(ids, sizes)[1], minlength=vocabulary)
            counts[vocabulary:] += len(sizes), len(ids)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(counts[some])], ["term", "n"])

    return count


def pack_documents(docs: DataFrame, key: str, text: str, tokenizer: str, length: int = 1024) -> DataFrame:
    """Pack all documents, each followed by id 0, into sequences of at most ``length`` token ids.

    Returns one row per piece of a document: key, start (its document's ids
    before it), ids (little-endian unsigned 32-bit), doc_tokens (ids of the whole
    document), sequence_id and offset in that sequence. A null text is encoded as
    an empty one, so every row has its id 0 packed. Rows that repeat a key are all
    packed, but never into one sequence, even if some sequences stay short for that;
    rows with a null key may share one. An empty table gives no pieces.
    """

    encoded = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    encoded = store(encoded.mapInArrow(_encode(tokenizer), "key bigint, ids binary"), "token-ids")
    vocabulary, kind = encoder(tokenizer).vocabulary, encoder(tokenizer).kind
    found = encoded.select("ids").mapInArrow(_count(vocabulary, kind), "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(vocabulary + 2, np.int64)
    counts[found["term"]] = found["n"]
    documents, tokens = counts[vocabulary:].tolist()
    weights = Terms(counts[:vocabulary], documents, tokens)
    likeness = Likeness(weights.idf)
    shards = max(1, -(-tokens // _SHARD_TOKENS), -(-documents // _SHARD_DOCUMENTS))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = _ids(batch["ids"], kind)
            vectors = [x.tobytes() for x in likeness.vectors(ids, sizes)]
            yield pa.RecordBatch.from_arrays([pa.array(vectors, pa.binary()), pa.array(sizes, pa.int64())], ["vector", "size"])

    rows = encoded.withColumn("deal", F.xxhash64("key", "ids"))
    if shards > 1:
        share = int(10**12 * min(1, min(max(8_192, 64 * shards), _SAMPLE) / documents))
        some = rows.where(F.pmod("deal", F.lit(10**12)) < share).select("ids").mapInArrow(sample, "vector binary, size bigint").toPandas()
        # Half by tokens and half by documents, so that no shard has many more than its share of either.
        vectors = np.frombuffer(b"".join(some["vector"]), np.float32).reshape(-1, _DIRECTIONS)
        likeness.fit(vectors, some["size"].to_numpy() + tokens / documents)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spread = (batch["deal"].to_numpy() >> 11) / 2**53 + 0.5
            places = likeness.places(likeness.vectors(*_ids(batch["ids"], kind)), spread)
            shard = np.minimum(places * shards, shards - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard)], [*batch.schema.names, "shard"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, sizes = [], [np.zeros(0, kind)], [np.zeros(0, np.int64)]
        for batch in batches:
            keys += batch["key"].to_pylist()
            own, counts = _ids(batch["ids"], kind)
            ids.append(own.copy())
            sizes.append(counts)
        ids, sizes = np.concatenate(ids), np.concatenate(sizes)
        at, first, rows = np.cumsum(sizes) - sizes, TaskContext.get().partitionId() << 32, []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), _PIECES)], schema=_PIECES)

        for doc, start, size, sequence, offset in fill(keys, ids, sizes, length, weights):
            piece = ids[at[doc] + start : at[doc] + start + size].astype("<u4").tobytes()
            rows.append((keys[doc], start, piece, sizes[doc], first + sequence, offset))
            if len(rows) == _ROWS:
                yield batch()
                rows = []
        if rows:
            yield batch()

    if shards > 1:
        rows = rows.mapInArrow(place, "key bigint, ids binary, deal bigint, shard int")
    else:
        rows = rows.withColumn("shard", F.lit(0))
    dealt = rows.repartitionById(shards, F.col("shard")).sortWithinPartitions("deal", "key").select("key", "ids")
    return dealt.mapInArrow(pack, "key bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def packed_documents(spark, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack the documents into sequences of 1024 token ids and list the pieces, with a checksum of each one's ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack_documents(docs, "doc_id", "text", tokenizer or default_tokenizer())
    return pieces.select(
        F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )
