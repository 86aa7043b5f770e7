"""Nearest vectors by inner product with a forest of sorted hash strings.

The vectors are dealt into blocks. In each tree of a block, a vector's hash string
holds the sides of random planes it lies on, and the strings are kept in order. A
query goes down to its longest matching prefix in every tree, then up in all trees
at once, one bit at a time, until enough vectors share its prefix; those are
compared in double precision. ``effort`` is how many that are, counted in every tree
they share it in, for each vector of the block.

Vectors without any structure, such as random directions in 64 dimensions, need an
effort of 1 or more for nine in ten true neighbours; clustered ones need far less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.frames import groups, store

TREES, BITS = 48, 24
_BLOCK, _QUERY_BLOCK = 16_384, 1_024


class Forest:
    """Sorted hash strings of some vectors in each tree."""

    def __init__(self, vectors: np.ndarray, seed: int = 1):
        planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], TREES * BITS)).astype(np.float32)
        self._planes, self._size = planes, len(vectors)
        strings = self._strings(vectors)
        self._order = np.argsort(strings, axis=1, kind="stable")
        self._sorted = np.take_along_axis(strings, self._order, axis=1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        sides = (vectors.astype(np.float32) @ self._planes > 0).reshape(len(vectors), TREES, BITS)
        return (sides @ (1 << np.arange(BITS - 1, -1, -1))).T

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """For each query, which vectors share the longest prefix that at least ``least`` do, over all trees."""
        strings = self._strings(queries)
        low, high = np.zeros((2, TREES, len(queries)), np.int64)
        open_ = np.ones(len(queries), bool)
        for dropped in range(BITS + 1):
            start = strings[:, open_] >> dropped << dropped
            for tree in range(TREES):
                low[tree, open_] = np.searchsorted(self._sorted[tree], start[tree])
                high[tree, open_] = np.searchsorted(self._sorted[tree], start[tree] + (1 << dropped))
            open_ &= (high - low).sum(axis=0) < least
            if not open_.any():
                break
        for query in range(len(queries)):
            found = np.zeros(self._size, bool)
            for tree in range(TREES):
                found[self._order[tree, low[tree, query] : high[tree, query]]] = True
            yield np.flatnonzero(found)


def _matrix(column: pa.Array) -> np.ndarray:
    lists = column.to_pylist()
    out = np.zeros((len(lists), max(map(len, lists))))
    for row, x in zip(out, lists):
        row[: len(x)] = x
    return out


def usable(vector: Column) -> Column:
    """A vector with finite components, not all 0."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _each(n: int) -> Column:
    """One row for each number below n."""
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def nearest(vectors: DataFrame, key: str, vector: str, is_query: Column, k: int = 20, effort: float = 1.5) -> DataFrame:
    """The ``k`` nearest other vectors found for each query row: query, rank, key, score.

    Nearest is largest inner product, ties to the smaller key. Vectors that are
    null, zero or hold a null or non-finite component take no part; shorter ones
    count as padded with zeros. Equal vectors are searched once, and of each only the
    k + 1 lowest keys are carried, as no others can be in a result. Rows with a null
    key take no part. Of rows that repeat a key and vector one counts.
    """
    rows = vectors.select(F.col(key).cast("bigint").alias("key"), F.col(vector).alias("vector"), is_query.alias("asks"))
    rows = store(rows.where(usable(F.col("vector")) & F.col("key").isNotNull()).dropDuplicates(["key", "vector"]), "vectors")
    order = Window.partitionBy("vector").orderBy("key")
    lowest = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    index = lowest.groupBy("vector").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    asked = rows.where("asks").select("vector", "key")
    queries = asked.groupBy("vector").agg(F.min("key").alias("query"))

    blocks = max(1, -(-rows.count() // _BLOCK))
    query_blocks = max(1, -(-queries.count() // _QUERY_BLOCK))
    deal = F.xxhash64("vector")
    indexed = index.select("vector", "keys", F.lit(None).cast("bigint").alias("query"), F.pmod(deal, F.lit(blocks)).alias("block"), _each(query_blocks).alias("part"))
    asking = queries.select("vector", F.array().cast("array<bigint>").alias("keys"), "query", _each(blocks).alias("block"), F.pmod(deal, F.lit(query_blocks)).alias("part"))
    tasks = indexed.unionByName(asking).withColumn("task", F.col("block") * query_blocks + F.col("part"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "task"):
            group = group.combine_chunks()
            matrix, names = _matrix(group["vector"]), group["query"].to_pylist()
            asks = np.array([x is not None for x in names])
            own = [x for x, y in zip(group["keys"].to_pylist(), asks) if not y]
            if asks.all() or not asks.any():
                continue
            points, wanted = matrix[~asks], matrix[asks]
            found: list[tuple[int, int, float]] = []
            # No vector counts more than once a tree, so this finds k + 1 besides the query's own.
            near = Forest(points).candidates(wanted, max(int(effort * len(points)), TREES * (k + 1)) + TREES)
            for query, vector, some in zip([x for x in names if x is not None], wanted, near):
                scores = (points[some] * vector).sum(axis=1)
                best = np.flatnonzero(scores >= np.partition(scores, -k - 1)[-k - 1]) if len(scores) > k + 1 else np.arange(len(scores))
                top = sorted((-scores[x], y) for x in best.tolist() for y in own[some[x]])[: k + 1]
                found += [(query, y, -s) for s, y in top]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.float64()))], ["first", "near", "score"])

    found = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(search, "first bigint, near bigint, score double")
    best = Window.partitionBy("first").orderBy(F.col("score").desc(), "near")
    found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    firsts = asked.join(queries, "vector").select(F.col("key").alias("query"), F.col("query").alias("first"))
    answers = firsts.join(found, "first").where("near != query")
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "near")
    answers = answers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return answers.select("query", "rank", F.col("near").alias("key"), "score")


def nearest_embeddings(spark, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    found = nearest(vectors, "vec_id", "embedding", F.col("vec_id") % 20 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")
