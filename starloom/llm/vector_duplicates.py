"""Groups of vectors that point in nearly the same direction, by product quantisation.

Vectors are scaled to length 1, so a least cosine is a greatest distance, ``reach``.
Each vector lies in the inverted list of its nearest coarse centroid. What remains
after subtracting the centroid is stored as one code for each subspace. A vector asks
in its own list and in every other one whose cell begins within its reach. There,
tables of distances from the vector to all codes give an estimate for every member,
and members whose estimate is within reach, given the known error of their codes, are
compared exactly. Both tests keep all true partners, so no link is lost.

The centroids and codes are fitted on a sample of at most 16,384 vectors. Clustered
vectors need few lists. Random directions need many, a third or so: for these the work
grows faster than the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.components import connected_components
from starloom.llm.frames import store
from starloom.llm.nearest import usable

_SAMPLE, _MOST_LISTS = 16_384, 1_024
_LIST = 2_048  # vectors of the largest label in a list, about
_PART = 8_192  # most members that a task compares with; longer lists are split
_SUBSPACES, _CODES = 8, 64
_QUERIES = 256
_SLACK = 1e-4  # for rounding in single precision


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of both."""
    found = (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * points @ centres.T
    return np.maximum(found, 0)


def _fit(points: np.ndarray, n: int, rounds: int = 6) -> np.ndarray:
    """Up to ``n`` centres of the points, by k-means from evenly spaced ones."""
    centres = points[np.linspace(0, len(points) - 1, min(n, len(points))).astype(int)]
    for _ in range(rounds):
        own = _squares(points, centres).argmin(axis=1)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres).astype(np.float32)
    return centres


def directions(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of length 1 in double precision, shorter ones padded with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.sqrt((out**2).sum(axis=1, keepdims=True))


class Quantiser:
    """Coarse centroids, and codes for what remains of a vector in each of its subspaces."""

    def __init__(self, sample: np.ndarray, lists: int):
        sample = sample.astype(np.float32)
        self.centroids = _fit(sample, lists)
        rest = sample - self.centroids[_squares(sample, self.centroids).argmin(axis=1)]
        self._codes = [_fit(x, _CODES) for x in np.array_split(rest, _SUBSPACES, axis=1)]
        apart = np.sqrt(_squares(self.centroids, self.centroids))
        self._apart = np.where(apart > 0, apart, np.inf)

    def lists(self, points: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """The list of each vector, and which lists may hold others within ``reach`` of it.

        Members of another list lie beyond the plane halfway between the two centroids.
        """
        found = _squares(points.astype(np.float32), self.centroids)
        own = found.argmin(axis=1)
        beyond = (found - found.min(axis=1)[:, None]) / (2 * self._apart[own])
        return own, beyond <= reach + _SLACK

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes by subspace, and how far each vector is from what its codes stand for."""
        found = [_squares(x, codes) for x, codes in zip(np.array_split(rest, _SUBSPACES, axis=1), self._codes)]
        return np.array([x.argmin(axis=1) for x in found]), np.sqrt(sum(x.min(axis=1) for x in found))

    def estimate(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Squared distances from vectors to coded ones, by table."""
        total = np.zeros((len(rest), codes.shape[1]), np.float32)
        for x, centres, own in zip(np.array_split(rest, _SUBSPACES, axis=1), self._codes, codes):
            total += np.take(_squares(x, centres), own, axis=1)
        return total


class Members:
    """A part of an inverted list, which vectors are compared with."""

    def __init__(self, quantiser: Quantiser, number: int, nodes: np.ndarray, copies: np.ndarray, points: np.ndarray):
        self._quantiser, self._centroid = quantiser, quantiser.centroids[number]
        self._nodes, self._copies, self._points = nodes, copies, points
        self._codes, self._error = quantiser.encode(points.astype(np.float32) - self._centroid)
        self._group = np.arange(len(nodes))

    def links(self, nodes: np.ndarray, points: np.ndarray, cosine: float, reach: float) -> Iterator[tuple[int, int, int]]:
        """For each vector with links here: its node, the number of vectors linked and one of their nodes."""
        near = (self._error + reach + _SLACK) ** 2
        for at in range(0, len(nodes), _QUERIES):
            some = points[at : at + _QUERIES]
            candidates = self._quantiser.estimate(some.astype(np.float32) - self._centroid, self._codes) <= near
            candidates &= self._nodes != nodes[at : at + _QUERIES, None]
            for row in np.flatnonzero(candidates.any(axis=1)).tolist():
                found = np.flatnonzero(candidates[row])
                found = found[self._points[found] @ some[row] >= cosine]
                if len(found):
                    groups = np.unique(self._group[found])
                    if len(groups) > 1:
                        self._group[np.isin(self._group, groups)] = groups[0]
                    yield int(nodes[at + row]), int(self._copies[found].sum()), int(self._nodes[found[0]])

    def joined(self) -> Iterator[tuple[int, int, int]]:
        """Ties members that some vector is linked with together, so that one link for each vector is enough."""
        for own in np.flatnonzero(self._group != np.arange(len(self._group))).tolist():
            yield int(self._nodes[own]), 0, int(self._nodes[self._group[own]])


_FOUND = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("other", pa.int64())])


def vector_duplicates(vectors: DataFrame, key: str, vector: str, label: str, cosine: float = 0.98) -> DataFrame:
    """Per row: key, n_links (other rows linked with it), component (lowest key reachable) and kept (it is that key).

    Rows are linked if their labels are equal and the cosine of their vectors is at
    least ``cosine``. Rows whose label, key or vector is null, and vectors that are zero
    or hold a null or non-finite component, are linked with nothing; each is its own
    component and kept. Shorter vectors count as padded with zeros. Rows that repeat a
    key count as one vector each. An empty table gives no rows.

    Equal vectors of a label are compared once and share their links, so large groups
    of copies cost no more than one vector.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("bigint").alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    # Two hashes of label and vector stand for both in joins.
    fine = usable(F.col("vector")) & F.col("label").isNotNull() & F.col("key").isNotNull()
    rows = rows.withColumn("fine", fine).withColumns({x: F.when(F.col("fine"), F.xxhash64(*y)) for x, y in (("a", ("label", "vector")), ("b", ("vector", "label")))})
    kinds = rows.where("fine").groupBy("a", "b", "label", "vector").agg(F.min("key").alias("lowest"), F.count("*").alias("copies"))
    kinds = store(kinds.withColumn("node", F.monotonically_increasing_id()), "vectors")

    sizes = kinds.groupBy("label").agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"))
    most, width, total = sizes.agg(F.max("n"), F.max("width"), F.sum("n")).first()
    if most is None:
        nothing = F.lit(0).cast("bigint").alias("n_links")
        return rows.select("key", nothing, F.col("key").alias("component"), F.lit(True).alias("kept"))
    deal = F.pmod(F.xxhash64("a"), F.lit(10**12)).alias("deal")
    share = int(10**12 * min(1, 2 * _SAMPLE / total))
    sample = kinds.select("vector", deal).where(F.col("deal") < share).orderBy("deal").limit(_SAMPLE)
    quantiser = Quantiser(directions(sample.select("vector").toArrow()["vector"], width), min(-(-most // _LIST), _MOST_LISTS))
    reach = float(np.sqrt(max(2 - 2 * cosine, 0)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own, asked = quantiser.lists(directions(batch["vector"], width), reach)
                ends = np.concatenate(([0], np.cumsum(asked.sum(axis=1)))).astype(np.int32)
                asks = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(asked)[1].astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own.astype(np.int32)), asks], [*batch.schema.names, "list", "asks"])

    kept = kinds.select("node", "copies", "label", "vector")
    schema = T.StructType([*kept.schema, T.StructField("list", T.IntegerType()), T.StructField("asks", T.ArrayType(T.IntegerType()))])
    placed = store(kept.mapInArrow(place, schema), "lists")
    parts = placed.groupBy("label", "list").agg(F.ceil(F.count("*") / _PART).cast("int").alias("parts"))
    members = placed.join(parts, ["label", "list"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    asking = placed.withColumn("list", F.explode("asks")).join(parts, ["label", "list"])
    asking = asking.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tasks = members.withColumn("query", F.lit(False)).unionByName(asking.withColumn("query", F.lit(True)))
    order = ["label", "list", "part", "query"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Members of a part come first; then the vectors that ask there pass by in batches."""
        found: list[tuple[int, int, int]] = []
        task, held, part = None, [], None
        for batch in batches:
            names = list(zip(*(batch[x].to_pylist() for x in order)))
            cuts = [0, *(i for i in range(1, len(names)) if names[i] != names[i - 1]), len(names)]
            points, nodes, copies = directions(batch["vector"], width), batch["node"].to_numpy(), batch["copies"].to_numpy()
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if names[a][:3] != task:
                    found += part.joined() if part else ()
                    task, held, part = names[a][:3], [], None
                if not names[a][3]:
                    held.append((nodes[a:b], copies[a:b], points[a:b]))
                    continue
                part = part or Members(quantiser, task[1], *map(np.concatenate, zip(*held)))
                found += part.links(nodes[a:b], points[a:b], cosine, reach)
            yield pa.RecordBatch.from_pylist([dict(zip(_FOUND.names, x)) for x in found], _FOUND)
            found = []
        yield pa.RecordBatch.from_pylist([dict(zip(_FOUND.names, x)) for x in (part.joined() if part else ())], _FOUND)

    dealt = tasks.select(*order, "node", "copies", "vector").repartition("label", "list", "part").sortWithinPartitions(*order)
    found = store(dealt.mapInArrow(compare, "node bigint, links bigint, other bigint"), "links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    reached = kinds.select("a", "b", "node", "lowest", "copies").join(links, "node", "left").join(groups, "node", "left")
    reached = reached.withColumn("component", F.coalesce("component", "node"))
    lowest = reached.groupBy("component").agg(F.min("lowest").alias("first"))
    reached = reached.join(lowest, "component").select("a", "b", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    out = rows.select("key", "a", "b").join(reached, ["a", "b"], "left")
    component = F.coalesce("first", "key")
    return out.select("key", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component"), F.equal_null("key", component).alias("kept"))


def duplicate_embeddings(spark, folder: str) -> DataFrame:
    """Near-duplicate group of every embedding among those of its label, and which one of each group stays."""
    found = vector_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding", "label")
    return found.select(F.col("key").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")
