"""Which columns of a table determine which others."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS, BUCKET_ROWS = 1 << 17, 200_000
# What a group has in another column: no value, several, or else the hash of its only one.
_NONE, _SEVERAL = 0, 1


def column_dependencies(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """For each ordered pair of columns: determinant, dependent, groups and split_groups.

    ``groups`` counts the determinant's distinct values on rows where both columns are
    filled, ``split_groups`` those of them that occur with several dependent values. So
    0 means that the determinant fixes the dependent.

    Values are compared by 64-bit hashes, determinants by two of them. Each task sums up
    its rows by the values of every determinant: one number for each other column, which
    is the only value's hash or says that there are several. Only these summaries are
    shuffled, as compressed columns, since most columns have few values. Each determinant's
    values are dealt over buckets, as many as the number of rows asks for.
    """
    names, spark = list(columns), rows.sparkSession
    buckets = -(-rows.count() // BUCKET_ROWS) or 1
    hashed = rows.select(*(F.when(c.isNotNull(), F.xxhash64(c)).alias(f"h{i}") for i, c in enumerate(columns.values())),
                         *(F.xxhash64(c, F.lit(1)).alias(f"g{i}") for i, c in enumerate(columns.values())))
    summaries = hashed.mapInArrow(lambda batches: summarize(batches, buckets), "determinant int, bucket int, bytes bigint, block binary")
    counted = summaries.groupBy("determinant", "bucket").applyInArrow(lambda x: _count(x, len(names)), "i int, j int, groups bigint, split_groups bigint")
    counts = counted.groupBy("i", "j").agg(F.sum("groups").alias("groups"), F.sum("split_groups").alias("split_groups"))
    # Pairs that are never filled together have no groups but are listed all the same.
    pairs = spark.createDataFrame([(i, j, a, b) for i, a in enumerate(names) for j, b in enumerate(names) if i != j],
                                  "i int, j int, determinant string, dependent string")
    return pairs.join(counts, ["i", "j"], "left").select(
        "determinant", "dependent", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("groups", "split_groups")))


def summarize(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Sum up rows of hashes, some at a time, into one block for each determinant and bucket."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= CHUNK_ROWS:
            yield from _blocks(pa.Table.from_batches(held), buckets)
            held = []
    if held:
        yield from _blocks(pa.Table.from_batches(held), buckets)


def _blocks(chunk: pa.Table, buckets: int) -> Iterator[pa.RecordBatch]:
    chunk = chunk.combine_chunks()
    width = chunk.num_columns // 2
    for i in range(width):
        groups = _merge([chunk[f"h{i}"], chunk[f"g{i}"]], chunk.columns[:width])
        bucket = groups[0].view(np.uint64) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        groups, bucket = groups[:, order], bucket[order]
        starts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets)))
        parts = [groups[:, a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(bucket)])]
        yield pa.RecordBatch.from_arrays([
            pa.array([i] * len(parts), pa.int32()), pa.array(bucket[starts].astype(np.int32)), pa.array([len(x) for x in parts], pa.int64()),
            pa.array([pa.compress(x, "zstd", asbytes=True) for x in parts], pa.binary()),
        ], ["determinant", "bucket", "bytes", "block"])


def _merge(keys: list, states: list) -> np.ndarray:
    """A column for each group: its two key hashes, then what it has in each column of the table."""
    names = [f"s{j}" for j in range(len(states))]
    table = pa.table([*keys, *states], ["h", "g", *names])
    merged = table.group_by(["h", "g"], use_threads=False).aggregate([(x, f) for x in names for f in ("min", "max")])
    merged = merged.filter(pc.is_valid(merged["h"]))
    out = np.empty((len(names) + 2, merged.num_rows), np.int64)
    out[0], out[1] = merged["h"].to_numpy(), merged["g"].to_numpy()
    for j, name in enumerate(names):
        low, high = (merged[f"{name}_{f}"] for f in ("min", "max"))
        out[j + 2] = pc.fill_null(pc.if_else(pc.equal(low, high), low, _SEVERAL), _NONE).to_numpy()
    return out


def _count(summaries: pa.Table, width: int) -> pa.Table:
    """Merge the summaries of one determinant's values in one bucket, and count them for each other column."""
    determinant = summaries["determinant"][0].as_py()
    blocks = [np.frombuffer(pa.decompress(block.as_buffer(), size.as_py(), "zstd"), np.int64)
              for block, size in zip(summaries["block"], summaries["bytes"])]
    groups = np.concatenate([x.reshape(width + 2, -1) for x in blocks], axis=1)
    merged = _merge([pa.array(x) for x in groups[:2]], [pa.array(x, mask=x == _NONE) for x in groups[2:]])[2:]
    return pa.table({
        "i": pa.array([determinant] * len(merged), pa.int32()), "j": pa.array(range(len(merged)), pa.int32()),
        "groups": (merged != _NONE).sum(axis=1), "split_groups": (merged == _SEVERAL).sum(axis=1),
    })
