"""Small helpers around DataFrames that the operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from starloom.runtime import store as store


def deal(rows: DataFrame, column: str, files: DataFrame) -> DataFrame:
    """Rows that say what to do with files, dealt by file over as many tasks as there are files.

    The rows are few and small, so without a number Spark would put them into one task.
    """
    return rows.repartition(max(files.count(), 1), column)


def shared_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder's name, as Spark writes such names."""
    if "://" not in uri:
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table for each run of equal keys in rows that come sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and keys[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = keys[a]
    if held:
        yield pa.Table.from_batches(held)
