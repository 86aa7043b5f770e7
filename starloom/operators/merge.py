"""Adding only new members to a dimension (insert if absent)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.sequence import with_sequence_id


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest id in a table, 0 when empty."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def insert_if_absent(
    existing: DataFrame, new: DataFrame, keys: Sequence[str], id_col: str, order: Sequence[str] | None = None
) -> DataFrame:
    """Existing rows unchanged, plus one row per new key value, ids continuing after the maximum.

    ``new`` is deduplicated on ``keys`` and anti-joined against ``existing``;
    new ids are gap-free in ``order`` (the keys by default). Applying it again
    with the same input adds nothing.
    """
    fresh = new.dropDuplicates(list(keys)).join(existing.select(*keys), list(keys), "left_anti")
    start = max_id(existing, id_col) + 1
    numbered = with_sequence_id(fresh, list(order or keys), id_col, start=start)
    return existing.unionByName(numbered.select(*existing.columns))
