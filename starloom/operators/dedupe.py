"""Distinct values and first-row selection.

``first_per_key`` keeps, for each key, the whole row with the smallest value
of an ordering column. It is written as an aggregation, ``min(struct(order,
...))``, so each task first reduces its own rows to one per key before the
shuffle: a key that holds a third of all rows still sends one row per task.
Unlike ``dropDuplicates`` it is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_values(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Distinct non-NULL values of one expression, as column ``name``."""
    return df.select(value.alias(name)).where(F.col(name).isNotNull()).distinct()


def distinct_rows(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """Distinct tuples of several expressions."""
    return df.select(*columns).distinct()


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """For each key, the row with the smallest ``order`` (unique per row), all columns kept."""
    others = [c for c in df.columns if c not in keys and c != order]
    picked = df.groupBy(*keys).agg(F.min(F.struct(order, *others)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [order, *others]])


def first_per_key_counted(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """For each key: the smallest ``order`` value and the number of rows."""
    return df.groupBy(*keys).agg(F.min(order).alias(order), F.count(F.lit(1)).alias("rows"))
