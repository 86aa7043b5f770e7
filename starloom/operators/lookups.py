"""Swapping names for surrogate ids.

All lookups are equi-joins onto a unique key, so none multiplies rows, and
NULL never matches. Join strategy is left to adaptive execution, which
broadcasts a dimension once its measured size is under the broadcast
threshold and keeps a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str | Column, str]],
    take: Sequence[tuple[str, str]],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``dim`` on (df expression, dim column) pairs and add ``take`` columns.

    ``take`` pairs a dim column with its output name. ``how`` is ``"inner"``
    (drop unmatched rows) or ``"left"`` (keep them with NULL ids).
    """
    if how not in ("inner", "left"):
        raise ValueError("lookup joins are inner or left")
    prefix = "_lk_"
    right = dim.select(
        *[F.col(d).alias(prefix + d) for _, d in on],
        *[F.col(d).alias(out) for d, out in take],
    )
    left = df
    cond = None
    for i, (expr, d) in enumerate(on):
        key = f"_lk_key{i}"
        left = left.withColumn(key, F.col(expr) if isinstance(expr, str) else expr)
        c = F.col(key) == right[prefix + d]
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, how)
    return joined.drop(*[f"_lk_key{i}" for i in range(len(on))], *[prefix + d for _, d in on])
