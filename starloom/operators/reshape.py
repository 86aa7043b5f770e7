"""Reshaping wide rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_columns(
    df: DataFrame, keep: Sequence[str], columns: Sequence[tuple[str, str]], label: str, value: str
) -> DataFrame:
    """One output row per input row and listed column: ``keep``, ``label`` and the raw ``value``.

    ``columns`` pairs each source column with its label. Runs in a single scan
    (``explode`` of an array of structs), keeping NULLs.
    """
    pairs = F.array(*[F.struct(F.lit(lbl).alias(label), F.col(c).alias(value)) for c, lbl in columns])
    return df.select(*keep, F.inline(pairs))
