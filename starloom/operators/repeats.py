"""Records that repeat earlier ones in all their values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.sequence import with_group_sequence_id


def repeated_rows(rows: DataFrame, columns: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Every row with an equal earlier one, with ``repeat_no`` and ``first``.

    Rows are equal if all ``columns`` are, NULL equal to NULL. ``repeat_no`` counts the
    equal rows before it in ``order``, which must be unique, and ``first`` is a struct
    of the first one's ``order`` values.

    Two 64-bit hashes stand for a row's values. Only rows with an equal are numbered,
    by a range partitioning that spreads a record with very many copies over tasks.
    """
    missing = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in columns))  # hashes pass over NULLs
    hashed = rows.select(*order, F.xxhash64(missing, *columns).alias("_a"), F.xxhash64(*reversed(columns), missing).alias("_b"))
    groups = hashed.groupBy("_a", "_b").agg(F.count("*").alias("_n"), F.min(F.struct(*order)).alias("first")).where("_n > 1")
    numbered = with_group_sequence_id(hashed.join(groups, ["_a", "_b"]), ["_a", "_b"], order, "_place")
    return numbered.where("_place > 1").select(*order, "first", (F.col("_place") - 1).alias("repeat_no"))
