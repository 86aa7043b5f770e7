"""Column profiling and attribute-conflict detection.

Profiling unpivots every column into (column, value) pairs inside one scan
and aggregates them: null and blank counts are plain sums (map-side
combined), exact distinct counts are a two-level aggregation (distinct pairs
first, then a count per column), and approximate counts use HyperLogLog++
sketches that merge across tasks, so a feed of any size profiles in one pass
without one column's values ever meeting in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    items = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal"), F.col(c).alias("raw"))
        for i, c in enumerate(columns)
    ])
    return df.select(F.inline(items)).withColumn("value", F.trim("raw"))


def _counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("column_name", "ordinal").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("raw").isNull()).alias("nulls"),
        F.count_if(F.col("raw").isNotNull() & (F.col("value") == "")).alias("blanks"),
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows, NULLs, blanks (empty after trimming spaces) and distinct non-blank trimmed values."""
    pairs = _pairs(df, columns)
    present = pairs.where(F.col("value") != "").select("column_name", "value").distinct()
    distinct = present.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    return (
        _counts(pairs)
        .join(distinct, "column_name", "left")
        .select(
            "column_name", F.col("ordinal").cast("int").alias("ordinal"), "rows", "nulls", "blanks",
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        )
    )


def profile_columns_approx(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """As :func:`profile_columns`, but distinct counts are HyperLogLog++ estimates (relative error ``rsd``)."""
    pairs = _pairs(df, columns)
    nonblank = F.when(F.col("value") != "", F.col("value"))
    return pairs.groupBy("column_name", "ordinal").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("raw").isNull()).alias("nulls"),
        F.count_if(F.col("raw").isNotNull() & (F.col("value") == "")).alias("blanks"),
        F.approx_count_distinct(nonblank, rsd).alias("distinct_approx"),
    ).select(
        "column_name", F.col("ordinal").cast("int").alias("ordinal"), "rows", "nulls", "blanks",
        F.col("distinct_approx").cast("bigint").alias("distinct_approx"),
    )


def conflicting_keys(entities: Sequence[tuple[str, DataFrame, Column, Sequence[Column]]]) -> DataFrame:
    """Keys whose rows disagree on their attributes.

    ``entities`` holds (entity name, rows, key expression, attribute
    expressions). The result has one row per (entity, source_id) with more
    than one distinct attribute tuple (NULL equal to NULL): entity,
    source_id, rows, variants. Distinct tuples are aggregated first, so a key
    with a huge number of identical rows sends one row per task and tuple.
    """
    parts = None
    for name, rows, key, attrs in entities:
        tuples = rows.select(F.lit(name).alias("entity"), key.alias("source_id"), F.array(*attrs).alias("attrs"))
        parts = tuples if parts is None else parts.unionByName(tuples)
    per_tuple = parts.groupBy("entity", "source_id", "attrs").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_tuple.groupBy("entity", "source_id").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("variants")
    )
    return per_key.where(F.col("variants") > 1)
