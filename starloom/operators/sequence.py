"""Dense, ordered ids without a single-partition sort.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the ordering, sorted within each
partition, and stored once (checkpoint), which fixes both the sampled range
bounds and each row's position inside its partition. The row count of
each partition (one number per partition, so bounded by the partition count,
not by the data) gives each partition its starting offset, and a row's id is
that offset plus its position. The result is exactly
``row_number()`` over the ordering, for any partition count.

Ties in the ordering get consecutive ids in an arbitrary order, so callers
order by a unique key when ids must be reproducible.

Sampling the range bounds reads the input once more, so the input is kept
(memory and disk) for the duration of the numbering. That copy is only a
shortcut: the bounds are fixed once sampled, and a lost block recomputes
the same rows into the same range partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.runtime import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the in-partition record number in its low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _partition_bases(counts: list[tuple[int, int]], n: int) -> Column:
    """An array literal of each partition's first offset (exclusive prefix sums of its count)."""
    sizes = [0] * n
    for part, count in counts:
        sizes[part] = int(count)
    bases, total = [], 0
    for size in sizes:
        bases.append(total)
        total += size
    # One array literal (parsed once), however many partitions there are.
    return F.expr("array(" + ", ".join(f"{b}L" for b in bases) + ")")


def with_sequence_id(
    df: DataFrame,
    order: Sequence[str | Column],
    id_col: str,
    start: int = 1,
    partitions: int | None = None,
    reuse_input: bool = True,
) -> DataFrame:
    """Add ``id_col`` = ``start`` + 0-based rank of the row in ``order`` (ascending).

    ``reuse_input`` keeps the input between the two passes; pass ``False`` when it
    is a cheap scan better read twice.

    After the stored, range-partitioned pass, only one count per partition
    reaches the driver (as many numbers as partitions, whatever the data
    size); the ids are then a narrow map over the stored rows.
    """
    n = _partitions(df, partitions)
    source = df.persist(StorageLevel.MEMORY_AND_DISK) if reuse_input else df
    ordered = (
        source.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_seq_mid", F.monotonically_increasing_id())
    )
    ordered = materialize(ordered)
    if reuse_input:
        source.unpersist()
    part = F.shiftright(F.col("_seq_mid"), _POSITION_BITS)
    counts = ordered.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("c")).collect()
    parts = max([n, *[int(r["p"]) + 1 for r in counts]])
    bases = _partition_bases([(int(r["p"]), int(r["c"])) for r in counts], parts)
    position = F.col("_seq_mid") - F.shiftleft(part, _POSITION_BITS)
    base = F.element_at(bases, (part + 1).cast("int"))
    return ordered.withColumn(id_col, (F.lit(start) + base + position).cast("bigint")).drop("_seq_mid")


def with_group_sequence_id(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str | Column],
    id_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based rank of each row within its group, ordered by ``order``.

    One global numbering over (groups, order) is taken, then each group's first
    number is subtracted, so a huge group is spread over many tasks rather than
    sorted in one.
    """
    numbered = with_sequence_id(df, [*groups, *order], "_grp_seq", partitions=partitions)
    firsts = numbered.groupBy(*groups).agg(F.min("_grp_seq").alias("_grp_first"))
    return (
        numbered.join(firsts, list(groups))
        .withColumn(id_col, (F.col("_grp_seq") - F.col("_grp_first") + 1).cast("bigint"))
        .drop("_grp_seq", "_grp_first")
    )


def with_running_total(
    df: DataFrame,
    order: Sequence[str | Column],
    value_col: str,
    out_col: str,
    partitions: int | None = None,
    reuse_input: bool = True,
) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over all rows strictly before this one in ``order``.

    Same scheme as :func:`with_sequence_id`: range partitions are stored once,
    their totals (one number per partition) give each partition its base,
    and a window inside each partition adds the rows before it.
    """
    n = _partitions(df, partitions)
    source = df.persist(StorageLevel.MEMORY_AND_DISK) if reuse_input else df
    ordered = (
        source.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rt_part", F.spark_partition_id())
    )
    ordered = materialize(ordered)
    if reuse_input:
        source.unpersist()
    totals = ordered.groupBy("_rt_part").agg(F.sum(value_col).alias("s")).collect()
    parts = max([n, *[int(r["_rt_part"]) + 1 for r in totals]])
    bases = _partition_bases([(int(r["_rt_part"]), int(r["s"] or 0)) for r in totals], parts)
    inside = Window.partitionBy("_rt_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    base = F.element_at(bases, (F.col("_rt_part") + 1).cast("int"))
    return ordered.withColumn(
        out_col, (base + F.coalesce(F.sum(value_col).over(inside), F.lit(0))).cast("bigint")
    ).drop("_rt_part")
