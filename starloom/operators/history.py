"""Attribute histories: which values an entity had from when to when."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attribute_versions(rows: DataFrame, key: str, day: str, order: str, attributes: Sequence[str]) -> DataFrame:
    """Versions of each key: key, version, valid_from, valid_to and the attributes.

    On each day on which a key has rows, an attribute has the value of its latest row
    up to then, by day and ``order``, that is not NULL. Days with equal attributes that
    follow each other are one version. It lasts until the day before the next one, and
    the last has no end.

    Rows are first reduced to one per key and day, inside each task too, so a key that
    holds much of the table brings no more rows to its task than it has days.
    """
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct(order, c)))[c].alias(c) for c in attributes]
    days = rows.where(F.col(key).isNotNull() & F.col(day).isNotNull()).groupBy(key, day).agg(*latest)
    by_day = Window.partitionBy(key).orderBy(day)
    known = days.select(key, day, *(F.last(c, ignorenulls=True).over(by_day).alias(c) for c in attributes))
    state = F.struct(*attributes)
    begins = known.withColumn("_before", F.lag(state).over(by_day)).where(F.col("_before").isNull() | ~F.equal_null("_before", state))
    return begins.select(
        key, F.row_number().over(by_day).alias("version"), F.col(day).alias("valid_from"),
        F.date_sub(F.lead(day).over(by_day), 1).alias("valid_to"), *attributes,
    )
