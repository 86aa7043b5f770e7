"""Validation and reconciliation of deliveries against the warehouse.

* :func:`quarantine` splits a delivery into records the load accepts and
  records that would abort it, with the offending column names.
* :func:`manifest_check` compares each listed file's declared record count
  with what was delivered.
* :func:`reconcile` and :func:`dropped_sales` account for every staged row:
  it is either a fact row or a dropped row with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import clean
from starloom.operators.checks import uncastable
from starloom.plans import sales_model as M

KEY_COLUMNS = ("sale_customer_id", "sale_seller_id", "sale_product_id")


def rejection_reasons(records: DataFrame) -> DataFrame:
    """Every record with ``reasons``: sorted distinct names of the columns that would abort its load.

    A record is rejected when a required measure is NULL or blank, a business
    key is present but blank, or a present value does not parse as its type.
    Computed per record in one projection, no shuffle.
    """
    flags = []
    for c in M.FACT_REQUIRED_FEED_COLUMNS:
        flags.append(F.when(clean(c).isNull(), F.lit(c)))
    for c in KEY_COLUMNS:
        flags.append(F.when(F.col(c).isNotNull() & clean(c).isNull(), F.lit(c)))
    for column, kind, precision, scale in M.TYPED_FEED_COLUMNS:
        flags.append(F.when(uncastable(column, kind, precision, scale), F.lit(column)))
    reasons = F.array_sort(F.array_distinct(F.filter(F.array(*flags), lambda x: x.isNotNull())))
    return records.withColumn("reasons", reasons)


def quarantine(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted records unchanged, rejected records with ``reasons``)."""
    checked = rejection_reasons(records)
    accepted = checked.where(F.size("reasons") == 0).drop("reasons")
    rejected = checked.where(F.size("reasons") > 0)
    return accepted, rejected


def manifest_check(files: DataFrame, *deliveries: DataFrame) -> DataFrame:
    """Declared versus delivered record counts per file, plus delivered files missing from the manifest."""
    delivered = None
    for d in deliveries:
        part = d.select("source_file")
        delivered = part if delivered is None else delivered.unionByName(part)
    actual = delivered.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("actual_rows"))
    joined = files.select("file_name", "batch", "declared_rows", F.lit(True).alias("_listed")).join(
        actual, "file_name", "full_outer"
    )
    actual_rows = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_listed").isNull(), F.lit("unlisted"))
        .when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("declared_rows") == actual_rows, F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        "file_name", "batch", F.col("declared_rows").cast("int").alias("declared_rows"),
        actual_rows.alias("actual_rows"), status.alias("status"),
    )


def reconcile(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """One row comparing staged rows, quantities and totals with the fact.

    Both sides are stacked and summed in one aggregation (no cross join).
    """
    money = "decimal(14,2)"
    staged_side = staged.select(
        F.lit(1).alias("s_rows"), F.lit(0).alias("f_rows"),
        F.trim("sale_quantity").cast("int").alias("s_qty"), F.lit(None).cast("int").alias("f_qty"),
        F.trim("sale_total_price").cast(money).alias("s_total"), F.lit(None).cast(money).alias("f_total"),
    )
    fact_side = fact.select(
        F.lit(0).alias("s_rows"), F.lit(1).alias("f_rows"),
        F.lit(None).cast("int").alias("s_qty"), F.col("quantity").alias("f_qty"),
        F.lit(None).cast(money).alias("s_total"), F.col("total_price").alias("f_total"),
    )
    sums = staged_side.unionByName(fact_side).agg(
        F.sum("s_rows").cast("bigint").alias("staged_rows"),
        F.sum("f_rows").cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum("s_qty"), F.lit(0)).cast("bigint").alias("staged_quantity"),
        F.coalesce(F.sum("f_qty"), F.lit(0)).cast("bigint").alias("fact_quantity"),
        F.coalesce(F.sum("s_total"), F.lit(0)).cast("decimal(24,2)").alias("staged_total"),
        F.coalesce(F.sum("f_total"), F.lit(0)).cast("decimal(24,2)").alias("fact_total"),
    )
    return sums.select(
        "staged_rows", "fact_rows", (F.col("staged_rows") - F.col("fact_rows")).alias("dropped_rows"),
        "staged_quantity", "fact_quantity", "staged_total", "fact_total",
        (F.col("staged_total") - F.col("fact_total")).cast("decimal(25,2)").alias("dropped_total"),
    )


def dropped_sales(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged rows with no fact row, with the first reason that applies."""
    missing = staged.join(fact.select(F.col("source_row_id").alias("row_id")), "row_id", "left_anti")
    reason = (
        F.when(clean("sale_date").isNull(), F.lit("no_sale_date"))
        .when(F.col("sale_customer_id").isNull(), F.lit("no_customer"))
        .when(F.col("sale_seller_id").isNull(), F.lit("no_seller"))
        .when(F.col("sale_product_id").isNull(), F.lit("no_product"))
    )
    return missing.select("row_id", "source_file", "line_no", reason.alias("reason"))
