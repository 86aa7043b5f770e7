"""The sales fact: one row per staged record that resolves all six dimension keys.

Staged rows without a sale date or with a NULL customer, seller or product key
are not sales facts (they are reported by ``dropped_sales``). Measures are
taken as given: the total is never recomputed and may be negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, parse_date
from starloom.functions.numbers import to_decimal, to_int
from starloom.functions.text import is_blank
from starloom.operators.sequence import with_sequence_id
from starloom.plans import sales_model as M


def sale_rows(staged: DataFrame) -> DataFrame:
    """Staged rows that can become facts, with natural keys and typed measures."""
    candidates = staged.where(
        ~is_blank("sale_date")
        & F.col("sale_customer_id").isNotNull()
        & F.col("sale_seller_id").isNotNull()
        & F.col("sale_product_id").isNotNull()
    )
    typed = candidates.select(
        "row_id",
        parse_date("sale_date").alias("_sale_date"),
        to_int("sale_customer_id", "strict").alias("_customer"),
        to_int("sale_seller_id", "strict").alias("_seller"),
        to_int("sale_product_id", "strict").alias("_product"),
        M.store_key().alias("_store_key"),
        M.supplier_key().alias("_supplier_key"),
        to_int("sale_quantity", "required").alias("quantity"),
        to_decimal("sale_total_price", 14, 2, "required").alias("total_price"),
        to_decimal("product_price", 14, 2).alias("unit_price"),
    )
    # The date key is taken from the parsed column, so each sale date is parsed once.
    return typed.withColumn("date_id", date_key("_sale_date")).drop("_sale_date")


def resolve_keys(
    sales: DataFrame,
    dates: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    suppliers: DataFrame,
    check_dates: bool = False,
) -> DataFrame:
    """Inner star join from natural keys to surrogate ids.

    The calendar is keyed by the yyyymmdd date itself and holds every sale
    date of the rows it was built from, so joining it can never drop a sale
    row; ``check_dates=True`` keeps it as a semi-join for a calendar that may
    be partial. Each other dimension contributes only its (natural key, id)
    pair. Adaptive
    execution picks broadcast or sort-merge per join from measured sizes and
    splits skewed partitions (a house customer can hold a large share of rows).
    """
    out = sales.join(dates.select("date_id"), "date_id", "left_semi") if check_dates else sales
    out = out.join(customers.select(F.col("source_customer_id").alias("_customer"), "customer_id"), "_customer")
    out = out.join(sellers.select(F.col("source_seller_id").alias("_seller"), "seller_id"), "_seller")
    out = out.join(products.select(F.col("source_product_id").alias("_product"), "product_id"), "_product")
    out = out.join(stores.select(F.col("store_key").alias("_store_key"), "store_id"), "_store_key")
    out = out.join(suppliers.select(F.col("supplier_key").alias("_supplier_key"), "supplier_id"), "_supplier_key")
    return out.drop("_customer", "_seller", "_product", "_store_key", "_supplier_key")


def number_sales(sales: DataFrame, start: int = 1) -> DataFrame:
    """Give candidate sale rows their fact ids in row_id order, before the star join.

    Numbering the narrow candidate rows is cheaper than numbering after six
    joins, and equal to it: every dimension is built from the same rows, so
    no join drops a candidate (the published fact is checked to have dense ids).
    """
    # The candidates are a filtered projection of the staging scan: cheaper to read twice than to keep.
    return with_sequence_id(sales, ["row_id"], "sales_fact_id", start=start, reuse_input=False)


def build_fact(resolved: DataFrame) -> DataFrame:
    """Shape resolved, numbered sale rows into the fact table."""
    return resolved.withColumnRenamed("row_id", "source_row_id").select(*M.TABLE_COLUMNS["f_sales"])
