"""Per-row column jobs over the staged main delivery: cleaning, typing, keys.

All are narrow projections of the staged rows (no shuffle beyond staging),
using built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key as date_key_of
from starloom.functions.dates import date_parts as date_parts_of
from starloom.functions.dates import parse_date as parse_date_of
from starloom.functions.dates import parse_if_present
from starloom.functions.keys import key_text
from starloom.functions.numbers import to_decimal, to_int
from starloom.functions.text import clean, is_blank, or_default, trim_spaces
from starloom.jobs.sql_fragments import clean as c_sql
from starloom.jobs.sql_fragments import mdy, store_key_sql, store_key_text_sql, supplier_key_sql, with_staged
from starloom.plans import sales_model as M
from starloom.plans.staging import read_feed_tables, staged_main


def staged(spark: SparkSession, folder: str) -> DataFrame:
    return staged_main(read_feed_tables(spark, folder))


def project_entity(spark: SparkSession, folder: str) -> DataFrame:
    """The seller entity's columns of every staged row, renamed and cleaned."""
    s = staged(spark, folder)
    return s.select(
        "row_id",
        to_int("sale_seller_id").alias("source_seller_id"),
        *[c.alias(n) for n, c in M.seller_spec().attributes.items()],
    )


def filter_non_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows whose customer key is present and not blank."""
    return staged(spark, folder).where(~is_blank("sale_customer_id")).select("row_id", "sale_customer_id")


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows whose product key is not NULL (blank values kept)."""
    return staged(spark, folder).where(F.col("sale_product_id").isNotNull()).select("row_id", "sale_product_id")


def trim_text(spark: SparkSession, folder: str) -> DataFrame:
    """The brand with outer spaces removed; tabs, no-break spaces and case kept."""
    return staged(spark, folder).select("row_id", trim_spaces("product_brand").alias("brand"))


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Customer email and postal code, trimmed, with blanks turned into NULL."""
    return staged(spark, folder).select(
        "row_id", clean("customer_email").alias("email"), clean("customer_postal_code").alias("postal_code")
    )


def fill_default(spark: SparkSession, folder: str) -> DataFrame:
    """Missing product, store, supplier and brand names replaced by the model's default labels."""
    return staged(spark, folder).select(
        "row_id",
        or_default("product_name", "Unknown product").alias("product_name"),
        or_default("store_name", "(unknown store)").alias("store_name"),
        or_default("supplier_name", "(unnamed supplier)").alias("supplier_name"),
        or_default("product_brand", M.UNKNOWN).alias("brand_name"),
    )


def cast_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Age (optional), quantity (required) and customer key (NULL stays NULL) as int."""
    return staged(spark, folder).select(
        "row_id",
        to_int("customer_age").alias("age"),
        to_int("sale_quantity", "required").alias("quantity"),
        to_int("sale_customer_id", "strict").alias("customer_key"),
    )


def cast_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, rating, unit price and total as exact decimals, rounded half away from zero."""
    return staged(spark, folder).select(
        "row_id",
        to_decimal("product_weight", 10, 3).alias("weight_kg"),
        to_decimal("product_rating", 4, 2).alias("rating"),
        to_decimal("product_price", 14, 2).alias("unit_price"),
        to_decimal("sale_total_price", 14, 2, "required").alias("total_price"),
    )


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    """Sale dates of rows that have one, parsed as month/day/year."""
    return staged(spark, folder).where(~is_blank("sale_date")).select(
        "row_id", parse_date_of("sale_date").alias("sale_date")
    )


def conditional_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Product release and expiry dates, parsed only when present."""
    return staged(spark, folder).select(
        "row_id",
        parse_if_present("product_release_date").alias("release_date"),
        parse_if_present("product_expiry_date").alias("expiry_date"),
    )


def date_key(spark: SparkSession, folder: str) -> DataFrame:
    """The yyyymmdd integer key of each present sale date."""
    return staged(spark, folder).where(~is_blank("sale_date")).select(
        "row_id", date_key_of(parse_date_of("sale_date")).alias("date_id")
    )


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Year, quarter, month and day of each present sale date."""
    dated = staged(spark, folder).where(~is_blank("sale_date")).select(
        "row_id", parse_date_of("sale_date").alias("full_date")
    )
    return dated.select("row_id", "full_date", *date_parts_of("full_date"))


def concat_key_parts(spark: SparkSession, folder: str) -> DataFrame:
    """The store key text: trimmed store attributes joined with U+001E."""
    return staged(spark, folder).select("row_id", key_text(M.STORE_KEY_PARTS).alias("store_key_text"))


def hash_key(spark: SparkSession, folder: str) -> DataFrame:
    """Store and supplier attribute hashes (MD5, 32 lowercase hex digits)."""
    return staged(spark, folder).select(
        "row_id", M.store_key().alias("store_key"), M.supplier_key().alias("supplier_key")
    )


# Reference SQL (DuckDB over feed_files and feed_rows).
PROJECT_ENTITY_SQL = with_staged(
    f"SELECT row_id, CAST({c_sql('sale_seller_id')} AS INTEGER) AS source_seller_id, "
    f"{c_sql('seller_first_name')} AS first_name, {c_sql('seller_last_name')} AS last_name, "
    f"{c_sql('seller_email')} AS email, {c_sql('seller_postal_code')} AS postal_code, "
    f"{c_sql('seller_country')} AS country_name FROM staged"
)
FILTER_NON_BLANK_SQL = with_staged(
    f"SELECT row_id, sale_customer_id FROM staged WHERE {c_sql('sale_customer_id')} IS NOT NULL"
)
FILTER_NOT_NULL_SQL = with_staged("SELECT row_id, sale_product_id FROM staged WHERE sale_product_id IS NOT NULL")
TRIM_TEXT_SQL = with_staged("SELECT row_id, trim(product_brand, ' ') AS brand FROM staged")
BLANK_TO_NULL_SQL = with_staged(
    f"SELECT row_id, {c_sql('customer_email')} AS email, {c_sql('customer_postal_code')} AS postal_code FROM staged"
)
FILL_DEFAULT_SQL = with_staged(
    f"SELECT row_id, coalesce({c_sql('product_name')}, 'Unknown product') AS product_name, "
    f"coalesce({c_sql('store_name')}, '(unknown store)') AS store_name, "
    f"coalesce({c_sql('supplier_name')}, '(unnamed supplier)') AS supplier_name, "
    f"coalesce({c_sql('product_brand')}, 'Unknown') AS brand_name FROM staged"
)
CAST_INTEGER_SQL = with_staged(
    f"SELECT row_id, CAST({c_sql('customer_age')} AS INTEGER) AS age, "
    f"CAST(trim(sale_quantity, ' ') AS INTEGER) AS quantity, "
    f"CAST(trim(sale_customer_id, ' ') AS INTEGER) AS customer_key FROM staged"
)
CAST_DECIMAL_SQL = with_staged(
    f"SELECT row_id, CAST({c_sql('product_weight')} AS DECIMAL(10,3)) AS weight_kg, "
    f"CAST({c_sql('product_rating')} AS DECIMAL(4,2)) AS rating, "
    f"CAST({c_sql('product_price')} AS DECIMAL(14,2)) AS unit_price, "
    f"CAST(trim(sale_total_price, ' ') AS DECIMAL(14,2)) AS total_price FROM staged"
)
PARSE_DATE_SQL = with_staged(
    f"SELECT row_id, {mdy('sale_date')} AS sale_date FROM staged WHERE {c_sql('sale_date')} IS NOT NULL"
)
CONDITIONAL_PARSE_SQL = with_staged(
    f"SELECT row_id, CASE WHEN trim(product_release_date, ' ') <> '' THEN {mdy('product_release_date')} END AS release_date, "
    f"CASE WHEN trim(product_expiry_date, ' ') <> '' THEN {mdy('product_expiry_date')} END AS expiry_date FROM staged"
)
DATE_KEY_SQL = with_staged(
    f"SELECT row_id, CAST(strftime({mdy('sale_date')}, '%Y%m%d') AS INTEGER) AS date_id FROM staged "
    f"WHERE {c_sql('sale_date')} IS NOT NULL"
)
DATE_PARTS_SQL = with_staged(
    f"SELECT row_id, d AS full_date, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, "
    f"CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day_of_month "
    f"FROM (SELECT row_id, {mdy('sale_date')} AS d FROM staged WHERE {c_sql('sale_date')} IS NOT NULL) x"
)
CONCAT_KEY_PARTS_SQL = with_staged(
    f"SELECT row_id, {store_key_text_sql()} AS store_key_text FROM staged"
)
HASH_KEY_SQL = with_staged(
    f"SELECT row_id, {store_key_sql()} AS store_key, {supplier_key_sql()} AS supplier_key FROM staged"
)
