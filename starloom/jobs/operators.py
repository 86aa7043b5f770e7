"""Jobs that exercise one operator each over the staged main delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key as date_key_of
from starloom.functions.dates import parse_date
from starloom.functions.numbers import to_int
from starloom.functions.text import clean, is_blank
from starloom.jobs.model import prepared_tables, sales_tables
from starloom.jobs.sql_fragments import clean as c_sql
from starloom.jobs.sql_fragments import mdy, store_key_sql, supplier_key_sql, with_staged
from starloom.operators.dedupe import distinct_rows, distinct_values as distinct_of, first_per_key_counted
from starloom.operators.lookups import lookup
from starloom.operators.merge import insert_if_absent as add_absent
from starloom.operators.reshape import stack_columns as stack
from starloom.operators.sequence import with_sequence_id
from starloom.plans import dimensions as D
from starloom.plans import sales_model as M
from starloom.plans.staging import main_records, read_feed_tables, staged_main


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return staged_main(read_feed_tables(spark, folder))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return main_records(read_feed_tables(spark, folder))


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned product colors (exact, case-sensitive)."""
    return distinct_of(_records(spark, folder), clean("product_color"), "color_name")


def distinct_tuples(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct store (city, state or '', country) tuples that feed the city hierarchy."""
    s = _records(spark, folder).where(clean("store_city").isNotNull() & clean("store_country").isNotNull())
    return distinct_rows(s, [
        clean("store_city").alias("city_name"),
        F.coalesce(clean("store_state"), F.lit("")).alias("state_province"),
        clean("store_country").alias("country_name"),
    ])


def first_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest row_id of each integer seller key."""
    rows = _staged(spark, folder).where(~is_blank("sale_seller_id")).select(
        to_int("sale_seller_id").alias("source_seller_id"), "row_id"
    )
    return first_per_key_counted(rows, ["source_seller_id"], "row_id").select("source_seller_id", "row_id")


def one_row_per_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier hash: the lowest row_id and the number of rows."""
    rows = _staged(spark, folder).select(M.supplier_key().alias("supplier_key"), "row_id")
    return first_per_key_counted(rows, ["supplier_key"], "row_id")


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 64-bit ids for the distinct customer keys, in key order."""
    keys = _records(spark, folder).where(~is_blank("sale_customer_id")).select(
        to_int("sale_customer_id").alias("source_customer_id")
    ).distinct()
    return with_sequence_id(keys, ["source_customer_id"], "customer_id")


def order_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows ordered by (integer key, row_id): position and whether the row wins its key."""
    rows = _staged(spark, folder).where(~is_blank("sale_customer_id")).select(
        "row_id", to_int("sale_customer_id").alias("source_customer_id")
    )
    ranked = with_sequence_id(rows, ["source_customer_id", "row_id"], "position")
    winners = rows.groupBy("source_customer_id").agg(F.min("row_id").alias("_first_row"))
    return ranked.join(winners, "source_customer_id").select(
        "row_id", "source_customer_id", "position", (F.col("row_id") == F.col("_first_row")).alias("first")
    )


def stack_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The four country columns of every staged row stacked into one, values unchanged."""
    return stack(
        _staged(spark, folder), ["row_id"],
        [("customer_country", "customer"), ("seller_country", "seller"),
         ("store_country", "store"), ("supplier_country", "supplier")],
        "role", "country",
    )


def lookup_required(spark: SparkSession, folder: str) -> DataFrame:
    """Store country ids; rows without a store country are dropped."""
    t = sales_tables(spark, folder)
    rows = t.staged.select("row_id", clean("store_country").alias("_country"))
    return lookup(rows, t.lookup(M.COUNTRIES), [("_country", "country_name")], [("country_id", "country_id")]).drop(
        "_country"
    )


def lookup_optional(spark: SparkSession, folder: str) -> DataFrame:
    """Pet type and breed ids of customer rows; rows without a match keep NULL ids."""
    t = sales_tables(spark, folder)
    rows = t.staged.where(~is_blank("sale_customer_id")).select(
        "row_id", *[c.alias(n) for n, c in D.customer_extra().items()]
    )
    out = D.attach_customer_lookups(rows, t.lookup(M.PET_TYPES), t.lookup(M.PET_BREEDS))
    return out.select("row_id", "pet_type_id", "pet_breed_id")


def lookup_default_member(spark: SparkSession, folder: str) -> DataFrame:
    """The six product lookup ids of product rows; missing values map to 'Unknown' (id 1)."""
    t = sales_tables(spark, folder)
    rows = t.staged.where(~is_blank("sale_product_id")).select(
        "row_id", *[c.alias(n) for n, c in D.product_extra().items()]
    )
    out = D.attach_product_lookups(rows, t.lookups)
    return out.select("row_id", *[id_col for _, _, id_col in M.PRODUCT_LOOKUPS])


def lookup_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged row's store city id, through country then (city, state, country id)."""
    t = sales_tables(spark, folder)
    attrs = M.store_attrs()
    rows = t.staged.select("row_id", *[attrs[k].alias(k) for k in ("_city", "_state", "_country")])
    return D.attach_store_city(rows, t.lookup(M.COUNTRIES), t.cities).select("row_id", "city_id")


def join_typed_key(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar and customer ids joined on a parsed date and a cast integer key."""
    t = sales_tables(spark, folder)
    rows = t.staged.where(~is_blank("sale_date") & F.col("sale_customer_id").isNotNull()).select(
        "row_id",
        date_key_of(parse_date("sale_date")).alias("date_id"),
        to_int("sale_customer_id", "strict").alias("_customer"),
    )
    customers = t.customers.select(F.col("source_customer_id").alias("_customer"), "customer_id")
    return rows.join(t.dates.select("date_id"), "date_id").join(customers, "_customer").select(
        "row_id", "date_id", "customer_id"
    )


def join_hash_key(spark: SparkSession, folder: str) -> DataFrame:
    """Store and supplier ids joined on recomputed attribute hashes."""
    t = sales_tables(spark, folder)
    rows = t.staged.select("row_id", M.store_key().alias("store_key"), M.supplier_key().alias("supplier_key"))
    return (
        rows.join(t.stores.select("store_key", "store_id"), "store_key")
        .join(t.suppliers.select("supplier_key", "supplier_id"), "supplier_key")
        .select("row_id", "store_id", "supplier_id")
    )


def resolve_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """All six dimension ids of each staged sale row that resolves them."""
    return prepared_tables(spark, folder).resolved.select(
        "row_id", "date_id", "customer_id", "seller_id", "product_id", "store_id", "supplier_id"
    )


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """The brand dimension after adding the late delivery's new brands (existing ids unchanged)."""
    feed = read_feed_tables(spark, folder)
    brands = sales_tables(spark, folder).lookup(M.BRANDS)
    new = feed.late.select(clean("product_brand").alias("brand_name")).where(F.col("brand_name").isNotNull())
    return add_absent(brands, new, ["brand_name"], "brand_id")


# Reference SQL (DuckDB over the feed tables).
DISTINCT_VALUES_SQL = with_staged(
    f"SELECT DISTINCT {c_sql('product_color')} AS color_name FROM staged WHERE {c_sql('product_color')} IS NOT NULL"
)
DISTINCT_TUPLES_SQL = with_staged(
    f"SELECT DISTINCT {c_sql('store_city')} AS city_name, coalesce({c_sql('store_state')}, '') AS state_province, "
    f"{c_sql('store_country')} AS country_name FROM staged "
    f"WHERE {c_sql('store_city')} IS NOT NULL AND {c_sql('store_country')} IS NOT NULL"
)
FIRST_ROW_PER_KEY_SQL = with_staged(
    f"SELECT CAST(trim(sale_seller_id, ' ') AS INTEGER) AS source_seller_id, min(row_id) AS row_id "
    f"FROM staged WHERE {c_sql('sale_seller_id')} IS NOT NULL GROUP BY 1"
)
ONE_ROW_PER_HASH_SQL = with_staged(
    f"SELECT {supplier_key_sql()} AS supplier_key, min(row_id) AS row_id, count(*) AS rows FROM staged GROUP BY 1"
)
SURROGATE_KEYS_SQL = with_staged(
    f"SELECT k AS source_customer_id, CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS customer_id "
    f"FROM (SELECT DISTINCT CAST(trim(sale_customer_id, ' ') AS INTEGER) AS k FROM staged "
    f"WHERE {c_sql('sale_customer_id')} IS NOT NULL) x"
)
ORDER_BY_KEY_SQL = with_staged(
    f"SELECT row_id, k AS source_customer_id, CAST(row_number() OVER (ORDER BY k, row_id) AS BIGINT) AS position, "
    f"row_id = min(row_id) OVER (PARTITION BY k) AS first "
    f"FROM (SELECT row_id, CAST(trim(sale_customer_id, ' ') AS INTEGER) AS k FROM staged "
    f"WHERE {c_sql('sale_customer_id')} IS NOT NULL) x"
)
STACK_COLUMNS_SQL = with_staged(
    " UNION ALL ".join(
        f"SELECT row_id, '{role}' AS role, {role}_country AS country FROM staged"
        for role in ("customer", "seller", "store", "supplier")
    )
)
