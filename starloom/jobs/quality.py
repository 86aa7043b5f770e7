"""Checks, validation, profiling and reconciliation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import to_int
from starloom.functions.text import clean, is_blank
from starloom.jobs.model import prepared_tables
from starloom.jobs.sql_fragments import clean as c_sql
from starloom.jobs.sql_fragments import with_staged
from starloom.operators.checks import check_foreign_keys, missing_values, uncastable_values
from starloom.operators.checks import check_unique as unique_keys_over
from starloom.operators.profile import conflicting_keys, profile_columns, profile_columns_approx
from starloom.plans import quality
from starloom.plans import sales_model as M
from starloom.plans.staging import main_records, read_feed_tables
from starloom.runtime import scratch_path
from starloom.sources.feed_schema import FEED_COLUMNS

RECORD_KEYS = ("source_file", "line_no")


def _both_deliveries(spark: SparkSession, folder: str) -> list[tuple[str, DataFrame]]:
    feed = read_feed_tables(spark, folder)
    return [("feed_rows", feed.rows), ("feed_late", feed.late)]


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Records of both deliveries missing a measure the sales fact requires."""
    parts = [
        missing_values(df, RECORD_KEYS, M.FACT_REQUIRED_FEED_COLUMNS).select(F.lit(name).alias("table_name"), "*")
        for name, df in _both_deliveries(spark, folder)
    ]
    return parts[0].unionByName(parts[1])


def check_castable(spark: SparkSession, folder: str) -> DataFrame:
    """Present values of both deliveries that do not parse as their target type."""
    parts = [
        uncastable_values(df, RECORD_KEYS, M.TYPED_FEED_COLUMNS).select(F.lit(name).alias("table_name"), "*")
        for name, df in _both_deliveries(spark, folder)
    ]
    return parts[0].unionByName(parts[1])


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate primary and natural keys over the seventeen built tables."""
    return unique_keys_over(prepared_tables(spark, folder).all_tables(), M.UNIQUE_KEYS)


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan references along the sixteen foreign keys of the built tables."""
    return check_foreign_keys(prepared_tables(spark, folder).all_tables(), M.FOREIGN_KEYS)


def quarantine_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Late-delivery records that would abort a load, with the offending columns.

    Accepted records are written to a staging table, the others to a quarantine table, which is returned.
    """
    accepted, rejected = quality.quarantine(read_feed_tables(spark, folder).late)
    root = scratch_path(spark, "validated")
    accepted.write.parquet(f"{root}/staging")
    rejected.write.parquet(f"{root}/quarantine")
    return spark.read.schema(rejected.schema).parquet(f"{root}/quarantine").select("source_file", "line_no", "reasons")


def manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    """Declared versus delivered record counts for every listed or delivered file."""
    feed = read_feed_tables(spark, folder)
    return quality.manifest_check(feed.files, feed.rows, feed.late)


def reconcile_load(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows, quantities and totals against the loaded sales fact."""
    t = prepared_tables(spark, folder)
    return quality.reconcile(t.staged, t.fact)


def dropped_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows that yield no fact row, with the first reason that applies."""
    t = prepared_tables(spark, folder)
    return quality.dropped_sales(t.staged, t.fact)


def profile_source(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, blank and distinct counts of every staged column."""
    return profile_columns(main_records(read_feed_tables(spark, folder)), FEED_COLUMNS)


def profile_source_approx(spark: SparkSession, folder: str) -> DataFrame:
    """As profile_source, with HyperLogLog++ distinct estimates for very large feeds."""
    return profile_columns_approx(main_records(read_feed_tables(spark, folder)), FEED_COLUMNS)


CUSTOMER_ATTRS = (
    "customer_first_name", "customer_last_name", "customer_age", "customer_email", "customer_country",
    "customer_postal_code", "customer_pet_type", "customer_pet_name", "customer_pet_breed",
)
SELLER_ATTRS = ("seller_first_name", "seller_last_name", "seller_email", "seller_country", "seller_postal_code")
PRODUCT_ATTRS = (
    "product_name", "product_category", "product_weight", "product_color", "product_size", "product_brand",
    "product_material", "product_description", "product_rating", "product_reviews", "product_release_date",
    "product_expiry_date", "pet_category",
)
ENTITY_ATTRS = (
    ("customer", "sale_customer_id", CUSTOMER_ATTRS),
    ("seller", "sale_seller_id", SELLER_ATTRS),
    ("product", "sale_product_id", PRODUCT_ATTRS),
)


def conflicting_entity_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Customer, seller and product keys whose staged rows disagree on their cleaned attributes."""
    staged = main_records(read_feed_tables(spark, folder))
    entities = [
        (name, staged.where(~is_blank(key)), to_int(key), [clean(c) for c in attrs])
        for name, key, attrs in ENTITY_ATTRS
    ]
    return conflicting_keys(entities)


# Reference SQL (DuckDB over the feed tables).
def _record_checks_sql(checks: list[tuple[str, str, str]]) -> str:
    """(column, failure condition, value) checks over both deliveries."""
    parts = []
    for table in ("feed_rows", "feed_late"):
        for column, cond, value in checks:
            parts.append(
                f"SELECT '{table}' AS table_name, source_file, line_no, '{column}' AS column_name{value} "
                f"FROM {table} WHERE {cond}"
            )
    return "\nUNION ALL ".join(parts)


CHECK_NOT_NULL_SQL = _record_checks_sql(
    [(c, f"{c_sql(c)} IS NULL", "") for c in M.FACT_REQUIRED_FEED_COLUMNS]
)


def castable_condition_sql(column: str, kind: str, precision: int, scale: int) -> str:
    """SQL condition: the column holds a present value that does not parse as its type."""
    return _castable_condition(column, kind, precision, scale)


def _castable_condition(column: str, kind: str, precision: int, scale: int) -> str:
    t = f"trim({column}, ' ')"
    if kind == "int":
        ok = f"regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS INTEGER) IS NOT NULL"
    elif kind == "decimal":
        ok = (f"regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') "
              f"AND TRY_CAST({t} AS DECIMAL({precision},{scale})) IS NOT NULL")
    else:
        ok = (f"regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
              f"AND try_strptime({t}, '%m/%d/%Y') IS NOT NULL")
    return f"{c_sql(column)} IS NOT NULL AND NOT coalesce({ok}, false)"


CHECK_CASTABLE_SQL = _record_checks_sql(
    [(c, _castable_condition(c, k, p, s), f", {c} AS value") for c, k, p, s in M.TYPED_FEED_COLUMNS]
)
MANIFEST_CHECK_SQL = """WITH actual AS (
  SELECT source_file, count(*) AS n FROM (SELECT source_file FROM feed_rows UNION ALL SELECT source_file FROM feed_late) d
  GROUP BY 1)
SELECT coalesce(f.file_name, a.source_file) AS file_name, f.batch, CAST(f.declared_rows AS INTEGER) AS declared_rows,
  CAST(coalesce(a.n, 0) AS BIGINT) AS actual_rows,
  CASE WHEN f.file_name IS NULL THEN 'unlisted' WHEN f.declared_rows IS NULL THEN 'undeclared'
       WHEN f.declared_rows = coalesce(a.n, 0) THEN 'ok' ELSE 'mismatch' END AS status
FROM feed_files f FULL OUTER JOIN actual a ON a.source_file = f.file_name"""


def _profile_sql(distinct_name: str) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, {i + 1} AS ordinal, {c} AS raw FROM staged"
        for i, c in enumerate(FEED_COLUMNS)
    ]
    return with_staged(
        "SELECT column_name, CAST(ordinal AS INTEGER) AS ordinal, CAST(count(*) AS BIGINT) AS rows,\n"
        "  CAST(count(*) FILTER (WHERE raw IS NULL) AS BIGINT) AS nulls,\n"
        "  CAST(count(*) FILTER (WHERE trim(raw, ' ') = '') AS BIGINT) AS blanks,\n"
        f"  CAST(count(DISTINCT {c_sql('raw')}) AS BIGINT) AS {distinct_name}\n"
        "FROM (" + " UNION ALL ".join(parts) + ") p GROUP BY column_name, ordinal"
    )


PROFILE_SOURCE_SQL = _profile_sql("distinct_values")


def _conflicts_sql() -> str:
    parts = []
    for name, key, attrs in ENTITY_ATTRS:
        tuple_sql = ", ".join(c_sql(a) for a in attrs)
        parts.append(
            f"SELECT '{name}' AS entity, CAST(trim({key}, ' ') AS INTEGER) AS source_id, [{tuple_sql}] AS attrs "
            f"FROM staged WHERE {c_sql(key)} IS NOT NULL"
        )
    return with_staged(
        "SELECT entity, source_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT attrs) AS BIGINT) AS variants\n"
        "FROM (" + " UNION ALL ".join(parts) + ") x GROUP BY 1, 2 HAVING count(DISTINCT attrs) > 1"
    )


CONFLICTING_ENTITY_KEYS_SQL = _conflicts_sql()


def _quarantine_sql() -> str:
    flags = [f"CASE WHEN {c_sql(c)} IS NULL THEN '{c}' END" for c in M.FACT_REQUIRED_FEED_COLUMNS]
    flags += [f"CASE WHEN {c} IS NOT NULL AND {c_sql(c)} IS NULL THEN '{c}' END" for c in quality.KEY_COLUMNS]
    flags += [f"CASE WHEN {_castable_condition(c, k, p, s)} THEN '{c}' END" for c, k, p, s in M.TYPED_FEED_COLUMNS]
    reasons = f"list_sort(list_distinct(list_filter([{', '.join(flags)}], lambda x: x IS NOT NULL)))"
    return f"SELECT source_file, line_no, reasons FROM (SELECT source_file, line_no, {reasons} AS reasons FROM feed_late) r WHERE len(reasons) > 0"


QUARANTINE_FEED_SQL = _quarantine_sql()
