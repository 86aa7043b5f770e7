"""Jobs that look into the feed and into customers' behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import to_int
from starloom.functions.text import clean
from starloom.jobs.model import prepared_tables, sales_tables
from starloom.jobs.sql_fragments import STAGED_CTE, clean as clean_sql, mdy, with_staged
from starloom.operators import dependencies
from starloom.operators.repeats import repeated_rows
from starloom.plans import conformed, customers
from starloom.plans.quality import KEY_COLUMNS
from starloom.plans.staging import main_records, read_feed_tables, staged_main
from starloom.sources.feed_schema import FEED_COLUMNS


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which attributes each customer had from when to when."""
    return customers.customer_history(staged_main(read_feed_tables(spark, folder)))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by the month of their first purchase, and what they buy in later months."""
    return customers.customer_cohorts(prepared_tables(spark, folder).fact)


def conform_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Which member each lookup row stands for, once spelling is left aside."""
    tables = sales_tables(spark, folder)
    return conformed.conform_lookups(tables.staged, tables.lookups)


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the feed's columns are determined by which other one."""
    columns = {c: to_int(c) if c in KEY_COLUMNS else clean(c) for c in FEED_COLUMNS}
    return dependencies.column_dependencies(main_records(read_feed_tables(spark, folder)), columns)


def repeated_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of both deliveries that repeat an earlier one in all 50 columns."""
    feed = read_feed_tables(spark, folder)
    files = feed.files.select(F.col("file_name").alias("source_file"), "load_seq")
    records = feed.rows.unionByName(feed.late).join(files, "source_file")
    found = repeated_rows(records, FEED_COLUMNS, ["load_seq", "line_no", "source_file"])
    return found.select("source_file", "line_no", F.col("first.source_file").alias("first_source_file"), F.col("first.line_no").alias("first_line_no"), "repeat_no")


# Reference SQL (DuckDB over the feed tables).
_HISTORY = {c: f"customer_{'country' if c == 'country_name' else c}" for c in customers.ATTRIBUTES}
_LAST = ", ".join(f"last_value({c} IGNORE NULLS) OVER past AS {c}" for c in _HISTORY)
CUSTOMER_HISTORY_SQL = f"WITH {STAGED_CTE}" + f""", r AS (
  SELECT CAST(trim(sale_customer_id, ' ') AS INTEGER) AS k, {mdy('sale_date')} AS d, row_id,
    {", ".join(f"CAST({clean_sql(x)} AS INTEGER) AS {c}" if c == "age" else f"{clean_sql(x)} AS {c}" for c, x in _HISTORY.items())}
  FROM staged WHERE {clean_sql('sale_customer_id')} IS NOT NULL AND {clean_sql('sale_date')} IS NOT NULL),
s AS (SELECT k, d, row_id, {_LAST} FROM r WINDOW past AS (PARTITION BY k ORDER BY d, row_id ROWS UNBOUNDED PRECEDING)),
e AS (SELECT k, d, {{{", ".join(f"'{c}': {c}" for c in _HISTORY)}}} AS state FROM s
  QUALIFY row_number() OVER (PARTITION BY k, d ORDER BY row_id DESC) = 1),
b AS (SELECT * FROM (SELECT *, lag(state) OVER (PARTITION BY k ORDER BY d) AS old FROM e) x WHERE old IS NULL OR old IS DISTINCT FROM state)
SELECT k AS source_customer_id, CAST(row_number() OVER w AS INTEGER) AS version, d AS valid_from,
  CAST(lead(d) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to, {", ".join(f"state.{c} AS {c}" for c in _HISTORY)}
FROM b WINDOW w AS (PARTITION BY k ORDER BY d)"""

REPEATED_RECORDS_SQL = f"""WITH r AS (
  SELECT d.*, f.load_seq FROM (SELECT * FROM feed_rows UNION ALL BY NAME SELECT * FROM feed_late) d
  JOIN feed_files f ON f.file_name = d.source_file)
SELECT source_file, line_no, first_value(source_file) OVER w AS first_source_file, first_value(line_no) OVER w AS first_line_no,
  row_number() OVER w - 1 AS repeat_no
FROM r WINDOW w AS (PARTITION BY {", ".join(FEED_COLUMNS)} ORDER BY load_seq, line_no)
QUALIFY row_number() OVER w > 1"""


def _dependencies_sql() -> str:
    values = [f"CAST(CAST(trim({c}, ' ') AS INTEGER) AS VARCHAR)" if c in KEY_COLUMNS else clean_sql(c) for c in FEED_COLUMNS]
    stacked = ", ".join(f"{{'c': '{c}', 'v': {v}}}" for c, v in zip(FEED_COLUMNS, values))
    return with_staged(f"""SELECT a AS determinant, b AS dependent, count(n) AS groups, count(*) FILTER (WHERE n > 1) AS split_groups FROM (
  SELECT p.a, p.b, g.n FROM (SELECT x.c AS a, y.c AS b FROM cols x JOIN cols y ON x.c != y.c) p LEFT JOIN (
    SELECT x.c AS a, y.c AS b, x.v, count(DISTINCT y.v) AS n FROM cells x JOIN cells y ON x.row_id = y.row_id AND x.c != y.c GROUP BY 1, 2, 3
  ) g ON g.a = p.a AND g.b = p.b) t GROUP BY 1, 2""").replace("\nSELECT a AS", f""",
cells AS (SELECT row_id, u.c, u.v FROM (SELECT row_id, unnest([{stacked}]) AS u FROM staged) s WHERE u.v IS NOT NULL),
cols AS (SELECT unnest({list(FEED_COLUMNS)}) AS c)
SELECT a AS""", 1)


COLUMN_DEPENDENCIES_SQL = _dependencies_sql()
