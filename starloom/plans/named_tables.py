"""The staging table and the warehouse under the names that reports use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import sales_model as M
from starloom.plans.warehouse import SalesTables
from starloom.sources.catalog import Declaration, declare, replace_rows
from starloom.sources.feed_schema import FEED_COLUMNS
from starloom.sources.tables import DECLARED

STAGING = Declaration("staging.mock_data_raw", "row_id bigint, " + ", ".join(f"{c} string" for c in FEED_COLUMNS), ("row_id",))
WAREHOUSE = tuple(
    Declaration(f"snowflake.{name}", DECLARED[name], M.REQUIRED_COLUMNS[name], {"state_province": "''"} if name == "d_cities" else {})
    for name in M.TABLE_ORDER
)


def load_named_tables(spark: SparkSession, staged: DataFrame, root: str) -> list[str]:
    """Declare all eighteen tables if needed, fill them from staged rows, and return their names.

    Tables filled before are replaced, dimensions before the fact, once all new rows are
    written. So a load that fails on the way leaves them alone.
    """
    for table in (STAGING, *WAREHOUSE):
        declare(spark, table, root)
    rows = {STAGING.name: staged.select("row_id", *FEED_COLUMNS)}
    rows |= {f"snowflake.{name}": df for name, df in SalesTables(staged).prepare().all_tables().items()}
    replace_rows(rows, root)
    return list(rows)
