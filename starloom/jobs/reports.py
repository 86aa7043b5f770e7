"""Report jobs over the warehouse built from the main delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.model import prepared_tables
from starloom.plans import reports


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return prepared_tables(spark, folder).all_tables()


def star_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units by product category and sale year."""
    return reports.star_rollup(_tables(spark, folder))


def revenue_by_store_country_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and stores per store country and calendar month."""
    return reports.revenue_by_store_country_month(_tables(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-revenue products of each category."""
    return reports.top_products_per_category(_tables(spark, folder))


def sales_by_pet_type(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by customer pet type and product pet segment."""
    return reports.sales_by_pet_type(_tables(spark, folder))
