"""Jobs that build the warehouse tables from the Parquet feed.

Each job stages the main delivery (row ids in load order), derives the
tables it needs through :class:`SalesTables`, and returns one table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import sales_model as M
from starloom.plans.named_tables import load_named_tables
from starloom.plans.staging import read_feed_tables, staged_main
from starloom.plans.warehouse import SalesTables
from starloom.runtime import scratch_path
from starloom.sources.catalog import describe_tables
from starloom.sources.tables import write_fact


def sales_tables(spark: SparkSession, folder: str) -> SalesTables:
    """The warehouse tables of the main delivery in ``folder``, each built when first needed."""
    return SalesTables(staged_main(read_feed_tables(spark, folder)))


def prepared_tables(spark: SparkSession, folder: str) -> SalesTables:
    """All warehouse tables of the main delivery, independent ones built concurrently."""
    return sales_tables(spark, folder).prepare()


def dim_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Countries from all four country columns; ids in binary name order, no default member."""
    return sales_tables(spark, folder).lookup(M.COUNTRIES)


def dim_pet_types(spark: SparkSession, folder: str) -> DataFrame:
    """Customers' pet types from every staged row; no default member."""
    return sales_tables(spark, folder).lookup(M.PET_TYPES)


def dim_pet_breeds(spark: SparkSession, folder: str) -> DataFrame:
    """Customers' pet breeds, independent of pet type; no default member."""
    return sales_tables(spark, folder).lookup(M.PET_BREEDS)


def dim_product_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Product categories; 'Unknown' is id 1, the rest follow in binary name order."""
    return sales_tables(spark, folder).lookup(M.CATEGORIES)


def dim_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Brands; 'Unknown' is id 1, the rest follow in binary name order."""
    return sales_tables(spark, folder).lookup(M.BRANDS)


def dim_materials(spark: SparkSession, folder: str) -> DataFrame:
    """Materials; 'Unknown' is id 1, the rest follow in binary name order."""
    return sales_tables(spark, folder).lookup(M.MATERIALS)


def dim_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes; 'Unknown' is id 1, the rest follow in binary name order."""
    return sales_tables(spark, folder).lookup(M.SIZES)


def dim_colors(spark: SparkSession, folder: str) -> DataFrame:
    """Colors; 'Unknown' is id 1, the rest follow in binary name order."""
    return sales_tables(spark, folder).lookup(M.COLORS)


def dim_pet_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Product pet segments (table d_product_pet_segments); 'Unknown' is id 1."""
    return sales_tables(spark, folder).lookup(M.SEGMENTS)


def dim_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Store cities (with state), then supplier cities (state ''), each resolved to a country id."""
    return sales_tables(spark, folder).cities


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One customer per integer key, attributes from its earliest staged row."""
    return sales_tables(spark, folder).customers


def dim_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """One seller per integer key, attributes from its earliest staged row."""
    return sales_tables(spark, folder).sellers


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """One product per integer key: typed attributes and six lookup ids from its earliest row."""
    return sales_tables(spark, folder).products


def dim_stores(spark: SparkSession, folder: str) -> DataFrame:
    """One store per attribute hash, with its city id through the hierarchy (NULL without one)."""
    return sales_tables(spark, folder).stores


def dim_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """One supplier per attribute hash; geography kept as text."""
    return sales_tables(spark, folder).suppliers


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar of the observed sale dates, keyed yyyymmdd."""
    return sales_tables(spark, folder).dates


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact: one row per staged record that resolves all six dimension keys."""
    return prepared_tables(spark, folder).fact


def fact_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact by sale month, clustered by customer, with a product bloom filter; read it back."""
    path = posixpath.join(scratch_path(spark, "fact-layout"), "f_sales")
    tables = prepared_tables(spark, folder)
    write_fact(tables.fact, path, tables.products.count())
    return spark.read.parquet(path).select(*M.TABLE_COLUMNS["f_sales"], "sale_month")


def declare_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staging and warehouse tables under their names and list their columns, as declared and filled."""
    staged = staged_main(read_feed_tables(spark, folder))
    return describe_tables(spark, load_named_tables(spark, staged, scratch_path(spark, "catalog")))
