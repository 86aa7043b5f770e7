"""Generic dimension builders, driven by the declarations in :mod:`sales_model`.

Every builder takes the staged rows (row_id plus the 50 text columns) and
returns a DataFrame whose ids are dense and ordered by the natural key, so a
rebuild from the same files yields the same ids whatever the partitioning.
Ids come from :func:`with_sequence_id`, which stores its result once; the
returned frames are therefore cheap to reuse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, date_parts, parse_date
from starloom.functions.numbers import to_int
from starloom.functions.text import clean, is_blank
from starloom.operators.lookups import lookup
from starloom.operators.sequence import with_group_sequence_id, with_sequence_id
from starloom.plans import sales_model as M
from starloom.runtime import materialize


# ---------------------------------------------------------------- lookups
def lookup_values(staged: DataFrame, specs: Sequence[M.LookupSpec] = M.LOOKUPS) -> DataFrame:
    """Distinct (lookup, name) pairs of all lookups, from one scan of the staged rows."""
    pairs = F.array(*[
        F.struct(F.lit(spec.table).alias("lookup"), clean(src).alias("name"))
        for spec in specs for src in spec.sources
    ])
    return staged.select(F.inline(pairs)).where(F.col("name").isNotNull()).distinct()


def default_members(spark: SparkSession, specs: Sequence[M.LookupSpec] = M.LOOKUPS) -> DataFrame:
    """The seeded default member of each lookup that has one."""
    rows = [(spec.table, spec.default) for spec in specs if spec.default is not None]
    return spark.createDataFrame(rows, "lookup string, name string")


def build_lookups(staged: DataFrame, specs: Sequence[M.LookupSpec] = M.LOOKUPS) -> DataFrame:
    """All lookups in one table (lookup, id, name).

    The default member gets id 1, every other value the next ids in binary
    (code point) order of the name; a staged value equal to the default is
    the same row. One numbering pass covers all lookups.
    """
    values = lookup_values(staged, specs).unionByName(default_members(staged.sparkSession, specs)).distinct()
    defaults = {spec.table: spec.default for spec in specs if spec.default is not None}
    is_default = F.lit(False)
    for table, name in defaults.items():
        is_default = is_default | ((F.col("lookup") == table) & (F.col("name") == name))
    ranked = values.withColumn("_not_default", ~is_default)
    numbered = with_group_sequence_id(ranked, ["lookup"], ["_not_default", "name"], "id")
    # Stored once: every lookup table, the product and customer lookups and the cities read it.
    return materialize(numbered.select("lookup", "id", "name"))


def lookup_table(lookups: DataFrame, spec: M.LookupSpec) -> DataFrame:
    """One lookup dimension, with its own column names."""
    return lookups.where(F.col("lookup") == spec.table).select(
        F.col("id").alias(spec.id_col), F.col("name").alias(spec.name_col)
    )


# ----------------------------------------------------------------- cities
def city_tuples(staged: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct (city, state, country id, batch): store cities are batch 1, supplier cities batch 2.

    Supplier cities have state ''. A tuple seen in both batches belongs to batch 1.
    """
    store = staged.select(
        clean("store_city").alias("city_name"),
        F.coalesce(clean("store_state"), F.lit("")).alias("state_province"),
        clean("store_country").alias("_country"),
        F.lit(1).alias("batch"),
    )
    supplier = staged.select(
        clean("supplier_city").alias("city_name"),
        F.lit("").alias("state_province"),
        clean("supplier_country").alias("_country"),
        F.lit(2).alias("batch"),
    )
    both = store.unionByName(supplier).where(F.col("city_name").isNotNull() & F.col("_country").isNotNull())
    tuples = both.groupBy("city_name", "state_province", "_country").agg(F.min("batch").alias("batch"))
    return lookup(tuples, countries, [("_country", "country_name")], [("country_id", "country_id")]).drop("_country")


def build_cities(staged: DataFrame, countries: DataFrame) -> DataFrame:
    """City level of the store geography: batch 1 ids first, each batch in tuple order."""
    tuples = city_tuples(staged, countries)
    return with_sequence_id(
        tuples, ["batch", "city_name", "state_province", "country_id"], "city_id"
    ).select(*M.TABLE_COLUMNS["d_cities"])


# --------------------------------------------------------------- entities
def key_present(source: str):
    """The row carries a business key: not NULL and not blank."""
    return ~is_blank(source)


def first_rows(staged: DataFrame, name: str, key: Column, sources: tuple[str, ...], attributes: dict[str, Column]) -> DataFrame:
    """Key, row_id and attributes of the earliest staged row of every key.

    One aggregation keeps the earliest row of each key, inside every task before its
    shuffle. ``sources`` are the beginnings of the columns it carries along, so only the
    winners' attributes are parsed.
    """
    carried = [c for c in staged.columns if c.startswith(sources)]
    firsts = staged.groupBy(key.alias(name)).agg(F.min(F.struct("row_id", *carried)).alias("_first"))
    return firsts.select(name, "_first.*").select(name, "row_id", *[c.alias(n) for n, c in attributes.items()])


def first_entity_rows(staged: DataFrame, spec: M.EntitySpec, extra: dict | None = None) -> DataFrame:
    """The earliest staged row of every business key (smallest row_id supplies every attribute)."""
    rows = staged.where(key_present(spec.key_source))
    return first_rows(rows, spec.key_col, to_int(spec.key_source), spec.sources, {**spec.attributes, **(extra or {})})


def attach_customer_lookups(firsts: DataFrame, pet_types: DataFrame, pet_breeds: DataFrame) -> DataFrame:
    with_type = lookup(firsts, pet_types, [("_pet_type", "type_name")], [("pet_type_id", "pet_type_id")], "left")
    return lookup(with_type, pet_breeds, [("_pet_breed", "breed_name")], [("pet_breed_id", "pet_breed_id")], "left")


def customer_extra() -> dict:
    """Cleaned pet type and breed names, resolved to ids after first-row selection."""
    return {"_pet_type": clean("customer_pet_type"), "_pet_breed": clean("customer_pet_breed")}


def build_customers(staged: DataFrame, pet_types: DataFrame, pet_breeds: DataFrame) -> DataFrame:
    spec = M.customer_spec()
    firsts = with_sequence_id(first_entity_rows(staged, spec, customer_extra()), [spec.key_col], spec.id_col)
    return attach_customer_lookups(firsts, pet_types, pet_breeds).select(*M.TABLE_COLUMNS["d_customers"])


def build_sellers(staged: DataFrame) -> DataFrame:
    spec = M.seller_spec()
    firsts = first_entity_rows(staged, spec)
    return with_sequence_id(firsts, [spec.key_col], spec.id_col).select(*M.TABLE_COLUMNS["d_sellers"])


def product_extra() -> dict:
    """The six product lookup names, with a missing value sent to 'Unknown'."""
    return {f"_{feed_col}": F.coalesce(clean(feed_col), F.lit(M.UNKNOWN)) for _, feed_col, _ in M.PRODUCT_LOOKUPS}


def attach_product_lookups(firsts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Resolve the six product lookups; a missing value was already sent to 'Unknown'."""
    out = firsts
    for spec, feed_col, id_col in M.PRODUCT_LOOKUPS:
        out = lookup(out, lookup_table(lookups, spec), [(f"_{feed_col}", spec.name_col)], [(spec.id_col, id_col)])
    return out


def build_products(staged: DataFrame, lookups: DataFrame) -> DataFrame:
    spec = M.product_spec()
    firsts = with_sequence_id(first_entity_rows(staged, spec, product_extra()), [spec.key_col], spec.id_col)
    return attach_product_lookups(firsts, lookups).select(*M.TABLE_COLUMNS["d_products"])


# ------------------------------------------------------------ hash-keyed
def first_store_rows(staged: DataFrame) -> DataFrame:
    return first_rows(staged, "store_key", M.store_key(), ("store_",), M.store_attrs())


def attach_store_city(firsts: DataFrame, countries: DataFrame, cities: DataFrame) -> DataFrame:
    """City id through the hierarchy: country by name, then (city, state, country id)."""
    with_country = lookup(firsts, countries, [("_country", "country_name")], [("country_id", "_country_id")], "left")
    return lookup(
        with_country,
        cities,
        [("_city", "city_name"), ("_state", "state_province"), ("_country_id", "country_id")],
        [("city_id", "city_id")],
        "left",
    )


def build_stores(staged: DataFrame, countries: DataFrame, cities: DataFrame) -> DataFrame:
    firsts = with_sequence_id(first_store_rows(staged), ["store_key"], "store_id")
    return attach_store_city(firsts, countries, cities).select(*M.TABLE_COLUMNS["d_stores"])


def first_supplier_rows(staged: DataFrame) -> DataFrame:
    return first_rows(staged, "supplier_key", M.supplier_key(), ("supplier_",), M.supplier_attrs())


def build_suppliers(staged: DataFrame) -> DataFrame:
    firsts = first_supplier_rows(staged)
    return with_sequence_id(firsts, ["supplier_key"], "supplier_id").select(*M.TABLE_COLUMNS["d_suppliers"])


# ---------------------------------------------------------------- calendar
def sale_dates(staged: DataFrame) -> DataFrame:
    """Distinct parsed sale dates of rows with a present sale_date."""
    return staged.where(~is_blank("sale_date")).select(parse_date("sale_date").alias("full_date")).distinct()


def calendar_rows(dates: DataFrame) -> DataFrame:
    d = F.col("full_date")
    return dates.select(date_key(d).alias("date_id"), d.alias("full_date"), *date_parts(d))


def build_dates(staged: DataFrame) -> DataFrame:
    """One row per observed sale date, keyed yyyymmdd (no id numbering needed)."""
    return calendar_rows(sale_dates(staged))
