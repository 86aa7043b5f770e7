"""Roll-up reports across the star.

Each report first aggregates the fact on the dimension keys it needs (a
partial aggregation, combined inside each task before any shuffle), then
joins the much smaller result out to the dimensions, then aggregates again
on the report's attributes. Dimension joins are left to adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(24,2)"


def _sums(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("total_price").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("sales"),
    )


def _resum(df: DataFrame, *keys: str, **extra) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("sales").cast("bigint").alias("sales"),
        *[v.alias(k) for k, v in extra.items()],
    )


def star_rollup(t: dict[str, DataFrame]) -> DataFrame:
    """Revenue, units and sale count by product category and sale year."""
    per_product_day = _sums(t["f_sales"], "product_id", "date_id")
    joined = (
        per_product_day.join(t["d_products"].select("product_id", "category_id"), "product_id")
        .join(t["d_product_categories"].select("category_id", "category_name"), "category_id")
        .join(t["d_date"].select("date_id", "year"), "date_id")
    )
    return _resum(joined, "category_name", "year").select("category_name", "year", "revenue", "units", "sales")


def revenue_by_store_country_month(t: dict[str, DataFrame]) -> DataFrame:
    """Revenue, units and active stores per store country and calendar month (NULL country without a city)."""
    per_store_day = _sums(t["f_sales"], "store_id", "date_id")
    geo = (
        t["d_stores"].select("store_id", "city_id")
        .join(t["d_cities"].select("city_id", "country_id"), "city_id", "left")
        .join(t["d_countries"].select("country_id", "country_name"), "country_id", "left")
        .select("store_id", "country_name")
    )
    joined = per_store_day.join(geo, "store_id").join(t["d_date"].select("date_id", "year", "month"), "date_id")
    out = _resum(joined, "country_name", "year", "month", stores=F.count_distinct("store_id").cast("bigint"))
    return out.select("country_name", "year", "month", "revenue", "units", "stores")


def top_products_per_category(t: dict[str, DataFrame], top: int = 10) -> DataFrame:
    """The ``top`` products by revenue within each category (ties by source_product_id).

    Filtering ``row_number() <= top`` lets Spark keep at most ``top`` rows per
    category in every task before the shuffle, so a huge category is never
    gathered whole.
    """
    per_product = _sums(t["f_sales"], "product_id")
    joined = (
        per_product.join(t["d_products"].select("product_id", "source_product_id", "product_name", "category_id"), "product_id")
        .join(t["d_product_categories"].select("category_id", "category_name"), "category_id")
    )
    w = Window.partitionBy("category_name").orderBy(F.col("revenue").desc(), F.col("source_product_id").asc())
    ranked = joined.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(
        "category_name", F.col("rank").cast("int").alias("rank"), "source_product_id", "product_name",
        F.col("revenue").cast(MONEY).alias("revenue"), F.col("units").cast("bigint").alias("units"),
    )


def sales_by_pet_type(t: dict[str, DataFrame]) -> DataFrame:
    """Revenue, units and distinct customers by customer pet type and product pet segment."""
    customers = t["d_customers"].select("customer_id", "pet_type_id").join(
        t["d_pet_types"].select("pet_type_id", F.col("type_name").alias("pet_type")), "pet_type_id", "left"
    )
    products = t["d_products"].select("product_id", "pet_segment_id").join(
        t["d_product_pet_segments"].select(F.col("segment_id").alias("pet_segment_id"),
                                           F.col("segment_name").alias("pet_segment")),
        "pet_segment_id",
    )
    # There are few segments, so this leaves few rows per customer to shuffle.
    per_customer = _sums(t["f_sales"].join(products, "product_id"), "customer_id", "pet_segment")
    joined = per_customer.join(customers, "customer_id")
    out = _resum(joined, "pet_type", "pet_segment", customers=F.count_distinct("customer_id").cast("bigint"))
    return out.select("pet_type", "pet_segment", "revenue", "units", "customers")


# How each report attribute is reached from the fact: steps of
# (dimension, column on the current side, key column in the dimension), then the attribute column.
ATTRIBUTE_PATHS: dict[str, tuple[tuple[tuple[str, str, str], ...], str]] = {
    "product_name": ((("d_products", "product_id", "product_id"),), "product_name"),
    "category_name": ((("d_products", "product_id", "product_id"),
                       ("d_product_categories", "category_id", "category_id")), "category_name"),
    "brand_name": ((("d_products", "product_id", "product_id"), ("d_brands", "brand_id", "brand_id")), "brand_name"),
    "material_name": ((("d_products", "product_id", "product_id"),
                       ("d_materials", "material_id", "material_id")), "material_name"),
    "size_label": ((("d_products", "product_id", "product_id"), ("d_sizes", "size_id", "size_id")), "size_label"),
    "color_name": ((("d_products", "product_id", "product_id"), ("d_colors", "color_id", "color_id")), "color_name"),
    "pet_segment": ((("d_products", "product_id", "product_id"),
                     ("d_product_pet_segments", "pet_segment_id", "segment_id")), "segment_name"),
    "pet_type": ((("d_customers", "customer_id", "customer_id"),
                  ("d_pet_types", "pet_type_id", "pet_type_id")), "type_name"),
    "customer_country": ((("d_customers", "customer_id", "customer_id"),), "country_name"),
    "seller_country": ((("d_sellers", "seller_id", "seller_id"),), "country_name"),
    "store_name": ((("d_stores", "store_id", "store_id"),), "store_name"),
    "store_city": ((("d_stores", "store_id", "store_id"), ("d_cities", "city_id", "city_id")), "city_name"),
    "store_country": ((("d_stores", "store_id", "store_id"), ("d_cities", "city_id", "city_id"),
                       ("d_countries", "country_id", "country_id")), "country_name"),
    "supplier_name": ((("d_suppliers", "supplier_id", "supplier_id"),), "name"),
    "supplier_country": ((("d_suppliers", "supplier_id", "supplier_id"),), "country_name"),
    "year": ((("d_date", "date_id", "date_id"),), "year"),
    "quarter": ((("d_date", "date_id", "date_id"),), "quarter"),
    "month": ((("d_date", "date_id", "date_id"),), "month"),
    "full_date": ((("d_date", "date_id", "date_id"),), "full_date"),
}


def _attribute_map(t: dict[str, DataFrame], name: str) -> tuple[str, DataFrame]:
    """(fact column, table of fact column -> attribute) for one report attribute.

    Walks the declared path: each dimension is projected to its key and the
    column the next step joins on (the attribute itself at the last step).
    """
    steps, column = ATTRIBUTE_PATHS[name]
    links = [step[1] for step in steps[1:]] + [column]
    first_table, fact_col, first_key = steps[0]
    current = t[first_table].select(F.col(first_key).alias(fact_col), F.col(links[0]).alias("_value"))
    for (table, _, key), link in zip(steps[1:], links[1:]):
        dim = t[table].select(F.col(key).alias("_value"), F.col(link).alias("_next"))
        current = current.join(dim, "_value", "left").drop("_value").withColumnRenamed("_next", "_value")
    return fact_col, current.select(fact_col, F.col("_value").alias(name))


def rollup(t: dict[str, DataFrame], by: list[str]) -> DataFrame:
    """Revenue, units and sale count of the fact grouped by any listed report attributes.

    The fact is first aggregated on the foreign keys the attributes need; each
    attribute then arrives through its declared join path (left joins, so a
    missing optional link gives NULL), and the result is aggregated again.
    """
    maps = [_attribute_map(t, name) for name in by]
    keys = sorted({fact_col for fact_col, _ in maps})
    out = _sums(t["f_sales"], *keys)
    for fact_col, mapping in maps:
        out = out.join(mapping, fact_col, "left")
    return _resum(out, *by).select(*by, "revenue", "units", "sales")
