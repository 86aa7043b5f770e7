"""Declaration of the pet-supply sales model.

The builders in :mod:`starloom.plans.dimensions` are generic; this module
says which feed columns make which tables. ``clean(x)`` below means: trim
outer U+0020 and turn '' into NULL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.dates import parse_if_present
from starloom.functions.keys import hash_key
from starloom.functions.numbers import to_decimal, to_int
from starloom.functions.text import clean, or_default

UNKNOWN = "Unknown"


@dataclass(frozen=True)
class LookupSpec:
    """A two-column lookup dimension: generated id plus a unique name."""

    table: str
    id_col: str
    name_col: str
    sources: tuple[str, ...]
    default: str | None = None


# The nine lookups. Six product lookups carry an 'Unknown' member with id 1,
# which missing values map to; the others have no default member.
COUNTRIES = LookupSpec(
    "d_countries", "country_id", "country_name",
    ("customer_country", "seller_country", "store_country", "supplier_country"),
)
PET_TYPES = LookupSpec("d_pet_types", "pet_type_id", "type_name", ("customer_pet_type",))
PET_BREEDS = LookupSpec("d_pet_breeds", "pet_breed_id", "breed_name", ("customer_pet_breed",))
CATEGORIES = LookupSpec("d_product_categories", "category_id", "category_name", ("product_category",), UNKNOWN)
BRANDS = LookupSpec("d_brands", "brand_id", "brand_name", ("product_brand",), UNKNOWN)
MATERIALS = LookupSpec("d_materials", "material_id", "material_name", ("product_material",), UNKNOWN)
SIZES = LookupSpec("d_sizes", "size_id", "size_label", ("product_size",), UNKNOWN)
COLORS = LookupSpec("d_colors", "color_id", "color_name", ("product_color",), UNKNOWN)
SEGMENTS = LookupSpec("d_product_pet_segments", "segment_id", "segment_name", ("pet_category",), UNKNOWN)

LOOKUPS: tuple[LookupSpec, ...] = (
    COUNTRIES, PET_TYPES, PET_BREEDS, CATEGORIES, BRANDS, MATERIALS, SIZES, COLORS, SEGMENTS,
)

# Product lookup ids in d_products: (lookup, feed column, id column in d_products).
PRODUCT_LOOKUPS: tuple[tuple[LookupSpec, str, str], ...] = (
    (CATEGORIES, "product_category", "category_id"),
    (BRANDS, "product_brand", "brand_id"),
    (MATERIALS, "product_material", "material_id"),
    (SIZES, "product_size", "size_id"),
    (COLORS, "product_color", "color_id"),
    (SEGMENTS, "pet_category", "pet_segment_id"),
)


@dataclass(frozen=True)
class EntitySpec:
    """A dimension keyed by a source integer key; the earliest staged row supplies attributes."""

    table: str
    id_col: str
    key_col: str
    key_source: str
    sources: tuple[str, ...]  # beginnings of the feed columns that the attributes are taken from
    attributes: dict[str, Column] = field(default_factory=dict)


def _customer_attrs() -> dict[str, Column]:
    return {
        "first_name": clean("customer_first_name"),
        "last_name": clean("customer_last_name"),
        "age": to_int("customer_age"),
        "email": clean("customer_email"),
        "postal_code": clean("customer_postal_code"),
        "pet_name": clean("customer_pet_name"),
        "country_name": clean("customer_country"),
    }


def _seller_attrs() -> dict[str, Column]:
    return {
        "first_name": clean("seller_first_name"),
        "last_name": clean("seller_last_name"),
        "email": clean("seller_email"),
        "postal_code": clean("seller_postal_code"),
        "country_name": clean("seller_country"),
    }


def _product_attrs() -> dict[str, Column]:
    return {
        "product_name": or_default("product_name", "Unknown product"),
        "description": clean("product_description"),
        "weight_kg": to_decimal("product_weight", 10, 3),
        "rating": to_decimal("product_rating", 4, 2),
        "reviews_count": to_int("product_reviews"),
        "release_date": parse_if_present("product_release_date"),
        "expiry_date": parse_if_present("product_expiry_date"),
    }


def customer_spec() -> EntitySpec:
    return EntitySpec("d_customers", "customer_id", "source_customer_id", "sale_customer_id", ("customer_",), _customer_attrs())


def seller_spec() -> EntitySpec:
    return EntitySpec("d_sellers", "seller_id", "source_seller_id", "sale_seller_id", ("seller_",), _seller_attrs())


def product_spec() -> EntitySpec:
    return EntitySpec("d_products", "product_id", "source_product_id", "sale_product_id", ("product_", "pet_category"), _product_attrs())


# Hash keys. Store: a NULL name or location is skipped with its separator, the
# other five parts count NULL as ''. Supplier: every part counts NULL as ''.
STORE_KEY_PARTS: tuple[tuple[str, str], ...] = (
    ("store_name", "skip"), ("store_location", "skip"), ("store_city", "empty"),
    ("store_state", "empty"), ("store_country", "empty"), ("store_phone", "empty"),
    ("store_email", "empty"),
)
SUPPLIER_KEY_PARTS: tuple[tuple[str, str], ...] = (
    ("supplier_name", "empty"), ("supplier_contact", "empty"), ("supplier_email", "empty"),
    ("supplier_phone", "empty"), ("supplier_address", "empty"), ("supplier_city", "empty"),
    ("supplier_country", "empty"),
)


def store_key() -> Column:
    return hash_key(STORE_KEY_PARTS)


def supplier_key() -> Column:
    return hash_key(SUPPLIER_KEY_PARTS)


def store_attrs() -> dict[str, Column]:
    return {
        "store_name": or_default("store_name", "(unknown store)"),
        "location_line": clean("store_location"),
        "phone": clean("store_phone"),
        "email": clean("store_email"),
        "_city": clean("store_city"),
        "_state": F.coalesce(clean("store_state"), F.lit("")),
        "_country": clean("store_country"),
    }


def supplier_attrs() -> dict[str, Column]:
    return {
        "name": or_default("supplier_name", "(unnamed supplier)"),
        "contact": clean("supplier_contact"),
        "email": clean("supplier_email"),
        "phone": clean("supplier_phone"),
        "address_line": clean("supplier_address"),
        "city_name": clean("supplier_city"),
        "country_name": clean("supplier_country"),
    }


# Output column order of every published table.
TABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    **{spec.table: (spec.id_col, spec.name_col) for spec in LOOKUPS},
    "d_cities": ("city_id", "city_name", "state_province", "country_id"),
    "d_customers": (
        "customer_id", "source_customer_id", "first_name", "last_name", "age", "email",
        "postal_code", "pet_name", "country_name", "pet_type_id", "pet_breed_id",
    ),
    "d_sellers": ("seller_id", "source_seller_id", "first_name", "last_name", "email", "postal_code", "country_name"),
    "d_products": (
        "product_id", "source_product_id", "product_name", "description", "weight_kg", "rating",
        "reviews_count", "release_date", "expiry_date", "category_id", "brand_id", "material_id",
        "size_id", "color_id", "pet_segment_id",
    ),
    "d_stores": ("store_id", "store_key", "store_name", "location_line", "phone", "email", "city_id"),
    "d_suppliers": (
        "supplier_id", "supplier_key", "name", "contact", "email", "phone", "address_line",
        "city_name", "country_name",
    ),
    "d_date": ("date_id", "full_date", "year", "quarter", "month", "day_of_month"),
    "f_sales": (
        "sales_fact_id", "date_id", "customer_id", "seller_id", "product_id", "store_id",
        "supplier_id", "quantity", "total_price", "unit_price", "source_row_id",
    ),
}

# Publication order: lookups, cities, entities, calendar, then the fact.
TABLE_ORDER: tuple[str, ...] = (
    "d_countries", "d_pet_types", "d_pet_breeds", "d_product_categories", "d_brands",
    "d_materials", "d_sizes", "d_colors", "d_product_pet_segments", "d_cities", "d_customers",
    "d_sellers", "d_products", "d_stores", "d_suppliers", "d_date", "f_sales",
)

# Primary and natural keys of every table (checked for uniqueness).
UNIQUE_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    **{spec.table: ((spec.id_col,), (spec.name_col,)) for spec in LOOKUPS},
    "d_cities": (("city_id",), ("city_name", "state_province", "country_id")),
    "d_customers": (("customer_id",), ("source_customer_id",)),
    "d_sellers": (("seller_id",), ("source_seller_id",)),
    "d_products": (("product_id",), ("source_product_id",)),
    "d_stores": (("store_id",), ("store_key",)),
    "d_suppliers": (("supplier_id",), ("supplier_key",)),
    "d_date": (("date_id",), ("full_date",)),
    "f_sales": (("sales_fact_id",), ("source_row_id",)),
}

# The sixteen foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("d_cities", "country_id", "d_countries", "country_id"),
    ("d_customers", "pet_type_id", "d_pet_types", "pet_type_id"),
    ("d_customers", "pet_breed_id", "d_pet_breeds", "pet_breed_id"),
    ("d_products", "category_id", "d_product_categories", "category_id"),
    ("d_products", "brand_id", "d_brands", "brand_id"),
    ("d_products", "material_id", "d_materials", "material_id"),
    ("d_products", "size_id", "d_sizes", "size_id"),
    ("d_products", "color_id", "d_colors", "color_id"),
    ("d_products", "pet_segment_id", "d_product_pet_segments", "segment_id"),
    ("d_stores", "city_id", "d_cities", "city_id"),
    ("f_sales", "date_id", "d_date", "date_id"),
    ("f_sales", "customer_id", "d_customers", "customer_id"),
    ("f_sales", "seller_id", "d_sellers", "seller_id"),
    ("f_sales", "product_id", "d_products", "product_id"),
    ("f_sales", "store_id", "d_stores", "store_id"),
    ("f_sales", "supplier_id", "d_suppliers", "supplier_id"),
)

# Required (NOT NULL) columns of every table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    **{spec.table: (spec.id_col, spec.name_col) for spec in LOOKUPS},
    "d_cities": ("city_id", "city_name", "state_province", "country_id"),
    "d_customers": ("customer_id", "source_customer_id"),
    "d_sellers": ("seller_id", "source_seller_id"),
    "d_products": (
        "product_id", "source_product_id", "product_name", "category_id", "brand_id",
        "material_id", "size_id", "color_id", "pet_segment_id",
    ),
    "d_stores": ("store_id", "store_key", "store_name"),
    "d_suppliers": ("supplier_id", "supplier_key", "name"),
    "d_date": ("date_id", "full_date", "year", "quarter", "month", "day_of_month"),
    "f_sales": (
        "sales_fact_id", "date_id", "customer_id", "seller_id", "product_id", "store_id",
        "supplier_id", "quantity", "total_price", "source_row_id",
    ),
}

# Feed columns with a target type, checked before a load: (column, kind, precision, scale).
TYPED_FEED_COLUMNS: tuple[tuple[str, str, int, int], ...] = (
    ("customer_age", "int", 0, 0),
    ("product_reviews", "int", 0, 0),
    ("sale_quantity", "int", 0, 0),
    ("sale_customer_id", "int", 0, 0),
    ("sale_seller_id", "int", 0, 0),
    ("sale_product_id", "int", 0, 0),
    ("product_weight", "decimal", 10, 3),
    ("product_rating", "decimal", 4, 2),
    ("product_price", "decimal", 14, 2),
    ("sale_total_price", "decimal", 14, 2),
    ("sale_date", "date", 0, 0),
    ("product_release_date", "date", 0, 0),
    ("product_expiry_date", "date", 0, 0),
)

# Feed columns the fact cannot do without.
FACT_REQUIRED_FEED_COLUMNS: tuple[str, ...] = ("sale_quantity", "sale_total_price")
