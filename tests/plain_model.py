"""The sales model in plain Python, as the tests expect it from staged rows."""

from __future__ import annotations

import datetime
import hashlib
from decimal import ROUND_HALF_UP, Decimal

LOOKUPS = {
    "d_countries": (["customer_country", "seller_country", "store_country", "supplier_country"], []),
    "d_pet_types": (["customer_pet_type"], []), "d_pet_breeds": (["customer_pet_breed"], []),
    "d_product_categories": (["product_category"], ["Unknown"]), "d_brands": (["product_brand"], ["Unknown"]),
    "d_materials": (["product_material"], ["Unknown"]), "d_sizes": (["product_size"], ["Unknown"]),
    "d_colors": (["product_color"], ["Unknown"]), "d_product_pet_segments": (["pet_category"], ["Unknown"]),
}
PRODUCT_LOOKUPS = ["d_product_categories", "d_brands", "d_materials", "d_sizes", "d_colors", "d_product_pet_segments"]
STORE = ["store_name", "store_location", "store_city", "store_state", "store_country", "store_phone", "store_email"]
SUPPLIER = [f"supplier_{x}" for x in ("name", "contact", "email", "phone", "address", "city", "country")]


def clean(text):
    return (text or "").strip(" ") or None


def number(text):
    return int(text) if clean(text) else None


def amount(text, places):
    return Decimal(clean(text)).quantize(Decimal(places), ROUND_HALF_UP) if clean(text) else None


def day(text):
    return datetime.datetime.strptime(clean(text), "%m/%d/%Y").date() if clean(text) else None


def date_key(d):
    return d.year * 10000 + d.month * 100 + d.day


def key(row, columns, skipped):
    """MD5 of the trimmed values; a NULL is left out if its column may be, else it counts as ''."""
    parts = [(row[c] or "").strip(" ") for c in columns if row[c] is not None or c not in skipped]
    return hashlib.md5("\x1e".join(parts).encode()).hexdigest()


def store_key(row):
    return key(row, STORE, STORE[:2])


def supplier_key(row):
    return key(row, SUPPLIER, [])


class PlainModel:
    """All tables as lists of tuples, and the ids that rows resolve to."""

    def __init__(self, staged: list[dict]):
        self.staged = sorted(staged, key=lambda r: r["row_id"])
        self.names = {}
        for table, (columns, first) in LOOKUPS.items():
            found = {clean(r[c]) for r in self.staged for c in columns} - {None, *first}
            self.names[table] = {name: i for i, name in enumerate([*first, *sorted(found)], 1)}
        self.cities = {}
        countries = self.names["d_countries"]
        for who in ("store", "supplier"):
            found = {self.place(r, who) for r in self.staged if clean(r[f"{who}_city"]) and clean(r[f"{who}_country"])}
            for place in sorted(found - set(self.cities)):
                self.cities[place] = len(self.cities) + 1
        self.customers = self._first(lambda r: number(r["sale_customer_id"]))
        self.sellers = self._first(lambda r: number(r["sale_seller_id"]))
        self.products = self._first(lambda r: number(r["sale_product_id"]))
        self.stores, self.suppliers = self._first(store_key), self._first(supplier_key)
        self.tables = {t: [(i, name) for name, i in found.items()] for t, found in self.names.items()} | {
            "d_cities": [(i, *place) for place, i in self.cities.items()],
            "d_customers": [(i, k, *(clean(r[f"customer_{c}"]) for c in ("first_name", "last_name")), number(r["customer_age"]),
                             *(clean(r[f"customer_{c}"]) for c in ("email", "postal_code", "pet_name", "country")), *self.pets(r))
                            for k, (i, r) in self.customers.items()],
            "d_sellers": [(i, k, *(clean(r[f"seller_{c}"]) for c in ("first_name", "last_name", "email", "postal_code", "country")))
                          for k, (i, r) in self.sellers.items()],
            "d_products": [(i, k, clean(r["product_name"]) or "Unknown product", clean(r["product_description"]), amount(r["product_weight"], "0.001"),
                            amount(r["product_rating"], "0.01"), number(r["product_reviews"]), day(r["product_release_date"]),
                            day(r["product_expiry_date"]), *self.kinds(r)) for k, (i, r) in self.products.items()],
            "d_stores": [(i, k, clean(r["store_name"]) or "(unknown store)", *(clean(r[f"store_{c}"]) for c in ("location", "phone", "email")), self.city(r))
                         for k, (i, r) in self.stores.items()],
            "d_suppliers": [(i, k, clean(r["supplier_name"]) or "(unnamed supplier)", *(clean(r[c]) for c in SUPPLIER[1:])) for k, (i, r) in self.suppliers.items()],
            "d_date": [(date_key(d), d, d.year, (d.month + 2) // 3, d.month, d.day) for d in {day(r["sale_date"]) for r in self.staged} - {None}],
        }
        sales = [(r, ids) for r in self.staged if None not in (ids := self.fact_ids(r))]
        self.tables["f_sales"] = [
            (i, *ids, number(r["sale_quantity"]), amount(r["sale_total_price"], "0.01"), amount(r["product_price"], "0.01"), r["row_id"])
            for i, (r, ids) in enumerate(sales, 1)
        ]

    def _first(self, key_of):
        found = {}
        for row in self.staged:
            if (k := key_of(row)) is not None:
                found.setdefault(k, row)
        return {k: (i, found[k]) for i, k in enumerate(sorted(found), 1)}

    def place(self, row, who):
        state = clean(row["store_state"]) or "" if who == "store" else ""
        return clean(row[f"{who}_city"]), state, self.names["d_countries"].get(clean(row[f"{who}_country"]))

    def city(self, row):
        return self.cities.get(self.place(row, "store"))

    def pets(self, row):
        return tuple(self.names[t].get(clean(row[c])) for t, c in (("d_pet_types", "customer_pet_type"), ("d_pet_breeds", "customer_pet_breed")))

    def kinds(self, row):
        return tuple(self.names[t][clean(row[LOOKUPS[t][0][0]]) or "Unknown"] for t in PRODUCT_LOOKUPS)

    def fact_ids(self, row):
        date = day(row["sale_date"])
        own = [found.get(number(row[f"sale_{x}_id"]), (None,))[0] for x, found in
               (("customer", self.customers), ("seller", self.sellers), ("product", self.products))]
        return (date and date_key(date), *own, self.stores[store_key(row)][0], self.suppliers[supplier_key(row)][0])
