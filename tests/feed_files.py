"""Small CSV exports written by the tests themselves (all names and values are made up)."""

from __future__ import annotations

import os

from starloom.sources.feed_schema import FEED_COLUMNS


def _field(v):
    if v is None:
        return ""
    if v == "" or any(ch in v for ch in ',"\n\r'):
        return '"' + v.replace('"', '""') + '"'
    return v


def write_csv(folder: str, name: str, records: list[dict], width: int | None = None) -> str:
    """One headed export; each record is a dict of column -> text (missing columns are NULL)."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(",".join(FEED_COLUMNS) + "\n")
        for rec in records:
            values = [_field(rec.get(c)) for c in FEED_COLUMNS]
            if width is not None:
                values = values[:width] + [""] * max(0, width - len(values))
            out.write(",".join(values) + "\n")
    return path


def sale(**overrides) -> dict:
    """A valid, made-up sale line; keyword arguments replace fields."""
    base = {
        "id": "1", "customer_first_name": "Ana", "customer_last_name": "Lind", "customer_age": "34",
        "customer_email": "ana@example.com", "customer_country": "Norway", "customer_postal_code": "0150",
        "customer_pet_type": "Dog", "customer_pet_name": "Rex", "customer_pet_breed": "Collie",
        "seller_first_name": "Bo", "seller_last_name": "Ek", "seller_email": "bo@example.com",
        "seller_country": "Sweden", "seller_postal_code": "111", "product_name": "Chew Toy",
        "product_category": "Toys", "product_price": "4.50", "product_quantity": "10",
        "sale_date": "5/4/2021", "sale_customer_id": "7", "sale_seller_id": "3", "sale_product_id": "11",
        "sale_quantity": "2", "sale_total_price": "9.00", "store_name": "Paws", "store_location": "Main St 1",
        "store_city": "Oslo", "store_state": "", "store_country": "Norway", "store_phone": "555",
        "store_email": "paws@example.com", "pet_category": "Dogs", "product_weight": "0.250",
        "product_color": "Red", "product_size": "Small", "product_brand": "Acme",
        "product_material": "Rubber", "product_description": 'A "tough" toy,\nfor dogs',
        "product_rating": "4.5", "product_reviews": "12", "product_release_date": "1/2/2019",
        "product_expiry_date": "", "supplier_name": "Supply Co", "supplier_contact": "Kim",
        "supplier_email": "kim@example.com", "supplier_phone": "556", "supplier_address": "Dock Rd 2",
        "supplier_city": "Bergen", "supplier_country": "Norway",
    }
    base.update(overrides)
    return base
