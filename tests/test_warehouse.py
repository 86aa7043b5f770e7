"""End-to-end loads from small hand-made exports (all values are made up for the tests)."""


import os
import tempfile
from decimal import Decimal

import pytest

from starloom.plans.warehouse import LoadRejected, build_warehouse, marker_counts, read_tables
from tests.feed_files import sale, write_csv


def _feed(folder):
    first = write_csv(folder, "export.csv", [
        sale(),
        sale(id="2", sale_customer_id=" 007", customer_email=None, product_brand="  Acme ", sale_total_price="1.005"),
        sale(id="3", sale_customer_id="8", product_brand=None, store_location=None, sale_date="05/04/2021"),
        sale(id="4", sale_customer_id="9", product_brand="acme", store_location="", sale_seller_id=None),
        sale(id="5", sale_customer_id="10", customer_pet_type="  ", store_name=None, store_location="Paws",
             supplier_name=None, supplier_contact=None, supplier_email=None, supplier_phone=None,
             supplier_address=None, supplier_city=None, supplier_country=None, sale_total_price="-1.005"),
    ])
    second = write_csv(folder, "export (1).csv", [
        sale(id="1", sale_customer_id="7", customer_email="late@example.com", product_brand="\tAcme",
             store_city="Oslo", store_country=None, sale_date=" "),
    ])
    return [first, second]


def test_build_publishes_checked_tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run, counts = build_warehouse(spark, _feed(f"{folder}/in"), f"{folder}/out")
    got = {r.table_name: r.row_count for r in counts.collect()}
    assert got == marker_counts(spark, run)
    t = read_tables(spark, run)
    brands = sorted((r.brand_id, r.brand_name) for r in t["d_brands"].collect())
    assert brands == [(1, "Unknown"), (2, "\tAcme"), (3, "Acme"), (4, "acme")]
    customers = {r.source_customer_id: r for r in t["d_customers"].collect()}
    assert customers[7].email == "ana@example.com"
    assert customers[10].pet_type_id is None
    assert sorted(customers) == [7, 8, 9, 10]
    assert got["f_sales"] == 4  # one sale lacks a seller, one a date
    totals = sorted(r.total_price for r in t["f_sales"].collect())
    assert Decimal("1.01") in totals and Decimal("-1.01") in totals
    stores = t["d_stores"].collect()
    # NULL and '' locations differ; ('Paws', NULL) and (NULL, 'Paws') share a key; no country is a fourth.
    assert len(stores) == 4
    suppliers = {r.name for r in t["d_suppliers"].collect()}
    assert "(unnamed supplier)" in suppliers
    assert got["d_date"] == 1


def test_rerun_gives_identical_tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = _feed(f"{folder}/in")
    run1, _ = build_warehouse(spark, paths, f"{folder}/out")
    run2, _ = build_warehouse(spark, paths, f"{folder}/out")
    assert run1 != run2
    a, b = read_tables(spark, run1), read_tables(spark, run2)
    for name in a:
        assert sorted(map(tuple, a[name].collect())) == sorted(map(tuple, b[name].collect())), name


@pytest.mark.parametrize("bad", [{"customer_age": "34.0"}, {"sale_quantity": None}, {"sale_date": "2/30/2024"}])
def test_bad_record_publishes_nothing(spark, bad):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = write_csv(f"{folder}/in", "export.csv", [sale(), sale(id="2", **bad)])
    with pytest.raises(LoadRejected):
        build_warehouse(spark, [path], f"{folder}/out")
    runs = os.listdir(f"{folder}/out") if os.path.exists(f"{folder}/out") else []
    for run in runs:
        assert not os.path.exists(f"{folder}/out/{run}/_PUBLISHED.json")



def test_late_files_extend_a_published_warehouse_once(spark):
    from starloom.plans.late_batch import load_late_files

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run, _ = build_warehouse(spark, _feed(f"{folder}/in"), f"{folder}/out")
    before = read_tables(spark, run)
    late = write_csv(f"{folder}/late", "late.csv", [
        sale(id="1", sale_customer_id="99", product_brand="Zed", sale_date="1/2/2024"),
        sale(id="2", sale_customer_id="7", customer_age="n/a"),  # made-up bad value: quarantined
        sale(id="3", sale_customer_id="8", store_city="Bergen"),
    ])
    run2, appended = load_late_files(spark, run, [late], [100], f"{folder}/out")
    rows = appended.collect()
    assert sorted(r.sales_fact_id for r in rows) == [5, 6]
    after = read_tables(spark, run2)
    assert after["f_sales"].count() == 6
    old_customers = {tuple(r) for r in before["d_customers"].collect()}
    new_customers = {tuple(r) for r in after["d_customers"].collect()}
    assert old_customers < new_customers
    assert {r.source_customer_id: r.customer_id for r in after["d_customers"].collect()}[99] == 5
    brands = {r.brand_name: r.brand_id for r in after["d_brands"].collect()}
    assert brands["Zed"] == 5
    run3, again = load_late_files(spark, run2, [late], [100], f"{folder}/out")
    assert run3 == run2 and again.count() == 0
