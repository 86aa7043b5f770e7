"""Every warehouse table, join and account of the load against plain Python, over feeds with odd values."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from starloom.jobs import operators
from starloom.plans import reports
from starloom.plans import sales_model as M
from starloom.plans.quality import dropped_sales, reconcile
from starloom.plans.staging import read_feed_tables, staged_main
from starloom.plans.warehouse import SalesTables
from tests.plain_model import PlainModel, amount, clean, number, store_key, supplier_key


@pytest.fixture(scope="module")
def tables(spark, odd):
    return SalesTables(staged_main(read_feed_tables(spark, odd))).prepare()


@pytest.fixture(scope="module")
def plain(tables):
    return PlainModel([r.asDict() for r in tables.staged.collect()])


@pytest.mark.parametrize("name", M.TABLE_ORDER)
def test_table(tables, plain, name):
    assert Counter(map(tuple, tables.table(name).select(*M.TABLE_COLUMNS[name]).collect())) == Counter(plain.tables[name])


JOINS = {
    "lookup_required": lambda m, r: (m.names["d_countries"].get(clean(r["store_country"])),),
    "lookup_optional": lambda m, r: m.pets(r) if clean(r["sale_customer_id"]) else (None,),
    "lookup_default_member": lambda m, r: m.kinds(r) if clean(r["sale_product_id"]) else (None,),
    "lookup_hierarchy": lambda m, r: (m.city(r),),
    "join_typed_key": lambda m, r: m.fact_ids(r)[:2],
    "join_hash_key": lambda m, r: (m.stores[store_key(r)][0], m.suppliers[supplier_key(r)][0]),
    "resolve_fact_keys": lambda m, r: m.fact_ids(r),
}
KEEPS_UNMATCHED = {"lookup_optional": "sale_customer_id", "lookup_hierarchy": None}


@pytest.mark.parametrize("name", JOINS)
def test_join(spark, odd, tables, plain, monkeypatch, name):
    for builder in ("sales_tables", "prepared_tables"):
        monkeypatch.setattr(operators, builder, lambda *_: tables)
    expected = []
    for row in plain.staged:
        ids = JOINS[name](plain, row)
        present = clean(row[KEEPS_UNMATCHED[name]]) if KEEPS_UNMATCHED.get(name) else True
        if None not in ids or (name in KEEPS_UNMATCHED and present):
            expected.append((row["row_id"], *ids))
    assert Counter(map(tuple, getattr(operators, name)(spark, odd).collect())) == Counter(expected)


def test_every_staged_row_is_accounted_for(tables, plain):
    loaded = {r[-1] for r in plain.tables["f_sales"]}
    reasons = {"no_sale_date": "sale_date", "no_customer": "sale_customer_id", "no_seller": "sale_seller_id", "no_product": "sale_product_id"}
    expected = {r["row_id"]: next(x for x, c in reasons.items() if not clean(r[c])) for r in plain.staged if r["row_id"] not in loaded}
    assert expected and {r.row_id: r.reason for r in dropped_sales(tables.staged, tables.fact).collect()} == expected
    sums = [(sum(number(r["sale_quantity"]) for r in rows), sum(amount(r["sale_total_price"], "0.01") for r in rows))
            for rows in (plain.staged, [r for r in plain.staged if r["row_id"] in loaded])]
    found = reconcile(tables.staged, tables.fact).first()
    assert (found.staged_rows, found.fact_rows, found.dropped_rows) == (len(plain.staged), len(loaded), len(expected))
    assert [(found.staged_quantity, found.staged_total), (found.fact_quantity, found.fact_total)] == sums


def test_reports(tables, plain):
    products = {r[0]: r for r in plain.tables["d_products"]}
    categories = {i: name for name, i in plain.names["d_product_categories"].items()}
    revenue, by_year = defaultdict(Decimal), defaultdict(lambda: [Decimal(0), 0, 0])
    for _, date, _, _, product, _, _, quantity, total, _, _ in plain.tables["f_sales"]:
        revenue[product] += total
        own = by_year[categories[products[product][9]], date // 10000]
        own[:] = own[0] + total, own[1] + quantity, own[2] + 1
    best = defaultdict(list)
    for product in sorted(revenue, key=lambda x: (-revenue[x], products[x][1])):
        best[categories[products[product][9]]].append((products[product][1], revenue[product]))
    all_tables = tables.all_tables()
    found = defaultdict(list)
    for r in reports.top_products_per_category(all_tables).orderBy("category_name", "rank").collect():
        found[r.category_name].append((r.source_product_id, r.revenue))
    assert found == {name: own[:10] for name, own in best.items()}
    assert {(r.category_name, r.year): [r.revenue, r.units, r.sales] for r in reports.star_rollup(all_tables).collect()} == by_year
