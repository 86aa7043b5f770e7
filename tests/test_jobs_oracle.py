"""Every job that has reference SQL returns exactly the rows DuckDB computes over the same tables."""

import importlib

import pytest

from tests.oracle import assert_same_rows

MODULES = ("analysis", "columns", "operators", "model", "quality", "reports", "loads")


def _cases():
    for modname in MODULES:
        mod = importlib.import_module(f"starloom.jobs.{modname}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL"):
                yield modname, attr[: -len("_SQL")].lower()


CASES = list(_cases())


@pytest.mark.parametrize("modname,job", CASES, ids=[j for _, j in CASES])
def test_job_matches_reference_sql(spark, sf0001, modname, job):
    mod = importlib.import_module(f"starloom.jobs.{modname}")
    assert_same_rows(getattr(mod, job)(spark, sf0001), sf0001, getattr(mod, f"{job.upper()}_SQL"))


def test_profile_approx_within_five_percent(spark, sf001):
    from starloom.jobs.quality import PROFILE_SOURCE_SQL, profile_source_approx
    from tests.oracle import duck_rows

    names, rows = duck_rows(sf001, PROFILE_SOURCE_SQL)
    exact = {r[0]: r for r in rows}
    for r in profile_source_approx(spark, sf001).collect():
        e = exact[r.column_name]
        assert (r.ordinal, r.rows, r.nulls, r.blanks) == tuple(e[1:5])
        assert abs(r.distinct_approx - e[5]) <= 0.05 * e[5]


def test_quarantine_rejects_nothing_in_main_feed(spark, sf001):
    from starloom.plans.quality import quarantine
    from starloom.plans.staging import read_feed_tables

    _, rejected = quarantine(read_feed_tables(spark, sf001).rows)
    assert rejected.count() == 0


def test_numbering_does_not_depend_on_partitions(spark, sf0001):
    from starloom.jobs import model

    previous, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            tables = model.sales_tables(spark, sf0001)
            found.append([sorted(map(tuple, t.collect()), key=repr) for t in (tables.fact, tables.customers, tables.cities)])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert found[0] == found[1]


def test_generic_rollup_matches_the_fixed_reports(spark, sf0001):
    from starloom.jobs.model import sales_tables
    from starloom.plans import reports

    t = sales_tables(spark, sf0001).all_tables()
    fixed = sorted(map(tuple, reports.star_rollup(t).collect()))
    generic = sorted(map(tuple, reports.rollup(t, ["category_name", "year"]).collect()))
    assert generic == fixed
    by_country = {(r.country_name, r.year, r.month): (r.revenue, r.units)
                  for r in reports.revenue_by_store_country_month(t).collect()}
    generic_country = {(r.store_country, r.year, r.month): (r.revenue, r.units)
                       for r in reports.rollup(t, ["store_country", "year", "month"]).collect()}
    assert generic_country == by_country
    pets = {(r.pet_type, r.pet_segment): r.revenue for r in reports.sales_by_pet_type(t).collect()}
    generic_pets = {(r.pet_type, r.pet_segment): r.revenue for r in reports.rollup(t, ["pet_type", "pet_segment"]).collect()}
    assert generic_pets == pets
