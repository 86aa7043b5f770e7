"""Incremental late load: existing members keep their ids, new ids continue, facts append."""

import pytest
from pyspark.sql import functions as F

from starloom.jobs.loads import publish_late, publish_main
from starloom.operators.merge import max_id
from starloom.plans import sales_model as M
from starloom.plans.late_batch import added_members, extend_warehouse
from starloom.plans.quality import quarantine
from starloom.plans.staging import read_feed_tables, stage_records, staged_main
from starloom.plans.warehouse import LoadRejected, SalesTables, current_run, read_tables


def test_late_load_invariants(spark, sf0001):
    feed = read_feed_tables(spark, sf0001)
    main = SalesTables(staged_main(feed))
    tables = main.all_tables()
    last_row = max_id(main.staged, "row_id")
    late = stage_records(feed.late, feed.files, "late", start=last_row + 1)
    load = extend_warehouse(tables, late)

    for name in M.TABLE_ORDER:
        before = {tuple(r) for r in tables[name].collect()}
        after = {tuple(r) for r in load.tables[name].collect()}
        assert before <= after, f"{name} lost or changed rows"
        id_col = M.TABLE_COLUMNS[name][0]
        ids = sorted(r[0] for r in load.tables[name].select(id_col).collect())
        if name != "d_date":
            assert ids == list(range(1, len(ids) + 1)), f"{name} ids are not dense"

    appended = load.appended.collect()
    accepted, rejected = quarantine(late)
    assert {r.source_row_id for r in appended} <= {r.row_id for r in accepted.collect()}
    assert min(r.sales_fact_id for r in appended) == max_id(tables["f_sales"], "sales_fact_id") + 1
    assert min(r.source_row_id for r in appended) > last_row
    order = sorted(appended, key=lambda r: r.source_row_id)
    assert [r.sales_fact_id for r in order] == sorted(r.sales_fact_id for r in appended)
    # Every accepted row with a date and all three keys becomes a fact.
    expected = accepted.where(
        (F.trim("sale_date") != "") & F.col("sale_customer_id").isNotNull()
        & F.col("sale_seller_id").isNotNull() & F.col("sale_product_id").isNotNull()
    ).count()
    assert len(appended) == expected
    assert rejected.count() > 0


def test_readers_get_the_version_published_last(spark, sf0001, tmp_path):
    root = str(tmp_path / "warehouse")
    with pytest.raises(LoadRejected):
        current_run(spark, root)
    publish_main(spark, sf0001, root)
    first = current_run(spark, root)
    before = {name: df.count() for name, df in read_tables(spark, first).items()}

    added = publish_late(spark, sf0001, root).count()
    second = current_run(spark, root)
    after = {name: df.count() for name, df in read_tables(spark, second).items()}
    assert second != first and added > 0
    assert after["f_sales"] == before["f_sales"] + added
    assert before == {name: df.count() for name, df in read_tables(spark, first).items()}
    for name, members in added_members(spark, first, second).items():
        ids = sorted(r[0] for r in members.select(M.TABLE_COLUMNS[name][0]).collect())
        assert len(ids) == after[name] - before[name]
        if name != "d_date":
            assert ids == list(range(before[name] + 1, after[name] + 1))

    assert publish_late(spark, sf0001, root).count() == 0
    assert current_run(spark, root) == second
