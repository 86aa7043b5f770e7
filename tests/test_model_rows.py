"""Products, facts and late loads on a few made-up sale lines, with expected rows worked out by hand."""

import datetime
import tempfile
from decimal import Decimal

import pytest

from starloom.functions.dates import is_date_text
from starloom.functions.numbers import is_decimal_text, is_int_text
from starloom.plans.late_batch import load_late_files
from starloom.plans.warehouse import build_warehouse, read_tables
from tests.feed_files import sale, write_csv


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_late_files_of_one_name_load_once_each(spark):
    folder = _folder()
    main = write_csv(f"{folder}/2024-01", "sales.csv", [sale()])
    late = write_csv(f"{folder}/2024-02", "sales.csv", [sale(sale_customer_id="8"), sale(customer_age="34.0")])
    run, _ = build_warehouse(spark, [main], f"{folder}/warehouse")
    run, added = load_late_files(spark, run, [late], [2], f"{folder}/warehouse")
    assert [(r.sales_fact_id, r.source_row_id) for r in added.collect()] == [(2, 2)]
    again, none = load_late_files(spark, run, [late], [2], f"{folder}/warehouse")
    assert again == run and none.count() == 0
    tables = read_tables(spark, run)
    assert sorted((r.source_customer_id, r.customer_id) for r in tables["d_customers"].collect()) == [(7, 1), (8, 2)]
    assert tables["f_sales"].count() == 2


@pytest.mark.parametrize("end", ["", "\n", "\r\n"])
def test_a_trailing_line_break_does_not_parse(spark, end):
    row = spark.createDataFrame([("12" + end, "1.5" + end, "6/27/2021" + end)], "i string, d string, t string")
    found = row.select(is_int_text("i"), is_decimal_text("d", 14, 2), is_date_text("t")).first()
    assert list(found) == [not end] * 3
