"""The streamed sales load: any order, portions and restarts give the same facts, each with its members."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from starloom.jobs.model import prepared_tables
from starloom.plans.quality import quarantine
from starloom.sources.feed_schema import FEED_COLUMNS
from starloom.streaming import sales_stream
from starloom.streaming.sales_stream import load_batch, read_table, start_sales_stream
from tests.feed_files import sale

SCHEMA = "source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in FEED_COLUMNS)
KEYS = {"customers": "source_customer_id", "sellers": "source_seller_id", "products": "source_product_id",
        "stores": "store_key", "suppliers": "supplier_key", "dates": "sale_date"}


def _records():
    """Made-up sale lines, some of them repeated, incomplete or with values that do not parse."""
    odd = [{"sale_customer_id": None}, {"sale_customer_id": " "}, {"sale_date": ""}, {"sale_quantity": "3.5"}, {"customer_age": "n/a"}, {}]
    lines = [sale(**{"sale_customer_id": f" 0{i % 7}", "store_name": f"s{i % 5}", **(odd[i // 4 % 6] if i % 4 == 0 else {})}) for i in range(60)]
    return [(f"{i % 3}.csv", i // 3 + 1, *(x.get(c) for c in FEED_COLUMNS)) for i, x in enumerate(lines)]


def _checked(spark, output):
    facts = read_table(spark, output, "facts")
    for name, key in KEYS.items():
        members = [r[0] for r in read_table(spark, output, name).select(key).collect()]
        assert sorted(members) == sorted(r[0] for r in facts.select(key).distinct().collect())
    rejected = sorted(map(tuple, read_table(spark, output, "rejected").select("source_file", "line_no").collect()))
    return sorted(map(tuple, facts.collect())), rejected


def test_order_portions_and_restarts_change_nothing(spark, monkeypatch):
    rows, results = _records(), []

    def fail(accepted):
        raise RuntimeError("stopped on the way")

    for portions in (1, 4):
        root, size = tempfile.mkdtemp(prefix="run-", dir="/tmp"), len(rows) // portions
        random.Random(portions).shuffle(rows)

        def run():
            stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
            start_sales_stream([stream], f"{root}/out").awaitTermination()

        for i in range(0, len(rows), size):
            # Each portion repeats a record of the one before.
            spark.createDataFrame(rows[max(i - 1, 0):i + size], SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in")
            if i in (0, 2 * size):
                with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped on the way"):
                    patch.setattr(sales_stream, "_facts", fail)
                    run()
            run()
        results.append(_checked(spark, f"{root}/out"))
        load_batch(spark.createDataFrame(rows, SCHEMA), 0, f"{root}/out")  # replayed after its commit
        assert _checked(spark, f"{root}/out") == results[-1]
    assert results[0] == results[1]
    facts, rejected = results[0]
    assert len(facts) + len(rejected) + sum(r[2 + FEED_COLUMNS.index("sale_customer_id")] is None or r[2 + FEED_COLUMNS.index("sale_date")] == "" for r in rows) == 60


def test_records_without_repeats_are_not_shuffled(spark):
    records = spark.createDataFrame(_records(), SCHEMA)
    loaded = records.where("line_no < 3")
    for new, seen, shuffled, left in ((records, [], False, 60), (records.where("line_no >= 3"), [loaded], False, 54),
                                      (records, [loaded], True, 54), (records.union(loaded), [], True, 60)):
        found = sales_stream._unseen(new, seen)
        assert found.count() == found.select("source_file", "line_no").distinct().count() == left
        assert ("Exchange" in found._jdf.queryExecution().executedPlan().toString()) == shuffled


def test_facts_equal_those_of_the_batch_load(spark, sf0001):
    from starloom.jobs.loads import stream_sales_load

    found = stream_sales_load(spark, sf0001)
    main = spark.read.parquet(f"{sf0001}/feed_rows.parquet").select("source_file").distinct()
    tables = prepared_tables(spark, sf0001)
    batch = tables.fact.join(tables.staged.select(F.col("row_id").alias("source_row_id"), "source_file", "line_no"), "source_row_id")
    batch = batch.join(tables.customers.select("customer_id", "source_customer_id"), "customer_id").join(tables.stores.select("store_id", "store_key"), "store_id")
    columns = ["source_file", "line_no", "source_customer_id", "store_key", "quantity", "total_price", "unit_price"]
    assert sorted(map(tuple, found.join(main, "source_file", "left_semi").select(*columns).collect()), key=repr) == sorted(map(tuple, batch.select(*columns).collect()), key=repr)
    late = quarantine(spark.read.parquet(f"{sf0001}/feed_late.parquet"))[0].where("sale_customer_id is not null and sale_seller_id is not null and sale_product_id is not null and trim(sale_date) != ''")
    assert found.join(main, "source_file", "left_anti").count() == late.count()
