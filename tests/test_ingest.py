"""Restartable staging, streaming ingest, declared tables and the fact layout, on hand-made files."""

import contextlib
import io
import os
import shutil
import tempfile
from decimal import Decimal

import pytest

from starloom import runtime
from starloom.plans.staging import stage_records
from starloom.sources.feed_schema import FEED_COLUMNS
from tests.feed_files import sale, write_csv


def _exports(folder, files=5, per_file=3):
    paths = []
    for f in range(files):
        recs = [sale(id=str(i + 1), sale_customer_id=str(100 * f + i), product_description=f"line {i}\nof file {f}")
                for i in range(per_file + f)]
        paths.append(write_csv(folder, f"export ({f}).csv", recs))
    return paths


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture
def joins_by_hint(spark):
    """Spark sends no table to the records by itself, as with tables that it takes for large ones."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _records_stay(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_numbering_feed_records_does_not_shuffle_them(spark, joins_by_hint):
    columns = "source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in FEED_COLUMNS)
    rows = spark.createDataFrame([(f"{f}.csv", n, *sale().values()) for f in range(3) for n in (1, 2)], columns)
    files = spark.createDataFrame([(f"{f}.csv", 3 - f, "main") for f in range(3)], "file_name string, load_seq bigint, batch string")
    staged = stage_records(rows, files, "main")
    assert _records_stay(staged)
    assert _rows(staged, ["row_id", "source_file", "line_no"]) == [(i + 1, f"{2 - i // 2}.csv", i % 2 + 1) for i in range(6)]


def test_addresses_of_many_files_take_few_lookups(spark, monkeypatch):
    looked_up, lookup = [], runtime._fs_path
    monkeypatch.setattr(runtime, "_fs_path", lambda spark, path: looked_up.append(path) or lookup(spark, path))
    names = [f"export_{i} ({i % 7}).csv" for i in range(100)] + ["50%.csv", "a+b.csv", "é.csv"]
    paths = [f"/tmp/some folder/{name}" for name in names]
    found = runtime.file_uris(spark, paths)
    assert len(looked_up) == 4
    one_by_one = [lookup(spark, path) for path in paths]
    assert found == [fs.makeQualified(p).toUri().toString().replace("file:///", "file:/") for fs, p in one_by_one]
