"""Histories, dependencies, repeats and cohorts against plain Python on small made-up rows."""

import datetime
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from starloom.operators.dependencies import column_dependencies, summarize
from starloom.operators.history import attribute_versions
from starloom.operators.repeats import repeated_rows
from starloom.plans.conformed import conform_lookups
from starloom.plans.customers import customer_cohorts
from starloom.plans.sales_model import COUNTRIES
from starloom.sources.feed_schema import FEED_COLUMNS
from tests.feed_files import sale


def test_versions_have_neither_gaps_nor_overlaps(spark):
    chance, start = random.Random(2), datetime.date(2021, 1, 1)
    rows = [(chance.choice([1, 1, 1, 2, 3, None]), chance.choice([None, *(start + datetime.timedelta(d) for d in range(30))]), i,
             chance.choice([None, "a", "b"]), chance.choice([None, 1])) for i in range(300)]
    found = defaultdict(list)
    for r in attribute_versions(spark.createDataFrame(rows, "k int, day date, n int, x string, y int"), "k", "day", "n", ["x", "y"]).orderBy("k", "version").collect():
        found[r.k].append(tuple(r)[1:])
    expected = defaultdict(list)
    for key in (1, 2, 3):
        state, own = (None, None), [r for r in rows if r[0] == key and r[1]]
        for day in sorted({r[1] for r in own}):
            for _, _, _, x, y in sorted((r for r in own if r[1] == day), key=lambda r: r[2]):
                state = (x or state[0], y or state[1])
            if not expected[key] or expected[key][-1][1] != state:
                expected[key].append((day, state))
    for key, versions in expected.items():
        ends = [day - datetime.timedelta(1) for day, _ in versions[1:]] + [None]
        assert found[key] == [(i, day, end, *state) for i, ((day, state), end) in enumerate(zip(versions, ends), 1)]
    assert set(found) == {1, 2, 3}


def test_column_dependencies(spark):
    chance = random.Random(3)
    rows = [(i % 5, str(i % 5 // 2), chance.choice([None, "a", "A", ""]), None) for i in range(60)]
    columns = ["a", "b", "c", "d"]
    found = column_dependencies(spark.createDataFrame(rows, "a int, b string, c string, d string"), {c: F.col(c) for c in columns})
    expected = {}
    for i, x in enumerate(columns):
        for j, y in enumerate(columns):
            if i != j:
                values = defaultdict(set)
                for r in rows:
                    if r[i] is not None and r[j] is not None:
                        values[r[i]].add(r[j])
                expected[x, y] = (len(values), sum(len(v) > 1 for v in values.values()))
    assert {(r.determinant, r.dependent): (r.groups, r.split_groups) for r in found.collect()} == expected


def test_column_dependencies_across_tasks_and_buckets(spark, monkeypatch):
    monkeypatch.setattr("starloom.operators.dependencies.BUCKET_ROWS", 7)
    # Each value of a has one b in every task, but odd ones have another b in another task.
    rows = [(i, f"{i}-{task * (i % 2)}" if i % 3 else None) for task in range(4) for i in range(30)]
    table = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "a int, b string")
    found = column_dependencies(table, {"a": F.col("a"), "b": F.col("b")})
    assert {tuple(r) for r in found.collect()} == {("a", "b", 20, 10), ("b", "a", 50, 0)}


def test_summaries_are_far_smaller_than_two_hashes_a_column():
    chance, width, n = np.random.default_rng(5), 20, 20_000
    hashes = chance.integers(-2**63, 2**63, (width, n))
    few = [x[chance.integers(0, 30, n)] for x in hashes[1:]]
    columns = [hashes[0], *few, *hashes]
    batch = pa.RecordBatch.from_arrays([pa.array(x) for x in columns], [f"{c}{i}" for c in "hg" for i in range(width)])
    blocks = [x for out in summarize(iter([batch]), 3) for x in out.to_pylist() if x["determinant"] == 0]
    assert {x["bucket"] for x in blocks} == {0, 1, 2} and sum(x["bytes"] for x in blocks) == n * (width + 2) * 8
    assert sum(len(x["block"]) for x in blocks) < n * 2 * width * 8 / 4


def test_repeated_rows_tell_null_from_empty_text(spark):
    chance = random.Random(4)
    rows = [(i, *chance.choice([("hot", None), ("hot", None), (None, "hot"), ("hot", ""), ("", "hot"), (None, None), (f"{i}", "x")])) for i in range(200)]
    found = repeated_rows(spark.createDataFrame(rows, "n int, x string, y string").repartition(3), ["x", "y"], ["n"])
    seen, first, expected = Counter(), {}, []
    for n, *values in rows:
        key = tuple(values)
        if seen[key]:
            expected.append((n, first[key], seen[key]))
        first.setdefault(key, n)
        seen[key] += 1
    assert sorted((r.n, r.first.n, r.repeat_no) for r in found.collect()) == expected


def test_customer_cohorts(spark):
    rows = [(1, 20211230, "5.00", 1), (1, 20211231, "-1.00", 1), (1, 20220202, "2.50", 3), (2, 20211201, "1.00", 1), (3, 20220101, "4.00", 2), (3, 20220131, "4.00", 2)]
    fact = spark.createDataFrame([(c, d, Decimal(p), q) for c, d, p, q in rows], "customer_id bigint, date_id int, total_price decimal(14,2), quantity int")
    assert sorted(map(tuple, customer_cohorts(fact).collect())) == [
        (202112, 0, 2, 2, Decimal("5.00"), 3), (202112, 2, 2, 1, Decimal("2.50"), 3), (202201, 0, 1, 1, Decimal("8.00"), 4)]


def test_lookup_members_that_differ_in_spelling(spark):
    composed, apart = "Cura\xe7ao", "Curac\u0327ao"
    names = ["Unknown", "\tunknown\xa0", composed, apart, "New  York", "new york", "Grün"]
    lookups = [("d_brands", i, x) for i, x in enumerate(names, 1)] + [("d_countries", 1, apart), ("d_countries", 2, composed)]
    cells = [sale(product_brand=x, **dict.fromkeys(COUNTRIES.sources)) for x in [*names[1:], names[3], names[5], "Unused"]]
    staged = spark.createDataFrame([tuple(x.get(c) for c in FEED_COLUMNS) for x in cells], ", ".join(f"{c} string" for c in FEED_COLUMNS))
    found = conform_lookups(staged, spark.createDataFrame(lookups, "lookup string, id bigint, name string"))
    assert {(r.table_name, r.id): (r.uses, r.conformed_id, r.conformed_name) for r in found.collect()} == {
        ("d_brands", 1): (0, 1, names[0]), ("d_brands", 2): (1, 1, names[0]), ("d_brands", 3): (1, 4, apart), ("d_brands", 4): (2, 4, apart),
        ("d_brands", 5): (1, 6, names[5]), ("d_brands", 6): (2, 6, names[5]), ("d_brands", 7): (1, 7, names[6]),
        ("d_countries", 1): (0, 1, apart), ("d_countries", 2): (0, 1, apart)}
